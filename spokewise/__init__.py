"""spokewise: a Spark-native retail sales warehouse.

The library ingests a bicycle retailer's sales tables (whole, or one day of
changes at a time), lands them as write-once CSV objects, upserts them into
typed staging tables, models them as a star schema with hashed surrogate keys
and a type-2 product history, checks them against key, range and domain
rules, and reports on sales.  Every step is a function from DataFrames to a
DataFrame, so Catalyst plans each job end to end.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
