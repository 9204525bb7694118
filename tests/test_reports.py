import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from spokewise.operators.ranking import rank_among_all, top_k_ranked
from spokewise.plans.dimensions import dim_date

FACT_DDL = ("sales_order_id string, nk_sales_order bigint, order_date int, customer_id string, "
            "sales_person_id string, total_due decimal(19,4)")


def test_ranks_match_a_global_window(spark):
    import random

    rnd = random.Random(7)
    rows = [(i, rnd.choice([None, 1, 2, 3, 5, 8]), rnd.choice([None, 10, 20, 30])) for i in range(200)]
    groups = spark.createDataFrame(rows, "id int, revenue int, units int")
    top = top_k_ranked(groups, "revenue", 10, ["id"], "revenue_rank")
    top = rank_among_all(top, groups, ["id"], "units", "units_rank")
    brute = groups.withColumn("revenue_rank", F.rank().over(Window.orderBy(F.desc_nulls_first("revenue")))).withColumn(
        "units_rank", F.rank().over(Window.orderBy(F.desc_nulls_first("units"))))
    expected = brute.orderBy(F.desc_nulls_first("revenue"), "id").limit(10).collect()
    assert sorted(top.collect()) == sorted(expected)
