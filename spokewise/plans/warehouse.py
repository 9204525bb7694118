"""The star schema assembled from staged inputs.

`Warehouse` builds each model on first use from a `StagedInputs` and caches
the DataFrame (the plan, not the data), so a job that needs several models
shares one definition of each.  Writing the models as tables is the job of
`plans.build`.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.keys import surrogate_key
from spokewise.functions.time import DEFAULT_RUN_TS
from spokewise.plans import dimensions as D
from spokewise.plans import facts as T
from spokewise.plans.inputs import StagedInputs


class Warehouse:
    def __init__(self, inputs: StagedInputs, run_ts: dt.datetime = DEFAULT_RUN_TS,
                 calendar: DataFrame | None = None, product_dim: DataFrame | None = None):
        self.inputs = inputs
        self.run_ts = run_ts
        self._calendar = calendar
        self._product_dim = product_dim

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._calendar if self._calendar is not None else D.dim_date(self.inputs.spark)

    @cached_property
    def dim_currency(self) -> DataFrame:
        return D.dim_currency(self.inputs["currency"], self.run_ts)

    @cached_property
    def dim_currency_rate(self) -> DataFrame:
        return D.dim_currency_rate(self.inputs["currencyrate"], self.run_ts)

    @cached_property
    def dim_sales_territory(self) -> DataFrame:
        return D.dim_sales_territory(self.inputs["salesterritory"], self.run_ts)

    @cached_property
    def dim_ship_method(self) -> DataFrame:
        return D.dim_ship_method(self.inputs["shipmethod"], self.run_ts)

    @cached_property
    def dim_special_offer(self) -> DataFrame:
        return D.dim_special_offer(self.inputs["specialoffer"], self.run_ts)

    @cached_property
    def dim_sales_reason(self) -> DataFrame:
        return D.dim_sales_reason(self.inputs["salesreason"], self.run_ts)

    @cached_property
    def dim_sales_person(self) -> DataFrame:
        i = self.inputs
        return D.dim_sales_person(i["salesperson"], i["employee"], i["person"], self.dim_sales_territory, self.run_ts)

    @cached_property
    def dim_store(self) -> DataFrame:
        return D.dim_store(self.inputs["store"], self.dim_sales_person, self.run_ts)

    @cached_property
    def dim_customer(self) -> DataFrame:
        i = self.inputs
        return D.dim_customer(i["sales_customer"], i["person"], self.dim_sales_territory, self.dim_store,
                              self.run_ts)

    @cached_property
    def dim_product(self) -> DataFrame:
        if self._product_dim is not None:
            return self._product_dim
        return D.dim_product(self.inputs.source("product"))

    # Facts need only the keys of customers and salespeople, not the joins behind their attributes.

    @cached_property
    def customer_keys(self) -> DataFrame:
        return D.keys_of(self.inputs["sales_customer"], "customerid", "nk_customer", "customer_id")

    @cached_property
    def sales_person_keys(self) -> DataFrame:
        return D.keys_of(self.inputs["salesperson"], "businessentityid", "nk_sales_person", "sales_person_id")

    @cached_property
    def customer_names(self) -> DataFrame:
        """Customer keys with the contact person's name, without the store and territory joins of the dimension."""
        i = self.inputs
        keys = i["sales_customer"].select(surrogate_key("customerid").alias("customer_id"), "personid")
        names = i["person"].select(F.col("businessentityid").alias("personid"), F.col("firstname").alias("first_name"),
                                   F.col("middlename").alias("middle_name"), F.col("lastname").alias("last_name"))
        return keys.join(names, "personid", "left")

    def _fact_order(self, corrected: bool) -> DataFrame:
        i = self.inputs
        return T.fact_order(
            i.columns("salesorderheader", *T.ORDER_COLUMNS), i.columns("salesorderdetail", *T.LINE_COLUMNS),
            self.dim_date, self.customer_keys, self.sales_person_keys,
            self.dim_sales_territory, self.dim_ship_method, self.dim_currency_rate, self.dim_special_offer,
            self.dim_product, self.run_ts, corrected=corrected,
        )

    @cached_property
    def fact_order(self) -> DataFrame:
        return self._fact_order(False)

    @cached_property
    def fact_order_corrected(self) -> DataFrame:
        return self._fact_order(True)

    @cached_property
    def fact_order_losses(self) -> DataFrame:
        """Lines that the order fact leaves out, by the lookup that fails."""
        i = self.inputs
        header_keys = {
            "customer": ("customerid", self.customer_keys, "nk_customer"),
            "sales_person": ("salespersonid", self.sales_person_keys, "nk_sales_person"),
            "sales_territory": ("territoryid", self.dim_sales_territory, "nk_territory"),
            "ship_method": ("shipmethodid", self.dim_ship_method, "nk_ship_method"),
            "currency_rate": ("currencyrateid", self.dim_currency_rate, "nk_currency_rate"),
        }
        return T.fact_order_losses(i["salesorderheader"], i["salesorderdetail"], self.dim_product, header_keys, self.dim_special_offer)

    @cached_property
    def fact_order_reason(self) -> DataFrame:
        i = self.inputs
        return T.fact_order_reason(i["salesorderheadersalesreason"], i["salesorderheader"], self.dim_sales_reason,
                                   self.dim_date, self.run_ts)

    @cached_property
    def fact_sales_quota_history(self) -> DataFrame:
        return T.fact_sales_quota_history(self.inputs["salespersonquotahistory"], self.sales_person_keys,
                                          self.dim_date, self.run_ts)

    @cached_property
    def fact_sales_territory_history(self) -> DataFrame:
        return T.fact_sales_territory_history(self.inputs["salesterritoryhistory"], self.sales_person_keys,
                                              self.dim_sales_territory, self.dim_date, self.run_ts)

    # Models in build order: the calendar, the dimension chain, the product history, the facts.
    MODELS = [
        "dim_date", "dim_currency", "dim_currency_rate", "dim_sales_territory", "dim_ship_method",
        "dim_special_offer", "dim_sales_reason", "dim_sales_person", "dim_store", "dim_customer", "dim_product",
        "fact_order", "fact_order_reason", "fact_sales_quota_history", "fact_sales_territory_history",
    ]

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)
