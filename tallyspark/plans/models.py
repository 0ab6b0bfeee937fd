"""The project's model graph over configured sources.

:class:`ShopModels` builds every model lazily from the logical sources and
one ``as_of`` instant (which replaces the clock everywhere it is read). Each
property is a DataFrame, so composing models composes logical plans: Spark
inlines staging and intermediate models into the query that reads them,
prunes columns and pushes filters to the Parquet scans.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.time import utc_datetime
from tallyspark.operators import joins, marts, staging, star
from tallyspark.sources.catalog import SourceConfig, read_source


class ShopModels:
    """All fifteen models of both lineages, built on demand."""

    STAGING = ("stg_orders", "stg_customers", "stg_products")
    INTERMEDIATE = (
        "int_orders_prep",
        "int_customers_prep",
        "int_products_prep",
        "int_orders_enriched",
        "int_orders_net",
    )
    TABLES = (
        "dim_customers",
        "dim_products",
        "fct_orders",
        "mart_daily_revenue",
        "agg_daily_revenue",
        "mart_customer_lifetime_value",
        "rpt_customer_lifetime_value",
    )
    ALL = STAGING + INTERMEDIATE + TABLES

    def __init__(self, spark: SparkSession, sources: SourceConfig, as_of: datetime):
        self.spark = spark
        self.sources = sources
        self.as_of = utc_datetime(as_of)

    # large join keys ---------------------------------------------------
    @cached_property
    def customer_salts(self) -> dict:
        """Over how many join partitions the orders of each large customer spread."""
        return joins.key_salts(self.stg_orders, "customer_nk_id")

    @cached_property
    def product_salts(self) -> dict:
        """Over how many join partitions the orders of each large product spread."""
        return joins.key_salts(self.stg_orders, "product_nk_id")

    @cached_property
    def order_ids(self) -> DataFrame:
        """Rows with at least the customer and product ids of the orders."""
        return self.stg_orders

    @cached_property
    def unmatched_ids(self) -> tuple[DataFrame, DataFrame]:
        """The customer and product ids of the orders that no or several dimension rows have."""
        ids = self.order_ids.select(F.col("customer_nk_id").alias("customer_id"), F.col("product_nk_id").alias("product_id"))
        return star.unmatched_ids(ids, self.dim_customers, self.dim_products)

    @cached_property
    def repeated_customers(self) -> DataFrame:
        """Customers with several rows, for orders that look up no attribute of theirs."""
        return joins.repeated_keys(marts.customer_attributes(self.stg_customers), "customer_key")

    @cached_property
    def repeated_products(self) -> DataFrame:
        """Products with several rows, for orders that look up no attribute of theirs."""
        return joins.repeated_keys(marts.product_attributes(self.stg_products), "product_key")

    # raw sources -------------------------------------------------------
    @cached_property
    def raw_orders(self) -> DataFrame:
        return read_source(self.spark, self.sources, "raw.orders")

    @cached_property
    def raw_customers(self) -> DataFrame:
        return read_source(self.spark, self.sources, "raw.customers")

    @cached_property
    def raw_products(self) -> DataFrame:
        return read_source(self.spark, self.sources, "raw.products")

    @cached_property
    def raw_order_changes(self) -> DataFrame:
        return read_source(self.spark, self.sources, "raw.order_changes")

    # staging -----------------------------------------------------------
    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw_orders)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw_customers)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw_products)

    # marts lineage -----------------------------------------------------
    @cached_property
    def int_orders_prep(self) -> DataFrame:
        return marts.int_orders_prep(self.stg_orders)

    @cached_property
    def int_products_prep(self) -> DataFrame:
        return marts.int_products_prep(self.stg_products)

    @cached_property
    def int_customers_prep(self) -> DataFrame:
        return marts.int_customers_prep(self.stg_customers, self.stg_orders, self.as_of)

    @cached_property
    def int_orders_enriched(self) -> DataFrame:
        return marts.int_orders_enriched(
            self.int_orders_prep,
            self.int_customers_prep,
            self.int_products_prep,
            self.customer_salts,
            self.product_salts,
        )

    def _orders_with(self, customers: DataFrame, products: DataFrame) -> DataFrame:
        return marts.orders_with_attributes(self.int_orders_prep, customers, products, self.customer_salts, self.product_salts)

    @cached_property
    def enriched_rows(self) -> DataFrame:
        """The rows of the enriched orders without the attributes looked up for them."""
        return self._orders_with(self.repeated_customers, self.repeated_products)

    @cached_property
    def mart_daily_revenue(self) -> DataFrame:
        customers = marts.customer_attributes(self.int_customers_prep)
        return marts.mart_daily_revenue(self._orders_with(customers, self.repeated_products))

    @cached_property
    def mart_customer_lifetime_value(self) -> DataFrame:
        return marts.mart_customer_lifetime_value(self.enriched_rows, self.int_customers_prep, self.as_of)

    # star lineage ------------------------------------------------------
    @cached_property
    def int_orders_net(self) -> DataFrame:
        return star.int_orders_net(self.stg_orders)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return star.dim_customers(self.stg_customers, self.as_of)

    @cached_property
    def dim_products(self) -> DataFrame:
        return star.dim_products(self.stg_products, self.as_of)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return self.fct_orders_by(None)

    def fct_orders_by(self, period: str | None = "day") -> DataFrame:
        """The order fact with the rows of each day (or month) brought together, ready to be stored by it."""
        return star.fct_orders(
            self.int_orders_net,
            self.dim_customers,
            self.dim_products,
            customer_salts=self.customer_salts,
            product_salts=self.product_salts,
            together=period,
            unmatched=self.unmatched_ids,
        )

    @cached_property
    def agg_daily_revenue(self) -> DataFrame:
        return star.agg_daily_revenue(self.fct_orders, self.dim_customers, joins.md5_keys(self.customer_salts))

    @cached_property
    def rpt_customer_lifetime_value(self) -> DataFrame:
        return star.rpt_customer_lifetime_value(self.fct_orders, self.dim_customers, self.as_of)

    def model(self, name: str) -> DataFrame:
        if name not in self.ALL:
            raise KeyError(f"unknown model {name!r}")
        return getattr(self, name)

    def with_orders(
        self, stg_orders: DataFrame, order_ids: DataFrame | None = None, unmatched_ids: tuple[DataFrame, DataFrame] | None = None
    ) -> "ShopModels":
        """The same graph with another staged-orders table (for example current order versions).

        ``order_ids`` are rows that hold at least the customer and product ids of
        these orders, where such rows are cheaper to read than the orders.
        ``unmatched_ids`` are those among them that no or several dimension rows
        have, if they are already known.

        Large keys counted so far are not counted again: they only balance the joins.
        """
        other = ShopModels(self.spark, self.sources, self.as_of)
        other.__dict__["stg_orders"] = stg_orders
        if order_ids is not None:
            other.__dict__["order_ids"] = order_ids
        if unmatched_ids is not None:
            other.__dict__["unmatched_ids"] = unmatched_ids
        for name in ("raw_customers", "raw_products", "stg_customers", "stg_products", "customer_salts", "product_salts", "repeated_customers", "repeated_products"):
            if name in self.__dict__:
                other.__dict__[name] = self.__dict__[name]
        return other
