"""``Shop``: the raw tables of one data set plus its derived marts, built lazily.

Each derived frame is defined once and memoised on the instance, so a report
that needs, say, the order mart and the customer features shares one logical
plan for both; Spark then reuses identical exchanges inside a query.  Nothing
is computed until an action runs, but for customer features, percentiles and
segments, which first store the orders' facts.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lifecart.plans import customers as cust
from lifecart.plans import orders as ords
from lifecart.plans import segments as seg
from lifecart.sinks.outputs import write_private
from lifecart.sources.tables import collated, read_table

#: Columns of the orders' facts that no report on several marts reads.
UNREAD = ("customer_id", "customer_city", "approved_datetime", "carrier_datetime", "distinct_product_count",
          "seller_count", "product_category_count", "main_payment_type", "max_installments", "review_count",
          "has_review_comment")


class Shop:
    """Raw tables (read from ``data_dir`` or given as DataFrames) and derived marts.

    Text compares exactly unless a ``collation`` says otherwise; it then holds for all marts.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None,
                 tables: dict[str, DataFrame] | None = None, collation: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.collation = collation
        self._tables = {name: self._compared(df) for name, df in (tables or {}).items()}

    def _compared(self, df: DataFrame) -> DataFrame:
        return collated(df, self.collation) if self.collation else df

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.data_dir is None:
                raise KeyError(f"table {name!r} was not given and no data folder is set")
            self._tables[name] = self._compared(read_table(self.spark, self.data_dir, name))
        return self._tables[name]

    # raw tables -------------------------------------------------------
    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def payments(self) -> DataFrame:
        return self.table("order_payments")

    @property
    def raw_reviews(self) -> DataFrame:
        return self.table("order_reviews")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    # order grain ------------------------------------------------------
    @cached_property
    def reviews(self) -> DataFrame:
        return ords.dedup_reviews(self.raw_reviews)

    @cached_property
    def item_agg(self) -> DataFrame:
        return ords.order_item_agg(self.items, self.products)

    @cached_property
    def payment_agg(self) -> DataFrame:
        return ords.order_payment_agg(self.payments)

    @cached_property
    def review_agg(self) -> DataFrame:
        return ords.order_review_agg(self.reviews)

    @cached_property
    def order_mart(self) -> DataFrame:
        return ords.order_mart(self.orders, self.customers, self.item_agg, self.payment_agg,
                               self.review_agg)

    @cached_property
    def order_facts(self) -> DataFrame:
        """What is known of each order, written once: person features take several passes over it."""
        facts = ords.order_facts(self.orders, self.customers, self.item_agg, self.payment_agg, self.review_agg)
        return write_private(facts.drop(*UNREAD), "order_facts_build")

    @cached_property
    def delivery_metrics(self) -> DataFrame:
        return ords.order_delivery_metrics(self.orders, self.customers, self.review_agg)

    @cached_property
    def dates(self) -> DataFrame:
        return ords.analysis_dates(self.orders)

    # person grain -----------------------------------------------------
    @cached_property
    def person_orders(self) -> DataFrame:
        return cust.person_orders(self.orders, self.customers)

    @cached_property
    def base_features(self) -> DataFrame:
        return cust.base_features(self.person_orders, self.item_agg, self.payment_agg, self.dates)

    @cached_property
    def base_money(self) -> DataFrame:
        """Recency, order count and payment totals only (no item aggregate needed)."""
        return cust.base_features(self.person_orders, _no_items(self.spark), self.payment_agg,
                                  self.dates)

    @cached_property
    def category_spend(self) -> DataFrame:
        return cust.category_spend(self.person_orders, self.items, self.products)

    @cached_property
    def favorite_category(self) -> DataFrame:
        return cust.favorite_category(self.category_spend)

    @cached_property
    def favorite_payment(self) -> DataFrame:
        return cust.favorite_payment_type(self.person_orders, self.payments)

    @cached_property
    def experience(self) -> DataFrame:
        return cust.experience_profile(self.person_orders, self.review_agg)

    @cached_property
    def features(self) -> DataFrame:
        return cust.customer_features(self.order_facts, self.dates)

    @cached_property
    def stored_features(self) -> DataFrame:
        """The feature mart, written once: the percentiles take several passes over it, then come the labels."""
        return write_private(self.features, "customer_features_build")

    @cached_property
    def thresholds(self) -> DataFrame:
        return seg.quantile_thresholds(self.stored_features)

    @cached_property
    def money_thresholds(self) -> DataFrame:
        """Same thresholds from the money-only person features (skips the line table)."""
        return seg.quantile_thresholds(self.base_money)

    @cached_property
    def segments(self) -> DataFrame:
        return seg.customer_segments(self.stored_features, self.thresholds)


class StoredShop(Shop):
    """For reports on several marts: all come from the orders' facts and person features as stored."""

    @cached_property
    def order_mart(self) -> DataFrame:
        return self.order_facts.drop(*ords.DETAILS)

    @cached_property
    def delivery_metrics(self) -> DataFrame:
        return self.order_mart

    @cached_property
    def person_orders(self) -> DataFrame:
        return cust.bought(self.order_facts)

    @cached_property
    def features(self) -> DataFrame:
        return write_private(super().features, "customer_features_build")

    @property
    def stored_features(self) -> DataFrame:
        return self.features


def _no_items(spark: SparkSession) -> DataFrame:
    """Empty item aggregate: lets money-only person features skip the line table."""
    return spark.createDataFrame(
        [], "order_id string, goods_amount decimal(20,2), freight_amount decimal(20,2), "
            "item_count bigint")
