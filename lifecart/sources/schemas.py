"""Declared schemas of the nine raw source tables.

Ids, postal prefixes and text are strings (leading zeros kept), money is
decimal(10,2), counts are int, event times are timestamps without zone and
coordinates are double.  Files are always read with these schemas, never with
type inference.
"""

from __future__ import annotations

from pyspark.sql.types import (DecimalType, DoubleType, IntegerType, StringType, StructField,
                               StructType, TimestampNTZType)

_S = StringType()
_I = IntegerType()
_M = DecimalType(10, 2)
_T = TimestampNTZType()
_D = DoubleType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "shop_orders": _schema(
        ("order_id", _S), ("customer_id", _S), ("order_status", _S),
        ("order_purchase_timestamp", _T), ("order_approved_at", _T),
        ("order_delivered_carrier_date", _T), ("order_delivered_customer_date", _T),
        ("order_estimated_delivery_date", _T)),
    "customers": _schema(
        ("customer_id", _S), ("customer_unique_id", _S), ("customer_zip_code_prefix", _S),
        ("customer_city", _S), ("customer_state", _S)),
    "order_items": _schema(
        ("order_id", _S), ("order_item_id", _I), ("product_id", _S), ("seller_id", _S),
        ("shipping_limit_date", _T), ("price", _M), ("freight_value", _M)),
    "order_payments": _schema(
        ("order_id", _S), ("payment_sequential", _I), ("payment_type", _S),
        ("payment_installments", _I), ("payment_value", _M)),
    "order_reviews": _schema(
        ("review_id", _S), ("order_id", _S), ("review_score", _I), ("review_comment_title", _S),
        ("review_comment_message", _S), ("review_creation_date", _T),
        ("review_answer_timestamp", _T)),
    "products": _schema(
        ("product_id", _S), ("product_category_name", _S), ("product_name_lenght", _I),
        ("product_description_lenght", _I), ("product_photos_qty", _I), ("product_weight_g", _I),
        ("product_length_cm", _I), ("product_height_cm", _I), ("product_width_cm", _I)),
    "sellers": _schema(
        ("seller_id", _S), ("seller_zip_code_prefix", _S), ("seller_city", _S),
        ("seller_state", _S)),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", _S), ("geolocation_lat", _D), ("geolocation_lng", _D),
        ("geolocation_city", _S), ("geolocation_state", _S)),
    "category_translation": _schema(
        ("product_category_name", _S), ("product_category_name_english", _S)),
}

# Source tables in catalogue order.
TABLE_NAMES: tuple[str, ...] = (
    "shop_orders", "customers", "order_items", "order_payments", "order_reviews",
    "products", "sellers", "geolocation", "category_translation",
)

# Logical keys (not enforced by storage; measured by the quality checks).
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_id",),
    "customers": ("customer_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "category_translation": ("product_category_name",),
}
