"""Catalogue tables: postal-prefix centroids and category name translation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifecart.operators.grouping import winner_per_group


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """One coordinate per postal prefix from de-duplicated readings.

    A prefix can hold several percent of all readings; the mean and the
    most-frequent-label counts are grouped aggregates with map-side combine, so
    the hot prefix is reduced on every partition before the shuffle.
    """
    g = geolocation.distinct().where(F.col("geolocation_lat").isNotNull()
                                     & F.col("geolocation_lng").isNotNull())
    key = "geolocation_zip_code_prefix"
    stats = g.groupBy(key).agg(F.count(F.lit(1)).alias("readings"),
                               F.avg("geolocation_lat").alias("lat"),
                               F.avg("geolocation_lng").alias("lng"))

    def mode(column: str, out: str, expr=None) -> DataFrame:
        v = (expr if expr is not None else F.col(column)).alias(out)
        counts = g.select(key, v).groupBy(key, out).agg(F.count(F.lit(1)).alias("_n"))
        return winner_per_group(counts.where(F.col(out).isNotNull()), [key],
                                [F.col("_n").desc(), F.col(out).asc()]).select(key, out)

    state = mode("geolocation_state", "state")
    city = mode("geolocation_city", "city", F.lower(F.trim(F.col("geolocation_city"))))
    return (stats.join(state, key, "left").join(city, key, "left")
            .select(F.col(key).alias("zip_code_prefix"), "readings", "lat", "lng", "state", "city"))


def translate_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    t = translation.select("product_category_name",
                           F.col("product_category_name_english").alias("category_english"))
    return products.select("product_id", "product_category_name").join(
        t, "product_category_name", "left").select(
        "product_id", "product_category_name", "category_english",
        F.when(F.col("category_english").isNotNull(), 1).otherwise(0).alias("translated"))


# ---------------------------------------------------------------- reference SQL
# DuckDB-dialect statements over views named like the raw tables, written apart from
# the Spark plans above; the tests run both on the same tables and compare.
GEOLOCATION_ZIP_CENTROIDS_SQL = """
WITH g AS (SELECT DISTINCT * FROM geolocation WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL),
st AS (SELECT geolocation_zip_code_prefix AS z, geolocation_state AS s, COUNT(*) AS n FROM g
       WHERE geolocation_state IS NOT NULL GROUP BY 1, 2),
ci AS (SELECT geolocation_zip_code_prefix AS z, lower(trim(geolocation_city)) AS c, COUNT(*) AS n FROM g
       WHERE geolocation_city IS NOT NULL GROUP BY 1, 2)
SELECT geolocation_zip_code_prefix AS zip_code_prefix, COUNT(*) AS readings, AVG(geolocation_lat) AS lat,
       AVG(geolocation_lng) AS lng,
       (SELECT s FROM st WHERE st.z = g.geolocation_zip_code_prefix ORDER BY n DESC, s LIMIT 1) AS state,
       (SELECT c FROM ci WHERE ci.z = g.geolocation_zip_code_prefix ORDER BY n DESC, c LIMIT 1) AS city
FROM g GROUP BY geolocation_zip_code_prefix"""

CATEGORY_NAME_TRANSLATION_SQL = """
SELECT p.product_id, p.product_category_name, t.product_category_name_english AS category_english,
       CASE WHEN t.product_category_name_english IS NOT NULL THEN 1 ELSE 0 END AS translated
FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name"""
