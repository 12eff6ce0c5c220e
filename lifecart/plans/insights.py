"""What to offer, what to mend and where to recruit: categories bought together, complaints, local supply."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def category_affinity(bought: DataFrame) -> DataFrame:
    """Pairs of categories that at least one person buys both of, and how much more often than by chance.

    ``bought`` has one row per person and category.  People are counted by their set of categories
    first.  Most sets are small and shared by many, so a pair is counted once per set, not per person,
    and someone who buys everything adds one set.  A set is bounded by the number of categories.
    """
    baskets = (bought.groupBy("customer_unique_id").agg(F.array_sort(F.collect_set("product_category_name")).alias("basket"))
               .groupBy("basket").agg(F.count(F.lit(1)).alias("persons")))
    buyers = baskets.select(F.explode("basket").alias("category"), "persons").groupBy("category").agg(F.sum("persons").alias("n"))
    pairs = (baskets.where(F.size("basket") > 1).select("persons", "basket", F.posexplode("basket").alias("place", "category_a"))
             .select("persons", "category_a", F.explode(F.expr("slice(basket, place + 2, size(basket))")).alias("category_b"))
             .groupBy("category_a", "category_b").agg(F.sum("persons").alias("customers_both")))
    everyone = baskets.agg(F.sum("persons").alias("everyone"))
    a, b = (buyers.select(F.col("category").alias(f"category_{side}"), F.col("n").alias(f"customers_{side}")) for side in "ab")
    lift = F.col("customers_both").cast("double") * F.col("everyone") / (F.col("customers_a").cast("double") * F.col("customers_b"))
    return (pairs.join(a, "category_a").join(b, "category_b").crossJoin(F.broadcast(everyone))
            .select("category_a", "category_b", "customers_a", "customers_b", "customers_both", lift.alias("lift")))


def low_score_terms(reviews: DataFrame) -> DataFrame:
    """Every word of the comments, with the scored reviews that hold it and the share of one or two stars.

    Words are runs of letters in any script, without regard to case; ``reviews`` has one row per
    review.  ``lift`` compares a word's share with that of all reviews that say anything.
    """
    said = F.concat_ws("\n", "review_comment_title", "review_comment_message")
    words = F.array_distinct(F.transform(F.regexp_extract_all(said, F.lit(r"(\p{L}+)")), F.lower))
    spoken = (reviews.where("review_score IS NOT NULL")
              .select((F.col("review_score") <= 2).cast("bigint").alias("low"), words.alias("words")).where(F.size("words") > 0))
    usual = spoken.agg(F.avg("low").alias("usual"))
    share = F.col("low_score_reviews") / F.col("review_count")
    return (spoken.select("low", F.explode("words").alias("term")).groupBy("term")
            .agg(F.count(F.lit(1)).alias("review_count"), F.sum("low").alias("low_score_reviews"))
            .crossJoin(F.broadcast(usual))
            .select("term", "review_count", "low_score_reviews", (100 * F.col("low_score_reviews") / F.col("review_count")).alias("low_score_rate_pct"),
                    F.try_divide(share, F.col("usual")).alias("lift")))


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names without case, accents and surrounding white space; null if nothing is left."""
    def plain(name: str | None) -> str | None:
        letters = unicodedata.normalize("NFD", (name or "").strip().lower())
        return "".join(c for c in letters if not unicodedata.combining(c)) or None

    return names.map({name: plain(name) for name in names.unique()})


def places(table: DataFrame, side: str, *keys: str | Column) -> DataFrame:
    """The keys with state and city of each row that has both."""
    state = F.when(F.trim(f"{side}_state") != "", F.col(f"{side}_state"))
    return table.select(*keys, state.alias("state"), plain_name(f"{side}_city").alias("city")).where("state IS NOT NULL AND city IS NOT NULL")


def local_supply(orders: DataFrame, customers: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per place (state and city) with delivered orders or sellers: demand, sellers, and orders served locally.

    An order is local if a seller of the customer's place has a line in it.  Spellings of a city
    that differ in case, accents or surrounding white space are one.
    """
    here = ["state", "city"]
    shops = places(sellers, "seller", "seller_id")
    bought = orders.where("order_status = 'delivered'").select("order_id", "customer_id").join(places(customers, "customer", "customer_id"), "customer_id")
    served = items.select("order_id", "seller_id").distinct().join(shops, "seller_id").select("order_id", *here, F.lit(1).alias("local")).distinct()
    demand = bought.join(served, ["order_id", *here], "left").groupBy(*here).agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.count("local").alias("local_orders"))
    found = demand.join(shops.groupBy(*here).agg(F.count(F.lit(1)).alias("seller_count")), here, "full").fillna(0)
    return found.select(*here, "delivered_orders", "seller_count", "local_orders",
                        F.try_divide(100 * F.col("local_orders"), F.col("delivered_orders")).alias("local_share_pct"))


# DuckDB statements over views named like the raw tables; the tests compare both.
CATEGORY_AFFINITY_SQL = """
WITH bought AS (
  SELECT DISTINCT c.customer_unique_id AS person, p.product_category_name AS category
  FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id JOIN order_items i ON i.order_id = o.order_id
  JOIN products p ON p.product_id = i.product_id
  WHERE o.order_status = 'delivered' AND p.product_category_name IS NOT NULL),
buyers AS (SELECT category, COUNT(*) AS n FROM bought GROUP BY category)
SELECT a.category AS category_a, b.category AS category_b, ANY_VALUE(x.n) AS customers_a, ANY_VALUE(y.n) AS customers_b,
       COUNT(*) AS customers_both,
       COUNT(*) * (SELECT COUNT(DISTINCT person) FROM bought)::DOUBLE / (ANY_VALUE(x.n) * ANY_VALUE(y.n)) AS lift
FROM bought a JOIN bought b ON a.person = b.person AND a.category < b.category
JOIN buyers x ON x.category = a.category JOIN buyers y ON y.category = b.category GROUP BY 1, 2"""

LOW_SCORE_REVIEW_TERMS_SQL = r"""
WITH kept AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY review_id ORDER BY review_creation_date NULLS FIRST,
    order_id NULLS FIRST, review_score NULLS FIRST, review_comment_title NULLS FIRST, review_comment_message NULLS FIRST) AS place
    FROM order_reviews) WHERE place = 1 AND review_score IS NOT NULL),
words AS (
  SELECT DISTINCT review_id, review_score <= 2 AS low,
         lower(UNNEST(regexp_extract_all(concat_ws(' ', review_comment_title, review_comment_message), '\p{L}+'))) AS term
  FROM kept)
SELECT term, COUNT(*) AS review_count, COUNT(*) FILTER (WHERE low) AS low_score_reviews,
       100.0 * COUNT(*) FILTER (WHERE low) / COUNT(*) AS low_score_rate_pct,
       (COUNT(*) FILTER (WHERE low))::DOUBLE / COUNT(*)
         / NULLIF((SELECT AVG(low::INT) FROM (SELECT DISTINCT review_id, low FROM words)), 0) AS lift
FROM words GROUP BY term"""

LOCAL_SELLER_SUPPLY_SQL = """
WITH buyer AS (
  SELECT o.order_id, customer_state AS state, strip_accents(lower(trim(customer_city))) AS city
  FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
  WHERE order_status = 'delivered' AND trim(customer_state) != '' AND trim(customer_city) != ''),
seller AS (
  SELECT seller_id, seller_state AS state, strip_accents(lower(trim(seller_city))) AS city
  FROM sellers WHERE trim(seller_state) != '' AND trim(seller_city) != ''),
demand AS (
  SELECT state, city, COUNT(*) AS orders, COUNT(*) FILTER (WHERE EXISTS (
    SELECT 1 FROM order_items i JOIN seller s ON s.seller_id = i.seller_id
    WHERE i.order_id = b.order_id AND s.state = b.state AND s.city = b.city)) AS local
  FROM buyer b GROUP BY 1, 2),
supply AS (SELECT state, city, COUNT(*) AS sellers FROM seller GROUP BY 1, 2)
SELECT state, city, COALESCE(orders, 0) AS delivered_orders, COALESCE(sellers, 0) AS seller_count,
       COALESCE(local, 0) AS local_orders, 100.0 * local / orders AS local_share_pct
FROM demand FULL JOIN supply USING (state, city)"""
