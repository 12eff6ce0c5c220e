"""Loading CSV extracts: quoting, line breaks, nulls, exact values, missing and broken files.

All rows here are made up for the test.
"""

import datetime as dt
from decimal import Decimal

from lifecart.sources.csv_tables import load_and_profile, load_csv_tables, read_csv_table

REVIEWS = ('review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,'
           'review_answer_timestamp\n'
           '007,o1,5," two ""quoted"", words ","line one\nline two\r\nback\\slash",2023-01-02T03:04:05.678901,\n'
           'NA,o1,,"",é😀,2023-01-02 03:04:05,\n')


def test_fields_arrive_unchanged(spark, tmp_path):
    (tmp_path / "order_reviews.csv").write_bytes(REVIEWS.encode())
    at = dt.datetime(2023, 1, 2, 3, 4, 5)
    assert [tuple(r) for r in read_csv_table(spark, str(tmp_path), "order_reviews").collect()] == [
        ("007", "o1", 5, ' two "quoted", words ', "line one\nline two\r\nback\\slash", at.replace(microsecond=678901), None),
        ("NA", "o1", None, None, "é😀", at, None)]


def test_one_bad_table_does_not_stop_the_others(spark, tmp_path):
    (tmp_path / "order_payments.csv").write_text(
        "order_id,payment_sequential,payment_type,payment_installments,payment_value\na,1,card,1,0.10\na,1,card,1,0.10\n")
    (tmp_path / "sellers.csv").write_text("seller_id,seller_zip_code_prefix,seller_city,seller_state\n")
    (tmp_path / "order_items.csv").write_text(
        "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\na,first,p,s,,1,1\n")
    report = load_csv_tables(spark, str(tmp_path), str(tmp_path / "stored"),
                             ("customers", "order_items", "order_payments", "sellers"))
    assert [tuple(r) for r in report.collect()] == [
        ("customers", None, "missing"), ("order_items", None, "failed"), ("order_payments", 2, "ok"), ("sellers", 0, "ok")]
    assert spark.read.parquet(str(tmp_path / "stored" / "order_payments")).first().payment_value == Decimal("0.10")
    profile = {(r[0], r[1]): tuple(r[2:]) for r in load_and_profile(spark, str(tmp_path), str(tmp_path / "again")).collect()}
    assert len(profile) == 9
    assert profile["order_payments", "payment_type"] == (2, 0, 1, 8)
    assert profile["order_payments", "payment_value"] == (2, 0, 1, None)
    assert profile["sellers", "seller_city"] == (0, 0, 0, 0)
