"""Late captures, replayed days, emptied categories, and values at the edge of their rules."""

from datetime import date, datetime

from pyspark.sql import functions as F

from vitrine.functions.dates import utc_day
from vitrine.functions.urls import resolve
from vitrine.plans.captures import merge_current_products
from vitrine.plans.catalog import RECORD_COLUMNS, read_written_keys, write_products

from test_catalog import records
from test_current_products import ROWS, SCHEMA


def test_replaying_one_day_keeps_the_other_days_products(spark, tmp_path):
    parsed = spark.createDataFrame(ROWS, SCHEMA)
    table = str(tmp_path / "current")
    first = sorted(map(str, merge_current_products(spark, parsed, table).collect()))
    again = merge_current_products(spark, parsed.where(F.to_date("received_at") == "2026-03-02"), table)
    assert sorted(map(str, again.collect())) == first


def test_a_category_without_accepted_records_loses_its_old_ones(spark, tmp_path):
    out = str(tmp_path / "products")
    rec = records(spark).select(*RECORD_COLUMNS)
    write_products(rec, out)
    rejected = rec.where("category = 'laptop'").withColumn("status", F.lit("rejected"))
    write_products(rejected, out)
    assert {r.category for r in read_written_keys(spark, out).collect()} == {"mobile"}


def test_dot_segments_are_carried_out(spark):
    base = "https://shop.example/a/b/page.html?q=1"
    cases = {"../x.jpg": "/a/x.jpg", "./x.jpg": "/a/b/x.jpg", "../../../x.jpg": "/x.jpg", "/c/../d/./e?f=../g": "/d/e?f=../g", "..": "/a/", "y.jpg": "/a/b/y.jpg", " \n/z z.jpg\t ": "/z z.jpg"}
    rows = spark.createDataFrame([(r,) for r in cases], "ref string").select("ref", resolve(F.col("ref"), F.lit(base)).alias("url"))
    assert {r.ref: r.url for r in rows.collect()} == {k: f"https://shop.example{v}" for k, v in cases.items()}


def test_days_are_utc_days_in_any_session(spark):
    row = spark.sql("select timestamp '2026-03-02 01:30:00 UTC' as t").select(utc_day("t").alias("day"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert row.first().day == date(2026, 3, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
