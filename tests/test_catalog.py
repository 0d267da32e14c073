"""The catalog run on tables built here: outcomes, precedence, file keys,
written records and restarts.  Pages, lists and URLs are made up for the test."""

import json
import os
import re
from datetime import datetime

from pyspark.sql import functions as F

from vitrine.operators.product import RECORD_FIELDS
from vitrine.plans import catalog as K
from vitrine.sources.snapshots import capture_index
from vitrine.sources.url_lists import frontier_with_files

STANDARD = ["final_price", "full_name", "description"]
STRICT = ["original_price", "final_price", "saving_price", "full_name", "description"]
ORIGIN = "https://shop.example"

GOOD = (
    "<html><body><span id='productTitle'>Widget</span><span id='priceblock_ourprice'>₹ 10.00</span>"
    "<span class='priceBlockStrikePriceString'>₹ 12.00</span><span class='priceBlockSavingsString'>₹ 2.00</span>"
    "<div id='feature-bullets'><ul><li><span>b</span></li></ul></div></body></html>"
)
NO_TITLE_BROKEN_TABLE = (
    "<span id='priceblock_ourprice'>₹ 1</span><div id='feature-bullets'><ul></ul></div>"
    "<table id='productDetails_techSpec_section_1'><tr><th class='prodDetSectionEntry'>K</th></tr></table>"
)
BROKEN_REVIEW = GOOD.replace(
    "</body>", "<div class='a-section review'><span class='a-profile-name'>n</span></div></body>"
)
NO_SAVING = GOOD.replace("<span class='priceBlockSavingsString'>₹ 2.00</span>", "")


def url(n):
    return f"{ORIGIN}/item-{n}/dp/B00000000{n}/ref=sr_1_{n}"


def tables(spark):
    profiles = spark.createDataFrame(
        [("mobile", "mobile_urls.json", "mobile", "mob", STANDARD), ("laptop", "laptop_urls.json", "laptop", "lap", STRICT)],
        "category string, list_name string, out_dir string, file_prefix string, required array<string>",
    )
    t0 = datetime(2026, 3, 1)
    lists = spark.createDataFrame(
        [
            (1, "lists/run=1/mobile_urls.json", json.dumps([url(1), url(2), url(3), None, url(1), url(9)]), t0),
            (2, "lists/run=2/laptop_urls.json", json.dumps([url(1), url(4)]), t0),
        ],
        "file_id bigint, path string, body string, written_at timestamp",
    )
    snaps = spark.createDataFrame(
        [
            (10, url(1), datetime(2026, 3, 2), 200, GOOD.replace("10.00", "99.00")),
            (11, url(1), datetime(2026, 3, 3), 200, GOOD),  # the latest usable capture
            (12, url(1), datetime(2026, 3, 4), None, None),  # newer, but no response
            (11, url(1), datetime(2026, 3, 3), 200, GOOD),  # a re-delivered copy
            (20, url(2), datetime(2026, 3, 2), 200, NO_TITLE_BROKEN_TABLE),
            (30, url(3), datetime(2026, 3, 2), 200, BROKEN_REVIEW),
            (40, url(4), datetime(2026, 3, 2), 200, NO_SAVING),
        ],
        "snapshot_id bigint, url string, captured_at timestamp, http_status int, html string",
    )
    return profiles, lists, snaps


def records(spark):
    profiles, lists, snaps = tables(spark)
    return K.catalog_records(frontier_with_files(lists, profiles), snaps, profiles)


def test_outcomes_and_precedence(spark):
    got = {(r.file_id, r.position): (r.status, r.reason, r.snapshot_id, r.final_price) for r in records(spark).collect()}
    assert got == {
        (1, 1): ("ok", None, 11, "₹ 10.00"),
        (1, 2): ("rejected", "full_name", 20, "₹ 1"),  # the gate comes before the broken table
        (1, 3): ("error", "reviews", 30, "₹ 10.00"),
        (1, 4): ("missing_page", None, None, None),  # a null entry
        (1, 5): ("ok", None, 11, "₹ 10.00"),  # a repeated URL is processed again
        (1, 6): ("missing_page", None, None, None),  # never captured
        (2, 1): ("ok", None, 11, "₹ 10.00"),
        (2, 2): ("rejected", "saving_price", 40, "₹ 10.00"),  # strict gate
    }


def test_the_stored_index_chooses_the_same_captures(spark, tmp_path):
    profiles, lists, snaps = tables(spark)
    for name, table in {"pages": snaps, "index": capture_index(snaps.withColumn("received_at", F.col("captured_at")))}.items():
        table.write.parquet(f"{tmp_path}/{name}")
    pages, index = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("pages", "index"))
    frontier = frontier_with_files(lists, profiles)
    got = K.catalog_records(frontier, pages, profiles, index=index)
    assert sorted(map(str, got.collect())) == sorted(map(str, records(spark).collect()))
    scans = [line for line in K.attach_pages(frontier, index)._jdf.queryExecution().toString().splitlines() if "ReadSchema" in line]
    assert scans and not any("html:string" in line for line in scans)


def test_file_keys_leave_gaps(spark):
    keys = {(r.file_id, r.position): r.file_key for r in records(spark).collect()}
    assert keys[(1, 3)] == "lists/run=1/mobile/mob-3.json"
    assert keys[(2, 2)] == "lists/run=2/laptop/lap-2.json"


def test_report(spark):
    rep = {r.file_id: tuple(r)[1:] for r in K.run_report(records(spark)).collect()}
    assert rep[1] == ("mobile", 6, 2, 1, 1, 2, 3)
    assert rep[2] == ("laptop", 2, 1, 1, 0, 0, None)


def test_written_records_omit_absent_fields(spark, tmp_path):
    out = str(tmp_path / "products")
    rec = records(spark).select(*K.RECORD_COLUMNS)
    K.write_products(rec, out)
    back = {(r.file_id, r.position): r.keys for r in K.read_written_keys(spark, out).collect()}
    assert set(back) == {(1, 1), (1, 5), (2, 1)}
    assert back[(1, 1)] == [
        "originalPrice", "finalPrice", "savingPrice", "fullName", "description",
        "technicalDetails", "additionalDetails", "reviewArr", "imageArr",
    ]  # no rating block, so totalRating is omitted; empty arrays are written
    # Rewriting one category replaces it and leaves the other alone.
    K.write_products(rec.where(F.col("category") == "laptop").where(F.col("position") == 99), out)
    assert {c for c in os.listdir(out) if c.startswith("category=")} == {"category=mobile", "category=laptop"}


def test_resume_after_any_stop_equals_a_full_run(spark, tmp_path):
    profiles, lists, snaps = tables(spark)
    frontier = frontier_with_files(lists, profiles)
    want = sorted((r.file_id, r.position, r.status, r.reason) for r in records(spark).collect())
    for stop, keep in enumerate([F.lit(False), F.col("file_id") == 1, F.col("position") <= 2, F.lit(True)]):
        out = str(tmp_path / f"run{stop}")
        K.resume_catalog(spark, frontier.where(keep), snaps, profiles, out)  # the stopped run
        K.resume_catalog(spark, frontier, snaps, profiles, out)
        assert K.resume_catalog(spark, frontier, snaps, profiles, out) == 0  # a finished run writes nothing
        got = sorted(tuple(r) for r in K.read_outcomes(spark, out).collect())
        assert got == want


def test_only_the_profiles_are_broadcast(spark):
    profiles, lists, snaps = tables(spark)
    records = K.build_catalog(lists, snaps, profiles)
    plan = records._jdf.queryExecution().executedPlan().toString()
    keys = [line.split("BroadcastHashJoin ")[1].split("#")[0] for line in plan.splitlines() if "BroadcastHashJoin " in line]
    assert "[url" not in keys and "[page" not in keys and "SortMergeJoin [page" in plan
    assert records.count() == 8


def test_outcomes_alone_move_no_fields(spark):
    profiles, lists, snaps = tables(spark)
    frontier, outcome = frontier_with_files(lists, profiles), ["file_id", "position", "status", "reason"]
    # The index names capture 11, whose page is gone: such an entry lacks every field.
    index = capture_index(snaps.withColumn("received_at", F.col("captured_at")))
    for pages, known in ((snaps, None), (snaps.where("snapshot_id != 11"), index)):
        got = K.catalog_records(frontier, pages, profiles, index=known, outcomes_only=True).select(outcome)
        want = K.catalog_records(frontier, pages, profiles, index=known).select(outcome)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
        moved = set(re.findall(r"first\((\w+)#", got._jdf.queryExecution().optimizedPlan().toString()))
        assert "missing" in moved and not moved & set(RECORD_FIELDS)
