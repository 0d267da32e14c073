"""Changes between two catalog runs, on lists and pages made up for the test."""

import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from test_catalog import GOOD, NO_SAVING, STANDARD, STRICT, url
from vitrine.operators.product import RECORD_FIELDS
from vitrine.plans.catalog import build_catalog
from vitrine.plans.catalog_diff import apply_changes, changed_records, write_changes


def test_the_feed_turns_the_earlier_run_into_the_later_one(spark, tmp_path):
    since = datetime(2026, 6, 1, tzinfo=timezone.utc)
    before, after = datetime(2026, 5, 1), datetime(2026, 6, 2)
    profiles = spark.createDataFrame(
        [("mobile", "mobile_urls.json", "mobile", "mob", STANDARD), ("laptop", "laptop_urls.json", "laptop", "lap", STRICT)],
        "category string, list_name string, out_dir string, file_prefix string, required array<string>",
    )
    lists = spark.createDataFrame(
        [
            (1, "lists/run=1/mobile_urls.json", json.dumps([url(1), url(2), url(3), url(5), None]), before),
            (2, "lists/run=1/laptop_urls.json", json.dumps([url(1), url(4)]), before),
            (3, "lists/run=2/mobile_urls.json", json.dumps([url(1)]), after),
        ],
        "file_id bigint, path string, body string, written_at timestamp",
    )
    renamed = GOOD.replace("Widget", "Gadget").replace("10.00", "9.00")
    captures = [
        (1, url(1), before, GOOD), (2, url(1), after, renamed),  # changed
        (3, url(2), before, GOOD), (4, url(2), after, GOOD),  # a newer capture of the same page
        (5, url(3), after, GOOD),  # added
        (6, url(4), before, GOOD), (7, url(4), after, NO_SAVING),  # removed: laptops need the saving
        (8, url(5), before, GOOD),
    ]
    snapshots = spark.createDataFrame([(i, u, t, t, 200, h) for i, u, t, h in captures], "snapshot_id bigint, url string, captured_at timestamp, received_at timestamp, http_status int, html string")
    changes = changed_records(lists, snapshots, profiles, since)
    got = {(r.file_id, r.position): (r.change, r.fields, r.previous_snapshot_id, r.snapshot_id, r.file_key) for r in changes.collect()}
    assert got == {
        (1, 1): ("changed", ["final_price", "full_name"], 1, 2, "lists/run=1/mobile/mob-1.json"),
        (1, 3): ("added", [], None, 5, "lists/run=1/mobile/mob-3.json"),
        (2, 1): ("changed", ["final_price", "full_name"], 1, 2, "lists/run=1/laptop/lap-1.json"),
        (2, 2): ("removed", [], 6, None, "lists/run=1/laptop/lap-2.json"),
        (3, 1): ("added", [], None, 2, "lists/run=2/mobile/mob-1.json"),
    }
    columns = ["file_id", "position", "category", "file_key", *RECORD_FIELDS]
    earlier = build_catalog(lists.where(F.col("written_at") < since), snapshots.where(F.col("received_at") < since), profiles)
    later = build_catalog(lists, snapshots, profiles)
    earlier, later = (run.where("status = 'ok'").select(columns) for run in (earlier, later))
    assert sorted(map(str, apply_changes(earlier, changes).collect())) == sorted(map(str, later.collect()))
    write_changes(changes, str(tmp_path))
    assert spark.read.json(f"{tmp_path}/records").count() == 4
    assert [r.file_key for r in spark.read.parquet(f"{tmp_path}/removed").collect()] == ["lists/run=1/laptop/lap-2.json"]
