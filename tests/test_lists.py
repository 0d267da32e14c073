"""URL list ingestion and export on lists built here, with odd entries.

The lists and URLs are made up for the test."""

import json
import os

from pyspark.sql import functions as F

from vitrine.plans.lists import slice_frontier
from vitrine.sources.url_lists import ingest_url_lists, write_url_lists

PROFILES = [
    ("mobile", "mobile_urls.json", "mobile", "mobile"),
    ("laptop", "laptop_urls.json", "laptop", "laptop"),
]


def profiles(spark):
    return spark.createDataFrame(PROFILES, "category string, list_name string, out_dir string, file_prefix string")


def files(spark, rows):
    return spark.createDataFrame(
        [(i, p, b, None) for i, p, b in rows], "file_id bigint, path string, body string, written_at timestamp"
    )


def frontier_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_keeps_order_nulls_and_repeats(spark):
    pretty = '[\n  "a",\n  null,\n  "a"\n]'
    rows = [
        (1, "lists/run=1/mobile_urls.json", pretty),
        (2, "lists/run=2/laptop_urls.json", '["a", null, "a"]'),
        (2, "lists/run=2/laptop_urls.json", '["a", null, "a"]'),  # delivered twice
        (3, "lists/run=3/Mobile_urls.json", '["x"]'),  # wrongly cased name
        (4, "lists/run=4/mobile_urls.json", '["x", "y"'),  # truncated
        (5, "lists/run=5/mobile_urls.json", '["x", 3]'),  # not all strings
        (6, "lists/run=6/mobile_urls.json", "[]"),
        (7, "lists/run=7/mobile_urls.json", '{"a": 1}'),
        (8, "lists/run=8/mobile_urls.json", '["a"] x'),  # text after the array
        (9, "lists/run=9/mobile_urls.json", '["a"], ["b"]'),
        (10, "lists/run=10/mobile_urls.json", '["a"]] x'),
        (11, "lists/run=11/mobile_urls.json", "null"),
        (12, "lists/run=12/mobile_urls.json", None),
        (13, "lists/run=13/mobile_urls.json", '[["a"]]'),
    ]
    frontier, quarantine = ingest_url_lists(files(spark, rows), profiles(spark))
    assert frontier_rows(frontier) == [
        (1, 1, "mobile", "a"), (1, 2, "mobile", None), (1, 3, "mobile", "a"),
        (2, 1, "laptop", "a"), (2, 2, "laptop", None), (2, 3, "laptop", "a"),
    ]
    assert sorted((r.file_id, r.reason) for r in quarantine.collect()) == [
        (3, "unknown_list"), (4, "bad_json"), (5, "bad_json"), (7, "bad_json"),
        (8, "bad_json"), (9, "bad_json"), (10, "bad_json"),
        (11, "bad_json"), (12, "bad_json"), (13, "bad_json"),
    ]


def test_export_round_trip(spark, tmp_path):
    rows = [
        (1, "lists/run=1/mobile_urls.json", '["https://shop.example/a", null, "https://shop.example/a"]'),
        (2, "lists/run=2/laptop_urls.json", '["https://shop.example/b?x=\\"q\\"", "ü"]'),
    ]
    frontier, _ = ingest_url_lists(files(spark, rows), profiles(spark))
    out = str(tmp_path / "lists")
    write_url_lists(frontier, profiles(spark), out)
    written = []
    for root, _, names in os.walk(out):
        for n in names:
            if n.endswith(".json"):
                fid = int(root.rsplit("file_id=", 1)[1])
                body = open(os.path.join(root, n)).read().strip()
                json.loads(body)
                written.append((fid, f"lists/run=x/{n}", body))
    again, bad = ingest_url_lists(files(spark, written), profiles(spark))
    assert bad.count() == 0
    assert frontier_rows(again) == frontier_rows(frontier)


def test_slice_renumbers_from_one(spark):
    df = spark.createDataFrame([(1, p, f"u{p}") for p in range(1, 6)], "file_id bigint, position bigint, url string")
    got = slice_frontier(df, 1, 2).collect()
    assert [tuple(r) for r in got] == [(1, 1, "u2")]
    assert slice_frontier(df, 10, 20).count() == 0
    assert slice_frontier(df.withColumn("url", F.lit(None).cast("string")), 0, 1).count() == 1
