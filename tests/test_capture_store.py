"""The stored table of capture records, on pages made up for the test."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from test_catalog import BROKEN_REVIEW, GOOD, NO_SAVING, tables, url
from vitrine.operators.product import RECORD_FIELDS
from vitrine.plans import capture_store as S
from vitrine.plans.captures import parsed_captures
from vitrine.plans.catalog import build_catalog, stored_catalog
from vitrine.sources.url_lists import frontier_with_files

OTHER = GOOD.replace("10.00", "11.00")


def captures(spark):
    """Three days of arrival: pages come back unchanged, changed, changed back, and under another URL."""
    rows = [
        (1, url(1), 1, 1, GOOD),
        (2, url(1), 1, 1, GOOD),
        (3, url(1), 2, 2, OTHER),
        (4, url(1), 1, 2, GOOD),  # late, and as before
        (5, url(2), 2, 2, GOOD),  # the same page elsewhere is a page of its own
        (5, url(2), 2, 2, GOOD),  # delivered again
        (6, url(3), 2, 2, None),
        (7, url(1), 3, 4, OTHER),
        (8, url(3), 3, 4, BROKEN_REVIEW),
        (9, url(4), 3, 4, NO_SAVING),
    ]
    rows = [(i, u, datetime(2026, 3, taken, i), datetime(2026, 3, arrived, 12), 200, html) for i, u, taken, arrived, html in rows]
    schema = "snapshot_id bigint, url string, captured_at timestamp, received_at timestamp, http_status int, html string"
    return spark.createDataFrame(rows, schema)


@pytest.fixture
def parsed(monkeypatch):
    """The ids of all pages that were handed to extraction."""
    ids = []

    def count(pages, *args, **options):
        ids.extend(r.snapshot_id for r in pages.select("snapshot_id").distinct().collect())
        return parse(pages, *args, **options)

    parse = S.parse_product_pages
    monkeypatch.setattr(S, "parse_product_pages", count)
    return ids


@pytest.mark.parametrize("days_at_once", [1, 2, 31])
def test_each_page_is_extracted_once(spark, tmp_path, parsed, days_at_once):
    table, snapshots = str(tmp_path), captures(spark)
    S.take_in(snapshots, table, days_at_once)
    got = S.capture_records(spark, table)
    assert {r.snapshot_id: r.extracted_from for r in got.collect()} == {1: 1, 2: 1, 3: 3, 4: 1, 5: 5, 7: 3, 8: 8, 9: 9}
    assert sorted(parsed) == [1, 3, 5, 8, 9]
    columns = ["snapshot_id", "url", "captured_at", *RECORD_FIELDS]
    want = sorted(map(str, parsed_captures(snapshots).select(columns).collect()))
    assert sorted(map(str, got.select(columns).collect())) == want


def test_days_are_taken_in_once_and_completed_after_a_stop(spark, tmp_path, parsed):
    table, snapshots = str(tmp_path), captures(spark)
    S.take_in(snapshots.where("day(received_at) < 4"), table)
    before = sorted(map(str, S.capture_records(spark, table).collect()))
    S.take_in(snapshots.where("day(received_at) < 4"), table)
    assert sorted(map(str, S.capture_records(spark, table).collect())) == before and sorted(parsed) == [1, 3, 5]
    # A run that stops before it notes its days leaves rows that do not count, and that the next run replaces.
    days = S.days_taken_in(spark, table)
    S._extend(snapshots, table, days, [datetime(2026, 3, 4).date()], None)
    assert sorted(map(str, S.capture_records(spark, table).collect())) == before
    S.take_in(snapshots, table)
    assert S.capture_records(spark, table).count() == 8 and len(S.days_taken_in(spark, table)) == 3


def test_catalog_from_stored_records_reads_no_pages(spark, tmp_path, parsed):
    profiles, lists, _ = tables(spark)
    snapshots, frontier = captures(spark), frontier_with_files(lists, profiles)
    S.take_in(snapshots, str(tmp_path))
    done = len(parsed)
    got = stored_catalog(frontier, profiles, str(tmp_path))
    assert sorted(map(str, got.collect())) == sorted(map(str, build_catalog(lists, snapshots, profiles).collect()))
    assert len(parsed) == done and "html:string" not in got._jdf.queryExecution().toString()


def test_without_captures_there_are_no_records(spark, tmp_path):
    S.take_in(captures(spark).limit(0), str(tmp_path))
    assert S.capture_records(spark, str(tmp_path)).count() == 0


def test_pages_are_hashed_once_however_many_days_wait(spark, tmp_path, monkeypatch):
    hashed, index = spark.sparkContext.accumulator(0), S.capture_index
    counted = F.udf(lambda i: hashed.add(1) or i, "bigint").asNondeterministic()
    monkeypatch.setattr(S, "capture_index", lambda pages: index(pages.withColumn("snapshot_id", counted("snapshot_id"))))
    captures(spark).write.parquet(f"{tmp_path}/snapshots")
    S.take_in(spark.read.parquet(f"{tmp_path}/snapshots"), f"{tmp_path}/table", days_at_once=1)
    assert hashed.value == 9  # every row that has a page
