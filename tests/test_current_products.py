"""Day-by-day merging of the current-products table on captures made up for the test."""

from datetime import datetime

from vitrine.plans.captures import merge_current, merge_current_products, merged_current_products

ROWS = [
    # snapshot_id, url, captured_at, received_at, full_name, final_price
    (1, "https://shop.example/a/dp/B000000001/ref=sr_1_1", datetime(2026, 3, 1), datetime(2026, 3, 1), "A", "₹ 1"),
    (2, "https://shop.example/a/dp/B000000001/ref=sr_1_2", datetime(2026, 3, 3), datetime(2026, 3, 3), "A2", "₹ 2"),
    # captured before #2 but arriving two days later: must not replace it
    (3, "https://shop.example/a/dp/B000000001/ref=sr_1_1", datetime(2026, 3, 2), datetime(2026, 3, 5), "A-old", "₹ 3"),
    (4, "https://shop.example/b/dp/B000000002/ref=sr_1_1", datetime(2026, 3, 2), datetime(2026, 3, 2), None, None),
    (5, "https://shop.example/other-shape", datetime(2026, 3, 2), datetime(2026, 3, 2), "X", "₹ 9"),
]
SCHEMA = "snapshot_id bigint, url string, captured_at timestamp, received_at timestamp, full_name string, final_price string"


def test_daily_merge_equals_one_fold_and_replays_are_idempotent(spark, tmp_path):
    parsed = spark.createDataFrame(ROWS, SCHEMA)
    cols = ["product_id", "snapshot_id", "url", "captured_at", "full_name", "final_price"]
    daily = merge_current_products(spark, parsed, str(tmp_path / "current"))
    want = sorted(tuple(r) for r in merged_current_products(parsed).select(cols).collect())
    assert sorted(tuple(r) for r in daily.select(cols).collect()) == want
    assert {r.product_id: r.snapshot_id for r in daily.collect()} == {"B000000001": 2, "B000000002": 4}
    late_day = parsed.where(parsed.received_at >= datetime(2026, 3, 5)).selectExpr(
        "'B000000001' AS product_id", *cols[1:]
    )
    replayed = merge_current(daily, late_day)
    assert sorted(tuple(r) for r in replayed.select(cols).collect()) == want


def test_pages_are_read_once_for_all_days(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(i, f"https://shop.example/x/dp/B00000000{i}", datetime(2026, 3, i + 1), datetime(2026, 3, i + 1), "t", "1") for i in range(4)]
    captures = spark.createDataFrame(rows, "snapshot_id long, url string, captured_at timestamp, received_at timestamp, full_name string, final_price string")
    assert merge_current_products(spark, captures.mapInArrow(counted, captures.schema), str(tmp_path / "current")).count() == 4
    assert read.value == 4
