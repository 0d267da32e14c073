"""Per-capture jobs over product snapshots: fields, raw extraction, checks and prices.

Every job here reads each distinct usable capture once through the product
pass; copies (rows sharing a ``snapshot_id``) are removed after the pass, on
the compact extracted rows rather than on the HTML."""

from __future__ import annotations

from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import utc_day
from vitrine.functions.prices import AMOUNT_TYPE, amount, rating_count, stars
from vitrine.functions.text import clean_text
from vitrine.functions.urls import product_id
from vitrine.operators.extract import EXISTS, Rule, extract
from vitrine.operators.product import RECORD_FIELDS, ProductRules, parse_product_pages
from vitrine.operators.sequence import previous_in_sequence, running_max_exceeds
from vitrine.session import cut_lineage, spread
from vitrine.sources.snapshots import snapshot_checks


def parsed_captures(snapshots: DataFrame, rules: ProductRules | None = None) -> DataFrame:
    """One row per distinct capture with HTML: ids, times and the product fields."""
    pages = snapshots.where(F.col("html").isNotNull()).select(
        "snapshot_id", "url", "captured_at", "received_at", "http_status", "html"
    )
    return parse_product_pages(pages, rules).dropDuplicates(["snapshot_id"])


def field_table(snapshots: DataFrame, field: str, broken: str | None = None) -> DataFrame:
    """``snapshot_id, <field>[, broken]`` for every distinct capture with HTML."""
    p = parsed_captures(snapshots)
    cols = ["snapshot_id", field]
    if broken:
        cols.append(F.col(broken).alias("broken"))
    return p.select(*cols)


# -- raw rule extraction ------------------------------------------------------


def _rule_pass(snapshots: DataFrame, rules: list) -> DataFrame:
    pages = snapshots.where(F.col("html").isNotNull()).select("snapshot_id", "html")
    return extract(spread(pages), rules, keep=["snapshot_id"]).dropDuplicates(["snapshot_id"])


def _attr_default(rule: Rule, v):
    # An attribute read gives '' when the matched element lacks the attribute.
    return F.coalesce(v, F.lit("")) if rule.mode.startswith("attr:") else v


def extract_first(snapshots: DataFrame, rules: list) -> DataFrame:
    """``snapshot_id, rule_id, field, value``: the first match's raw value per rule."""
    scalar = [r for r in rules if r.row_selector is None and r.category is None]
    ex = _rule_pass(snapshots, scalar)
    items = []
    for r in scalar:
        vals = F.col("x")[r.column]
        first = F.when(F.size(vals) > 0, _attr_default(r, F.get(vals, 0)))
        items.append(F.struct(F.lit(r.rule_id).cast("bigint").alias("rule_id"), F.lit(r.field).alias("field"), first.alias("value")))
    return ex.select("snapshot_id", F.inline(F.array(*items)))


def extract_all(snapshots: DataFrame, rules: list) -> DataFrame:
    """``snapshot_id, rule_id, field, values``: every match's raw value in document order."""
    scalar = [r for r in rules if r.row_selector is None and r.category is None]
    ex = _rule_pass(snapshots, scalar)
    items = []
    for r in scalar:
        vals = F.col("x")[r.column]
        if r.mode.startswith("attr:"):
            vals = F.transform(vals, lambda v: F.coalesce(v, F.lit("")))
        items.append(F.struct(F.lit(r.rule_id).cast("bigint").alias("rule_id"), F.lit(r.field).alias("field"), vals.alias("values")))
    return ex.select("snapshot_id", F.inline(F.array(*items)))


def extract_records(snapshots: DataFrame, rules: list) -> DataFrame:
    """``snapshot_id, record, idx, name, value``: one row per row element and record field."""
    rec = [r for r in rules if r.row_selector is not None and r.category is None]
    ex = _rule_pass(snapshots, rec)
    items = [
        F.struct(
            F.lit(r.field.split(".", 1)[0]).alias("record"),
            F.lit(r.field.split(".", 1)[-1]).alias("name"),
            F.col("x")[r.column].alias("vals"),
        )
        for r in rec
    ]
    per_rule = ex.select("snapshot_id", F.inline(F.array(*items)))
    return per_rule.select(
        "snapshot_id", "record", F.posexplode("vals").alias("pos", "value"), "name"
    ).select(
        "snapshot_id", "record", (F.col("pos") + 1).cast("int").alias("idx"), "name", "value"
    )


def rule_match_rates(snapshots: DataFrame, rules: list) -> DataFrame:
    """``rule_id, day, field, n_pages, n_matched, match_rate``: the share of each day's pages on which a rule finds an element.

    Only whether the selector matches is looked up, not the values.  Captures with an HTTP error don't count;
    a day on which a rule finds nothing stays, with a rate of 0."""
    answered = snapshots.where(F.col("html").isNotNull() & (F.coalesce("http_status", F.lit(200)) == 200))
    marks = [replace(rule, mode=EXISTS) for rule in rules]
    found = extract(spread(answered.select("snapshot_id", "captured_at", "html")), marks).dropDuplicates(["snapshot_id"])
    matched = [F.count_if(F.size(F.col("x")[m.column]) > 0).alias(m.column) for m in marks]
    daily = found.groupBy(utc_day("captured_at").alias("day")).agg(F.count(F.lit(1)).alias("n_pages"), *matched)
    each = [F.struct(F.lit(m.rule_id).cast("bigint").alias("rule_id"), F.lit(m.field).alias("field"), F.col(m.column).alias("n_matched")) for m in marks]
    rates = daily.select("day", "n_pages", F.inline(F.array(*each)))
    return rates.select("rule_id", "day", "field", "n_pages", "n_matched", (F.col("n_matched") / F.col("n_pages")).alias("match_rate"))


def clean_title(snapshots: DataFrame) -> DataFrame:
    """``snapshot_id, raw, cleaned`` for the title element's text."""
    rule = Rule(104, "full_name", "#productTitle", "text")
    ex = _rule_pass(snapshots, [rule])
    raw = F.get(F.col("x")[rule.column], 0)
    return ex.select("snapshot_id", raw.alias("raw"), clean_text(raw).alias("cleaned"))


# -- usability ---------------------------------------------------------------


def validate_snapshots(snapshots: DataFrame, origin: str, rules: ProductRules | None = None) -> DataFrame:
    """``snapshot_id, url, usable, reason, copies`` for every distinct capture.

    Reasons, first match: no_response, http_error, truncated, no_product, bad_url."""
    pr = rules or ProductRules()
    marks = [
        Rule(-11, "title", pr.by_field["full_name"].selector, EXISTS),
        Rule(-12, "our", pr.by_field["final_price"].selector, EXISTS),
        Rule(-13, "deal", pr.by_field["final_price_deal"].selector, EXISTS),
    ]
    trimmed = F.rtrim(F.col("html"), F.lit(" \t\n\r\f"))
    pages = snapshots.select(
        "snapshot_id",
        "url",
        "captured_at",
        "http_status",
        F.col("html").isNotNull().alias("html_present"),
        F.lower(F.right(trimmed, F.lit(7))).alias("html_tail"),
        F.when(F.col("html").isNotNull(), F.col("html")).alias("html"),
    )
    ex = extract(spread(pages), marks, keep=[c for c in pages.columns if c != "html"])
    has = (F.size(F.col("x")[marks[0].column]) > 0) | (F.size(F.col("x")[marks[1].column]) > 0) | (
        F.size(F.col("x")[marks[2].column]) > 0
    )
    checked = ex.withColumn("has_product_markup", F.coalesce(has, F.lit(False))).withColumn(
        "reason", snapshot_checks(ex, origin)
    )
    return checked.groupBy("snapshot_id").agg(
        F.first("url").alias("url"),
        F.first("captured_at").alias("captured_at"),
        F.first("reason").alias("reason"),
        F.count(F.lit(1)).cast("int").alias("copies"),
    ).select("snapshot_id", "url", F.col("reason").isNull().alias("usable"), "reason", "copies", "captured_at")


def write_validated(snapshots: DataFrame, checks: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Usable captures, one per snapshot_id, to ``clean_path``; the rest, with reasons,
    to ``quarantine_path``."""
    usable = snapshots.join(checks.where("usable").select("snapshot_id", "copies"), "snapshot_id")
    # Only captures that were delivered again need their copies removed.
    repeated = usable.where("copies > 1").dropDuplicates(["snapshot_id"])
    usable.where("copies = 1").unionByName(repeated).drop("copies").write.mode("overwrite").parquet(clean_path)
    checks.where(~F.col("usable")).select("snapshot_id", "url", "reason", "copies").write.mode(
        "overwrite"
    ).parquet(quarantine_path)


def capture_failure_rates(checks: DataFrame) -> DataFrame:
    """Daily counts of failed captures by reason and the failure share (bad_url excluded)."""
    r = F.col("reason")
    day = utc_day("captured_at")
    failures = ("no_response", "http_error", "truncated", "no_product")
    agg = checks.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_captures"),
        *[F.count_if(r == x).alias(f"n_{x}") for x in failures],
    )
    total = sum((F.col(f"n_{x}") for x in failures), F.lit(0))
    return agg.select(
        "day",
        "n_captures",
        "n_no_response",
        "n_http_error",
        "n_truncated",
        "n_no_product",
        (total / F.col("n_captures")).cast("double").alias("failure_rate"),
    )


# -- prices and ratings ------------------------------------------------------


def typed_prices(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "snapshot_id",
        amount(F.col("original_price")).alias("original_amount"),
        amount(F.col("final_price")).alias("final_amount"),
        amount(F.col("saving_price")).alias("saving_amount"),
    )


def typed_ratings(parsed: DataFrame) -> DataFrame:
    t = F.col("total_rating")
    return parsed.select(
        "snapshot_id",
        stars(t).alias("stars"),
        rating_count(t).alias("n_ratings"),
    )


def discount_consistency(parsed: DataFrame) -> DataFrame:
    tp = typed_prices(parsed).where(
        F.col("original_amount").isNotNull()
        & F.col("final_amount").isNotNull()
        & F.col("saving_amount").isNotNull()
    )
    computed = (F.col("original_amount") - F.col("final_amount")).cast("decimal(15,2)")
    diff = (F.col("saving_amount") - F.col("computed")).cast("decimal(15,2)")
    return (
        tp.withColumn("computed", computed)
        .withColumn("diff", diff)
        .select("snapshot_id", "computed", "diff", (F.col("diff") == 0).alias("consistent"))
    )


def priced_captures(parsed: DataFrame) -> DataFrame:
    """Captures with a product id and a typed selling price."""
    return parsed.select(
        "snapshot_id",
        "captured_at",
        product_id("url").alias("product_id"),
        amount(F.col("final_price")).alias("amount"),
    ).where(F.col("product_id").isNotNull() & F.col("amount").isNotNull())


def price_history(parsed: DataFrame) -> DataFrame:
    """Daily last, min and max selling price per product, under any of its URLs."""
    p = priced_captures(parsed)
    last = F.max(F.struct("captured_at", "snapshot_id", "amount"))
    return p.groupBy("product_id", utc_day("captured_at").alias("day")).agg(
        last["amount"].alias("last_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.count(F.lit(1)).alias("n_captures"),
    )


def price_change_events(parsed: DataFrame) -> DataFrame:
    """Each change of a product's selling price from its previous capture."""
    p = priced_captures(parsed)
    seq = previous_in_sequence(
        p,
        keys=["product_id"],
        order=["captured_at", "snapshot_id"],
        carry=["amount"],
        bucket=utc_day("captured_at"),
    )
    changed = seq.where(F.col("prev_amount").isNotNull() & (F.col("prev_amount") != F.col("amount")))
    return changed.select(
        "product_id",
        "snapshot_id",
        "captured_at",
        F.col("prev_amount").cast(AMOUNT_TYPE).alias("old_amount"),
        F.col("amount").cast(AMOUNT_TYPE).alias("new_amount"),
        (F.lit(100.0) * (F.col("amount") - F.col("prev_amount")).cast("double") / F.col("prev_amount").cast("double")).alias(
            "change_pct"
        ),
    )


# -- capture history ---------------------------------------------------------


def capture_field_changes(parsed: DataFrame) -> DataFrame:
    """Fields that differ from the previous usable capture of the same URL."""
    seq = previous_in_sequence(
        parsed.select("url", "captured_at", "snapshot_id", *RECORD_FIELDS),
        keys=["url"],
        order=["captured_at", "snapshot_id"],
        carry=list(RECORD_FIELDS),
        bucket=utc_day("captured_at"),
    )
    items = [
        F.struct(F.lit(f).alias("field"), (~F.col(f).eqNullSafe(F.col("prev_" + f))).alias("changed"))
        for f in RECORD_FIELDS
    ]
    return (
        seq.where(F.col("prev_snapshot_id").isNotNull())
        .select("url", "snapshot_id", F.col("prev_snapshot_id").alias("previous_snapshot_id"), F.inline(F.array(*items)))
        .where("changed")
        .drop("changed")
    )


def late_arrivals_report(snapshots: DataFrame) -> DataFrame:
    """Per capture day: captures, late ones (over an hour), the largest lag and how many
    arrived after a newer capture had already arrived."""
    d = snapshots.select("snapshot_id", "captured_at", "received_at").dropDuplicates(["snapshot_id"])
    lag = F.unix_micros("received_at") - F.unix_micros("captured_at")
    d = d.withColumn("lag_s", lag.cast("double") / 1e6)
    ooo = running_max_exceeds(
        d,
        order=["received_at", "snapshot_id"],
        value="captured_at",
        bucket=F.date_trunc("hour", "received_at"),
        out="out_of_order",
    )
    return ooo.groupBy(utc_day("captured_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_captures"),
        F.count_if(F.col("lag_s") > 3600).alias("n_late"),
        (F.max("lag_s") / 3600.0).alias("max_lag_hours"),
        F.count_if("out_of_order").alias("out_of_order"),
    )


def hot_urls(snapshots: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most captured URLs (a top-k report) with their share of all captures."""
    per = snapshots.groupBy("url").agg(F.count_distinct("snapshot_id").alias("n_captures"))
    # Copies share their URL, so the per-URL counts add up to all distinct captures.
    total = per.select(F.sum("n_captures")).scalar()
    top = per.orderBy(F.desc("n_captures"), "url").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n_captures"), "url"))
    return top.select(
        "url",
        "n_captures",
        (F.col("n_captures") / total).cast("double").alias("share"),
        rank.cast("int").alias("rank"),
    )


def html_size_quantiles(snapshots: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of page sizes (UTF-8 bytes) per day."""
    d = (
        snapshots.where(F.col("html").isNotNull())
        .select("snapshot_id", "captured_at", F.octet_length("html").alias("size"))
        .dropDuplicates(["snapshot_id"])
    )
    q = F.percentile_approx("size", [0.25, 0.5, 0.75, 0.99], accuracy)
    return d.groupBy(utc_day("captured_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select(
        "day",
        "n",
        *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])],
    )


def latest_full_name(parsed: DataFrame) -> DataFrame:
    """Per product: the title of its latest capture with a non-NULL title."""
    p = parsed.select("captured_at", "snapshot_id", "full_name", product_id("url").alias("product_id")).where(
        F.col("product_id").isNotNull() & F.col("full_name").isNotNull()
    )
    k = F.max(F.struct("captured_at", "snapshot_id", "full_name"))
    return p.groupBy("product_id").agg(k["full_name"].alias("full_name"))


def merge_current(current: DataFrame | None, day_rows: DataFrame) -> DataFrame:
    """One merge step of the current-products table: a product's row is replaced only by
    a capture with a greater (captured_at, snapshot_id).  Replaying a day is a no-op."""
    cols = ["product_id", "snapshot_id", "url", "captured_at", "full_name", "final_price"]
    union = day_rows.select(*cols) if current is None else current.select(*cols).unionByName(day_rows.select(*cols))
    best = F.max(F.struct("captured_at", "snapshot_id", "url", "full_name", "final_price"))
    return union.groupBy("product_id").agg(best.alias("b")).select(
        "product_id",
        F.col("b.snapshot_id").alias("snapshot_id"),
        F.col("b.url").alias("url"),
        F.col("b.captured_at").alias("captured_at"),
        F.col("b.full_name").alias("full_name"),
        F.col("b.final_price").alias("final_price"),
    )


def current_product_rows(parsed: DataFrame) -> DataFrame:
    """Usable captures with a product id, in the current-products shape plus arrival day."""
    return parsed.select(
        product_id("url").alias("product_id"),
        "snapshot_id",
        "url",
        "captured_at",
        "full_name",
        "final_price",
        utc_day("received_at").alias("arrival_day"),
    ).where(F.col("product_id").isNotNull())


def latest_version(spark, table_path: str) -> int | None:
    """The newest finished version of a stored table, None when there is none yet."""
    try:
        done = spark.read.format("binaryFile").load(f"{table_path}/version=*").select("path")
    except AnalysisException:
        return None
    return done.agg(F.max(F.regexp_extract("path", r"version=(\d+)/", 1).cast("int"))).first()[0]


def merge_current_products(spark, parsed: DataFrame, table_path: str) -> DataFrame:
    """Maintain the current-products table at ``table_path``, merged once per arrival day.

    Each day's merge reads the table, combines it with that day's captures by a
    grouped max (no per-row lookups) and writes a new version; the latest version
    is what readers see.  Re-running a day reproduces the same rows."""
    rows = cut_lineage(current_product_rows(parsed), "current_rows")  # else every day's merge would parse all pages again
    days = [r.arrival_day for r in rows.select("arrival_day").distinct().orderBy("arrival_day").collect()]
    last = latest_version(spark, table_path)
    current = None if last is None else spark.read.parquet(f"{table_path}/version={last:05d}")
    for i, day in enumerate(days, 0 if last is None else last + 1):
        merged = merge_current(current, rows.where(F.col("arrival_day") == F.lit(day)))
        path = f"{table_path}/version={i:05d}"
        merged.write.mode("overwrite").parquet(path)
        current = spark.read.parquet(path)
    if current is None:
        return rows.drop("arrival_day").limit(0)
    return current


def merged_current_products(parsed: DataFrame) -> DataFrame:
    """The table every day-by-day merge ends with: the greatest (captured_at, snapshot_id)
    usable capture per product, computed in one grouped max."""
    return merge_current(None, current_product_rows(parsed))


def latest_per_product(parsed: DataFrame, *fields: Column) -> DataFrame:
    """``product_id, captured_at, snapshot_id`` and ``fields`` of each product's latest usable capture.

    The fields ride along in the grouped maximum, so the pages are parsed once."""
    p = parsed.select(product_id("url").alias("product_id"), "captured_at", "snapshot_id", *fields)
    names = [c for c in p.columns if c != "product_id"]
    latest = p.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.max(F.struct(*names)).alias("k"))
    return latest.select("product_id", "k.*")
