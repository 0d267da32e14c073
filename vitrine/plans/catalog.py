"""The catalog job: one gated, nested product record per URL list entry.

Plan, for all categories in one run:

1. list files -> frontier ``(file_id, position, category, url)`` (invalid files
   quarantined);
2. the latest usable capture of each exact URL, as a grouped max over narrow
   columns (map-side combined, so a hot URL costs one row per task);
3. only the chosen captures are parsed: their ids semi-join the page scan in front
   of the Python pass;
4. gate, outcome and output file key as native expressions against the
   profile table.

Entries are independent: an error at one position never stops the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.urls import canonical_product_url
from vitrine.operators.product import JSON_KEYS, RECORD_FIELDS, ProductRules, parse_product_pages
from vitrine.operators.quality import BROKEN_FLAGS, first_missing_required, missing_fields, outcome
from vitrine.plans.capture_store import stored_captures, with_fields
from vitrine.session import cut_lineage
from vitrine.sources.snapshots import latest_key, latest_usable_per_url
from vitrine.sources.url_lists import frontier_with_files, ingest_url_lists

RECORD_COLUMNS = (
    "file_id",
    "position",
    "category",
    "url",
    "snapshot_id",
    "file_key",
    "status",
    "reason",
    *RECORD_FIELDS,
)


def attach_pages(frontier: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Frontier rows plus ``snapshot_id, captured_at`` of their URL's latest usable capture.

    Entries with a NULL url or no usable capture keep their row with NULLs;
    the capture side has one row per URL, so rows never multiply.  ``snapshots`` may also be
    their stored index; then no page is read to choose among them."""
    latest = latest_usable_per_url(snapshots)
    return frontier.join(latest.hint("merge"), "url", "left")  # as many URLs as there are pages: never sent whole to every task


def attach_products(frontier: DataFrame, snapshots: DataFrame, origin: str) -> DataFrame:
    """Frontier rows plus ``snapshot_id, captured_at`` of their product's latest usable capture, under any of its URLs.

    Entries that name no product of the shop have no capture."""
    usable = snapshots.where(F.col("html").isNotNull()).withColumn("product", canonical_product_url("url", origin))
    latest = usable.where("product is not null").groupBy("product").agg(F.max(latest_key()).alias("k"))
    latest = latest.select("product", F.col("k.s").alias("snapshot_id"), F.col("k.t").alias("captured_at"))
    return frontier.withColumn("product", canonical_product_url("url", origin)).join(latest.hint("merge"), "product", "left").drop("product")


def file_keys(frontier: DataFrame, profiles: DataFrame) -> DataFrame:
    """``file_key = <list folder>/<out_dir>/<file_prefix>-<position>.json`` for every entry.

    Needs ``path`` and ``category`` on the frontier; every entry gets a key, so
    rejected entries leave gaps in the written numbering."""
    prof = profiles.select("category", "out_dir", "file_prefix")
    return frontier.join(prof, "category", "left").withColumn(
        "file_key", file_key_expr()
    )


def file_key_expr():
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    return F.concat_ws(
        "",
        folder,
        F.lit("/"),
        F.col("out_dir"),
        F.lit("/"),
        F.col("file_prefix"),
        F.lit("-"),
        F.col("position").cast("string"),
        F.lit(".json"),
    )


def chosen_fields(attached: DataFrame, snapshots: DataFrame, rules: ProductRules | None = None, name_missing: bool = False) -> DataFrame:
    """The product fields of the captures that ``attached`` names, one row per capture; other pages are not parsed.

    With ``name_missing``, a column ``missing`` names the fields that a page lacks."""
    usable = snapshots.where(F.col("html").isNotNull()).select("snapshot_id", "url", "html")
    ids = attached.where(F.col("snapshot_id").isNotNull()).select("snapshot_id").distinct()
    pages = usable.join(ids, "snapshot_id", "left_semi")
    parsed = parse_product_pages(pages, rules, partitions_like=snapshots)
    if name_missing:  # before the first shuffle of the fields
        parsed = parsed.withColumn("missing", missing_fields())
    # Re-delivered copies parse to identical rows; keep one per capture.
    return parsed.dropDuplicates(["snapshot_id"]).drop("url")


def catalog_records(
    frontier: DataFrame,
    snapshots: DataFrame,
    profiles: DataFrame,
    rules: ProductRules | None = None,
    index: DataFrame | None = None,
    outcomes_only: bool = False,
) -> DataFrame:
    """Gated records for ``frontier(file_id, position, category, url, path)``.

    With the stored ``index`` of the captures only the chosen pages are read, and only to be parsed.
    ``outcomes_only`` is for callers that select no record fields: Spark then shuffles the names of missing
    fields in place of the fields.  The records are the same.

    Columns: see :data:`RECORD_COLUMNS`, plus ``captured_at`` and the
    ``*_broken`` flags, ``review_rows`` and ``review_dates`` for reports."""
    attached = attach_pages(frontier, snapshots if index is None else index)
    return gated_records(attached, chosen_fields(attached, snapshots, rules, name_missing=outcomes_only), profiles)


def gated_records(attached: DataFrame, fields: DataFrame, profiles: DataFrame, file_key: Column | None = None) -> DataFrame:
    """Outcome, reason and file key of every entry of ``attached``, whose ``snapshot_id`` names its capture.

    ``fields`` has one row per capture: the record fields, their ``*_broken`` flags and any columns for reports;
    also ``missing``, if the names of its missing fields are known already."""
    parsed = fields.withColumn("page", F.col("snapshot_id").cast("string")).drop("snapshot_id")
    prof = profiles.select("category", "required", "out_dir", "file_prefix")
    # Entries without a capture find no page; a key of their own keeps them from meeting in one task.
    page = F.coalesce(F.col("snapshot_id").cast("string"), F.concat_ws(" ", F.lit("none for"), "file_id", "position"))
    # Spark takes the fields for far smaller than they are, as it goes by the compressed table, and would broadcast them.
    rec = attached.withColumn("page", page).join(parsed.hint("merge"), "page", "left").join(prof, "category", "left")
    captured = F.col("snapshot_id").isNotNull()
    missing = F.col("missing") if "missing" in fields.columns else None
    status, reason = outcome(captured, first_missing_required("required", missing))
    more = ["technical_broken", "additional_broken", "reviews_broken", "review_rows", "review_dates"]
    return rec.select(
        "file_id",
        "position",
        "category",
        "url",
        "snapshot_id",
        (file_key_expr() if file_key is None else file_key).alias("file_key"),
        status.alias("status"),
        reason.alias("reason"),
        *RECORD_FIELDS,
        "captured_at",
        *[c for c in more if c in fields.columns],
    )


def stored_catalog(frontier: DataFrame, profiles: DataFrame, table: str) -> DataFrame:
    """The records of :func:`build_catalog` from a table of stored capture records, without reading a page."""
    spark = frontier.sparkSession
    captures = stored_captures(spark, table)
    latest = captures.groupBy("url").agg(F.max(F.struct("captured_at", "snapshot_id", "extracted_from")).alias("k")).select("url", "k.*")
    attached = frontier.join(latest.hint("merge"), "url", "left")
    chosen = attached.where("snapshot_id is not null").select("snapshot_id", "extracted_from").distinct()
    fields = with_fields(spark, table, chosen).drop("extracted_from")
    # Broken tables and reviews are stored as NULL; whole ones are never NULL.
    broken = [F.col(field).isNull().alias(flag) for field, flag in BROKEN_FLAGS]
    return gated_records(attached, fields.select("*", *broken), profiles).select(*RECORD_COLUMNS)


def build_catalog(
    url_list_files: DataFrame,
    snapshots: DataFrame,
    profiles: DataFrame,
    rules: ProductRules | None = None,
) -> DataFrame:
    """One record per entry of every valid list (the record columns only)."""
    frontier = frontier_with_files(url_list_files, profiles)
    return catalog_records(frontier, snapshots, profiles, rules).select(*RECORD_COLUMNS)


def split_outcomes(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantine): status ok versus everything else."""
    accepted = records.where(F.col("status") == "ok")
    quarantine = records.where(F.col("status") != "ok")
    return accepted, quarantine


def outcome_sides(records: DataFrame) -> DataFrame:
    return records.select(
        "file_id",
        "position",
        F.when(F.col("status") == "ok", F.lit("accepted")).otherwise(F.lit("quarantine")).alias("side"),
        "status",
        "reason",
    )


def run_report(records: DataFrame) -> DataFrame:
    """Per list file: entry counts by outcome and where a one-by-one run would stop.

    ``first_failure`` is the smallest position whose status is error or
    missing_page -- the entry at which a serial run that aborts on a failed
    page would have given up on the rest of its list."""
    s = F.col("status")
    return records.groupBy("file_id").agg(
        F.first("category").alias("category"),
        F.count(F.lit(1)).alias("n_urls"),
        F.count_if(s == "ok").alias("n_ok"),
        F.count_if(s == "rejected").alias("n_rejected"),
        F.count_if(s == "error").alias("n_error"),
        F.count_if(s == "missing_page").alias("n_missing"),
        F.min(F.when(s.isin("error", "missing_page"), F.col("position"))).alias("first_failure"),
    )


def json_record_columns(records: DataFrame) -> list:
    """Columns of a written record: ids first, then the ten fields under their JSON keys."""
    return [F.col("file_id"), F.col("position")] + [
        F.col(f).alias(JSON_KEYS[f]) for f in RECORD_FIELDS
    ]


def write_products(records: DataFrame, path: str, fmt: str = "json") -> None:
    """Write accepted records partitioned by category, replacing only the written categories.

    JSON lines omit NULL fields and keep '' and []; the same call writes Parquet."""
    accepted = records.where(F.col("status") == "ok")
    replace_categories(accepted.select(*json_record_columns(accepted), "category"), categories_of(records), path, fmt)


def categories_of(records: DataFrame) -> list[str]:
    return [r.category for r in records.select("category").where("category is not null").distinct().collect()]


def replace_categories(rows: DataFrame, categories: list[str], path: str, fmt: str = "parquet") -> None:
    """Write ``rows`` partitioned by category, in place of what ``path`` holds of these ``categories``.

    A category without any rows left gets an empty folder; others stay as they are."""
    written = categories_of(rows)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "true")
        .partitionBy("category")
        .format(fmt)
        .save(path)
    )
    nothing = rows.drop("category").limit(0)
    for category in set(categories) - set(written):
        nothing.write.mode("overwrite").format(fmt).save(f"{path}/category={category}")


def read_written_keys(spark, path: str) -> DataFrame:
    """Read written JSON records back: ``file_id, position, category, keys``."""
    raw = spark.read.text(path)  # category comes back from the partition folders
    ids = F.from_json("value", "struct<file_id:bigint,position:bigint>")
    return raw.select(
        ids["file_id"].alias("file_id"),
        ids["position"].alias("position"),
        "category",
        F.filter(
            F.json_object_keys("value"), lambda k: ~k.isin("file_id", "position")
        ).alias("keys"),
    )


def run_catalog(
    spark,
    url_list_files: DataFrame,
    snapshots: DataFrame,
    profiles: DataFrame,
    out_path: str,
    rules: ProductRules | None = None,
    index: DataFrame | None = None,
) -> DataFrame:
    """The whole catalog run, writing under ``out_path``:

    * ``lists_quarantine``: invalid list files with a reason;
    * ``frontier``: the parsed frontier;
    * ``products``: ok records as JSON lines, partitioned by category; only
      the categories of this run are replaced;
    * ``quarantine``: every other entry with status and reason;
    * ``report``: the per-list run report.

    Records are computed once (checkpointed in the shared folder) and feed all
    outputs.  Returns the records."""
    frontier, bad = ingest_url_lists(url_list_files, profiles)
    bad.write.mode("overwrite").parquet(f"{out_path}/lists_quarantine")
    frontier.write.mode("overwrite").parquet(f"{out_path}/frontier")
    with_files = frontier_with_files(url_list_files, profiles)
    records = cut_lineage(catalog_records(with_files, snapshots, profiles, rules, index).select(*RECORD_COLUMNS))
    write_products(records, f"{out_path}/products")
    replace_categories(quarantined(records), categories_of(records), f"{out_path}/quarantine")
    run_report(records).write.mode("overwrite").parquet(f"{out_path}/report")
    return records


def quarantined(records: DataFrame) -> DataFrame:
    """The entries that gave no accepted record, with the reason."""
    failed = records.where(F.col("status") != "ok")
    return failed.select("file_id", "position", "category", "url", "snapshot_id", "file_key", "status", "reason")


def run_search_catalog(list_files: DataFrame, snapshots: DataFrame, profiles: DataFrame, origin: str, out_path: str) -> DataFrame:
    """The catalog of lists that discovery wrote, one for each category, published under ``out_path``.

    Search results name products under other slugs and ranks than the captured URLs do, so an entry takes the
    latest usable capture of its product.  Records, quarantined entries and the report of each category
    replace those of an earlier run; categories that this run lacks keep theirs.  Returns the records."""
    attached = attach_products(frontier_with_files(list_files, profiles), snapshots, origin)
    key = F.concat("out_dir", F.lit("/"), "file_prefix", F.lit("-"), F.col("position").cast("string"), F.lit(".json"))
    records = cut_lineage(gated_records(attached, chosen_fields(attached, snapshots), profiles, key).select(*RECORD_COLUMNS), "records")
    categories = categories_of(records)
    write_products(records, f"{out_path}/products")
    replace_categories(quarantined(records), categories, f"{out_path}/quarantine")
    replace_categories(run_report(records).drop("file_id"), categories, f"{out_path}/report")
    return records


# -- restartable runs ------------------------------------------------------------

OUTCOME_SCHEMA = "file_id bigint, position bigint, status string, reason string"


def _read_or_none(reader, path: str):
    from pyspark.errors import AnalysisException

    try:
        return reader(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return None
        raise


def read_outcomes(spark, out: str) -> DataFrame:
    """``file_id, position, status, reason`` of every entry written under ``out``:
    ok records from ``out/products``, the rest from ``out/quarantine``."""
    parts = []
    products = _read_or_none(spark.read.text, f"{out}/products")
    if products is not None:
        ids = F.from_json("value", "struct<file_id:bigint,position:bigint>")
        parts.append(
            products.select(
                ids["file_id"].alias("file_id"),
                ids["position"].alias("position"),
                F.lit("ok").alias("status"),
                F.lit(None).cast("string").alias("reason"),
            )
        )
    quarantine = _read_or_none(spark.read.parquet, f"{out}/quarantine")
    if quarantine is not None:
        parts.append(quarantine.select("file_id", "position", "status", "reason"))
    if not parts:
        return spark.createDataFrame([], OUTCOME_SCHEMA)
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def resume_catalog(spark, frontier: DataFrame, snapshots: DataFrame, profiles: DataFrame, out: str) -> int:
    """Continue a catalog run whose output lives under ``out``.

    Entries already written (as an ok record or a quarantined entry) are
    skipped with an anti-join; only the others are extracted and appended.
    Each append is one Spark write job, committed whole, and an entry lands in
    exactly one of the two outputs, so after any stop a restart completes the
    run without duplicates, and restarting a finished run writes nothing.
    Returns the number of entries written by this call."""
    done = read_outcomes(spark, out).select("file_id", "position")
    pending = frontier.join(done, ["file_id", "position"], "left_anti")
    rec = cut_lineage(catalog_records(pending, snapshots, profiles).select(*RECORD_COLUMNS))
    n = rec.count()
    if n == 0:
        return 0
    accepted = rec.where(F.col("status") == "ok")
    (
        accepted.select(*json_record_columns(accepted), "category")
        .write.mode("append")
        .option("ignoreNullFields", "true")
        .partitionBy("category")
        .json(f"{out}/products")
    )
    (
        rec.where(F.col("status") != "ok")
        .select("file_id", "position", "category", "url", "snapshot_id", "file_key", "status", "reason")
        .write.mode("append")
        .partitionBy("category")
        .parquet(f"{out}/quarantine")
    )
    return n
