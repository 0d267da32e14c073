"""Jobs over the ingested URL lists (the frontier): ids, ranks, repeats and changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import utc_day
from vitrine.functions.urls import canonical_product_url, product_id, split_product_url
from vitrine.operators.sequence import previous_in_sequence
from vitrine.sources.url_lists import list_files

BLOCK = 16  # links per search results page


def product_id_and_rank(frontier: DataFrame) -> DataFrame:
    """``file_id, position, slug, product_id, rank`` of every list entry (NULLs for other shapes)."""
    slug, pid, rank = split_product_url(F.col("url"))
    return frontier.select(
        "file_id", "position", slug.alias("slug"), pid.alias("product_id"), rank.alias("rank")
    )


def with_ids(frontier: DataFrame) -> DataFrame:
    slug, pid, rank = split_product_url(F.col("url"))
    return frontier.withColumn("product_id", pid).withColumn("rank", rank)


def dedupe_frontier_by_product(frontier: DataFrame) -> DataFrame:
    """One entry per (list, product): its first occurrence and how many entries name it."""
    f = with_ids(frontier).where(F.col("product_id").isNotNull())
    first = F.min(F.struct("position", "url"))
    return f.groupBy("file_id", "product_id").agg(first.alias("f"), F.count(F.lit(1)).alias("n_entries")).select(
        "file_id", "product_id", F.col("f.position").alias("position"), F.col("f.url").alias("url"), "n_entries"
    )


def cross_category_products(frontier: DataFrame) -> DataFrame:
    """Products listed under two or more categories."""
    f = with_ids(frontier).where(F.col("product_id").isNotNull())
    agg = f.groupBy("product_id").agg(
        F.sort_array(F.collect_set("category")).alias("categories"),
        F.count(F.lit(1)).alias("n_entries"),
    )
    return agg.where(F.size("categories") >= 2)


def repeated_listings(frontier: DataFrame) -> DataFrame:
    """Entries whose exact URL already occurs earlier in the same list."""
    f = frontier.where(F.col("url").isNotNull())
    w = Window.partitionBy("file_id", "url").orderBy("position")
    seq = f.select(
        "file_id",
        "position",
        "url",
        F.min("position").over(Window.partitionBy("file_id", "url")).alias("first_position"),
        F.row_number().over(w).cast("int").alias("occurrence"),
    )
    return seq.where(F.col("occurrence") >= 2)


def url_list_profile(url_list_files: DataFrame, profiles: DataFrame, frontier: DataFrame) -> DataFrame:
    """One row per uploaded list file: validity and, for valid files, entry statistics."""
    files = list_files(url_list_files, profiles)
    f = with_ids(frontier)
    stats = f.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_if(F.col("url").isNull()).alias("n_null"),
        F.count_distinct("url").alias("n_distinct_urls"),
        F.count_distinct("product_id").alias("n_distinct_products"),
        F.min("rank").alias("min_rank"),
        F.max("rank").alias("max_rank"),
    )
    j = files.join(stats, "file_id", "left")
    v = F.col("valid")

    def only_valid(c, zero=None):
        return F.when(v, F.coalesce(F.col(c), F.lit(zero)) if zero is not None else F.col(c))

    return j.select(
        "file_id",
        "category",
        "valid",
        only_valid("n_entries", 0).cast("bigint").alias("n_entries"),
        only_valid("n_null", 0).cast("bigint").alias("n_null"),
        only_valid("n_distinct_urls", 0).cast("bigint").alias("n_distinct_urls"),
        only_valid("n_distinct_products", 0).cast("bigint").alias("n_distinct_products"),
        only_valid("min_rank").alias("min_rank"),
        only_valid("max_rank").alias("max_rank"),
        F.when(v, ~F.col("body").contains("\n")).alias("one_line"),
    )


def frontier_diff(frontier: DataFrame, url_list_files: DataFrame, profiles: DataFrame) -> DataFrame:
    """Products added to or dropped from each category's list between consecutive uploads."""
    files = list_files(url_list_files, profiles).where("valid").select("file_id", "written_at")
    present = frontier.select("file_id").distinct()
    ordered = files.join(present, "file_id", "left_semi").join(
        frontier.select("file_id", "category").dropDuplicates(["file_id"]), "file_id"
    )
    seq = previous_in_sequence(
        ordered,
        keys=["category"],
        order=["written_at", "file_id"],
        carry=[],
        bucket=utc_day("written_at"),
    ).where(F.col("prev_file_id").isNotNull())
    pairs = seq.select("category", "file_id", F.col("prev_file_id").alias("previous_file_id"))
    prods = with_ids(frontier).where(F.col("product_id").isNotNull()).select("file_id", "product_id").distinct()
    cur = pairs.join(prods, "file_id")
    prev = pairs.join(prods.withColumnRenamed("file_id", "previous_file_id"), "previous_file_id")
    keys = ["category", "file_id", "previous_file_id", "product_id"]
    both = cur.select(*keys, F.lit(True).alias("in_cur")).join(
        prev.select(*keys, F.lit(True).alias("in_prev")), keys, "full_outer"
    )
    return both.select(
        *keys,
        F.when(F.col("in_prev").isNull(), F.lit("added")).when(F.col("in_cur").isNull(), F.lit("dropped")).alias("change"),
    ).where(F.col("change").isNotNull())


def repeated_page_blocks(frontier: DataFrame) -> DataFrame:
    """Lists where a whole block of 16 links repeats the block before it."""
    f = frontier.select("file_id", "position", "url")
    sizes = f.groupBy("file_id").agg(F.max("position").alias("n"))
    a = f.alias("a")
    b = f.select("file_id", (F.col("position") + BLOCK).alias("position"), F.col("url").alias("prev_url"))
    same = a.join(b, ["file_id", "position"]).select(
        "file_id",
        ((F.col("position") - 1) / BLOCK).cast("int").alias("b0"),
        F.col("url").eqNullSafe(F.col("prev_url")).alias("eq"),
    )
    blocks = (
        same.groupBy("file_id", "b0")
        .agg(F.count(F.lit(1)).alias("m"), F.count_if("eq").alias("e"))
        .join(sizes, "file_id")
        .select("file_id", (F.col("b0") + 1).cast("int").alias("block"), "m", "e", "n")
        .where((F.col("block") * BLOCK <= F.col("n")) & (F.col("m") == BLOCK) & (F.col("e") == BLOCK))
    )
    # Runs of consecutive repeating blocks: a gaps-and-islands over the (few) blocks of one list.
    w = Window.partitionBy("file_id").orderBy("block")
    isl = blocks.withColumn("island", F.col("block") - F.row_number().over(w))
    wi = Window.partitionBy("file_id", "island")
    return isl.select(
        "file_id",
        "block",
        (F.col("block") - F.min("block").over(wi) + 2).cast("int").alias("run_length"),
    )


def approx_distinct_products(frontier: DataFrame, url_list_files: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per category and upload month: an HLL estimate of distinct products (mergeable
    sketches, exact in their small-cardinality list mode) and the exact entry count."""
    files = list_files(url_list_files, profiles).where("valid").select("file_id", "written_at")
    f = with_ids(frontier).where(F.col("product_id").isNotNull()).join(files, "file_id")
    agg = f.groupBy("category", F.trunc(utc_day("written_at"), "month").alias("month")).agg(
        F.hll_sketch_agg("product_id", 15).alias("sk"),
        F.count(F.lit(1)).alias("n_entries"),
    )
    return agg.select(
        "category",
        "month",
        F.round(F.hll_sketch_estimate("sk")).cast("bigint").alias("approx_products"),
        "n_entries",
    )


def slice_frontier(frontier: DataFrame, start: int, end: int) -> DataFrame:
    """Positions ``start < position <= end`` of every list, renumbered from 1."""
    return frontier.where((F.col("position") > start) & (F.col("position") <= end)).select(
        "file_id", (F.col("position") - start).cast("bigint").alias("position"), "url"
    )


def canonical_product_urls(frontier: DataFrame, snapshots: DataFrame, origin: str) -> DataFrame:
    """Every listed or captured URL mapped to ``<origin>/dp/<product id>`` on the shop host."""
    listed = frontier.where(F.col("url").isNotNull()).select("url").distinct().withColumn("l", F.lit(True))
    captured = snapshots.select("url").distinct().withColumn("c", F.lit(True))
    both = listed.join(captured, "url", "full_outer")
    canonical = canonical_product_url("url", origin)
    source = F.when(F.col("l") & F.col("c"), F.lit("both")).when(F.col("l"), F.lit("list")).otherwise(F.lit("capture"))
    return both.select("url", canonical.alias("canonical"), source.alias("source"))


def capture_coverage(frontier: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per category: listed URLs with a usable capture, with failed captures only, or none."""
    urls = frontier.where(F.col("url").isNotNull()).select("category", "url").distinct()
    per_url = snapshots.groupBy("url").agg(
        F.max(F.col("html").isNotNull()).alias("usable"),
        F.lit(True).alias("any"),
    )
    j = urls.join(per_url, "url", "left")
    return j.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_urls"),
        F.count_if(F.coalesce(F.col("usable"), F.lit(False))).alias("n_captured"),
        F.count_if(~F.coalesce(F.col("usable"), F.lit(True))).alias("n_failed_only"),
        F.count_if(F.col("any").isNull()).alias("n_never"),
    ).withColumn("coverage", (F.col("n_captured") / F.col("n_urls")).cast("double"))


def capture_freshness(attached: DataFrame, url_list_files: DataFrame, profiles: DataFrame) -> DataFrame:
    """Age of each entry's latest usable capture against its list's upload time."""
    files = list_files(url_list_files, profiles).select("file_id", "written_at")
    a = attached.where(F.col("snapshot_id").isNotNull()).join(files, "file_id")
    age = (F.unix_micros("written_at") - F.unix_micros("captured_at")).cast("double") / 3.6e9
    return a.select("file_id", "position", "snapshot_id", age.alias("age_hours")).withColumn(
        "stale", F.col("age_hours") > 168
    )


def recapture_queue(frontier: DataFrame, url_list_files: DataFrame, profiles: DataFrame, snapshots: DataFrame,
                    stale_days: int = 7) -> DataFrame:
    """Listed URLs with no usable capture, or whose latest is older than the newest list naming them."""
    files = list_files(url_list_files, profiles).where("valid").select("file_id", "written_at")
    newest = (
        frontier.where(F.col("url").isNotNull())
        .join(files, "file_id")
        .groupBy("url")
        .agg(F.max("written_at").alias("newest_list_at"))
    )
    usable = (
        snapshots.where(F.col("html").isNotNull() & (F.col("http_status") == 200))
        .groupBy("url")
        .agg(F.max("captured_at").alias("last_usable_at"))
    )
    j = newest.join(usable, "url", "left")
    reason = F.when(F.col("last_usable_at").isNull(), F.lit("never")).when(
        F.col("last_usable_at") < F.col("newest_list_at") - F.expr(f"INTERVAL {stale_days} DAYS"), F.lit("stale")
    )
    return j.select("url", "newest_list_at", "last_usable_at", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
