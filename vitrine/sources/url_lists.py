"""URL list files: ingestion into an ordered frontier, and writing lists back out.

A list file is a JSON array of product URLs in list order, pretty-printed or
on one line.  Its file name names the category through the profile table.
Ingestion keeps order, repeats and nulls exactly; invalid files are set
aside with a reason instead of failing the run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# The JSON parser ignores what follows a complete value, so a body is parsed as the first of two
# elements, the second of which is this mark: anything after the body's own array hides or moves the mark.
END_MARK = "end of list file"


def _files(url_list_files: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per file_id with its parsed body, category and validity."""
    prof = profiles.select(F.col("list_name"), F.col("category"))
    files = (
        url_list_files.select("file_id", "path", "body", "written_at")
        # Re-delivered rows repeat the whole file; copies are identical.
        .dropDuplicates(["file_id"])
        .withColumn("file_name", F.substring_index("path", "/", -1))
        .withColumn(
            "marked",
            F.from_json(F.concat(F.lit("["), "body", F.lit(f',["{END_MARK}"]]')), "array<array<variant>>"),
        )
        .withColumn("entries", F.get("marked", F.lit(0)))
    )
    ended = F.try_variant_get(F.get(F.get("marked", F.lit(1)), F.lit(0)), "$", "string") == END_MARK
    texts_only = F.forall("entries", lambda e: e.isNull() | F.schema_of_variant(e).isin("STRING", "VOID"))
    is_list = F.coalesce((F.size("marked") == 2) & ended & texts_only, F.lit(False))
    return (
        files.join(prof, files.file_name == prof.list_name, "left")
        .withColumn(
            "reason",
            F.when(~is_list, F.lit("bad_json"))
            .when(F.col("category").isNull(), F.lit("unknown_list")),
        )
        .withColumn("valid", F.col("reason").isNull())
    )


def entry_url():
    return F.try_variant_get("entry", "$", "string")


def read_list_files(spark: SparkSession, folder: str) -> DataFrame:
    """The list files (``*.json``) anywhere below ``folder`` as a table of uploads:
    ``file_id, path, body, written_at``; a file's id follows from its path."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True)
    path = F.col("_metadata.file_path")
    return files.select(
        F.xxhash64(path).alias("file_id"),
        path.alias("path"),
        F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").alias("written_at"),
    )


def list_files(url_list_files: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per distinct file: file_id, path, written_at, category, valid, reason, body."""
    return _files(url_list_files, profiles).select(
        "file_id", "path", "written_at", "category", "valid", "reason", "body"
    )


def ingest_url_lists(url_list_files: DataFrame, profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse list files into ``(frontier, quarantine)``.

    frontier: ``file_id, position (1-based), category, url`` for every element
    of every valid file, order, repeats and nulls kept.  quarantine:
    ``file_id, path, reason`` for files that are not valid lists."""
    files = _files(url_list_files, profiles)
    frontier = (
        files.where("valid")
        .select(
            "file_id",
            "category",
            F.posexplode("entries").alias("pos", "entry"),
        )
        .select(
            "file_id",
            (F.col("pos") + 1).cast("bigint").alias("position"),
            "category",
            entry_url().alias("url"),
        )
    )
    quarantine = files.where(~F.col("valid")).select("file_id", "path", "reason")
    return frontier, quarantine


def frontier_with_files(url_list_files: DataFrame, profiles: DataFrame) -> DataFrame:
    """Frontier rows with their list file's path and upload time."""
    files = _files(url_list_files, profiles).where("valid")
    return files.select(
        "file_id",
        "path",
        "written_at",
        "category",
        F.posexplode("entries").alias("pos", "entry"),
    ).select(
        "file_id",
        (F.col("pos") + 1).cast("bigint").alias("position"),
        "category",
        entry_url().alias("url"),
        "path",
        "written_at",
    )


def list_bodies(frontier: DataFrame) -> DataFrame:
    """One row per list: ``file_id, category, n_entries, body`` with body the JSON array
    of its urls in position order (null for NULL urls).

    Lists are bounded by what one upload holds, so each is assembled in one
    group; ``sort_array`` over (position, url) structs restores the order after
    the shuffle."""
    grouped = frontier.groupBy("file_id", "category").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.sort_array(F.collect_list(F.struct("position", "url"))).alias("entries"),
    )
    return grouped.select(
        "file_id",
        "category",
        "n_entries",
        F.to_json(F.transform("entries", lambda e: e["url"])).alias("body"),
    )


def write_url_lists(frontier: DataFrame, profiles: DataFrame, path: str) -> DataFrame:
    """Write one JSON array file per list under ``path/category=<c>/file_id=<id>/<list_name>``.

    Returns the written bodies.  The folder layout is Spark's partitioned text
    layout; each list's single part file is then renamed to its profile's list
    name, so the files can be uploaded as list files again."""
    bodies = list_bodies(frontier)
    prof = profiles.select("category", "list_name")
    out = bodies.join(prof, "category")
    # One text row per list; partitioning by category and file gives one file per list.
    (
        out.select("category", "file_id", "body")
        .repartition("category", "file_id")
        .write.mode("overwrite")
        .partitionBy("category", "file_id")
        .text(path)
    )
    name_list_files(profiles, path, "category=*/file_id=*")
    return bodies


def name_list_files(profiles: DataFrame, path: str, folders: str) -> None:
    """Rename the part files just written to ``path/<folders>`` to the list name of their
    ``category=<c>`` folder (file-system metadata operations only)."""
    names = {f"category={r.category}": r.list_name for r in profiles.select("category", "list_name").collect()}
    hadoop = profiles.sparkSession._jvm.org.apache.hadoop.fs
    fs = hadoop.Path(path).getFileSystem(profiles.sparkSession._jsparkSession.sessionState().newHadoopConf())
    for status in fs.globStatus(hadoop.Path(f"{path}/{folders}/part-*")) or []:
        part = status.getPath()
        name = next((names[f] for f in part.toString().split("/") if f in names), None)
        if name:
            fs.rename(part, hadoop.Path(part.getParent(), name))
