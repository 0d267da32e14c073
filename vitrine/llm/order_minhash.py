"""Document fingerprints that notice edits: Order MinHash with DataFrame functions alone.

A document's k-mers (runs of words) are numbered by occurrence and hashed.  The hash
puts each numbered k-mer into one of 64 bins; every bin keeps its two smallest, in the order in
which they stand in the text, and hashes that pair.  Moving or replacing a passage thus changes the
pairs it takes part in, where plain MinHash would only see which k-mers exist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Words in a k-mer.
K = 2
#: Low bits of a packed value hold a word's place in its text (all words after the first 33 million share
#: the last place); the 38 bits above hold a hash, whose first 6 choose the bin.
PLACE_BITS = 25
PLACE = (1 << PLACE_BITS) - 1
BIN_SHIFT = PLACE_BITS + 32
#: Text that one task puts next to its neighbours, in bytes, and the number of such blocks at most.
BLOCK_BYTES = 32 << 20
MOST_BLOCKS = 4096


def _packed(value: Column, place: Column) -> Column:
    return F.shiftleft(F.shiftrightunsigned(value, 64 - 38), PLACE_BITS).bitwiseOR(F.least(place, F.lit(PLACE)))


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the codes of the filled bins of column ``text`` as ``array<long>``.

    Every code holds its bin's number and the hash of the bin's pair.  A null text counts as
    empty; empty texts all have the same single code."""
    keep = [f"`{c}`" for c in rows.columns]
    words = F.transform(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: F.xxhash64(w))
    steps = rows.select(*keep, words.alias("_w"))
    kmers = F.transform("_w", lambda w, i: _packed(F.xxhash64(w, *[F.get("_w", i + k) for k in range(1, K)]), i.cast("long")))
    steps = steps.select(*keep, F.sort_array(kmers).alias("_k"))
    # Equal k-mers are neighbours now.  Where a run of them starts, numbering starts at 0.
    starts = F.filter(
        F.sequence(F.lit(0), F.size("_k") - 1),
        lambda i: (i == 0) | (F.shiftright(F.get("_k", i), PLACE_BITS) != F.shiftright(F.get("_k", i - 1), PLACE_BITS)),
    )
    steps = steps.select(*keep, "_k", starts.alias("_s"))
    numbers = F.flatten(
        F.transform("_s", lambda s, r: F.sequence(F.lit(0), F.coalesce(F.get("_s", r + 1), F.size("_k")) - s - 1))
    )
    numbered = F.zip_with(
        "_k", numbers, lambda k, n: _packed(F.xxhash64(F.shiftright(k, PLACE_BITS), n), k.bitwiseAND(F.lit(PLACE)))
    )
    steps = steps.select(*keep, F.sort_array(numbered).alias("_v"))
    same_bin = lambda a, b: F.shiftright(a, BIN_SHIFT) == F.shiftright(b, BIN_SHIFT)
    least = F.filter("_v", lambda v, i: (i < 2) | ~same_bin(F.get("_v", i - 2), v))
    steps = steps.select(*keep, least.alias("_m"))

    def code(v: Column, i: Column) -> Column:
        other = F.get("_m", i + 1)
        hashed, other_hashed = F.shiftright(v, PLACE_BITS), F.shiftright(other, PLACE_BITS)
        first = v.bitwiseAND(F.lit(PLACE)) < other.bitwiseAND(F.lit(PLACE))
        pair = (
            F.when(other.isNull() | ~same_bin(v, other), F.xxhash64(hashed))
            .when(first, F.xxhash64(hashed, other_hashed))
            .otherwise(F.xxhash64(other_hashed, hashed))
        )
        starts_bin = (i == 0) | ~same_bin(F.get("_m", i - 1), v)
        number = F.shiftleft(F.shiftright(v, BIN_SHIFT), 32)
        return F.when(starts_bin, number.bitwiseOR(F.shiftrightunsigned(pair, 32)))

    return steps.select(*keep, F.array_compact(F.transform("_m", code)).alias(name))


def likeness(a: str, b: str) -> Column:
    """Share of the bins filled on either side whose pairs agree: 1 for equal texts, 0 for unrelated ones."""
    bins = lambda c: F.transform(c, lambda x: F.shiftright(x, 32))
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(bins(a), bins(b)))


def readable(codes: str) -> Column:
    return F.array_join(F.transform(codes, lambda c: F.hex(c)), "")


def with_next(documents: DataFrame, columns: list[str]) -> DataFrame:
    """``documents`` with ``next_<column>`` of the following row by ``doc_id``; the first row follows the last.

    Rows are dealt into blocks of neighbouring ids, about equal in rows however the ids lie, so that no
    task sees more than its block.  Each block also receives the first row of the block after it."""
    size = documents.agg(F.sum(F.octet_length("text")).alias("bytes")).first().bytes or 0
    steps = [1 << k for k in reversed(range(max(1, min(MOST_BLOCKS, size // BLOCK_BYTES)).bit_length()))]
    count = 2 * steps[0]
    cuts = documents.agg(F.percentile_approx("doc_id", [k / count for k in range(1, count)], 100_000).alias("cuts")).first().cuts
    if cuts is None:
        cuts = [0] * (count - 1)
    bounds = F.array(*[F.lit(c) for c in cuts])
    halving = F.array(*[F.lit(s) for s in steps])
    block = F.aggregate(
        halving,
        F.lit(0),
        lambda at, step: at + F.when(F.get(bounds, at + step - 1) <= F.col("doc_id"), step).otherwise(0),
    )
    placed = documents.withColumn("_block", block)
    firsts = sorted((r.first, r._block) for r in placed.groupBy("_block").agg(F.min("doc_id").alias("first")).collect() if r.first is not None)
    guests = [F.when(F.col("doc_id") == first, F.lit(firsts[i - 1][1])) for i, (first, _) in enumerate(firsts)]
    visits = F.coalesce(*guests) if guests else F.lit(None).cast("int")
    spots = F.array(F.struct(F.lit(False).alias("guest"), F.col("_block").alias("at")), F.struct(F.lit(True).alias("guest"), visits.alias("at")))
    dealt = placed.withColumn("_spot", F.explode(F.filter(spots, lambda s: s["at"].isNotNull())))
    order = Window.partitionBy("_spot.at").orderBy("_spot.guest", "doc_id", F.xxhash64("text"))
    following = [F.lead(c).over(order).alias(f"next_{c}") for c in columns]
    return dealt.select(*documents.columns, "_spot", *following).where("not _spot.guest").drop("_spot")


def fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id, codes`` of every row of ``documents`` (``doc_id, text``)."""
    return with_fingerprint(documents.select("doc_id", "text"), "text", "codes").drop("text")


def edit_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """How far fingerprints follow an edit that replaces the second half of every document by the
    beginning of the next one, against their likeness to that next document itself."""
    return compare_with_edited(spark.read.parquet(f"{folder}/documents.parquet"))


def compare_with_edited(documents: DataFrame) -> DataFrame:
    """Fingerprints of ``documents`` (``doc_id, text``) and of their edited texts, with their likeness.

    A null text counts as empty; rows with equal ids follow one another; a single document is its own next."""
    own = with_fingerprint(documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")), "text", "codes")
    pairs = with_next(own, ["text", "codes"])
    length = F.length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - half), F.substring("next_text", F.lit(1), half))
    pairs = pairs.select("doc_id", "codes", "next_codes", length.cast("long").alias("n_chars"), edited.alias("edited"))
    return with_fingerprint(pairs, "edited", "edited_codes").select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        readable("codes").alias("fingerprint"),
        readable("edited_codes").alias("edited_fingerprint"),
        likeness("codes", "edited_codes").alias("near_edited"),
        likeness("codes", "next_codes").alias("near_next"),
    )
