"""A Katz back-off language model over words, counted and evaluated where the text lies.

The corpus is written once as blocks of documents, each with its own list of distinct words.  A block
asks for the corpus-wide totals of its words and word pairs, every one of them once, and gets
back numbers in the order of its questions; so what moves between machines are distinct items
of a block, never their occurrences, and a word or pair that makes up a third of a text
counts like any other.  With the answers, each block scores its tokens by the recursion

    p(w | h) = discounted count of (h, w) / (count of h + 1)     if the pair was seen,
             = back-off weight of h * p(w)                       otherwise.

The one added to a history's count leaves something for unseen words after histories all of
whose pairs are too frequent to be discounted; the back-off weight makes each sum exactly 1.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import words
from vitrine.llm.questions import ASKED, SPREAD, answer, ask, bucket_count, part_count, unpack
from vitrine.llm.tasks import map_groups, prepare
from vitrine.session import cut_lineage

#: Text in a block, in bytes.
BLOCK_BYTES = 4 << 20
#: Ends every document, and precedes its first word.
END = np.uint64(0x5D1E0FE2D)
#: Counts above this are trusted as they are; those up to it are discounted by Good-Turing.
TRUSTED = SPREAD - 2


def _of_equal_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches of up to ``BLOCK_BYTES`` of text; a longer text has its own."""
    held, size = [], 0
    for batch in batches:
        at = 0
        while at < len(batch):
            _, offsets = words.text_bytes(batch.column("text").slice(at))
            take = max(0 if held else 1, int(np.searchsorted(offsets, BLOCK_BYTES - size, "right")) - 1)
            if take:
                held.append(batch.slice(at, take))
                at, size = at + take, size + int(offsets[take])
            if at < len(batch):
                yield pa.concat_batches(held)
                held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def encode_blocks(documents: DataFrame, training: Column) -> DataFrame:
    """Blocks of documents: ids, tokens as places in the block's word list, and that list's hashes."""
    prepare(documents.sparkSession)
    kinds = {"block": pa.int64(), **dict.fromkeys(("doc_ids", "training", "ends", "tokens", "listed"), pa.binary())}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, part in enumerate(_of_equal_size(batches)):
            hashes, bounds = words.hash_words(part.column("text"))
            tokens = np.insert(hashes, bounds[1:], END)
            listed, places, counts = np.unique(tokens, return_inverse=True, return_counts=True)
            common = np.argsort(-counts, kind="stable")  # frequent words get small numbers, which compress well
            rank = np.empty(len(common), np.uint32)
            rank[common] = np.arange(len(common))
            ends = bounds[1:] + np.arange(1, len(part) + 1)
            ids = part.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()
            data = (ids, part.column("training").to_numpy(zero_copy_only=False), ends, rank[places], listed[common])
            yield pa.record_batch([pa.array([first + number])] + [pa.array([x.tobytes()], pa.binary()) for x in data], list(kinds))

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(training, F.lit(False)).alias("training"))
    return rows.mapInArrow(run, ", ".join(f"{k} {'long' if k == 'block' else 'binary'}" for k in kinds))


@dataclass
class Block:
    """A block with its distinct pairs of neighbouring words and how often training texts hold each."""

    row: dict

    def __post_init__(self):
        self.tokens = np.frombuffer(self.row["tokens"], np.uint32).astype(np.int64)
        self.listed = np.frombuffer(self.row["listed"], np.uint64)
        self.ends = np.frombuffer(self.row["ends"], np.int64)
        self.doc_ids = np.frombuffer(self.row["doc_ids"], np.int64)
        self.trained = np.repeat(np.frombuffer(self.row["training"], bool), np.diff(self.ends, prepend=0))

    def word_counts(self) -> np.ndarray:
        return np.bincount(self.tokens[self.trained], minlength=len(self.listed))

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pairs' first and second words, the pair at every token, and training counts."""
        end = int(np.flatnonzero(self.listed == END)[0])
        before = np.concatenate(([end], self.tokens[:-1]))  # a document's first word follows the last one's end
        pairs, at = np.unique(before << 32 | self.tokens, return_inverse=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, at, np.bincount(at[self.trained], minlength=len(pairs))

    def pair_keys(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return words.mix(self.listed[first] * np.uint64(3) + words.mix(self.listed[second]))


def discounts(spread: list[int]) -> np.ndarray:
    """Good-Turing factors for pairs seen 1 to ``TRUSTED`` times; where the counts of counts are too
    ragged for that, half a count is taken off instead."""
    n = np.array(spread, float)
    factors = np.ones(TRUSTED + 1)
    tail = (TRUSTED + 1) * n[TRUSTED + 1] / n[1] if n[1] else 1.0
    for r in range(1, TRUSTED + 1):
        turing = ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail) if n[r] and tail < 1 else 0.0
        factors[r] = turing if 0 < turing < 1 else (r - 0.5) / r
    return factors


def _per_block(blocks: DataFrame, function: Callable[[dict], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``function`` to one block after the other, so that a task holds a single one."""
    return map_groups(blocks, ["block"], lambda rows: pa.Table.from_batches([b for row in rows.to_pylist() for b in function(row)]), schema)


def _with_answers(blocks: DataFrame, **answers: DataFrame) -> DataFrame:
    for name, rows in answers.items():
        own = rows.groupBy("block").agg(F.collect_list(F.struct("part", "totals", "mine")).alias(name))
        blocks = blocks.join(own, "block")
    return blocks


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """Score every row of ``documents`` (``doc_id, text``) by a model of those for which ``training`` holds.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``: log10 probabilities of the whole
    text and its end, by single words with one added to every count, and by the back-off model.  A null
    or empty text is just its end.  Repeated rows count and are scored separately.  Without training rows
    both scores are those of a vocabulary with one unknown word."""
    spark = documents.sparkSession
    table = f"katz_blocks_{uuid.uuid4().hex}"
    encoded = encode_blocks(documents, training)
    # Stored by block, so that answers come to the blocks and the blocks stay.
    encoded.write.bucketBy(bucket_count(documents), "block").option("compression", "zstd").saveAsTable(table)
    try:
        return _score(spark.table(table), part_count(max(1, documents.rdd.getNumPartitions())))
    finally:
        spark.sql(f"DROP TABLE {table}")


def _score(blocks: DataFrame, parts: int) -> DataFrame:
    def ask_words(row: dict) -> Iterator[pa.RecordBatch]:
        block = Block(row)
        yield ask(row["block"], block.listed, block.word_counts(), parts)

    def ask_pairs(row: dict) -> Iterator[pa.RecordBatch]:
        block = Block(row)
        first, second, _, counts = block.pairs()
        yield ask(row["block"], block.pair_keys(first, second), counts, parts)

    word_totals = answer(_per_block(blocks, ask_words, ASKED), "word_totals")
    pair_totals = answer(_per_block(blocks, ask_pairs, ASKED), "pair_totals")
    per_count = [F.sum(F.get("spread", F.lit(i))).alias(str(i)) for i in range(TRUSTED + 3)]
    total = word_totals.agg(F.sum("total").alias("tokens"), F.sum(F.aggregate(F.slice("spread", 2, TRUSTED + 2), F.lit(0).cast("long"), lambda a, b: a + b)).alias("kinds")).first()
    tokens, kinds = int(total.tokens or 0), int(total.kinds or 0)
    factors = discounts([int(n or 0) for n in pair_totals.agg(*per_count).first()])

    def known(row: dict) -> tuple:
        """A block's pairs with all that the corpus says of them."""
        block = Block(row)
        first, second, at, _ = block.pairs()
        counts, _ = unpack(row["words"], block.listed)
        seen, mine = unpack(row["pairs"], block.pair_keys(first, second))
        single = (counts + 1) / (tokens + kinds + 1)
        factor = np.where(seen <= TRUSTED, factors[np.minimum(seen, TRUSTED).astype(int)], 1.0)
        return block, first, second, at, counts, single, seen, mine, factor * seen / (counts[first] + 1)

    def ask_weights(row: dict) -> Iterator[pa.RecordBatch]:
        """Each pair once in the corpus: what its first word gives to seen words, and what those have on their own."""
        block, first, second, _, _, single, seen, mine, pair = known(row)
        own = mine & (seen > 0)
        sums = [np.bincount(first[own], share[own], len(block.listed)) for share in (pair, single[second])]
        yield ask(row["block"], block.listed, np.stack(sums, 1), parts)

    both = _with_answers(blocks, words=word_totals, pairs=pair_totals)
    given = answer(_per_block(both, ask_weights, ASKED), "given")

    def score(row: dict) -> Iterator[pa.RecordBatch]:
        block, first, second, at, counts, single, seen, _, pair = known(row)
        sums_of_seen, _ = unpack(row["given"], block.listed)
        weight = (1 - sums_of_seen[:, 0]) / (1 - sums_of_seen[:, 1])
        by_pair = np.log10(np.where(seen > 0, pair, weight[first] * single[second]))
        starts = np.concatenate(([0], block.ends[:-1]))
        lengths = block.ends - starts
        sums = lambda x: np.add.reduceat(x, starts)
        yield pa.record_batch(
            [
                pa.array(block.doc_ids, mask=block.doc_ids == np.iinfo(np.int64).min),
                pa.array(lengths),
                pa.array(sums((counts[block.tokens] > 0).astype(np.int64))),
                pa.array(np.full(len(lengths), tokens)),
                pa.array(sums(np.log10(single)[block.tokens])),
                pa.array(sums(by_pair[at])),
            ],
            ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
        )

    everything = _with_answers(blocks, words=word_totals, pairs=pair_totals, given=given)
    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return cut_lineage(_per_block(everything, score, schema), "scores")


def corpus_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document by a model of six sevenths of the corpus; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_texts(spark.read.parquet(f"{folder}/documents.parquet"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
