"""Toxicity by a weighted lexicon.

The lexicon is learned from labelled documents: words and word beginnings that toxic
documents use in many different contexts and other documents hardly ever.  Phrases in which
such a word is harmless are learned as exceptions.  All of them are found in one pass by an
Aho-Corasick automaton, after look-alike letters and digits used as letters have been folded.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.tasks import map_batches, packed
from vitrine.session import cut_lineage

#: Labelled documents from which the lexicon and the score's scale are fitted, at most.
SAMPLE = 20_000
#: Cyrillic and Greek letters that look like Latin ones, and digits and signs that stand in for letters.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "х": "x", "у": "y", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d",
    "к": "k", "м": "m", "т": "t", "в": "b", "н": "h", "α": "a", "ε": "e", "ο": "o", "ρ": "p", "ι": "i", "κ": "k",
    "ν": "v", "τ": "t", "υ": "u", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s",
}
#: Zero-width characters, which split a word without showing.
INVISIBLE = "­​‌‍⁠﻿"
_FOLD = str.maketrans(
    {c: " " for c in "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~«»“”‘’…¿¡"}
    | {c: None for c in INVISIBLE}
    | {chr(c + 0xFEE0): chr(c) for c in range(97, 123)}
    | LOOKALIKES
)


def fold(text: str) -> str:
    """Lower-case words parted and enclosed by single spaces, disguised letters undone."""
    return f" {' '.join(text.lower().translate(_FOLD).split())} "


def candidates(word: str) -> list[str]:
    """A folded word and its beginnings, as they stand in a folded text."""
    return [f" {word} ", *(f" {word[:k]}" for k in range(4, min(len(word), 9)))]


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    scale: tuple[float, float, float]


def _features(labelled: DataFrame) -> DataFrame:
    """``entry, toxic, context`` rows: where labelled documents use each candidate entry or phrase.

    A toxic document gives one row per neighbouring word, so that copies of one document, which
    repeat the same neighbours, do not pass for wide use."""

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(batch), 200):
            part = batch.slice(start, 200)
            found: Counter = Counter()
            for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist()):
                words = fold(text or "").split()
                if toxic:
                    found.update({(e, 1, n) for w, n in zip(words, words[1:] + [""]) for e in candidates(w)})
                else:
                    found.update({(e, 0, "") for w in set(words) for e in candidates(w)})
            entries, toxic, nexts = zip(*found) if found else ((), (), ())
            yield pa.record_batch(
                [pa.array(entries, pa.string()), pa.array(toxic, pa.int32()), pa.array(nexts, pa.string()), pa.array(found.values(), pa.int64())],
                ["entry", "toxic", "context", "uses"],
            )

    return map_batches(labelled.select("text", "toxic"), run, "entry string, toxic int, context string, uses long")


def _lexicon(labelled: DataFrame, toxic: int, clean: int) -> dict[str, float]:
    used = _features(labelled).groupBy("entry", "toxic", "context").agg(F.sum("uses").alias("uses"))
    counts = used.groupBy("entry").agg(
        F.sum(F.col("toxic")).alias("contexts"), F.sum(F.when(F.col("toxic") == 0, F.col("uses")).otherwise(0)).alias("clean")
    )
    weight = F.log((F.col("contexts") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    telling = counts.where("contexts >= 6").withColumn("weight", weight).where("weight >= 3.5")
    rows = telling.collect()  # words of the labelled documents, of which there are at most SAMPLE
    weights: dict[str, float] = {}
    for row in sorted(rows, key=lambda r: (len(r.entry.strip()), r.entry)):
        # A word whose beginning is already an entry would count twice.
        if not any(row.entry.startswith(row.entry[:k]) and row.entry[:k] in weights for k in range(5, len(row.entry))):
            weights[row.entry] = float(row.weight)
    return weights


def _exceptions(labelled: DataFrame, weights: dict[str, float]) -> dict[str, float]:
    """Two-word phrases with an entry that only documents without toxicity use."""
    if not weights:
        return {}

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(weights)
        phrases: Counter = Counter()
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            folded = fold(text or "")
            own = set()
            for end, entry in automaton.iter(folded):
                begin = end - len(entry) + 1
                stop = folded.find(" ", begin + 1)
                after, before = folded.find(" ", stop + 1), folded.rfind(" ", 0, begin)
                if after > 0:
                    own.add((folded[begin : after + 1], entry, toxic))
                if before >= 0:
                    own.add((folded[before : stop + 1], entry, toxic))
            phrases.update(own)
        keys = list(phrases)
        yield pa.record_batch(
            [pa.array([k[i] for k in keys], kind) for i, kind in enumerate((pa.string(), pa.string(), pa.int32()))]
            + [pa.array([phrases[k] for k in keys], pa.int64())],
            ["phrase", "entry", "toxic", "uses"],
        )

    found = map_batches(labelled.select("text", "toxic"), run, "phrase string, entry string, toxic int, uses long")
    harmless = found.groupBy("phrase").agg(
        F.sum(F.col("uses") * (1 - F.col("toxic"))).alias("clean"), F.sum(F.col("uses") * F.col("toxic")).alias("bad"), F.min("entry").alias("entry")
    )
    rows = harmless.where("clean >= 3 and bad = 0").collect()
    return {r.phrase: -weights[r.entry] for r in rows}


def _automaton(weights: dict[str, float]):
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for entry in weights:
        automaton.add_word(entry, entry)
    if weights:
        automaton.make_automaton()
    return automaton


def _matched(documents: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``documents`` without its text, with the weight of all matches and the number of characters.

    Packed documents, which hold their text inside ``document``, stay whole."""
    kept = [f for f in documents.schema.fields if f.name != "text"]
    whole = "text" not in documents.columns

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(weights)
        sums, sizes = [], []
        for text in batch.column("document").field("text") if whole else batch.column("text"):
            folded = fold(text.as_py() or "")
            sums.append(max(0.0, sum(weights[e] for _, e in automaton.iter(folded))) if weights else 0.0)
            sizes.append(len(folded))
        columns = [batch.column(f.name) for f in kept]
        yield pa.record_batch([*columns, pa.array(sums, pa.float64()), pa.array(sizes, pa.int64())], [*(f.name for f in kept), "weight", "size"])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["weight double", "size long"])
    return map_batches(documents, run, schema)


def _inputs(weight: np.ndarray, size: np.ndarray) -> np.ndarray:
    """What the score is made of: the weight of the matches, and that weight for the text's length."""
    return np.stack([np.ones(len(weight)), np.log1p(weight), np.log1p(1000 * weight / np.maximum(size, 50))], 1)


def fit(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn lexicon, exceptions and scale from ``documents`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``).

    At most ``SAMPLE`` labelled rows take part, chosen by a hash of their id.  Null labels do not
    count; without labels of both kinds the model scores every text 0, and without any telling word all texts alike."""
    chosen = (
        labels.where("toxic is not null")
        .select(F.col("doc_id").alias("labelled_id"), F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(SAMPLE)
    )
    labelled = cut_lineage(
        documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select("text", "toxic"), "labelled"
    )
    counts = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if not counts.get(0) or not counts.get(1):
        return ToxicityModel({}, (-20.0, 0.0, 0.0))
    weights = _lexicon(labelled, counts[1], counts[0])
    weights |= _exceptions(labelled, weights)
    rows = _matched(labelled, weights).select("weight", "size", "toxic").toPandas()
    x, y = _inputs(rows["weight"].to_numpy(), rows["size"].to_numpy()), rows["toxic"].to_numpy()
    scale = np.zeros(3)
    for _ in range(30):  # Newton steps of a logistic regression that is held back a little
        p = 1 / (1 + np.exp(-np.clip(x @ scale, -30, 30)))
        hold = np.diag([1e-3, 1e-1, 1e-1])
        scale += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + hold, x.T @ (y - p) - hold @ scale)
    return ToxicityModel(weights, tuple(float(v) for v in scale))


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, toxicity`` (0 to 1) of every row of ``documents`` (``doc_id, text``).

    Null and empty texts match nothing and get the lowest score; repeated rows each get their own."""
    return _scored(_matched(documents.select("doc_id", "text"), model.weights), model).select("doc_id", F.col("score").alias("toxicity"))


def _scored(matched: DataFrame, model: ToxicityModel) -> DataFrame:
    base, total, dense = model.scale
    per_length = F.log1p(1000 * F.col("weight") / F.greatest("size", F.lit(50)))
    return matched.withColumn("score", 1 / (1 + F.exp(-(base + total * F.log1p("weight") + dense * per_length))))


def held_out() -> Column:
    """Documents whose labels are never learned from, so that they can judge the model."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model that has not seen the held-out fifth's labels."""
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = fit(documents, labels.where(~held_out()))
    return score(documents, model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without the rows that the model calls toxic; all columns stay."""
    model = fit(documents, labels.where(~held_out()))
    matched = _matched(packed(documents), model.weights)
    return _scored(matched, model).where("score < 0.5").select("document.*")
