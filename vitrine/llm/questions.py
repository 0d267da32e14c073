"""Corpus-wide totals for blocks of text that stay where they are.

A block asks for the totals of its distinct keys, each once with the block's own value.  All
questions about a key meet in one task, which answers every block in the order of its
questions, so that answers carry no keys.  However often a key occurs, a block asks once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitrine.llm.tasks import map_groups
from vitrine.session import cut_lineage

#: Totals from this on are counted together in an answer's ``spread``.
SPREAD = 7


def _pack(keys: np.ndarray) -> bytes:
    """Sorted keys as all of their first bytes, all of their second ones and so on: the upper ones compress well."""
    return keys.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def ask(block: int, keys: np.ndarray, values: np.ndarray, parts: int) -> pa.RecordBatch:
    """Questions for the totals of ``keys``, dealt by their upper bits over ``parts`` (a power of 2).

    ``values`` has one number for each key, or a row of numbers that are totalled side by side."""
    order = np.argsort(keys)
    keys, values = keys[order], values[order].astype(np.float64)
    cuts = np.searchsorted(keys, np.array([(k << 64) // parts for k in range(parts)], np.uint64))
    cuts = np.append(cuts, len(keys))
    # Parts without a question are left out, except that every block asks something.
    spans = [(k, a, b) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b] or [(0, 0, 0)]
    columns = [[block] * len(spans), [k for k, _, _ in spans], [_pack(keys[a:b]) for _, a, b in spans], [values[a:b].tobytes() for _, a, b in spans]]
    kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["block", "part", "keys", "values"])


ASKED = "block long, part long, keys binary, values binary"


def part_count(partitions: int) -> int:
    """A power of 2 that keeps each part's keys within one task's memory, given the corpus's partitions."""
    return 1 << (4 * partitions - 1).bit_length()


def bucket_count(documents: DataFrame) -> int:
    """Buckets for a table of blocks: as many as Spark wants of shuffle partitions at least, since with
    fewer it would deal the blocks out again instead of bringing the answers to them."""
    wanted = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(wanted, documents.rdd.getNumPartitions())


def answer(asked: DataFrame, name: str) -> DataFrame:
    """Totals for every question, in its order: ``block, part, totals``, ``mine`` where the block is the one that
    speaks for the key, and in one row of a part the number of its keys by total (``spread``) and their sum."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("block")
        keys = [_unpack(k.as_py()) for k in rows.column("keys")]
        values = np.concatenate([np.frombuffer(v.as_py(), np.float64) for v in rows.column("values")])
        distinct, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        values = values.reshape(len(at), -1) if len(at) else np.zeros((0, 1))
        totals = np.stack([np.bincount(at, column, len(distinct)) for column in values.T], 1)
        mine = np.zeros(len(at), bool)
        mine[first] = True
        cuts = np.cumsum([0] + [len(k) for k in keys])
        spread = np.bincount(np.minimum(totals[:, 0], SPREAD).astype(int), minlength=SPREAD + 1)
        none = [None] * (len(keys) - 1)
        given = totals[at]
        return pa.table(
            {
                "block": rows.column("block"),
                "part": rows.column("part"),
                "totals": pa.array([given[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
                "mine": pa.array([np.packbits(mine[a:b]).tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
                "spread": pa.array([spread.tolist(), *none], pa.list_(pa.int64())),
                "total": pa.array([float(totals[:, 0].sum()), *none], pa.float64()),
            }
        )

    schema = "block long, part long, totals binary, mine binary, spread array<long>, total double"
    return cut_lineage(map_groups(asked, ["part"], run, schema), name)


def unpack(answers: list[dict], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put a block's answers back into the order of ``keys``: totals, and whether it speaks for the key."""
    answers = sorted(answers, key=lambda a: a["part"])
    totals = np.concatenate([np.frombuffer(a["totals"], np.float64) for a in answers])
    width = max(1, len(totals) // max(1, len(keys)))
    mine = np.concatenate([np.unpackbits(np.frombuffer(a["mine"], np.uint8))[: len(a["totals"]) // (8 * width)] for a in answers])
    order = np.argsort(keys)
    totals = totals.reshape(-1, width) if width > 1 else totals
    out, owned = np.empty(totals.shape), np.empty(len(keys), bool)
    out[order], owned[order] = totals, mine
    return out, owned
