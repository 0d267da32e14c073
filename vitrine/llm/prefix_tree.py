"""The tree of shared openings of conversations, and the words that processing each opening once would save.

A conversation's turns are digested, and the digests laid end to end are its path, so that two conversations
share their first n turns when the first n digests of their paths agree.  Sorted by path, all conversations
below a node of the tree stand together.  They are dealt to shards by range, between splitter paths that every
task knows.  A node that starts no splitter path lies in one shard, which finishes it in one pass over its
sorted conversations.  The others, the skeleton, can run over several shards; each shard gives its part of
them, and the parts are added up at the end.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tasks import map_batches, prepare
from vitrine.session import cut_lineage

#: Bytes of a turn's digest.
DIGEST = 16
#: Conversations looked at for each shard to choose the splitters.
LOOKED_AT = 30
#: Ids of conversations that end at one node are passed on so many at a time.
ENDS_TOGETHER = 2_000

PART = (
    "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, "
    "splitter int, parent_splitter int, words long, first_end long, ends string"
)


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns``: each conversation's turns in order, as structs of the turn's ``digest`` and its number of ``words``.

    ``conversations`` has a row per turn (``conv_id, turn, role, text``).  Null turns come first and equal ones
    in the order of their digests; a null role or text is empty, repeated rows are turns of their own, and rows
    without a ``conv_id`` belong to no conversation.  Other columns are ignored."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text).cast("binary"))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    turn = F.struct("turn", digest.alias("digest"), words.alias("words"))
    turns = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["digest"].alias("digest"), t["words"].alias("words")))
    kept = conversations.where("conv_id is not null")
    return kept.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(turns.alias("turns"))


def _shared(a: bytes, b: bytes) -> int:
    """How many first turns two paths share."""
    low, high = 0, min(len(a), len(b)) // DIGEST
    if a[: high * DIGEST] == b[: high * DIGEST]:
        return high
    while low < high:
        middle = (low + high + 1) // 2
        if a[: middle * DIGEST] == b[: middle * DIGEST]:
            low = middle
        else:
            high = middle - 1
    return low


class Skeleton:
    """The tree of the splitter paths: a node is named by the first splitter below it and its depth."""

    def __init__(self, splitters: list[tuple[bytes, int]]):
        self.splitters = splitters
        self.shared = [0] + [_shared(a[0], b[0]) for a, b in zip(splitters, splitters[1:])]

    def shard(self, path: bytes, conv_id: int) -> int:
        return bisect_right(self.splitters, (path, conv_id))

    def depth(self, shard: int, path: bytes) -> int:
        """How deep the nodes above ``path`` belong to the skeleton."""
        return max((_shared(path, self.splitters[i][0]) for i in (shard - 1, shard) if 0 <= i < len(self.splitters)), default=0)

    def name(self, shard: int, path: bytes, depth: int) -> int:
        """The first splitter below the node at ``depth`` above ``path``."""
        if not depth:
            return 0
        at = shard if shard < len(self.splitters) and _shared(path, self.splitters[shard][0]) >= depth else shard - 1
        while self.shared[at] >= depth:
            at -= 1
        return at


class IdDigest:
    """SHA-256 of ids in decimal, joined by commas."""

    def __init__(self):
        self.digest, self.between = hashlib.sha256(), b""

    def add(self, ids: list[int] | str) -> None:
        text = ids if isinstance(ids, str) else ",".join(map(str, ids))
        self.digest.update(self.between + text.encode())
        self.between = b","

    def hexdigest(self) -> str:
        return self.digest.hexdigest()


@dataclass
class Node:
    """A node while conversations below it are read."""

    depth: int
    splitter: int | None
    words: int
    conv_id: int
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: list[int] = field(default_factory=list)
    digest: IdDigest = field(default_factory=IdDigest)
    finished: list[tuple] = field(default_factory=list)


class Shard:
    """Reads sorted conversations and gives the rows of the nodes that they complete."""

    def __init__(self, skeleton: Skeleton):
        self.skeleton, self.open, self.path, self.shard, self.rows = skeleton, [], b"", None, []

    def add(self, shard: int, conv_id: int, path: bytes, words: list[int]) -> None:
        if shard != self.shard:
            self.close(0)
            self.shard, self.path = shard, b""
        same = _shared(self.path, path)
        if self.open:
            self.close(same + 1)
        if len(self.open) <= len(path) // DIGEST:
            in_skeleton = self.skeleton.depth(shard, path)
            for depth in range(len(self.open), len(path) // DIGEST + 1):
                splitter = self.skeleton.name(shard, path, depth) if depth <= in_skeleton else None
                self.open.append(Node(depth, splitter, words[depth - 1] if depth else 0, conv_id))
        self.path = path
        node = self.open[-1]
        node.n_convs += 1
        node.conv_id = min(node.conv_id, conv_id)
        node.ends.append(conv_id)
        if len(node.ends) == ENDS_TOGETHER:
            self.send_ends(node)

    def send_ends(self, node: Node) -> None:
        """Pass on the ids gathered so far: to the node's digest, or as a row where other shards may have more."""
        if node.ends and node.splitter is None:
            node.digest.add(node.ends)
        elif node.ends:
            ends = (node.ends[0], ",".join(map(str, node.ends)))
            self.rows.append((None, node.depth, *[None] * 6, node.splitter, None, None, *ends))
        node.ends = []

    def close(self, upto: int) -> None:
        """Finish the open nodes from depth ``upto`` on, deepest first."""
        while len(self.open) > upto:
            node = self.open.pop()
            self.send_ends(node)
            parent = self.open[-1] if self.open else None
            if node.splitter is None:
                node.n_leaves += not node.n_children
                node.saved += (node.n_convs - 1) * node.words
                parent.n_children += 1
                row = (node.n_convs, node.n_children, node.n_leaves, node.saved, node.digest.hexdigest(), None)
                own = (node.conv_id, node.depth)
                if parent.splitter is None:
                    parent.finished.append(own + row)
                else:
                    self.rows.append((*own, None, *row, parent.splitter, None, None, None))
                # All below this node is finished now, and so is its own smallest id.
                self.rows += [(c, d, node.conv_id, *rest, None, None, None, None) for c, d, *rest in node.finished]
            else:
                above = parent.splitter if parent else None
                own = (node.n_convs, node.n_children, node.n_leaves, node.saved, None, node.splitter)
                self.rows.append((node.conv_id, node.depth, None, *own, above, node.words, None, None))
            if parent:
                parent.conv_id = min(parent.conv_id, node.conv_id)
                parent.n_convs += node.n_convs
                parent.n_leaves += node.n_leaves
                parent.saved += node.saved

    def taken(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        names = [column.split()[0] for column in PART.split(", ")]
        types = {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}
        columns = zip(*rows) if rows else [[]] * len(names)
        return pa.record_batch([pa.array(c, types[t.split()[1]]) for c, t in zip(columns, PART.split(", "))], names)


def _splitters(paths: DataFrame, shards: int) -> list[tuple[bytes, int]]:
    """Where one shard ends and the next begins, from as many conversations as give each shard ``LOOKED_AT``."""
    looked_at = paths.orderBy(F.xxhash64("conv_id"), "conv_id").limit(shards * LOOKED_AT)
    found = sorted((bytes(r.path), r.conv_id) for r in looked_at.collect())
    return [found[len(found) * i // shards] for i in range(1, shards)] if len(found) >= shards else found[1:]


def _parts(paths: DataFrame, skeleton: Skeleton) -> DataFrame:
    """What every shard finds: finished nodes, its parts of the skeleton, and the ends there (see ``PART``)."""

    def deal(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())
        yield batch.append_column("shard", pa.array([skeleton.shard(*row) for row in rows], pa.int32()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Shard(skeleton)
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("shard", "conv_id", "path", "words"))):
                shard.add(*row)
            yield shard.taken()
        shard.close(0)
        yield shard.taken()

    prepare(paths.sparkSession)
    dealt = map_batches(paths, deal, "conv_id long, path binary, words array<int>, shard int")
    shards = dealt.repartitionById(len(skeleton.splitters) + 1, F.col("shard")).sortWithinPartitions("shard", "path", "conv_id")
    return shards.mapInArrow(read, PART)


def _digests(parts: DataFrame) -> DataFrame:
    """``splitter, depth, ends_sha256`` of the skeleton's nodes: their ends in order, read as a stream."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for splitter, depth, ends in zip(*(batch.column(c).to_pylist() for c in ("splitter", "depth", "ends"))):
                if node != (splitter, depth):
                    done += [(*node, digest.hexdigest())] if node else []
                    node, digest = (splitter, depth), IdDigest()
                digest.add(ends)
            yield result(done)
        yield result([(*node, digest.hexdigest())] if node else [])

    def result(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else ([], [], [])
        types = (pa.int32(), pa.int32(), pa.string())
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["splitter", "depth", "ends_sha256"])

    ends = parts.where("ends is not null").select("splitter", "depth", "first_end", "ends")
    ordered = ends.repartition("splitter", "depth").sortWithinPartitions("splitter", "depth", "first_end")
    return ordered.mapInArrow(read, "splitter int, depth int, ends_sha256 string")


def _whole_skeleton(parts: DataFrame) -> list[tuple]:
    """The skeleton's nodes with their names, added up from all shards' parts of them.

    Like the splitters that every task holds, they are few.  The shards have counted all that lies below a
    node but the skeleton's own nodes, so these are added here, the deepest first."""
    own = parts.where("splitter is not null and ends is null").groupBy("splitter", "depth")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    rows = own.agg(F.min("conv_id").alias("conv_id"), F.first("parent_splitter").alias("parent"), F.first("words").alias("words"), *sums).collect()
    nodes = {(r.splitter, r.depth): r for r in rows}
    digests = {(r.splitter, r.depth): r.ends_sha256 for r in _digests(parts).collect()}
    children, leaves, saved, out = Counter(), Counter(), Counter(), []
    for name, r in sorted(nodes.items(), key=lambda item: -item[0][1]):
        children[name] += r.n_children
        leaves[name] += not children[name]
        saved[name] += (r.n_convs - 1) * r.words
        above = (r.parent, r.depth - 1)
        if r.depth:
            children[above] += 1
            leaves[above] += leaves[name]
            saved[above] += saved[name]
        counts = (r.n_convs, children[name], r.n_leaves + leaves[name], r.saved_tokens + saved[name])
        parent = nodes[above].conv_id if r.depth else None
        out.append((r.splitter, r.conv_id, r.depth, parent, *counts, digests.get(name, IdDigest().hexdigest())))
    return out


def prefix_tree(paths: DataFrame) -> DataFrame:
    """One row per node of the tree of openings: every distinct sequence of first turns, from none (``depth`` 0) on.

    ``paths`` has one row per conversation, as :func:`conversation_paths` gives them; ``turns`` may be empty.
    A node is named by its ``depth`` and ``conv_id``, the smallest id among its ``n_convs`` conversations, and
    ``parent_conv_id`` names the node above it.  ``n_children`` and ``n_leaves`` count the nodes right below it
    and the childless ones in its subtree.  ``saved_tokens`` are the words that need no second reading when
    every node of the subtree is processed once.  ``ends_sha256`` digests the ids of the conversations that
    end there: in decimal, ascending and joined by commas.  Without conversations there are no nodes."""
    spark = paths.sparkSession
    path = F.unhex(F.array_join("turns.digest", ""))
    paths = cut_lineage(paths.select("conv_id", path.alias("path"), F.col("turns.words").alias("words")), "paths")
    skeleton = Skeleton(_splitters(paths, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    parts = cut_lineage(_parts(paths, skeleton), "parts")
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    types = [column for column in PART.split(", ") if column.split()[0] in names]
    whole = spark.createDataFrame(_whole_skeleton(parts), ", ".join(["splitter int", *types]))
    above = whole.select(F.col("splitter").alias("parent_splitter"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above"))
    finished = parts.where("splitter is null").join(above, ["parent_splitter", "depth"], "left")
    finished = finished.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return finished.select(names).unionByName(whole.select(names)).withColumn("depth", F.col("depth").cast("long"))
