"""BPE encoding by guess and proof, and decoding.

A word's longest known pieces, taken greedily from the left, are usually its BPE encoding.
They are exactly when no merge would join two neighbouring pieces while they grow, which
array operations decide for all neighbours of all new words at once.  Only words that
fail are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.tasks import map_batches
from vitrine.llm.token_counts import UNSETTLED

#: Separators, not part of ``str.isspace`` alone, on which Python and the tokenizer disagree.
CONTROLS = regex.compile("[\x1c-\x1f]")
WHITE = regex.compile(r"\s+")
#: How a word falls into pre-tokens.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_ALPHABET = {b: chr(b) for b in _PRINTABLE} | {
    b: chr(256 + i) for i, b in enumerate(x for x in range(256) if x not in _PRINTABLE)
}
NEVER = np.int64(2**40)
#: Distinct words whose encoding a task remembers before it starts afresh.
REMEMBERED = 600_000


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> "WordEncoder":
    return WordEncoder(vocabulary)


@lru_cache(maxsize=2)
def _entries(vocabulary: str) -> list[str]:
    """The text of every id; decoding needs nothing else of a vocabulary."""
    definition = json.loads(vocabulary)
    names = {i: text for text, i in definition["model"]["vocab"].items()}
    names |= {token["id"]: token["content"] for token in definition["added_tokens"]}
    return [names.get(i, "") for i in range(max(names) + 1)]


def _forget() -> None:
    _encoder.cache_clear()
    _entries.cache_clear()


class WordEncoder(dict):
    """Encodings of whitespace-delimited words, as little-endian 32-bit ids.

    For vocabularies whose pre-tokens never span white space and end in a word-end suffix."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        model = json.loads(vocabulary)["model"]
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.suffix = model["end_of_word_suffix"] or ""
        self.ids = model["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(pairs):
            joined = (a.removesuffix(self.suffix) if self.suffix else a) + b
            self.merges.setdefault((self.ids[a], self.ids[b]), (rank, self.ids[joined]))
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = {t.content: i.to_bytes(4, "little") for i, t in added.items()}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._derive()

    def _derive(self) -> None:
        """How merging builds each vocabulary entry: its last two parts and that merge's rank.

        Entries that merging never reaches from their own text are not proposed."""
        size = max(self.ids.values()) + 1
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        self.rank = np.full(size, -1, np.int64)
        self.proposed: dict[str, int] = {}
        for text, token in self.ids.items():
            merged, last = self.merge(self.symbols(text))
            if merged == [token]:
                self.proposed[text] = token
                if last:
                    self.left[token], self.right[token] = last
                    self.rank[token] = self.merges[last][0]
        self.longest = max(len(t.removesuffix(self.suffix)) for t in self.proposed)
        keys = np.array([(a << 32) | b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks = np.array([r for r, _ in self.merges.values()], np.int64)[order]

    def symbols(self, text: str) -> list[int]:
        """Single characters, the last one with the word-end suffix if the text has it."""
        ended = bool(self.suffix) and text.endswith(self.suffix) and len(text) > len(self.suffix)
        characters = list(text.removesuffix(self.suffix)) if ended else list(text)
        if ended:
            characters[-1] += self.suffix
        return [self.ids[c] for c in characters if c in self.ids]

    def merge(self, tokens: list[int]) -> tuple[list[int], tuple[int, int] | None]:
        """Exact BPE: the lowest-ranked pair first, the leftmost of equals.  Also the last pair merged."""
        after = [*range(1, len(tokens)), -1]
        before = [-1, *range(len(tokens) - 1)]
        heap = [(m[0], i, pair) for i, pair in enumerate(zip(tokens, tokens[1:])) if (m := self.merges.get(pair))]
        heapq.heapify(heap)
        last = None
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if tokens[i] != pair[0] or j < 0 or tokens[j] != pair[1]:
                continue
            last = pair
            tokens[i], tokens[j] = self.merges[pair][1], -1
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (m := self.merges.get((tokens[a], tokens[b]))):
                    heapq.heappush(heap, (m[0], a, (tokens[a], tokens[b])))
        return [t for t in tokens if t >= 0], last

    def propose(self, piece: str) -> list[int] | None:
        """Longest known entries from the left; ``piece`` is a pre-token without its suffix."""
        out, at, size, known = [], 0, len(piece), self.proposed
        while at < size:
            if size - at <= self.longest and (token := known.get(piece[at:] + self.suffix)) is not None:
                out.append(token)
                return out
            for end in range(min(size - 1, at + self.longest), at, -1):
                if (token := known.get(piece[at:end])) is not None:
                    out.append(token)
                    at = end
                    break
            else:
                return None
        return out

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the text of ``a`` followed by that of ``b`` gives just these two.

        Both grow by merges.  From the finished pair back to single characters, this visits every
        two parts that touch at the seam at the same time, and asks whether their own merge comes
        before the merges that take them up into larger parts."""
        good = np.ones(len(a), bool)
        open_ = np.arange(len(a))
        a, b = a.copy(), b.copy()
        a_taken, b_taken = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(open_):
            keys = (a.astype(np.int64) << 32) | b
            at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            rank = np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)
            # Of equal ranks the leftmost merge comes first: a's own one is further left, b's is not.
            joins = (rank < a_taken) & (rank <= b_taken) & (rank < NEVER)
            good[open_[joins]] = False
            a_rank, b_rank = self.rank[a], self.rank[b]
            keep = ~joins & ((a_rank >= 0) | (b_rank >= 0))
            undo_b = b_rank >= a_rank
            b_taken = np.where(undo_b, b_rank, b_taken)[keep]
            a_taken = np.where(undo_b, a_taken, a_rank)[keep]
            a, b = np.where(undo_b, a, self.right[a])[keep], np.where(undo_b, self.left[b], b)[keep]
            open_ = open_[keep]
        return good

    def pieces(self, words: list[str]) -> list[list[str]]:
        """The pre-tokens of each word, in the vocabulary's byte alphabet."""
        out = []
        for word in words:
            if word.isascii() and word.isprintable():
                out.append(PARTS.findall(word.lower()))
            elif not UNSETTLED.search(word) and "Σ" not in word and unicodedata.is_normalized("NFC", word):
                out.append(["".join([BYTE_ALPHABET[b] for b in p.encode()]) for p in PARTS.findall(word.lower())])
            else:
                normal = self.tokenizer.normalizer.normalize_str(word)
                out.append([p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)])
        return out

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self]
        if len(self) + len(new) > REMEMBERED:
            self.clear()
            new = list(words)
        if not new:
            return
        pieces = self.pieces(new)
        distinct = list({p for parts in pieces for p in parts})
        guesses = [self.propose(p) for p in distinct]
        flat = np.array([t for g in guesses for t in g or ()], np.int64)
        sizes = np.array([len(g or ()) for g in guesses])
        owner = np.repeat(np.arange(len(guesses)), sizes)
        inner = np.flatnonzero(owner[1:] == owner[:-1]) if len(flat) else np.zeros(0, int)
        pairs, back = np.unique((flat[inner] << 32) | flat[inner + 1], return_inverse=True)
        wrong = ~self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)[back]
        failed = {i for i, g in enumerate(guesses) if g is None} | set(owner[inner[wrong]].tolist())
        encoded = {}
        for i, piece in enumerate(distinct):
            tokens = self.merge(self.symbols(piece + self.suffix))[0] if i in failed else guesses[i]
            encoded[piece] = np.array(tokens, "<u4").tobytes()
        for word, parts in zip(new, pieces):
            self[word] = b"".join([encoded[p] for p in parts])

    def split(self, text: str) -> list[str]:
        return text.split() if not CONTROLS.search(text) else [w for w in WHITE.split(text) if w]


def _encoded(batch: pa.RecordBatch, vocabulary: str) -> Iterator[pa.RecordBatch]:
    known = _encoder(vocabulary)  # built once a task
    for start in range(0, len(batch), 500):
        rows = []
        for text in batch.column("text").slice(start, 500).to_pylist():
            if known.special_pattern and "<" in (text or ""):
                rows.append([p if p in known.special else known.split(p) for p in known.special_pattern.split(text)])
            else:
                rows.append([known.split(text or "")])
        known.learn({w for row in rows for part in row if isinstance(part, list) for w in part})
        ids = [
            b"".join([known.special[p] if isinstance(p, str) else b"".join(map(known.__getitem__, p)) for p in row])
            for row in rows
        ]
        yield pa.record_batch([batch.column("doc_id").slice(start, 500), pa.array(ids, pa.binary())], ["doc_id", "ids"])


def _decoded(batch: pa.RecordBatch, vocabulary: str) -> Iterator[pa.RecordBatch]:
    entries = _entries(vocabulary)
    for start in range(0, len(batch), 200):
        part = batch.slice(start, 200)
        texts = [
            None if ids is None else " ".join(map(entries.__getitem__, np.frombuffer(ids, "<u4").tolist()))
            for ids in part.column("ids").to_pylist()
        ]
        yield pa.record_batch([part.column("doc_id"), part.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def encode(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, ids`` of every row of ``documents`` (``doc_id, text``); ids are packed as
    little-endian unsigned 32-bit integers, the form in which training reads them.

    ``vocabulary`` is a tokenizer definition (JSON text).  A null or empty text has no ids; repeated
    rows and null doc_ids each give their own row."""
    return map_batches(_texts(documents), lambda batch: _encoded(batch, vocabulary), "doc_id long, ids binary", _forget)


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` (``doc_id, ids`` as :func:`encode` packs them) with ``decoded``, the text of the ids:
    each id's vocabulary entry, parted by spaces.  Null ids give a null text, no ids an empty one."""
    schema = "doc_id long, ids binary, decoded string"
    return map_batches(encoded.select("doc_id", "ids"), lambda batch: _decoded(batch, vocabulary), schema, _forget)


def encode_and_decode(documents: DataFrame, vocabulary: str) -> DataFrame:
    """What :func:`decode` gives for the ids of :func:`encode`, in one pass: a task then needs one Python worker, not two."""

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in _encoded(batch, vocabulary):
            yield from _decoded(part, vocabulary)

    return map_batches(_texts(documents), run, "doc_id long, ids binary, decoded string", _forget)


def encoded_documents(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to,
    by which two runs, or this encoder and another, are compared.

    ``vocabularies`` names the folder of tokenizer definitions (default: ``TOKENIZER_DIR``)."""
    return digests(spark.read.parquet(f"{folder}/documents.parquet"), read_vocabulary(vocabularies))


def read_vocabulary(vocabularies: str | None = None) -> str:
    return Path(vocabularies or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


def digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    return encode_and_decode(documents, vocabulary).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
