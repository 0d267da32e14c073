"""Packing against the tokenizer library; all texts are invented for the test."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrine.llm import packing

TEXTS = [None, "", " ", "x", "don't  <|endoftext|> 12ab É́ ΣΑΣ 日本 \x1c.", "long" * 3_000, "a b\n\n c’s 3½ ²", "ᏣᎳᎩ <|endoftext|><|endoftext|>", "we'll\t\tgo 12km   ж"]


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        return file.read()


@pytest.mark.parametrize("length", [16, 10, 1024])
def test_every_token_stands_in_one_place(spark, vocabulary, length):
    library = Tokenizer.from_str(vocabulary)
    rows = [(i, t, 5) for i, t in enumerate(TEXTS)] + [(3, "x", 5), (None, "no id", 5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, task int").repartition(3)
    pieces = packing.pack(documents, vocabulary, 7, length)
    want = sorted((str(i), tuple(library.encode(t or "", add_special_tokens=False).ids) + (7,)) for i, t, _ in rows)
    got = {}
    for r in sorted(pieces.collect(), key=lambda r: (r.sequence_id, r.offset)):
        ids = tuple(np.frombuffer(r.ids, "<u4").tolist())
        assert len(ids) == r.length
        if r.start == 0:
            got[r.sequence_id, r.offset] = whole = [str(r.doc_id), (), r.doc_tokens]
        assert r.start == len(whole[1])  # a document's pieces follow each other
        whole[1] += ids
    assert sorted((i, ids) for i, ids, _ in got.values()) == want
    assert all(n == len(ids) for _, ids, n in got.values())
    sizes = [r.length for r in packing.sequences(pieces).where(F.octet_length("ids") == F.col("length") * 4).sort("sequence_id").collect()]
    total = sum(len(ids) for _, ids in want)
    assert sum(sizes) == total and sizes[: total // length] == [length] * (total // length)
    assert all(n & (n - 1) == 0 for n in sizes[total // length :]) and len(set(sizes[total // length :])) == len(sizes[total // length :])


def test_no_documents_give_no_pieces(spark, vocabulary):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0


def test_report_has_checksums(spark, tmp_path):
    spark.createDataFrame([(4, "one two"), (5, None)], "doc_id long, text string").coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = library.encode("one two").ids + [0]
    got = sorted(map(tuple, packing.packed_documents(spark, str(tmp_path)).collect()))
    # Four tokens in all: one sequence of that length.
    assert got == [(4, 0, 3, zlib.crc32(np.array(ids, "<u4").tobytes()), 3, 0, 0), (5, 0, 1, zlib.crc32(b"\0" * 4), 1, 0, 3)]
