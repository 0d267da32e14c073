"""Ranked search against a plain version that scores every document; all texts are invented for the test."""

import math
import random
import re
from collections import Counter

from vitrine.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(documents, items, k):
    texts = [(i, Counter(terms_of(t))) for i, t in documents]
    n_documents, n_terms = sum(bool(c) for _, c in texts), sum(sum(c.values()) for _, c in texts)
    held = Counter(t for _, c in texts for t in c)
    out = set()
    for item in {i for i, _ in items}:
        asked = {t for i, text in items if i == item for t in terms_of(text)}
        scores = []
        for doc, counts in texts:
            m = 100 - 50 + (50 * sum(counts.values()) * n_documents) // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_documents + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                for t in asked & counts.keys()
            )
            if score > 0:
                scores.append((-score, doc is None, doc))
        out |= {(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_search_equals_a_plain_version(spark, monkeypatch):
    draw = random.Random(3)
    words = [draw.choice("abcdeé") * n + str(n % 7) for n in range(1, 60)] + ["Ab", "日本", "x"]
    documents = [(i, ",".join(draw.choices(words, range(len(words), 0, -1), k=draw.randrange(1, 40)))) for i in range(400)]
    documents += [(400, None), (401, ""), (402, " ,;"), (None, documents[5][1]), documents[7], documents[7], (403, "x" * 100_000 + " AB x")]
    items = [(i, " ".join(draw.choices(words, k=8))) for i in range(12)] + [(12, None), (13, "nowhere"), (2, "X ab"), (3, ""), (None, "x")]
    docs = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, terms int").repartition(3)
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id int, text string, rank int")
    want = plain_search(documents, items, 10)
    assert {tuple(r) for r in ranked_search.search(docs, asked, 10).collect()} == want
    monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", 20)
    monkeypatch.setattr(ranked_search, "OPENED", 3)
    assert {tuple(r) for r in ranked_search.search(docs, asked, 10).collect()} == want
    assert ranked_search.search(docs.limit(0), asked).count() == 0
    assert ranked_search.search(docs, asked.limit(0)).count() == 0


def test_blocks_give_the_same_ranking():
    import numpy as np

    draw = np.random.default_rng(1)
    held = draw.random((300, 20)) < 0.3
    documents, terms = np.nonzero(held)
    scores = draw.integers(0, 6, len(terms))
    asked = np.arange(3, 15)
    total = np.bincount(documents, np.where(np.isin(terms, asked), scores, 0), 300).astype(int)
    best = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for low in range(0, 300, 100):
        own = (documents >= low) & (documents < low + 100)
        block = ranked_search.Block(np.arange(low, low + 100), documents[own] - low, terms[own], scores[own], 20)
        best = block.search(asked, 25, *best)
    want = np.lexsort((np.arange(300), -total))[:25]
    assert best[1].tolist() == want.tolist() and best[0].tolist() == total[want].tolist()
