"""Skew-safe ordered helpers, near-duplicate pairs and connected components,
each checked against a brute-force computation on rows made up for the test."""

import itertools
import random
from datetime import datetime
from pyspark.sql import functions as F
from vitrine.plans.products import (
    _pairs_with_jaccard,
    connected_components,
    near_duplicate_titles_approx,
    product_identity_clusters,
    title_near_duplicates,
)


def _titles(spark):
    # Made-up product titles with repeats, accents and punctuation.
    names = [
        ("P01", "Red Widget Pro 2000"), ("P02", "red widget pro 2000!"), ("P03", "Réd Widget Pro"),
        ("P04", "Blue Gadget Max"), ("P05", "Blue Gadget Max Plus"), ("P06", "blue gadget"),
        ("P07", "Green Thing One Two Three Four Five"), ("P08", "Green Thing One Two Three Four Five Six"),
        ("P09", "---"), ("P10", "Yellow Lamp"), ("P11", "Yellow Lamp"), ("P12", "Zeta Alpha Beta Gamma Delta"),
    ]
    rows = [(sid, f"https://shop.example/x/dp/{pid:0>10}/ref=sr_1_1".replace("P", "Q"), datetime(2026, 3, 1), t)
            for sid, (pid, t) in enumerate(names)]
    return spark.createDataFrame(rows, "snapshot_id bigint, url string, captured_at timestamp, full_name string")


def _brute_pairs(spark, parsed, threshold):
    from vitrine.plans.products import product_titles

    t = product_titles(parsed).where(F.size("words") > 0)
    words = {r.product_id: set(r.words) for r in t.collect()}
    out = set()
    for a, b in itertools.combinations(sorted(words), 2):
        j = len(words[a] & words[b]) / len(words[a] | words[b])
        if j >= threshold:
            out.add((a, b, round(j, 9)))
    return out


def test_near_duplicate_titles_exact_and_approx(spark):
    parsed = _titles(spark)
    want = _brute_pairs(spark, parsed, 0.8)
    assert want  # the made-up titles hold qualifying pairs
    exact = {(r.product_a, r.product_b, round(r.jaccard, 9)) for r in title_near_duplicates(parsed).collect()}
    assert exact == want
    approx = {(r.product_a, r.product_b, round(r.jaccard, 9)) for r in near_duplicate_titles_approx(parsed).collect()}
    assert approx <= want
    assert len(approx) >= 0.95 * len(want)


def test_equal_and_similar_titles_form_clusters(spark):
    parsed = _titles(spark)
    want = {}
    for a, b, _ in sorted(_brute_pairs(spark, parsed, 0.8)):  # by smallest product, so that labels only spread upwards
        label = min(want.get(a, a), want.get(b, b))
        old = {want.get(a, a), want.get(b, b)}
        want.update({n: label for n in [a, b, *[n for n, o in want.items() if o in old]]})
    got = product_identity_clusters(parsed.withColumn("images", F.array().cast("array<string>"))).collect()
    assert want and {r.product_id: r.cluster_id for r in got} == want
    assert all(r.cluster_size == list(want.values()).count(r.cluster_id) for r in got)


def test_connected_components_equal_union_find(spark):
    rnd = random.Random(11)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)]
    edges += [("n000", n) for n in nodes[100:]]  # a hub
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    on_edge = {x for a, b in edges if a != b for x in (a, b)}
    groups = {}
    for n in on_edge:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    got = connected_components(spark.createDataFrame(edges, "a string, b string"))
    assert {r.node: r.component for r in got.collect()} == want


def test_pairs_with_jaccard_drops_pairs_below_threshold(spark):
    t = spark.createDataFrame([("a", ["x", "y"]), ("b", ["x", "z"])], "product_id string, words array<string>")
    cands = spark.createDataFrame([("a", "b")], "product_a string, product_b string")
    assert _pairs_with_jaccard(t, cands, 0.8).count() == 0
    assert _pairs_with_jaccard(t, cands, 0.3).count() == 1
