"""Each operator on small tables built here, odd rows included, against plain versions or the tokenizer library.

All texts are invented for the tests."""

import base64
import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrine.llm import archives, bpe, katz, mixing, order_minhash, repeats, shingle_join, token_counts, toxicity, vector_links

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "po", "ru") for b in ("", "ta", "sin", "dor", "vel")]


def prose(seed: int, size: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(WORDS) for _ in range(size))


ODD = [None, "", "   ", "x", "don't  <|endoftext|> 12ab É́ ΣΑΣ 日本 \x1c.", "long" * 20_000, "A b\nC"]


@pytest.fixture(scope="module")
def documents(spark):
    texts = ODD + [prose(i, 60) for i in range(20)] + [prose(3, 60), prose(4, 59)]
    rows = [(i, t, "s" if i % 3 else None, 7.0, 8) for i, t in enumerate(texts)]
    rows += [rows[8], (None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size double, component long")


def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_encoding_equals_the_library(documents):
    library, rows = tokenizer("word_bpe_49k.json"), documents.select("text").collect()
    want = Counter()
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        want[np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False)] += 1
    vocabulary = bpe.read_vocabulary()
    got = bpe.decode(bpe.encode(documents, vocabulary), vocabulary).collect()
    assert Counter((bytes(r.ids), r.decoded) for r in got) == want
    at_once = bpe.encode_and_decode(documents, vocabulary).collect()
    assert Counter((bytes(r.ids), r.decoded) for r in at_once) == want


def test_token_counts_equal_the_library(documents):
    library = tokenizer("byte_bpe_50k.json")
    want = Counter((r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or "").ids)) for r in documents.collect())
    assert Counter(map(tuple, token_counts.token_counts(documents, library.to_str()).collect())) == want


def test_similar_documents_against_all_pairs(documents):
    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()

    rows = documents.where("doc_id is not null").collect()
    sets = {r.doc_id: shingles(r.text) for r in rows}
    got = {r.doc_id: r.component_id for r in shingle_join.similar_documents(documents, 3, 90).collect()}
    for a in sets:
        linked = [b for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
        assert got[a] == min(linked, default=a)
    assert got[None] is None
    assert shingle_join.similar_documents(documents.limit(0)).count() == 0
    assert shingle_join.one_of_each(documents).columns == documents.columns


def test_repeated_passages_stay_once_wherever_they_stand(spark):
    passage = prose(99, 55)
    texts = [prose(i, 40) + f" {passage} " + prose(50 + i, 30) for i in range(4)] + [prose(7, 90), None, "", "short line\nshort line"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    inner = " ".join(passage.split()[10:45])
    assert sum(inner in (r.text or "") for r in got.values()) == 1
    assert all(got[i].text == texts[i] and got[i].removed_words == 0 for i in range(4, 8))
    assert all(prose(i, 40)[:200] in got[i].text for i in range(4))


def test_repeated_passages_go_up_to_their_ends(spark):
    texts, left = [], []
    for i, size in enumerate((39, 51, 60, 100)):
        passage, more = prose(300 + i, size), prose(310 + i, 23)
        around = [(f"{prose(400 + 10 * i + k, 30)} a{k}", f"b{k} {prose(500 + 10 * i + k, 30)}") for k in range(4)]
        # The first two share more than the passage, the others only that.
        texts += [f"{a} {more + ' ' if k < 2 else ''}{passage} {b}" for k, (a, b) in enumerate(around)]
        left += [texts[-4]] + [f"{a} {b}" for a, b in around[1:]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in repeats.remove_repeats(docs).collect()}
    assert [got[i] for i in range(len(texts))] == left


def test_similar_paragraphs_stay_once(spark):
    words = prose(5, 200).split()
    near = words[:30] + ["other"] + words[31:66] + ["word"] + words[67:102] + ["here"] + words[103:138] + ["too"] + words[139:]
    docs = spark.createDataFrame([(0, " ".join(words)), (1, " ".join(near)), (2, prose(6, 200))], "doc_id long, text string")
    left = [len(r.text.split()) for r in repeats.remove_repeats(docs).collect()]
    assert sorted(left)[0] == 0 and sorted(left)[1:] == [200, 200]


@pytest.mark.parametrize("group", [2_000, 25])
def test_similar_paragraphs_meet_behind_less_similar_ones(spark, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP", group)
    base = prose(20, 34).split()
    family = [[f"{c}{i}" for c in "abcd"] + base[4:] for i in range(40)]  # 76 percent alike
    near = [words[:-3] + [f"{c}{i}" for c in "xyz"] for i, words in enumerate(family[20:])]  # 82 percent like theirs
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(family + near)], "doc_id long, text string")
    got = {r.doc_id: r.removed_words for r in repeats.remove_repeats(docs).collect()}
    assert got == {i: 34 * (i >= 40) for i in range(60)}


def test_a_passage_outlives_a_similar_paragraph_that_goes(spark):
    words, passage = prose(30, 250).split(), prose(31, 50)
    texts = [" ".join(words), " ".join(words[:120] + [passage] + words[120:])] + [f"{prose(32 + i, 40)} {passage} {prose(42 + i, 40)}" for i in range(3)]
    got = {r.doc_id: r.text for r in repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got[0] == texts[0] and got[1] == "" and got[2] == texts[2]
    assert not any(" ".join(passage.split()[10:40]) in got[i] for i in (3, 4))


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(i, " ".join(["w"] * (i % 50)), "ab"[i % 2] if i % 9 else None) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).collect()
    assert len(got) == 900 and all(0 <= r.taken <= 2 * r.size for r in got)
    for source in ("a", "b", None):
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 50
    assert math.isclose(sum({r.source: r.target for r in got}.values()), 1.5 * sum(r.size for r in got))
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs.repartition(3)).collect()))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mix_makes_up_for_very_long_documents(spark):
    draw = random.Random(8)
    rows = [(i, " w" * (draw.randrange(20, 400) if i % 50 else 9_000), f"s{i % 5}") for i in range(400)]
    for r in mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target")
    ).collect():
        assert abs(r.taken - r.target) <= 20


def test_rows_without_ids_of_their_own_keep_their_own_fate(spark):
    rows = [(None, prose(600 + i, 30), "a") for i in range(20)] + [(1, prose(700, 30), "a"), (1, prose(701, 30), "a"), (1, prose(701, 30), "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    # One source and a share of one: every document is taken once, and some again.
    assert {r.text for r in mixing.mixed_documents(docs).collect()} == {t for _, t, _ in rows}
    left = sorted(r.text for r in shingle_join.one_of_each(docs).collect())
    assert left == sorted({t for _, t, _ in rows})


def test_labels_without_a_telling_word_give_a_model(spark):
    rows = [(i, f"{prose(800 + i, 9)}", int(i < 4)) for i in range(8)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert len({r.toxicity for r in toxicity.score(table, toxicity.fit(table, table)).collect()}) == 1


def test_mixed_documents_keep_columns_whose_names_clash(documents):
    assert mixing.mixed_documents(documents).columns == documents.columns


def test_toxicity_on_held_out_documents(spark):
    bad = ["grobnak", "zulfiq"]
    draw = random.Random(1)
    rows = []
    for i in range(400):
        words, toxic = prose(1000 + i, 40).split(), int(i % 4 == 0)
        for _ in range(2 * toxic):
            words.insert(draw.randrange(40), draw.choice(bad))
        rows.append((i, " ".join(words), toxic, 1))
    table = spark.createDataFrame(rows + [(900, None, None, 2), (901, "", None, 3)], "doc_id long, text string, toxic int, score int")
    model = toxicity.fit(table, table.where("doc_id < 300"))
    got = {r.doc_id: r.toxicity for r in toxicity.score(table, model).collect()}
    assert all((got[i] >= 0.5) == bool(toxic) for i, _, toxic, _ in rows)
    assert got[900] < 0.5 and got[901] < 0.5
    disguised = spark.createDataFrame([(1, f"kata lota {bad[0].replace('o', '0')} mita")], "doc_id long, text string")
    assert toxicity.score(disguised, model).first().toxicity >= 0.5
    clean = toxicity.without_toxic(table, table.where("doc_id < 300"))
    assert clean.columns == table.columns and clean.count() == 302


def test_fingerprints_follow_order_and_edits(documents):
    got = order_minhash.compare_with_edited(documents).collect()
    assert len(got) == documents.count()
    rows = {r.doc_id: r for r in got if r.doc_id is not None}
    assert rows[10].fingerprint == rows[27].fingerprint  # equal texts
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    text, after = texts[12], texts[13]
    edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
    assert rows[12].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_language_model_sums_to_one_and_matches_a_plain_version(spark, documents):
    texts = ["a b a", "a b", "b c", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    every = ["a", "b", "c", "unseen", ""]
    asked = [(100 + i, f"a {w}".strip()) for i, w in enumerate(every)] + [(200 + i, f"a {w} {v}") for i, w in enumerate(every[:1]) for v in every[:1]]
    both = docs.unionByName(spark.createDataFrame(asked, docs.schema))
    got = {r.doc_id: r for r in katz.score_texts(both, F.col("doc_id") < 100).collect()}
    assert got[0].train_tokens == 11 and got[3].n_tokens == 1 and got[103].n_known == 2
    base = sum(math.log10((c + 1) / (11 + 4 + 1)) for c in (3, 3, 3, 4))  # a, b, a and the end
    assert math.isclose(got[0].base_score, base)
    assert katz.score_texts(documents, F.lit(True)).count() == documents.count()
    assert katz.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_vector_links_against_brute_force(spark):
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((40, 16))
    vectors = np.concatenate([centres, centres[:9] + 0.05 * draw.standard_normal((9, 16)), centres[:3]])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(90, None), (91, [0.0] * 16), (92, [float("nan")] * 16), (93, [None] * 16), (94, [1.0])]
    got = {r.vec_id: r for r in vector_links.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    for i in range(len(vectors)):
        assert (got[i].n_links, got[i].component_id) == (near[i].sum() - 1, np.flatnonzero(near[i]).min())
    assert all(got[i].n_links == 0 and got[i].kept for i in range(90, 95))


def test_vector_links_across_cells(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK", 20)
    draw = np.random.default_rng(5)
    ones, others = np.linalg.qr(draw.standard_normal((300, 64, 2)))[0].transpose(2, 0, 1)
    vectors = np.concatenate([ones, 0.902 * ones + np.sqrt(1 - 0.902**2) * others])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.near_duplicates(table).collect()}
    near = vectors @ vectors.T >= 0.9
    assert got == {i: (near[i].sum() - 1, np.flatnonzero(near[i]).min()) for i in range(len(vectors))}


def test_both_arc_versions_become_warc(spark, tmp_path):
    def http(body):
        return b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + body

    bodies = [b"one\r\n\r\nWARC/1.1\r\n", b"", b"\xff\xfe same", b"\xff\xfe same"]
    contents = []
    for version, more in ((1, ""), (2, " 200 - - 0 a.arc")):
        fields = " ".join(archives.VERSION_FIELDS[version])
        head = f"{version} 0 Example\n{fields}\n".encode()
        content = f"filedesc://a.arc 0.0.0.0 20010203040506 text/plain{more} {len(head)}\n".encode() + head + b"\n"
        for i in range(2 * version - 2, 2 * version):
            content += f"http://site.example/{i} 192.0.2.1 20010203040506 text/html; charset=x{more} {len(http(bodies[i]))}\n".encode() + http(bodies[i]) + b"\n"
        contents.append((f"{version}.arc", bytearray(content)))
    contents += [("cut.arc", bytearray(contents[0][1][:-30])), ("none.arc", None)]
    records = archives.parse_arc(spark.createDataFrame(contents, "path string, content binary"))
    assert records.where("version = 0").count() == 1
    whole = records.where("path != 'cut.arc'")
    archives.write_warc(archives.to_warc(whole, F.col("url")), str(tmp_path / "warc"))
    got = {r.url[-1]: r for r in archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert [got[str(i)].type for i in range(4)] == ["response", "response", "revisit", "response"]
    assert got["2"].refers_to == got["3"].record_id and got["0"].date == "2001-02-03T04:05:06Z"
    for i, body in enumerate(bodies):
        assert got[str(i)].payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert got[str(i)].payload_bytes == len(body)
