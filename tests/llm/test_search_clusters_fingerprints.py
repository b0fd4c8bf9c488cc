"""Ranked search, pivot clustering and phrase fingerprints against plain
versions, on rows that include nulls, empty and very long texts and repeats."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest

from vidsnap.llm import phrase_fingerprints, pivot_clustering, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def plain_ranking(rows, text, k):
    counts = [(doc_id, terms(own)) for doc_id, own in rows]
    documents, tokens = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    score = Counter()
    for term, times in terms(text).items():
        held = [(row, doc_id, c) for row, (doc_id, c) in enumerate(counts) if term in c]
        weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * len(held) + 1)))
        for row, doc_id, c in held:
            norm = 25 + 75 * sum(c.values()) * documents // tokens
            score[doc_id, row] += times * weight * (10**9 * c[term] // (1000 * c[term] + 8 * norm))
    best = sorted((-s, doc_id) for (doc_id, _), s in score.items() if s > 0)[:k]
    return [(rank, doc_id, -s) for rank, (s, doc_id) in enumerate(best, 1)]


@pytest.mark.parametrize("postings", [1_000_000, 300])
def test_search_ranks_like_a_plain_scan(spark, corpus, nothing, monkeypatch, postings):
    monkeypatch.setattr(ranked_search, "PART_POSTINGS", postings)
    rows = [(r["doc_id"], r["text"]) for r in corpus.select("doc_id", "text").collect()]
    texts = dict(rows)
    queries = {1: texts[5][:200], 2: texts[0] + " " + texts[9], 3: "a a A x 日本語のテキスト", 4: None, 5: "", 6: "nowhere", 7: texts[44][:3000]}
    asked = spark.createDataFrame(list(queries.items()), "item_id long, text string")
    got = {i: [] for i in queries}
    for row in ranked_search.search(corpus, asked, 6).orderBy("item_id", "rank").collect():
        got[row["item_id"]].append((row["rank"], row["doc_id"], row["score"]))
    assert got == {i: plain_ranking(rows, text, 6) for i, text in queries.items()}
    assert ranked_search.search(nothing, asked).count() == 0 == ranked_search.search(corpus, asked.limit(0)).count()


def test_search_stops_before_the_lists_end():
    rng = np.random.default_rng(1)
    counts = np.r_[np.full(50, 40), rng.integers(1, 3, 20_000)]
    columns = {"doc_ids": np.arange(len(counts)), "lengths": np.full(len(counts), 60), "terms": np.array([7], np.uint64), "sizes": np.array([len(counts)], np.int32),
               "owners": np.arange(len(counts), dtype=np.int32), "counts": counts.astype(np.int32)}
    part = ranked_search.Postings({name: column.tobytes() for name, column in columns.items()}, np.array([7], np.uint64), len(counts), 60 * len(counts))
    found, scores = part.best(np.array([0]), np.array([5]), 10, 1)
    assert sorted(found) == list(range(50)) and len(set(scores)) == 1


def plain_clusters(vectors, k, rounds):
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:k]]
    for step in range(rounds + 1):
        nearest = {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for i, v in vectors.items()}
        if step < rounds:
            members = [[vectors[i] for i, (_, own) in nearest.items() if own == j] for j in range(len(centroids))]
            centroids = [[sum(x) // len(own) for x in zip(*own)] if own else c for own, c in zip(members, centroids)]
    inertia = [sum(d for d, own in nearest.values() if own == j) for j in range(len(centroids))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (j, d, inertia[j], sum(inertia), digest[j]) for i, (d, j) in nearest.items()}


def test_clusters_match_plain_distances(spark):
    rng = np.random.default_rng(6)
    rows = [(i, (rng.normal(size=8) + 3 * (i % 3)).tolist()) for i in range(120)]
    rows += [(200 + i, rows[0][1]) for i in range(30)]
    bad = [(300, None), (301, []), (302, [1.0] * 7), (303, [1.0] * 7 + [None]), (304, [1.0] * 7 + [math.nan]), (305, [-math.inf] * 8)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>").selectExpr("*", "0 AS cluster", "'x' AS distance").repartition(5)
    whole = {r["vec_id"]: [math.floor(64 * x) for x in r["embedding"]] for r in table.collect() if r["vec_id"] < 300}
    got = pivot_clustering.cluster(table, k=6, size=8).collect()
    assert {r["vec_id"]: tuple(r)[1:] for r in got} == plain_clusters(whole, 6, 3) and len(got) == 150
    few = pivot_clustering.cluster(table.filter("vec_id < 2"), k=6, size=8).collect()
    assert sorted(r["distance"] for r in few) == [0, 0]
    assert pivot_clustering.cluster(table.filter("vec_id >= 300"), k=6, size=8).count() == 0


def test_pivots_rule_out_centroids_but_never_the_nearest():
    rng = np.random.default_rng(2)
    vectors, centroids, pivots = (rng.integers(-9, 9, (n, 4)) for n in (500, 12, 5))
    exact = pivot_clustering.distances(vectors, centroids)
    found, distance = pivot_clustering.nearest(vectors, np.sqrt(pivot_clustering.distances(vectors, pivots)), centroids, pivots)
    assert (found == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()


def test_fingerprints_tell_edited_texts_from_others(corpus, nothing, monkeypatch):
    monkeypatch.setattr(phrase_fingerprints, "TOGETHER", 20_000)  # several partitions
    docs = corpus.filter("doc_id <> 7")  # the only id that is there twice
    texts = [(r["doc_id"], r["text"] or "") for r in docs.orderBy("doc_id", ascending=False).collect()]
    got = {r["doc_id"]: r for r in phrase_fingerprints.compare_edited(docs).collect()}
    signature = lambda text: phrase_fingerprints.Phrases().read(text).signature()
    for (doc_id, text), (_, following) in zip(texts, texts[1:] + texts[:1]):
        third = len(text) // 3
        edited, row = text[:len(text) - third] + following[:third], got.pop(doc_id)
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row["fingerprint"], row["edited_fingerprint"]) == tuple(phrase_fingerprints.written(signature(t)) for t in (text, edited))
        assert row["near_next"] == phrase_fingerprints.likeness(signature(text), signature(following))
        assert len(text) < 100 or len(set(text)) < 9 or text == following or row["near_edited"] > row["near_next"]
    assert not got
    assert phrase_fingerprints.compare_edited(corpus).count() == corpus.count()
    assert phrase_fingerprints.compare_edited(nothing).count() == 0
    assert phrase_fingerprints.compare_edited(corpus.limit(1)).first()["near_next"] == 1.0


def test_signatures_estimate_the_share_of_common_phrases(corpus):
    texts = [r["text"] for r in corpus.filter("length(text) > 300").limit(12).collect()]
    for one, other in zip(texts, texts[1:]):
        mixed = one[:200] + other
        a, b = phrase_fingerprints.Phrases().read(other), phrase_fingerprints.Phrases().read(mixed)
        exact = len(a.known & b.known) / len(a.known | b.known)
        assert abs(phrase_fingerprints.likeness(a.signature(), b.signature()) - exact) < 0.2


def test_fingerprints_survive_a_full_dictionary(corpus, monkeypatch):
    text = corpus.filter("doc_id = 44").first()["text"]
    whole = phrase_fingerprints.Phrases().read(text).signature()
    monkeypatch.setattr(phrase_fingerprints, "DICTIONARY", 500)
    parts = phrase_fingerprints.Phrases().read(text[:7000]).read(text[7000:]).signature()
    assert (parts == phrase_fingerprints.Phrases().read(text).signature()).all()
    assert phrase_fingerprints.likeness(whole, parts) > 0.2


def test_fingerprint_columns_compare_any_texts(spark):
    rows = spark.createDataFrame([("abcabcabd", "abcabcabd"), (None, ""), ("abc", "xyz")], "a string, b string")
    marked = rows.select(phrase_fingerprints.fingerprint(rows.a).alias("a"), phrase_fingerprints.fingerprint(rows.b).alias("b"))
    assert [r[0] for r in marked.select(phrase_fingerprints.alike(marked.a, marked.b)).collect()] == [1.0, 1.0, 0.0]
