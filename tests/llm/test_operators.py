"""Every corpus operator against a brute-force version, an exact round trip or
built cases, on rows that include nulls, empty and very long texts."""

import random
import re
import time
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vidsnap.llm import decontamination, language, near_duplicates, packing, quality, repeated_text, routing, secrets, toxicity, training_order, url_filter
from vidsnap.llm.bytescan import hash_words
from vidsnap.llm.memory import gives_back
from vidsnap.llm.tokens import tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts_of(df):
    return {row["doc_id"]: row["text"] for row in df.select("doc_id", "text").collect()}


def test_near_duplicates_match_all_pairs(corpus, nothing):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, text in texts_of(corpus).items():
        words = WORD.findall((text or "").translate(lower))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.group(corpus).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_duplicates.group(nothing).count() == 0


def test_pages_of_one_template_never_meet_in_pairs(spark):
    """Ten words each, only the last one differs: too little for a link, but all
    pages share five n-grams.  Comparing all pairs would take hours."""
    template = "our shop ships every order within two days to"
    pages = spark.range(100_000).select(F.col("id").alias("doc_id"), F.concat(F.lit(template + " town"), "id").alias("text"))
    copies = spark.createDataFrame([(200_000, template + " town77"), (200_001, template.upper() + " TOWN99999")], pages.schema)
    started = time.monotonic()
    found = near_duplicates.group(pages.unionByName(copies)).filter("component_id <> doc_id").collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {200_000: 77, 200_001: 99_999}
    assert time.monotonic() - started < 180


def test_only_repeated_ngrams_are_placed(spark):
    rows = spark.createDataFrame([(i, 50, [7, *range(1000 * i, 1000 * i + 49)]) for i in range(1, 21)], "set_hash long, n long, prefix array<long>")
    placed = near_duplicates._places(rows, spark.createDataFrame([(7,), (1003,)], "gram long")).collect()
    assert {(i, 50, 0, 7) for i in range(1, 21)} | {(1, 50, 4, 1003)} <= {tuple(row) for row in placed}
    assert len(placed) < 100


def test_repeats_match_all_windows(corpus, nothing):
    rows = [(r["doc_id"], (r["text"] or "").encode()) for r in corpus.select("doc_id", "text").collect()]
    windows = Counter(text[i:i + 200] for _, text in rows for i in range(len(text) - 199))
    expected = {}
    for doc_id, text in rows:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if windows[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        expected[doc_id] = bytes(np.frombuffer(text, np.uint8)[~gone])
    got = repeated_text.remove_repeats(corpus).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: bytes(r["kept"]) for r in got} == expected
    assert repeated_text.remove_repeats(nothing).count() == 0


def test_packing_places_every_token_once_without_padding(corpus, nothing, vocabulary):
    plain = tokenizer(vocabulary).tokenizer
    ids = {i: [*plain.encode(text or "", add_special_tokens=False).ids, 2] for i, text in texts_of(corpus).items()}
    pieces = packing.pack(corpus, vocabulary).toPandas()
    assert pieces["length"].sum() == sum(map(len, ids.values())) + len(ids[7])  # row 7 is there twice
    for piece in pieces.itertuples():
        part = ids[piece.doc_id][piece.start:piece.start + piece.length]
        assert (len(part), zlib.crc32(np.array(part, "<u4").tobytes()), len(ids[piece.doc_id])) == (piece.length, piece.ids_crc32, piece.doc_tokens)
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        size = int(sequence["length"].sum())
        assert size <= 4096 and size & (size - 1) == 0
    assert packing.pack(nothing, vocabulary).count() == 0


def test_neighbours_are_scored_by_all_shared_ids():
    rng = np.random.default_rng(4)
    documents = [rng.choice(np.r_[3:40, 100:3000], rng.integers(1, 400)).astype("<u2") for _ in range(60)]
    idf, mean = rng.random(packing.IDS) + 0.1, 200.0
    index = packing.Bm25Index(documents, idf, mean)
    for seed in (0, 31, 59):
        expected = np.zeros(len(documents))
        for i, document in enumerate(documents):
            norm = packing.K1 * (1 - packing.B + packing.B * len(document) / mean)
            for term, n in Counter(document.tolist()).items():
                expected[i] += (term in documents[seed]) * idf[term] * n * (packing.K1 + 1) / (n + norm)
        assert np.allclose(index.scores(seed), expected, rtol=1e-4)
        found = list(index.neighbours(seed, np.ones(60, bool)))
        assert sorted(found) == np.flatnonzero(expected).tolist() and (np.diff(expected[found]) < 1e-3).all()


def test_related_documents_share_a_shard_wherever_they_stand(spark, vocabulary):
    rng = random.Random(2)
    topics = [["".join(rng.choice("abcdefghilmnoprstu") for _ in range(6)) for _ in range(60)] for _ in range(4)]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(topics[i % 4], k=80))) for i in range(800)], "doc_id long, text string").repartition(4)
    pieces = packing.pack(docs, vocabulary, capacity=1024, shard_tokens=20_000).toPandas()
    assert pieces["doc_id"].nunique() == 800
    shard = pieces["sequence_id"] // packing.SEQUENCES_PER_SHARD
    assert shard.nunique() > 4
    largest = pieces.groupby([shard, pieces["doc_id"] % 4])["length"].sum().groupby(level=0).max()
    assert largest.sum() > 0.8 * pieces["length"].sum()  # most of each shard is about one topic


def test_words_of_a_batch_are_encoded_in_one_call(vocabulary, monkeypatch):
    encoder, calls = tokenizer(vocabulary), []
    texts = [None, "", " a  b\u00a0c ", "x\x1cy", "<|pad|> z", "it's Foo's!!", "\u0130stanbul \u01c5"] + [f"Word{i % 70}, word{chr(97 + i % 26)}! again" * 40 for i in range(3000)]
    expected = [encoder.tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    encode = encoder.words.encode_to_numpy
    monkeypatch.setattr(encoder.words, "encode_to_numpy", lambda text: calls.append(text) or encode(text))
    assert [ids.tolist() for ids in encoder.encode(texts)] == expected
    assert len(calls) == 1


def test_steps_return_freed_memory():
    def held():
        return int(re.search(r"VmRSS:\s+(\d+)", open("/proc/self/status").read())[1]) // 1024

    kept = []

    def step(batches):
        blocks = [np.ones(100_000, np.uint8) for _ in range(3000)]
        kept.append(blocks[-1])  # the memory before it can't shrink away by itself
        del blocks
        kept.append(held())
        yield from batches

    assert list(gives_back(step)(iter([1, 2]))) == [1, 2]
    assert held() < kept[1] - 200


def test_cuts_divide_tokens_evenly(spark):
    rng = np.random.default_rng(3)
    rows = [(int(key), int(size)) for key, size in zip(rng.integers(0, 500, 3000), rng.integers(1, 50, 3000))]
    keys = spark.createDataFrame(rows, "taken long, tokens long").repartition(6).orderBy("taken").withColumn("part", F.spark_partition_id())
    bounds = routing.cuts(keys, 10)
    taken, tokens = np.array(rows).T
    sizes = np.bincount(np.searchsorted(bounds, taken, side="right"), tokens)
    assert len(sizes) == 10 and sizes.max() < 1.3 * sizes.mean()
    assert len(routing.cuts(keys.limit(0), 10)) == 0


def test_training_order_is_a_permutation_and_reads_back(corpus, nothing, vocabulary, tmp_path):
    for size in (1, 2, 7, 1000):
        assert sorted(training_order.feistel(np.arange(size), size, key=3)) == list(range(size))
    rows = training_order.materialise(corpus, vocabulary, str(tmp_path / "shards"), length=64, per_shard=50).toPandas().sort_values("slot")
    assert rows["slot"].tolist() == list(range(len(rows)))
    read = np.concatenate([np.fromfile(next((tmp_path / "shards" / f"shard={s}").glob("*.txt")), training_order.record_type(64)) for s in range(rows["shard"].max() + 1)])
    assert len(read) == len(rows) and (read["end"] == 10).all()
    encoder = tokenizer(vocabulary)
    wanted = Counter(int(i) for r in corpus.select("text").collect() for i in [*next(encoder.encode([r["text"]])), 2])
    padding = int((64 - rows["n_ids"]).sum())
    assert Counter(read["ids"].ravel().tolist()) == wanted + Counter({2: padding})
    assert training_order.materialise(nothing, vocabulary, str(tmp_path / "none")).count() == 0


def test_secrets_follow_assignments():
    text = 'K = "q8Zr0-Lw93xPmT"\nprint(1)\ndb_password = K\nfile_path = "abcdefgh12345678"\n' + "a" * 32  # made up for the test
    found = secrets.find_secrets(text)
    assert [(kind, text[s:e]) for kind, s, e in found if kind == "literal"] == [("literal", "q8Zr0-Lw93xPmT")]
    assert ("hex", len(text) - 32, len(text)) in found
    assert "q8Zr0" not in secrets.redact(text, found) and "file_path" in secrets.redact(text, found)
    assert secrets.find_secrets(None) == secrets.find_secrets("") == secrets.find_secrets("token = short") == []
    assert secrets.find_secrets("é token: 'abcd1234'") == [("assign", 2, 18)]  # made up for the test


def test_secrets_in_long_settings_take_time_in_proportion():
    lines = [f"db_password_{i} = 'q8Zr{i:06d}xPm'\ntoken: abcdefgh{i:06d}" for i in range(1, 60_001)]  # made up for the test
    started = time.process_time()
    found = secrets.find_secrets("\n".join(lines))
    assert Counter(kind for kind, _, _ in found) == {"literal": 60_000, "assign": 60_000}
    assert time.process_time() - started < 60


def test_secret_scan_returns_every_row(corpus, nothing):
    assert secrets.scan(corpus).count() == corpus.count()
    assert secrets.scan(nothing).count() == 0


def test_quality_measures_match_a_plain_count(corpus, nothing):
    got = {r["doc_id"]: r for r in quality.judge(corpus).collect()}
    for doc_id, text in texts_of(corpus).items():
        text = text or ""
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        row = got[doc_id]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
    assert got[0]["kept"] and not got[len(got) - 1]["kept"]
    assert quality.judge(nothing).count() == 0


def test_votes_outweigh_a_rule_that_errs():
    votes = np.array([[1, 1, 2], [0, 0, 2], [1, 1, 0], [2, 2, 2]])
    good, accuracy = quality.fit_votes(votes, np.array([80.0, 15.0, 20.0, 1.0]))
    assert good[0] > 0.9 and good[1] < 0.1 and good[2] > 0.5 and accuracy[2] < accuracy[0]


def test_language_backs_off_to_ngrams(spark, nothing):
    rows = [("the house and the garden", "en"), ("das haus und der garten", "de")] * 20
    docs = spark.createDataFrame([(i, text, lang) for i, (text, lang) in enumerate(rows)], "doc_id long, text string, lang string")
    tests = spark.createDataFrame([(1, "the garden"), (2, "der hausgarten"), (3, None), (4, "12 «»"), (5, "")], "doc_id long, text string")
    found = language.identifier(tests, language.train(docs))
    assert {r[0]: r[1] for r in tests.select("doc_id", found("text")["lang"]).collect()} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}
    empty = language.identifier(tests, language.train(nothing))
    assert {r[0] for r in tests.select(empty("text")["lang"]).collect()} == {"und"}


def test_language_counts_every_document(spark):
    rows = [("the house", "en"), ("das haus", "de")] * 20 + [("the The gizmo", "en")] * 3
    docs = spark.createDataFrame([(i, text, lang) for i, (text, lang) in enumerate(rows)], "doc_id long, text string, lang string")
    known = lambda **limits: set(language.train(docs, **limits).keys[-1].tolist())
    assert known(per_documents=43) == known() == set(hash_words(["the", "house", "das", "haus", "gizmo"]).tolist())
    assert known(per_documents=10) == set(hash_words(["the", "house", "das", "haus"]).tolist())  # 3 in 10 documents are 12.9 in 43


def test_clauses_weigh_what_surrounds_an_insult():
    harm, aim, no, said = toxicity.HARM, toxicity.TARGET, toxicity.NEGATION, toxicity.REPORT
    score = lambda *symbols: toxicity.clause_score(list(symbols), [1.0] * len(symbols))
    assert score(aim, harm) > score(harm) > score(said, harm) > score(said, no, harm) > 0 == score(aim, no)


def test_toxicity_learns_insults(spark, nothing):
    rows = [(i, f"plain words number {i} here" + (" you blorgwit" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame([*rows, (200, None, 0), (201, "", 1)], "doc_id long, text string, toxic int")
    scores = docs.select("doc_id", toxicity.scorer(docs, toxicity.train(docs, docs))("text").alias("p")).collect()
    by_id = {r["doc_id"]: r["p"] for r in scores}
    assert min(by_id[i] for i in range(0, 200, 4)) > 0.7 > 0.3 > max(by_id[i] for i in (1, 2, 3, 200, 201))
    assert docs.select(toxicity.scorer(docs, toxicity.train(nothing, nothing.selectExpr("doc_id", "1 AS toxic")))("text")).count() == 202


def test_url_rules_and_host_list(spark):
    rules = {"org/": "allow", "a.org/x/": "block", "com/": "block"}
    urls = ["http://B.a.ORG/x/1?q", "https://a.org/y", "https://a.org", "https://shop.com/", "https://ads.net/1", "https://ok.net#/x", None, "no url", "https://xorg/"]
    df = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = [(r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge(df, rules, F.col("host").startswith("ads")).orderBy("page_id").collect()]
    assert got == [("b.a.org", "/x/1", "a.org/x/", "block"), ("a.org", "/y", "org/", "allow"), ("a.org", "", None, "allow"), ("shop.com", "/", "com/", "block"),
                   ("ads.net", "/1", None, "block"), ("ok.net", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("xorg", "/", None, "allow")]


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(20_000).selectExpr("xxhash64(id) AS hash", "id % 50 = 0 AS listed")
    cascade = url_filter.Cascade.build(keys, bits_per_key=3)
    rows = keys.toPandas()
    assert len(cascade.levels) > 2 and (cascade.listed(rows["hash"].to_numpy()) == rows["listed"]).all()


def test_benchmark_passages_are_found_also_reworded(spark, corpus, nothing):
    base = texts_of(corpus)
    items = [(1, " ".join(base[5].split()[:30])), (2, " ".join(base[6].split()[:28])), (3, None), (4, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = items[1][1].split()
    words[4], words[11] = "changed", "also"
    docs = spark.createDataFrame([(1, base[10] + " " + items[0][1] + " " + base[11]), (2, base[12] + " " + " ".join(words)), (3, base[13]), (4, None), (5, "")], "doc_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.search(docs, benchmark).collect()} == {(1, 1), (2, 2)}
    assert decontamination.search(nothing, benchmark).count() == 0 == decontamination.search(docs, benchmark.limit(0)).count()


def test_every_document_shapes_the_latent_space(spark, monkeypatch):
    """Documents use either the first or the second half of an item's words."""
    item = [f"word{i}" for i in range(8)]
    docs = spark.createDataFrame([(i, " ".join(item[:4] if i % 2 else item[4:])) for i in range(3000)], "doc_id long, text string")
    seen = []
    build = decontamination.latent_space

    def watched(passages, *args):
        seen.append(passages.count())
        return build(passages, *args)

    monkeypatch.setattr(decontamination, "latent_space", watched)
    model = decontamination.fit(docs, [(1, " ".join(item))], rank=2)
    assert seen == [3001]
    alike = model.latent @ model.latent.T
    first = np.isin(model.words, hash_words(item[:4]))
    assert np.allclose(alike[np.ix_(first, first)], 0.25, atol=0.01) and np.allclose(alike[np.ix_(first, ~first)], 0, atol=0.01)


def test_copied_items_are_found_in_a_corpus_of_any_size(spark, monkeypatch):
    common = [f"word{i}" for i in range(40)]
    rng = random.Random(8)
    item = " ".join(common[:15])
    around = lambda: " ".join(f"other{rng.randrange(50)}" for _ in range(60))
    rows = [f"{around()} {item} {around()}" if i < 5 else " ".join(rng.sample(common, 12)) + " " + around() for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    count = decontamination.document_frequencies
    for times in (1, 1_000_000):
        monkeypatch.setattr(decontamination, "document_frequencies", lambda *a, times=times: tuple(times * n for n in count(*a)))
        assert {r["doc_id"] for r in decontamination.search(docs, benchmark).collect()} == set(range(5))


@pytest.mark.parametrize("text", ["It's  3rd-rate, isn't it?", "a\x1cb <|endoftext|>", "Σας İstanbul ǅ é", "", "don't… 你好 1²3",
                                  "Ab,### c.!? é''d --x a_b) [z] $$$ w&&& v%~`\\ u<> t</w> s|||| r\"! ## k=\"v\""])
def test_tokens_equal_the_vocabulary_s_own(vocabulary, text):
    encoder = tokenizer(vocabulary)
    assert next(encoder.encode([text])).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_equal_words_hash_alike():
    assert len(set(hash_words(["ab", "ba", "ab", "a"]).tolist())) == 3
