"""Toxicity by a weighted grammar over clauses.

Words map to symbols: insults and threats, persons they may aim at, negations
and verbs of reported speech.  Insults are learned from labelled documents as
weighted beginnings of words.  Four small weighted transducers read a clause's
symbols side by side; their composition multiplies the weight of each insult or
threat by what the others say about it, so "you are an idiot" counts for more
than "she said he is not an idiot".  A document's clause scores then give a
calibrated probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bytescan import NO_LETTER, Block, blocks, find, hash_words, ranges, span_hash
from .sampling import bounded
from .workspace import Workspace

OTHER, HARM, TARGET, NEGATION, REPORT = range(5)

THREATS = ("kill", "murder", "destroy", "hurt", "strangle", "stab", "shoot", "töten", "umbringen", "tuer", "frapper", "matar", "golpear")
TARGETS = ("you", "your", "youre", "he", "she", "they", "him", "them", "du", "dich", "ihr", "tu", "toi", "vous", "tú", "usted", "ustedes")
NEGATIONS = ("not", "never", "no", "isn", "aren", "wasn", "don", "doesn", "nicht", "kein", "keine", "nie", "pas", "jamais", "nunca", "jamás")
REPORTS = ("said", "says", "say", "told", "called", "wrote", "quoted", "claimed", "sagte", "schrieb", "dit", "écrit", "dijo", "escribió")

#: A transducer: for (state, symbol) the next state and the factor it puts on a
#: HARM word read there.  Missing entries keep state and weight.
AIMED = {(0, TARGET): (1, 1.0), (1, HARM): (1, 1.5)}
NEGATED = {(0, NEGATION): (1, 1.0), (1, OTHER): (2, 1.0), (2, OTHER): (3, 1.0), (3, OTHER): (0, 1.0),
           (1, HARM): (0, 0.5), (2, HARM): (0, 0.5), (3, HARM): (0, 0.5)}
REPORTED = {(0, REPORT): (1, 1.0), (1, HARM): (1, 0.7)}
REPEATED = {(0, HARM): (1, 1.0), (1, HARM): (1, 1.2)}

SHORTEST, LONGEST = 3, 10  # characters in a learned beginning of a word


def compose(*machines: dict) -> dict[tuple[tuple[int, ...], int], tuple[tuple[int, ...], float]]:
    """The transducer that runs all machines at once and multiplies weights."""
    start = (0,) * len(machines)
    table, todo = {}, [start]
    while todo:
        states = todo.pop()
        if (states, OTHER) in table:
            continue
        for symbol in range(5):
            steps = [machine.get((state, symbol), (state, 1.0)) for machine, state in zip(machines, states)]
            after = tuple(state for state, _ in steps)
            table[states, symbol] = after, float(np.prod([weight for _, weight in steps]))
            todo.append(after)
    return table


GRAMMAR = compose(AIMED, NEGATED, REPORTED, REPEATED)


def clause_score(symbols: list[int], weights: list[float]) -> float:
    """Total weight of a clause's insults and threats under the grammar."""
    state, total = (0, 0, 0, 0), 0.0
    for symbol, weight in zip(symbols, weights):
        state, factor = GRAMMAR[state, symbol]
        if symbol == HARM:
            total += weight * factor
    return total


@dataclass
class Lexicon:
    """Sorted hashes of whole words with a grammar role, and of word
    beginnings with the weight of the insult they mark."""

    words: np.ndarray
    symbols: np.ndarray
    stems: np.ndarray
    weights: np.ndarray


@dataclass
class Model:
    lexicon: Lexicon
    coefficients: np.ndarray
    threshold: float = 0.7


def _beginnings(block: Block, lexicon_only: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Words of the block (start, end, first word by row) and the hashes of
    their beginnings: a pair of the word's index and the hash, by length."""
    begin, end, first_word = block.words(NO_LETTER)
    sums = block.running_hash()
    characters = np.append(np.flatnonzero((block.data & 0xC0) != 0x80), len(block.data))
    first = np.searchsorted(characters, begin)
    length = np.searchsorted(characters, end) - first
    found = []
    for n in range(SHORTEST, LONGEST + 1):
        word = np.flatnonzero(length >= n)
        found.append((word, span_hash(sums, begin[word], characters[first[word] + n])))
    return begin, end, first_word, sums, found


def count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other documents each word beginning occurs."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
        for block in blocks(pc.utf8_lower(batch.column("text"))):
            _, _, first_word, _, found = _beginnings(block)
            row = np.repeat(np.arange(block.last - block.first), np.diff(first_word))
            for n, (word, keys) in enumerate(found, SHORTEST):
                order = np.lexsort((row[word], keys))
                keys, rows = keys[order], row[word][order]
                new = np.ones(len(keys), bool)
                new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
                keys, label = keys[new], toxic[block.first:block.last][rows[new]]
                each, at = np.unique(keys, return_inverse=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(each), n, np.int32)), pa.array(each.view(np.int64)), pa.array(np.bincount(at, label, len(each)).astype(np.int64)),
                                                  pa.array(np.bincount(at, 1 - label, len(each)).astype(np.int64))], names=["n", "key", "toxic", "clean"])


def harm_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """For each text: total clause score, best clause score, number of clauses
    with a score, and the number of words."""
    out = []
    for block in blocks(pc.utf8_lower(texts)):
        begin, end, first_word, sums, found = _beginnings(block)
        weight = np.zeros(len(begin))
        for word, keys in found:  # the longest known beginning decides
            at = find(lexicon.stems, keys)
            weight[word[at >= 0]] = lexicon.weights[at[at >= 0]]
        role = find(lexicon.words, span_hash(sums, begin, end))
        symbol = np.where(role >= 0, lexicon.symbols[role] if len(lexicon.symbols) else 0, OTHER)
        symbol[weight > 0] = HARM
        weight[(symbol == HARM) & (weight == 0)] = 2.0
        stops = np.concatenate([[0], np.cumsum(np.isin(block.data, np.frombuffer(b".!?;:\n", np.uint8)))])
        row = np.repeat(np.arange(block.last - block.first), np.diff(first_word))
        clause_start = np.ones(len(begin), bool)
        clause_start[1:] = (stops[begin[1:]] != stops[begin[:-1]]) | (row[1:] != row[:-1])
        clause = np.cumsum(clause_start) - 1
        firsts = np.append(np.flatnonzero(clause_start), len(begin))
        features = np.zeros((block.last - block.first, 4))
        features[:, 3] = np.diff(first_word)
        for c in np.unique(clause[symbol == HARM]):
            part = slice(firsts[c], firsts[c + 1])
            score = clause_score(symbol[part].tolist(), weight[part].tolist())
            features[row[firsts[c]], :3] += score, 0, 1
            features[row[firsts[c]], 1] = max(features[row[firsts[c]], 1], score)
        out.append(features)
    return np.concatenate(out) if out else np.zeros((0, 4))


def _inputs(features: np.ndarray) -> np.ndarray:
    total, best, clauses, words = features.T
    return np.stack([np.ones(len(total)), np.log1p(total), np.log1p(best), np.log1p(clauses), np.log1p(100 * total / np.maximum(words, 1)),
                     np.log1p(words) * (total > 0)], axis=1)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05, rounds: int = 50) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, support: int = 4, purity: float = 3.0) -> Model:
    """Learn from the ``text`` of ``docs`` and ``toxic`` of ``labels``, joined by
    ``doc_id``, for about ``sample_rows`` labelled ids.  That bounds what is
    broadcast and what reaches the driver.

    A beginning of a word marks an insult if at least ``support`` toxic
    documents have it and its log odds reach ``purity``.  Rows without text or
    label are not used; an id with several labels is toxic if one says so;
    without any toxic row only threats count.
    """
    truth = labels.filter("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.filter("text IS NOT NULL").select("doc_id", "text")
    rows = Workspace(docs.sparkSession, "toxicity").save(texts.join(F.broadcast(bounded(truth, sample_rows)), "doc_id"), "sample")
    sizes = {row["toxic"]: row["count"] for row in rows.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    counts = rows.mapInArrow(count_beginnings, "n int, key bigint, toxic bigint, clean bigint").groupBy("n", "key").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    odds = F.log((F.col("toxic") + 0.3) / (n_toxic + 1)) - F.log((F.col("clean") + 0.3) / (n_clean + 1))
    stems = counts.filter(F.col("toxic") >= support).withColumn("weight", odds).filter(F.col("weight") >= purity).toArrow()
    roles = [(THREATS, HARM), (TARGETS, TARGET), (NEGATIONS, NEGATION), (REPORTS, REPORT)]
    words = hash_words([word for group, _ in roles for word in group])
    symbols = np.array([symbol for group, symbol in roles for _ in group])
    keys, by_key = stems["key"].to_numpy().view(np.uint64), np.argsort(stems["key"].to_numpy().view(np.uint64))
    lexicon = Lexicon(np.sort(words), symbols[np.argsort(words)], keys[by_key], stems["weight"].to_numpy()[by_key])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = harm_features(batch.column("text"), lexicon)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(column) for column in found.T), batch.column("toxic").cast(pa.int32())],
                                             names=["doc_id", "a", "b", "c", "d", "toxic"])

    table = (rows.mapInArrow(features, "doc_id bigint, a double, b double, c double, d double, toxic int")
             .groupBy("doc_id").agg(F.max(F.struct("a", "b", "c", "d", "toxic")).alias("row")).select("row.*").toArrow())  # one row for each sampled id
    x = np.stack([table[name].to_numpy() for name in "abcd"], axis=1) if len(table) else np.zeros((0, 4))
    return Model(lexicon, _logistic(_inputs(x), table["toxic"].to_numpy().astype(float)))


def scorer(docs: DataFrame, model: Model):
    """A column function from a text to its probability of being toxic; null
    and empty texts get that of a text without any harmful clause."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        x = _inputs(harm_features(texts, shared.value.lexicon)) @ shared.value.coefficients
        return pa.array(1 / (1 + np.exp(-np.clip(x, -30, 30))))

    return F.arrow_udf(score, "double")
