"""Document quality by weak supervision.

Simple rules look at each text and vote "good", "bad" or abstain.  No rule is
trusted outright: expectation-maximisation over the votes of the whole corpus
estimates how often each rule votes which way for good and for bad documents,
and a document is judged by the posterior probability that follows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .bytescan import SEPARATOR, Block, blocks, mixed, span_hash, window_hash
from .workspace import Workspace

WINDOW = 8
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(0xC3, 0xF5)]] = True
CAPITALS = np.isin(np.arange(256), np.arange(65, 91))
STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80
ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?\"':;)"))

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_letters", "n_lines", "n_closed_lines",
            "n_kinds", "n_capitals")


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries equal another one, and which remain when one of each
    group of equals is left out."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    extra, anywhere = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    extra[order[1:]] = same
    anywhere[order[:-1]] = same
    return anywhere | extra, extra


def measure_block(block: Block) -> dict[str, np.ndarray]:
    """The columns MEASURES for the block's rows."""
    rows = block.last - block.first
    data, bounds = block.data, block.bounds
    sums = block.running_hash()
    starts, ends, first_word = block.words()
    hashes = span_hash(sums, starts, ends)
    n_words = np.diff(first_word)
    salt = mixed(np.arange(1, rows + 1, dtype=np.uint64))
    row_of_word = np.repeat(np.arange(rows), n_words)
    _, seen = _repeated(hashes ^ salt[row_of_word])
    windows = window_hash(hashes, WINDOW)
    whole = np.flatnonzero(row_of_word[:len(windows)] == row_of_word[WINDOW - 1:]) if len(windows) else np.zeros(0, np.int64)
    again, _ = _repeated(windows[whole] ^ salt[row_of_word[whole]])
    cover = np.zeros(len(hashes) + 1, np.int64)
    cover[whole[again]] += 1
    cover[whole[again] + WINDOW] -= 1

    line_starts = np.unique(np.concatenate([bounds[:-1], np.flatnonzero(data == 10) + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data)) if len(line_starts) else line_starts
    line_ends = line_ends - (data[np.maximum(line_ends - 1, 0)] == 10)
    first, last = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    worded = last > first
    line_starts, line_ends, last = line_starts[worded], line_ends[worded], last[worded]
    row_of_line = np.searchsorted(bounds, line_starts, side="right") - 1
    _, repeats = _repeated(span_hash(sums, line_starts, line_ends) ^ salt[row_of_line])
    closed = ENDS_SENTENCE[data[ends[last - 1] - 1]]
    per_line = lambda flags: np.bincount(row_of_line, flags, rows).astype(np.int64)
    return {
        "n_words": n_words, "word_chars": _sums(~SEPARATOR[data] & STARTS_CHARACTER[data], bounds), "n_symbols": _sums(SYMBOLS[data], bounds),
        "n_dup_lines": per_line(repeats), "n_repeat_words": _sums(np.cumsum(cover[:-1]) > 0, first_word),
        "n_letters": _sums(LETTERS[data], bounds), "n_lines": per_line(np.ones(len(line_starts))), "n_closed_lines": per_line(closed),
        "n_kinds": n_words - _sums(seen, first_word), "n_capitals": _sums(CAPITALS[data], bounds),
    }


def measure(texts: pa.Array) -> pa.Array:
    """MEASURES of each text, as an Arrow struct array."""
    parts = [measure_block(block) for block in blocks(texts)]
    columns = [np.concatenate([np.zeros(0, np.int64), *(part[name] for part in parts)]).astype(np.int64) for name in MEASURES]
    return pa.StructArray.from_arrays([pa.array(column) for column in columns], names=list(MEASURES))


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def _votes_bad(fault: Column) -> Column:
    return F.when(fault, BAD).otherwise(ABSTAIN)


BAD, GOOD, ABSTAIN = 0, 1, 2

#: Each rule reads the measures and returns a vote.  A rule about one fault
#: abstains where it does not see it: the absence of, say, repeated lines says
#: nothing about a text made of symbols.  None depends on a text's length,
#: which would tie their errors together.
RULES: dict[str, Callable[[], Column]] = {
    "symbols": lambda: _votes_bad(_share("n_symbols", "n_words") > 0.1),
    "repeated_phrases": lambda: _votes_bad(_share("n_repeat_words", "n_words") > 0.2),
    "repeated_lines": lambda: _votes_bad(_share("n_dup_lines", "n_lines") > 0.3),
    "few_letters": lambda: _votes_bad(_share("n_letters", "word_chars") < 0.85),
    "capitals": lambda: _votes_bad(_share("n_capitals", "word_chars") > 0.4),
    "open_lines": lambda: _votes_bad(_share("n_closed_lines", "n_lines") < 0.4),
    "few_kinds_of_words": lambda: _votes_bad(F.col("n_kinds") < 1.5 * F.sqrt("n_words")),
    "prose": lambda: F.when((_share("n_letters", "word_chars") > 0.9) & (_share("n_closed_lines", "n_lines") > 0.7)
                            & (_share("n_symbols", "n_words") < 0.02), GOOD).otherwise(ABSTAIN),
    "varied_words": lambda: F.when((F.col("n_kinds") > 4 * F.sqrt("n_words")) & (F.col("n_repeat_words") == 0)
                                   & (_share("n_symbols", "n_words") < 0.02), GOOD).otherwise(ABSTAIN),
}


def fit_votes(votes: np.ndarray, counts: np.ndarray, prior_good: float = 0.6, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Estimate from vote patterns, and how many documents cast each, how often
    every rule is right when it votes.

    Returns the posterior probability of "good" for each pattern and the
    accuracies.  ``prior_good`` holds for texts on which no rule votes; it
    stays fixed, since abstaining rules can't tell it.  Accuracies stay between
    0.6 and 0.98, which fixes what the two classes mean.
    """
    accuracy = np.full(votes.shape[1], 0.85)
    good, bad = (votes == GOOD).astype(float), (votes == BAD).astype(float)
    posterior = np.full(len(votes), prior_good)
    for _ in range(rounds):
        odds = np.log(accuracy / (1 - accuracy))
        before, posterior = posterior, 1 / (1 + np.exp(-(np.log(prior_good / (1 - prior_good)) + (good - bad) @ odds)))
        if np.abs(before - posterior).max(initial=0) < 1e-9:
            break
        right = (counts * posterior) @ good + (counts * (1 - posterior)) @ bad
        accuracy = np.clip((right + 8.5) / (counts @ (good + bad) + 10), 0.6, 0.98)
    return posterior, accuracy


def judge(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row per row of ``docs`` (columns ``doc_id`` and ``text``; others are
    ignored): the measures, ``base_failed``, the probability ``p_good`` that
    the text is good, and ``kept``.

    A null text counts as empty.  A text with fewer than 20 words, or with more
    than 30 percent of its words in repeated 8-word phrases, is never kept.
    Every document's votes enter the estimate; only counts by vote pattern
    (3 to the number of rules at most) reach Spark's driver.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "quality")
    pattern = sum((rule() * 3 ** i for i, rule in enumerate(RULES.values())), F.lit(0))
    measured = F.arrow_udf(measure, "struct<" + ", ".join(f"{name}: bigint" for name in MEASURES) + ">")
    rows = work.save(docs.select("doc_id", measured("text").alias("m")).select("doc_id", "m.*").withColumn("pattern", pattern), "measures")
    found = rows.groupBy("pattern").count().collect()
    codes = np.array([row["pattern"] for row in found], dtype=np.int64)
    votes = codes[:, None] // 3 ** np.arange(len(RULES)) % 3
    good, _ = fit_votes(votes, np.array([row["count"] for row in found], dtype=float))
    verdicts = spark.createDataFrame(list(zip(codes.tolist(), good.tolist())), "pattern int, p_good double")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (rows.join(F.broadcast(verdicts), "pattern").withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("p_good") >= threshold))
            .select("doc_id", *MEASURES, "base_failed", "p_good", "kept"))
