"""Near-duplicate documents by a Jaccard join on word n-grams.

Two documents link when their sets of n-grams overlap enough.  Sets are ordered
rare n-grams first, so linked sets share an n-gram within a short prefix; a join
on prefix n-grams finds all candidates.  Filters on set size, on the position of
the shared n-gram and on the distribution of the remaining ones drop most
before the full sets are compared, once per pair.

Equal sets count as one.  Thousands of variants of one text would still be
millions of pairs, nearly all inside one group.  So each prefix n-gram first
compares its documents with the most central one, which links most of them, and
then only pairs whose ends are not yet connected.

Pages made from one template share n-grams by the million without being similar.
Their sizes and the places of the shared n-gram rule most of those pairs out, so
both are part of the join key and such pairs never meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .bloom import build_bloom
from .bytescan import blocks, mixed, ranges, span_hash, window_hash
from .components import components
from .workspace import Workspace

CELL_BITS = 20
BINS = 256
#: Most documents a pre-filter is built for at full sharpness (16 MB).
SHARP_FILTER = 12_000_000


def ngram_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's sorted n-gram hashes; a shorter text is one n-gram."""
    for block in blocks(texts):
        starts, ends, first_word = block.words()
        hashes = span_hash(block.running_hash(lower=True), starts, ends)
        grams = window_hash(hashes, size)
        for first, last in zip(first_word[:-1].tolist(), first_word[1:].tolist()):
            if last - first >= size:
                yield np.unique(grams[first:last - size + 1])
            else:
                yield window_hash(hashes[first:last], last - first) if last > first else hashes[:0]


def _cells(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def frequent_cells(docs: DataFrame, size: int) -> np.ndarray:
    """Counts of n-grams by hash cell, where they are well above average.

    The counts only order n-grams, so sets stay comparable whatever they are.
    A task sends the cells that stand out in its part of the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            held = []
            for grams in ngram_sets(batch.column("text"), size):
                held.append(_cells(grams))
                if len(held) == 500:
                    total += np.bincount(np.concatenate(held), minlength=len(total))
                    held = []
            if held:
                total += np.bincount(np.concatenate(held), minlength=len(total))
        cells = np.flatnonzero(total > total.mean() + 5 * np.sqrt(total.mean()) + 2)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "n"])

    found = docs.select("text").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(1 << CELL_BITS, np.int64)
    out[found["cell"].to_numpy()] = found["n"].to_numpy()
    return out


def _prefixes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: set size, a hash of the set, its prefix (rare first) and
    how the set spreads over BINS hash bins."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent_cells(docs, size))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = shared.value
        for batch in (whole.slice(first, 500) for whole in batches for first in range(0, len(whole), 500)):
            sizes, sums, mixes, prefixes, bins = [], [], [], [], []
            for grams in ngram_sets(batch.column("text"), size):
                n = len(grams)
                order = np.argsort(frequency[_cells(grams)], kind="stable")  # ties stay in hash order
                sizes.append(n)
                sums.append(np.add.reduce(grams, dtype=np.uint64))
                mixes.append(np.bitwise_xor.reduce(grams))
                prefixes.append(grams[order[:n - -(-percent * n // 100) + 1 if n else 0]].view(np.int64))
                bins.append(np.bincount((grams & np.uint64(BINS - 1)).astype(np.int64), minlength=BINS).clip(max=127).astype(np.int8))
            hashes = mixed(np.array(mixes, np.uint64) + mixed(np.array(sums, np.uint64) + np.array(sizes, np.uint64)))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(hashes.view(np.int64)),
                pa.array(prefixes, pa.list_(pa.int64())), pa.array(bins, pa.list_(pa.int8()))], names=["doc_id", "n", "set_hash", "prefix", "bins"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id bigint, n bigint, set_hash bigint, prefix array<bigint>, bins array<tinyint>")


def _places(rows: DataFrame, grams: DataFrame) -> DataFrame:
    """Where n-grams stand in the prefixes of ``rows``: all of ``grams`` and few
    others, which a Bloom filter of bounded size admits."""
    shared = rows.sparkSession.sparkContext.broadcast(build_bloom(grams.select(F.col("gram").alias("hash")), min(grams.count(), SHARP_FILTER), 10))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(first, 500) for whole in batches for first in range(0, len(whole), 500)):
            lengths = pc.list_value_length(batch.column("prefix")).to_numpy()
            found = batch.column("prefix").flatten()
            keep = np.flatnonzero(shared.value.admits(found.to_numpy()))
            row = pa.array(np.repeat(np.arange(len(batch)), lengths)[keep])
            position = ranges(np.zeros(len(lengths), np.int64), lengths)[keep]
            yield pa.RecordBatch.from_arrays([batch.column("set_hash").take(row), batch.column("n").take(row), pa.array(position.astype(np.int32)), found.take(pa.array(keep))],
                                             names=["set_hash", "n", "position", "gram"])

    return rows.select("set_hash", "n", "prefix").mapInArrow(pick, "set_hash bigint, n bigint, position int, gram bigint")


def _may_link(percent: int) -> Column:
    """Length and positional filter for rows holding structs ``x`` and ``y``
    (n, position) that share the n-gram at these positions."""
    x, y = F.col("x"), F.col("y")
    need = F.ceil(percent * (x["n"] + y["n"]) / (100 + percent))
    return (100 * F.least(x["n"], y["n"]) >= percent * F.greatest(x["n"], y["n"])) & (F.least(x["n"] - x["position"], y["n"] - y["position"]) >= need)


def _size_class(n: Column) -> Column:
    """Set sizes up to 45 are classes of their own, larger ones share a class
    with sizes about 2% away."""
    return F.floor(32 * F.log2(n))


def _unconnected(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs ``x``, ``y`` that share an n-gram, lie in different components and
    pass the length and positional filters.

    ``entries`` have ``gram``, ``x`` (node, n, position), its component ``cx`` and
    ``main``, the component most of the n-gram's documents are in.  The smaller set of
    a pair is looked up by its size class, the larger one by each class that its size
    and position leave possible.  ``kind`` keeps members of the main component from
    meeting each other."""
    n, position = F.col("x.n"), F.col("x.position")
    least = F.ceil(percent * n / 100)
    most = F.floor((100 + percent) * (n - position) / percent) - n  # larger partners can't share enough from here on
    in_main = F.col("cx") == F.col("main")
    kinds = lambda main, other: F.explode(F.when(in_main, F.array(F.lit(main))).otherwise(F.array(F.lit("neither"), F.lit(other))))
    smaller = entries.filter(most >= n).select("gram", "x", "cx", _size_class(n).alias("size_class"), kinds("smaller", "larger").alias("kind"))
    larger = entries.filter(most >= least).select(
        "gram", F.col("x").alias("y"), F.col("cx").alias("cy"), kinds("larger", "smaller").alias("kind"),
        F.sequence(_size_class(least), _size_class(F.least(n, most))).alias("classes"))
    # only classes that some smaller set is in
    present = smaller.groupBy("gram", "kind").agg(F.collect_set("size_class").alias("present"))
    larger = larger.join(present, ["gram", "kind"]).select("gram", "y", "cy", "kind", F.explode(F.array_intersect("classes", "present")).alias("size_class"))
    in_order = F.struct("x.n", "x.node") < F.struct("y.n", "y.node")
    return smaller.join(larger, ["gram", "kind", "size_class"]).filter((F.col("cx") != F.col("cy")) & in_order).filter(_may_link(percent))


def _may_overlap(pairs: DataFrame, spread: DataFrame, percent: int) -> DataFrame:
    """Suffix filter: pairs whose n-grams fall into the hash bins too
    differently can't share enough.  Counts end at 127, which only makes them
    look closer."""
    left, right = (spread.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col("bins").alias(f"bins_{side}")) for side in "ab")
    size = F.col("n_a") + F.col("n_b")
    apart = F.aggregate(F.zip_with("bins_a", "bins_b", lambda a, b: F.abs(a.cast("int") - b.cast("int"))), F.lit(0), lambda total, d: total + d)
    return pairs.join(left, "a").join(right, "b").filter(size - apart >= 2 * F.ceil(percent * size / (100 + percent))).select("a", "b")


def _linked(pairs: DataFrame, docs: DataFrame, size: int, percent: int, work: Workspace, name: str) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough.

    Sets are made anew for the documents in question, which a Bloom filter of
    bounded size picks out; the joins drop the few others it admits.
    """
    nodes = pairs.select(F.col("a").alias("hash")).unionByName(pairs.select(F.col("b").alias("hash"))).distinct()
    shared = docs.sparkSession.sparkContext.broadcast(build_bloom(nodes, min(nodes.count(), SHARP_FILTER), 10))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64())
            batch = batch.filter(pa.array(shared.value.admits(ids.fill_null(0).to_numpy())))
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), pa.array([s.view(np.int64) for s in ngram_sets(part.column("text"), size)], pa.list_(pa.int64()))],
                                                 names=["node", "grams"])

    sets = work.save(docs.select("doc_id", "text").mapInArrow(cut, "node bigint, grams array<bigint>"), f"{name}-sets")
    left, right = (sets.select(F.col("node").alias(side), F.col("grams").alias(f"grams_{side}")) for side in "ab")
    both = pairs.join(left, "a").join(right, "b")
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    links = work.save(both.filter(100 * common >= percent * (F.size("grams_a") + F.size("grams_b") - common)).select("a", "b"), f"{name}-links")
    work.drop(f"{name}-sets")
    return links


def group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n_shingles``, the size of
    its set, and ``component_id``, the smallest ``doc_id`` reachable by links.

    ``doc_id`` should be unique.  A text without words has no shingle and links
    with nothing.  Rows without an id get a null component unless a copy has one.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "near-duplicates")
    rows = work.save(_prefixes(docs, size, percent), "prefixes")
    filled = rows.filter("n > 0")
    nodes = work.save(filled.groupBy("set_hash").agg(F.min("doc_id").alias("node")), "nodes")

    # n-grams that stand in the prefixes of at least two different sets
    grams = filled.select("set_hash", F.explode("prefix").alias("gram"))
    repeated = work.save(grams.groupBy("gram").agg(F.min("set_hash").alias("least"), F.max("set_hash").alias("most"), F.count("*").alias("df"))
                         .filter("least <> most").select("gram", "df"), "repeated")
    entries = _places(filled, repeated).join(repeated, "gram").dropDuplicates(["gram", "set_hash"]).join(nodes, "set_hash").select("gram", "df", "node", "n", "position")
    entries = work.save(entries, "entries")

    # the fewer n-grams of its own a document has, the more central it is
    central = entries.groupBy("node").agg((F.sum(F.least("df", F.lit(50))) / F.first("n")).alias("shared"))
    spread = filled.join(central.select(F.col("node").alias("doc_id")), "doc_id").select(F.col("doc_id").alias("node"), "n", "bins")
    spread = work.save(spread.dropDuplicates(["node"]), "spread")
    entries = work.save(entries.join(central, "node").select("gram", "shared", F.struct("node", "n", "position").alias("x")), "described")
    work.drop("repeated", "entries")
    hubs = entries.groupBy("gram").agg(F.max(F.struct("shared", F.col("x.node").alias("node"))).alias("hub")).select("gram", "hub.node")
    hubs = work.save(hubs.join(entries, "gram").filter("x.node = node").select("gram", F.col("x").alias("y")), "hubs")
    ordered = [F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")]
    first = entries.join(hubs, "gram").filter("x.node <> y.node").filter(_may_link(percent)).select(*ordered).distinct()
    first = work.save(_may_overlap(first, spread, percent), "first-pairs")

    links = _linked(first, docs, size, percent, work, "first")
    joined = work.save(components(links, work, "first"), "first-components")

    # what may still link lies in different components
    named = entries.withColumn("node", F.col("x.node")).join(joined, "node", "left").select("gram", "x", F.coalesce("component", "node").alias("cx"))
    hub_names = hubs.withColumn("node", F.col("y.node")).join(joined, "node", "left").select("gram", F.coalesce("component", "node").alias("main"))
    apart = work.save(named.join(hub_names, "gram"), "named")
    unsettled = apart.join(apart.filter("cx <> main").select("gram").distinct(), "gram", "left_semi")
    second = _unconnected(work.save(unsettled, "unsettled"), percent).select(*ordered).distinct()
    second = work.save(_may_overlap(second.join(first, ["a", "b"], "left_anti"), spread, percent), "second-pairs")
    links = links.unionByName(_linked(second, docs, size, percent, work, "second"))
    final = work.save(components(links, work, "second"), "components")

    found = nodes.join(final, "node", "left").select("set_hash", F.coalesce("component", "node").alias("component"))
    return (rows.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("set_hash")).alias("set_hash")).join(found, "set_hash", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")))
