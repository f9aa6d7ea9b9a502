"""How the sources of a language differ in the words they use, in exact whole numbers.

A source gives each term a smoothed share of its words. Two sources are as far apart as their
shares differ, summed over all terms. Most terms are missing from most sources, so the sum starts
from the shares of missing terms and is corrected where a source has the term. Corrections that
depend on two sources come from a frequent-pattern tree of the terms: each term is the path of its
sources in order with their counts, and terms that begin alike share nodes. A node and one of its
ancestors are compared once for all terms that pass through both.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strataudit.session import materialize

TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
#: Counts that a task holds before it hands them on, and pairs of nodes compared at once.
MOST_COUNTS = 500_000
MOST_PAIRS = 2_000_000


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term by language and source; each of these also has a row without a term."""
    groups = defaultdict(lambda: (Counter(), Counter()))

    def counted() -> pa.RecordBatch:
        rows = [(*group, term, n, docs[term]) for group, (times, docs) in groups.items() for term, n in times.items()]
        rows += [(*group, None, 0, 0) for group in groups]
        columns = zip(*rows) if rows else [[]] * 5
        kinds = pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()
        lang, source, term, n, docs = (pa.array(c, k) for c, k in zip(columns, kinds))
        groups.clear()
        return pa.record_batch([lang, source, term.cast(pa.string()), n, docs], names=["lang", "source", "term", "n", "docs"])

    for batch in batches:
        texts = batch["text"].cast(pa.binary())
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts):
            terms = TERM.findall(text.as_py().lower())  # of bytes, lower() changes A-Z only
            times, docs = groups[lang, source]
            times.update(terms)
            docs.update(set(terms))
        if sum(len(times) for times, _ in groups.values()) > MOST_COUNTS:
            yield counted()
    yield counted()


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Each pair once, with the sum of its values."""
    pairs, values = np.concatenate([p for p, _ in parts], axis=1), np.concatenate([v for _, v in parts])
    order = np.lexsort(pairs)
    pairs, values = pairs[:, order], values[order]
    new = np.flatnonzero(np.r_[True, (pairs[:, 1:] != pairs[:, :-1]).any(axis=0)])
    return pairs[:, new], np.add.reduceat(values, new)


def _tree_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections of each pair of sources, summed over a tree of term rows.

    The rows come in order, so those that share a node are neighbours, and the tree is built level
    by level: `along` marks rows that still follow the path of the row before.
    """
    sums: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in filter(len, batches):
        path, times = batch["path"], batch["times"].to_numpy()
        ends = path.offsets.to_numpy()
        starts, sizes = ends[:-1], np.diff(ends)
        source, share, none = (path.values.field(name).to_numpy() for name in ("source", "share", "none"))
        along = np.arange(len(batch)) > 0
        for level in range(int(sizes.max())):
            rows = np.flatnonzero(sizes > level)
            at, before = starts[rows] + level, np.minimum(starts[rows - 1] + level, len(source) - 1)
            same = along[rows] & (sizes[rows - 1] > level) & (source[at] == source[before]) & (share[at] == share[before])
            along[:] = False
            along[rows] = same
            first = np.flatnonzero(~same)
            passing = np.add.reduceat(times[rows], first)
            nodes, roots = at[first], starts[rows[first]]
            step = max(1, MOST_PAIRS // max(1, level))
            for a in range(0, len(nodes) if level else 0, step):
                node, above = nodes[a : a + step, None], roots[a : a + step, None] + np.arange(level)
                change = (np.abs(share[node] - share[above]) - np.abs(share[node] - none[above])
                          - np.abs(none[node] - share[above]) + np.abs(none[node] - none[above])) * passing[a : a + step, None]
                pairs = np.stack([source[above], np.broadcast_to(source[node], above.shape)]).reshape(2, -1)
                sums.append(_summed([(pairs, change.reshape(-1))]))
                if len(sums) > 1 and sum(len(v) for _, v in sums) > MOST_PAIRS:
                    sums = [_summed(sums)]
                    if len(sums[0][1]) > MOST_PAIRS // 2:
                        yield _pair_batch(*sums.pop())
    if sums:
        yield _pair_batch(*_summed(sums))


def _pair_batch(pairs: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([*map(pa.array, pairs), pa.array(values)], names=["a", "b", "value"])


def _share(count: Column | int, words: str = "words", terms: str = "terms") -> Column:
    """1 + floor(10^9 (count + 5) / (words + 5 terms)), in decimals so that nothing overflows; 0 without terms."""
    count = count if isinstance(count, Column) else F.lit(count)
    return F.coalesce(F.call_function(
        "div", F.lit(1_000_000_000).cast("decimal(10,0)") * (count + 5).cast("decimal(20,0)"),
        F.when(F.col(terms) > 0, (F.col(words) + 5 * F.col(terms)).cast("decimal(20,0)"))) + 1, F.lit(0)).cast("long")


def source_divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                      min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Compare the words of every source with those of the other sources of its language.

    Returns lang, source, part, item, value and rank. Rows of part `pair` name each other source
    with its distance, the farthest first. Rows of part `term` name the `top_terms` terms that the
    source uses more than its language does, by the difference. Equal values rank by item.

    Terms are runs of letters and non-ASCII characters, without regard to the case of A-Z. Terms
    in fewer than `min_docs` documents of a language are left out. Null texts, languages and
    sources count as empty ones; repeated rows count as often as they occur. A source without
    terms still has its distances, and these are 0 in a language without terms.
    """
    rows = docs.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(n) for n, c in (("lang", lang), ("source", source), ("text", text))])
    counts = rows.mapInArrow(_term_counts, "lang string, source string, term string, n long, docs long")
    counts = materialize(counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")

    kept = counts.where("term IS NOT NULL").groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("all_words"))
    used = materialize(counts.drop("docs").join(kept.drop("docs"), ["lang", "term"]), "kept-terms")
    words = used.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    groups = counts.where("term IS NULL").select("lang", "source").join(words, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = materialize(groups.fillna(0).select("*", _share(0).alias("none"), F.monotonically_increasing_id().alias("id")), "sources")

    shares = used.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n")))
    above = F.col("share") - _share(F.col("total"), "all_words")
    terms = shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), above.alias("value")).where("value > 0")

    # Equal paths are one path that several terms take.
    path = F.array_sort(F.collect_list(F.struct(F.col("id").alias("source"), "share", "none")))
    paths = shares.groupBy("lang", "term").agg(path.alias("path")).groupBy("path").agg(F.count(F.lit(1)).alias("times"))
    corrections = paths.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(_tree_corrections, "a long, b long, value long")

    # What a source's own terms change against a source that has none of them.
    own = shares.groupBy("id", "share").agg(F.count(F.lit(1)).alias("times")).groupBy("id").agg(F.collect_list(F.struct("share", "times")).alias("own"))
    one = groups.join(own, "id", "left").select("lang", F.col("id").alias("a"), F.col("none").alias("none_a"), "own", "terms")
    other = groups.select("lang", F.col("id").alias("b"), F.col("none").alias("none_b"))
    apart = F.abs(F.col("none_a") - F.col("none_b"))
    alone = F.aggregate(F.coalesce("own", F.array().cast("array<struct<share:long,times:long>>")), F.lit(0).cast("long"),
                        lambda sum_, s: sum_ + s["times"] * (F.abs(s["share"] - F.col("none_b")) - apart))
    both_ways = lambda there, back: F.explode(F.array(
        F.struct(F.col("a").alias("x"), F.col("b").alias("y"), there.alias("value")),
        F.struct(F.col("b").alias("x"), F.col("a").alias("y"), back.alias("value")))).alias("part")
    pairs = one.join(other, "lang").where("a <> b").select(both_ways(alone + apart * F.col("terms"), alone)).select("part.*")
    joint = corrections.groupBy("a", "b").agg(F.sum("value").alias("value")).select(both_ways(F.col("value"), F.col("value"))).select("part.*")
    distances = pairs.unionByName(joint).groupBy("x", "y").agg(F.sum("value").alias("value"))
    named = groups.select("lang", "source", "id")
    distances = distances.join(named.withColumnRenamed("id", "x"), "x").join(named.select(F.col("source").alias("item"), F.col("id").alias("y")), "y")
    distances = distances.select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda part: part.withColumn("rank", F.row_number().over(order))
    return ranked(distances).unionByName(ranked(terms).where(F.col("rank") <= top_terms))
