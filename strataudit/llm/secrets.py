"""Secret scans: fixed patterns plus a comparison of two character Markov models.

One model knows random strings, the other ordinary identifiers. A token whose characters follow
each other as in random strings, by log-likelihood ratio, is reported as kind `random`. Both
models are trained from labelled samples and come down to one table of character pairs.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, group that holds the secret, and its least length, in the order of reports.
PATTERNS = [
    ("assign", r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]
TOKEN = r"[A-Za-z0-9+/=_-]{16,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/=_-."
SPAN = "array<struct<start:int,rank:int,kind:string,end:int>>"


def pattern_spans(text: Column, kind: str, rank: int, pattern: str, group: int = 0, least: int = 1,
                  keep=None) -> Column:
    """All leftmost non-overlapping matches of a pattern as spans in characters, end exclusive.

    Matches whose group is shorter than `least`, or for which `keep` is false, are dropped.
    """
    # A greedy run that is long enough is the only match in its run, so short runs need no match.
    quick = pattern if group else pattern.removesuffix("+") + f"{{{least - len(pattern.split('[')[0])},}}" if least > 1 else pattern
    between = F.split(text, quick, -1)
    whole = F.regexp_extract_all(text, F.lit(quick), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(quick), F.lit(group)) if group else whole
    pieces = F.arrays_zip(F.transform(F.slice(between, 1, F.size(whole)), F.length).alias("gap"),
                          F.transform(whole, F.length).alias("length"), value.alias("value"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + piece["gap"]
        end = start + piece["length"]
        fits = F.length(piece["value"]) >= least
        fits = fits if keep is None else fits & keep(piece["value"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(fits, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return F.when(F.regexp_like(text, F.lit(quick)), F.aggregate(pieces, empty, step)["spans"]).otherwise(F.array().cast(SPAN))


def character_pairs(samples: DataFrame) -> dict[bool, dict[str, int]]:
    """Count neighbouring characters in labelled samples (`value`, `random`).

    The result has at most one entry per label and pair of letters of the alphabet.
    """
    values = samples.where(F.length("value") > 1)
    pairs = values.select("random", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("value") - 1), lambda at: F.substring("value", at, F.lit(2)))).alias("pair"))
    inside = F.translate("pair", ALPHABET, "") == ""
    counts = defaultdict(dict)
    for row in pairs.where(inside).groupBy("random", "pair").count().collect():
        counts[row["random"]][row["pair"]] = row["count"]
    return counts


def log_ratios(counts: dict[bool, dict[str, int]]) -> list[float]:
    """For each pair of letters, log P(second | first) under the random minus the ordinary model."""
    table = []
    totals = {label: defaultdict(int) for label in (True, False)}
    for label in (True, False):
        for pair, n in counts.get(label, {}).items():
            totals[label][pair[0]] += n
    for first in ALPHABET:
        for second in ALPHABET:
            share = [(counts.get(label, {}).get(first + second, 0) + 0.5) / (totals[label][first] + 0.5 * len(ALPHABET))
                     for label in (True, False)]
            table.append(round(math.log(share[0] / share[1]), 4))
    return table


def randomness(value: Column, ratios: list[float]) -> Column:
    """Log-likelihood ratio of a string: above 0 it looks random, below 0 like an identifier."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    start = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum"))

    def step(done: Column, letter: Column) -> Column:
        at = F.position(letter, F.lit(ALPHABET))  # from 1; 0 stands before the first letter
        pair = F.element_at(table, (done["last"] - 1) * len(ALPHABET) + at)
        return F.struct(at.alias("last"), (done["sum"] + F.when((done["last"] > 0) & (at > 0), pair).otherwise(0.0)).alias("sum"))

    return F.aggregate(F.split(value, ""), start, step)["sum"]


def labelled_samples(docs: DataFrame, text: str = "text", most_docs: int = 20_000, seed: int = 5) -> DataFrame:
    """Samples for training from about `most_docs` documents: what patterns find is random, words are not."""
    share = min(1.0, most_docs / max(1, docs.count()))
    some = docs.select(F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")).where(
        F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1_000_000)) < share * 1_000_000)
    found = [F.regexp_extract_all("text", F.lit(pattern), F.lit(group)) for _, pattern, group, _ in PATTERNS]
    least = [length for *_, length in PATTERNS]
    secret = F.concat(*[F.filter(f, lambda v, n=n: F.length(v) >= n) for f, n in zip(found, least)])
    words = F.filter(F.regexp_extract_all("text", F.lit(r"(?<![A-Za-z0-9+/=_.-])[A-Za-z_-]{6,}(?![A-Za-z0-9+/=_.-])"), F.lit(0)), lambda v: F.length(v) >= 6)
    return some.select(F.lit(True).alias("random"), F.explode(secret).alias("value")).unionAll(
        some.select(F.lit(False).alias("random"), F.explode(words).alias("value")))


def secret_scan(docs: DataFrame, ratios: list[float] | None = None, text: str = "text", evidence: float = 8.0) -> DataFrame:
    """Add `secrets`: all spans of a text as (start, rank, kind, end), by start, then kind.

    Kinds are those of `PATTERNS`, then `random`: tokens of 16 or more letters, digits and signs
    whose log-likelihood ratio is at least `evidence`. `ratios` is a table from `log_ratios`; by
    default it is trained on samples of these documents. A null text has no spans. An existing
    column `secrets` is replaced.
    """
    docs = docs.drop("secrets")
    ratios = ratios or log_ratios(character_pairs(labelled_samples(docs, text)))
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    kinds = [pattern_spans(content, kind, rank, pattern, group, least)
             for rank, (kind, pattern, group, least) in enumerate(PATTERNS)]
    odd = lambda token: randomness(token, ratios) >= evidence
    kinds.append(pattern_spans(content, "random", len(PATTERNS), TOKEN, keep=odd))
    return docs.withColumn("secrets", F.array_sort(reduce(F.concat, kinds)))


def spans_text(spans: Column) -> Column:
    """Spans as comma-joined kind:start:end."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
