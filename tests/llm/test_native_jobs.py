"""The jobs written in DataFrame operations only, against plain-Python definitions."""

import hashlib
import re
from collections import Counter, defaultdict

from strataudit.llm import jobs, secrets

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def rows(table, *columns):
    return Counter(tuple(r) for r in table.select(*columns).collect())


def test_source_mix(spark, corpus, texts):
    mix = jobs.source_mix(spark, corpus).collect()
    sizes = [(d, len(re.findall(r"[^\x20\x09-\x0D]+", t)), s) for d, t, s in texts]
    total = defaultdict(int)
    for _, size, source in sizes:
        total[source] += size
    assert Counter((r.doc_id, r.size, r.source_size) for r in mix) == Counter((d, n, total[s]) for d, n, s in sizes)
    order = sorted(total, key=lambda s: (s is None, s or ""))
    weights = {s: i % 3 + 1 for i, s in enumerate(order)}
    targets, left, free = {}, sum(total.values()), set(order)
    while free:
        level = left / sum(weights[s] for s in free)
        full = {s for s in free if level * weights[s] > 3 * total[s]}
        targets |= {s: 3.0 * total[s] if full else level * weights[s] for s in full or free}
        left -= sum(targets[s] for s in full)
        free -= full or set(free)
    source = {d: s for d, _, s in sizes}
    taken = defaultdict(int)
    for r in mix:
        assert abs(r.target - targets[source[r.doc_id]]) < 1e-6 * max(1, r.target)
        assert 0 <= r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
    for s in order:
        assert abs(taken[s] - targets[s]) <= 64 + 0.01 * targets[s]
    assert Counter(mix) == Counter(jobs.source_mix(spark, corpus).collect())


PHRASES = {("under", "the", "mit", "license"): "mit", ("apache", "license", "version", "2"): "apache-2",
           ("cc", "by", "nc"): "cc-by-nc"}


def test_license_labels(spark, corpus, texts):
    expected = Counter()
    for doc, text, _ in texts:
        words = tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER)))
        at = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
        starts = [i for i, _ in at]
        expected[doc, len(words), len(at), min(starts, default=None), max(starts, default=None),
                 ",".join(sorted({label for _, label in at}))] += 1
    found = jobs.license_labels(spark, corpus)
    assert rows(found, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == expected
    for r in found.collect():
        assert 0 <= r.score <= 1 and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))


def test_notice_with_words_added_and_missing(spark):
    from strataudit.llm.licenses import NOTICES, license_scan
    words = NOTICES["gpl"].split()
    changed = " ".join(words[:12] + ["really"] + words[12:20] + words[21:])
    (found,) = license_scan(spark.createDataFrame([(1, changed)], "doc_id long, text string")).collect()
    assert {s.label for s in found.spans} == {"gpl"} and 0.7 <= found.score < 1


def test_repeated_lines(spark, corpus, texts):
    key = lambda line: line.strip(SPACE).translate(LOWER)
    holders = defaultdict(set)
    for doc, text, _ in texts:
        for line in text.split("\n"):
            holders[key(line)].add((doc, text))
    gone = {k for k, docs in holders.items() if k and len(docs) >= 10}
    expected = Counter()
    for doc, text, _ in texts:
        lines = text.split("\n")
        kept = [line for line in lines if key(line) not in gone]
        expected[doc, len(lines), len(lines) - len(kept), sha("\n".join(kept))] += 1
    assert rows(jobs.repeated_lines(spark, corpus), "doc_id", "n_lines", "n_dropped", "kept_sha256") == expected


def test_secret_spans(spark, corpus, texts):
    expected = Counter()
    for doc, text, _ in texts:
        spans = [(m.start(), rank, kind, m.end()) for rank, (kind, pattern, group, least) in enumerate(secrets.PATTERNS)
                 for m in re.finditer(pattern, text, re.ASCII) if len(m[group]) >= least]
        counts = Counter(kind for _, _, kind, _ in spans)
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        expected[doc, counts["assign"], counts["access"], counts["hex"], sha(joined)] += 1
    found = jobs.secret_spans(spark, corpus)
    assert rows(found, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == expected


def test_random_strings_stand_out(spark):
    # Made up for the test: random strings and identifiers, not real credentials.
    random = ["q7Zx9Lk2Vb8Tn4Wc", "Xk29fQz7Lw0PvT3s", "9vKq3ZtX7bWm2RjY"]
    plain = ["customer_account_name1", "monthly-report-2024", "internationalisation2"]
    samples = spark.createDataFrame([(True, a + b) for a in random for b in random] * 20 + [(False, p) for p in plain] * 50,
                                    "random boolean, value string")
    ratios = secrets.log_ratios(secrets.character_pairs(samples))
    docs = spark.createDataFrame([(1, f"see {plain[0]} and {random[0]}{random[2]} now")], "doc_id long, text string")
    (found,) = secrets.secret_scan(docs, ratios).collect()
    assert [(s.kind, s.start) for s in found.secrets] == [("random", 31)]


def test_random_keys_without_digits_stand_out(spark):
    # Made up for the test: random letters, not real credentials.
    keys = ["qXkVzTbWmRjYpLwH", "zKqWvXjRtGbYxMpF", "wQzJxVkTfYhRbNcL"]
    plain = ["internationalisation", "customer_account_name", "getMonthlyReportName"]
    samples = spark.createDataFrame([(True, a + b) for a in keys for b in keys] * 20 + [(False, p) for p in plain] * 50,
                                    "random boolean, value string")
    ratios = secrets.log_ratios(secrets.character_pairs(samples))
    docs = spark.createDataFrame([(1, f"{plain[0]} {keys[0]} {plain[1]} {plain[2]}")], "doc_id long, text string")
    (found,) = secrets.secret_scan(docs, ratios).collect()
    assert [(s.kind, s.start, s.end) for s in found.secrets] == [("random", 21, 37)]
