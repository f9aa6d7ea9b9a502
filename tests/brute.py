"""Plain-Python versions of the checks, written from their definitions, to compare the
Spark jobs with. Strings are read as bytes so invalid UTF-8 survives."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = dt.datetime(1970, 1, 1)
SENTINEL = dt.date(1999, 1, 1)


def _binary_type(t):
    if pa.types.is_string(t) or pa.types.is_large_string(t):
        return pa.binary()
    return t


def load(path: str) -> list[dict]:
    table = pq.read_table(path)
    schema = pa.schema([pa.field(f.name, _binary_type(f.type)) for f in table.schema])
    return table.cast(schema).to_pylist()


def columns(path: str) -> list[str]:
    return pq.read_schema(path).names


def string_columns(path: str) -> list[str]:
    return [f.name for f in pq.read_schema(path) if pa.types.is_string(f.type)]


def spark_rows(df) -> list[tuple]:
    """Collect with strings as bytes, so rows compare with ``load``."""
    cols = [F.col(f"`{f.name}`").cast("binary").alias(f.name) if isinstance(f.dataType, T.StringType)
            else F.col(f"`{f.name}`") for f in df.schema.fields]
    return [tuple(r) for r in df.select(*cols).collect()]


def micros(ts):
    return (ts - EPOCH) // dt.timedelta(microseconds=1)


def _asc(v):
    return (v is None, v if v is not None else 0)


def version_key(row, key, business, rest, ts="tech_load_ts"):
    t = row[ts]
    return ((t is None, -micros(t) if t is not None else 0),
            tuple(_asc(row[c]) for c in business), tuple(_asc(row[c]) for c in rest))


def latest(rows, key, business, rest, ts="tech_load_ts"):
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(r[k] for k in key)].append(r)
    return {k: min(g, key=lambda r: version_key(r, key, business, rest, ts)) for k, g in groups.items()}


def is_valid_utf8(b: bytes) -> bool:
    try:
        b.decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def char_count(b: bytes) -> int:
    """Valid characters count 1 each, every other byte 1."""
    n, i = 0, 0
    while i < len(b):
        for width in (4, 3, 2, 1):
            chunk = b[i:i + width]
            if len(chunk) == width and is_valid_utf8(chunk) and (width == 1 or len(chunk.decode("utf-8")) == 1):
                i += width
                break
        else:
            i += 1
        n += 1
    return n


def value_text(v):
    if v is None:
        return None
    if isinstance(v, bytes):
        return v
    if isinstance(v, bool):
        return str(v).lower().encode()
    if isinstance(v, float):
        return repr(v).encode()
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S").encode()
    if isinstance(v, dt.date):
        return v.isoformat().encode()
    return str(v).encode()


def top_values(rows, cols):
    out = {}
    for c in cols:
        counts = Counter(value_text(r[c]) for r in rows)
        best = min(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or b""))
        out[c] = (best[0], best[1], len(rows), (best[1] * 10000 // len(rows)) / 100)
    return out


def md5_bucket(text: str, buckets: int) -> int:
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16) % buckets


def key_text(row, key):
    parts = []
    for k in key:
        v = row[k]
        if v is None:
            parts.append("")
        elif isinstance(v, dt.datetime):
            parts.append(v.strftime("%Y-%m-%d %H:%M:%S"))
        else:
            parts.append(str(v))
    return "|".join(parts)


def reconcile(hist, stg, key, business, flag, tech=("tech_job_id", "tech_is_deleted")):
    """Counts of the reconciliation, straight from its definition."""
    if not stg:
        return None
    rest_s = [c for c in stg[0] if c in tech]
    rest_h = [c for c in hist[0] if c in tech] if hist else []
    s = latest(stg, key, business, rest_s)
    times = [r["tech_load_ts"] for r in stg if r["tech_load_ts"] is not None]
    if not times:
        first = last = None
    else:
        first, last = min(times), max(times)
    before = [r for r in hist if r["tech_load_ts"] is not None and first is not None and r["tech_load_ts"] < first]
    b = latest(before, key, business, rest_h)
    ins = upd = dele = 0
    for k, sr in s.items():
        match = b.get(k) if all(v is not None for v in k) else None
        if match is None:
            ins += 1
            continue
        changed = any(sr[c] != match[c] for c in business)
        f = match.get(flag) if flag else 0
        if flag and f == 1:
            ins += 1
        elif f == 0 and changed:
            upd += 1
    if flag:
        for k, br in b.items():
            in_s = all(v is not None for v in k) and k in s
            if not in_s and br[flag] == 0:
                dele += 1
    known = [r["tech_load_ts"] for r in hist if r["tech_load_ts"] is not None and last is not None]
    actual = sum(1 for t in known if t >= last)
    gap = sum(1 for t in known if first <= t < last)
    expected = ins + upd + (dele if flag else 0)
    return ins, upd, (dele if flag else None), expected, actual, gap, expected == actual


def fresh(rows):
    if not rows:
        return None
    return max((r["tech_load_ts"].date() if r["tech_load_ts"] is not None else SENTINEL) for r in rows)
