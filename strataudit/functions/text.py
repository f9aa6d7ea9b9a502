"""Column expressions for byte-exact text handling.

Everything here is a built-in Spark expression, so it stays inside whole-stage codegen.
Strings are compared and measured as stored bytes: Spark's UTF8String keeps invalid
UTF-8 as it was read from Parquet, and its equality and ordering are binary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strataudit.functions.sql import ident

# Well-formed UTF-8 byte sequences (Unicode Standard, table 3-7) written over the hex
# text of a value, longest forms first, followed by "any single byte". Scanning a hex
# string with this alternation consumes whole bytes, so each match is either one valid
# character or one byte that belongs to no valid character.
_UTF8_CHAR_OR_BYTE_HEX = (
    "(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]"
    "|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|E[1-9A-CEF](?:[89AB][0-9A-F]){2}"
    "|ED[89][0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F](?:[89AB][0-9A-F]){2}"
    "|F[1-3](?:[89AB][0-9A-F]){3}"
    "|F48[0-9A-F](?:[89AB][0-9A-F]){2}"
    "|[0-9A-F]{2}"
)

SENTINEL_DATE = "1999-01-01"


def is_text_type(dt: T.DataType) -> bool:
    """Character data in the sense of the audit: plain strings, not arrays or structs."""
    return isinstance(dt, (T.StringType, T.CharType, T.VarcharType))


def byte_length(c: Column) -> Column:
    """Stored bytes of a string, invalid UTF-8 bytes and spaces included."""
    return F.octet_length(c)


def char_length_sql(e: str) -> str:
    """SQL for the characters of a string: each valid UTF-8 character counts 1, each stray
    byte 1. Valid values use Spark's code-point count; only invalid values take the slower
    path that counts matches of the byte-sequence pattern over the value's hex text."""
    counted = f"length(regexp_replace(hex(CAST({e} AS BINARY)), '{_UTF8_CHAR_OR_BYTE_HEX}', 'x'))"
    return f"CASE WHEN is_valid_utf8({e}) THEN char_length({e}) ELSE {counted} END"


def char_length(name: str) -> Column:
    return F.expr(char_length_sql(ident(name)))


def shortest_double_sql(e: str, is_float: bool = False) -> str:
    """SQL for the shortest decimal text that reads back as the same number, with at least
    one fractional digit, so 1e7 reads ``10000000.0`` and 0.002 reads ``0.002``.

    The digits are the JVM's shortest round-trip digits (Spark's own text of the number),
    written without an exponent and without redundant trailing zeros. Older JVMs print a
    digit more than needed for a few values near the limits of double precision.
    """
    own = f"CAST({e} AS STRING)"
    plain = _plain_from_exponent(own)
    trimmed = f"regexp_replace({plain}, '([.][0-9]*[1-9])0+$', '$1')"
    return f"regexp_replace({trimmed}, '[.]0+$', '.0')"


def _plain_from_exponent(s: str) -> str:
    """SQL rewriting Spark's ``d.dddE±n`` text of a number in plain decimal digits (other
    text, such as NaN, passes through). The parts are parsed once and bound to ``r``."""
    pattern = "'^(-?)([0-9])[.]([0-9]*)E(-?[0-9]+)$'"
    parts = (f"named_struct('sign', regexp_extract({s}, {pattern}, 1), "
             f"'d', regexp_replace(regexp_extract({s}, {pattern}, 2) || regexp_extract({s}, {pattern}, 3), '0+$', ''), "
             f"'n', CAST(regexp_extract({s}, {pattern}, 4) AS INT))")
    digits = "CASE WHEN r.d = '' THEN '0' ELSE r.d END"
    small = f"'0.' || repeat('0', -r.n - 1) || {digits}"
    large = (f"CASE WHEN length({digits}) <= r.n + 1 THEN {digits} || repeat('0', r.n + 1 - length({digits})) || '.0' "
             f"ELSE substr({digits}, 1, r.n + 1) || '.' || substr({digits}, r.n + 2) END")
    rewrite = f"element_at(transform(array({parts}), r -> r.sign || CASE WHEN r.n < 0 THEN {small} ELSE {large} END), 1)"
    return f"CASE WHEN instr({s}, 'E') = 0 THEN {s} ELSE {rewrite} END"


def shortest_double_text(name: str, is_float: bool = False) -> Column:
    return F.expr(shortest_double_sql(ident(name), is_float))


def value_text_sql(e: str, dt: T.DataType) -> str:
    """SQL for a value as comparable text: strings as stored, numbers in plain decimal
    digits, decimals with their scale, dates ``YYYY-MM-DD``, timestamps
    ``YYYY-MM-DD HH:MM:SS``."""
    if is_text_type(dt):
        return e
    if isinstance(dt, T.DoubleType):
        return shortest_double_sql(e)
    if isinstance(dt, T.FloatType):
        return shortest_double_sql(e, is_float=True)
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return f"substring(CAST({e} AS STRING), 1, 19)"  # a wall-clock time's own text, in any time zone
    return f"CAST({e} AS STRING)"


def value_text(name: str, dt: T.DataType) -> Column:
    return F.expr(value_text_sql(ident(name), dt))


def key_text_sql(df, key) -> str:
    """SQL for key parts as text joined by ``|``; a NULL part is empty text."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    parts = [f"coalesce({value_text_sql(ident(k), fields[k])}, '')" for k in key]
    return f"concat_ws('|', {', '.join(parts)})"


def key_text(df, key) -> Column:
    return F.expr(key_text_sql(df, key))


def md5_bucket_sql(text_sql: str, buckets: int) -> str:
    """SQL for the bucket of a text: the first 8 hex digits of its MD5 digest, read as an
    unsigned number, modulo ``buckets``."""
    return f"CAST(pmod(CAST(conv(substring(md5({text_sql}), 1, 8), 16, 10) AS BIGINT), {int(buckets)}) AS INT)"


def load_date_sql(e: str) -> str:
    """SQL for the calendar date of a load time, NULL times counting as the sentinel date."""
    return f"coalesce(to_date({e}), DATE'{SENTINEL_DATE}')"


def load_date(ts: Column) -> Column:
    """Calendar date of a load time, NULL times counting as the sentinel date."""
    return F.coalesce(F.to_date(ts), F.lit(SENTINEL_DATE).cast("date"))


def col(name: str) -> Column:
    """Column by exact name, dots and spaces taken literally."""
    return F.col(ident(name))


def all_present(cols) -> Column:
    """True when none of the columns is NULL."""
    out = None
    for c in cols:
        out = c.isNotNull() if out is None else out & c.isNotNull()
    return F.lit(True) if out is None else out
