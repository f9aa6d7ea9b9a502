"""Table descriptions that Parquet files cannot carry: keys, declared lengths, technical columns."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# Columns maintained by the loader rather than the source system. They are never compared
# when deciding whether a row changed.
LOAD_TS = "tech_load_ts"
JOB_ID = "tech_job_id"
DELETED_FLAG = "tech_is_deleted"
TECHNICAL = (LOAD_TS, JOB_ID, DELETED_FLAG)


def _lower(names) -> set[str]:
    return {n.lower() for n in names}


@dataclass(frozen=True)
class TableSpec:
    """What the audit needs to know about one history/staging table pair.

    ``key`` is the declared key of the history table (usually the business key plus the
    load time); ``staging_key`` the declared key of the staging table. ``lengths`` maps a
    column name to its declared length in bytes. ``deleted_flag`` is None for histories
    without tombstones.
    """

    schema: str
    table: str
    key: tuple[str, ...] | None = None
    staging_key: tuple[str, ...] | None = None
    lengths: dict = field(default_factory=dict, hash=False, compare=False)
    load_ts: str = LOAD_TS
    deleted_flag: str | None = DELETED_FLAG
    technical: tuple[str, ...] = TECHNICAL
    staging_schema: str | None = None
    staging_table: str | None = None

    @property
    def business_key(self) -> tuple[str, ...] | None:
        """The history key without the load time, matched by exact name ignoring case."""
        if not self.key:
            return None
        rest = tuple(c for c in self.key if c.lower() != self.load_ts.lower())
        return rest or None

    @property
    def match_key(self) -> tuple[str, ...] | None:
        """Key used to match staging rows with history rows (never the load time)."""
        key = self.staging_key or self.business_key
        if not key:
            return None
        rest = tuple(c for c in key if c.lower() != self.load_ts.lower())
        return rest or None

    def business_columns(self, df: DataFrame, key=None) -> list[str]:
        """Columns of ``df`` that are neither key nor technical, in table order."""
        skip = _lower(key if key is not None else (self.match_key or ())) | _lower(self.technical)
        return [c for c in df.columns if c.lower() not in skip]

    def declared_length(self, column: str):
        for name, n in self.lengths.items():
            if name.lower() == column.lower():
                return n
        return None

    def has_flag(self, df: DataFrame) -> bool:
        return self.deleted_flag is not None and self.deleted_flag.lower() in _lower(df.columns)

    def column(self, df: DataFrame, name: str) -> str:
        """Resolve ``name`` against ``df`` ignoring case; returns the stored spelling."""
        for c in df.columns:
            if c.lower() == name.lower():
                return c
        raise KeyError(f"column {name!r} not found in {df.columns}")
