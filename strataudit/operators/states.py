"""The state that something had when an event happened, from its versioned history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataudit.functions.sql import ident
from strataudit.functions.text import all_present, col


def states_at(events: DataFrame, versions: DataFrame, key, time: str, state: dict[str, str], version_time: str | None = None,
              stretch: str = "MONTH") -> DataFrame:
    """Every event with the latest version of its key at or before the event's time.

    ``state`` maps columns of ``versions`` to the names they get beside the event's own columns.
    They are NULL where no version is that old. Versions that share key and time must be copies.

    Events and versions are put in order within stretches of time, so a key with many of either is
    spread over as many tasks as it has stretches. A stretch starts with the last version of the
    stretches before it, found from one version per stretch.
    """
    version_time = version_time or time
    keys = [f"_k{i}" for i in range(len(key))]

    def placed(df: DataFrame, at: str, event: Column, version: Column) -> DataFrame:
        return df.select(*[col(k).alias(n) for k, n in zip(key, keys)], F.date_trunc(stretch, col(at)).alias("_stretch"),
                         col(at).alias("_time"), event.alias("_event"), version.alias("_version"))

    known = versions.where(all_present([col(c) for c in [*key, version_time]]))
    version = F.struct(*[col(c).alias(n) for c, n in state.items()])
    event = F.struct(*[col(c) for c in events.columns])
    none = lambda df, columns: F.lit(None).cast(df.select(columns).schema[0].dataType)
    rows = placed(events, time, event, none(versions, version)).unionByName(placed(known, version_time, none(events, event), version))

    within = f"PARTITION BY {', '.join(keys)}, _stretch ORDER BY _time, _event IS NOT NULL ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    across = f"PARTITION BY {', '.join(keys)} ORDER BY _stretch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    found = rows.selectExpr("*", f"last(_version, true) OVER ({within}) AS _latest").where("_event IS NOT NULL")
    last = rows.groupBy(*keys, "_stretch").agg(F.expr("max_by(_version, CASE WHEN _version IS NOT NULL THEN _time END)").alias("_version"))
    carried = last.selectExpr(*keys, "_stretch", f"last(_version, true) OVER ({across}) AS _earlier")
    joined = found.join(carried, [*keys, "_stretch"], "left").selectExpr("_event.*", "coalesce(_latest, _earlier) AS _state")
    return joined.selectExpr(*map(ident, events.columns), *[f"_state.{ident(n)} AS {ident(n)}" for n in state.values()])
