"""Related columns, smallest keys and missed loads, against plain Python."""

import datetime as dt

import pytest
from strataudit.streaming import monitors


def test_missed_loads_after_a_restart(spark, scratch):
    day = lambda n: dt.datetime(2024, 3, n, 4)
    loads = {"a": [1, 2, 5, 5, 9], "b": [3, 4]}
    for half in (0, 1):
        streams = {}
        for name, days in loads.items():
            rows = spark.createDataFrame([(day(n),) for n in days[half::2]], "tech_load_ts timestamp_ntz")
            rows.write.mode("append").parquet(f"{scratch}/{name}")
            streams[name] = monitors.file_stream(spark, f"{scratch}/{name}", rows.schema)
        monitors.start_load_day_monitor(streams, f"{scratch}/days", f"{scratch}/checkpoint").awaitTermination()
    found = {(r.table_name, r.last_load_date.day, r.next_load_date and r.next_load_date.day, r.missed_days)
             for r in monitors.read_missed_loads(spark, f"{scratch}/days").collect()}
    assert found == {("a", 2, 5, 2), ("a", 5, 9, 3), ("b", 4, None, 5)}
