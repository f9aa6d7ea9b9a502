"""How rows travel where tables are large."""

from strataudit.llm.mixing import mixed
from strataudit.llm.near_copies import near_copies


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_near_copies_send_no_table_to_every_task(spark):
    docs = spark.range(40).selectExpr("id AS doc_id", "concat('one two three four five six ', id DIV 2) AS text")
    grouped = near_copies(docs)
    assert "Broadcast" not in _plan(grouped)
    assert {r.doc_id: r.component_id for r in grouped.collect()} == {i: i - i % 2 for i in range(40)}


def test_texts_travel_once_to_their_shard(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "repeat('word ', 1 + CAST(id % 9 AS INT)) AS text", "concat('s', id % 3) AS source")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    try:
        mix = mixed(docs, shard_words=2000)
        assert _plan(mix).count("Exchange hashpartitioning") == 1
        assert mix.count() == 5000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
