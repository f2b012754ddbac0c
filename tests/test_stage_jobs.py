import json

import pytest

from chatpulse.plans import topic_jobs


@pytest.fixture(scope="module")
def checks(spark, sf001):
    return {(r.topic_partition, r.topic_offset): (r.check, r.timestamp_ms)
            for r in topic_jobs.topic_payload_validate(spark, sf001).collect()}


def keys(df):
    return {(r.topic_partition, r.topic_offset) for r in df.select("topic_partition", "topic_offset").collect()}


def test_sql_views(spark, sf001):
    from chatpulse.plans.common import register_views
    from chatpulse.plans import dashboards
    assert register_views(spark, sf001, prefix="t_") == ["t_store", "t_store_records", "t_enriched"]
    via_sql = spark.sql("SELECT nombre_canal, sentimiento, count(*) AS n FROM t_store GROUP BY ALL")
    job = dashboards.sentiment_distribution(spark, sf001).select("nombre_canal", "sentimiento", "n")
    assert sorted(map(tuple, via_sql.collect()), key=repr) == sorted(map(tuple, job.collect()), key=repr)
    assert spark.sql("SELECT count(*) FROM t_enriched").first()[0] == spark.read.parquet(
        f"{sf001}/chat_topic.parquet").count()


def test_lookup_join_paths_agree(spark, sf001):
    from chatpulse.operators import lookup
    from chatpulse.operators.store import current_store
    rows = current_store(spark.read.parquet(f"{sf001}/processed_feed.parquet"), ["nombre_canal"])
    channels = spark.read.parquet(f"{sf001}/channels.parquet")
    small = lookup.lookup_enrich(rows, channels).collect()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = lookup.lookup_enrich(rows, channels)
        big_rows = big.collect()
        assert "BroadcastHashJoin" not in big._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    big = big_rows
    assert sorted(map(tuple, small), key=repr) == sorted(map(tuple, big), key=repr)
    assert len(small) == rows.count()
