import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from chatpulse.operators.layout import AUTHOR_FILTERS, laid_out
from chatpulse.operators.store import STORE_COLUMNS
from chatpulse.operators.store_table import StoreTable
from chatpulse.plans import store_jobs
from chatpulse.sources.sinks import write_partitioned

DAY = dt.datetime(2026, 3, 2)


@pytest.fixture
def table(spark, tmp_path):
    return StoreTable(spark, str(tmp_path / "store"))


def _rows(spark, rows):
    """Made-up store rows: (message id, day, label, second of publishing)."""
    schema = ("message_id string, event_time timestamp, sentimiento string, publish_time timestamp, "
              "topic_partition int, topic_offset long")
    made = [(m, DAY + dt.timedelta(days=d), label, DAY + dt.timedelta(days=9, seconds=s), 0, s) for m, d, label, s in rows]
    df = spark.createDataFrame(made, schema).withColumn("event_date", F.to_date("event_time"))
    text = {c: F.lit("x") for c in STORE_COLUMNS if c not in df.columns}
    return df.withColumns(text)


def _state(table):
    return {r.message_id: (r.event_date.day, r.sentimiento) for r in table.read().collect()}


def test_merge_changes_only_what_is_newer(spark, table):
    assert table.read().count() == 0
    first = _rows(spark, [("a", 0, "old", 1), ("a", 0, "new", 2), ("b", 1, "b", 3), ("c", 2, "c", 4), (None, 0, "n", 5)])
    assert table.merge(first) == 3
    assert _state(table) == {"a": (2, "new"), "b": (3, "b"), "c": (4, "c")}
    folders = table.current_folders()
    assert table.merge(first) == 0 and table.current_folders() == folders  # a repeated batch writes nothing
    second = _rows(spark, [("a", 0, "older", 0), ("b", 0, "moved", 9), ("d", 0, "d", 8)])
    assert table.merge(second) == 2
    assert _state(table) == {"a": (2, "new"), "b": (2, "moved"), "c": (4, "c"), "d": (2, "d")}
    assert table.current_folders()["2026-03-04"] == folders["2026-03-04"]  # an untouched day keeps its files
    assert "2026-03-03" not in table.current_folders()  # its only message has moved


def test_one_message_redelivered_thousands_of_times(spark, table):
    rows = spark.range(5000).select(F.col("id").alias("s")).crossJoin(_rows(spark, [("a", 0, "x", 1)]))
    assert table.merge(rows.withColumn("topic_offset", F.col("s"))) == 1
    assert table.read().first().topic_offset == 4999


def test_readers_never_see_half_a_merge(spark, table):
    table.merge(_rows(spark, [("a", 0, "one", 1), ("b", 1, "one", 1)]))
    before = table.read()
    # files of a merge that never reached its commit
    before.withColumn("sentimiento", F.lit("half")).write.partitionBy("event_date").parquet(f"{table.path}/data/batch=lost")
    assert {label for _, label in _state(table).values()} == {"one"}
    table.merge(_rows(spark, [("a", 0, "two", 2)]))
    assert {r.sentimiento for r in before.collect()} == {"one"}  # a reader that started earlier still can read


def test_updated_rows_outlive_a_repeated_batch(spark, table):
    batch = _rows(spark, [("a", 0, "unknown", 1), ("b", 0, "b", 1)])
    table.merge(batch)
    table.update(table.read().where("message_id = 'a'").withColumn("sentimiento", F.lit("fixed")))
    assert table.merge(batch) == 0 and _state(table) == {"a": (2, "fixed"), "b": (2, "b")}


def test_upkeep_obeys_its_laws(spark, sf001, tmp_path):
    def result(feeds):
        return sorted(map(str, store_jobs.store_upkeep(spark, sf001, feeds).collect()))

    once = result(("processed_feed", "processed_topic"))
    assert once == result(("processed_topic", "processed_feed"))
    assert len({r.split("'")[1] for r in once}) == len(once)
    spark.conf.set("spark.chatpulse.store.dir", str(tmp_path / "lasting"))
    try:  # the table lives on between runs
        assert result(("processed_feed",)) != once
        assert result(("processed_topic",)) == once == result(("processed_feed", "processed_topic"))
    finally:
        spark.conf.unset("spark.chatpulse.store.dir")


def test_partitioned_writes_follow_the_data_not_the_tasks(spark, tmp_path):
    rows = spark.range(20_000).select("id", (F.col("id") % 28).alias("day")).repartition(64)
    write_partitioned(rows, str(tmp_path / "out"), "day")
    assert len(glob.glob(f"{tmp_path}/out/day=*/*.parquet")) <= 2 * 28


def test_versions_count_up_without_a_clock(spark, table):
    for second in (1, 2, 3):
        table.merge(_rows(spark, [("a", 0, str(second), second)]))
    assert sorted(r.version for r in spark.read.parquet(f"{table.path}/commits").collect()) == [1, 2, 3]
    assert _state(table) == {"a": (2, "3")}


def test_one_author_and_day_reads_few_files(spark, table):
    made = [(f"{d}-{i}", d, f"author{i % 50}", i) for d in range(28) for i in range(200)]
    rows = _rows(spark, [(m, d, author, i) for m, d, author, i in made]).withColumn("autor_id", F.col("sentimiento"))
    table.merge(rows)
    day = (DAY + dt.timedelta(days=5)).date()
    found = table.read(day, day).where("autor_id = 'author7'")
    assert len(found.inputFiles()) < len(table.read().inputFiles()) / 10
    assert {r.message_id for r in found.collect()} == {m for m, d, author, _ in made if d == 5 and author == "author7"}


def test_large_days_are_cut_along_the_curve(spark, tmp_path):
    one = dt.datetime(2026, 3, 2)
    rows = spark.range(40_000).select(
        F.col("id").cast("string").alias("message_id"), F.lit(one.date()).alias("event_date"),
        F.timestamp_seconds(F.unix_seconds(F.lit(one)) + F.col("id") % 86_400).alias("event_time"),
        F.concat(F.lit("c"), F.xxhash64("id") % 40).alias("nombre_canal"), F.concat(F.lit("a"), F.xxhash64("id", F.lit(1)) % 300).alias("autor_id"))
    before = {key: spark.conf.get(key) for key in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    for key, value in zip(before, ("64", "false")):  # files as a day of many gigabytes would have
        spark.conf.set(key, value)
    try:
        laid_out(rows).write.options(**AUTHOR_FILTERS).partitionBy("event_date").parquet(str(tmp_path / "day"))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    stored = spark.read.parquet(str(tmp_path / "day")).withColumn("file", F.input_file_name())
    files = stored.select("file").distinct().count()
    for some in ("autor_id = 'a7'", "nombre_canal = 'c7'", "hour(event_time) = 7"):
        assert 0 < stored.where(some).select("file").distinct().count() <= files / 2
    assert stored.count() == 40_000 and files > 32


def test_dashboards_read_the_lasting_store(spark, sf001, tmp_path):
    from_feed = sorted(store_jobs.store_top_authors(spark, sf001).collect())
    spark.conf.set("spark.chatpulse.store.dir", str(tmp_path / "lasting"))
    try:
        store_jobs.processed_store_upsert(spark, sf001)
        answer = store_jobs.store_top_authors(spark, sf001)
        assert sorted(answer.collect()) == from_feed
        assert all("event_date=2026-03-" in f and "09" <= f.split("event_date=2026-03-")[1][:2] <= "16" for f in answer.inputFiles())
    finally:
        spark.conf.unset("spark.chatpulse.store.dir")
