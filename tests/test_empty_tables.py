"""Continuous jobs on topics without records: empty results with the usual columns, no failure."""

import pytest

from chatpulse.plans import stream_jobs
from chatpulse.sources.tables import TOPIC_SCHEMA


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory, sf001):
    """A folder with empty topics, and one whose topics hold a single broken record."""
    made = []
    for name, rows in (("empty", []), ("broken", [("{", 0, 0, None)])):
        made.append(str(tmp_path_factory.mktemp(name)))
        for topic in ("chat_topic", "processed_feed"):
            spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(f"{made[-1]}/{topic}.parquet")
        spark.read.parquet(f"{sf001}/lexicon.parquet").write.parquet(f"{made[-1]}/lexicon.parquet")
    return made


@pytest.mark.parametrize("job", [stream_jobs.topic_to_store_stream, stream_jobs.processed_store_ingest])
def test_dead_letters_alone(spark, folders, job):
    assert job(spark, folders[1]).collect() == []
