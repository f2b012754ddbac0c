"""Shared wiring for named jobs: tables by name, the scorer, the merged store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from chatpulse.operators import enrich as E
from chatpulse.operators.lexicon import Scorer
from chatpulse.operators.store import STORE_COLUMNS, current_store, ingest_rows
from chatpulse.operators.store_table import STORE_DIR_CONF, StoreTable
from chatpulse.session import prepare
from chatpulse.sources.tables import read_table, read_topic


def start(spark: SparkSession) -> SparkSession:
    return prepare(spark)


def scorer(spark: SparkSession, base: str) -> Scorer:
    return Scorer(read_table(spark, base, "lexicon"))


def store(spark: SparkSession, base: str, columns: list[str] | None = None, first: dt.date | None = None,
          last: dt.date | None = None) -> DataFrame:
    """The merged store, one current row per message id.

    It is read from the lasting store table where ``spark.chatpulse.store.dir`` names one that
    holds rows, and then only for the event dates from ``first`` to ``last``. Otherwise it is
    built from the processed topic under ``base``, for all dates.
    """
    lasting = spark.conf.get(STORE_DIR_CONF, None)
    if lasting and (table := StoreTable(spark, lasting)).current_folders():
        return table.read(first, last).select(*dict.fromkeys(["message_id", *(columns or STORE_COLUMNS)]))
    return current_store(read_topic(spark, base, "processed_feed"), columns)


def register_views(spark: SparkSession, base: str, prefix: str = "") -> list[str]:
    """Register temporary views for free-form ``spark.sql`` over the landed data.

    ``<prefix>store``: the merged store (one current row per message id);
    ``<prefix>store_records``: every store record with its topic position;
    ``<prefix>enriched``: every input-topic record scored into a typed row.
    Views are lazy: each query plans only the columns and rows it reads.
    """
    views = {
        "store": store(spark, base),
        "store_records": ingest_rows(read_topic(spark, base, "processed_feed"), keep=["topic_partition",
                                                                                        "topic_offset",
                                                                                        "publish_time"]),
        "enriched": E.enrich(read_topic(spark, base), scorer(spark, base)).select(
            *E.TYPED_COLUMNS, "publish_time"),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
    return [prefix + name for name in views]
