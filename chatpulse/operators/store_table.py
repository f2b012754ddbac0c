"""The lasting store: one table, one current row per message id, merged into batch by batch.

The table is a folder. ``data`` holds Parquet files by batch and event date;
``commits`` says which batch holds each date's current rows. A merge writes the
dates that it changes anew, then adds one file to ``commits``. That file appears
as a whole, so readers see the table before or after a merge, never between.
Each date has the files of one merge only, so small files don't pile up. They are
laid out for look-ups by time, channel and author (:mod:`chatpulse.operators.layout`).

One job at a time may write. Replaced files stay, for readers that still use
them; ``current_folders`` names those in use, so that a clean-up can spare them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from chatpulse.operators.layout import AUTHOR_FILTERS, laid_out
from chatpulse.operators.store import STORE_COLUMNS
from chatpulse.session import run_folder
from chatpulse.sources.sinks import land

#: What decides between two rows of a message, the greatest first.
ORDER = {"publish_time": "timestamp", "source_rank": "int", "topic_partition": "int", "topic_offset": "long"}
STORE_DIR_CONF = "spark.chatpulse.store.dir"

_TYPES = {"event_time": "timestamp", "event_date": "date"}
_SCHEMA = ", ".join([*(f"{c} {_TYPES.get(c, 'string')}" for c in STORE_COLUMNS), *(f"{c} {t}" for c, t in ORDER.items())])


class StoreTable:
    """A store table in the folder ``path``, which the first merge creates."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _commits(self) -> DataFrame:
        schema = "event_date string, batch string, version long"
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/commits")
        except AnalysisException:  # nothing merged yet
            return self.spark.createDataFrame([], schema)

    def current_folders(self) -> dict[str, str]:
        """The batch that holds each event date's current rows."""
        # one row for each calendar day
        rows = self._commits().groupBy("event_date").agg(F.max_by("batch", "version").alias("batch")).collect()
        return {r.event_date: r.batch for r in rows if r.batch}

    def read(self, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        """The current rows, with ``STORE_COLUMNS`` and the columns of ``ORDER``.

        ``first`` and ``last`` limit the event dates; files of other dates are not touched.
        """
        folders = [f"{self.path}/data/batch={batch}/event_date={date}" for date, batch in self.current_folders().items()
                   if (first is None or date >= str(first)) and (last is None or date <= str(last))]
        if not folders:
            return self.spark.createDataFrame([], _SCHEMA)
        rows = self.spark.read.schema(f"{_SCHEMA}, batch string").option("basePath", f"{self.path}/data").parquet(*folders)
        return rows.select(*STORE_COLUMNS, *ORDER)

    def merge(self, rows: DataFrame, source_rank: int = 0) -> int:
        """Merge rows with ``STORE_COLUMNS`` and a topic position; returns how many messages changed.

        The row published last stays; among equals the one of the greatest
        ``source_rank``, then of the greatest position. Rows without a message
        id are left out. Merging the same rows again changes nothing.
        """
        rank = F.lit(source_rank) if "source_rank" not in rows.columns else F.col("source_rank")
        rows = rows.where("message_id IS NOT NULL").withColumn("source_rank", rank)
        others = [c for c in [*STORE_COLUMNS, *ORDER] if c != "message_id"]
        latest = rows.groupBy("message_id").agg(F.max_by(F.struct(*others), F.struct(*ORDER)).alias("new"))
        return self._replace(latest, F.struct(*(F.col(f"new.{c}") for c in ORDER)) > F.struct(*(F.col(f"old.{c}") for c in ORDER)))

    def update(self, rows: DataFrame) -> int:
        """Put ``rows`` (columns as in ``read``) in place of the rows with their message ids."""
        others = [c for c in [*STORE_COLUMNS, *ORDER] if c != "message_id"]
        return self._replace(rows.select("message_id", F.struct(*others).alias("new")), F.lit(True))

    def _replace(self, latest: DataFrame, wins: Column) -> int:
        table = self.read()
        old = table.select("message_id", F.struct("event_date", *ORDER).alias("old"))
        changes = land(latest.join(old, "message_id", "left").where(F.col("old").isNull() | wins), "store-changes")
        dates = {str(r[0]) for r in changes.select(F.explode(F.array("new.event_date", "old.event_date"))).distinct().collect()
                 if r[0] is not None}
        if not dates:
            return 0
        batch = uuid.uuid4().hex
        kept = table.where(F.col("event_date").cast("string").isin(sorted(dates))).join(changes, "message_id", "left_anti")
        fresh = changes.select("message_id", "new.*").select(*kept.columns)
        folder = f"{self.path}/data/batch={batch}"
        laid_out(kept.unionByName(fresh)).write.options(**AUTHOR_FILTERS).partitionBy("event_date").parquet(folder)
        filled = {str(r[0]) for r in self.spark.read.parquet(folder).select(F.col("event_date").cast("string")).distinct().collect()}
        commits = [(date, batch if date in filled else None) for date in sorted(dates)]
        version = (self._commits().agg(F.max("version")).first()[0] or 0) + 1  # whatever the clock says
        (self.spark.createDataFrame(commits, "event_date string, batch string").withColumn("version", F.lit(version).cast("long"))
         .coalesce(1).write.mode("append").parquet(f"{self.path}/commits"))
        return changes.count()


def store_table(spark: SparkSession, job: str) -> StoreTable:
    """The table in the folder that ``spark.chatpulse.store.dir`` names, which lives on between runs.

    Without that setting, a new table that belongs to this run of ``job``.
    """
    return StoreTable(spark, spark.conf.get(STORE_DIR_CONF, None) or f"{run_folder(spark, job)}/store")
