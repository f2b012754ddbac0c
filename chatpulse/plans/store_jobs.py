"""Jobs that build, maintain and query the processed-message store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.functions import labels
from chatpulse.functions import payload as P
from chatpulse.operators import enrich as E
from chatpulse.operators import metrics as M
from chatpulse.operators import store as S
from chatpulse.operators.lexicon import Scorer
from chatpulse.operators.lookup import lookup_enrich
from chatpulse.operators.ordered import behind_watermark
from chatpulse.operators.store_table import StoreTable, store_table
from chatpulse.operators.summaries import daily_summaries
from chatpulse.plans.common import scorer, start, store
from chatpulse.session import run_folder
from chatpulse.sources.sinks import land, overwrite_partitions, write_partitioned
from chatpulse.sources.tables import read_table, read_topic


def processed_store_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge processed records into the store table: one current row per message id."""
    table = store_table(start(spark), "processed_store_upsert")
    table.merge(S.ingest_rows(read_topic(spark, base, "processed_feed"), keep=S.PUBLISH_ORDER))
    return table.read().select(*S.STORE_COLUMNS)


def processed_store_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Load re-scored files over the store, replacing only the event days they cover."""
    start(spark)
    path = f"{run_folder(spark, 'processed_store_backfill')}/store"
    current = store(spark, base).withColumn("origin", F.lit("stream"))
    write_partitioned(current.select(*S.BACKFILL_COLUMNS), path, "event_date")
    fresh = S.rescored_rows(read_table(spark, base, "rescored"))
    overwrite_partitions(fresh.select(*S.BACKFILL_COLUMNS), path, "event_date")
    return spark.read.parquet(path).select(*S.BACKFILL_COLUMNS)


def rescored_failures(table: StoreTable, scorer: Scorer) -> DataFrame:
    """The table's degraded rows with the offline cascade's label, and ``old_error``.

    Rows without text can't be scored: they stay ``unknown``.
    """
    blank = F.col("texto").isNull() | (F.col("texto") == "")
    degraded = table.read().where("status = 'degraded'").withColumn("old_error", F.col("error"))
    scored = scorer.with_cascade(degraded, "texto", ["message_id"], score_when=~blank)
    return scored.withColumns({
        "sentimiento": F.when(blank, F.lit(labels.FAILED)).otherwise(F.col("sentimiento_scored")),
        "error": F.when(blank, F.lit("HTTP error: 400")), "status": F.when(blank, "degraded").otherwise("ok"),
    }).drop("label", "stage", "sentimiento_scored")


def degraded_rescore(spark: SparkSession, base: str) -> DataFrame:
    """Re-score the store's degraded messages with the offline cascade and merge the labels back."""
    table = store_table(start(spark), "degraded_rescore")
    table.merge(S.ingest_rows(read_topic(spark, base, "processed_feed"), keep=S.PUBLISH_ORDER))
    report = land(rescored_failures(table, scorer(spark, base)), "rescored")
    table.update(report.drop("old_error"))
    return report.select("message_id", "old_error", "sentimiento", "error")


def recovered_letters(feed: DataFrame, scorer: Scorer) -> DataFrame:
    """The feed's dead letters replayed: typed rows with the dead letter's own position and ``old_error``."""
    v = F.col("payload")
    parsed = P.with_parsed(feed).where(F.col("payload").isNotNull() & (F.col("kind") == "{"))
    dead = parsed.where(P.field(v, "error").isNotNull() & P.field(v, "mensaje_original").isNotNull()
                        & P.field(v, "sentimiento").isNull())
    replay = dead.select(*S.PUBLISH_ORDER, P.as_text(P.field(v, "error")).alias("old_error"),
                         P.string_field(v, "mensaje_original").alias("original")).where(F.col("original").isNotNull())
    typed = E.enrich(replay, scorer, value="original").withColumn("event_date", F.to_date("event_time"))
    return typed.select(*E.TYPED_COLUMNS, "event_date", "publish_time", "old_error")


def dead_letter_reprocess(spark: SparkSession, base: str) -> DataFrame:
    """Replay quarantined dead letters of the processed topic through validation and scoring.

    Recovered rows (ok or degraded) are merged into the store table; the rest
    go back to quarantine. Returns each dead letter's new outcome.
    """
    start(spark)
    out = land(recovered_letters(read_topic(spark, base, "processed_feed"), scorer(spark, base)), "replayed")
    store_table(spark, "dead_letter_reprocess").merge(out.where(F.col("status") != E.DEAD_LETTER))
    land(out.where(F.col("status") == E.DEAD_LETTER).select("topic_partition", "topic_offset", "error", "mensaje_original"),
         "quarantine")
    return out.select("topic_partition", "topic_offset", "old_error", "status", "sentimiento",
                      F.col("error").alias("new_error"))


def store_upkeep(spark: SparkSession, base: str, feeds: tuple[str, ...] = ("processed_feed", "processed_topic")) -> DataFrame:
    """Keep one lasting store: merge each feed as a batch, recover its dead letters, re-score what failed.

    Where two records of a message were published at once, that of the later
    feed in ``processed_feed``, ``processed_topic`` stays, whatever their order here.
    """
    table, offline = store_table(start(spark), "store_upkeep"), scorer(spark, base)
    for name in feeds:
        feed = read_topic(spark, base, name)
        letters = land(recovered_letters(feed, offline), "replayed")
        land(letters.where(F.col("status") == E.DEAD_LETTER).select(*S.PUBLISH_ORDER, "error", "mensaje_original"), "quarantine")
        rows = S.ingest_rows(feed, keep=S.PUBLISH_ORDER)
        rows = rows.unionByName(letters.where(F.col("status") != E.DEAD_LETTER).select(*rows.columns))
        table.merge(rows, source_rank=int(name == "processed_topic"))
        table.update(rescored_failures(table, offline).where("status = 'ok'").drop("old_error"))
    return table.read().select(*S.STORE_COLUMNS)


def rescore_label_changes(spark: SparkSession, base: str) -> DataFrame:
    """Per channel, how many messages move from each stored label to each re-scored label."""
    start(spark)
    current = store(spark, base, ["nombre_canal", "sentimiento"])
    latest = S.latest_rescore(read_table(spark, base, "rescored"))
    joined = current.join(latest.select("message_id", F.col("sentimiento").alias("new")), "message_id")
    return joined.groupBy("nombre_canal", F.col("sentimiento").alias("old"), "new").agg(F.count(F.lit(1)).alias("n"))


def store_minute_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Roll the store up to one row per minute, channel and label; landed by UTC date."""
    start(spark)
    rollup = M.store_minute_rollup(store(spark, base, ["texto", "autor_id", "nombre_canal", "event_time", "sentimiento"]))
    path = write_partitioned(rollup.withColumn("minute_date", F.to_date("minute")),
                             f"{run_folder(spark, 'store_minute_rollup')}/rollup", "minute_date")
    return spark.read.parquet(path).select("minute", "nombre_canal", "sentimiento", "n", "chars", "authors")


def channel_lookup_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Every store row with its channel's attributes, defaults where the lookup has none."""
    start(spark)
    rows = lookup_enrich(store(spark, base, ["nombre_canal"]), read_table(spark, base, "channels"))
    return rows.select("message_id", "nombre_canal", "found", "display_name", "category", "country")


def channel_category_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Label mix per channel category."""
    start(spark)
    rows = lookup_enrich(store(spark, base, ["nombre_canal", "sentimiento"]), read_table(spark, base, "channels"))
    counts = rows.groupBy("category", "sentimiento").agg(F.count(F.lit(1)).alias("n"))
    return M.with_share(counts, ["category"])


def processing_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """How many processed records ended in each status and error class."""
    start(spark)
    return S.feed_outcomes(read_topic(spark, base, "processed_feed")).groupBy("status", "error_class").agg(
        F.count(F.lit(1)).alias("n"))


def store_top_authors(spark: SparkSession, base: str,
                      start_at: dt.datetime = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc),
                      end_at: dt.datetime = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc),
                      n: int = 10) -> DataFrame:
    """Interactive store query: in [start, end), each channel's top authors by messages."""
    start(spark)
    days = [t.astimezone(dt.timezone.utc).date() for t in (start_at, end_at)]
    return M.store_top_authors(store(spark, base, ["autor_id", "nombre_canal", "event_time"], *days), start_at, end_at, n)


def author_day_lookup(spark: SparkSession, base: str, day: dt.date = dt.date(2026, 3, 16), author: str | None = None) -> DataFrame:
    """Everything that one author wrote on one UTC day, in all channels, for moderators.

    The store is brought up to date first; the look-up then opens only that day's files,
    and of these reads only the row groups that can hold the author. By default it takes the
    day's most active author (ties to the least id).
    """
    table = store_table(start(spark), "author_day_lookup")
    table.merge(S.ingest_rows(read_topic(spark, base, "processed_feed"), keep=S.PUBLISH_ORDER))
    rows = table.read(day, day)
    if author is None:
        counts = rows.where("autor_id IS NOT NULL").groupBy("autor_id").agg(F.count(F.lit(1)).alias("n"))
        busiest = counts.orderBy(F.desc("n"), "autor_id").first()
        author = busiest.autor_id if busiest else None
    return rows.where(F.col("autor_id") == F.lit(author)).select(
        "message_id", "autor_id", "event_time", "nombre_canal", "texto", "sentimiento", "status")


def trailing_week_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Records, weekly active authors and typical text lengths per channel and date, from stored daily summaries."""
    summaries = daily_summaries(start(spark), "trailing_week_metrics")
    for name in ("processed_feed", "processed_topic"):
        rows = S.ingest_rows(read_topic(spark, base, name), ["nombre_canal", "event_date", "autor_id", "texto"])
        summaries.load(rows, name)
    return summaries.trailing(7)


def watermark_late_records(spark: SparkSession, base: str, delay_minutes: int = 10) -> DataFrame:
    """Exact audit of processed records behind a 10-minute event-time watermark, per channel and day."""
    start(spark)
    rows = S.ingest_rows(read_topic(spark, base, "processed_feed"), ["nombre_canal", "event_time", "event_date"],
                         keep=S.PUBLISH_ORDER)
    marked = behind_watermark(spark, rows, delay_minutes)
    return marked.groupBy("nombre_canal", "event_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("behind"), 1)).alias("behind"),
        F.max(F.when(F.col("behind"), F.col("lag_s"))).alias("max_lag_s"))
