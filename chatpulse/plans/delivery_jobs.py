"""Jobs that compare the processed topic, the reply log and the input topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from chatpulse.functions import labels
from chatpulse.functions import payload as P
from chatpulse.functions.text import words
from chatpulse.operators import delivery as D
from chatpulse.operators import enrich as E
from chatpulse.operators import learn as LN
from chatpulse.operators import replies as R
from chatpulse.plans.common import scorer, start
from chatpulse.plans.stream_jobs import CAUGHT_UP, drain
from chatpulse.session import run_folder
from chatpulse.sources.sinks import land
from chatpulse.sources.streams import topic_file_stream
from chatpulse.sources.tables import read_table, read_topic
from chatpulse.streaming.alarms import ALARM_SCHEMA, missing_output_stream
from chatpulse.streaming.sinks import read_batches

REPAIRS_DIR_CONF = "spark.chatpulse.repairs.dir"


def _contents(spark: SparkSession, base: str, *more: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Content of each input and each output record; ``more`` adds processed records."""
    inputs = D.input_content(read_topic(spark, base).select(*D.POSITION, "publish_time", "value")).drop("value")
    outputs = read_topic(spark, base, "processed_topic")
    for rows in more:
        outputs = outputs.unionByName(rows.select(*outputs.columns))
    return inputs, D.output_content(outputs)


def _landed_contents(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """The same for jobs that read contents several times, so that records are parsed once."""
    inputs, outputs = _contents(spark, base)
    return land(inputs, "input-contents"), land(outputs, "output-contents")


def processed_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """For each input record, whether the processed topic holds exactly one output for it."""
    inputs, outputs = _landed_contents(start(spark), base)
    counted = inputs.join(D.delivery_counts(inputs, outputs), "content")
    delivery = (F.when(F.col("outputs") < F.col("inputs"), "missing").when(F.col("outputs") > F.col("inputs"), "duplicated")
                .otherwise("single"))
    return counted.select(*D.POSITION, "inputs", "outputs", delivery.alias("delivery"))


def processed_gap_repair(spark: SparkSession, base: str, appended: str | None = None) -> DataFrame:
    """Score the input records whose output is missing, and append the outputs to the processed topic.

    ``appended`` is the folder of records added to the topic by earlier runs; a second run then
    finds nothing to do. By default it is the one that ``spark.chatpulse.repairs.dir`` names, else a new one.
    """
    start(spark)
    folder = appended or spark.conf.get(REPAIRS_DIR_CONF, None) or f"{run_folder(spark, 'processed_gap_repair')}/appended"
    topic = read_topic(spark, base)
    try:
        earlier = [spark.read.parquet(folder)]
    except AnalysisException:  # nothing appended yet
        earlier = []
    missing = land(D.missing_inputs(*_contents(spark, base, *earlier)), "missing")
    scored = E.enrich(topic.join(missing, D.POSITION, "left_semi"), scorer(spark, base))
    repaired = land(scored.select(*D.POSITION, "status", "sentimiento", E.processed_value().alias("value")), "repaired")
    # offsets of the added records continue an unused partition of their own
    added = repaired.select("value", F.lit(-1).alias("topic_partition"), F.xxhash64(*D.POSITION).alias("topic_offset"),
                            F.current_timestamp().alias("publish_time"))
    added.write.mode("append").parquet(folder)
    return repaired


def missing_output_alarm(spark: SparkSession, base: str) -> DataFrame:
    """Watch both topics as streams: every input record that had no output ten minutes after it was published."""
    run = run_folder(start(spark), "missing_output_alarm")
    topics = [topic_file_stream(spark, base, name) for name in ("chat_topic", "processed_topic")]
    drain(missing_output_stream(*topics, f"{run}/_checkpoint", f"{run}/alarms", trigger=CAUGHT_UP))
    return read_batches(spark, f"{run}/alarms", schema=ALARM_SCHEMA)


def scoring_lag_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Per hour, how long input records wait for their output in the processed topic."""
    inputs, outputs = _landed_contents(start(spark), base)
    delays = land(D.first_output_delays(inputs, outputs).withColumn("hour", F.date_trunc("hour", "publish_time")), "delays")
    hours = inputs.groupBy(F.date_trunc("hour", "publish_time").alias("hour")).agg(F.count(F.lit(1)).alias("records"))
    timed = delays.groupBy("hour").agg(F.count(F.lit(1)).alias("timed"))
    out = hours.join(timed, "hour", "left").fillna(0, ["timed"])
    for p, name in ((0.5, "p50_delay_us"), (0.95, "p95_delay_us")):
        out = out.join(R.nearest_rank(delays, "hour", "delay_us", p, name), "hour", "left")
    return out


def topic_reply_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Label input records from the endpoint's logged replies; the offline cascade fills the gaps."""
    start(spark)
    rows = E.enrich(read_topic(spark, base), scorer(spark, base))
    rows = rows.withColumn("asked", F.when(F.col("status") == E.OK, P.string_field(F.col("payload"), "texto")))
    answers = R.request_outcomes(read_table(spark, base, "model_replies")).where(F.col("status") == R.OK).select(
        F.col("message_id").alias("_id"), F.col("texto").alias("_texto"), F.col("sentimiento").alias("answer"))
    found = rows.join(answers, (F.col("message_id") == F.col("_id")) & (F.col("asked") == F.col("_texto")), "left")
    scored_by = F.when(F.col("answer").isNotNull(), "endpoint").when(F.col("status") == E.OK, "lexicon")
    return found.select(*D.POSITION, "message_id", "status", F.coalesce("answer", "sentimiento").alias("sentimiento"),
                        scored_by.alias("scorer"), "error")


def labelled_requests(spark: SparkSession, base: str) -> DataFrame:
    """Requests (message_id, texto) that the endpoint gave a known label, with their latest reply time."""
    asked = R.request_outcomes(read_table(spark, base, "model_replies"))
    return asked.where((F.col("status") == R.OK) & (F.col("sentimiento") != labels.UNRECOGNISED)).select(
        "message_id", "texto", "sentimiento", "replied_at")


def endpoint_student_eval(spark: SparkSession, base: str) -> DataFrame:
    """Learn the endpoint's labels from its log, and predict those of the log's last week.

    The trained model is saved in the job's run folder, for other jobs to score with.
    """
    start(spark)
    last = read_table(spark, base, "model_replies").agg(F.max("replied_at")).first()[0]
    asked = land(labelled_requests(spark, base).withColumn(
        "late", F.col("replied_at") > F.lit(last) - F.expr("INTERVAL 7 DAYS")), "requests")
    model = LN.fit_texts("endpoint", asked.where("NOT late").select("texto", F.col("sentimiento").alias("_y")))
    model.model.write().save(f"{run_folder(spark, 'endpoint_student')}/model")
    return model.predict(asked.where("late")).select("message_id", "texto", F.col("sentimiento").alias("gold"), "predicted")


def lexicon_term_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Words the offline lexicon lacks, and how much more than usual each goes with each endpoint label."""
    asked = land(labelled_requests(start(spark), base), "requests")
    listed = read_table(spark, base, "lexicon").select(F.lower(F.trim("term")).alias("token")).distinct()
    counts = (asked.select("sentimiento", F.explode(words(F.col("texto"))).alias("token"))
              .groupBy("token", "sentimiento").agg(F.count(F.lit(1)).alias("n")).join(listed, "token", "left_anti"))
    totals = counts.groupBy("token").agg(F.sum("n").alias("total"))
    all_asked = asked.count()
    usual = asked.groupBy("sentimiento").agg((F.count(F.lit(1)) / F.lit(all_asked)).alias("usual"))
    share = F.col("n") / F.col("total")
    return counts.join(totals, "token").join(usual, "sentimiento").select(
        "token", "sentimiento", "n", "total", share.alias("share"), (share / F.col("usual")).alias("lift"))
