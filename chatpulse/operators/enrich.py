"""The scoring job as a DataFrame transform, shared by batch and streaming.

Input: topic records (``value`` plus position columns). Output: one typed row
per record with its outcome:

* ``ok``: validated and scored; ``sentimiento`` is the translated cascade label.
* ``degraded``: valid but with empty text; ``sentimiento = 'unknown'`` and
  ``error = 'HTTP error: 400'`` (decided before any model runs).
* ``dead_letter``: failed validation; only ``error`` and ``mensaje_original``
  (the untouched input) are set.

The whole transform is a narrow projection: no shuffle, so a micro-batch or a
file split is scored where it is read. :func:`processed_value` renders the
processed-topic JSON record of each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.functions import labels
from chatpulse.functions import payload as P
from chatpulse.operators.lexicon import Scorer

OK, DEGRADED, DEAD_LETTER = "ok", "degraded", "dead_letter"

TYPED_COLUMNS = ["topic_partition", "topic_offset", "message_id", "texto", "autor", "autor_id", "nombre_canal",
                 "timestamp_ms", "event_time", "sentimiento", "status", "error", "mensaje_original"]


def status_of(check: Column) -> Column:
    return (F.when(check.isin(*P.DEAD_LETTER_CHECKS), DEAD_LETTER)
            .when(check == P.EMPTY_TEXT, DEGRADED).otherwise(OK))


def validated(records: DataFrame, value: str = "value") -> DataFrame:
    """Records with ``payload``, ``check``, ``status``, message fields and timestamps."""
    df = P.with_checks(records, value)
    v = F.col("payload")
    alive = F.col("status") != DEAD_LETTER
    df = df.withColumn("status", status_of(F.col("check")))
    df = df.withColumns({
        "message_id": F.when(alive, P.string_field(v, "message_id")),
        "texto": F.when(alive, P.as_text(F.col("texto_v"))),
        "autor": F.when(alive, P.string_field(v, "autor")),
        "autor_id": F.when(alive, P.string_field(v, "autor_id")),
        "nombre_canal": F.when(alive, P.string_field(v, "nombre_canal")),
        "timestamp_ms": P.floor_div_1000(F.col("timestamp_us")),
    })
    return df.withColumn("event_time", P.instant(F.col("timestamp_ms")))


def enrich(records: DataFrame, scorer: Scorer, mode: str = labels.CORRECTED, value: str = "value",
           key: tuple[str, ...] = ("topic_partition", "topic_offset")) -> DataFrame:
    """Typed outcome rows for topic records (all input columns are kept)."""
    df = validated(records, value)
    df = scorer.with_cascade(df, "texto", list(key), mode, score_when=F.col("status") == OK)
    status = F.col("status")
    return df.withColumns({
        "sentimiento": (F.when(status == OK, F.col("sentimiento_scored"))
                        .when(status == DEGRADED, F.lit(labels.FAILED))),
        "error": (F.when(status == DEAD_LETTER, P.dead_letter_error(F.col(value)))
                  .when(status == DEGRADED, F.lit(P.ERR_EMPTY_TEXT))),
        "mensaje_original": F.when(status == DEAD_LETTER, F.col(value)),
    }).drop("sentimiento_scored")


def processed_value(value: str = "value") -> Column:
    """The processed-topic JSON text of an enriched row.

    ok and degraded rows keep every key of the input object (last duplicate
    wins) with ``timestamp`` in milliseconds and ``sentimiento`` set; degraded
    rows also get ``error`` (replacing any incoming one), while an incoming
    ``error`` key survives on ok rows. Dead letters are exactly
    ``{error, mensaje_original}``.
    """
    status = F.col("status")
    obj = F.try_variant_get(F.col("payload"), "$", "map<string,variant>")
    degraded = status == DEGRADED
    kept = F.map_filter(obj, lambda k, _: ~k.isin("timestamp", "sentimiento")
                        & ~(degraded & (k == F.lit("error"))))
    added = F.when(degraded, F.create_map(
        F.lit("timestamp"), F.col("timestamp_ms").cast("variant"),
        F.lit("sentimiento"), F.col("sentimiento").cast("variant"),
        F.lit("error"), F.col("error").cast("variant"),
    )).otherwise(F.create_map(
        F.lit("timestamp"), F.col("timestamp_ms").cast("variant"),
        F.lit("sentimiento"), F.col("sentimiento").cast("variant"),
    ))
    dead = F.to_json(F.struct(F.col("error").alias("error"), F.col(value).alias("mensaje_original")))
    return F.when(status == DEAD_LETTER, dead).otherwise(F.to_json(F.map_concat(kept, added)))
