"""Dimension lookups: attach channel attributes to store rows.

Spark broadcasts the lookup when its bytes are below the broadcast threshold;
beyond it the same left join runs as a shuffle join. Keys must be unique in the
lookup, so store rows are never dropped or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CATEGORY = "otros"


def lookup_enrich(rows: DataFrame, channels: DataFrame, key: str = "nombre_canal") -> DataFrame:
    """Store rows with ``found``, ``display_name``, ``category`` and ``country`` from the channel table."""
    dim = channels.select(F.col("channel_name").alias("_key"), F.col("display_name").alias("_display"),
                          F.col("category").alias("_category"), F.col("country").alias("_country"),
                          F.lit(True).alias("_found"))
    joined = rows.join(dim, rows[key] == F.col("_key"), "left")
    found = F.coalesce(F.col("_found"), F.lit(False))
    return (joined.withColumn("found", found)
            .withColumn("display_name", F.coalesce(F.col("_display"), F.col(key)))
            .withColumn("category", F.coalesce(F.col("_category"), F.lit(DEFAULT_CATEGORY)))
            .withColumn("country", F.col("_country"))
            .drop("_key", "_display", "_category", "_country", "_found"))
