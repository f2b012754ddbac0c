"""How the store's files are laid out, so that look-ups by time, channel and author read little.

Rows are split by day. Within a day they follow a Z-order curve over time of day,
channel and author: rows that agree in some of the three lie in few files and row
groups, whichever the three are. Parquet's Bloom filters tell which of them can hold an
author at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 8
_DAY_SECONDS = 86_400
#: Parquet options: a Bloom filter of authors in each row group, as small as its authors allow.
AUTHOR_FILTERS = {"parquet.bloom.filter.enabled#autor_id": "true", "parquet.bloom.filter.adaptive.enabled": "true"}


def z_order(*slots: Column) -> Column:
    """Position on the curve through the ``slots``, whole numbers below ``2 ** BITS``: their bits in turn, highest first."""
    position = F.lit(0).cast("long")
    for bit in range(BITS):
        for at, slot in enumerate(reversed(slots)):
            one = F.shiftright(slot.cast("long"), bit).bitwiseAND(F.lit(1))
            position = position.bitwiseOR(F.shiftleft(one, bit * len(slots) + at))
    return position


def laid_out(rows: DataFrame) -> DataFrame:
    """Store rows in the order for a write that is partitioned by ``event_date``.

    Files follow the amount of data: a small day has one, a large one is cut along the
    curve, and message ids part the rows of one busy author.
    """
    seconds = F.unix_seconds("event_time") - F.unix_seconds(F.col("event_date").cast("timestamp"))
    hashed = [F.pmod(F.xxhash64(c), F.lit(1 << BITS)) for c in ("nombre_canal", "autor_id")]
    place = z_order(F.floor(seconds * (1 << BITS) / _DAY_SECONDS), *hashed)
    return rows.repartitionByRange("event_date", place, "message_id").sortWithinPartitions("event_date", place)
