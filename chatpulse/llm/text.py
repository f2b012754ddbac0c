"""Column expressions that the training-data operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t\n\x0B\f\r]+")), F.lit(0)).cast("long")


def packed(df: DataFrame, name: str = "doc") -> Column:
    """All columns of ``df`` as one struct, out of reach of an operator's own column names."""
    return F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias(name)


def unpacked(df: DataFrame, added: list[str], name: str = "doc") -> DataFrame:
    """The columns of ``packed`` again, then ``added``, which replace input columns of the same name."""
    lower = {c.lower() for c in added}
    kept = [f.name for f in df.schema[name].dataType.fields if f.name.lower() not in lower]
    return df.select(*(F.col(name)[c].alias(c) for c in kept), *added)
