"""Translation of raw model labels to the Spanish labels shown on dashboards.

The match is a case-insensitive substring test in a fixed order, first hit
wins. Two modes exist:

* ``corrected`` (default): polarity codes are recognised, and a label
  containing ``not ironic`` is not mistaken for ``ironic``.
* ``literal``: the labels found in older processed records, where the label
  was lowercased before looking for the upper-case polarity codes, so polarity
  labels read ``desconocido`` and ``not ironic`` reads ``irónico``.

``unknown`` (scoring failed) is never produced here; it is kept distinct from
``desconocido`` (a label that was not recognised).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRECTED = "corrected"
LITERAL = "literal"
UNRECOGNISED = "desconocido"
FAILED = "unknown"

# Substrings of the lowercased raw label and their Spanish labels, in match
# order (first hit wins). The first three are the polarity codes.
LABEL_TABLE = [
    ("pos", "positivo"),
    ("neg", "negativo"),
    ("neu", "neutral"),
    ("anger", "enojo"),
    ("joy", "alegría"),
    ("sadness", "tristeza"),
    ("fear", "miedo"),
    ("disgust", "desagrado"),
    ("surprise", "sorpresa"),
    ("neutral", "neutral"),
    ("ironic", "irónico"),
]
POLARITY_CODES = ("pos", "neg", "neu")
NOT_IRONIC = "not ironic"

# Spanish labels that only polarity can produce in corrected mode.
POLARITY_SPANISH = ["positivo", "negativo", "neutral"]


def translate_label(label: Column, mode: str = CORRECTED) -> Column:
    """Spanish label for a raw model label column; null stays null.

    Literal mode skips the polarity codes; corrected mode also maps any label
    containing ``not ironic`` to ``desconocido`` before the ``ironic`` test.
    """
    if mode not in (CORRECTED, LITERAL):
        raise ValueError(f"unknown label mode {mode!r}")
    low = F.lower(label)
    expr = None
    for code, spanish in LABEL_TABLE:
        if mode == LITERAL and code in POLARITY_CODES:
            continue
        if mode == CORRECTED and code == "ironic":
            guard = low.contains(NOT_IRONIC)
            expr = expr.when(guard, F.lit(UNRECOGNISED))
        cond = low.contains(code)
        expr = F.when(cond, F.lit(spanish)) if expr is None else expr.when(cond, F.lit(spanish))
    return F.when(label.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(UNRECOGNISED)))


def literal_from_corrected(corrected: Column) -> Column:
    """Literal-mode label of a message given its corrected label from the cascade.

    The cascade only emits emotion codes, ``ironic`` and polarity codes, so the
    modes differ exactly on the three polarity labels.
    """
    return F.when(corrected.isin(*POLARITY_SPANISH), F.lit(UNRECOGNISED)).otherwise(corrected)
