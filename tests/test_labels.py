import pytest
from pyspark.sql import functions as F

from chatpulse.functions import labels

# raw label, literal, corrected
TABLE = [
    ("POS", "desconocido", "positivo"), ("NEG", "desconocido", "negativo"), ("NEU", "desconocido", "neutral"),
    ("anger", "enojo", "enojo"), ("joy", "alegría", "alegría"), ("ENJOY", "alegría", "alegría"),
    ("Fear", "miedo", "miedo"), ("sadness", "tristeza", "tristeza"), ("disgust", "desagrado", "desagrado"),
    ("surprise", "sorpresa", "sorpresa"), (" neutral", "neutral", "neutral"), ("ironic", "irónico", "irónico"),
    ("not ironic", "irónico", "desconocido"), ("others", "desconocido", "desconocido"), ("", "desconocido", "desconocido"),
    (None, None, None),
]


@pytest.mark.parametrize("mode,idx", [(labels.LITERAL, 1), (labels.CORRECTED, 2)])
def test_translate(spark, mode, idx):
    df = spark.createDataFrame([(r[0],) for r in TABLE], "raw string")
    got = [r[0] for r in df.select(labels.translate_label(F.col("raw"), mode)).collect()]
    assert got == [r[idx] for r in TABLE]


def test_literal_from_corrected(spark):
    df = spark.createDataFrame([(s,) for s in ["positivo", "negativo", "neutral", "enojo", "irónico", "unknown"]], "s string")
    got = [r[0] for r in df.select(labels.literal_from_corrected(F.col("s"))).collect()]
    assert got == ["desconocido"] * 3 + ["enojo", "irónico", "unknown"]
