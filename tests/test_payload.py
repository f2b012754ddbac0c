import json

import pytest
from pyspark.sql import functions as F

from chatpulse.functions import payload as P
from chatpulse.operators import enrich as E
from chatpulse.operators.lexicon import Scorer

# (value, check, timestamp_ms) — input records made up for the test
CASES = [
    ('{"texto":"hola","timestamp":1999}', "ok", 1),
    ('{"texto":"hola","timestamp":"1500"}', "ok", 1),
    ('{"texto":"hola","timestamp":1999.9}', "ok", 1),
    ('{"texto":"hola","timestamp":-1500}', "ok", -2),
    ('{"texto":"hola","timestamp":true}', "ok", 0),
    ('{"texto":"hola","timestamp":" 12 "}', "ok", 0),
    ('{"texto":"  ","timestamp":0}', "ok", 0),
    ('{"texto":"ñ😀","timestamp":0,"x":[1,{"y":null}]}', "ok", 0),
    ('{"texto":"a","timestamp":0,"sentimiento":"s","error":"e"}', "ok", 0),
    ('{"texto":"a","texto":"b","timestamp":0}', "ok", 0),
    ('{"texto":"","timestamp":2000}', "empty_text", 2),
    ('{"texto":null,"timestamp":2000}', "empty_text", 2),
    ('{"texto":0,"timestamp":2000}', "empty_text", 2),
    ('{"texto":0.0,"timestamp":2000}', "empty_text", 2),
    ('{"texto":false,"timestamp":2000}', "empty_text", 2),
    ('{"texto":[],"timestamp":2000}', "empty_text", 2),
    ('{"texto":{},"timestamp":2000}', "empty_text", 2),
    ('{"texto":"0","timestamp":2000}', "ok", 2),
    ('{"timestamp":1}', "missing_texto", None),
    ('{"Texto":"a"}', "missing_texto", None),
    ("{}", "missing_texto", None),
    ("[1]", "missing_texto", None),
    ('"hola"', "missing_texto", None),
    ('{"texto":"hola"}', "missing_timestamp", None),
    ('{"texto":""}', "missing_timestamp", None),
    ('{"texto":"a","timestamp":null}', "bad_timestamp", None),
    ('{"texto":"a","timestamp":"19.9"}', "bad_timestamp", None),
    ('{"texto":"a","timestamp":"1_000"}', "bad_timestamp", None),
    ('{"texto":"a","timestamp":1e20}', "bad_timestamp", None),
    ('{"texto":"a","timestamp":9223372036854775808}', "bad_timestamp", None),
    ('["texto"]', "bad_timestamp", None),
    ('"el texto"', "bad_timestamp", None),
    ("42", "not_object", None),
    ("true", "not_object", None),
    ("null", "not_object", None),
    ('{"texto":', "json_invalid", None),
    ("{'texto':'a'}", "json_invalid", None),
    ('{"texto":"a"} x', "json_invalid", None),
    ('{"texto":"a","timestamp":1}}', "json_invalid", None),
    ('{"texto":"a","timestamp":1},{}', "json_invalid", None),
    ('{"texto":NaN,"timestamp":1}', "json_invalid", None),
    ('{"texto":"a","timestamp":Infinity}', "json_invalid", None),
    ("", "json_invalid", None),
    ("   ", "json_invalid", None),
]


@pytest.fixture(scope="module")
def records(spark):
    rows = [(v, 0, i) for i, (v, _, _) in enumerate(CASES)] + [(None, 0, len(CASES))]
    return spark.createDataFrame(rows, "value string, topic_partition int, topic_offset long")


def test_checks_and_timestamps(records):
    got = {r.topic_offset: r for r in P.with_checks(records).select(
        "topic_offset", "check", P.floor_div_1000(F.col("timestamp_us")).alias("ms")).collect()}
    for i, (value, check, ms) in enumerate(CASES):
        assert got[i].check == check, value
        assert got[i].ms == ms, value
    assert got[len(CASES)].check == "json_invalid"


def test_enriched_outcomes(records, joy_lexicon):
    rows = {r.topic_offset: r for r in E.enrich(records, Scorer(joy_lexicon)).collect()}
    for i, (value, check, _) in enumerate(CASES):
        r = rows[i]
        if check in P.DEAD_LETTER_CHECKS:
            assert r.status == "dead_letter" and r.mensaje_original == value and r.sentimiento is None
            assert r.message_id is None and r.texto is None and r.timestamp_ms is None
            if check == "json_invalid":
                assert r.error == "Formato JSON inválido"
            elif check == "missing_texto":
                assert r.error == "Mensaje sin campo 'texto'"
            elif check == "missing_timestamp":
                assert r.error == "Error: 'timestamp'"
            else:
                assert r.error.startswith("Error: ")
        elif check == "empty_text":
            assert (r.status, r.sentimiento, r.error) == ("degraded", "unknown", "HTTP error: 400")
        else:
            assert r.status == "ok" and r.error is None and r.mensaje_original is None
    assert rows[0].sentimiento == "alegría"
    assert rows[6].sentimiento == "neutral"          # whitespace is scored
    assert rows[9].texto == "b"                      # last duplicate key wins
    assert rows[7].texto == "ñ😀"
    assert rows[12].texto == "0" and rows[11].texto is None


def test_processed_value_shapes(records, joy_lexicon):
    out = E.enrich(records, Scorer(joy_lexicon)).select("topic_offset", "status", E.processed_value().alias("v"))
    vals = {r.topic_offset: (r.status, json.loads(r.v)) for r in out.collect()}
    status, v = vals[0]
    assert v == {"texto": "hola", "timestamp": 1, "sentimiento": "alegría"}
    status, v = vals[7]
    assert v["x"] == [1, {"y": None}] and v["texto"] == "ñ😀"
    status, v = vals[8]
    assert v["sentimiento"] != "s" and v["error"] == "e"   # incoming error survives a success
    status, v = vals[11]
    assert v == {"texto": None, "timestamp": 2, "sentimiento": "unknown", "error": "HTTP error: 400"}
    status, v = vals[12]
    assert v["texto"] == 0
    for i, (value, check, _) in enumerate(CASES):
        if check in P.DEAD_LETTER_CHECKS:
            assert set(vals[i][1]) == {"error", "mensaje_original"} and vals[i][1]["mensaje_original"] == value


def test_error_class():
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    df = spark.createDataFrame([("Error: 'timestamp'",), ("Error de conexión: timeout",), ("HTTP error: 500",),
                                (None,)], "e string")
    got = [r[0] for r in df.select(P.error_class(F.col("e"))).collect()]
    assert got == ["Error:", "Error de conexión:", "HTTP error: 500", None]


def test_each_text_is_parsed_twice_at_most(spark, capsys):
    # made-up texts: the second and third are valid in only one of the two places they are tried in
    rows = spark.createDataFrame([("[1]",), ("1,2",), ('1,"w":2',), (None,), ("",)], "value string")
    parsed = P.with_parsed(rows)
    assert [r[0] for r in parsed.select(F.to_json("payload")).collect()] == ["[1]", None, None, None, None]
    parsed.explain()
    assert capsys.readouterr().out.count("parseJson(") == 2
