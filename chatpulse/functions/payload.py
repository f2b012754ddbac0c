"""Validation of input-topic records: strict JSON parsing and the ordered checks.

A record's ``value`` is parsed once into a VARIANT. The checks run in this
order and the first failing one decides the outcome:

============================  ==========================================  ============
check                         condition                                   outcome
============================  ==========================================  ============
``json_invalid``              not exactly one JSON text (also empty,      dead letter
                              trailing text, single quotes, NaN, ±Inf)
``not_object``                top-level number, boolean or null           dead letter
``missing_texto``             object without key ``texto``; array         dead letter
                              without element ``"texto"``; string
                              without substring ``texto``
``missing_timestamp``         object without key ``timestamp``            dead letter
``bad_timestamp``             array or string that passed, or a           dead letter
                              timestamp that is not an integer, a digit
                              string, a float (truncated toward zero) or
                              a boolean within 64 bits
``empty_text``                ``texto`` is null, "", 0, false, [] or {}   degraded
``ok``                        everything else                             scored
============================  ==========================================  ============

Spark's ``try_parse_json`` tolerates text after the first JSON value, so a
value counts as valid only when it also parses wrapped as ``[value]`` and as
``{"v": value}``: trailing text cannot close both wrappers at once. Duplicate
keys keep the last value when ``spark.sql.variant.allowDuplicateKeys`` is on
(see :mod:`chatpulse.session`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_INVALID = "json_invalid"
NOT_OBJECT = "not_object"
MISSING_TEXTO = "missing_texto"
MISSING_TIMESTAMP = "missing_timestamp"
BAD_TIMESTAMP = "bad_timestamp"
EMPTY_TEXT = "empty_text"
OK = "ok"

DEAD_LETTER_CHECKS = (JSON_INVALID, NOT_OBJECT, MISSING_TEXTO, MISSING_TIMESTAMP, BAD_TIMESTAMP)

# Error texts carried by processed records (the wire contract of the processed topic).
ERR_INVALID_JSON = "Formato JSON inválido"
ERR_NO_TEXTO = "Mensaje sin campo 'texto'"
ERR_NO_TIMESTAMP = "Error: 'timestamp'"
ERR_EMPTY_TEXT = "HTTP error: 400"
ERROR_PREFIX = "Error: "

# The six keys of a chat message on the input topic.
MESSAGE_KEYS = ["texto", "autor", "autor_id", "message_id", "timestamp", "nombre_canal"]


def strict_json(value: Column) -> Column:
    """VARIANT of ``value`` when it is exactly one JSON text, else null."""
    as_array = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    as_field = F.try_parse_json(F.concat(F.lit('{"v":'), value, F.lit("}")))
    # null where as_field is: to ask for that first would parse the text a third time
    return F.when(as_array.isNotNull(), F.variant_get(as_field, "$.v", "variant"))


def with_parsed(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``payload`` (strict VARIANT or null) and ``kind`` (top-level type), parsed once per row.

    The parse is emitted by a one-row generator. Catalyst pushes filters
    beneath projections by substituting their expressions, which would
    re-run the parse for every reference in a pushed-down condition; it never
    pushes a condition on generated columns beneath the generator, so
    downstream filters stay above the single parse.
    """
    parsed = F.struct(strict_json(F.col(value)).alias("payload"), top_kind(F.col(value)).alias("kind"))
    return df.select("*", F.inline(F.array(parsed)))


def top_kind(value: Column) -> Column:
    """First non-blank character of a valid JSON text: its top-level type."""
    return F.regexp_extract(value, r"^[ \t\r\n]*(.)", 1)


def field(v: Column, key: str) -> Column:
    """The VARIANT under top-level ``key``; SQL null when the key is absent."""
    return F.variant_get(v, f"$.{key}", "variant")


def string_field(v: Column, key: str) -> Column:
    """Top-level ``key`` when it holds a JSON string, else null."""
    f = field(v, key)
    return F.when(F.schema_of_variant(f) == "STRING", F.variant_get(f, "$", "string"))


def as_text(f: Column) -> Column:
    """A string as itself, any other JSON value as its JSON text, JSON null as null."""
    return F.when(~F.is_variant_null(f), f.cast("string"))


def coerce_long(f: Column) -> Column:
    """Integer value of a JSON field the way Python's ``int()`` reads it, within 64 bits.

    Integers pass, digit strings (optional sign, surrounding blanks) are read,
    floats are truncated toward zero, booleans become 1 or 0. Anything else,
    and anything outside the 64-bit range, is null. A JSON number written with
    a fraction or exponent is read as a double first (as JSON readers that
    follow the double model do), so its truncation and range check see the
    same value they would.
    """
    kind = F.schema_of_variant(f)
    fractional = (kind.isin("DOUBLE", "FLOAT")
                  | (kind.startswith("DECIMAL") & ~kind.endswith(",0)")))
    as_double = F.try_variant_get(f, "$", "double")
    # 2**63 is exact as a double; the cast alone would clamp it into range
    in_range = (as_double >= F.lit(-(2.0 ** 63))) & (as_double < F.lit(2.0 ** 63))
    return F.when(fractional, F.when(in_range, as_double.try_cast("long"))).otherwise(
        F.try_variant_get(f, "$", "bigint"))


def floor_div_1000(x: Column) -> Column:
    """``floor(x / 1000)`` in exact integer arithmetic (no overflow near the limits)."""
    return F.call_function("div", x, F.lit(1000)) - F.when((x % 1000) < 0, 1).otherwise(0)


# Milliseconds that a timestamp can hold, which counts microseconds in 64 bits.
MIN_MS = -9223372036854775
MAX_MS = 9223372036854775


def instant(millis: Column) -> Column:
    """The timestamp of epoch milliseconds; null for the few at the lower 64-bit limit that none can hold."""
    return F.timestamp_millis(F.when(millis.between(MIN_MS, MAX_MS), millis))


def is_falsy(f: Column, kind: Column) -> Column:
    """JSON null, "", 0, false, [] and {} — the values a text check rejects.

    ``kind`` is ``schema_of_variant(f)``, computed once by the caller.
    """
    return (F.when(F.is_variant_null(f), True)
            .when(kind == "STRING", F.variant_get(f, "$", "string") == "")
            .when(kind == "BOOLEAN", ~F.variant_get(f, "$", "boolean"))
            .when(kind.startswith("ARRAY"), F.array_size(F.try_variant_get(f, "$", "array<variant>")) == 0)
            .when(kind.startswith("OBJECT"), F.size(F.try_variant_get(f, "$", "map<string,variant>")) == 0)
            .otherwise(F.coalesce(F.try_variant_get(f, "$", "double") == 0, F.lit(False))))


def python_type_name(value: Column, kind: Column) -> Column:
    """Name of the scalar's type as the job's error texts spell it."""
    return (F.when(kind.isin("t", "f"), "bool").when(kind == "n", "NoneType")
            .when(value.rlike(r"[.eE]"), "float").otherwise("int"))


def with_checks(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``payload``, ``kind``, ``texto_v``, ``check`` and ``timestamp_us`` to ``df``.

    Intermediate values are separate projections so each is evaluated once
    per row (Spark keeps expensive expressions from being inlined twice).
    """
    v = F.col("payload")
    kind = F.col("kind")
    is_obj, is_arr, is_str = kind == "{", kind == "[", kind == '"'
    df = with_parsed(df, value)
    df = df.withColumns({"texto_v": F.when(is_obj, field(v, "texto")),
                         "_ts_v": F.when(is_obj, field(v, "timestamp"))})
    texto_v, ts_v = F.col("texto_v"), F.col("_ts_v")
    df = df.withColumns({"_ts": coerce_long(ts_v), "_texto_kind": F.schema_of_variant(texto_v)})
    arr_has = F.exists(F.try_variant_get(v, "$", "array<variant>"),
                       lambda x: F.coalesce(F.try_variant_get(x, "$", "string") == "texto", F.lit(False)))
    str_has = F.coalesce(F.instr(F.try_variant_get(v, "$", "string"), "texto") > 0, F.lit(False))
    check = (F.when(v.isNull(), JSON_INVALID)
             .when(~(is_obj | is_arr | is_str), NOT_OBJECT)
             .when(is_obj & texto_v.isNull(), MISSING_TEXTO)
             .when(is_arr & ~arr_has, MISSING_TEXTO)
             .when(is_str & ~str_has, MISSING_TEXTO)
             .when(is_obj & ts_v.isNull(), MISSING_TIMESTAMP)
             .when(~is_obj | F.col("_ts").isNull(), BAD_TIMESTAMP)
             .when(is_falsy(texto_v, F.col("_texto_kind")), EMPTY_TEXT)
             .otherwise(OK))
    # from a generator, like the parse, so that a filter on the outcome doesn't repeat the checks
    df = df.select("*", F.inline(F.array(F.struct(check.alias("check")))))
    df = df.withColumn("timestamp_us", F.when(F.col("check").isin(OK, EMPTY_TEXT), F.col("_ts")))
    return df.drop("_ts", "_ts_v", "_texto_kind")


def dead_letter_error(value: Column) -> Column:
    """Error text of a dead-lettered record, by the check it failed."""
    check = F.col("check")
    kind = F.col("kind")
    ts_text = F.coalesce(F.to_json(field(F.col("payload"), "timestamp")), F.lit("null"))
    return (F.when(check == JSON_INVALID, ERR_INVALID_JSON)
            .when(check == NOT_OBJECT,
                  F.concat(F.lit(ERROR_PREFIX + "argument of type '"), python_type_name(value, kind),
                           F.lit("' is not iterable")))
            .when(check == MISSING_TEXTO, ERR_NO_TEXTO)
            .when(check == MISSING_TIMESTAMP, ERR_NO_TIMESTAMP)
            .when((check == BAD_TIMESTAMP) & (kind == "["),
                  ERROR_PREFIX + "list indices must be integers or slices, not str")
            .when((check == BAD_TIMESTAMP) & (kind == '"'),
                  ERROR_PREFIX + "string indices must be integers, not 'str'")
            .when(check == BAD_TIMESTAMP,
                  F.concat(F.lit(ERROR_PREFIX + "timestamp is not a 64-bit integer: "), ts_text)))


def error_class(error: Column) -> Column:
    """Error text cut after ``Error de conexión:`` or ``Error:``; other texts whole."""
    return (F.when(error.startswith("Error de conexión:"), F.lit("Error de conexión:"))
            .when(error.startswith("Error:"), F.lit("Error:"))
            .otherwise(error))
