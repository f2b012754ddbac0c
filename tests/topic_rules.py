"""Brute-force statement of the input-topic rules in plain Python, for tests."""

import json
import re

from test_lexicon import brute_force

DIGITS = re.compile(r"^[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*$")
LIMIT = 2 ** 63
SPANISH = {"anger": "enojo", "joy": "alegría", "sadness": "tristeza", "fear": "miedo", "disgust": "desagrado",
           "surprise": "sorpresa", "ironic": "irónico", "POS": "positivo", "NEG": "negativo", "NEU": "neutral"}


def _reject(token):
    raise ValueError(token)


def parse(value):
    """(ok, object) with NaN/Infinity rejected and the last duplicate key winning."""
    if value is None:
        return False, None
    try:
        return True, json.loads(value, parse_constant=_reject)
    except ValueError:
        return False, None


def coerce(ts):
    if isinstance(ts, bool):
        return int(ts)
    if isinstance(ts, int):
        return ts if -LIMIT <= ts < LIMIT else None
    if isinstance(ts, float):
        if ts != ts or ts in (float("inf"), float("-inf")):
            return None
        v = int(ts)
        return v if -LIMIT <= v < LIMIT else None
    if isinstance(ts, str) and DIGITS.match(ts):
        v = int(ts)
        return v if -LIMIT <= v < LIMIT else None
    return None


def check(value):
    """(check, coerced timestamp in microseconds or None, parsed object)."""
    ok, obj = parse(value)
    if not ok:
        return "json_invalid", None, None
    if obj is None or isinstance(obj, (bool, int, float)):
        return "not_object", None, None
    if isinstance(obj, dict) and "texto" not in obj:
        return "missing_texto", None, None
    if isinstance(obj, (list, str)) and "texto" not in obj:
        return "missing_texto", None, None
    if isinstance(obj, dict) and "timestamp" not in obj:
        return "missing_timestamp", None, None
    if not isinstance(obj, dict):
        return "bad_timestamp", None, None
    ts = coerce(obj["timestamp"])
    if ts is None:
        return "bad_timestamp", None, None
    texto = obj["texto"]
    if texto is None or texto is False or texto == "" or texto == [] or texto == {} or (
            isinstance(texto, (int, float)) and not isinstance(texto, bool) and texto == 0):
        return "empty_text", ts, obj
    return "ok", ts, obj


def outcome(value, lex_rows):
    """(status, sentimiento, error prefix or text, timestamp_ms, message_id, nombre_canal)."""
    c, ts, obj = check(value)
    if c in ("json_invalid", "not_object", "missing_texto", "missing_timestamp", "bad_timestamp"):
        err = {"json_invalid": "Formato JSON inválido", "missing_texto": "Mensaje sin campo 'texto'",
               "missing_timestamp": "Error: 'timestamp'"}.get(c, "Error: ")
        return "dead_letter", None, err, None, None, None
    strings = {k: (obj.get(k) if isinstance(obj.get(k), str) else None) for k in ("message_id", "nombre_canal")}
    ms = ts // 1000
    if c == "empty_text":
        return "degraded", "unknown", "HTTP error: 400", ms, strings["message_id"], strings["nombre_canal"]
    texto = obj["texto"] if isinstance(obj["texto"], str) else json.dumps(obj["texto"])
    label, _stage = brute_force(texto, lex_rows)
    return "ok", SPANISH[label], None, ms, strings["message_id"], strings["nombre_canal"]
