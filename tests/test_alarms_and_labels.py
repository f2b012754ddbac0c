import datetime as dt

import pytest
from pyspark.sql import functions as F
from chatpulse.operators.lexicon import Scorer
from chatpulse.operators.text_labels import LabelTable, lexicon_version
from chatpulse.plans import scoring_jobs

START, PATIENCE = dt.datetime(2026, 3, 2), dt.timedelta(minutes=10)


def _alarms(inputs, outputs):
    """The alarms by the rule itself: rows (position, content, time)."""
    clock = max(time for *_, time in inputs + outputs)
    answers = {}
    for *_, content, time in outputs:
        answers.setdefault(content, []).append(time)
    return {(*place, time + PATIENCE) for *place, content, time in inputs if time + PATIENCE < clock
            and not any(time <= answer <= time + PATIENCE for answer in answers.get(content, ()))}


def test_each_text_is_scored_once_for_a_model(spark, tmp_path, joy_lexicon):
    table, scorer = LabelTable(spark, str(tmp_path / "labels")), Scorer(joy_lexicon)
    first = spark.createDataFrame([("hola",), ("hola",), ("Hola ",), (" ",), ("",), (None,)], "texto string")
    assert table.extend(first, scorer, 1) == 3 and table.extend(first, scorer, 1) == 0
    assert table.extend(first.union(spark.createDataFrame([("rabia",)], "texto string")), scorer, 2) == 1
    rows = {r.texto: (r.sentimiento, r.scored_run) for r in table.read(lexicon_version(joy_lexicon)).collect()}
    assert rows["hola"] == ("alegría", 1) and rows["rabia"] == ("enojo", 2) and rows.keys() == {"hola", "Hola ", " ", "rabia"}
    assert table.label(first, scorer).where("sentimiento IS NULL").count() == 2  # the empty and the null text
    more = joy_lexicon.union(joy_lexicon.limit(1).withColumn("term", F.lit("adiós")))
    assert lexicon_version(joy_lexicon.union(joy_lexicon)) == lexicon_version(joy_lexicon) != lexicon_version(more)
    assert table.extend(first, Scorer(more), 3) == 3  # a new version scores all texts anew
    assert table.read(lexicon_version(joy_lexicon)).count() == 4


def test_label_store_covers_both_inputs(spark, data_root):
    rows = scoring_jobs.text_label_store(spark, f"{data_root}/odd").collect()
    assert len({r.texto for r in rows}) == len(rows) > 0 and {r.scored_run for r in rows} == {1, 2}
    assert all(r.texto and r.sentimiento and r.stage for r in rows)
