import os

import pytest

from chatpulse.plans import learning_jobs


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.1")


def _accuracy(rows):
    acc = sum(r.gold == r.predicted for r in rows) / len(rows)
    labels = [r.gold for r in rows]
    majority = max(labels.count(x) for x in set(labels)) / len(labels)
    return acc, majority


@pytest.mark.parametrize("job,margin,labels", [
    ("emotion_model_train_eval", 0.20, {"anger", "joy", "sadness", "fear", "disgust", "surprise", "others"}),
    ("polarity_model_train_eval", 0.20, {"POS", "NEG", "NEU"}),
    ("learned_cascade_eval", 0.25, None),
])
def test_accuracy_bounds(spark, base, job, margin, labels):
    rows = getattr(learning_jobs, job)(spark, base).collect()
    assert len(rows) >= 500
    assert len({r.annotation_id for r in rows}) == len(rows)
    acc, majority = _accuracy(rows)
    assert acc >= majority + margin
    if labels:
        assert {r.predicted for r in rows} <= labels


def test_irony_f1(spark, base):
    rows = learning_jobs.irony_model_train_eval(spark, base).collect()
    tp = sum(r.gold == "ironic" and r.predicted == "ironic" for r in rows)
    fp = sum(r.gold != "ironic" and r.predicted == "ironic" for r in rows)
    fn = sum(r.gold == "ironic" and r.predicted != "ironic" for r in rows)
    assert 2 * tp / (2 * tp + fp + fn) >= 0.45


def test_equal_texts_get_equal_predictions(spark, base):
    from chatpulse.operators import learn as LN
    from chatpulse.sources.tables import read_table
    ann = read_table(spark, base, "annotations")
    model = LN.train_task(ann, "emotion")
    pred = model.predict(ann.select("texto").where("texto IS NOT NULL")).distinct()
    assert pred.groupBy("texto").count().where("count > 1").count() == 0
