import math

import pytest

from chatpulse.operators import store as S
from chatpulse.operators.summaries import DailySummaries
from chatpulse.plans import store_jobs
from chatpulse.sources.tables import read_topic

COLUMNS = ["nombre_canal", "event_date", "autor_id", "texto"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trailing_week_is_close_to_the_messages(spark, data_root, folder):
    base, days = f"{data_root}/{folder}", {}
    for name in ("processed_feed", "processed_topic"):
        for r in S.ingest_rows(read_topic(spark, base, name), COLUMNS).collect():
            days.setdefault((r.nombre_canal, r.event_date.toordinal()), []).append((r.autor_id, r.texto))
    got = {(r.nombre_canal, r.event_date.toordinal()): r for r in store_jobs.trailing_week_metrics(spark, base).collect()}
    assert got.keys() == days.keys()
    for (channel, day), r in got.items():
        week = [row for d in range(day - 6, day + 1) for row in days.get((channel, d), ())]
        authors = len({author for author, _ in week} - {None})
        assert r.records == len(week) and abs(r.authors_est - authors) <= max(1, 0.05 * authors)
        lengths = sorted(len(text) for _, text in week if text is not None)
        for q, value in ((0.5, r.p50_length), (0.9, r.p90_length)):
            places = [k for k, length in enumerate(lengths, 1) if length == value]
            assert (value is None and not lengths) or min(abs(k - math.ceil(q * len(lengths))) for k in places) <= 0.02 * len(lengths)


def test_a_batch_loaded_again_changes_nothing(spark, odd, tmp_path):
    summaries = DailySummaries(spark, str(tmp_path / "summaries"))
    assert summaries.trailing(7).collect() == []
    first, second = (S.ingest_rows(read_topic(spark, odd, name), COLUMNS) for name in ("processed_feed", "processed_topic"))
    summaries.load(first, "first")
    alone = sorted(map(str, summaries.trailing(3).collect()))
    summaries.load(second, "second")
    both = sorted(map(str, summaries.trailing(3).collect()))
    summaries.load(first, "first")
    assert both == sorted(map(str, summaries.trailing(3).collect())) != alone
