import os
import time

import pytest

from chatpulse.plans import dashboards, scoring_jobs, store_jobs, stream_jobs
from chatpulse.plans.reference_sql import available, reference_sql

from oracle import assert_same

os.environ["TZ"] = "UTC"
time.tzset()

MODULES = (dashboards, store_jobs, scoring_jobs, stream_jobs)
JOBS = {name: next(getattr(m, name) for m in MODULES if hasattr(m, name)) for name in available()}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_rules_sql(spark, data_root, name, folder):
    base = os.path.join(data_root, folder)
    assert_same(JOBS[name](spark, base), base, reference_sql(name))
