"""Each job with expected-result SQL returns exactly the rows of that SQL, on the
small tables and on the odd tables (nulls, repeated rows, repeated keys)."""

import glob
import importlib
import os

import pytest

from oracle import SQL_DIR, assert_same, duck, sql_text

JOB_MODULES = ["aislewise.plans.store_jobs", "aislewise.plans.shopper_jobs",
               "aislewise.plans.allergy_jobs", "aislewise.plans.feed_jobs",
               "aislewise.plans.dashboard_jobs", "aislewise.plans.approx_jobs",
               "aislewise.plans.stream_jobs"]


def find_job(name):
    for mod in JOB_MODULES:
        try:
            m = importlib.import_module(mod)
        except ModuleNotFoundError:
            continue
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


SQL_NAMES = sorted(os.path.basename(p)[:-4] for p in glob.glob(os.path.join(SQL_DIR, "*.sql")))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", SQL_NAMES)
def test_job_matches_sql(spark, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job = find_job(name)
    assert_same(job(spark, data_dir), duck(data_dir), sql_text(name))
