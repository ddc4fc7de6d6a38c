"""Plan guards for every batch job: work stays in the JVM, no join emits all
pairs, and windows are partitioned."""

import inspect
import io
import re
from contextlib import redirect_stdout

import pytest

from aislewise.plans import (allergy_jobs, approx_jobs, dashboard_jobs, feed_jobs, shopper_jobs,
                             store_jobs)

MODULES = [store_jobs, shopper_jobs, allergy_jobs, feed_jobs, dashboard_jobs, approx_jobs]
# Jobs that write files as part of their work are covered by their own tests.
WRITING = {"allergy_detection", "reject_quarantine", "cart_table_roundtrip", "infer_event_schema",
           "conversion_propensity", "store_history_rebuild", "allergy_follow_up", "footfall_forecast",
           "product_recommendations", "dormant_shopper_erasure"}
# Ranks at most n rows after a top-n limit, so a single window partition is fine.
SMALL_UNPARTITIONED = {"top_racks_snapshot"}


def batch_jobs():
    for m in MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ != m.__name__ or name.startswith("_") or name in WRITING:
                continue
            params = list(inspect.signature(fn).parameters)
            required = [p for p in inspect.signature(fn).parameters.values() if p.default is p.empty]
            if params[:2] == ["spark", "data_dir"] and len(required) == 2:
                yield name, fn


@pytest.mark.parametrize("name,job", list(batch_jobs()))
def test_plan_shape(spark, small_dir, name, job):
    buf = io.StringIO()
    with redirect_stdout(buf):
        job(spark, small_dir).explain()
    plan = buf.getvalue()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)
    if name not in SMALL_UNPARTITIONED:
        for line in plan.splitlines():
            if re.search(r"\bWindow \[", line):
                assert not re.search(r"\], \[\], \[", line), (name, line)


@pytest.mark.parametrize("name", ["category_conversion", "footfall_funnel"])
def test_shopper_periods_use_every_shuffle_partition(spark, small_dir, name):
    buf = io.StringIO()
    with redirect_stdout(buf):
        getattr(dashboard_jobs, name)(spark, small_dir).explain()
    # Adaptive execution never merges partitions whose number was asked for.
    assert re.search(r"hashpartitioning\(store_id.*user_id.*REPARTITION_BY_NUM", buf.getvalue())
