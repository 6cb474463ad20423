"""Shared-group pairs against a plain self-join, with small thresholds so the heavy path runs."""

import random

import pytest

from conftest import compare_with_sql


@pytest.mark.parametrize("theta", [None, 1, 2])
def test_tag_cooccurrence_with_heavy_posts(spark, small, theta):
    from graphprep.plans import activity
    compare_with_sql(activity.tag_cooccurrence(spark, small, theta=theta), activity.TAG_COOCCURRENCE_SQL, small)


def _shuffled_after(frame, operator):
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return "Exchange" in plan[:plan.index(operator)]
