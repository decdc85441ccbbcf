"""Physical plans of the analysis jobs contain no Cartesian product, no
nested-loop join and no row-at-a-time Python function."""

import contextlib
import inspect
import io

import pytest

from nimbuspark import jobs
from tests.conftest import data_dir

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


def _lazy_jobs():
    names = []
    for name, fn in vars(jobs).items():
        if not inspect.isfunction(fn) or name.startswith("_") or name.startswith("stream_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "feed_dir"] and "target" not in params:
            names.append(name)
    return sorted(names)


@pytest.mark.parametrize("name", _lazy_jobs())
def test_plan_has_no_pairwise_or_per_row_python_operators(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    plan = out.getvalue()
    assert not [op for op in FORBIDDEN if op in plan], plan[:3000]
