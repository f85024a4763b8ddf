"""Every job that has reference SQL must return exactly what DuckDB computes from that SQL."""

import importlib

import pytest

from comparison import assert_same, duck

PLAN_MODULES = ["dashboard", "profile", "markets", "artists", "calendar", "flag_tests", "tracks", "selection", "quality",
                "genres", "movements", "overlap", "collaborations", "ingest", "arrivals", "trends", "worldchart"]


def _cases():
    out = []
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"chartlens.plans.{m}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and hasattr(mod, attr[:-4].lower()):
                out.append(pytest.param(m, attr[:-4].lower(), id=f"{m}.{attr[:-4].lower()}"))
    return out


@pytest.mark.parametrize("module,job", _cases())
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, module, job, which):
    tables = request.getfixturevalue(which)
    mod = importlib.import_module(f"chartlens.plans.{module}")
    got = getattr(mod, job)(spark, tables).toPandas()
    want = duck(tables).sql(getattr(mod, job.upper() + "_SQL")).df()
    assert_same(got, want)
