"""Every job that states its result in SQL returns the same rows as DuckDB running that SQL.

Runs on the smallest scale and on the table copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import math

import pytest

from canvass.jobs import breakdowns, export, insights, operators, saved, survey

from .conftest import canonical, duckdb_over

MODULES = (survey, breakdowns, operators, export, saved, insights)


def sql_cases():
    cases = []
    for module in MODULES:
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and hasattr(module, "run_" + attr[:-4].lower()):
                cases.append(pytest.param(module, attr[:-4].lower(), id=attr[:-4].lower()))
    return cases


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (math.isnan(a) and math.isnan(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("module,name", sql_cases())
def test_job_matches_duckdb_sql(spark, data_dir, module, name, scale):
    tables = f"{data_dir}/{scale}"
    got = canonical(tuple(r) for r in getattr(module, "run_" + name)(spark, tables).collect())
    expected = canonical(duckdb_over(tables).sql(getattr(module, name.upper() + "_SQL")).fetchall())
    assert len(got) == len(expected)
    assert all(same(g, e) for g, e in zip(got, expected))
