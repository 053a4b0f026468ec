"""Every job that ships reference SQL must return exactly the rows of that SQL,
on the small tables and on the odd tables (nulls, repeats, repeated keys)."""

from __future__ import annotations

import importlib
from pathlib import Path

import pytest

import meterwise.plans as plans
from tests.compare import duck, rows_of_duck, rows_of_spark, same_rows

PLAN_ROOT = Path(plans.__file__).parent
CASES = sorted((p.parent.name, p.stem) for p in PLAN_ROOT.glob("*/*.sql"))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("package,name", CASES)
def test_job_matches_reference_sql(spark, request, which, package, name):
    data_dir = request.getfixturevalue(which)
    module = importlib.import_module(f"meterwise.plans.{package}")
    job = getattr(module, name)
    result = job(spark, data_dir)
    con = duck(data_dir)
    cols, expected = rows_of_duck(con, (PLAN_ROOT / package / f"{name}.sql").read_text())
    assert result.columns == cols, f"columns differ: {result.columns} vs {cols}"
    ok, why = same_rows(rows_of_spark(result), expected)
    assert ok, why
