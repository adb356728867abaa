"""Each report with reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from compare import diff, duckdb_rows
from helpers import report
from farelake.plans.reference import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    columns, expected = duckdb_rows(SQL[name], root)
    df = report(name)(spark, root)
    assert df.columns == columns
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert not problem, problem
