"""Every job with a plain-SQL statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from logis.plans import jobs, sql_equivalents
from tests.helpers import assert_same_rows, duck, rows_of

STATEMENTS = sql_equivalents.by_query()
# Jobs checked here: every one with a statement that is a plain job function.
NAMES = sorted(n for n in STATEMENTS if hasattr(jobs, n))
# Jobs that store tables are slower; they are checked on one data set only.
STORING = {
    "write_clean_sales", "ingest_register", "write_commune_prices", "enrich_purchasing_power",
    "write_purchasing_power", "publish_tables", "build_mart", "run_affordability",
    "refresh_department_prices", "register_rejects",
}


def _cases():
    for name in NAMES:
        yield pytest.param("sf0.01", name, id=f"sf0.01-{name}")
        if name not in STORING:
            yield pytest.param("odd", name, id=f"odd-{name}")


@pytest.mark.parametrize("folder,name", list(_cases()))
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    result = getattr(jobs, name)(spark, data_dir)
    actual = result.toPandas()
    expected = duck(data_dir).execute(STATEMENTS[name]).fetchdf()
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    assert_same_rows(rows_of(actual, cols), rows_of(expected, cols))
