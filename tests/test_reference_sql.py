"""Every report with reference SQL returns exactly the rows DuckDB states."""

from __future__ import annotations

import pytest

from cardledger import jobs
from cardledger.reference_sql import ORACLE_SQL
from tests.compare import diff, duck, rows_of_spark, rows_of_sql
from tests.conftest import tables

# Report name -> job taking (spark, tables_dir).
JOBS = {
    "decode_records": jobs.decode_payment_records,
}

DATASETS = ("sf0.001", "odd")


def job_for(name: str):
    return JOBS.get(name) or getattr(jobs, name)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, name, dataset):
    folder = tables(dataset)
    result = job_for(name)(spark, folder)
    expected = rows_of_sql(duck(folder), ORACLE_SQL[name])
    actual = rows_of_spark(result)
    assert sum(expected.values()) == sum(actual.values()), diff(expected, actual)
    assert expected == actual, diff(expected, actual)
