"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest
from compare import diff, duck, duck_rows, same_rows, spark_rows
from conftest import data_dir

from kestrel.plans.catalog import JOBS
from kestrel.plans.sql import available, reference_sql

ORDERED = {"top_sender_per_month", "archive_top_sender_per_month"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, name, folder):
    where = data_dir(folder)
    got = spark_rows(JOBS[name](spark, where))
    want = duck_rows(duck(where), reference_sql(name))
    assert same_rows(got, want), diff(got, want)
    if name in ORDERED:
        months = [r[0] for r in got]
        assert months == sorted(months)


def test_every_job_is_registered():
    assert set(available()) <= set(JOBS)
