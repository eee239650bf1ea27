"""Every job with reference SQL returns exactly what the SQL returns."""

import pytest

from firstpitch.plans import jobs, model_jobs
from firstpitch.plans.reference_sql import reference_sql
from tests.helpers import duck, rows_of

SQL = reference_sql()


def job(name):
    return getattr(jobs, name, None) or getattr(model_jobs, name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, mid_dir, name):
    df = job(name)(spark, mid_dir)
    got = rows_of(df.collect())
    con = duck(mid_dir)
    rel = con.sql(SQL[name])
    want = rows_of(rel.fetchall())
    assert [c.lower() for c in rel.columns] == df.columns
    assert got == want
