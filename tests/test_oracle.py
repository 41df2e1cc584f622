"""Every job whose result SQL can state, compared with that SQL run in DuckDB over the same tables."""

import pytest

from supplyrisk.oracle import oracle_sql, sql_names
from supplyrisk.plans import jobs
from supplyrisk.streaming import jobs as stream_jobs
from tests.compare import diff, duckdb_rows


def job(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name, None)


NAMES = [n for n in sql_names() if job(n) is not None]


def test_every_sql_has_a_job():
    assert set(sql_names()) - set(NAMES) <= {"restart_after_stop", "stream_restart_recovery"}


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_dir, tables, name):
    source = f"{data_dir}/{tables}"
    result = job(name)(spark, source)
    cols, expected = duckdb_rows(source, oracle_sql(name))
    assert result.columns == cols
    extra, missing = diff([tuple(r) for r in result.collect()], expected)
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])
