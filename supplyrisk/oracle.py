"""DuckDB SQL for the jobs whose result plain SQL can state.

Each ``.sql`` file in ``supplyrisk/sql``, named after its job, computes that
job's result in DuckDB over views named after the stored tables. Files share
one prefix of common table expressions (``_scores_prefix.sql``) that derives
the supplier scores; tests compare each job with its SQL.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGE = "supplyrisk.sql"


def _read(name: str) -> str:
    return resources.files(SQL_PACKAGE).joinpath(name).read_text(encoding="utf-8")


def sql_names() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(SQL_PACKAGE).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )


FEED_MARK = "-- @conformed_feed"
SNAPSHOT_SCORES_MARK = "-- @scores_by_snapshot"
RECORDS_WITH_FEED_MARK = "-- @records_with_feed"
STORED_RECORDS_SOURCE = "    FROM supply_chain_records\n),\ndim AS ("


def oracle_sql(name: str) -> str:
    """The DuckDB SQL of one job.

    A body that starts with ``WITH`` stands alone; any other body follows the
    shared score prefix. ``-- @conformed_feed`` inserts the conformed feed,
    ``-- @records_with_feed`` scores the stored records plus that feed, and
    ``-- @scores_by_snapshot`` scores the records of several snapshots apart.
    """
    body = _read(f"{name}.sql")
    feed = _read("_conformed_feed.sql").rstrip()
    body = body.replace(FEED_MARK, feed).replace(SNAPSHOT_SCORES_MARK, _read("_scores_by_snapshot.sql"))
    if body.lstrip().upper().startswith("WITH"):
        return body
    prefix = _read("_scores_prefix.sql")
    if RECORDS_WITH_FEED_MARK in body:
        union = (
            "    FROM supply_chain_records\n    UNION ALL\n"
            + feed.replace("FROM record_feed", "FROM record_feed")
            + "\n),\ndim AS ("
        )
        prefix = prefix.replace(STORED_RECORDS_SOURCE, union)
        body = body.replace(RECORDS_WITH_FEED_MARK, "")
    return prefix + "\n" + body


def oracle_queries() -> dict[str, str]:
    return {name: oracle_sql(name) for name in sql_names()}
