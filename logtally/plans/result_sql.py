"""DuckDB SQL that states what each job returns, one file per job.

Each ``sql/<job>.sql`` file runs over the input tables registered as views
under their own names (``access_records``, ``geo_records``, ...).  ``{name}`` in a
file stands for the common table expressions in ``sql/shared/<name>.sql`` or for
another job's query.  The test suite runs them and compares with the Spark jobs.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
# Jobs that reach the same table in another way.
SAME_RESULT = {
    "live_visitor_table": "visitor_table_backfill",
    "live_country_table": "country_table_backfill",
}


def _files(folder: str) -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(folder)):
        if name.endswith(".sql"):
            with open(os.path.join(folder, name)) as f:
                out[name[:-4]] = f.read()
    return out


def result_sql() -> dict[str, str]:
    """SQL text per job name."""
    out = _files(SQL_DIR)
    named = _files(os.path.join(SQL_DIR, "shared")) | out
    for job, sql in out.items():
        for name, expressions in named.items():
            sql = sql.replace("{" + name + "}", expressions)
        out[job] = sql
    return out | {job: out[same] for job, same in SAME_RESULT.items()}
