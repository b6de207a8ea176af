"""Jobs on the live view and on measured tables, by content."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from helpers import as_multiset, assert_same_rows, data_folder, duck
from tablewatch.plans import expected_sql as sql, jobs

RUN_TIME = dt.datetime(2027, 1, 1, 12, 30, 0, 250)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job,statement",
    [
        (jobs.stage_live_snapshot, sql.STAGED_FIRST_BATCH_SQL),
        (jobs.live_refresh_current, sql.RESUMED_CURRENT_SQL),
        (jobs.live_refresh_history, sql.RESUMED_HISTORY_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_a_live_run_equals_a_feed_of_one_batch(spark, job, statement, scale):
    folder = data_folder(scale)
    con = duck(folder)
    con.execute(
        f"CREATE OR REPLACE VIEW stat_feed AS SELECT *, 1 AS mock_id, TIMESTAMP '{RUN_TIME}' AS mock_created_at FROM live_stats"
    )
    expected = con.execute(statement).fetchall()
    assert expected
    assert_same_rows(job(spark, folder, RUN_TIME).collect(), expected, job.__name__)


def test_measured_tables_are_tracked(spark):
    folder = data_folder("sf0.001")
    expected = []
    for name, (dist_key, sort_key) in jobs.SHARED_TABLE_LAYOUTS.items():
        rows = duckdb.sql(f"SELECT count(*) FROM '{os.path.join(folder, name)}.parquet'").fetchall()[0][0]
        style = f"KEY({dist_key})" if dist_key else "EVEN"
        expected.append(("testdb", "shared", name, rows, style, sort_key, jobs.COLLECTION_TIME))
    columns = ["database_name", "schema_name", "table_name", "table_rows_estimate", "table_dist_style", "sortkey1"]
    got = jobs.collect_and_track(spark, folder).select(*columns, "last_analyzed_at").collect()
    assert as_multiset(got) == as_multiset(expected)
