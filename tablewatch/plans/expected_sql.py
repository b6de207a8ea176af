"""Plain SQL statements of what the tracking queries return, for checking them.

Each constant is one DuckDB query over the monitoring tables registered as
views under their names (``stat_feed``, ``monitored_schemas``,
``state_current``, ``state_history``, ``table_catalog``). The tests run them
and compare the results with the Spark jobs. They state the results directly
(window functions, self-joins), independent of how the jobs compute them.
"""

from __future__ import annotations

from ..spec import FEED_COLUMNS

_TRACKED = (
    "table_id, table_created_at, table_size_mb, table_size_percent, table_rows_estimate, "
    "table_unsorted_percent, table_skew_rows, table_max_varchar, table_dist_style, sortkey_num, "
    "sortkey1, sortkey1_enc, sortkey1_skew_ratio"
)
_TRACKED_LIST = [c.strip() for c in _TRACKED.split(",")]

_STAGED_SELECT = """
    substring("database", 1, 255) AS database_name,
    substring("schema", 1, 255) AS schema_name,
    substring("table", 1, 255) AS table_name,
    table_id,
    stats_off AS table_statistics_freshness,
    vacuum_sort_benefit AS table_vacuum_sort_benefit_percent,
    create_time AS table_created_at,
    size AS table_size_mb,
    pct_used AS table_size_percent,
    estimated_visible_rows AS table_rows_estimate,
    unsorted AS table_unsorted_percent,
    skew_rows AS table_skew_rows,
    max_varchar AS table_max_varchar,
    substring(diststyle, 1, 50) AS table_dist_style,
    sortkey_num,
    substring(sortkey1, 1, 255) AS sortkey1,
    substring(sortkey1_enc, 1, 32) AS sortkey1_enc,
    skew_sortkey1 AS sortkey1_skew_ratio"""

STAGED_COLUMNS_SQL = (
    "database_name, schema_name, table_name, table_id, table_statistics_freshness, "
    "table_vacuum_sort_benefit_percent, table_created_at, table_size_mb, table_size_percent, "
    "table_rows_estimate, table_unsorted_percent, table_skew_rows, table_max_varchar, table_dist_style, "
    "sortkey_num, sortkey1, sortkey1_enc, sortkey1_skew_ratio, last_analyzed_at"
)
HISTORY_PAYLOAD_SQL = (
    "database_name, schema_name, table_name, table_id, table_created_at, table_size_mb, "
    "table_size_percent, table_rows_estimate, table_unsorted_percent, table_skew_rows, table_max_varchar, "
    "table_dist_style, sortkey_num, sortkey1, sortkey1_enc, sortkey1_skew_ratio, last_analyzed_at"
)

_TIE_ORDER = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in [
        "last_analyzed_at",
        "table_id",
        "table_statistics_freshness",
        "table_vacuum_sort_benefit_percent",
        "table_created_at",
        "table_size_mb",
        "table_size_percent",
        "table_rows_estimate",
        "table_unsorted_percent",
        "table_skew_rows",
        "table_max_varchar",
        "table_dist_style",
        "sortkey_num",
        "sortkey1",
        "sortkey1_enc",
        "sortkey1_skew_ratio",
    ]
)

_SCD_ID = (
    "md5(concat_ws('|', strlen(database_name) || ':' || database_name, "
    "strlen(schema_name) || ':' || schema_name, strlen(table_name) || ':' || table_name, "
    "strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f')))"
)

# Staged rows of every batch (monitored, complete key, timed), with the batch id.
STAGED_FEED_CTE = f"""
staged AS (
  SELECT {_STAGED_SELECT},
    mock_created_at AS last_analyzed_at,
    mock_id
  FROM stat_feed
  WHERE "schema" IN (SELECT schema_name FROM monitored_schemas)
),
good AS (
  SELECT * FROM staged
  WHERE database_name IS NOT NULL AND schema_name IS NOT NULL AND table_name IS NOT NULL
    AND last_analyzed_at IS NOT NULL
),
deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY database_name, schema_name, table_name, mock_id ORDER BY {_TIE_ORDER}) AS rn
    FROM good)
  WHERE rn = 1
)"""


def _gate_ctes(mark_sql: str) -> str:
    return f"""
batches AS (
  SELECT mock_id, min(mock_created_at) AS first_created_at FROM stat_feed GROUP BY mock_id
),
smax AS (SELECT mock_id, max(last_analyzed_at) AS m FROM good GROUP BY mock_id),
gates AS (
  SELECT b.mock_id,
    greatest(max(s.m) OVER (ORDER BY b.first_created_at NULLS LAST, b.mock_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), ({mark_sql})) AS gate
  FROM batches b LEFT JOIN smax s USING (mock_id)
),
accepted AS (
  SELECT d.* FROM deduped d JOIN gates g USING (mock_id)
  WHERE g.gate IS NULL OR d.last_analyzed_at > g.gate
)"""


_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in _TRACKED_LIST)

_FROM_EMPTY_HISTORY_CTES = f"""
seq AS (
  SELECT *, (row_number() OVER w = 1) OR {_CHANGED} AS opens
  FROM accepted
  WINDOW w AS (PARTITION BY database_name, schema_name, table_name ORDER BY last_analyzed_at)
),
versions AS (
  SELECT {HISTORY_PAYLOAD_SQL},
    last_analyzed_at AS valid_from,
    lead(last_analyzed_at) OVER (
      PARTITION BY database_name, schema_name, table_name ORDER BY last_analyzed_at) AS valid_to
  FROM seq WHERE opens
)"""

# The current table after replaying every batch from empty state.
REPLAYED_CURRENT_SQL = f"""
WITH {STAGED_FEED_CTE},
{_gate_ctes("NULL::TIMESTAMP")}
SELECT {STAGED_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY database_name, schema_name, table_name ORDER BY last_analyzed_at DESC) AS rn
  FROM accepted)
WHERE rn = 1
"""

# The type-2 history after replaying every batch from empty state.
REPLAYED_HISTORY_SQL = f"""
WITH {STAGED_FEED_CTE},
{_gate_ctes("NULL::TIMESTAMP")},
{_FROM_EMPTY_HISTORY_CTES}
SELECT {HISTORY_PAYLOAD_SQL}, {_SCD_ID} AS scd_id, valid_from AS updated_at, valid_from, valid_to
FROM versions
"""

REPLAY_CTES = f"""{STAGED_FEED_CTE},
{_gate_ctes("NULL::TIMESTAMP")},
{_FROM_EMPTY_HISTORY_CTES},
current_rows AS (
  SELECT {STAGED_COLUMNS_SQL} FROM (
    SELECT *, row_number() OVER (
      PARTITION BY database_name, schema_name, table_name ORDER BY last_analyzed_at DESC) AS rn
    FROM accepted)
  WHERE rn = 1
),
history AS (
  SELECT {HISTORY_PAYLOAD_SQL}, {_SCD_ID} AS scd_id, valid_from AS updated_at, valid_from, valid_to
  FROM versions
)"""

_MARK = "SELECT max(last_analyzed_at) FROM state_current"

def _resume_ctes(accepted_ctes: str) -> str:
    return f"""{STAGED_FEED_CTE},
{accepted_ctes},
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY database_name, schema_name, table_name ORDER BY last_analyzed_at) AS rn FROM accepted)
  WHERE rn = 1
),
stored_open AS (SELECT * FROM state_history WHERE valid_to IS NULL),
equal_keys AS (
  SELECT DISTINCT o.database_name, o.schema_name, o.table_name
  FROM stored_open o JOIN firsts f USING (database_name, schema_name, table_name)
  WHERE {" AND ".join(f"o.{c} IS NOT DISTINCT FROM f.{c}" for c in _TRACKED_LIST)}
),
seq AS (
  SELECT a.*,
    CASE WHEN row_number() OVER w = 1 THEN e.database_name IS NULL ELSE {_CHANGED} END AS opens
  FROM accepted a LEFT JOIN equal_keys e USING (database_name, schema_name, table_name)
  WINDOW w AS (PARTITION BY database_name, schema_name, table_name ORDER BY last_analyzed_at)
),
versions AS (
  SELECT {HISTORY_PAYLOAD_SQL},
    last_analyzed_at AS valid_from,
    lead(last_analyzed_at) OVER (
      PARTITION BY database_name, schema_name, table_name ORDER BY last_analyzed_at) AS valid_to
  FROM seq WHERE opens
),
first_new AS (
  SELECT database_name, schema_name, table_name, min(valid_from) AS first_new FROM versions
  GROUP BY ALL
),
old_open AS (
  SELECT o.* EXCLUDE (valid_to),
    CASE WHEN f.database_name IS NULL THEN NULL
         WHEN NOT ({" AND ".join(f"o.{c} IS NOT DISTINCT FROM f.{c}" for c in _TRACKED_LIST)})
           THEN f.last_analyzed_at
         ELSE n.first_new END AS valid_to
  FROM stored_open o
  LEFT JOIN firsts f USING (database_name, schema_name, table_name)
  LEFT JOIN first_new n USING (database_name, schema_name, table_name)
),
last_rows AS (
  SELECT {STAGED_COLUMNS_SQL} FROM (
    SELECT *, row_number() OVER (
      PARTITION BY database_name, schema_name, table_name ORDER BY last_analyzed_at DESC) AS rn
    FROM accepted)
  WHERE rn = 1
)"""


_RESUME_CTES = _resume_ctes(_gate_ctes(_MARK))

# The current table after catching up on pending batches from the stored state.
RESUMED_CURRENT_SQL = f"""
WITH {_RESUME_CTES}
SELECT {STAGED_COLUMNS_SQL} FROM state_current c
WHERE NOT EXISTS (
  SELECT 1 FROM last_rows l
  WHERE l.database_name = c.database_name AND l.schema_name = c.schema_name AND l.table_name = c.table_name)
UNION ALL
SELECT {STAGED_COLUMNS_SQL} FROM last_rows
"""

# The history after catching up on pending batches from the stored state.
RESUMED_HISTORY_SQL = f"""
WITH {_RESUME_CTES}
SELECT * FROM state_history WHERE valid_to IS NOT NULL
UNION ALL
SELECT {HISTORY_PAYLOAD_SQL}, scd_id, updated_at, valid_from, valid_to FROM old_open
UNION ALL
SELECT {HISTORY_PAYLOAD_SQL}, {_SCD_ID} AS scd_id, valid_from AS updated_at, valid_from, valid_to
FROM versions
"""

_ALLOWED = '"schema" IN (SELECT schema_name FROM monitored_schemas)'
_FIRST_BATCH = "mock_id = (SELECT min(mock_id) FROM stat_feed)"
_STAGED_ALL = f"SELECT {_STAGED_SELECT}, mock_created_at AS last_analyzed_at FROM stat_feed"

# One staged feed batch: the smallest batch id, monitored schemas only.
STAGED_FIRST_BATCH_SQL = f"{_STAGED_ALL} WHERE {_ALLOWED} AND {_FIRST_BATCH}"

# Every feed row cast and renamed (no filter, no time column).
NORMALIZED_FEED_SQL = f"SELECT {_STAGED_SELECT} FROM stat_feed"

# Every feed row's names and batch with its observation time.
OBSERVED_AT_SQL = 'SELECT "database", "schema", "table", mock_id, mock_created_at AS last_analyzed_at FROM stat_feed'

# Feed rows of monitored schemas, unchanged.
MONITORED_FEED_SQL = f"SELECT * FROM stat_feed WHERE {_ALLOWED}"

# The rows of the largest batch.
LARGEST_BATCH_SQL = "SELECT * FROM stat_feed WHERE mock_id = (SELECT max(mock_id) FROM stat_feed)"

# Staged rows of all batches strictly after the stored mark (all timed rows when no mark).
AFTER_MARK_SQL = f"""
SELECT * FROM ({_STAGED_ALL} WHERE {_ALLOWED})
WHERE last_analyzed_at IS NOT NULL
  AND (({_MARK}) IS NULL OR last_analyzed_at > ({_MARK}))
"""

# The stored current table narrowed to the history payload.
PROJECTED_HISTORY_SQL = f"SELECT {HISTORY_PAYLOAD_SQL} FROM state_current"

# The stored current table upserted with the first staged batch (every incoming row kept).
UPSERTED_FIRST_BATCH_SQL = f"""
WITH incoming AS ({STAGED_FIRST_BATCH_SQL})
SELECT {STAGED_COLUMNS_SQL} FROM state_current c
WHERE NOT EXISTS (
  SELECT 1 FROM incoming i
  WHERE i.database_name = c.database_name AND i.schema_name = c.schema_name AND i.table_name = c.table_name)
UNION ALL
SELECT {STAGED_COLUMNS_SQL} FROM incoming
"""

# Each row of the first staged batch labelled against the stored open versions.
FIRST_BATCH_CHANGES_SQL = f"""
WITH incoming AS ({STAGED_FIRST_BATCH_SQL}),
opened AS (SELECT * FROM state_history WHERE valid_to IS NULL)
SELECT database_name, schema_name, table_name, last_analyzed_at,
  CASE
    WHEN EXISTS (SELECT 1 FROM opened o
                 WHERE o.database_name = i.database_name AND o.schema_name = i.schema_name
                   AND o.table_name = i.table_name
                   AND {" AND ".join(f"o.{c} IS NOT DISTINCT FROM i.{c}" for c in _TRACKED_LIST)})
      THEN 'unchanged'
    WHEN EXISTS (SELECT 1 FROM opened o
                 WHERE o.database_name = i.database_name AND o.schema_name = i.schema_name
                   AND o.table_name = i.table_name)
      THEN 'changed'
    ELSE 'new' END AS change
FROM incoming i
"""

_FIRST_BATCH_ACCEPTED = f"""
accepted AS (SELECT * FROM deduped WHERE {_FIRST_BATCH})"""

# The stored history with the first batch (one reading per key) applied at its observation times.
FIRST_BATCH_SCD2_SQL = f"""
WITH {_resume_ctes(_FIRST_BATCH_ACCEPTED)}
SELECT * FROM state_history WHERE valid_to IS NOT NULL
UNION ALL
SELECT {HISTORY_PAYLOAD_SQL}, scd_id, updated_at, valid_from, valid_to FROM old_open
UNION ALL
SELECT {HISTORY_PAYLOAD_SQL}, {_SCD_ID} AS scd_id, valid_from AS updated_at, valid_from, valid_to
FROM versions
"""

_FIRST_PENDING_ACCEPTED = f"""
pending AS (
  SELECT mock_id, min(mock_created_at) AS first_created_at FROM stat_feed
  WHERE mock_id IN (SELECT mock_id FROM good WHERE ({_MARK}) IS NULL OR last_analyzed_at > ({_MARK}))
  GROUP BY mock_id
),
chosen AS (SELECT mock_id FROM pending ORDER BY first_created_at NULLS LAST, mock_id LIMIT 1),
accepted AS (
  SELECT * FROM deduped
  WHERE mock_id = (SELECT mock_id FROM chosen)
    AND (({_MARK}) IS NULL OR last_analyzed_at > ({_MARK}))
)"""

_REFRESH_CTES = _resume_ctes(_FIRST_PENDING_ACCEPTED)

# The current table after one refresh cycle on the earliest pending batch.
REFRESHED_CURRENT_SQL = f"""
WITH {_REFRESH_CTES}
SELECT {STAGED_COLUMNS_SQL} FROM state_current c
WHERE NOT EXISTS (
  SELECT 1 FROM last_rows l
  WHERE l.database_name = c.database_name AND l.schema_name = c.schema_name AND l.table_name = c.table_name)
UNION ALL
SELECT {STAGED_COLUMNS_SQL} FROM last_rows
"""

# The history after one refresh cycle on the earliest pending batch.
REFRESHED_HISTORY_SQL = f"""
WITH {_REFRESH_CTES}
SELECT * FROM state_history WHERE valid_to IS NOT NULL
UNION ALL
SELECT {HISTORY_PAYLOAD_SQL}, scd_id, updated_at, valid_from, valid_to FROM old_open
UNION ALL
SELECT {HISTORY_PAYLOAD_SQL}, {_SCD_ID} AS scd_id, valid_from AS updated_at, valid_from, valid_to
FROM versions
"""

# Distinct name triples of the feed with their no-separator entity key.
ENTITY_KEYS_SQL = 'SELECT DISTINCT "database", "schema", "table", "database" || "schema" || "table" AS entity_key FROM stat_feed'

FEED_SQL = "SELECT * FROM stat_feed"
STATE_CURRENT_SQL = "SELECT * FROM state_current"
CATALOG_SQL = "SELECT * FROM table_catalog"

# Catalogue entries with every name part present and non-empty.
COMPLETE_CATALOG_SQL = """
SELECT * FROM table_catalog
WHERE "database" IS NOT NULL AND "schema" IS NOT NULL AND "table" IS NOT NULL
  AND length("database") > 0 AND length("schema") > 0 AND length("table") > 0
"""

# Every batch with its earliest collection time and its processing position.
BATCHES_SQL = """
SELECT mock_id, first_created_at,
  CAST(row_number() OVER (ORDER BY first_created_at NULLS LAST, mock_id) AS INTEGER) AS position
FROM (SELECT mock_id, min(mock_created_at) AS first_created_at FROM stat_feed GROUP BY mock_id)
"""

# Batches with rows after the stored mark, by their earliest such row.
PENDING_BATCHES_SQL = f"""
SELECT mock_id, first_created_at,
  CAST(row_number() OVER (ORDER BY first_created_at NULLS LAST, mock_id) AS INTEGER) AS position
FROM (
  SELECT mock_id, min(mock_created_at) AS first_created_at FROM stat_feed
  WHERE ({_MARK}) IS NULL OR mock_created_at > ({_MARK})
  GROUP BY mock_id)
"""

# The stored high-water mark.
MARK_SQL = "SELECT max(last_analyzed_at) AS mark FROM state_current"

# One staged reading per table and batch by the tie rule.
DEDUPED_READINGS_SQL = f"""
WITH {STAGED_FEED_CTE}
SELECT {STAGED_COLUMNS_SQL}, mock_id AS batch_id FROM deduped
"""

_REPLAY = f"WITH {REPLAY_CTES}"

# The ten largest current tables per schema.
TOP_LARGEST_TABLES_SQL = f"""
{_REPLAY}
SELECT schema_name, CAST(rk AS INTEGER) AS rank, database_name, table_name, table_size_mb FROM (
  SELECT *, row_number() OVER (PARTITION BY schema_name
    ORDER BY table_size_mb DESC NULLS LAST, database_name, table_name) AS rk
  FROM current_rows)
WHERE rk <= 10
"""

# Totals per database and schema of the current table.
SCHEMA_SIZE_ROLLUP_SQL = f"""
{_REPLAY}
SELECT database_name, schema_name, count(*) AS tables, CAST(sum(table_size_mb) AS BIGINT) AS total_size_mb,
  CAST(sum(table_rows_estimate) AS BIGINT) AS total_rows_estimate, max(table_size_mb) AS max_size_mb
FROM current_rows GROUP BY database_name, schema_name
"""

# Totals per allow-list group with a grand total (NULL group).
GROUP_SIZE_ROLLUP_SQL = f"""
{_REPLAY},
j AS (SELECT g.group_name, c.schema_name, c.table_size_mb FROM current_rows c
      JOIN (SELECT DISTINCT group_name, schema_name FROM monitored_schemas) g USING (schema_name))
SELECT group_name, count(DISTINCT schema_name) AS schemas, count(*) AS tables,
  CAST(sum(table_size_mb) AS BIGINT) AS total_size_mb FROM j GROUP BY group_name
UNION ALL
SELECT NULL, count(DISTINCT schema_name), count(*), CAST(sum(table_size_mb) AS BIGINT) FROM j
"""

# Current tables worth a sort vacuum.
VACUUM_CANDIDATES_SQL = f"""
{_REPLAY}
SELECT database_name, schema_name, table_name, table_size_mb, table_unsorted_percent,
  CAST(CAST(table_size_mb AS DECIMAL(20,0)) * table_unsorted_percent / 100 AS DECIMAL(38,4)) AS unsorted_mb
FROM current_rows WHERE table_unsorted_percent >= 20.00 AND table_size_mb >= 100
"""

# Current tables with row skew above 4.
SKEW_ALERT_SQL = f"""
{_REPLAY}
SELECT database_name, schema_name, table_name, table_dist_style, table_skew_rows, table_size_mb
FROM current_rows WHERE table_skew_rows > 4.00
"""

# Current tables whose statistics staleness is above 10.
STALE_STATS_ALERT_SQL = f"""
{_REPLAY}
SELECT database_name, schema_name, table_name, table_statistics_freshness, last_analyzed_at
FROM current_rows WHERE table_statistics_freshness > 10.00
"""

# Size growth per day from each table's first to its open version.
SIZE_GROWTH_RATE_SQL = f"""
{_REPLAY},
fl AS (
  SELECT database_name, schema_name, table_name,
    arg_min_null(table_size_mb, valid_from) AS first_size_mb, min(valid_from) AS f_at,
    arg_max_null(table_size_mb, valid_from) FILTER (WHERE valid_to IS NULL) AS latest_size_mb,
    max(valid_from) FILTER (WHERE valid_to IS NULL) AS l_at
  FROM history GROUP BY ALL)
SELECT database_name, schema_name, table_name, first_size_mb, latest_size_mb,
  (epoch_us(l_at) - epoch_us(f_at)) / 1e6 / 86400.0 AS days,
  CASE WHEN epoch_us(l_at) <> epoch_us(f_at) AND first_size_mb IS NOT NULL AND latest_size_mb IS NOT NULL
       THEN (latest_size_mb - first_size_mb) / ((epoch_us(l_at) - epoch_us(f_at)) / 1e6 / 86400.0) END AS mb_per_day
FROM fl
"""

# Accepted tables and total size per schema and batch.
SCHEMA_SIZE_BY_BATCH_SQL = f"""
{_REPLAY}
SELECT schema_name, mock_id, max(last_analyzed_at) AS batch_time, count(*) AS tables,
  CAST(sum(table_size_mb) AS BIGINT) AS total_size_mb
FROM accepted GROUP BY schema_name, mock_id
"""

# Per database and batch: tables, size and capacity share, one reading per table.
CAPACITY_BY_BATCH_SQL = """
WITH best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY "database", "schema", "table", mock_id ORDER BY
      mock_created_at DESC NULLS LAST, table_id DESC NULLS LAST, stats_off DESC NULLS LAST,
      vacuum_sort_benefit DESC NULLS LAST, create_time DESC NULLS LAST, size DESC NULLS LAST,
      pct_used DESC NULLS LAST, estimated_visible_rows DESC NULLS LAST, unsorted DESC NULLS LAST,
      skew_rows DESC NULLS LAST, max_varchar DESC NULLS LAST, diststyle DESC NULLS LAST,
      sortkey_num DESC NULLS LAST, sortkey1 DESC NULLS LAST, sortkey1_enc DESC NULLS LAST,
      skew_sortkey1 DESC NULLS LAST) AS rn
    FROM stat_feed WHERE "database" IS NOT NULL AND "schema" IS NOT NULL AND "table" IS NOT NULL)
  WHERE rn = 1)
SELECT "database", mock_id, count(*) AS tables, CAST(sum(size) AS BIGINT) AS total_size_mb,
  CAST(sum(pct_used) AS DECIMAL(20,4)) AS total_pct_used
FROM best GROUP BY "database", mock_id
"""

_RISK_PARTS = """
  SELECT "database", "schema", "table", mock_id, risk_event,
    string_split(risk_event, '|') AS parts
  FROM stat_feed WHERE risk_event IS NOT NULL"""

# Risk events of the feed parsed into type, number, time and message.
RISK_EVENT_PARSE_SQL = f"""
WITH p AS ({_RISK_PARTS})
SELECT "database", "schema", "table", mock_id,
  parts[1] AS risk_type,
  TRY_CAST(parts[2] AS BIGINT) AS risk_number,
  CASE WHEN regexp_full_match(parts[3], '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
       THEN TRY_CAST(parts[3] AS TIMESTAMP) END AS risk_at,
  CASE WHEN len(parts) >= 4 THEN array_to_string(parts[4:], '|') END AS message
FROM p
"""

# Distinct risk events and tables per type and day.
RISK_EVENTS_BY_TYPE_SQL = f"""
WITH e AS (SELECT DISTINCT "database", "schema", "table", risk_type, risk_number, risk_at
           FROM ({RISK_EVENT_PARSE_SQL}) WHERE risk_type IS NOT NULL AND risk_at IS NOT NULL),
t AS (SELECT risk_type, CAST(risk_at AS DATE) AS day, "database", "schema", "table", count(*) AS n
      FROM e GROUP BY ALL)
SELECT risk_type, day, CAST(sum(n) AS BIGINT) AS events, count(*) AS tables FROM t GROUP BY risk_type, day
"""

# Per batch: time, rows, late rows and rows without a time.
LATE_ROWS_REPORT_SQL = """
WITH b AS (SELECT mock_id, max(mock_created_at) AS batch_time FROM stat_feed GROUP BY mock_id)
SELECT f.mock_id, b.batch_time, count(*) AS rows,
  count(*) FILTER (WHERE f.mock_created_at < b.batch_time) AS late_rows,
  count(*) FILTER (WHERE f.mock_created_at IS NULL) AS null_time_rows
FROM stat_feed f JOIN b USING (mock_id) GROUP BY f.mock_id, b.batch_time
"""

_ALL_FEED = (
    '"database", "schema", table_id, "table", encoded, diststyle, sortkey1, max_varchar, sortkey1_enc, '
    "sortkey_num, size, pct_used, empty, unsorted, stats_off, tbl_rows, skew_sortkey1, skew_rows, "
    "estimated_visible_rows, risk_event, vacuum_sort_benefit, create_time, mock_id, mock_created_at"
)

# Tables reported more than once in a batch with their number of distinct readings.
DUPLICATE_OBSERVATIONS_SQL = f"""
WITH r AS (SELECT {_ALL_FEED}, count(*) AS n FROM stat_feed GROUP BY ALL)
SELECT "database", "schema", "table", mock_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_readings
FROM r GROUP BY "database", "schema", "table", mock_id HAVING sum(n) > 1
"""

# Identical feed rows delivered at least twice.
EXACT_REPEAT_ROWS_SQL = f"""
SELECT {_ALL_FEED}, count(*) AS copies FROM stat_feed GROUP BY ALL HAVING count(*) >= 2
"""

# Raw schemas outside the allow-list with a cleaned match.
UNMONITORED_SCHEMAS_SQL = """
WITH o AS (SELECT * FROM stat_feed WHERE "schema" IS NULL OR "schema" NOT IN (SELECT schema_name FROM monitored_schemas)),
p AS (SELECT "schema", "database", "table", count(*) AS n FROM o GROUP BY ALL)
SELECT "schema", CAST(sum(n) AS BIGINT) AS rows, count(*) AS tables,
  CASE WHEN lower(trim("schema")) IN (SELECT schema_name FROM monitored_schemas) THEN lower(trim("schema")) END
    AS cleaned_match
FROM p GROUP BY "schema"
"""

# Failing feed rows with every failed rule.
FEED_VALIDATION_SQL = f"""
WITH b AS (SELECT mock_id, max(mock_created_at) AS bt FROM stat_feed GROUP BY mock_id),
r AS (
  SELECT f.*, b.bt,
    row_number() OVER (PARTITION BY {", ".join(f"f.{c}" for c in _ALL_FEED.replace('"', '').split(", "))}) AS copy_no
  FROM stat_feed f LEFT JOIN b USING (mock_id)),
v AS (
  SELECT "database", "schema", "table", mock_id, mock_created_at,
    list_filter([
      CASE WHEN mock_created_at < bt THEN 'late' END,
      CASE WHEN length("database") > 255 OR length("schema") > 255 OR length("table") > 255 THEN 'long_name' END,
      CASE WHEN "database" IS NULL OR "schema" IS NULL OR "table" IS NULL THEN 'null_name' END,
      CASE WHEN mock_created_at IS NULL THEN 'null_time' END,
      CASE WHEN copy_no > 1 THEN 'repeat' END,
      CASE WHEN coalesce("schema" NOT IN (SELECT schema_name FROM monitored_schemas), TRUE)
            AND lower(trim("schema")) IN (SELECT schema_name FROM monitored_schemas) THEN 'schema_spelling' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM r)
SELECT * FROM v WHERE len(reasons) > 0
"""

# Monitored entity keys shared by several distinct name triples.
KEY_COLLISIONS_SQL = f"""
WITH t AS (SELECT DISTINCT database_name, schema_name, table_name FROM ({_STAGED_ALL} WHERE {_ALLOWED})
           WHERE database_name IS NOT NULL AND schema_name IS NOT NULL AND table_name IS NOT NULL)
SELECT database_name || schema_name || table_name AS entity_key, count(*) AS triples
FROM t GROUP BY 1 HAVING count(*) >= 2
"""

# The complete catalogue against the tables observed in the feed.
CATALOG_COVERAGE_SQL = f"""
WITH c AS (SELECT "database", "schema", "table", count(*) AS catalog_entries FROM ({COMPLETE_CATALOG_SQL}) GROUP BY ALL),
f AS (SELECT "database", "schema", "table", count(*) AS feed_rows FROM stat_feed
      WHERE "database" IS NOT NULL AND "schema" IS NOT NULL AND "table" IS NOT NULL GROUP BY ALL)
SELECT coalesce(c."database", f."database") AS "database", coalesce(c."schema", f."schema") AS "schema",
  coalesce(c."table", f."table") AS "table",
  CASE WHEN c.catalog_entries IS NOT NULL AND f.feed_rows IS NOT NULL THEN 'both'
       WHEN c.catalog_entries IS NOT NULL THEN 'catalog_only' ELSE 'feed_only' END AS status,
  coalesce(c.catalog_entries, 0) AS catalog_entries, coalesce(f.feed_rows, 0) AS feed_rows
FROM c FULL OUTER JOIN f ON c."database" = f."database" AND c."schema" = f."schema" AND c."table" = f."table"
"""

# Per batch: monitored catalogue tables expected, observed, missing and coverage.
BATCH_COMPLETENESS_SQL = f"""
WITH e AS (SELECT DISTINCT "database", "schema", "table" FROM ({COMPLETE_CATALOG_SQL}) WHERE {_ALLOWED}),
n AS (SELECT count(*) AS expected FROM e),
o AS (SELECT mock_id, count(*) AS observed FROM (
        SELECT DISTINCT f."database", f."schema", f."table", f.mock_id FROM stat_feed f
        JOIN e ON f."database" = e."database" AND f."schema" = e."schema" AND f."table" = e."table")
      GROUP BY mock_id),
b AS (SELECT DISTINCT mock_id FROM stat_feed)
SELECT b.mock_id, n.expected, coalesce(o.observed, 0) AS observed, n.expected - coalesce(o.observed, 0) AS missing,
  CASE WHEN n.expected > 0 THEN coalesce(o.observed, 0) / n.expected END AS coverage
FROM b CROSS JOIN n LEFT JOIN o USING (mock_id)
"""

# Problems of the stored history per key.
HISTORY_INTEGRITY_CHECK_SQL = """
WITH s AS (
  SELECT database_name, schema_name, table_name, valid_from AS vf, valid_to AS vt,
    row_number() OVER w > 1 AS has_prev, lag(valid_to) OVER w AS prev_end, lead(valid_from) OVER w AS next_start
  FROM state_history
  WINDOW w AS (PARTITION BY database_name, schema_name, table_name ORDER BY valid_from, valid_to NULLS LAST, scd_id)),
a AS (
  SELECT database_name, schema_name, table_name, count(*) AS versions,
    count(*) FILTER (WHERE vt IS NULL) AS open_n,
    bool_or(coalesce(vt <= vf, FALSE)) AS empty_i,
    bool_or(coalesce(has_prev AND (prev_end IS NULL OR vf < prev_end), FALSE)) AS overlap_i,
    bool_or(coalesce(vt IS NOT NULL AND next_start IS NOT NULL AND vt <> next_start, FALSE)) AS gap_i
  FROM s GROUP BY ALL)
SELECT database_name, schema_name, table_name, 'open_count' AS problem, versions FROM a WHERE open_n <> 1
UNION ALL SELECT database_name, schema_name, table_name, 'empty_interval', versions FROM a WHERE empty_i
UNION ALL SELECT database_name, schema_name, table_name, 'overlap', versions FROM a WHERE overlap_i
UNION ALL SELECT database_name, schema_name, table_name, 'gap', versions FROM a WHERE gap_i
"""

# Keys whose current rows, open versions and matching open versions disagree.
CURRENT_HISTORY_CONSISTENCY_SQL = f"""
WITH o AS (SELECT * FROM state_history WHERE valid_to IS NULL),
om AS (
  SELECT o.database_name, o.schema_name, o.table_name,
    CASE WHEN EXISTS (SELECT 1 FROM state_current c WHERE
      c.database_name IS NOT DISTINCT FROM o.database_name AND c.schema_name IS NOT DISTINCT FROM o.schema_name
      AND c.table_name IS NOT DISTINCT FROM o.table_name
      AND {" AND ".join(f"c.{c} IS NOT DISTINCT FROM o.{c}" for c in _TRACKED_LIST)}) THEN 1 ELSE 0 END AS m
  FROM o),
u AS (
  SELECT database_name, schema_name, table_name, 0 AS cur, 1 AS opn, m FROM om
  UNION ALL SELECT database_name, schema_name, table_name, 1, 0, 0 FROM state_current)
SELECT database_name, schema_name, table_name, CAST(sum(cur) AS BIGINT) AS current_rows,
  CAST(sum(opn) AS BIGINT) AS open_versions, CAST(sum(m) AS BIGINT) AS matched
FROM u GROUP BY ALL
HAVING sum(cur) <> sum(opn) OR sum(opn) <> sum(m)
"""

# Versions valid at 2026-09-11 00:00:00.
HISTORY_AS_OF_SQL = f"""
{_REPLAY}
SELECT * FROM history WHERE valid_from <= TIMESTAMP '2026-09-11 00:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2026-09-11 00:00:00')
"""

# One row per table and day with the state at the end of the day.
HISTORY_DAILY_CALENDAR_SQL = f"""
{_REPLAY},
last_day AS (SELECT CAST(max(valid_from) AS DATE) AS d FROM history),
spans AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY database_name, schema_name, table_name ORDER BY valid_from) AS nxt
  FROM history),
days AS (
  SELECT s.*, CAST(unnest(generate_series(CAST(s.valid_from AS DATE),
      CASE WHEN s.nxt IS NULL THEN (SELECT d FROM last_day) ELSE CAST(s.nxt AS DATE) - 1 END,
      INTERVAL 1 DAY)) AS DATE) AS day
  FROM spans s
  WHERE CAST(s.valid_from AS DATE) <= CASE WHEN s.nxt IS NULL THEN (SELECT d FROM last_day) ELSE CAST(s.nxt AS DATE) - 1 END)
SELECT database_name, schema_name, table_name, day, table_id, table_size_mb, table_rows_estimate, valid_from FROM days
"""

_PAIRS = f"""
pairs AS (
  SELECT h.*, row_number() OVER w > 1 AS has_prev,
    {", ".join(f"lag({c}) OVER w AS prev_{c}" for c in _TRACKED_LIST)}
  FROM history h
  WINDOW w AS (PARTITION BY database_name, schema_name, table_name ORDER BY valid_from))"""

# Each version change with the changed tracked columns and a re-creation flag.
CHANGE_EVENTS_SQL = f"""
{_REPLAY},
{_PAIRS}
SELECT database_name, schema_name, table_name, valid_from,
  list_filter([{", ".join(f"CASE WHEN {c} IS DISTINCT FROM prev_{c} THEN '{c}' END" for c in _TRACKED_LIST)}],
              lambda x: x IS NOT NULL) AS changed_columns,
  table_id IS DISTINCT FROM prev_table_id AS recreated
FROM pairs WHERE has_prev
"""

# Changes per schema and tracked column.
CHANGE_COUNTS_BY_COLUMN_SQL = f"""
WITH ev AS ({CHANGE_EVENTS_SQL})
SELECT schema_name, column_name, count(*) AS changes
FROM (SELECT schema_name, unnest(changed_columns) AS column_name FROM ev)
GROUP BY ALL
"""

# Versions whose table id differs from the previous version's.
RECREATED_TABLES_SQL = f"""
{_REPLAY},
{_PAIRS}
SELECT database_name, schema_name, table_name, valid_from AS recreated_at, prev_table_id AS old_table_id,
  table_id AS new_table_id, prev_table_created_at AS old_created_at, table_created_at AS new_created_at
FROM pairs WHERE has_prev AND table_id IS DISTINCT FROM prev_table_id
"""

# Changes of distribution style between consecutive versions.
DIST_STYLE_CHANGES_SQL = f"""
{_REPLAY},
{_PAIRS}
SELECT database_name, schema_name, table_name, valid_from AS changed_at, prev_table_dist_style AS old_style,
  table_dist_style AS new_style
FROM pairs WHERE has_prev AND table_dist_style IS DISTINCT FROM prev_table_dist_style
"""

# First and last observation, versions and re-creations per table.
TABLE_LIFECYCLE_SQL = f"""
{_REPLAY},
{_PAIRS},
a AS (SELECT database_name, schema_name, table_name, min(valid_from) AS first_seen, count(*) AS versions,
        count(*) FILTER (WHERE has_prev AND table_id IS DISTINCT FROM prev_table_id) AS recreations
      FROM pairs GROUP BY ALL)
SELECT a.database_name, a.schema_name, a.table_name, a.first_seen, c.last_analyzed_at AS last_seen,
  a.versions, a.recreations
FROM a LEFT JOIN current_rows c USING (database_name, schema_name, table_name)
"""

# Versions, closed versions and closed durations per table.
VERSION_DURATIONS_SQL = f"""
{_REPLAY}
SELECT database_name, schema_name, table_name, count(*) AS versions, count(valid_to) AS closed_versions,
  CASE WHEN count(valid_to) > 0
       THEN CAST(sum(epoch_us(valid_to) - epoch_us(valid_from)) AS DOUBLE) / CAST(count(valid_to) AS DOUBLE) / 1e6
  END AS mean_closed_seconds,
  CAST(floor(max(epoch_us(valid_to) - epoch_us(valid_from)) / 1e6) AS BIGINT) AS max_closed_seconds
FROM history GROUP BY ALL
"""

# Tables added or changed between 2026-09-05 and 2026-09-15.
CHANGED_BETWEEN_SQL = f"""
{_REPLAY},
v1 AS (SELECT * FROM history WHERE valid_from <= TIMESTAMP '2026-09-05 00:00:00'
       AND (valid_to IS NULL OR valid_to > TIMESTAMP '2026-09-05 00:00:00')),
v2 AS (SELECT * FROM history WHERE valid_from <= TIMESTAMP '2026-09-15 00:00:00'
       AND (valid_to IS NULL OR valid_to > TIMESTAMP '2026-09-15 00:00:00'))
SELECT v2.database_name, v2.schema_name, v2.table_name,
  CASE WHEN v1.valid_from IS NULL THEN 'added' ELSE 'changed' END AS status,
  v1.table_size_mb AS size_t1, v2.table_size_mb AS size_t2, v2.table_size_mb - v1.table_size_mb AS delta_mb
FROM v2 LEFT JOIN v1 USING (database_name, schema_name, table_name)
WHERE v1.valid_from IS NULL OR v1.valid_from <> v2.valid_from
"""

# Current tables missing from at least three batches after their last reading.
DROPPED_TABLES_SQL = f"""
{_REPLAY},
bt AS (SELECT mock_id, max(mock_created_at) AS t FROM stat_feed GROUP BY mock_id)
SELECT c.database_name, c.schema_name, c.table_name, c.last_analyzed_at,
  (SELECT count(*) FROM bt WHERE bt.t > c.last_analyzed_at) AS missed_batches
FROM current_rows c
WHERE (SELECT count(*) FROM bt WHERE bt.t > c.last_analyzed_at) >= 3
"""

# Size jumps beyond three sample deviations of a table's log size steps.
SIZE_ANOMALIES_SQL = f"""
{_REPLAY},
s AS (
  SELECT database_name, schema_name, table_name, last_analyzed_at, table_size_mb,
    lag(table_size_mb) OVER (PARTITION BY database_name, schema_name, table_name ORDER BY last_analyzed_at)
      AS previous_size_mb
  FROM accepted),
st AS (SELECT *, CASE WHEN previous_size_mb > 0 AND table_size_mb > 0
                      THEN ln(table_size_mb) - ln(previous_size_mb) END AS step FROM s),
k AS (SELECT *, count(step) OVER p AS n, stddev_samp(step) OVER p AS sd FROM st
      WINDOW p AS (PARTITION BY database_name, schema_name, table_name))
SELECT database_name, schema_name, table_name, last_analyzed_at, previous_size_mb, table_size_mb, step / sd AS z
FROM k WHERE n >= 10 AND sd > 0 AND abs(step) > 3 * sd
"""

# Each distinct monitored risk event with the table version valid at its time.
RISK_EVENTS_WITH_TABLE_STATE_SQL = f"""
{_REPLAY},
ev AS (
  SELECT DISTINCT substring("database", 1, 255) AS database_name, substring("schema", 1, 255) AS schema_name,
    substring("table", 1, 255) AS table_name, risk_type, risk_number, risk_at
  FROM ({RISK_EVENT_PARSE_SQL}) WHERE {_ALLOWED})
SELECT e.database_name, e.schema_name, e.table_name, e.risk_type, e.risk_number, e.risk_at,
  h.table_id, h.table_size_mb, h.valid_from
FROM ev e LEFT JOIN history h
  ON h.database_name = e.database_name AND h.schema_name = e.schema_name AND h.table_name = e.table_name
  AND h.valid_from <= e.risk_at AND (h.valid_to IS NULL OR e.risk_at < h.valid_to)
"""

# The history with every reading at its own time, whatever its batch.
BACKFILLED_HISTORY_SQL = f"""
WITH {STAGED_FEED_CTE},
accepted AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY database_name, schema_name, table_name, last_analyzed_at ORDER BY {_TIE_ORDER}) AS rn
    FROM good)
  WHERE rn = 1
),
{_FROM_EMPTY_HISTORY_CTES}
SELECT {HISTORY_PAYLOAD_SQL}, {_SCD_ID} AS scd_id, valid_from AS updated_at, valid_from, valid_to
FROM versions
"""

# Tables whose row count has stood still for longer than between any two loads.
OVERDUE_LOADS_SQL = f"""
{_REPLAY},
counts AS (
  SELECT database_name, schema_name, table_name, valid_from AS loaded_at, row_number() OVER w AS n,
    table_rows_estimate IS DISTINCT FROM lag(table_rows_estimate) OVER w AS differs
  FROM history WINDOW w AS (PARTITION BY database_name, schema_name, table_name ORDER BY valid_from)
),
pauses AS (
  SELECT *, date_diff('microsecond', lag(loaded_at) OVER (
    PARTITION BY database_name, schema_name, table_name ORDER BY loaded_at), loaded_at) AS pause
  FROM counts WHERE n > 1 AND differs
),
rhythm AS (
  SELECT database_name, schema_name, table_name, count(*) AS loads, max(loaded_at) AS last_load_at, max(pause) AS longest
  FROM pauses GROUP BY ALL
)
SELECT * EXCLUDE (silent, longest), silent // 1000000 AS silent_seconds, longest // 1000000 AS longest_pause_seconds
FROM (
  SELECT r.*, date_diff('microsecond', r.last_load_at, c.last_analyzed_at) AS silent
  FROM rhythm r JOIN current_rows c USING (database_name, schema_name, table_name))
WHERE loads > 5 AND silent > longest
"""

# Megabyte-hours per schema and day.
STORAGE_USAGE_BY_DAY_SQL = f"""
{_REPLAY},
held AS (
  SELECT h.database_name, h.schema_name, h.table_name, coalesce(h.table_size_mb, 0) AS size,
    h.valid_from AS start, coalesce(h.valid_to, c.last_analyzed_at) AS stop
  FROM history h JOIN current_rows c USING (database_name, schema_name, table_name)
),
days AS (
  SELECT *, unnest(generate_series(date_trunc('day', start)::TIMESTAMP, stop, INTERVAL 1 DAY)) AS midnight FROM held
),
pieces AS (
  SELECT *, date_diff('microsecond', greatest(start, midnight), least(stop, midnight + INTERVAL 1 DAY)) AS micros
  FROM days
)
SELECT database_name, schema_name, CAST(midnight AS DATE) AS day, count(DISTINCT table_name) AS tables,
  CAST(sum(size::HUGEINT * micros) AS DOUBLE) / 3.6e9 AS mb_hours
FROM pieces WHERE micros > 0 GROUP BY ALL
"""

# Tables with at least one percent of all feed rows.
HEAVY_KEYS_SQL = """
SELECT "database", "schema", "table", count(*) AS rows FROM stat_feed GROUP BY ALL
HAVING count(*) >= 0.01 * (SELECT count(*) FROM stat_feed)
"""

# Feed rows and distinct (database, table) pairs per UTC day and raw schema.
DAILY_SCHEMA_COUNTS_SQL = """
WITH p AS (
  SELECT CAST(mock_created_at AS DATE) AS day, "schema", "database", "table", count(*) AS n
  FROM stat_feed WHERE mock_created_at IS NOT NULL GROUP BY ALL)
SELECT day, "schema", CAST(sum(n) AS BIGINT) AS rows, count(*) AS tables FROM p GROUP BY day, "schema"
"""

# Versions opened per schema and ISO week.
SCHEMA_CHURN_BY_WEEK_SQL = f"""
{_REPLAY},
{_PAIRS}
SELECT schema_name, CAST(date_trunc('week', valid_from) AS DATE) AS week_start, count(*) AS versions,
  count(*) FILTER (WHERE NOT has_prev) AS first_versions,
  count(DISTINCT (database_name, table_name)) AS tables
FROM pairs GROUP BY ALL
"""

# Drops of the unsorted share by 20 points or more between versions of one table id.
STALE_THEN_VACUUMED_SQL = f"""
{_REPLAY},
{_PAIRS}
SELECT database_name, schema_name, table_name, valid_from AS vacuumed_at,
  prev_table_unsorted_percent AS unsorted_before, table_unsorted_percent AS unsorted_after,
  prev_table_size_mb AS size_before_mb, table_size_mb AS size_after_mb
FROM pairs
WHERE has_prev AND table_id IS NOT DISTINCT FROM prev_table_id
  AND prev_table_unsorted_percent - table_unsorted_percent >= 20
"""

# Size changes per schema, day and cause.
SIZE_CHANGE_CAUSES_SQL = f"""
{_REPLAY},
{_PAIRS},
changes AS (
  SELECT schema_name, CAST(valid_from AS DATE) AS day, has_prev, table_id IS DISTINCT FROM prev_table_id AS other_id,
    coalesce(table_size_mb, 0) - coalesce(prev_table_size_mb, 0) AS change
  FROM pairs
),
causes AS (
  SELECT *, CASE WHEN NOT has_prev THEN 'new' WHEN other_id THEN 'recreated'
    WHEN change > 0 THEN 'grown' WHEN change < 0 THEN 'shrunk' END AS cause
  FROM changes
)
SELECT schema_name, day, cause, count(*) AS versions, CAST(sum(change) AS BIGINT) AS change_mb
FROM causes WHERE cause IS NOT NULL GROUP BY schema_name, day, cause
"""

# Runs of consecutive accepted readings that raise the same alert.
ALERT_EPISODES_SQL = f"""
{_REPLAY},
raised AS (
  SELECT *, lead(last_analyzed_at) OVER k AS next_at, row_number() OVER k AS n
  FROM accepted
  WINDOW k AS (PARTITION BY database_name, schema_name, table_name ORDER BY last_analyzed_at)
),
alerts AS (
  SELECT *, 'unsorted' AS alert FROM raised WHERE table_unsorted_percent >= 20 AND table_size_mb >= 100
  UNION ALL SELECT *, 'skew' FROM raised WHERE table_skew_rows > 4
  UNION ALL SELECT *, 'stale_stats' FROM raised WHERE table_statistics_freshness > 10
),
runs AS (
  SELECT *, n - row_number() OVER (
    PARTITION BY database_name, schema_name, table_name, alert ORDER BY last_analyzed_at) AS run
  FROM alerts
)
SELECT database_name, schema_name, table_name, alert, min(last_analyzed_at) AS started_at,
  max(last_analyzed_at) AS last_raised_at,
  CASE WHEN bool_or(next_at IS NULL) THEN NULL ELSE max(next_at) END AS ended_at, count(*) AS readings
FROM runs GROUP BY database_name, schema_name, table_name, alert, run
"""

# The stored history after closing the versions of tables that the live view no longer lists.
RETIRED_HISTORY_SQL = f"""
WITH live AS (
  SELECT substring("database", 1, 255) AS d, substring("schema", 1, 255) AS s, substring("table", 1, 255) AS t
  FROM live_stats
)
SELECT {HISTORY_PAYLOAD_SQL}, scd_id, updated_at, valid_from,
  CASE WHEN valid_to IS NULL AND valid_from < TIMESTAMP '2026-10-01' AND schema_name IS NOT NULL AND table_name IS NOT NULL
    AND EXISTS (SELECT 1 FROM live WHERE d = database_name)
    AND NOT EXISTS (SELECT 1 FROM live WHERE d = database_name AND s = schema_name AND t = table_name)
    THEN TIMESTAMP '2026-10-01' ELSE valid_to END AS valid_to
FROM state_history
"""

_FEED_ORDER = ", ".join(f'source."{c}" DESC NULLS LAST' for c in FEED_COLUMNS)

# Feed rows behind each key's version-opening readings and its last one.
COMPACTED_FEED_SQL = f"""
{_REPLAY},
needed AS (
  SELECT {STAGED_COLUMNS_SQL}, mock_id FROM (
    SELECT *, lead(last_analyzed_at) OVER (
      PARTITION BY database_name, schema_name, table_name ORDER BY last_analyzed_at) IS NULL AS is_last
    FROM seq)
  WHERE opens OR is_last
),
sources AS (
  SELECT *, row_number() OVER (PARTITION BY {STAGED_COLUMNS_SQL}, mock_id ORDER BY {_FEED_ORDER}) AS place
  FROM (SELECT {_STAGED_SELECT}, mock_created_at AS last_analyzed_at, mock_id, f AS source FROM stat_feed f)
)
SELECT unnest(source) FROM sources s
WHERE place = 1 AND EXISTS (
  SELECT 1 FROM needed n
  WHERE n.database_name = s.database_name AND n.schema_name = s.schema_name AND n.table_name = s.table_name
    AND n.mock_id = s.mock_id
    AND {" AND ".join(f"n.{c.strip()} IS NOT DISTINCT FROM s.{c.strip()}" for c in STAGED_COLUMNS_SQL.split(",")[3:])})
"""

_KEY_SQL = "database_name, schema_name, table_name"
_SAME_KEY = " AND ".join(f"t.{c} IS NOT DISTINCT FROM v.{c}" for c in _KEY_SQL.split(", "))
_SAME_TRACKED = " AND ".join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER times" for c in _TRACKED_LIST)

# Every instant at which a version starts or ends, with the version that rules from then on.
REPAIRED_HISTORY_SQL = f"""
WITH v AS (SELECT * FROM state_history WHERE valid_to IS NULL OR valid_to > valid_from),
instants AS (
  SELECT {_KEY_SQL}, valid_from AS instant FROM v UNION SELECT {_KEY_SQL}, valid_to FROM v WHERE valid_to IS NOT NULL
),
t AS (SELECT *, lead(instant) OVER (PARTITION BY {_KEY_SQL} ORDER BY instant) AS until FROM instants),
ruled AS (
  SELECT t.instant, t.until, v.* FROM t JOIN v ON {_SAME_KEY} AND v.valid_from <= t.instant AND (v.valid_to IS NULL OR t.instant < v.valid_to)
  QUALIFY row_number() OVER (
    PARTITION BY t.database_name, t.schema_name, t.table_name, t.instant
    ORDER BY v.valid_from DESC, {", ".join(f"v.{c} DESC NULLS LAST" for c in [*_TRACKED_LIST, "last_analyzed_at"])}
  ) = 1
),
marked AS (
  SELECT *, CASE WHEN lag(until) OVER times = instant AND {_SAME_TRACKED} THEN 0 ELSE 1 END AS opens
  FROM ruled WINDOW times AS (PARTITION BY {_KEY_SQL} ORDER BY instant)
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY {_KEY_SQL} ORDER BY instant) AS number FROM marked),
joined AS (
  SELECT * EXCLUDE (valid_from, valid_to, updated_at, scd_id),
    instant AS valid_from, last_value(until) OVER (
      PARTITION BY {_KEY_SQL}, number ORDER BY instant ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    ) AS valid_to
  FROM numbered
)
SELECT {HISTORY_PAYLOAD_SQL},
  md5(concat_ws('|', coalesce(strlen(database_name) || ':' || database_name, 'null'),
    coalesce(strlen(schema_name) || ':' || schema_name, 'null'),
    coalesce(strlen(table_name) || ':' || table_name, 'null'), strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f'))) AS scd_id,
  valid_from AS updated_at, valid_from, valid_to
FROM joined WHERE opens = 1
"""
