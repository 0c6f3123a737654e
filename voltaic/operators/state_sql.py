"""Reference SQL (DuckDB) for the export-state operators and passes."""

from voltaic.operators.catalog_sql import WORK_LIST_CTE
from voltaic.operators.windows_sql import EXTENDED_CTE, HIGH_WATER_CTE, NOW
from voltaic.plans.timeseries_sql import RECORD_LENGTH_CTE, SERIES_CTE


def pass_cte(state: str, tag: str) -> str:
    """CTEs `<tag>_lookup`, `<tag>_decision`, `<tag>_stalled` and `<tag>_state`
    of one export pass reading the state relation `state`. Needs work_list,
    high_water and record_lengths."""
    return f"""
{tag}_lookup AS (
    SELECT w.name, w.test_id, w.channel_id,
           CASE WHEN s.name IS NULL THEN -1.0 ELSE s.lt END AS prev_last_time,
           CASE WHEN s.name IS NULL THEN 0 ELSE s.rl END AS prev_length
    FROM work_list w LEFT JOIN (
        SELECT name, max(last_time) AS lt, max(record_length) AS rl FROM {state} GROUP BY name) s
      ON s.name = w.name),
{tag}_decision AS (
    SELECT l.name, l.test_id, l.channel_id, h.last_time, l.prev_last_time, l.prev_length,
           NOT coalesce(h.last_time > 0 AND h.last_time <= l.prev_last_time, false) AS write
    FROM {tag}_lookup l LEFT JOIN high_water h ON h.test_id = l.test_id AND h.channel_id = l.channel_id),
{tag}_stalled AS (
    SELECT d.name, d.test_id, d.channel_id, r.record_length, d.prev_length,
           CASE WHEN r.record_length = d.prev_length THEN CAST({NOW} AS DOUBLE)
                ELSE d.last_time END AS new_last_time
    FROM {tag}_decision d JOIN record_lengths r ON r.test_id = d.test_id AND r.channel_id = d.channel_id
    WHERE d.write),
{tag}_state AS (
    SELECT name, last_time, record_length FROM {state} e
    WHERE NOT EXISTS (SELECT 1 FROM {tag}_stalled n WHERE n.name = e.name)
    UNION ALL
    SELECT name, new_last_time AS last_time, record_length FROM {tag}_stalled)"""


# SERIES_CTE already holds the window CTEs; only high water and lengths are added.
PASS_BASE_CTE = SERIES_CTE + "," + HIGH_WATER_CTE + "," + RECORD_LENGTH_CTE

LOOKUP_STATE = ("WITH " + WORK_LIST_CTE + "," + """
lookup AS (
    SELECT w.name, w.test_id, w.channel_id,
           CASE WHEN s.name IS NULL THEN -1.0 ELSE s.lt END AS prev_last_time,
           CASE WHEN s.name IS NULL THEN 0 ELSE s.rl END AS prev_length
    FROM work_list w LEFT JOIN (
        SELECT name, max(last_time) AS lt, max(record_length) AS rl FROM export_state GROUP BY name) s
      ON s.name = w.name)
SELECT * FROM lookup""")

EXPORT_DECISION = ("WITH " + WORK_LIST_CTE + "," + EXTENDED_CTE + "," + HIGH_WATER_CTE + """,
lookup AS (
    SELECT w.name, w.test_id, w.channel_id,
           CASE WHEN s.name IS NULL THEN -1.0 ELSE s.lt END AS prev_last_time
    FROM work_list w LEFT JOIN (
        SELECT name, max(last_time) AS lt FROM export_state GROUP BY name) s ON s.name = w.name)
SELECT l.name, l.test_id, l.channel_id, h.last_time, l.prev_last_time,
       NOT coalesce(h.last_time > 0 AND h.last_time <= l.prev_last_time, false) AS write
FROM lookup l LEFT JOIN high_water h ON h.test_id = l.test_id AND h.channel_id = l.channel_id""")

PENDING_WINDOWS = ("WITH " + WORK_LIST_CTE + "," + EXTENDED_CTE + f""",
lookup AS (
    SELECT w.name, w.test_id, w.channel_id,
           CASE WHEN s.name IS NULL THEN -1.0 ELSE s.lt END AS prev_last_time
    FROM work_list w LEFT JOIN (
        SELECT name, max(last_time) AS lt FROM export_state GROUP BY name) s ON s.name = w.name),
stops AS (
    SELECT l.name, e.test_id, e.channel_id, e.window_seq, e.first_start,
           CASE WHEN e.last_end = 0 THEN CAST({NOW} AS DOUBLE) ELSE e.stop_tick / 1e7 END AS stop,
           l.prev_last_time
    FROM extended_windows e JOIN lookup l ON l.test_id = e.test_id AND l.channel_id = e.channel_id)
SELECT * FROM stops WHERE stop > prev_last_time""")

DETECT_STALLED = ("WITH " + PASS_BASE_CTE + "," + pass_cte("export_state", "p1") +
                  " SELECT name, test_id, channel_id, record_length, prev_length, new_last_time"
                  " FROM p1_stalled")

UPSERT_STATE = ("WITH " + PASS_BASE_CTE + "," + pass_cte("export_state", "p1") +
                " SELECT name, last_time, record_length FROM p1_state")

INCREMENTAL_EXPORT = UPSERT_STATE
EXPORT_PASS_RETRY = UPSERT_STATE

REPEAT_PASS_STABLE = ("WITH " + PASS_BASE_CTE + "," + pass_cte("export_state", "p1") + "," +
                      pass_cte("p1_state", "p2") +
                      " SELECT name, last_time, record_length FROM p2_state")

METADATA_EXPORT = ("WITH " + WORK_LIST_CTE + """
SELECT w.name,
       CAST(row_number() OVER (PARTITION BY r.test_id, r.channel_id
                               ORDER BY r.first_start, r.last_end, r.dbs) AS INTEGER) AS window_seq,
       r.test_id, r.channel_id, r.first_start, r.last_end, r.dbs, r.schedule_file, r.creator,
       r.comment, r.cell_mass_g
FROM work_list w JOIN run_windows r ON r.test_id = w.test_id AND r.channel_id = w.channel_id""")
