"""Reference SQL (DuckDB) for the run-window operators."""

from voltaic.operators.catalog_sql import WORK_LIST_CTE

NOW = 1788220800

ORDERED_CTE = """
ordered_windows AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY test_id, channel_id
                                      ORDER BY first_start, last_end, dbs) AS INTEGER) AS window_seq,
           count(*) OVER (PARTITION BY test_id, channel_id) AS windows
    FROM run_windows)"""

# ordered_windows, window_pairs, stop_targets, last_events, extended_windows.
EXTENDED_CTE = ORDERED_CTE + """,
window_pairs AS (
    SELECT test_id, channel_id, bool_or(last_end = 0) AS any_open, max(last_end) AS m,
           string_split(arg_min(dbs, window_seq), ',')[-2] AS latest_db
    FROM ordered_windows GROUP BY test_id, channel_id),
stop_targets AS (
    SELECT o.test_id, o.channel_id, min(o.window_seq) AS target
    FROM ordered_windows o JOIN window_pairs p ON p.test_id = o.test_id AND p.channel_id = o.channel_id
    WHERE o.last_end = p.m GROUP BY o.test_id, o.channel_id),
last_events AS (
    SELECT db, test_id, max(date_time) AS last_tick FROM step_events GROUP BY db, test_id),
extended_windows AS (
    SELECT o.*,
           coalesce(NOT p.any_open AND e.last_tick IS NOT NULL AND p.m > 0
                    AND e.last_tick > p.m * 10000000 AND o.window_seq = g.target, false) AS extended,
           CASE WHEN coalesce(NOT p.any_open AND e.last_tick IS NOT NULL AND p.m > 0
                              AND e.last_tick > p.m * 10000000 AND o.window_seq = g.target, false)
                THEN e.last_tick ELSE o.last_end * 10000000 END AS stop_tick
    FROM ordered_windows o
    JOIN window_pairs p ON p.test_id = o.test_id AND p.channel_id = o.channel_id
    LEFT JOIN stop_targets g ON g.test_id = o.test_id AND g.channel_id = o.channel_id
    LEFT JOIN last_events e ON e.db = p.latest_db AND e.test_id = o.test_id)"""

# ... plus segments.
SEGMENTS_CTE = EXTENDED_CTE + f""",
segments AS (
    SELECT test_id, channel_id, window_seq, CAST(db_pos AS INTEGER) AS db_pos,
           string_split(dbs, ',')[db_pos + 1] AS db,
           first_start * 10000000 AS lo_tick,
           CASE WHEN last_end = 0 THEN CAST({NOW} AS BIGINT) * 10000000 ELSE stop_tick END AS hi_tick
    FROM (SELECT *, unnest(range(len(string_split(dbs, ',')) - 1)) AS db_pos FROM extended_windows))"""

HIGH_WATER_CTE = """
high_water AS (
    SELECT test_id, channel_id,
           CASE WHEN bool_or(last_end = 0) THEN 0.0 ELSE max(stop_tick) / 1e7 END AS last_time
    FROM extended_windows GROUP BY test_id, channel_id)"""

ORDER_RUN_WINDOWS = ("WITH " + ORDERED_CTE + """
SELECT test_id, channel_id, window_seq, first_start, last_end, dbs, windows FROM ordered_windows""")

RESOLVE_OPEN_STOP = f"""
SELECT test_id, channel_id, first_start, last_end, dbs,
       CASE WHEN last_end = 0 THEN CAST({NOW} AS BIGINT) ELSE last_end END AS stop
FROM run_windows"""

CONVERT_TICKS = f"""
SELECT test_id, channel_id, first_start, last_end, first_start * 10000000 AS lo_tick,
       (CASE WHEN last_end = 0 THEN CAST({NOW} AS BIGINT) ELSE last_end END) * 10000000 AS hi_tick
FROM run_windows"""

EXPLODE_DATABASES = """
SELECT test_id, channel_id, first_start, last_end, dbs, CAST(db_pos AS INTEGER) AS db_pos,
       string_split(dbs, ',')[db_pos + 1] AS db
FROM (SELECT *, unnest(range(len(string_split(dbs, ',')) - 1)) AS db_pos FROM run_windows)"""

LATEST_DATABASE = ("WITH " + ORDERED_CTE + """
SELECT test_id, channel_id, string_split(arg_min(dbs, window_seq), ',')[-2] AS db
FROM ordered_windows GROUP BY test_id, channel_id""")

LAST_EVENT_TIME = "SELECT db, test_id, max(date_time) AS last_tick FROM step_events GROUP BY db, test_id"

EXTEND_STOP_TIME = ("WITH " + EXTENDED_CTE + """
SELECT test_id, channel_id, window_seq, first_start, last_end, stop_tick, extended
FROM extended_windows""")

CHANNEL_HIGH_WATER = ("WITH " + EXTENDED_CTE + "," + HIGH_WATER_CTE +
                      " SELECT test_id, channel_id, last_time FROM high_water")

ASSIGN_SEGMENTS = ("WITH " + SEGMENTS_CTE + """
SELECT test_id, channel_id, window_seq, db_pos, db, lo_tick, hi_tick FROM segments""")

JOIN_RUN_WINDOWS = ("WITH " + WORK_LIST_CTE + """
SELECT w.name, r.test_id, r.channel_id, r.first_start, r.last_end, r.dbs
FROM work_list w JOIN run_windows r ON r.test_id = w.test_id AND r.channel_id = w.channel_id""")

SCAN_METADATA = ("WITH " + WORK_LIST_CTE + """
SELECT w.name, r.test_id, r.channel_id, r.first_start, r.last_end, r.dbs, r.schedule_file,
       r.creator, r.comment, r.cell_mass_g
FROM work_list w JOIN run_windows r ON r.test_id = w.test_id AND r.channel_id = w.channel_id""")

FILTER_CHANNEL_RANGE = ("WITH " + ORDERED_CTE + f"""
SELECT o.test_id, o.channel_id, o.window_seq, r.db, r.date_time, r.data_type, r.seq,
       CASE WHEN lower(CAST(r.data_value AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE r.data_value END AS data_value
FROM ordered_windows o JOIN readings r ON r.channel_id = o.channel_id
 AND r.date_time > o.first_start * 10000000
 AND r.date_time < (CASE WHEN o.last_end = 0 THEN CAST({NOW} AS BIGINT) ELSE o.last_end END) * 10000000""")
