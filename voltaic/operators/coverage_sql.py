"""Reference SQL (DuckDB) for the coverage of readings by exports and gaps in logging."""

from voltaic.operators.catalog_sql import WORK_LIST_CTE
from voltaic.operators.windows_sql import NOW, ORDERED_CTE, SEGMENTS_CTE

READING_COVERAGE = ("WITH " + WORK_LIST_CTE + "," + SEGMENTS_CTE + """,
logged AS (SELECT DISTINCT db, channel_id, seq, date_time FROM readings),
marked AS (
    SELECT l.*,
           EXISTS (SELECT 1 FROM segments s JOIN work_list w ON w.test_id = s.test_id AND w.channel_id = s.channel_id
                   WHERE s.db = l.db AND s.channel_id = l.channel_id
                     AND l.date_time > s.lo_tick AND l.date_time < s.hi_tick) AS exported,
           EXISTS (SELECT 1 FROM segments s WHERE s.db = l.db AND s.channel_id = l.channel_id
                     AND l.date_time > s.lo_tick AND l.date_time < s.hi_tick) AS assigned
    FROM logged l)
SELECT db, channel_id, count(*) AS readings,
       count(*) FILTER (WHERE exported) AS exported,
       count(*) FILTER (WHERE assigned AND NOT exported) AS other_runs,
       count(*) FILTER (WHERE NOT assigned) AS unassigned,
       min(date_time) FILTER (WHERE NOT assigned) AS first_unassigned,
       max(date_time) FILTER (WHERE NOT assigned) AS last_unassigned
FROM marked GROUP BY db, channel_id""")

LOGGING_GAPS = ("WITH " + ORDERED_CTE + f""",
bounds AS (
    SELECT test_id, channel_id, window_seq, first_start * 10000000 AS lo_tick,
           (CASE WHEN last_end = 0 THEN CAST({NOW} AS BIGINT) ELSE last_end END) * 10000000 AS hi_tick
    FROM ordered_windows),
times AS (
    SELECT test_id, channel_id, window_seq, lo_tick AS tick, 0 AS kind FROM bounds WHERE hi_tick > lo_tick
    UNION SELECT b.test_id, b.channel_id, b.window_seq, r.date_time, 1
    FROM bounds b JOIN readings r ON r.channel_id = b.channel_id AND r.date_time > b.lo_tick AND r.date_time < b.hi_tick
    UNION SELECT test_id, channel_id, window_seq, hi_tick, 2 FROM bounds WHERE hi_tick > lo_tick),
neighbours AS (
    SELECT *, lag(tick) OVER (PARTITION BY test_id, channel_id, window_seq ORDER BY tick) AS gap_start FROM times)
SELECT test_id, channel_id, window_seq, gap_start, tick AS gap_end, kind = 1 AS resumed
FROM neighbours WHERE tick - gap_start > 36000000000""")
