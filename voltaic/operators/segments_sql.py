"""Reference SQL (DuckDB) for the segment scans."""

from voltaic.operators.windows_sql import SEGMENTS_CTE

SEG = "test_id, channel_id, window_seq, db_pos"

SCANNED_READINGS_CTE = SEGMENTS_CTE + """,
seg_readings AS (
    SELECT s.test_id, s.channel_id, s.window_seq, s.db_pos, r.date_time, r.data_type, r.seq,
           CASE WHEN lower(CAST(r.data_value AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE r.data_value END AS data_value
    FROM readings r JOIN segments s ON r.db = s.db AND r.channel_id = s.channel_id
     AND r.date_time > s.lo_tick AND r.date_time < s.hi_tick)"""

SCANNED_STEPS_CTE = SEGMENTS_CTE + """,
seg_steps AS (
    SELECT s.test_id, s.channel_id, s.window_seq, s.db_pos, e.date_time, e.seq,
           e.step_id AS Step_Index, e.cycle_id AS Cycle_Index
    FROM step_events e JOIN segments s ON e.db = s.db AND e.channel_id = s.channel_id
     AND e.date_time > s.lo_tick AND e.date_time < s.hi_tick)"""

SCAN_READINGS = ("WITH " + SCANNED_READINGS_CTE +
                 f" SELECT {SEG}, date_time, data_type, seq, data_value FROM seg_readings")

SCAN_STEP_EVENTS = ("WITH " + SCANNED_STEPS_CTE +
                    f" SELECT {SEG}, date_time, seq, Step_Index, Cycle_Index FROM seg_steps")

SCAN_METRIC = ("WITH " + SCANNED_READINGS_CTE +
               f" SELECT {SEG}, date_time, data_value AS Unknown FROM seg_readings WHERE data_type = 30")

SCAN_AUX = ("WITH " + SEGMENTS_CTE + f"""
SELECT s.test_id, s.channel_id, s.window_seq, s.db_pos, a.date_time,
       arg_min_null(CASE WHEN lower(CAST(a.data_value AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE a.data_value END, a.seq) AS Temperature
FROM aux_readings a JOIN segments s ON a.db = s.db AND a.aux_ch_id = s.channel_id
 AND a.date_time > s.lo_tick AND a.date_time < s.hi_tick
WHERE a.data_type = 1
GROUP BY s.test_id, s.channel_id, s.window_seq, s.db_pos, a.date_time""")

DECODE_METRICS = """
SELECT data_type,
       CASE data_type WHEN 21 THEN 'Voltage' WHEN 22 THEN 'Current' WHEN 23 THEN 'Charge_Capacity'
                      WHEN 24 THEN 'Discharge_Capacity' WHEN 25 THEN 'Charge_Energy'
                      WHEN 26 THEN 'Discharge_Energy' WHEN 27 THEN 'dV/dt'
                      WHEN 30 THEN 'Internal_Resistance' END AS metric,
       count(*) AS rows
FROM readings GROUP BY data_type"""

DISTINCT_DATA_TYPES = ("WITH " + SCANNED_READINGS_CTE +
                       f" SELECT DISTINCT {SEG}, data_type FROM seg_readings")

DEDUP_READINGS = ("WITH " + SCANNED_READINGS_CTE + f"""
SELECT {SEG}, data_type, date_time, arg_min_null(data_value, seq) AS data_value
FROM seg_readings GROUP BY {SEG}, data_type, date_time""")

DEDUP_STEPS = ("WITH " + SCANNED_STEPS_CTE + f""",
firsts AS (SELECT {SEG}, Step_Index, Cycle_Index, min(date_time) AS date_time
           FROM seg_steps GROUP BY {SEG}, Step_Index, Cycle_Index)
SELECT {SEG}, date_time, Step_Index, Cycle_Index FROM (
    SELECT *, row_number() OVER (PARTITION BY {SEG}, date_time
                                 ORDER BY Cycle_Index DESC, Step_Index DESC) AS rn
    FROM firsts) WHERE rn = 1""")

DEFAULT_MISSING_METRICS = ("WITH " + SCANNED_READINGS_CTE + f""",
seg_first AS (SELECT {SEG}, min(date_time) AS first_tick FROM seg_readings GROUP BY {SEG}),
codes AS (SELECT * FROM (VALUES (21), (23), (24), (25), (26), (27), (30)) AS c(code))
SELECT f.test_id, f.channel_id, f.window_seq, f.db_pos, CAST(c.code AS INTEGER) AS data_type,
       f.first_tick AS date_time, 0.0 AS data_value
FROM seg_first f CROSS JOIN codes c
WHERE NOT EXISTS (SELECT 1 FROM seg_readings r
                  WHERE r.test_id = f.test_id AND r.channel_id = f.channel_id
                    AND r.window_seq = f.window_seq AND r.db_pos = f.db_pos AND r.data_type = c.code)""")

SKIP_EMPTY_SEGMENTS = ("WITH " + SCANNED_READINGS_CTE + f"""
SELECT s.test_id, s.channel_id, s.window_seq, s.db_pos, s.db, count(*) AS readings
FROM segments s JOIN seg_readings r ON r.test_id = s.test_id AND r.channel_id = s.channel_id
 AND r.window_seq = s.window_seq AND r.db_pos = s.db_pos
GROUP BY s.test_id, s.channel_id, s.window_seq, s.db_pos, s.db""")

SHELF_SENSOR_IDS = """
SELECT channel_id, shelf_id_1, shelf_id_1 + 1 AS shelf_id_2 FROM (
    SELECT channel_id,
           CAST(CASE WHEN channel_id > 40 THEN 59 WHEN channel_id > 32 THEN 57
                     WHEN channel_id > 24 THEN 55 WHEN channel_id > 16 THEN 53
                     WHEN channel_id > 8 THEN 51 ELSE 49 END AS BIGINT) AS shelf_id_1
    FROM (SELECT DISTINCT channel_id FROM test_channels))"""

SHELF_CTE = SEGMENTS_CTE + """,
seg_sensors AS (
    SELECT s.*, CAST(v.sensor AS INTEGER) AS sensor, s.base + v.sensor - 1 AS aux_ch_id
    FROM (SELECT *, CAST(CASE WHEN channel_id > 40 THEN 59 WHEN channel_id > 32 THEN 57
                              WHEN channel_id > 24 THEN 55 WHEN channel_id > 16 THEN 53
                              WHEN channel_id > 8 THEN 51 ELSE 49 END AS BIGINT) AS base
          FROM segments) s
    CROSS JOIN (VALUES (1), (2)) AS v(sensor)),
shelf_rows AS (
    SELECT s.test_id, s.channel_id, s.window_seq, s.db_pos, CAST(s.sensor AS INTEGER) AS sensor,
           s.aux_ch_id, a.date_time,
           arg_min_null(CASE WHEN lower(CAST(a.data_value AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE a.data_value END, a.seq) AS value
    FROM aux_readings a JOIN seg_sensors s ON a.db = s.db AND a.aux_ch_id = s.aux_ch_id
     AND a.date_time > s.lo_tick AND a.date_time < s.hi_tick
    WHERE a.data_type = 1
    GROUP BY s.test_id, s.channel_id, s.window_seq, s.db_pos, s.sensor, s.aux_ch_id, a.date_time),
cell_rows AS (
    SELECT s.test_id, s.channel_id, s.window_seq, s.db_pos, a.date_time,
           arg_min_null(CASE WHEN lower(CAST(a.data_value AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE a.data_value END, a.seq) AS Temperature
    FROM aux_readings a JOIN segments s ON a.db = s.db AND a.aux_ch_id = s.channel_id
     AND a.date_time > s.lo_tick AND a.date_time < s.hi_tick
    WHERE a.data_type = 1
    GROUP BY s.test_id, s.channel_id, s.window_seq, s.db_pos, a.date_time)"""

SHELF_TEMPERATURES = ("WITH " + SHELF_CTE +
                      f" SELECT {SEG}, sensor, aux_ch_id, date_time, value FROM shelf_rows")

SHELF_EXACT_JOIN = ("WITH " + SHELF_CTE + """
SELECT c.test_id, c.channel_id, c.window_seq, c.db_pos, c.date_time, c.Temperature,
       s1.value AS Shelf_Temp, s2.value AS Shelf_Temp2
FROM cell_rows c
JOIN shelf_rows s1 ON s1.sensor = 1 AND s1.test_id = c.test_id AND s1.channel_id = c.channel_id
 AND s1.window_seq = c.window_seq AND s1.db_pos = c.db_pos AND s1.date_time = c.date_time
JOIN shelf_rows s2 ON s2.sensor = 2 AND s2.test_id = c.test_id AND s2.channel_id = c.channel_id
 AND s2.window_seq = c.window_seq AND s2.db_pos = c.db_pos AND s2.date_time = c.date_time""")

SHELF_ASOF_JOIN = ("WITH " + SHELF_CTE + """,
s1 AS (SELECT * FROM shelf_rows WHERE sensor = 1),
s2 AS (SELECT * FROM shelf_rows WHERE sensor = 2),
with1 AS (
    SELECT c.*, s1.value AS Shelf_Temp FROM cell_rows c ASOF JOIN s1
      ON s1.test_id = c.test_id AND s1.channel_id = c.channel_id AND s1.window_seq = c.window_seq
     AND s1.db_pos = c.db_pos AND c.date_time > s1.date_time)
SELECT w.test_id, w.channel_id, w.window_seq, w.db_pos, w.date_time, w.Temperature, w.Shelf_Temp,
       s2.value AS Shelf_Temp2
FROM with1 w ASOF JOIN s2
  ON s2.test_id = w.test_id AND s2.channel_id = w.channel_id AND s2.window_seq = w.window_seq
 AND s2.db_pos = w.db_pos AND w.date_time > s2.date_time""")

_METRICS = {22: "Current", 21: "Voltage", 23: "Charge_Capacity", 24: "Discharge_Capacity",
            25: "Charge_Energy", 26: "Discharge_Energy", 27: "dV/dt", 30: "Internal_Resistance"}
_WIDE = ",\n       ".join(f'max(v) FILTER (WHERE data_type = {c}) AS "{n}"' for c, n in _METRICS.items())
_DEDUPED_KNOWN = f"""
deduped AS (
    SELECT {SEG}, data_type, date_time, arg_min_null(data_value, seq) AS v
    FROM seg_readings WHERE data_type IN (21, 22, 23, 24, 25, 26, 27, 30)
    GROUP BY {SEG}, data_type, date_time)"""

PIVOT_READINGS_NULLS = ("WITH " + SCANNED_READINGS_CTE + "," + _DEDUPED_KNOWN + f"""
SELECT {SEG}, date_time,
       {_WIDE}
FROM deduped GROUP BY {SEG}, date_time""")

PIVOT_READINGS = ("WITH " + SCANNED_READINGS_CTE + "," + _DEDUPED_KNOWN + f""",
seg_first AS (SELECT {SEG}, min(date_time) AS first_tick FROM seg_readings GROUP BY {SEG}),
codes AS (SELECT * FROM (VALUES (21), (23), (24), (25), (26), (27), (30)) AS c(code)),
defaults AS (
    SELECT f.test_id, f.channel_id, f.window_seq, f.db_pos, c.code AS data_type,
           f.first_tick AS date_time, 0.0 AS v
    FROM seg_first f CROSS JOIN codes c
    WHERE NOT EXISTS (SELECT 1 FROM seg_readings r
                      WHERE r.test_id = f.test_id AND r.channel_id = f.channel_id
                        AND r.window_seq = f.window_seq AND r.db_pos = f.db_pos AND r.data_type = c.code)),
all_values AS (SELECT * FROM deduped UNION ALL SELECT * FROM defaults)
SELECT {SEG}, date_time,
       {_WIDE}
FROM all_values GROUP BY {SEG}, date_time""")
