"""Reference SQL (DuckDB) for the channel time series and what derives from it.

It states the series the direct way: per segment, full outer alignment of the
pivoted readings, the cell temperature and the first step events, then
forward and backward fills over the whole segment with window functions.
"""

from voltaic.operators.catalog_sql import WORK_LIST_CTE
from voltaic.operators.windows_sql import SEGMENTS_CTE

SEG = "test_id, channel_id, window_seq, db_pos"
_CODES = {22: "Current", 21: "Voltage", 23: "Charge_Capacity", 24: "Discharge_Capacity",
          25: "Charge_Energy", 26: "Discharge_Energy", 27: "dV/dt", 30: "Internal_Resistance"}


def _on(a: str, b: str) -> str:
    return " AND ".join(f"{a}.{k} = {b}.{k}" for k in SEG.split(", "))


_PIVOT = ",\n           ".join(f"max(v) FILTER (WHERE data_type = {c}) AS m{c}" for c in _CODES)
_HAS = ",\n           ".join(f"bool_or(data_type = {c}) AS has{c}" for c in _CODES)
_ALL_PRESENT = " AND ".join(f"has{c}" for c in _CODES if c != 22)


def _fill(extended: bool) -> str:
    cols = [*(f"m{c}" for c in _CODES), "temp", "step_id", "cycle_id", "marker"]
    if extended:
        cols.append("auxv")
    return ",\n           ".join(
        f"coalesce(last_value({c} IGNORE NULLS) OVER run, first_value({c} IGNORE NULLS) OVER whole) AS f_{c}"
        for c in cols)


_OUT = ",\n       ".join(
    (f'f.f_m{c} AS "{n}"' if c == 22 else f'coalesce(f.f_m{c}, CASE WHEN NOT f.has{c} THEN 0.0 END) AS "{n}"')
    for c, n in _CODES.items())


def _aux_cte(name: str, code: int, column: str) -> str:
    return f"""
{name} AS (
    SELECT s.test_id, s.channel_id, s.window_seq, s.db_pos, a.date_time,
           arg_min_null(CASE WHEN lower(CAST(a.data_value AS VARCHAR)) IN ('nan', '-nan') THEN NULL
                             ELSE a.data_value END, a.seq) AS {column}
    FROM aux_readings a JOIN ts_segs s ON a.db = s.db AND a.aux_ch_id = s.channel_id
     AND a.date_time > s.lo_tick AND a.date_time < s.hi_tick
    WHERE a.data_type = {code}
    GROUP BY s.test_id, s.channel_id, s.window_seq, s.db_pos, a.date_time)"""


def series_cte(extended: bool = False) -> str:
    """CTEs work_list, segments and series (one row per exported sample); with
    `extended`, the series also has the auxiliary voltage and constant columns."""
    auxv_cte = ("," + _aux_cte("ts_auxv", 0, "auxv")) if extended else ""
    auxv_key = f"\n    UNION SELECT {SEG}, date_time FROM ts_auxv" if extended else ""
    auxv_col = ", v.auxv" if extended else ""
    auxv_join = (f"\n    LEFT JOIN ts_auxv v ON {_on('v', 'k')} AND v.date_time = k.date_time"
                 if extended else "")
    ext_out = (",\n       0 AS Is_FC_Data, 0 AS AC_Impedance, 0 AS ACI_Phase_Angle"
               if extended else "")
    auxv_out = ",\n       f.f_auxv AS Aux_Voltage" if extended else ""
    return WORK_LIST_CTE + "," + SEGMENTS_CTE + f""",
ts_segs AS (
    SELECT s.* FROM segments s
    WHERE EXISTS (SELECT 1 FROM work_list w WHERE w.test_id = s.test_id AND w.channel_id = s.channel_id)),
ts_r AS (
    SELECT s.test_id, s.channel_id, s.window_seq, s.db_pos, r.date_time, r.data_type, r.seq,
           CASE WHEN lower(CAST(r.data_value AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE r.data_value END AS data_value
    FROM readings r JOIN ts_segs s ON r.db = s.db AND r.channel_id = s.channel_id
     AND r.date_time > s.lo_tick AND r.date_time < s.hi_tick),
ts_stats AS (
    SELECT {SEG}, min(date_time) AS min_tick,
           {_HAS}
    FROM ts_r GROUP BY {SEG}),
ts_rd AS (
    SELECT {SEG}, date_time, data_type, arg_min_null(data_value, seq) AS v
    FROM ts_r WHERE data_type IN ({", ".join(str(c) for c in _CODES)})
    GROUP BY {SEG}, date_time, data_type),
ts_wide AS (
    SELECT {SEG}, date_time,
           {_PIVOT}
    FROM ts_rd GROUP BY {SEG}, date_time),""" + _aux_cte("ts_temp", 1, "temp") + auxv_cte + f""",
ts_st0 AS (
    SELECT s.test_id, s.channel_id, s.window_seq, s.db_pos, e.step_id, e.cycle_id,
           min(e.date_time) AS date_time
    FROM step_events e JOIN ts_segs s ON e.db = s.db AND e.channel_id = s.channel_id
     AND e.date_time > s.lo_tick AND e.date_time < s.hi_tick
    GROUP BY s.test_id, s.channel_id, s.window_seq, s.db_pos, e.step_id, e.cycle_id),
ts_st AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY {SEG}, date_time
                                     ORDER BY cycle_id DESC, step_id DESC) AS rn
        FROM ts_st0) WHERE rn = 1),
ts_keys AS (
    SELECT {SEG}, date_time FROM ts_wide
    UNION SELECT {SEG}, min_tick FROM ts_stats WHERE NOT ({_ALL_PRESENT})
    UNION SELECT {SEG}, date_time FROM ts_temp
    UNION SELECT {SEG}, date_time FROM ts_st{auxv_key}),
ts_aligned AS (
    SELECT k.test_id, k.channel_id, k.window_seq, k.db_pos, k.date_time,
           {", ".join(f"w.m{c}" for c in _CODES)}, t.temp{auxv_col}, st.step_id, st.cycle_id,
           CASE WHEN st.step_id IS NOT NULL THEN k.date_time END AS marker,
           {", ".join(f"g.has{c}" for c in _CODES)}
    FROM ts_keys k
    JOIN ts_stats g ON {_on("g", "k")}
    LEFT JOIN ts_wide w ON {_on("w", "k")} AND w.date_time = k.date_time
    LEFT JOIN ts_temp t ON {_on("t", "k")} AND t.date_time = k.date_time
    LEFT JOIN ts_st st ON {_on("st", "k")} AND st.date_time = k.date_time{auxv_join}),
ts_filled AS (
    SELECT *,
           {_fill(extended)}
    FROM ts_aligned
    WINDOW run AS (PARTITION BY {SEG} ORDER BY date_time
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           whole AS (PARTITION BY {SEG} ORDER BY date_time
                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
ts_origin AS (
    SELECT test_id, channel_id, window_seq, arg_min(first_tick, db_pos) AS origin FROM (
        SELECT {SEG}, min(date_time) AS first_tick FROM ts_aligned GROUP BY {SEG})
    GROUP BY test_id, channel_id, window_seq),
series AS (
SELECT w.name, f.test_id, f.channel_id,
       CAST(row_number() OVER (PARTITION BY f.test_id, f.channel_id
                               ORDER BY f.window_seq, f.db_pos, f.date_time) - 1 AS BIGINT) AS Data_Point,
       (f.date_time - o.origin) / 1e7 AS Test_Time,
       f.date_time / 1e7 AS DateTime,
       (f.date_time - f.f_marker) / 1e7 AS Step_Time,
       f.f_step_id AS Step_Index,
       f.f_cycle_id AS Cycle_Index,
       {_OUT}{ext_out},
       f.f_temp AS Temperature{auxv_out}
FROM ts_filled f
JOIN ts_origin o ON o.test_id = f.test_id AND o.channel_id = f.channel_id AND o.window_seq = f.window_seq
JOIN work_list w ON w.test_id = f.test_id AND w.channel_id = f.channel_id
WHERE f.step_id IS NULL)"""


SERIES_CTE = series_cte()

CHANNEL_TIMESERIES = "WITH " + SERIES_CTE + " SELECT * FROM series"

PROJECT_EXTENDED = "WITH " + series_cte(extended=True) + " SELECT * FROM series"

SUMMARY_CTE = SERIES_CTE + """,
cycle_summary AS (
    SELECT name, test_id, channel_id, Cycle_Index,
           max(Test_Time) AS Test_Time,
           max(DateTime) AS DateTime,
           avg(Current) FILTER (WHERE Current > 0) AS Mean_Charge_Current,
           avg(Current) FILTER (WHERE Current < 0) AS Mean_Discharge_Current,
           max(Voltage) AS Max_Voltage,
           min(Voltage) AS Min_Voltage,
           max(Charge_Capacity) AS Charge_Capacity,
           max(Discharge_Capacity) AS Discharge_Capacity,
           avg(Internal_Resistance) FILTER (WHERE Current > 0) AS Charge_IR,
           avg(Internal_Resistance) FILTER (WHERE Current < 0) AS Discharge_IR,
           avg(Temperature) FILTER (WHERE Current > 0) AS Mean_Charge_Temperature,
           avg(Temperature) FILTER (WHERE Current < 0) AS Mean_Discharge_Temperature
    FROM series WHERE Cycle_Index IS NOT NULL
    GROUP BY name, test_id, channel_id, Cycle_Index)"""

CYCLE_SUMMARY = "WITH " + SUMMARY_CTE + " SELECT * FROM cycle_summary"

SUMMARY_EXPORT = ("WITH " + SUMMARY_CTE + """
SELECT name, Cycle_Index, Test_Time, DateTime, Mean_Charge_Current, Mean_Discharge_Current,
       Max_Voltage, Min_Voltage, Charge_Capacity, Discharge_Capacity, Charge_IR, Discharge_IR,
       Mean_Charge_Temperature, Mean_Discharge_Temperature
FROM cycle_summary""")

CAPACITY_FADE = ("WITH " + SUMMARY_CTE + """,
fresh AS (
    SELECT DISTINCT ON (test_id, channel_id) test_id, channel_id, Cycle_Index AS first_cycle, Discharge_Capacity AS first_capacity
    FROM cycle_summary WHERE Discharge_Capacity > 0 ORDER BY test_id, channel_id, Cycle_Index)
SELECT w.test_name, c.Cycle_Index, count(*) AS cells,
       avg(c.Discharge_Capacity / f.first_capacity) AS mean_retention,
       min(c.Discharge_Capacity / f.first_capacity) AS min_retention,
       max(c.Discharge_Capacity / f.first_capacity) AS max_retention
FROM cycle_summary c
JOIN fresh f ON f.test_id = c.test_id AND f.channel_id = c.channel_id AND c.Cycle_Index >= f.first_cycle
JOIN work_list w ON w.test_id = c.test_id AND w.channel_id = c.channel_id
WHERE c.Discharge_Capacity IS NOT NULL
GROUP BY w.test_name, c.Cycle_Index""")

CLASSIFY_PHASE = ("WITH " + SERIES_CTE + """
SELECT test_id, channel_id, Data_Point, Cycle_Index, Current,
       CASE WHEN Current > 0 THEN 'charge' WHEN Current < 0 THEN 'discharge' END AS phase
FROM series""")

DISTINCT_CYCLES = ("WITH " + SERIES_CTE + """
SELECT test_id, channel_id, Cycle_Index, min(Data_Point) AS first_point, count(*) AS rows
FROM series WHERE Cycle_Index IS NOT NULL GROUP BY test_id, channel_id, Cycle_Index""")

RECORD_LENGTH_CTE = """
record_lengths AS (
    SELECT w.name, w.test_id, w.channel_id, coalesce(c.n, 0) AS record_length
    FROM work_list w LEFT JOIN (
        SELECT test_id, channel_id, count(Cycle_Index) AS n FROM series GROUP BY test_id, channel_id) c
      ON c.test_id = w.test_id AND c.channel_id = w.channel_id)"""

RECORD_LENGTH = ("WITH " + SERIES_CTE + "," + RECORD_LENGTH_CTE +
                 " SELECT name, test_id, channel_id, record_length FROM record_lengths")
