"""Reference SQL (DuckDB) for the signs of ageing and stress of each cell."""

from voltaic.operators.segments_sql import SHELF_ASOF_JOIN
from voltaic.plans.timeseries_sql import SERIES_CTE

DISCHARGE_CURVE_CHANGE = ("WITH " + SERIES_CTE + """,
samples AS (
    SELECT name, test_id, channel_id, Cycle_Index, Data_Point, Voltage AS v, Discharge_Capacity AS c,
           lag(Voltage) OVER run AS v0, lag(Discharge_Capacity) OVER run AS c0
    FROM series
    WHERE Current < 0 AND Cycle_Index IS NOT NULL AND Voltage IS NOT NULL AND Discharge_Capacity IS NOT NULL
    WINDOW run AS (PARTITION BY test_id, channel_id, Cycle_Index ORDER BY Data_Point)),
levels AS (SELECT k / 20.0::DOUBLE AS level FROM range(40, 85) AS r(k)),
curves AS (
    SELECT name, test_id, channel_id, Cycle_Index, level,
           arg_min(c0 + (c - c0) * (v0 - level) / (v0 - v), Data_Point) AS capacity
    FROM samples JOIN levels ON v0 > level AND v <= level
    GROUP BY name, test_id, channel_id, Cycle_Index, level),
firsts AS (SELECT test_id, channel_id, min(Cycle_Index) AS first_cycle FROM curves GROUP BY test_id, channel_id)
SELECT c.name, c.test_id, c.channel_id, c.Cycle_Index, count(b.capacity) AS points,
       avg(c.capacity - b.capacity) AS mean_change, var_pop(c.capacity - b.capacity) AS var_change
FROM curves c
JOIN firsts f ON f.test_id = c.test_id AND f.channel_id = c.channel_id
LEFT JOIN curves b ON b.test_id = c.test_id AND b.channel_id = c.channel_id
 AND b.Cycle_Index = f.first_cycle AND b.level = c.level
GROUP BY c.name, c.test_id, c.channel_id, c.Cycle_Index""")

SELF_HEATING = ("WITH " + SERIES_CTE + ", shelf AS (" + SHELF_ASOF_JOIN + """),
rises AS (
    SELECT w.name, f.test_id, f.channel_id, f.f_cycle_id AS Cycle_Index, f.f_m22 AS Current,
           s.Temperature - (s.Shelf_Temp + s.Shelf_Temp2) / 2 AS rise
    FROM ts_filled f
    JOIN shelf s ON s.test_id = f.test_id AND s.channel_id = f.channel_id AND s.window_seq = f.window_seq
     AND s.db_pos = f.db_pos AND s.date_time = f.date_time
    JOIN work_list w ON w.test_id = f.test_id AND w.channel_id = f.channel_id
    WHERE f.step_id IS NULL AND f.f_cycle_id IS NOT NULL)
SELECT name, test_id, channel_id, Cycle_Index, count(*) AS samples, avg(rise) AS mean_rise, max(rise) AS max_rise,
       avg(rise) FILTER (WHERE Current > 0) AS charge_rise, avg(rise) FILTER (WHERE Current < 0) AS discharge_rise
FROM rises WHERE rise IS NOT NULL
GROUP BY name, test_id, channel_id, Cycle_Index""")
