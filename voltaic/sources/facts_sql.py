"""Reference SQL (DuckDB) for loading the fact tables."""

LOAD_FACTS = """
SELECT 'step_events' AS fact_table, db, count(*) AS rows, CAST(0 AS BIGINT) AS null_values
FROM step_events GROUP BY db
UNION ALL
SELECT 'readings', db, count(*), count(*) FILTER (WHERE data_value IS NULL OR lower(CAST(data_value AS VARCHAR)) IN ('nan', '-nan'))
FROM readings GROUP BY db
UNION ALL
SELECT 'aux_readings', db, count(*), count(*) FILTER (WHERE data_value IS NULL OR lower(CAST(data_value AS VARCHAR)) IN ('nan', '-nan'))
FROM aux_readings GROUP BY db"""
