"""Reference SQL (DuckDB) for the catalog operators, over views named like the
input tables. Tests compare the Spark operators with these statements."""

EXCLUDED_CTE = """
kept_tests AS (
    SELECT * FROM tests t
    WHERE NOT EXISTS (SELECT 1 FROM excluded_tests e WHERE e.test_name = t.test_name))"""

LATEST_CTE = """
latest_runs AS (
    SELECT test_name, test_id, first_start FROM (
        SELECT test_name, test_id, first_start,
               row_number() OVER (PARTITION BY test_name
                                  ORDER BY first_start DESC, test_id DESC) AS rn
        FROM kept_tests) WHERE rn = 1)"""

# The work list as CTEs: kept_tests, latest_runs, work_list.
WORK_LIST_CTE = EXCLUDED_CTE + "," + LATEST_CTE + """,
work_list AS (
    SELECT l.test_name, c.test_id, c.channel_id,
           l.test_name || '_CH' || CAST(c.channel_id + 1 AS VARCHAR) AS name
    FROM (SELECT DISTINCT test_id, channel_id FROM test_channels) c
    JOIN latest_runs l ON l.test_id = c.test_id)"""

DISTINCT_TEST_NAMES = "SELECT DISTINCT test_name FROM tests"

EXCLUDE_TESTS = "WITH " + EXCLUDED_CTE + " SELECT test_id, first_start, test_name FROM kept_tests"

ORDER_TEST_RUNS = """
SELECT test_name, test_id, first_start,
       CAST(row_number() OVER (PARTITION BY test_name ORDER BY first_start, test_id) AS INTEGER) AS run_no,
       count(*) OVER (PARTITION BY test_name) AS runs
FROM tests"""

LATEST_TEST_RUN = """
SELECT test_name, test_id, first_start FROM (
    SELECT *, row_number() OVER (PARTITION BY test_name ORDER BY first_start DESC, test_id DESC) AS rn
    FROM tests) WHERE rn = 1"""

JOIN_TEST_CHANNELS = """
SELECT c.test_id, c.channel_id, t.test_name, t.first_start
FROM (SELECT DISTINCT test_id, channel_id FROM test_channels) c JOIN tests t ON t.test_id = c.test_id"""

EXPORT_NAME = """
SELECT c.test_id, c.channel_id, t.test_name || '_CH' || CAST(c.channel_id + 1 AS VARCHAR) AS name
FROM (SELECT DISTINCT test_id, channel_id FROM test_channels) c JOIN tests t ON t.test_id = c.test_id"""

WORK_LIST = "WITH " + WORK_LIST_CTE + " SELECT test_name, test_id, channel_id, name FROM work_list"

LIMIT_WORK_LIST = ("WITH " + WORK_LIST_CTE + """
SELECT test_name, test_id, channel_id, name FROM work_list
ORDER BY name, test_id, channel_id LIMIT 6""")
