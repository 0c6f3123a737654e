"""CSV exports read back exactly: text with commas, quotes, line breaks and
non-ASCII characters, nulls and empty strings, and numbers without exponent.
The rows are made up for the test."""

import os

from pyspark.sql import types as T

from voltaic.sources.csv_export import read_partitioned_csv, write_partitioned_csv

SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("x", T.DoubleType()),
])

ROWS = [
    ("a b _CH1", 1, 'comma, "quoted" text', 1772449224.2798932),
    ("a b _CH1", 2, "Zellprüfung 電池 line\nbreak", 3.6e-13),
    ("a b _CH1", 3, None, None),
    ("other_CH2", 1, "", -12345678.125),
    ("other_CH2", 2, "plain", 0.1),
    ("other_CH2", 3, "  x  ", 1.2345678901234567e-9),
    ("other_CH2", 4, " ", -4e-21),
    ("other_CH2", 5, "\t", 5e-324),
    ("other_CH2", 6, "x ", 1.7976931348623157e308),
    ("other_CH2", 7, "y", 12345678.901234),
    ("other_CH2", 8, "z", 1e22),
    ("other_CH2", 9, "0", 0.0),
    ("other_CH2", 10, "\0", 1780272000.1234567),
    ("other_CH2", 11, "\0\0", 4.35),
    ("other_CH2", 12, "i", float("-inf")),
    ("other_CH2", 13, "s", 2.2250738585072014e-308),
]


def test_round_trip_and_one_file_per_name(spark, tmp_path):
    path = str(tmp_path / "out")
    df = spark.createDataFrame(ROWS, SCHEMA)
    write_partitioned_csv(df, path, ["k"], plain_columns=["x"])
    dirs = sorted(d for d in os.listdir(path) if d.startswith("name="))
    assert len(dirs) == 2
    for d in dirs:
        assert len([f for f in os.listdir(os.path.join(path, d)) if f.endswith(".csv")]) == 1
    back = sorted(tuple(r) for r in read_partitioned_csv(spark, path, SCHEMA).collect())
    assert back == sorted(ROWS)
    raw = "".join(open(os.path.join(path, d, f), encoding="utf-8").read()
                  for d in dirs for f in os.listdir(os.path.join(path, d)) if f.endswith(".csv"))
    assert "E-" not in raw and "E9" not in raw
    assert "1772449224.2798932" in raw and "0.00000000000036" in raw


def test_rewrite_replaces_only_written_names(spark, tmp_path):
    path = str(tmp_path / "out")
    write_partitioned_csv(spark.createDataFrame(ROWS, SCHEMA), path, ["k"])
    write_partitioned_csv(spark.createDataFrame([("other_CH2", 9, "new", 1.0)], SCHEMA), path, ["k"])
    back = {(r["name"], r["k"]) for r in read_partitioned_csv(spark, path, SCHEMA).collect()}
    assert back == {("a b _CH1", 1), ("a b _CH1", 2), ("a b _CH1", 3), ("other_CH2", 9)}


def test_a_large_name_is_split_into_files_that_follow_its_order(spark, tmp_path):
    path = str(tmp_path / "out")
    rows = [("hot_CH1", k, f"r{k}", float(k)) for k in range(1000)] + [("cold_CH2", 0, "c", 0.5)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    # Tiny test data would otherwise be merged back into one shuffle partition.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_partitioned_csv(df, path, ["k"], plain_columns=["x"], split=True)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    hot = os.path.join(path, "name=hot_CH1")
    files = sorted(f for f in os.listdir(hot) if f.endswith(".csv"))
    assert len(files) > 1
    lines = [line for f in files for line in open(os.path.join(hot, f), encoding="utf-8").read().splitlines()[1:]]
    assert [int(line.split(",", 1)[0]) for line in lines] == list(range(1000))
    back = sorted(tuple(r) for r in read_partitioned_csv(spark, path, SCHEMA).collect())
    assert back == sorted(rows)


def test_names_too_long_for_a_folder_are_written_and_read_back(spark, tmp_path):
    path = str(tmp_path / "out")
    # Made up: the longest names that fit, plain and with characters that take three bytes, and longer ones.
    fits = ["a" * 250, "b/" * 62 + "bb", "電" * 83]
    longer = ["a" * 251, "a" * 250 + "_CH2", "b/" * 62 + "bbb", "電" * 84, "x" * 3000]
    rows = [(name, k, "t", 0.5) for name in fits + longer for k in (1, 2)]
    write_partitioned_csv(spark.createDataFrame(rows, SCHEMA), path, ["k"])
    assert sorted(tuple(r) for r in read_partitioned_csv(spark, path, SCHEMA).collect()) == sorted(rows)
    assert "name=" + fits[0] in os.listdir(path)
    new = [(longer[0], 3, "new", 1.0)]
    names = spark.createDataFrame([(longer[0],), ("short",)], "name string")
    write_partitioned_csv(spark.createDataFrame(new, SCHEMA), path, ["k"], names=names)
    back = sorted(tuple(r) for r in read_partitioned_csv(spark, path, SCHEMA).collect())
    assert back == sorted([r for r in rows if r[0] != longer[0]] + new)
