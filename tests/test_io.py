import os
import tempfile

from pyspark.sql import types as T

from strata.sources import io


def _scratch():
    return tempfile.mkdtemp(prefix="strata-io-")


def test_delimited_round_trip_replaces(spark):
    out = os.path.join(_scratch(), "tsv")
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    df = spark.createDataFrame([(1, "a, b"), (2, None)], schema)
    io.write_delimited(df, out)
    io.write_delimited(df, out)  # a rerun replaces, never appends
    back = io.read_tsv(spark, out, schema=schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted([(1, "a, b"), (2, None)], key=str)


def test_csv_with_quoted_commas_and_index(spark):
    path = os.path.join(_scratch(), "x.csv")
    # Made-up addresses for the test, with a quoted comma and a saved index column.
    with open(path, "w") as fh:
        fh.write(',name,price\n0,"Main St, Co. X",100\n1,"Quay",200\n')
    df = io.read_csv(spark, path)
    assert df.columns == ["name", "price"]
    assert [tuple(r) for r in df.orderBy("price").collect()] == [("Main St, Co. X", 100), ("Quay", 200)]


def test_reload_table_and_export_query(spark):
    out = os.path.join(_scratch(), "dist")
    df = spark.createDataFrame([(4.0, 3), (5.0, 1)], "rating double, rating_count bigint")
    assert io.export_query(df, out) == 2
    schema = T.StructType([T.StructField("rating", T.DoubleType()), T.StructField("rating_count", T.LongType())])
    t = io.reload_table(spark, "io_test_dist", out, schema)
    t = io.reload_table(spark, "io_test_dist", out, schema)
    assert sorted(map(tuple, t.collect())) == [(4.0, 3), (5.0, 1)]


def test_export_entities_prune_and_read_tree(spark):
    root = _scratch()
    df = spark.createDataFrame([("a", "1", 1.0, 9), ("a", "2", 2.0, 9), ("b", "1", 3.0, 9)],
                               "cohort string, subject string, x double, junk int")
    chosen = spark.createDataFrame([("a", "2")], "cohort string, subject string")
    path = io.export_entities(df, chosen, ["cohort", "subject"], os.path.join(root, "chosen"), extra=[("b", "1")])
    back = spark.read.schema("x double, junk int, cohort string, subject string").parquet(path)
    assert sorted(r.x for r in back.collect()) == [2.0, 3.0]
    pruned = io.prune_dataset(df, ["junk", "absent"], os.path.join(root, "pruned"))
    assert spark.read.parquet(pruned).columns == ["cohort", "subject", "x"]
    csv_root = os.path.join(root, "tree")
    for cohort, subject, x in (("a", "001", 1.0), ("b", "002", 2.0)):
        os.makedirs(os.path.join(csv_root, cohort, subject))
        with open(os.path.join(csv_root, cohort, subject, "glucose.csv"), "w") as fh:
            fh.write(f"x\n{x}\n")
    tree = io.read_tree(spark, os.path.join(csv_root, "*", "*", "glucose.csv"), r".*/([^/]+)/([^/]+)/glucose\.csv$",
                        ["cohort", "subject"], schema=T.StructType([T.StructField("x", T.DoubleType())]))
    assert sorted(map(tuple, tree.collect())) == [("a", "001", 1.0), ("b", "002", 2.0)]


def test_files_are_read_by_their_own_headers(spark, scratch):
    # Made-up files: columns in another order, missing, unknown, quoted, and a file without a header.
    texts = {"a/01": 'time,x,y\n"1, noon",1,2.5\n2,,', "a/02": "y,extra,time\n7,no,3\n", "b c/01": '"time"\n4\n', "b c/02": "5,6\n"}
    for place, text in texts.items():
        os.makedirs(os.path.join(scratch, "headed", place))
        with open(os.path.join(scratch, "headed", place, "x.csv"), "w") as file:
            file.write(text)
    found = io.read_headed_tree(spark, os.path.join(scratch, "headed", "*", "*", "x.csv"), "([^/]+)/([^/]+)/x.csv", ["k", "n"], {"time": "string", "x": "int", "y": "double"})
    assert sorted(map(tuple, found.collect())) == [("a", "01", "1, noon", 1, 2.5), ("a", "01", "2", None, None), ("a", "02", "3", None, 7.0), ("b c", "01", "4", None, None)]


def test_lines_of_headed_files_are_not_shuffled(spark, scratch):
    # Made-up files with empty fields.
    for name, text in (("a", 'time,x\n"",1\n,2\n'), ("b", "x,time\n3,4\n")):
        os.makedirs(os.path.join(scratch, "unshuffled", name))
        with open(os.path.join(scratch, "unshuffled", name, "x.csv"), "w") as file:
            file.write(text)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = io.read_headed_tree(spark, os.path.join(scratch, "unshuffled", "*", "x.csv"), "([^/]+)/x.csv", ["k"], {"time": "string", "x": "int"})
        assert set(map(tuple, found.collect())) == {("a", None, 1), ("a", None, 2), ("b", "4", 3)}
        assert "SortMergeJoin" not in found._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
