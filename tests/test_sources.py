"""File sources and sinks: exact round trips on rows built here, odd values included."""

import os
import tempfile

from pyspark.sql import functions as F

from quarry.sources import catalog
from quarry.sources import files as io
from quarry.sources.sequence import read_sequence_file, write_sequence_file


def _folder():
    return tempfile.mkdtemp(prefix="io-")


def test_lines_whole_files_and_key_value(spark):
    folder = _folder()
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write("1 2 3\nk\tv\tw\n")
    with open(os.path.join(folder, "b.txt"), "w") as f:
        f.write("10 20\n")
    assert io.read_lines(spark, folder).count() == 3
    whole = {os.path.basename(r.path): r.content for r in io.read_whole_files(spark, folder).collect()}
    assert whole["b.txt"] == "10 20\n"
    kv = [tuple(r) for r in io.read_key_value_text(spark, os.path.join(folder, "a.txt")).collect()]
    assert ("k", "v\tw") in kv and ("1 2 3", None) in kv


def test_multiline_csv_and_csv_round_trip(spark):
    folder = _folder()
    with open(os.path.join(folder, "m.csv"), "w") as f:
        f.write('1,"two\nlines"\n2,"say ""hi"""\n')
    rows = sorted(tuple(r) for r in io.read_multiline_csv(spark, folder, "id int, text string").collect())
    assert rows == [(1, "two\nlines"), (2, 'say "hi"')]
    df = spark.createDataFrame([(1, None, " lead"), (2, "", "trail "), (3, 'q"uote', "a,b")], "id int, a string, b string")
    out = os.path.join(_folder(), "csv")
    io.write_csv(df, out)
    back = io.read_csv(spark, out, "id int, a string, b string")
    assert back.exceptAll(df).isEmpty() and df.exceptAll(back).isEmpty()


def test_json_and_parquet_round_trip(spark):
    df = spark.createDataFrame([(1, None, 2.5), (2, "é", None)], "id int, s string, x double")
    folder = _folder()
    io.write_json(df, os.path.join(folder, "j"))
    io.write_parquet(df, os.path.join(folder, "p"), codec="zstd")
    for back in (io.read_json_typed(spark, os.path.join(folder, "j"), "id int, s string, x double"),
                 io.read_parquet(spark, os.path.join(folder, "p"))):
        assert back.exceptAll(df).isEmpty() and df.exceptAll(back).isEmpty()


def test_sequence_file_round_trip(spark):
    df = spark.createDataFrame([("AAA", 3), ("B", 0)], "k string, n int")
    path = os.path.join(_folder(), "seq")
    write_sequence_file(df, "k", "n", path)
    back = read_sequence_file(spark, path, "k string, n int")
    assert sorted(tuple(r) for r in back.collect()) == [("AAA", 3), ("B", 0)]


def test_create_and_load_table_appends(spark):
    folder = _folder()
    with open(os.path.join(folder, "rows.csv"), "w") as f:
        f.write("1,a\n2,b\n")
    name = "loaded_" + os.path.basename(folder).replace("-", "_")
    catalog.create_and_load_table(spark, name, "id int, v string", folder)
    table = catalog.create_and_load_table(spark, name, "id int, v string", folder)
    assert table.count() == 4 and table.filter(F.col("v") == "a").count() == 2
