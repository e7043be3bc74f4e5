"""Quoted CSV read in many splits gives back every row, on texts made up for the test."""

import random
from collections import Counter

import pytest

from quarry.sources.quoted_csv import read_quoted_csv, write_quoted_csv

SCHEMA = "id bigint, note string, price double, tag string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    parts = ['"', '""', ",", "\n", "\r\n", "\r", "\\", " ", "word", "é👍", '"\n', "\n\n", "NULL", ""]
    text = lambda: rng.choice([None, "", " padded ", "plain", "".join(rng.choice(parts) for _ in range(rng.randint(1, 60)))])
    rows = [(rng.choice([None, i]), text(), rng.choice([None, 0.5, -3e9]), text()) for i in range(250)]
    return rows + [(1, "line\n" * 1500 + '"', 1.0, "long"), (None, None, None, None), (None, "", None, "")] + rows[:3]


@pytest.mark.parametrize("split_bytes, files", [(900, 1), (4000, 3), (1 << 27, 1)])
def test_every_value_comes_back_wherever_files_are_cut(spark, rows, tmp_path, split_bytes, files):
    path = str(tmp_path / "notes")
    write_quoted_csv(spark.createDataFrame(rows, SCHEMA).coalesce(files), path)
    settings = {"spark.sql.files.maxPartitionBytes": str(split_bytes), "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        if split_bytes < 1 << 20:
            assert spark.read.text(path).rdd.getNumPartitions() > 5
        found = read_quoted_csv(spark, path, SCHEMA)
        assert found.columns == ["id", "note", "price", "tag"]
        assert Counter(map(tuple, found.collect())) == Counter(rows)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_a_record_with_a_missing_field_stops_the_read(spark, tmp_path):
    spark.createDataFrame([("1,a,0.5,b",), ("2,a",)], "value string").write.text(str(tmp_path / "bad"))
    with pytest.raises(Exception, match="Expected 4 columns"):
        read_quoted_csv(spark, str(tmp_path / "bad"), SCHEMA)
