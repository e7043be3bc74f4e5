"""Quoted CSV whose fields run over many lines: written from a table, and read by many tasks however large a file is."""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.windows import saved


def write_quoted_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` without a header. A null is an empty field, an empty text a pair of quotes.

    Fields that hold a comma, a quote or a line break stand in quotes, with quotes inside them doubled.
    """
    def field(name: str):
        text = F.col(name).cast("string")
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(F.when((text == "") | F.rlike(text, F.lit(r'[",\r\n]')), quoted).otherwise(text), F.lit(""))

    df.select(F.concat_ws(",", *[field(name) for name in df.columns]).alias("value")).write.text(path)


def read_quoted_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files of any size in many tasks, with the declared ``schema`` and every value as it was written.

    Spark cuts large files into splits, and a cut may fall into a quoted field. So
    a first pass counts the quotes of each split; their running sum tells whether
    a split begins inside a field. Then each task parses the records that lie
    within its splits. Only those across a cut are put together afterwards.

    The result is stored in the shared folder, so files are parsed once. A record
    with a wrong number of fields or a value of another type stops the read.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"), "value")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    earlier = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("_file", "_start").agg(F.sum(quotes).alias("quotes")).select(
        "_file", "_start", (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1).alias("inside"))
    # One row per split. A broadcast leaves the lines in their order, which a shuffle would not.
    known = lines.join(F.broadcast(splits), ["_file", "_start"], "left").select("_file", "_start", "inside", "value")

    empty = spark.createDataFrame([], schema)
    fields = empty.toArrow().schema
    cut = "_file string, _start long, _opens boolean, _text string"
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in empty.schema)
    parsed = saved(known.mapInArrow(lambda batches: parse_splits(batches, fields), f"{columns}, {cut}"), "quoted-csv")

    in_file = Window.partitionBy("_file").orderBy("_start", "_opens")
    opened = F.last(F.when(F.col("_opens"), F.col("_start")), ignorenulls=True).over(in_file)
    parts = parsed.filter("_text is not null").select("_file", "_start", "_opens", "_text", opened.alias("_record"))
    across = parts.groupBy("_file", "_record").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_start", "_opens", "_text"))), lambda part: part["_text"]), "\n").alias("value"))
    joined = across.select("value").mapInArrow(
        lambda batches: (records for batch in batches for records in parse_records(batch["value"], fields)), columns)
    return parsed.filter("_text is null").select(*empty.columns).unionByName(joined)


def parse_records(lines: pa.Array, fields: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Typed rows of whole records, given as lines or as texts with line breaks. Times are in UTC."""
    if len(lines):
        kinds = {field.name: pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type for field in fields}
        text = "\n".join(lines.to_numpy(zero_copy_only=False)).encode() + b"\n"
        table = csv.read_csv(
            io.BytesIO(text), csv.ReadOptions(use_threads=False, block_size=len(text) + 1, column_names=fields.names),
            csv.ParseOptions(newlines_in_values=True, ignore_empty_lines=False),
            csv.ConvertOptions(column_types=kinds, null_values=[""], strings_can_be_null=True, quoted_strings_can_be_null=False))
        yield from table.cast(fields).to_batches()


def parse_splits(batches: Iterator[pa.RecordBatch], fields: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Typed rows of the records within each split, and as ``_text`` the lines of those that a cut runs through.

    ``_opens`` tells the beginning of such a record from what continues it.
    """
    names = [*fields.names, "_file", "_start", "_opens", "_text"]

    def rows(records: pa.RecordBatch) -> pa.RecordBatch:
        kinds = pa.string(), pa.int64(), pa.bool_(), pa.string()
        return pa.RecordBatch.from_arrays([*records.columns, *[pa.nulls(len(records), kind) for kind in kinds]], names)

    def fragment(opens: bool) -> Iterator[pa.RecordBatch]:
        if pending:
            text = "\n".join(line for lines in pending for line in lines.to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([*[pa.nulls(1, field.type) for field in fields], *[
                pa.array([value]) for value in (*split, opens, text)]], names)

    # Lines of the record that is still open, and whether it began in an earlier split.
    split, pending, odd, continued = None, [], 0, False
    for batch in batches:
        files, starts = batch["_file"].to_numpy(zero_copy_only=False), batch["_start"].to_numpy()
        changes = np.flatnonzero((files[1:] != files[:-1]) | (starts[1:] != starts[:-1])) + 1
        for first, end in zip([0, *changes], [*changes, len(batch)]) if len(batch) else ():
            if split != (files[first], starts[first]):
                yield from fragment(not continued)
                inside = batch["inside"][first].as_py()
                if inside is None:
                    raise RuntimeError(f"{files[first]} was cut in other places than before; read it again")
                split, pending, odd, continued = (files[first], starts[first]), [], int(inside), inside
            lines = batch["value"].slice(first, end - first)
            after = (odd + np.cumsum(pc.count_substring(lines, '"').to_numpy())) % 2
            odd = int(after[-1])
            ends = np.flatnonzero(after == 0) + 1
            if len(ends) and (pending or continued):
                pending.append(lines[:ends[0]])
                if continued:
                    yield from fragment(False)
                else:
                    whole = pa.array(["\n".join(line for part in pending for line in part.to_numpy(zero_copy_only=False))])
                    yield from map(rows, parse_records(whole, fields))
                pending, continued = [], False
                yield from map(rows, parse_records(lines[ends[0]:ends[-1]], fields))
            elif len(ends):
                yield from map(rows, parse_records(lines[:ends[-1]], fields))
            rest = lines[ends[-1] if len(ends) else 0:]
            if len(rest):
                pending.append(rest)
    yield from fragment(not continued)
