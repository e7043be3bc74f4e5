"""Find the structure of JSON lines: every field path, with the types that stand there."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Number(str):
    """A number as it was written, as its value does not matter here."""


def refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def type_name(value: object) -> str:
    if isinstance(value, Number):
        return "decimal" if any(sign in value for sign in ".eE") else "integer"
    return {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}[type(value)]


def paths_and_types(line: str | None) -> set[tuple[str | None, str]]:
    """All ``(path, type)`` of a line, or ``(None, "invalid")`` if it is not one JSON object."""
    try:
        value = json.loads(line or "", parse_int=Number, parse_float=Number, parse_constant=refuse)
    except (ValueError, RecursionError):
        return {(None, "invalid")}
    if not isinstance(value, dict):
        return {(None, "invalid")}
    found, open_values = set(), [("", value)]
    while open_values:
        path, value = open_values.pop()
        found.add((path, type_name(value)))
        if isinstance(value, dict):
            open_values += [(f"{path}.{key}" if path else key, inner) for key, inner in value.items()]
        elif isinstance(value, list):
            open_values += [(f"{path}[]", inner) for inner in value]
    return found


def json_profile(df: DataFrame, line: str) -> DataFrame:
    """Number of ``lines`` that hold each ``path`` and ``type`` at least once.

    Keys are joined by dots, ``[]`` stands for the elements of an array, and the
    whole object has the empty path. Numbers without point and exponent are
    integers of any size. Lines that are not one strict JSON object are counted
    in a row with a null path. Each batch of lines is counted before the shuffle.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = Counter(pair for text in batch[line] for pair in paths_and_types(text))
            yield pd.DataFrame([(*pair, n) for pair, n in counts.items()], columns=["path", "type", "lines"])

    counts = df.select(line).mapInPandas(count, "path string, type string, lines long")
    return counts.groupBy("path", "type").agg(F.sum("lines").alias("lines"))
