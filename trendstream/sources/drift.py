"""How messages differ from their schema: undeclared, mistyped and misspelt fields.

Messages can hold any fields, so each is walked as parsed JSON next to the schema.  Every batch of
messages sends one row per field path, and Spark adds them up.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHOLE_NUMBERS = {T.ByteType: 8, T.ShortType: 16, T.IntegerType: 32, T.LongType: 64}


def fits(value, kind: T.DataType) -> bool:
    """Whether a JSON value other than null has the declared type; fields of objects are not checked."""
    if isinstance(kind, T.StructType):
        return isinstance(value, dict)
    if isinstance(kind, T.ArrayType):
        return isinstance(value, list) and all(v is None or fits(v, kind.elementType) for v in value)
    if isinstance(kind, T.BooleanType):
        return isinstance(value, bool)
    if type(kind) in WHOLE_NUMBERS:
        bits = WHOLE_NUMBERS[type(kind)] - 1
        return type(value) is int and -(1 << bits) <= value < 1 << bits
    if isinstance(kind, (T.FractionalType, T.DecimalType)):
        return type(value) in (int, float)
    return True


def fields(message: dict, schema: T.StructType) -> dict[str, tuple[bool, bool]]:
    """Each path with a value in ``message``: whether it is declared, and whether a value there doesn't fit."""
    found: dict[str, tuple[bool, bool]] = {}
    todo = [("", message, schema)]
    while todo:
        prefix, value, kind = todo.pop()
        if isinstance(value, list):
            todo += [(prefix, v, kind.elementType) for v in value if v is not None]
            continue
        if not isinstance(kind, T.StructType):
            continue
        declared = {f.name: f.dataType for f in kind.fields}
        for name, inner in value.items():
            if inner is None:
                continue
            path, known = prefix + name, name in declared
            wrong = known and not fits(inner, declared[name])
            before = found.get(path, (False, False))
            found[path] = (known or before[0], wrong or before[1])
            if known and not wrong and isinstance(inner, (dict, list)):
                todo.append((path + ".", inner, declared[name]))
    return found


def _message(value: bytes | None):
    def reject(name):
        raise ValueError(name)
    try:
        return json.loads((value or b"").decode("utf-8", "replace"), parse_constant=reject)
    except (ValueError, RecursionError):
        return None


def schema_drift(records: DataFrame, schema: T.StructType) -> DataFrame:
    """One row per field path with a value in some message: ``path, declared, messages, mistyped,
    first_seen``.

    ``records`` are topic records; values that are no JSON object are left out.  Paths join names by
    dots and array elements add nothing.  Names are case-sensitive.  Nothing inside undeclared or
    mistyped values is reported; an element that doesn't fit counts for its array.
    """
    out = pa.schema([("path", pa.string()), ("declared", pa.bool_()), ("messages", pa.int64()),
                     ("mistyped", pa.int64()), ("first_seen", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals: dict[str, list] = {}
            for value, at in zip(batch.column("value").to_pylist(), batch.column("at").to_pylist(),
                                 strict=True):
                message = _message(value)
                if not isinstance(message, dict):
                    continue
                for path, (known, wrong) in fields(message, schema).items():
                    row = totals.setdefault(path, [False, 0, 0, at])
                    row[0] |= known
                    row[1] += 1
                    row[2] += wrong
                    row[3] = min(row[3], at)
            yield pa.RecordBatch.from_pylist(
                [dict(zip(out.names, (path, *row), strict=True)) for path, row in totals.items()], out)

    found = records.select("value", F.unix_micros("timestamp").alias("at")).mapInArrow(
        run, "path string, declared boolean, messages long, mistyped long, first_seen long")
    return found.groupBy("path").agg(
        F.max("declared").alias("declared"), F.sum("messages").alias("messages"),
        F.sum("mistyped").alias("mistyped"), F.timestamp_micros(F.min("first_seen")).alias("first_seen"))
