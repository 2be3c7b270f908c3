"""Per-document work in Python tasks: columns computed from one text column of each row."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

TYPES = {
    "string": (T.StringType(), pa.string()),
    "binary": (T.BinaryType(), pa.binary()),
    "boolean": (T.BooleanType(), pa.bool_()),
    "int": (T.IntegerType(), pa.int32()),
    "long": (T.LongType(), pa.int64()),
    "double": (T.DoubleType(), pa.float64()),
    "longs": (T.ArrayType(T.LongType()), pa.list_(pa.int64())),
    "ints": (T.ArrayType(T.IntegerType()), pa.list_(pa.int32())),
    "floats": (T.ArrayType(T.FloatType()), pa.list_(pa.float32())),
    "strings": (T.ArrayType(T.StringType()), pa.list_(pa.string())),
}

# Rows handed to a function at once: small enough that even very long texts stay bounded.
ROWS_AT_ONCE = 256


def struct(fields: dict[str, str]) -> T.StructType:
    """A Spark schema from ``{column name: key of TYPES}``."""
    return T.StructType([T.StructField(name, TYPES[kind][0]) for name, kind in fields.items()])


def record_batch(fields: dict[str, str], columns: Sequence[Iterable]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, type=TYPES[kind][1]) for c, kind in zip(columns, fields.values(), strict=True)], names=list(fields)
    )


def annotate(df: DataFrame, column: str, fields: dict[str, str],
             prepare: Callable[[], Callable[[list], Sequence[Iterable]]], keep_source: bool = True,
             as_arrow: bool = False) -> DataFrame:
    """``df`` with the columns ``fields`` computed from the values of ``column``.

    ``prepare`` runs once per task and returns a function from a list of values to one
    list per field. All columns of ``df`` are kept, except that a column whose name
    (in any case) is that of a result is replaced by the result, and ``column`` itself is
    left out without ``keep_source``. With ``as_arrow`` the function gets an Arrow array
    instead of a list, which spares long lists of numbers the way through Python. No row is dropped, added or moved, so repeated rows
    and null keys need no care.
    """
    source = df.columns.index(column)
    new = {name.lower() for name in fields}
    kept = [i for i, name in enumerate(df.columns) if name.lower() not in new and (keep_source or i != source)]
    schema = T.StructType([df.schema.fields[i] for i in kept] + struct(fields).fields)
    names = schema.names

    def run(batches):
        compute = prepare()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                values = part.column(source)
                results = record_batch(fields, compute(values if as_arrow else values.to_pylist()))
                yield pa.RecordBatch.from_arrays([part.column(i) for i in kept] + results.columns, names=names)

    return df.mapInArrow(run, schema)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
