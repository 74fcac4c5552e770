"""Run Python code over Arrow batches of texts while the rest of each row passes through."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows, and bytes or entries of their values, that are turned into Python objects at a time; one long value may exceed them.
SLICE_ROWS = 500
SLICE_SIZE = 1 << 20


def sizes(values: pa.Array) -> np.ndarray:
    """Bytes of texts, entries of lists, and for structs the sum over their fields."""
    if pa.types.is_struct(values.type):
        return sum(map(sizes, values.flatten()), np.zeros(len(values), np.int64))
    measure = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    return pc.fill_null(measure(values), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def slices(values: pa.Array) -> Iterator[tuple[int, int]]:
    """Start and length of runs of rows that are small enough to be worked on together."""
    filled = np.cumsum(sizes(values) + SLICE_SIZE // SLICE_ROWS) // SLICE_SIZE
    starts = np.flatnonzero(np.diff(filled, prepend=-1))
    return zip(starts.tolist(), np.diff(starts, append=len(values)).tolist())


def add_results(df: DataFrame, keep: Sequence[str], value: Column, fields: T.StructType,
                work: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """Columns ``row`` (a struct of the kept columns, unchanged) and ``fields`` (what ``work`` returns).

    ``work`` gets a slice of ``value`` and returns one array for each field.
    Kept columns travel in their struct, so their names cannot clash with the
    results.
    """
    narrow = df.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), value.alias("value"))
    schema = T.StructType([narrow.schema["row"], *fields])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, rows in slices(batch.column(1)):
                part = batch.slice(at, rows)
                yield pa.RecordBatch.from_arrays([part.column(0), *work(part.column(1))], names=names)

    return narrow.mapInArrow(run, schema)


def lists(lengths: Sequence[int], values: pa.Array) -> pa.Array:
    """A list array whose rows take ``lengths`` values each."""
    ends = [0]
    for n in lengths:
        ends.append(ends[-1] + n)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
