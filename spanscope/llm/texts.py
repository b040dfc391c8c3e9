"""Running Python functions over the whole texts or the sorted groups of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of values that are turned into Python objects at once.
SLICE_BYTES = 16 << 20


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``SLICE_BYTES``, so that long values don't pile up in memory."""
    rows = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, 1))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def map_values(
    table: DataFrame, keep: Sequence[str], value: str, outputs: str, start: Callable[[], Callable]
) -> DataFrame:
    """``keep`` and the columns ``outputs`` (DDL), which ``start()`` computes from a list of values.

    ``start`` runs once in each task and returns a function from a list of values
    to one list for each output column.  Rows keep their number and order.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    rows = table.select(*keep, F.col(value).alias("value"))
    made = StructType.fromDDL(outputs)
    schema = StructType([*rows.schema.fields[:-1], *made.fields])
    types = to_arrow_schema(made).types
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            for part in slices(batch):
                *kept, values = part.columns
                columns = function(values.to_pylist())
                yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, columns, types)], names=names)

    return rows.mapInArrow(run, schema)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list[np.ndarray]]:
    """The columns of each run of rows with equal values in the first ``keys`` columns, which hold integers.

    For partitions sorted by these columns; a run may span batches.
    """
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, (None,)):
        if batch is not None and not batch.num_rows:
            continue
        table = pa.Table.from_batches([*held, *([batch] if batch is not None else [])]) if held or batch else None
        if table is None:
            return
        columns = [table.column(i).to_numpy() for i in range(keys)]
        changes = np.flatnonzero(np.any([column[1:] != column[:-1] for column in columns], axis=0)) + 1
        bounds = [0, *changes.tolist()]
        if batch is None:
            bounds.append(table.num_rows)
        for start, stop in pairwise(bounds):
            yield [column.to_numpy() for column in table.slice(start, stop - start).columns]
        held = table.slice(bounds[-1]).to_batches() if batch is not None else []
