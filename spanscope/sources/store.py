"""The Parquet span store.

Layers are stored together, in a folder for each ``annot_set`` and ``annot_type``, so a
query for one set or type reads only its folders.  Folders are named by copies of these
columns, as an empty value has no folder name of its own; the columns themselves stay in
the files.  The default save mode refuses to overwrite an existing store; pass
``mode='overwrite'`` to replace it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from spanscope.schema import STORED, STORED_SCHEMA

#: Columns whose values have folders of their own.
SPAN_FOLDERS = ["annot_set", "annot_type"]


def write_in_folders(rows: DataFrame, path: str, columns: Sequence[str], first: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Write ``rows`` with a folder for each value of the columns ``first``, and in these of copies of ``columns``.

    Rows of one folder are brought together, so that there are few small files, but a large
    folder is written by many tasks.
    """
    folders = [*first, *(f"in_{column}" for column in columns)]
    copied = rows.withColumns({f"in_{column}": F.col(column) for column in columns})
    copied.hint("rebalance", *map(F.col, folders)).write.mode(mode).partitionBy(*folders).parquet(path)


def folder_schema(schema: StructType, columns: Sequence[str], first: StructType = StructType()) -> StructType:
    """``schema`` with the columns that ``write_in_folders`` adds."""
    whole = StructType([*schema.fields, *first.fields])
    for column in columns:
        whole = whole.add(f"in_{column}", StringType())
    return whole


def only(rows: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Rows with one of ``values`` in ``column``, read from their folders alone."""
    values = list(values)
    # Empty and null values share a folder, whose name reads as null.
    return rows.where(F.coalesce(F.col(f"in_{column}").isin(values), F.lit(True)) & F.col(column).isin(values))


def write_annotations(annots: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write stored rows in folders by set and type; fails when ``path`` exists unless replacing."""
    write_in_folders(annots.select(*STORED), path, SPAN_FOLDERS, mode=mode)


def read_annotations(
    spark: SparkSession, path: str, sets: Iterable[str] | None = None, types: Iterable[str] | None = None
) -> DataFrame:
    """The rows of a span store, as they were written; ``sets`` and ``types`` limit what is read."""
    rows = spark.read.schema(folder_schema(STORED_SCHEMA, SPAN_FOLDERS)).parquet(path)
    for column, values in zip(SPAN_FOLDERS, (sets, types)):
        if values is not None:
            rows = only(rows, column, values)
    return rows.select(*STORED)
