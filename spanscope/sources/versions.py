"""Tables of documents that change together.

A versioned store holds tables with a ``doc_id``.  The rows of each lie in buckets by a hash
of that id.  A change writes the buckets that it touches into new folders, then one small
file that says which folder holds each bucket of each table.  That file makes the change
visible, all at once: whoever reads before sees the old rows of every table, and whoever
reads after sees the new ones.  A change that stops halfway leaves folders that nothing
refers to, and can be repeated.  Nothing is overwritten, so earlier readers go on undisturbed.

One change is made at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spanscope.sources.store import folder_schema, only, write_in_folders
from spanscope.tables import read_if_written

#: Of each table: where its buckets lie, its own columns, and those whose values have folders.
LOG = "version long, name string, holders array<string>, columns string, folders array<string>"
PLACES = StructType().add("part", "string").add("bucket", "integer")


def bucket_of(doc_id: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(buckets)).cast("int")


@dataclass(frozen=True)
class StoredTable:
    """One table of a version."""

    spark: SparkSession
    path: str
    version: int
    holders: list[str]
    columns: StructType
    folders: list[str]

    def buckets(self, wanted: Iterable[int] | None = None, **values: Iterable[str]) -> DataFrame:
        """The rows in the ``wanted`` buckets, all by default; ``values`` limits columns that have folders."""
        places: dict[str, list[int]] = {}
        for bucket in range(len(self.holders)) if wanted is None else wanted:
            places.setdefault(self.holders[bucket], []).append(bucket)
        if not places:
            return self.spark.createDataFrame([], self.columns)
        schema = folder_schema(self.columns, self.folders, PLACES)
        paths = [f"{self.path}/part={part}" for part in places]
        rows = self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        rows = rows.where(reduce(or_, ((F.col("part") == part) & F.col("bucket").isin(own) for part, own in places.items())))
        for column, some in values.items():
            rows = only(rows, column, some)
        return rows.select(*self.columns.names)


def open_version(spark: SparkSession, root: str) -> dict[str, StoredTable]:
    """The tables of the newest version in the folder ``root`` by name; none if nothing was published there."""
    log = read_if_written(spark, f"{root}/versions", LOG)
    if log is None:
        return {}
    newest = log.groupBy("name").agg(F.max_by(F.struct("version", "holders", "columns", "folders"), "version").alias("last"))
    return {
        name: StoredTable(
            spark, f"{root}/tables/{name}", last.version, last.holders, StructType.fromJson(json.loads(last.columns)), last.folders
        )
        for name, last in newest.collect()
    }


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All rows of one table of the newest version."""
    return open_version(spark, root)[name].buckets()


def publish(
    spark: SparkSession,
    root: str,
    tables: dict[str, DataFrame],
    changed: DataFrame | None = None,
    folders: Sequence[str] = (),
    buckets: int = 16,
) -> int:
    """Make ``tables`` part of a new version in the folder ``root``, and return its number.

    ``changed`` holds the ``doc_id`` of every document that changes, those in ``tables``
    included: all its earlier rows go, the others stay, and only buckets of such documents
    are written.  Without it, the given tables are replaced whole.  Tables that are not given
    stay as they are.  Columns named in ``folders`` get a folder for each value in the tables
    that have them.  ``buckets`` counts for new tables; choose it so that one holds a few
    gigabytes at most.
    """
    before = open_version(spark, root)
    version = 1 + max((table.version for table in before.values()), default=0)
    part, entries = f"{version}-{uuid.uuid4().hex[:12]}", []
    for name, rows in tables.items():
        old, columns = before.get(name), [column for column in folders if column in rows.columns]
        count = len(old.holders) if old else buckets
        holders, schema = [part] * count, rows.schema
        if old and changed is not None:
            ids = changed.select(F.col("doc_id").alias("changed_id")).distinct()
            touched = {row[0] for row in ids.select(bucket_of(F.col("changed_id"), count)).distinct().collect()}
            earlier = old.buckets(sorted(touched))
            kept = earlier.join(ids, earlier["doc_id"].eqNullSafe(ids["changed_id"]), "left_anti")
            rows = kept.unionByName(rows.select(*old.columns.names))
            holders = [part if bucket in touched else holder for bucket, holder in enumerate(old.holders)]
            schema, columns = old.columns, old.folders
        if part in holders:
            placed = rows.withColumn("bucket", bucket_of(F.col("doc_id"), count))
            write_in_folders(placed, f"{root}/tables/{name}/part={part}", columns, first=["bucket"])
        entries.append((version, name, holders, schema.json(), columns))
    spark.createDataFrame(entries, LOG).coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return version


def write_documents(docs: DataFrame, root: str, name: str = "documents") -> None:
    """Store one row for each document of ``docs``; documents that were stored before are replaced, others stay."""
    publish(docs.sparkSession, root, {name: docs.dropDuplicates(["doc_id"])}, docs.select("doc_id"))
