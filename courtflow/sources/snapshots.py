"""Stored tables that change by whole parts, visible only once committed.

A stored table is a folder holding data folders and a ``_commits`` folder.
Every write goes to a fresh data folder (never over an existing one); a
numbered commit file then lists the data folders that make up the table,
each with the partition values it contributes, and any progress marks of
the job that wrote it.  Readers take the highest commit, so a part is
visible only after its commit, a stopped job leaves the table as it was,
and replacing a season or a bucket never deletes a file.

Commit files are a few hundred bytes written through the cluster's Hadoop
file system.  They are written under another name and renamed once complete,
without overwriting, so a stop never leaves half a commit and two writers
cannot claim the same number.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"


@dataclass
class Part:
    """One data folder and the values of the partition column it holds."""

    path: str
    values: list = field(default_factory=list)


@dataclass
class Snapshot:
    version: int = 0
    parts: list[Part] = field(default_factory=list)
    marks: dict = field(default_factory=dict)

    def values(self) -> set:
        return {v for p in self.parts for v in p.values}

    def replacing(self, new_parts: list[Part], marks: dict | None = None) -> "Snapshot":
        """The next snapshot: ``new_parts`` take over their partition values
        from the older parts, which keep the rest."""
        taken = {v for p in new_parts for v in p.values}
        return Snapshot(self.version + 1, self._parts_without(taken) + new_parts, {**self.marks, **(marks or {})})

    def without(self, values: set, marks: dict | None = None) -> "Snapshot":
        """The next snapshot, which no longer has these partition values."""
        return Snapshot(self.version + 1, self._parts_without(values), {**self.marks, **(marks or {})})

    def _parts_without(self, values: set) -> list[Part]:
        kept = [Part(p.path, [v for v in p.values if v not in values]) for p in self.parts]
        return [p for p in kept if p.values]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _commit_name(version: int) -> str:
    return f"{version:010d}.json"


def latest(spark: SparkSession, table: str) -> Snapshot:
    """The table's newest committed snapshot (empty if none)."""
    fs, folder = _fs(spark, f"{table.rstrip('/')}/{COMMITS}")
    if not fs.exists(folder):
        return Snapshot()
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    versions = sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())
    if not versions:
        return Snapshot()
    jvm = spark.sparkContext._jvm
    fs2, path = _fs(spark, f"{table.rstrip('/')}/{COMMITS}/{_commit_name(versions[-1])}")
    stream = fs2.open(path)
    try:
        text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    doc = json.loads(text)
    return Snapshot(doc["version"], [Part(p["path"], p["values"]) for p in doc["parts"]],
                    doc.get("marks", {}))


def commit(spark: SparkSession, table: str, snapshot: Snapshot) -> Snapshot:
    """Write ``snapshot`` as the table's next commit; fails if the number is taken."""
    doc = {"version": snapshot.version,
           "parts": [{"path": p.path, "values": p.values} for p in snapshot.parts],
           "marks": snapshot.marks}
    folder = f"{table.rstrip('/')}/{COMMITS}"
    fs, unfinished = _fs(spark, f"{folder}/{uuid.uuid4().hex}.unfinished")
    out = fs.create(unfinished, False)
    try:
        out.write(bytearray(json.dumps(doc, sort_keys=True).encode("utf-8")))
    finally:
        out.close()
    _rename_new(spark, unfinished, f"{folder}/{_commit_name(snapshot.version)}")
    return snapshot


def _rename_new(spark: SparkSession, source, target: str) -> None:
    """Give a complete file its final name, failing if that name exists."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    path = jvm.org.apache.hadoop.fs.Path(target)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        path.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_options = gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    context.rename(source, path, no_options)


def new_data_folder(table: str, label: str) -> str:
    return f"{table.rstrip('/')}/data/{label}-{uuid.uuid4().hex[:16]}"


def write_part(df: DataFrame, table: str, label: str, partition_column: str) -> str:
    """Write ``df`` partitioned by ``partition_column`` into a fresh folder."""
    folder = new_data_folder(table, label)
    df.write.mode("errorifexists").partitionBy(partition_column).parquet(folder)
    return folder


def read(spark: SparkSession, table: str, schema, partition_column: str,
         snapshot: Snapshot | None = None) -> DataFrame:
    """The rows of a snapshot (the newest by default), columns in ``schema`` order.

    Each part is read with only its own partition values, which Spark turns
    into partition pruning, so a superseded season inside an older part is
    never listed or read.
    """
    snapshot = snapshot or latest(spark, table)
    columns = [f.name for f in schema.fields]
    if not snapshot.parts:
        return spark.createDataFrame([], schema)
    frames = []
    for part in snapshot.parts:
        listed = [v for v in part.values if v is not None]
        keep = F.col(partition_column).isin(listed) if listed else F.lit(False)
        if None in part.values:
            keep = keep | F.col(partition_column).isNull()
        df = (spark.read.schema(schema).option("basePath", part.path).parquet(part.path)
              .where(keep))
        frames.append(df.select(*columns))
    return reduce(DataFrame.unionByName, frames)
