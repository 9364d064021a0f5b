"""Where jobs write: a shared work folder and append-only versioned tables.

Stored tables are Parquet. A run never deletes or overwrites: each write goes
to a fresh ``attempt=<id>`` directory and becomes visible only once a commit
marker naming that attempt is written. Readers take, per partition value, the
rows of the latest committed attempt. A rerun or a retried run therefore
replaces data logically without removing files, and a run stopped midway
leaves nothing visible.
"""

from __future__ import annotations

import json
import tempfile
import time
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from payloom.functions.frames import large

COMMITS = "_commits"


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and stream checkpoints.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one falls back to a new private temp
    folder; on a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix="payloom-")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The context's checkpoint folder, set from :func:`work_root` only when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = f"{work_root(spark)}/checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/payloom/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def cluster_for_write(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Gather each output partition's rows before a partitioned write.

    Without this every task writes a file for every partition value it holds. Adaptive execution
    splits a value that is larger than ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` over
    several tasks and files.
    """
    return df.hint("rebalance", *partition_by)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table to a new folder; fails rather than touch existing data."""
    if partition_by:
        df.transform(lambda d: cluster_for_write(d, partition_by)).write.mode(
            "errorifexists"
        ).partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("errorifexists").parquet(path)


def append_new(df: DataFrame, path: str, keys: list[str], partition_by: list[str]) -> DataFrame:
    """Append the rows whose ``keys`` the table at ``path`` doesn't hold yet; return the table."""
    new = df
    try:
        held = df.sparkSession.read.schema(df.schema).parquet(path).select(keys)
        new = df.join(large(held), keys, "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    cluster_for_write(new, partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("partitions", T.ArrayType(T.StringType())),
        T.StructField("schema", T.StringType()),  # of the rows, which an attempt without any doesn't show
    ]
)


class VersionedTable:
    """An append-only table whose partitions are replaced by newer versions.

    ``version`` is a sortable text that does not read as a number or a date
    (for example ``b000000000042`` or ``d2026-03-05``). Writing a
    version stores rows for some partition values; reading returns, for every
    partition value, the rows of the highest committed version that wrote it.
    Writing the same version again commits a new attempt that supersedes the
    earlier one.
    """

    def __init__(self, spark: SparkSession, path: str, partition_column: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_column = partition_column

    def write(self, df: DataFrame, version: str, partitions: list | None = None) -> None:
        """Store ``df`` as ``version``; ``partitions`` lists the values it replaces.

        When ``partitions`` is None the distinct partition values of ``df``
        are replaced. A partition listed but absent from ``df`` becomes empty.
        """
        # Attempts sort by time, so that a repeated write of a version replaces the earlier one.
        attempt = f"a{time.time_ns():020d}{uuid.uuid4().hex[:8]}"
        if partitions is None:
            partitions = [r[0] for r in df.select(self.partition_column).distinct().collect()]
        target = f"{self.path}/version={version}/attempt={attempt}"
        cluster_for_write(df, [self.partition_column]).write.mode("errorifexists").partitionBy(
            self.partition_column
        ).parquet(target)
        marker = self.spark.createDataFrame(
            [(version, attempt, [str(p) for p in partitions], df.schema.json())], _COMMIT_SCHEMA
        )
        marker.coalesce(1).write.mode("errorifexists").json(f"{self.path}/{COMMITS}/{version}-{attempt}")

    def commits(self) -> DataFrame | None:
        """The commit log; None only while no commit has been made. Other failures surface."""
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.path}/{COMMITS}/*")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def log(self, versions: list[str] | None = None) -> list[Row]:
        """The commits of these versions, or all, oldest first: one small record per write."""
        commits = self.commits()
        if commits is None:
            return []
        if versions is not None:
            commits = commits.where(F.col("version").isin(versions))
        return sorted(commits.collect(), key=lambda r: (r["version"], r["attempt"]))

    def read(self, schema: T.StructType | None = None, versions: list[str] | None = None) -> DataFrame | None:
        """Latest committed rows of every partition; None before the first commit.

        Only the attempt folders that hold current partitions are listed.
        With ``versions`` all others are ignored, such as those not yet published.
        """
        log = self.log(versions)
        latest = {part: (r["version"], r["attempt"]) for r in log for part in r["partitions"] or []}
        if not latest:
            return None
        paths = [f"{self.path}/version={v}/attempt={a}" for v, a in sorted(set(latest.values()))]
        schema = schema or T.StructType.fromJson(json.loads(log[-1]["schema"]))
        schema = T.StructType([*schema.fields, T.StructField("version", T.StringType()), T.StructField("attempt", T.StringType())])
        data = self.spark.read.option("basePath", self.path).schema(schema).parquet(*paths)
        keep = self.spark.createDataFrame(
            [(part, v, a) for part, (v, a) in latest.items()], "_part string, _version string, _attempt string"
        )
        data = (
            data.withColumn("_version", F.col("version").cast("string"))
            .withColumn("_attempt", F.col("attempt").cast("string"))
            .withColumn("_part", F.col(self.partition_column).cast("string"))
        )
        kept = data.join(F.broadcast(keep), ["_part", "_version", "_attempt"])
        return kept.drop("_part", "_version", "_attempt", "version", "attempt")
