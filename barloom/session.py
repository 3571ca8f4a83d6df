"""Spark session setup and job helpers for output directories, parallelism and temporary caching."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_HUGE_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
_JIT_MAX_METHOD_BYTES = 8000


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Broadcast based on runtime statistics only; compressed file size is a poor estimate of data size.
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
        # Feature jobs generate more classes than the default codegen cache holds, which would force recompilation.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.codegen.useIdInClassName": "false",
    }
    builder = SparkSession.builder.appName("barloom").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_huge_method_limit(spark: SparkSession) -> None:
    """Limit generated methods to a size the JVM can JIT-compile, unless the user has already set a limit.

    Without this, a stage that projects a hundred features in one method is interpreted and runs several times slower.
    """
    if spark.conf.get(_HUGE_METHOD_LIMIT, None) is None:
        spark.conf.set(_HUGE_METHOD_LIMIT, _JIT_MAX_METHOD_BYTES)


def resolve_output_dir(spark: SparkSession, output: str | None, job_name: str) -> str:
    """``output`` if given, else a new folder for this run under the cluster's ``spark.checkpoint.dir``."""
    if output is not None:
        return str(output)
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "pass an output folder, or set spark.checkpoint.dir to a shared one"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="barloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/barloom/{job_name}-{uuid.uuid4().hex}"


def get_task_count(spark: SparkSession, per_core: int = 1) -> int:
    """Return the configured shuffle partition count or ``per_core`` tasks per core, whichever is larger."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, per_core * spark.sparkContext.defaultParallelism)


def get_input_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the DataFrame's input files, counting only those Spark can list."""
    jvm = rows.sparkSession._jvm
    hadoop_conf = rows.sparkSession._jsc.hadoopConfiguration()
    to_path = jvm.org.apache.hadoop.fs.Path
    to_uri = jvm.java.net.URI
    paths = (to_path(to_uri(file)) for file in rows.inputFiles())
    return sum(
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    )


def repartition_if_needed(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if there are fewer partitions than cores. Intended for scans with high row fan-out."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores, key) if rows.rdd.getNumPartitions() < cores else rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily cache a DataFrame used by several actions. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
