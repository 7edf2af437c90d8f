"""Helpers for multi-pass jobs: checkpointing, table size estimation and concurrent execution.

Intermediate results are written to shared storage under ``spark.checkpoint.dir``, so they survive executor loss.
"""

from __future__ import annotations

import atexit
import gc
import pickle
import shutil
import tempfile
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from gapwright.functions.quoting import identifier
from gapwright.session import get_parallelism

MAX_CONCURRENT_STEPS = 12
MIN_TASK_BYTES = 2**20
# A worker that starts a task with more objects than this has imported libraries since the last gc.freeze().
MAX_UNFROZEN_OBJECTS = 20_000
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# The JVM does not JIT-compile methods whose bytecode exceeds this size.
METHOD_BYTES_SETTING = "spark.sql.codegen.hugeMethodLimit"
MAX_METHOD_BYTES = 8000


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a session that runs in a single process may leave that unset. It gets a temporary folder that lasts until
    the program ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="gapwright-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory and truncate its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete each step's shuffle files as soon as it finishes instead of waiting for garbage collection.

    Use this when every step ends in a checkpoint, so its shuffle output is never read again.
    """
    return _override_conf(spark, SHUFFLE_CLEANUP_SETTING, "true")


def split_codegen_methods(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark split generated code for wide tables into methods small enough to JIT-compile.

    The setting is session-wide, so concurrent steps should share a single ``with`` block.
    """
    return _override_conf(spark, METHOD_BYTES_SETTING, str(MAX_METHOD_BYTES))


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


class SizedTable(NamedTuple):
    """A checkpointed table with its row count and estimated in-memory size."""

    frame: DataFrame
    n_rows: int
    n_bytes: int

    def compact(self) -> DataFrame:
        """Coalesce the table by size to avoid tiny tasks, since the session retains metadata for every task."""
        return self.frame.coalesce(self.n_bytes // MIN_TASK_BYTES + 1)


def checkpoint_with_size(table: DataFrame | SizedTable) -> SizedTable:
    """Checkpoint a table and measure its size in the same pass. A ``SizedTable`` is returned unchanged."""
    if isinstance(table, SizedTable):
        return table
    row_size_sql = " + ".join(
        ["16L", *(_byte_size_sql(field) for field in table.schema)]
    )
    metrics = Observation()
    df = checkpoint(
        table.observe(
            metrics,
            expr("count(1) AS n_rows"),
            expr(f"coalesce(sum({row_size_sql}), 0L) AS n_bytes"),
        )
    )
    return SizedTable(df, **metrics.get)


def _byte_size_sql(field: StructField) -> str:
    name = identifier(field.name)
    data_type = field.dataType
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"24 + 8 * coalesce(array_size({name}), 0)"
    if isinstance(data_type, (StringType, BinaryType, ArrayType, MapType, StructType)):
        return f"16 + coalesce(octet_length(CAST({name} AS STRING)), 0)"
    return "8"


class ScratchDir:
    """A scratch directory for one iteration's intermediate tables, which the next iteration can delete."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, label)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and read it back."""
        return self._spark.read.schema(df.schema).parquet(self.write(name, df))

    def write(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as Parquet and return its path."""
        path = f"{self._folder}/{name}"
        df.write.parquet(path)
        return path

    def remove(self) -> None:
        """Delete the scratch directory. Its tables can't be read afterwards."""
        file_system, path = _hadoop_path(self._spark, self._folder)
        file_system.delete(path, True)


class CachedPartitions:
    """A shuffled RDD with ``transform`` applied per partition, cached with its partitioner across iterations.

    The first job that reads ``rdd`` persists it on the executors and checkpoints it in case an executor is lost.
    """

    def __init__(
        self,
        spark: SparkSession,
        shuffled: RDD,
        transform: Callable[[Iterable[Any]], Iterable[Any]],
    ):
        self._spark, self._shuffled = spark, shuffled
        get_shared_dir(self._spark)
        self.rdd = shuffled.mapPartitions(
            transform, preservesPartitioning=True
        ).persist(StorageLevel.MEMORY_AND_DISK)
        self.rdd.checkpoint()

    def release_shuffles(self) -> None:
        """Clean up upstream shuffle files if the RDD has been checkpointed."""
        if self._shuffled is not None and self.rdd.isCheckpointed():
            self._shuffled.cleanShuffleDependencies()
            self._shuffled = None

    def remove(self) -> None:
        """Unpersist ``rdd`` and delete its checkpoint. It can't be read afterwards."""
        self.release_shuffles()
        self.rdd.unpersist()
        if location := self.rdd.getCheckpointFile():
            file_system, path = _hadoop_path(self._spark, location)
            file_system.delete(path, True)


def list_committed_dirs(spark: SparkSession, location: str) -> list[str]:
    """List the names of subdirectories that have a ``_SUCCESS`` marker, on any Hadoop-compatible file system."""
    file_system, path = _hadoop_path(spark, location)
    children = (
        [status.getPath() for status in file_system.listStatus(path)]
        if file_system.exists(path)
        else []
    )
    return [
        child.getName()
        for child in children
        if file_system.exists(child.suffix("/_SUCCESS"))
    ]


def _hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so their Spark jobs share the cluster. Return results in input order."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [pool.submit(inherit_properties(step)) for step in steps]
        return [future.result() for future in futures]


def map_concurrently[Name, Result](
    spark: SparkSession, step: Callable[[Name], Result], names: Collection[Name]
) -> dict[Name, Result]:
    """Run ``step`` concurrently for each name and return the results keyed by name."""
    return dict(
        zip(
            names,
            run_concurrently(spark, *(partial(step, name) for name in names)),
            strict=True,
        )
    )


def broadcast[Value](spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast an object of bounded size along with its class definition, which executors may not have."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper(NamedTuple):
    value: Any

    def __reduce__(self) -> tuple[Callable[[bytes], Any], tuple[bytes]]:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def freeze_worker_gc() -> None:
    """Exclude the worker's imported libraries from garbage collection. Call this at the start of a task.

    A full collection runs after every task. For short tasks, traversing those libraries takes as long as the task.
    """
    if len(gc.get_objects()) > MAX_UNFROZEN_OBJECTS:
        gc.collect()
        gc.freeze()


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files to use every core. Skip the shuffle if it has enough partitions."""
    parallelism = get_parallelism(df.sparkSession)
    return (
        df
        if df.rdd.getNumPartitions() * 2 > parallelism
        else df.repartition(parallelism)
    )


def local_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as fitted statistics or labels, without triggering a job."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
