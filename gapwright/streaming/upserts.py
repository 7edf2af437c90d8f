"""Streaming upserts into a Parquet table, applied exactly once per micro-batch."""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.streaming import DataStreamWriter

from gapwright.runtime import list_committed_dirs, local_table
from gapwright.sources.outputs import Outputs

SEGMENTS_PER_MERGE = 8
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# Up to this many keys are pushed down as an IN predicate, so the scan can skip row groups that can't match.
MAX_NAMED_KEYS = 1000


def run_until_caught_up(writer: DataStreamWriter, outputs: Outputs) -> None:
    """Process all data that has arrived since the last run, then stop the query."""
    query = (
        writer.option("checkpointLocation", outputs.path("_progress"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


class _Segment(NamedTuple):
    """A directory holding the latest rows per key from batches ``first`` through ``last``.

    The directory name includes the ``started`` timestamp of the write attempt, so retries never overwrite data.
    """

    first: int
    last: int
    n_merges: int
    started: int


class KeyedTable:
    """A merge-on-read Parquet table in which each batch replaces all rows for the keys it contains.

    Each batch writes only its own rows as a new segment, and reads return the latest batch for each key. Segments are
    immutable and visible only once committed, so batches are atomic and replays after a failure are idempotent. Eight
    segments of the same level are compacted into one, so a row is rewritten about once per eightfold growth of the
    stream. Superseded segments are retained for in-flight readers and may be deleted later.
    """

    def __init__(
        self, spark: SparkSession, outputs: Outputs, name: str, schema: str, key: str
    ):
        self._spark = spark
        self._path = outputs.path(name)
        self._schema = f"{schema}, batch_id bigint"
        self._key = key

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._latest(self._scan(self._segments())).drop("batch_id")

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return the current rows for the given keys."""
        rows = self._scan(self._segments())
        key_rows = keys.select(self._key).take(MAX_NAMED_KEYS + 1)
        if len(key_rows) > MAX_NAMED_KEYS:
            return self._latest(rows.join(keys, self._key, "left_semi")).drop(
                "batch_id"
            )
        return self._latest(
            rows.where(col(self._key).isin([key for (key,) in key_rows]))
        ).drop("batch_id")

    def upsert(self, batch_id: int, build_updates: Callable[[], DataFrame]) -> None:
        """Replace the rows for every key in ``build_updates()``, which may read the table's pre-batch state."""
        segments = self._segments()
        if not segments or segments[-1].last < batch_id:
            segments.append(_Segment(batch_id, batch_id, 0, time.time_ns()))
            self._write(
                segments[-1],
                build_updates().withColumn("batch_id", lit(batch_id).cast("bigint")),
            )
        while (
            len(tier := [x for x in segments if x.n_merges == segments[-1].n_merges])
            >= SEGMENTS_PER_MERGE
        ):
            segments[-len(tier) :] = [
                _Segment(
                    tier[0].first, tier[-1].last, tier[0].n_merges + 1, time.time_ns()
                )
            ]
            self._write(
                segments[-1],
                self._latest(self._scan(tier).repartitionByRange(self._key)),
            )

    def _segments(self) -> list[_Segment]:
        """List the committed segments not superseded by compaction, oldest first."""
        committed = [
            _Segment(*map(int, name.split("-")))
            for name in list_committed_dirs(self._spark, self._path)
        ]
        active = []
        for segment in sorted(
            committed, key=lambda segment: (segment.first, -segment.last)
        ):
            if not active or segment.first > active[-1].last:
                active.append(segment)
        return active

    def _folder(self, segment: _Segment) -> str:
        return f"{self._path}/{'-'.join(map(str, segment))}"

    def _write(self, segment: _Segment, rows: DataFrame) -> None:
        rows.sortWithinPartitions(self._key).write.option(
            SUCCESS_MARKER_OPTION, "true"
        ).parquet(self._folder(segment))

    def _scan(self, segments: list[_Segment]) -> DataFrame:
        if not segments:
            return local_table(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *map(self._folder, segments)
        )

    def _latest(self, rows: DataFrame) -> DataFrame:
        batch_rank = rank().over(
            Window.partitionBy(self._key).orderBy(desc("batch_id"))
        )
        return rows.withColumn("_age", batch_rank).where("_age = 1").drop("_age")
