"""Check that streaming results match batch results regardless of arrival order, micro-batch boundaries or restarts."""

import csv

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gapwright.plans.flights import etl
from gapwright.plans.flights import sql as flight_sql
from gapwright.plans.shop import sql as shop_sql
from gapwright.sources.outputs import Outputs
from gapwright.streaming import flights, shop, upserts
from gapwright.streaming.upserts import KeyedTable
from tests.support import assert_same_rows, run_sql, tuples, write_table


def write_input_parts(source_dir, target_dir, table_name, parts):
    """Randomly split a table into three parts and write the requested ones to the target directory."""
    table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    split_indices = np.array_split(np.random.default_rng(14).permutation(len(table)), 3)
    for part in parts:
        write_table(target_dir, table_name, table.take(split_indices[part]), part)


def test_flight_files_are_loaded_once_across_runs(spark, small_dir, tmp_path):
    for parts in ([0], [1, 2], []):
        write_input_parts(small_dir, tmp_path, "flight_files", parts)
        loaded_df = flights.stream_flight_etl(
            spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=1
        )
        assert_same_rows(
            loaded_df.toArrow(), run_sql(tmp_path, flight_sql.LOADED_WITH_FEATURES)
        )


def test_stream_quarantines_same_records_as_batch(spark, medium_dir, tmp_path):
    flights.stream_flight_etl(spark, medium_dir, str(tmp_path / "stream"))
    etl.flight_etl(spark, medium_dir, str(tmp_path / "batch"))
    expected = spark.read.parquet(f"{tmp_path}/batch/set_aside")
    malformed = (
        spark.read.parquet(f"{tmp_path}/stream/flights")
        .where("outcome = 'set_aside'")
        .select(expected.columns)
    )
    assert tuples(malformed) == tuples(expected) != []
    assert all(len(next(csv.reader([row.line]))) != 109 for row in malformed.collect())


@pytest.mark.parametrize(
    ("job", "table", "definition"),
    [
        (
            flights.stream_flight_missing_monitor,
            "flights",
            flight_sql.MISSING_BY_AIRLINE,
        ),
        (shop.stream_user_recent_events, "shop_events", shop_sql.LATEST_EVENTS),
        (shop.stream_user_recommendations, "shop_events", shop_sql.RECOMMENDATIONS),
    ],
    ids=["monitor", "histories", "recommendations"],
)
def test_batch_replay_after_crash_is_idempotent(
    spark, small_dir, tmp_path, monkeypatch, job, table, definition
):
    for name in ("products", "token_vectors"):
        write_input_parts(small_dir, tmp_path, name, range(3))
    write_input_parts(small_dir, tmp_path, table, [0, 1])
    original_upsert = KeyedTable.upsert

    def upsert_and_crash(self, batch_id, new_rows):
        original_upsert(self, batch_id, new_rows)
        if batch_id == 1:
            raise ConnectionError("made-up crash between the write and the commit")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_and_crash)
        job(spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=1)

    write_input_parts(small_dir, tmp_path, table, [2])
    result_df = job(spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=1)
    assert_same_rows(
        result_df.toArrow(), run_sql(small_dir, definition), tolerance=1e-6
    )


def test_recommendations_are_deleted_when_user_has_seen_all_items(spark, tmp_path):
    product = {"title": "tea", "description": "", "brand": "", "tags": ""}
    write_table(
        tmp_path, "products", [product | {"item_id": item} for item in ("i1", "i2")]
    )
    write_table(tmp_path, "token_vectors", [{"token": "tea", "weights": [1.0, 0.0]}])
    for item, expected in (("i1", [("u", 1, "i2", 1.0)]), ("i2", [])):
        click = {
            "user_id": "u",
            "item_id": item,
            "event_type": "click",
            "ts": "2025-09-01 10:00:00",
        }
        write_table(tmp_path, "shop_events", [click], part=item)
        assert (
            tuples(
                shop.stream_user_recommendations(
                    spark, str(tmp_path), str(tmp_path / "out")
                )
            )
            == expected
        )


def test_small_batch_writes_rows_only_for_affected_users(spark, small_dir, tmp_path):
    events = pq.read_table(f"{small_dir}/shop_events.parquet")
    write_table(tmp_path, "shop_events", events[300:], part=0)
    shop.stream_user_recent_events(spark, str(tmp_path), str(tmp_path / "out"))
    previous_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("out/**/*.parquet")
    }
    write_table(tmp_path, "shop_events", events[:300], part=1)
    histories_df = shop.stream_user_recent_events(
        spark, str(tmp_path), str(tmp_path / "out")
    )

    written = pq.read_table(
        [
            path
            for path in tmp_path.glob("out/**/*.parquet")
            if previous_mtimes.get(path) != path.stat().st_mtime_ns
        ]
    )
    user_ids = set(events["user_id"][:300].to_pylist())
    assert set(written["user_id"].to_pylist()) <= user_ids and 0 < len(
        written
    ) <= 3 * len(user_ids)
    assert_same_rows(histories_df.toArrow(), run_sql(small_dir, shop_sql.LATEST_EVENTS))


def test_readers_see_consistent_snapshots_across_failures_and_compaction(
    spark, tmp_path, monkeypatch
):
    def upsert_batch(batch_id):
        table.upsert(
            batch_id,
            lambda: spark.range(batch_id, 10).selectExpr(
                "id", f"explode(array({batch_id}, -1)) AS v"
            ),
        )

    def expected_snapshot(batch_id):
        return [(i, v) for i in range(10) for v in (-1, min(i, batch_id))]

    monkeypatch.setattr(upserts, "SEGMENTS_PER_MERGE", 2)
    monkeypatch.setattr(upserts, "MAX_NAMED_KEYS", 3)
    table = KeyedTable(
        spark, Outputs(spark, "job", str(tmp_path)), "t", "id bigint, v int", "id"
    )
    upsert_batch(0)
    initial_snapshot_df = table.read()
    # Simulate a batch that failed after writing one file.
    (tmp_path / "t/1-1-0-0").mkdir()
    pq.write_table(
        pa.table({"id": [5], "v": pa.array([99], pa.int32()), "batch_id": [1]}),
        tmp_path / "t/1-1-0-0/part.parquet",
    )
    assert tuples(table.read()) == expected_snapshot(0)
    for batch_id in (1, 2, 3, 3, 4):
        upsert_batch(batch_id)
        assert tuples(table.read()) == expected_snapshot(batch_id)
    assert tuples(initial_snapshot_df) == expected_snapshot(0)
    assert {path.split("/")[-2][:5] for path in table.read().inputFiles()} == {
        "0-3-2",
        "4-4-0",
    }
    assert all(
        tuples(table.rows_of(spark.range(n))) == expected_snapshot(4)[: 2 * n]
        for n in (0, 2, 7)
    )
