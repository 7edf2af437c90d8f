import itertools
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from gapwright.runtime import ScratchDir, checkpoint_with_size, get_shared_dir
from gapwright.sources.csv_files import read_csv_inferred, read_csv, write_csv
from gapwright.sources.outputs import Outputs
from tests.support import tuples

EDGE_CASE_FRAGMENTS = [
    "",
    '"',
    ",",
    "\\",
    "\n",
    "\r",
    " ",
    "\t",
    "#",
    "\x00",
    "﻿",
    "NA",
    "é防😀",
]


def test_csv_round_trips_edge_case_strings(spark, tmp_path):
    texts = sorted(
        {
            "".join(fragments)
            for fragments in itertools.product(EDGE_CASE_FRAGMENTS, repeat=3)
        }
    )
    rows = [
        (text, i, 0.1 + i / 7, text)
        for i, text in enumerate([*texts, None, "long " * 100_000])
    ]
    df = spark.createDataFrame(rows, "first string, id int, price double, last string")
    write_csv(df, str(tmp_path / "out"))
    actual = {
        row.id: tuple(row)
        for row in read_csv(spark, str(tmp_path / "out"), df.schema).collect()
    }
    assert actual == {
        i: (text or None, i, price, text or None) for text, i, price, _ in rows
    }


def test_write_csv_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_csv(spark.range(3), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_schema_inference_picks_narrowest_lossless_type(spark, tmp_path):
    lines = [
        "n,x,at,a.code,unused",
        '"0951",1e3,2025-09-01 10:00:00,7,a',
        'NA,2.5,,"6d, ""b""",b',
        "-6.00,nan,null,,c",
    ]
    (tmp_path / "made_up.csv").write_text("\r\n".join(lines))
    df = read_csv_inferred(spark, str(tmp_path), ["n", "x", "at", "a.code"])
    assert [data_type for _, data_type in df.dtypes] == [
        "bigint",
        "double",
        "timestamp_ntz",
        "string",
    ]
    assert tuples(df.drop("at")) == [
        (None, 2.5, '6d, "b"'),
        (-6, None, None),
        (951, 1000.0, "7"),
    ]
    assert (
        read_csv_inferred(spark, str(tmp_path), ["n"], missing_tokens=[""])
        .where("n = 'NA'")
        .count()
        == 1
    )


def test_rerun_overwrites_only_its_own_tables(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    Outputs(spark, "job", str(tmp_path)).write_all(
        a=spark.range(5), b=lambda: spark.range(1)
    )
    assert tuples(Outputs(spark, "job", str(tmp_path)).write("a", spark.range(2))) == [
        (0,),
        (1,),
    ]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["a", "b", "notes.txt"]


def test_outputs_default_to_unique_subdirectory_of_shared_dir(spark):
    first_dir, second_dir = (Outputs(spark, "job", None).folder for _ in range(2))
    assert first_dir != second_dir and first_dir.startswith(get_shared_dir(spark))
    assert spark.conf.get("spark.checkpoint.dir", "") in first_dir


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        conf={},
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        },
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)
    mock_spark.conf["spark.checkpoint.dir"] = "hdfs:///checkpoints"
    get_shared_dir(mock_spark)
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///checkpoints"
    )


def test_scratch_dir_removes_only_its_own_directory(spark):
    retained_dir = ScratchDir(spark, "kept")
    removed_dir = ScratchDir(spark, "removed")
    df = retained_dir.save("rows", spark.range(3))
    removed_dir.save("rows", spark.range(3))
    removed_dir.remove()
    assert df.count() == 3
    assert not list(Path(urlparse(get_shared_dir(spark)).path).glob("removed-*"))


def test_checkpoint_size_accounts_for_variable_length_values(spark):
    checkpointed = checkpoint_with_size(
        spark.range(10).selectExpr(
            "repeat('x', 1000) AS text", "sequence(1, 500) AS numbers"
        )
    )
    assert checkpointed.n_rows == 10 and 50_000 <= checkpointed.n_bytes <= 52_000
    assert checkpoint_with_size(
        spark.range(10).groupBy("id").count().where("count > 1")
    )[1:] == (0, 0)
