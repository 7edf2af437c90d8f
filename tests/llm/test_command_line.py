import runpy
import sys

import pandas as pd
import pytest

from tests.support import read_pandas_table


def run_module(monkeypatch, *args):
    monkeypatch.setattr(sys, "argv", ["gapwright.llm", *args])
    runpy.run_module("gapwright.llm", run_name="__main__")


def test_corpus_job_runs_from_cli(spark, small_dir, tmp_path, monkeypatch):
    run_module(
        monkeypatch,
        "language_predictions",
        "--data-dir",
        small_dir,
        "--out-dir",
        str(tmp_path),
        "--show",
        "0",
    )
    assert sorted(pd.read_parquet(tmp_path / "result").doc_id) == sorted(
        read_pandas_table(small_dir, "documents").doc_id
    )


def test_every_corpus_job_prints_help(monkeypatch, capsys):
    for job in runpy.run_module("gapwright.llm")["JOBS"]:
        with pytest.raises(SystemExit, match="0"):
            run_module(monkeypatch, job.__name__, "--help")
        assert "--data-dir" in capsys.readouterr().out
