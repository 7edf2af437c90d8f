"""Test helpers for building small tables and comparing results."""

import math
import tracemalloc
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from gapwright.sources.tables import SCHEMAS

NAN = math.nan


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def peak_megabytes(func):
    """Return the peak memory, in MB, allocated by Python and NumPy while calling ``func``."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def from_columns(spark, **columns):
    """Create a DataFrame from NumPy arrays or lists. NaN is preserved and None becomes null."""
    return spark.createDataFrame(pa.table(columns))


def evaluate(spark, column_func, inputs, data_type="string"):
    """Apply a column function to the inputs and return a dict mapping each input to its result."""
    df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
    return dict(zip(inputs, (row[0] for row in df.select(column_func(df.x)).collect())))


def to_pandas(df, *index):
    pdf = df.toArrow().to_pandas()
    return (
        pdf.set_index(list(index), verify_integrity=True).sort_index() if index else pdf
    )


def tuples(df):
    """Collect a DataFrame as a sorted list of tuples."""
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


def read_pandas_table(data_dir, name, *index):
    pdf = pd.read_parquet(f"{data_dir}/{name}.parquet")
    return pdf.set_index(list(index)).sort_index() if index else pdf


def report(out_dir, name, *index):
    """Read a job's output table into pandas, indexed by ``column_name`` by default."""
    return (
        pd.read_parquet(Path(out_dir) / name)
        .set_index(list(index or ["column_name"]))
        .sort_index()
    )


def count_null_patterns(pdf):
    """Count rows per null pattern, encoded as a bit string with 1 for each null column."""
    return Counter(map("".join, pdf.isna().astype(int).astype(str).to_numpy()))


def write_table(data_dir, name, rows, part=None):
    """Write rows as a Parquet input table, or as one of its part files. Columns missing from dict rows are null."""
    path = Path(data_dir) / f"{name}.parquet"
    if part is not None:
        path = path / f"part-{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        )
    pq.write_table(rows, path)
    return str(data_dir)


def run_sql(data_dir, sql):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table, tolerance=1e-9):
    """Assert that column names, types and rows match, ignoring row order and comparing floats within ``tolerance``."""
    assert [(f.name, _type_name(f.type)) for f in actual.schema] == [
        (f.name, _type_name(f.type)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual_rows, expected_rows = (
        sorted((tuple(row.values()) for row in t.to_pylist()), key=_sort_key)
        for t in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def assert_proportion(flags, probability):
    """Assert that the fraction of true flags is within five standard errors of ``probability``."""
    assert abs(np.mean(flags) - probability) <= 5 * math.sqrt(
        probability * (1 - probability) / len(flags)
    )


def assert_normal(values, mean, std):
    """Assert that the sample mean and standard deviation are within five standard errors of ``mean`` and ``std``."""
    assert abs(np.mean(values) - mean) <= 5 * std / math.sqrt(len(values))
    assert abs(np.std(values) - std) <= 5 * std / math.sqrt(2 * len(values))


def assert_valid_imputation(imputed, incomplete):
    """Assert that non-null values are unchanged and each null is filled with a value observed in the same column."""
    for name, values in incomplete.items():
        assert imputed[name][values.notna()].equals(values.dropna()), name
        assert imputed[name].isin(values.dropna()).all(), name


def _type_name(data_type):
    return (
        f"list of {_type_name(data_type.value_type)}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return 1, [_sort_key(part) for part in value]
    if value is None:
        return (0,)
    return 1, round(value, 6) if isinstance(value, float) else value


def _is_close(actual, expected, tolerance):
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
