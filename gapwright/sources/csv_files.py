"""Read and write CSV files in the common dialect: a header row, doubled quotes and no backslash escaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, when
from pyspark.sql.types import StructType

from gapwright.functions.missing import MISSING_TOKENS, null_if_token
from gapwright.functions.parsing import parse_as
from gapwright.functions.quoting import identifier

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Candidate types for schema inference, narrowest first.
INFERRED_TYPES = ("bigint", "double", "timestamp_ntz", "string")


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one CSV file per partition to the directory ``path``. By default, fail if it already exists."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by ``write_csv``. Quoted fields may span lines; empty strings are read as null."""
    # charToEscapeQuoteEscaping defaults to the NUL character, which the reader would then drop from quoted fields.
    options = CSV_OPTIONS | {
        "multiLine": "true",
        "mode": "FAILFAST",
        "charToEscapeQuoteEscaping": '"',
    }
    return spark.read.schema(schema).options(**options).csv(path)


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read all or selected columns of CSV files that share a header, inferring the schema for exploratory use.

    Missing-value tokens become null. One full scan then infers the narrowest lossless type for each column. Even a
    single large file is split across tasks, so quoted fields must not span lines.
    """
    raw = spark.read.options(header="true", escape='"', enforceSchema="false").csv(path)
    exprs = {
        name: null_if_token(col(identifier(name)), missing_tokens)
        for name in columns or raw.columns
    }
    dtypes = raw.agg(*map(_infer_type, exprs.values())).first()
    return raw.select(
        *(
            parse_as(exprs[name], dtype).alias(name)
            for name, dtype in zip(exprs, dtypes, strict=True)
        )
    )


def _infer_type(text: Column) -> Column:
    return coalesce(
        *(
            when(count(parse_as(text, dtype)) == count(text), dtype)
            for dtype in INFERRED_TYPES
        )
    )
