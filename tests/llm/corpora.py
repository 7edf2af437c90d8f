"""Helpers for building small test corpora. All words, toxic terms and PII are synthetic."""

import re
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit

from gapwright.llm.corpus import SCHEMAS, WORD
from gapwright.runtime import local_table

SYLLABLES = "ba de fi go ku la me ni po ru sa te".split()
TOXIC_WORDS = ["grobnax", "zurkle", "wexvix"]
# Names that collide with the operators' internal columns.
CONFLICTING_NAMES = """row record size key document leader set digest cell lane number origin spans entity position label
    draw language score node content branch Wanted""".split() + [
    "odd.name",
    "odd`name",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "...",
    "x",
    "\x00",
    "İstanbul 😀 naïve\u00a0café",
    "one\r\ntwo\x0bthree\x0c",
]


def random_words(
    rng: np.random.Generator, n_words: int, syllables=SYLLABLES
) -> list[str]:
    lengths = rng.integers(1, 5, n_words)
    return [
        "".join(word[:n])
        for word, n in zip(rng.choice(syllables, (n_words, 4)).tolist(), lengths)
    ]


def inject_toxic_words(
    rng: np.random.Generator, words: list[str], n_toxic_words: int = 3
) -> list[str]:
    words = list(words)
    for _ in range(n_toxic_words):
        words.insert(rng.integers(len(words) + 1), str(rng.choice(TOXIC_WORDS)))
    return words


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD, text or "")


def texts_table(spark, texts):
    return local_table(spark, enumerate(texts), "doc_id bigint, text string")


def with_conflicting_columns(df):
    names = [name for name in CONFLICTING_NAMES if name not in df.columns]
    return df.select(
        "*", *(create_map(lit("own"), lit(name)).alias(name) for name in names)
    )


def in_fold(doc_ids, n_folds, fold):
    return np.array(
        [zlib.crc32(str(doc_id).encode()) % n_folds == fold for doc_id in doc_ids]
    )


def write_corpus(spark, data_dir, **tables):
    for name in SCHEMAS:
        pq.write_table(
            local_table(spark, tables.get(name, []), SCHEMAS[name]).toArrow(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_corpus_sql(data_dir, sql) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(
                str(Path(data_dir) / f"{name}.parquet")
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def capture_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out
