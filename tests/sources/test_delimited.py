import io
import zipfile

import pytest
from pyspark.sql.functions import isnotnull

from gapwright.sources.archives import unzip_texts
from tests.support import tuples


def make_zip(*contents):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for i, content in enumerate(contents):
            archive.writestr(f"{i}.csv", content)
    return buffer.getvalue()


def test_corruption_at_end_of_large_archive_emits_no_partial_content(spark):
    text = b"N,Name\n" + b"1,a\n" * 5000
    corrupt_archives = [
        make_zip(text + b"2,\xff"),
        make_zip(text + b"2,b").replace(b"2,b", b"3,b"),
    ]
    chunks_df = unzip_texts(
        spark.createDataFrame(
            list(enumerate(corrupt_archives)), "id long, content binary"
        ),
        "id",
        100,
    )
    assert tuples(chunks_df.select("id", "content", isnotnull("problem"))) == [
        (0, None, True),
        (1, None, True),
    ]
