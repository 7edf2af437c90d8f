import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from gapwright.sources.tables import SCHEMAS
from tests.support import write_table

UNSAMPLED_TABLES = ("flight_files", "inventory_archives", "token_vectors")
KEYLESS_TABLES = ("quakes", "shop_events")


@pytest.fixture(scope="session")
def messy_dir(small_dir, tmp_path_factory):
    """Copy the small tables, injecting nulls and NaNs and replacing about 20% of rows with duplicates of one row."""
    directory = tmp_path_factory.mktemp("messy")
    rng = np.random.default_rng(7)
    for name in SCHEMAS:
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        row_indices = np.where(rng.random(len(table)) < 0.2, 3, np.arange(len(table)))
        for i, field in enumerate(table.schema):
            if name in UNSAMPLED_TABLES or (i == 0 and name not in KEYLESS_TABLES):
                continue
            column = table[field.name].take(
                pa.array(row_indices, mask=rng.random(len(table)) < 0.03)
            )
            if field.type == pa.float64():
                column = pc.if_else(rng.random(len(table)) < 0.02, np.nan, column)
            table = table.set_column(i, field, column)
        for part in range(2):
            write_table(
                directory, name, table.take(np.arange(part, len(table), 2)), part
            )
    return str(directory)


@pytest.fixture(scope="session")
def empty_dir(spark, small_dir, tmp_path_factory):
    """Write empty tables, except for token_vectors, which keeps the encoder weights."""
    directory = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(
            directory,
            name,
            (
                pq.read_table(f"{small_dir}/{name}.parquet")
                if name == "token_vectors"
                else []
            ),
        )
    return str(directory)


@pytest.fixture(scope="module", params=["given", "messy"])
def data_dir(request, medium_dir, messy_dir):
    """Parametrize a test over the unmodified and messy datasets."""
    return medium_dir if request.param == "given" else messy_dir


@pytest.fixture
def is_given(data_dir, medium_dir):
    """Return whether the dataset is large and clean enough to assert on model accuracy."""
    return data_dir == medium_dir
