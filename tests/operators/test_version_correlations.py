import pytest

from gapwright.operators.correlation import correlation_matrix, version_correlations
from tests.support import assert_same_rows


@pytest.mark.parametrize("n_common", [0, 60, 100])
def test_version_correlations_with_shared_rows_match_full_computation(spark, n_common):
    versions = (
        spark.range(100)
        .selectExpr("id", "explode(sequence(0, 2)) AS v")
        .selectExpr(
            *(
                "id",
                "v",
                "1e4 + id AS far",
                "0.1D AS constant",
                "double(NULL) AS never",
                "int(id < 60) AS step",
            ),
            f"if(id % 7 = 0, NULL, sin(id) + if(id < {n_common}, 0, v * id)) AS wave",
        )
    )
    columns = versions.columns[2:]
    is_common = versions.id < n_common
    actual_df = version_correlations(
        versions.where(is_common).where("v = 0"),
        versions.where(~is_common),
        columns,
        "v",
        3,
    )
    assert_same_rows(
        actual_df.toArrow(), correlation_matrix(versions, columns, ["v"]).toArrow()
    )
