"""Single-column predictive mean matching: impute using the observed value of a row with a similar prediction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)

from gapwright.functions.draws import random_bigint
from gapwright.functions.missing import nan_to_null
from gapwright.operators.imputation.simple import column_means, fill_missing
from gapwright.operators.joins import lookup
from gapwright.operators.models.linear import LinearModel
from gapwright.operators.ranking import with_partitioned_running_total
from gapwright.runtime import checkpoint


def match_predictions(
    df: DataFrame,
    target: str,
    features: Sequence[str],
    key: str,
    n_candidates: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Return the key, ``predicted``, ``donor_key`` and donor value for each row with a missing target.

    The target is fitted by least squares on mean-imputed features. The donor is sampled uniformly from the
    ``n_candidates`` observed rows with the nearest predictions.

    Rows are globally ordered by prediction, with ties broken randomly. A recipient's nearest donors are then among
    those immediately before and after it, so they can be fetched with an equi-join on donor position.
    """
    df = nan_to_null(df.select(key, target, *features), [target, *features])
    means = {
        name: mean
        for name, mean in column_means(df, features).items()
        if mean is not None
    }
    filled_df = fill_missing(df, means)
    predictions = (
        LinearModel.fit(filled_df, target, list(means))
        .predict(filled_df)
        .select(key, target, "predicted")
    )

    is_donor = col(target).isNotNull()
    sort_keys = ["predicted", random_bigint([key], seed, "matching ties"), key]
    ranked_df = checkpoint(
        with_partitioned_running_total(predictions, [], sort_keys, is_donor.cast("int"))
    )
    donors = ranked_df.where(is_donor).select(
        col("preceding").alias("position"),
        col("predicted").alias("donor_predicted"),
        col(key).alias("donor_key"),
        target,
    )
    positions = sequence(
        col("preceding") - n_candidates, col("preceding") + (n_candidates - 1)
    )
    recipients = ranked_df.where(~is_donor).select(
        key, "predicted", "preceding", explode(positions).alias("position")
    )
    candidate = struct(
        expr("abs(donor_predicted - predicted)"),
        expr("abs(position + 0.5D - preceding)"),
        "donor_key",
        target,
    )
    nearest_df = (
        lookup(recipients, donors, ["position"])
        .groupBy(key, "predicted")
        .agg(
            F.slice(
                sort_array(collect_list(when(is_donor, candidate))), 1, n_candidates
            ).alias("closest")
        )
    )
    donor_index = pmod(
        random_bigint([key], seed, "matching choice"),
        greatest(array_size("closest"), lit(1)),
    )
    donor = get("closest", donor_index.cast("int"))
    return nearest_df.select(
        key,
        "predicted",
        donor["donor_key"].alias("donor_key"),
        donor[target].alias(target),
    )
