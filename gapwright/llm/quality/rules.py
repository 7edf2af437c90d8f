"""Decision lists learned by sequential covering with reduced-error pruning, using only DataFrame operations.

Reference: Cohen (1995), Fast effective rule induction.

Training uses every labelled row. Each condition costs one aggregation, which builds a histogram of the rows covered
by the rule so far. The bins are logarithmic, so their number doesn't depend on the row count.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, pairwise
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    isnan,
    lit,
    log2,
    nanvl,
    pmod,
    posexplode,
    rint,
    signum,
    xxhash64,
)

from gapwright.functions.quoting import identifier
from gapwright.llm.expressions import first_match
from gapwright.runtime import checkpoint_with_size
from gapwright.session import task_count_for_rows

BINS_PER_DOUBLING = 8
# One of this many folds is held out from growing a rule and used to prune it.
PRUNING_FOLDS = 3


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: ``statistic > threshold`` if ``above``, otherwise ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Mapping[str, Column]) -> Column:
        """Evaluate the condition as a non-null boolean column. A null or NaN statistic evaluates to false."""
        value = statistics[self.statistic].cast("double")
        predicate = value > self.threshold if self.above else value <= self.threshold
        return (predicate & ~isnan(value)).eqNullSafe(True)

    def to_sql(self) -> str:
        """Render ``holds`` as SQL over the statistic's column. Without ``nanvl``, NaN would exceed every threshold."""
        name = identifier(self.statistic)
        return (
            f"nanvl({name}, NULL) > {self.threshold!r}"
            if self.above
            else f"{name} <= {self.threshold!r}"
        )

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions. Rows that satisfy all of them are rejected."""

    conditions: tuple[Condition, ...]

    def holds(self, statistics: Mapping[str, Column]) -> Column:
        """Return whether a row matches the rule."""
        return reduce(
            and_,
            (condition.holds(statistics) for condition in self.conditions),
            lit(True),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rejection rules in evaluation order. Rows that match no rule are kept."""

    rules: tuple[Rule, ...]

    @classmethod
    def learn(
        cls,
        examples: DataFrame,
        statistics: Mapping[str, Column],
        min_support: int = 2,
        min_share: float = 0.001,
    ) -> DecisionList:
        """Learn rules that reject rows with ``label`` 0 (bad) and keep rows with ``label`` 1 (good).

        Each rule is grown until it covers no good rows, then pruned to the prefix that scores best on the pruning set,
        and the rows it covers are removed. It must cover at least ``min_support`` bad rows and ``min_share`` of all
        rows. Learning stops at the first rule that increases the error on the pruning set or whose net error reduction
        doesn't exceed its number of conditions. Rows with other labels are dropped, rows are not deduplicated, and ties
        between conditions go to the first statistic. Empty or single-class input yields an empty list.
        """
        values = array(*(value.cast("double") for value in statistics.values()))
        train_df = examples.where("label IN (0, 1)").select(
            values.alias("values"), (col("label") == 0).alias("bad")
        )
        checkpoint = checkpoint_with_size(
            train_df.withColumn(
                "grows", pmod(xxhash64("values"), lit(PRUNING_FOLDS)) != 0
            )
        )
        uncovered_df = checkpoint.frame.coalesce(
            task_count_for_rows(examples.sparkSession, checkpoint.n_rows)
        )
        stat_columns = {name: col("values")[i] for i, name in enumerate(statistics)}

        rules = []
        while rule := _learn_next_rule(
            uncovered_df,
            stat_columns,
            max(min_support, min_share * checkpoint.n_rows, 1),
        ):
            rules.append(rule)
            uncovered_df = uncovered_df.where(~rule.holds(stat_columns))
        return cls(tuple(rules))

    def rejected_by(self, statistics: Mapping[str, Column]) -> Column:
        """Build a single ``CASE WHEN`` that returns the text of the first matching rule, or null if the row is kept."""
        return first_match(
            (rule.holds(statistics), str(rule)) for rule in self.rules
        ).cast("string")

    def to_sql(self) -> str:
        """Return a Spark SQL predicate that is true for kept rows. It expects columns named after the statistics."""
        conjunctions = (
            " AND ".join(map(Condition.to_sql, rule.conditions)) for rule in self.rules
        )
        cases = "".join(
            f"WHEN {conjunction} THEN false " for conjunction in conjunctions
        )
        return f"CASE {cases}ELSE true END" if cases else "true"


class _Coverage(NamedTuple):
    """Counts of covered bad and good rows in the growing set and in the pruning set."""

    bad: int = 0
    good: int = 0
    pruning_bad: int = 0
    pruning_good: int = 0

    def plus(self, other: _Coverage, sign: int = 1) -> _Coverage:
        return _Coverage(
            *(left + sign * right for left, right in zip(self, other, strict=True))
        )

    def log_precision(self) -> float:
        return math.log(self.bad / (self.bad + self.good))


class _Bin(NamedTuple):
    lowest: float
    highest: float
    cover: _Coverage


def _learn_next_rule(
    df: DataFrame, statistics: Mapping[str, Column], min_support: float
) -> Rule | None:
    conditions, coverages = [], []
    while not coverages or coverages[-1].good:
        histograms = _histograms(
            df.where(Rule(tuple(conditions)).holds(statistics)), list(statistics)
        )
        splits = [
            split
            for name, bins in histograms.items()
            for split in _candidate_splits(name, bins)
        ]
        splits = [
            (gain, condition, x)
            for gain, condition, x in splits
            if x.bad + x.pruning_bad >= min_support
        ]
        if not splits:
            break
        _, condition, coverage = max(splits, key=lambda split: split[0])
        conditions.append(condition)
        coverages.append(coverage)
    if not coverages:
        return None
    scores = [
        (coverage.pruning_bad - coverage.pruning_good, coverage.bad - coverage.good)
        for coverage in coverages
    ]
    best_length = scores.index(max(scores)) + 1
    is_useful = max(scores)[0] >= 0 and sum(max(scores)) > best_length
    return Rule(tuple(conditions[:best_length])) if is_useful else None


def _histograms(df: DataFrame, names: Sequence[str]) -> dict[str, list[_Bin]]:
    """Compute each statistic's bins in ascending order. Null and NaN values go in a last bin whose bounds are None."""
    exploded_df = df.select("bad", "grows", posexplode("values").alias("position", "x"))
    x = nanvl("x", lit(None))
    is_bad = col("bad")
    in_grow_set = col("grows")
    bins_df = exploded_df.groupBy(
        "position", signum(x), rint(log2(F.abs(x)) * BINS_PER_DOUBLING)
    ).agg(
        F.min(x),
        F.max(x),
        *(
            count_if(subset & label)
            for subset in (in_grow_set, ~in_grow_set)
            for label in (is_bad, ~is_bad)
        ),
    )
    histograms = defaultdict(list)
    for position, _, _, lowest, highest, *counts in sorted(
        bins_df.collect(), key=lambda r: (r[0], r[3] is None, r[3])
    ):
        histograms[names[position]].append(_Bin(lowest, highest, _Coverage(*counts)))
    return histograms


def _candidate_splits(
    name: str, bins: list[_Bin]
) -> Iterator[tuple[float, Condition, _Coverage]]:
    """Yield (gain, condition, coverage) for each split between bins that has information gain on the growing set."""
    total = reduce(_Coverage.plus, (bin_.cover for bin_ in bins))
    bins = [bin_ for bin_ in bins if bin_.lowest is not None]
    cumulative = list(accumulate((bin_.cover for bin_ in bins), _Coverage.plus))
    for (lower, upper), coverage_below in zip(pairwise(bins), cumulative, strict=False):
        for above, coverage in (
            (True, cumulative[-1].plus(coverage_below, -1)),
            (False, coverage_below),
        ):
            if (
                coverage.bad
                and (
                    gain := coverage.bad
                    * (coverage.log_precision() - total.log_precision())
                )
                > 0
            ):
                yield gain, Condition(
                    name, above, _round_between(lower.highest, upper.lowest)
                ), coverage


def _round_between(low: float, high: float) -> float:
    """Return a number with few significant digits in the middle half of the interval, falling back to ``low``."""
    for digits in range(1, 16):
        candidate = float(f"{(low + high) / 2:.{digits}g}")
        if abs(candidate - (low + high) / 2) < (high - low) / 4 and candidate < high:
            return candidate
    return low
