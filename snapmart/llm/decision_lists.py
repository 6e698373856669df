"""Learn an ordered list of threshold rules by sequential covering.

Based on Fürnkranz and Widmer, "Incremental Reduced Error Pruning" (1994), and Cohen, "Fast
Effective Rule Induction" (1995). Each rule is grown one condition at a time on two thirds of the
examples and pruned on the remaining third. The examples it covers are then removed. Each step is
a single aggregation over the remaining examples, and the driver only collects a bounded histogram.
"""

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    when,
    xxhash64,
)

from snapmart.llm.storage import write_and_reload

# Candidate thresholds lie between log-scale bins: bins per doubling, and doublings either side of 1.
_BINS_PER_OCTAVE = 16
_OCTAVES = 32


class Condition(NamedTuple):
    """A comparison of one feature against a threshold."""

    feature: str
    relation: Literal["<", ">"]
    threshold: float

    def holds(self) -> Column:
        """Return the comparison as a boolean column that is false when the feature is null."""
        compare = operator.lt if self.relation == "<" else operator.gt
        return coalesce(compare(col(self.feature), self.threshold), lit(False))

    def __str__(self) -> str:
        return f"{self.feature} {self.relation} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions. Its string form is a SQL predicate."""

    conditions: tuple[Condition, ...]

    def covers(self) -> Column:
        """Return the conjunction as a non-null boolean column."""
        return reduce(
            operator.and_,
            (condition.holds() for condition in self.conditions),
            lit(True),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a ``CASE`` expression that returns the first matching rule as a string, or null."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.covers(), str(rule))
    return case_expr


def learn_rules(
    examples: DataFrame,
    features: Sequence[str],
    is_positive: Column,
    min_precision: float = 0.8,
    min_support: int = 4,
    max_rules: int = 32,
    max_conditions: int = 4,
) -> list[Rule]:
    """Learn rules that cover the positive examples, ignoring rows where ``is_positive`` is null.

    Features must be non-negative numbers. Learning stops at the first rule that covers fewer than
    ``min_support`` positives, or falls below ``min_precision`` on either the growing set or the
    holdout set. Examples with identical features are always assigned to the same set.
    """
    in_growing_set = pmod(xxhash64(*features), lit(3)) > 0
    labelled = examples.select(
        *features, is_positive.alias("_positive"), in_growing_set.alias("_growing")
    )
    remaining = write_and_reload(labelled.dropna(subset=["_positive"]))
    rules = []
    while len(rules) < max_rules:
        grown_rule = _grow_rule(remaining.filter("_growing"), features, max_conditions)
        rule = grown_rule.conditions and _prune_rule(
            grown_rule, remaining, min_precision, min_support
        )
        if not rule:
            break
        rules.append(rule)
        remaining = remaining.filter(~rule.covers())
    return rules


class _Split(NamedTuple):
    gain: float
    margin: float
    condition: Condition
    pure: bool


def _grow_rule(
    examples: DataFrame, features: Sequence[str], max_conditions: int
) -> Rule:
    """Greedily add the condition with the highest FOIL gain until only positives are covered."""
    rule = Rule(())
    while len(rule.conditions) < max_conditions:
        bins = sorted(_histogram(examples.filter(rule.covers()), features))
        splits = [
            split
            for _, feature_bins in groupby(bins, key=lambda row: row.feature)
            for split in _candidate_splits(list(feature_bins))
        ]
        if not splits:
            break
        best_split = max(splits)
        rule = Rule((*rule.conditions, best_split.condition))
        if best_split.pure:
            break
    return rule


def _histogram(examples: DataFrame, features: Sequence[str]) -> list[Row]:
    """Collect counts, min and max per feature and bin. Fixed log-scale bins bound the row count."""
    feature_cols = [col(name).cast("double").alias(name) for name in features]
    unpivoted = examples.unpivot("_positive", feature_cols, "feature", "value").dropna()
    clipped = least(greatest("value", lit(2.0**-_OCTAVES)), lit(2.0**_OCTAVES))
    binned = unpivoted.groupBy(
        "feature", floor(log2(clipped) * _BINS_PER_OCTAVE).alias("bin")
    )
    return binned.agg(
        count("*").alias("examples"),
        count_if("_positive").alias("positives"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    ).collect()


def _candidate_splits(bins: Sequence[Row]) -> Iterator[_Split]:
    """Yield the splits on one feature that improve precision."""
    positives = sum(row.positives for row in bins)
    examples = sum(row.examples for row in bins)
    positives_below = examples_below = 0
    for lower_bin, upper_bin in pairwise(bins):
        positives_below += lower_bin.positives
        examples_below += lower_bin.examples
        for relation, true_positives, covered in (
            ("<", positives_below, examples_below),
            (">", positives - positives_below, examples - examples_below),
        ):
            if true_positives * examples > positives * covered:
                gain = true_positives * math.log2(
                    true_positives * examples / (positives * covered)
                )
                threshold = _pick_round_threshold(lower_bin.greatest, upper_bin.least)
                condition = Condition(lower_bin.feature, relation, threshold)
                yield _Split(
                    gain,
                    upper_bin.bin - lower_bin.bin,
                    condition,
                    true_positives == covered,
                )


def _pick_round_threshold(low: float, high: float) -> float:
    """Return a value with few significant digits from the middle half of ``[low, high]``."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (value for value in candidates if abs(value - midpoint) <= (high - low) / 4),
        midpoint,
    )


def _prune_rule(
    grown_rule: Rule, examples: DataFrame, min_precision: float, min_support: int
) -> Rule | None:
    """Return the qualifying prefix with the best holdout score (the shortest on a tie), or None."""
    prefixes = [
        Rule(grown_rule.conditions[:end])
        for end in range(1, len(grown_rule.conditions) + 1)
    ]
    is_positive = col("_positive")
    in_growing_set = col("_growing")
    subsets = (
        in_growing_set & is_positive,
        in_growing_set,
        ~in_growing_set & is_positive,
        ~in_growing_set,
    )
    coverage_counts = examples.agg(
        *(
            array(*(count_if(rule.covers() & subset) for subset in subsets))
            for rule in prefixes
        )
    ).first()
    scores = {
        rule: 2 * holdout_tp - holdout_covered
        for rule, (growing_tp, growing_covered, holdout_tp, holdout_covered) in zip(
            prefixes, coverage_counts
        )
        if growing_tp + holdout_tp >= min_support
        and growing_tp >= min_precision * growing_covered
        and holdout_tp >= min_precision * holdout_covered
    }
    return max(scores, key=scores.get, default=None)
