"""Ordered threshold rules, learned by sequential covering with reduced-error pruning (Cohen, 1995).

All counts are computed by Spark aggregations over the full data. Only bounded-size histograms are collected.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import and_, sub

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from kerbheat.plans.lineage import materialise

# Candidate thresholds lie between histogram bins that are about 6% wide, and no narrower than 1e-5 around zero.
_BINS_PER_LOG_UNIT = 16
_LINEAR_RANGE = 1e-4
_FOLDS = 3


@dataclass(frozen=True)
class Condition:
    """``feature > threshold`` if ``above``, else ``feature <= threshold``. Null values never match."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return F.coalesce(
            value > self.threshold if self.above else value <= self.threshold,
            F.lit(False),
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules, each a conjunction of conditions that predicts the positive class."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Build a ``CASE`` expression that returns the text of the first matching rule, or null if none matches."""
        case = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case = case.when(_rule_predicate(rule), " AND ".join(map(str, rule)))
        return case


def learn_decision_list(
    examples: DataFrame,
    features: Sequence[str],
    label: Column,
    max_rules: int = 12,
    max_conditions: int = 4,
    min_support: int = 2,
    min_precision: float = 0.7,
) -> DecisionList:
    """Learn rules over the numeric ``features`` that predict the boolean ``label``. Null labels are ignored.

    Each rule is grown on two thirds of the uncovered examples by greedily adding the condition with the highest
    information gain, then pruned to its best prefix on the holdout third. The examples it covers are then removed.
    A rule must cover ``min_support`` positives and reach ``min_precision``, both overall and on any holdout examples
    it covers. Learning stops when none of the three folds yields such a rule. The list is empty if there are no
    positives.
    """
    feature_cols = [
        F.nanvl(F.col(name).cast("double"), F.lit(None)).alias(name)
        for name in features
    ]
    fold = F.pmod(F.xxhash64(*features), F.lit(_FOLDS))
    examples = examples.select(
        *feature_cols, label.alias("_positive"), fold.alias("_fold")
    )
    uncovered = materialise(examples.dropna(subset="_positive"))
    rules = []
    failures = 0
    positives_left = uncovered.filter("_positive").count()
    while (
        len(rules) < max_rules and failures < _FOLDS and positives_left >= min_support
    ):
        is_holdout = F.col("_fold") == (len(rules) + failures) % _FOLDS
        unpruned_rule = _grow_rule(
            uncovered.filter(~is_holdout), features, max_conditions
        )
        rule, overall, holdout = _prune_rule(uncovered, unpruned_rule, is_holdout)
        meets_precision = all(
            tp >= min_precision * (tp + fp) for tp, fp in (overall, holdout)
        )
        if rule and meets_precision and overall[0] >= min_support:
            rules.append(rule)
            uncovered = uncovered.filter(~_rule_predicate(rule))
            positives_left = positives_left - overall[0]
            failures = 0
        else:
            failures += 1
    return DecisionList(tuple(rules))


def _rule_predicate(rule: Rule) -> Column:
    return reduce(and_, (condition.column() for condition in rule), F.lit(True))


def _grow_rule(
    examples: DataFrame, features: Sequence[str], max_conditions: int
) -> Rule:
    rule: Rule = ()
    while len(rule) < max_conditions:
        splits = _candidate_splits(
            _collect_histograms(examples.filter(_rule_predicate(rule)), features)
        )
        score, false_positives, condition = max(
            splits, key=lambda split: split[0], default=((0, 0), 0, None)
        )
        if score[0] <= 0:
            break
        rule += (condition,)
        if not false_positives:
            break
    return rule


def _collect_histograms(examples: DataFrame, features: Sequence[str]) -> list[Row]:
    values = examples.unpivot("_positive", list(features), "feature", "value").dropna()
    bins = values.groupBy(
        "feature", F.floor(F.asinh(F.col("value") / _LINEAR_RANGE) * _BINS_PER_LOG_UNIT)
    )
    counts = bins.agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count_if("_positive").alias("hits"),
        F.count_if(~F.col("_positive")).alias("misses"),
    )
    return sorted(counts.collect())


def _candidate_splits(
    histograms: list[Row],
) -> Iterator[tuple[tuple[float, float], int, Condition]]:
    """Yield ``(score, false positives, condition)`` for each candidate split between adjacent bins.

    The score is FOIL's information gain, with ties broken by the margin around the threshold.
    """
    for feature, rows in groupby(histograms, lambda row: row.feature):
        bins = list(rows)
        total_pos = sum(row.hits for row in bins)
        total_neg = sum(row.misses for row in bins)
        pos_below = neg_below = 0
        for lower, upper in pairwise(bins):
            pos_below = pos_below + lower.hits
            neg_below = neg_below + lower.misses
            margin = (upper.low - lower.high) / (bins[-1].high - bins[0].low)
            sides = (False, pos_below, neg_below), (
                True,
                total_pos - pos_below,
                total_neg - neg_below,
            )
            for above, tp, fp in sides:
                if tp:
                    gain = tp * math.log2(
                        tp * (total_pos + total_neg) / ((tp + fp) * total_pos)
                    )
                    yield (gain, margin), fp, Condition(
                        feature, above, (lower.high + upper.low) / 2
                    )


def _prune_rule(
    examples: DataFrame, rule: Rule, is_holdout: Column
) -> tuple[Rule, tuple[int, int], tuple[int, int]]:
    """Return the prefix of ``rule`` with the lowest holdout error, breaking ties by overall error and then length.

    Also returns its (true positive, false positive) counts on all examples and on the holdout set.
    """
    if not rule:
        return rule, (0, 0), (0, 0)

    def count_by_label(covered: Column) -> Column:
        return F.struct(
            F.count_if(covered & F.col("_positive")),
            F.count_if(covered & ~F.col("_positive")),
        )

    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    counts_df = examples.agg(
        *(
            F.array(
                count_by_label(_rule_predicate(prefix)),
                count_by_label(_rule_predicate(prefix) & is_holdout),
            )
            for prefix in prefixes
        )
    )
    candidates = [
        (prefix, *map(tuple, counts))
        for prefix, counts in zip(prefixes, counts_df.first())
    ]
    return max(
        candidates, key=lambda candidate: (sub(*candidate[2]), sub(*candidate[1]))
    )
