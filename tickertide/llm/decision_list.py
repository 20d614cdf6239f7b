"""Learn ordered lists of threshold rules by sequential covering and compile them to Spark expressions.

Each rule is grown on two thirds of the examples not covered by earlier rules, by greedily adding the condition with
the highest information gain, and is then pruned on the held-out third (Cohen, 1995).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, values: Column | np.ndarray) -> Column | np.ndarray:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of one or more conditions."""

    conditions: tuple[Condition, ...]

    def covers(self, examples: Examples) -> np.ndarray:
        return reduce(
            and_,
            (
                condition.holds(examples[condition.statistic])
                for condition in self.conditions
            ),
        )

    def column(self) -> Column:
        return reduce(
            and_,
            (
                condition.holds(F.col(condition.statistic))
                for condition in self.conditions
            ),
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a CASE WHEN expression that returns the text of the first rule matching a row, or null if none does."""
    return reduce(
        lambda acc, rule: acc.when(rule.column(), str(rule)),
        rules,
        F.when(F.lit(False), ""),
    )


def _best_condition(
    examples: Examples, target: np.ndarray, covered: np.ndarray
) -> Condition | None:
    """Return the condition with the highest positive FOIL gain, if any, splitting midway between covered values."""
    best, best_gain = None, 1e-9
    labels = target[covered]
    for statistic, values in examples.items():
        unique_values, inverse = np.unique(values[covered], return_inverse=True)
        n_below = np.cumsum(np.bincount(inverse))[:-1]
        n_pos_below = np.cumsum(np.bincount(inverse, labels))[:-1]
        split_counts = {
            False: (n_below, n_pos_below),
            True: (len(labels) - n_below, labels.sum() - n_pos_below),
        }
        for above, (n_rows, n_pos) in split_counts.items():
            gains = n_pos * np.log(np.maximum(n_pos, 1) / n_rows / labels.mean())
            if gains.size and gains.max() > best_gain:
                split_idx, best_gain = gains.argmax(), gains.max()
                best = Condition(
                    statistic,
                    above,
                    float(unique_values[split_idx : split_idx + 2].mean()),
                )
    return best


def _grow_rule(
    examples: Examples, target: np.ndarray, covered: np.ndarray
) -> tuple[Condition, ...]:
    conditions = []
    while target[covered].any() and (
        condition := _best_condition(examples, target, covered)
    ):
        conditions.append(condition)
        covered = covered & condition.holds(examples[condition.statistic])
    return tuple(conditions)


def _prune_rule(
    conditions: tuple[Condition, ...],
    examples: Examples,
    target: np.ndarray,
    holdout: np.ndarray,
) -> Rule:
    """Prune to the prefix of ``conditions`` with the best holdout accuracy, preferring the longer rule on ties."""

    def score_rule(rule: Rule) -> int:
        labels = target[rule.covers(examples) & holdout]
        return 2 * np.count_nonzero(labels) - len(labels)

    return max(
        (Rule(conditions[:length]) for length in range(len(conditions), 0, -1)),
        key=score_rule,
    )


def learn_rules(
    examples: Examples,
    target: np.ndarray,
    min_support: int = 2,
    min_precision: float = 0.7,
) -> list[Rule]:
    """Learn an ordered list of rules that cover the examples where ``target`` is true.

    Learning stops at the first rule that covers fewer than ``min_support`` of the remaining positives, or whose
    precision on the held-out third is below ``min_precision``. No rules are learned unless both classes are present.
    """
    rules: list[Rule] = []
    uncovered = np.ones(len(target), bool)
    while True:
        holdout = uncovered & (
            np.where(
                target, np.cumsum(uncovered & target), np.cumsum(uncovered & ~target)
            )
            % 3
            == 0
        )
        conditions = _grow_rule(examples, target, uncovered & ~holdout)
        if not conditions:
            return rules
        rule = _prune_rule(conditions, examples, target, holdout)
        covered = rule.covers(examples) & uncovered
        val_labels = target[covered & holdout]
        if np.count_nonzero(
            target[covered]
        ) < min_support or val_labels.sum() < min_precision * len(val_labels):
            return rules
        rules.append(rule)
        uncovered &= ~covered
