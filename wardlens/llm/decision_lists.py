"""Ordered lists of threshold rules, learned by sequential covering with reduced-error pruning."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Threshold:
    """A condition on one feature: ``statistic > value`` if ``above``, otherwise ``statistic <= value``."""

    statistic: str
    above: bool
    value: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.value:.4g}"

    def holds(self, features: Mapping):
        """Evaluate the condition on NumPy arrays or Spark columns."""
        values = features[self.statistic]
        return values > self.value if self.above else values <= self.value


Rule = tuple[Threshold, ...]


def _evaluate_rule(rule: Rule, features: Mapping):
    return reduce(operator.and_, [threshold.holds(features) for threshold in rule])


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a single ``CASE`` expression that returns the text of the first matching rule, or null."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(
            _evaluate_rule(rule, features), " and ".join(map(str, rule))
        )
    return case_expr


def learn_rules(
    features: Mapping[str, np.ndarray],
    target: np.ndarray,
    min_precision: float = 0.7,
    min_covered: int = 3,
) -> list[Rule]:
    """Learn rules that predict ``target``. The input rows should be in random order.

    Each rule is grown on two thirds of the rows not yet covered and pruned on the other third. Learning
    stops before the first rule that covers fewer than ``min_covered`` positives or has precision below
    ``min_precision`` on either the remaining rows or the pruning set.
    """
    rules = []
    while target.sum() >= min_covered:
        prune_mask = np.where(target, np.cumsum(target), np.cumsum(~target)) % 3 == 0
        rule = _grow_rule(_select_rows(features, ~prune_mask), target[~prune_mask])
        if not rule:
            break
        rule = _prune_rule(rule, _select_rows(features, prune_mask), target[prune_mask])
        covered = _evaluate_rule(rule, features)
        meets_precision = all(
            mask.any() and target[mask].mean() >= min_precision
            for mask in (covered, covered & prune_mask)
        )
        if not meets_precision or target[covered].sum() < min_covered:
            break
        rules.append(rule)
        features, target = _select_rows(features, ~covered), target[~covered]
    return rules


def _select_rows(
    features: Mapping[str, np.ndarray], mask: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[mask] for name, values in features.items()}


def _grow_rule(features: Mapping[str, np.ndarray], target: np.ndarray) -> Rule:
    """Greedily add the highest-gain threshold until only positives are covered or no split has positive gain."""
    rule = ()
    while target.any() and not target.all():
        candidates = [
            split
            for name, values in features.items()
            for split in _find_best_splits(name, values, target)
        ]
        gain, _, threshold = max(
            candidates, key=operator.itemgetter(0, 1), default=(0, 0, None)
        )
        if gain <= 0:
            break
        rule += (threshold,)
        covered = threshold.holds(features)
        features, target = _select_rows(features, covered), target[covered]
    return rule


def _find_best_splits(
    name: str, values: np.ndarray, target: np.ndarray
) -> list[tuple[float, float, Threshold]]:
    """Return the FOIL gain, normalized margin and threshold of the best split in each direction."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    cum_positives = np.cumsum(np.bincount(inverse, target))[:-1]
    cum_rows = np.cumsum(np.bincount(inverse))[:-1]
    splits = []
    for above, (n_positive, n_covered) in enumerate(
        [
            (cum_positives, cum_rows),
            (target.sum() - cum_positives, len(target) - cum_rows),
        ]
    ):
        gains = n_positive * np.log2(
            np.maximum(n_positive, 0.5) / n_covered / target.mean()
        )
        low, high = unique_values[gains.argmax() : gains.argmax() + 2].tolist()
        split_value = min((low + high) / 2, float(np.nextafter(high, low)))
        splits.append(
            (
                gains.max(),
                (high - low) / values.std(),
                Threshold(name, bool(above), split_value),
            )
        )
    return splits


def _prune_rule(
    rule: Rule, features: Mapping[str, np.ndarray], target: np.ndarray
) -> Rule:
    """Return the shortest prefix of the rule that maximizes true positives minus false positives."""

    def score_prefix(prefix: Rule) -> int:
        covered = _evaluate_rule(prefix, features)
        return 2 * target[covered].sum() - covered.sum()

    return max((rule[:length] for length in range(1, len(rule) + 1)), key=score_prefix)
