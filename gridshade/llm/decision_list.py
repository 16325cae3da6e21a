"""Ordered threshold rules, learnt by sequential covering.

Each rule is grown by FOIL gain on two thirds of the examples not covered by earlier rules, and
pruned on the other third (Cohen, "Fast effective rule induction", 1995). Training stops by minimum
description length: when a rule costs more bits to encode than it saves in encoding the labels.
"""

import json
import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM_SPLIT_TRIALS = 3


@dataclass(frozen=True)
class Condition:
    """`feature > threshold` if `above`, otherwise `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds[T: (Column, np.ndarray)](self, features: Mapping[str, T]) -> T:
        """Evaluate the condition on Spark columns or NumPy arrays."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction with its true and false positive counts on previously uncovered examples."""

    conditions: tuple[Condition, ...]
    right: int
    wrong: int

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rules in evaluation order."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a single CASE expression returning the first matching rule's text, or null."""
        result = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            result = result.when(
                _all_conditions_hold(rule.conditions, features), str(rule)
            )
        return result

    def to_json(self) -> str:
        """Serialise the rules to JSON for review, editing and storage."""
        return json.dumps([asdict(rule) for rule in self.rules], indent=2)

    @staticmethod
    def from_json(text: str) -> "DecisionList":
        """Deserialise rules written by `to_json`."""
        rules = []
        for rule in json.loads(text):
            conditions = tuple(
                Condition(**condition) for condition in rule["conditions"]
            )
            rules.append(Rule(conditions, rule["right"], rule["wrong"]))
        return DecisionList(tuple(rules))


@dataclass(frozen=True)
class _Examples:
    features: Mapping[str, np.ndarray]
    positive: np.ndarray

    def where(self, mask: np.ndarray) -> "_Examples":
        columns = {name: values[mask] for name, values in self.features.items()}
        return _Examples(columns, self.positive[mask])

    def rule(self, conditions: Sequence[Condition]) -> Rule:
        covered = self.positive[_all_conditions_hold(conditions, self.features)]
        return Rule(tuple(conditions), int(covered.sum()), int((~covered).sum()))


def learn_decision_list(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    min_precision: float = 0.8,
    seed: int = 0,
) -> DecisionList:
    """Learn rules that cover the positive examples. Returns no rules unless both classes occur."""
    rng = np.random.default_rng(seed)
    remaining, rules = _Examples(features, labels), []
    while remaining.positive.any() and not remaining.positive.all():
        candidates = [_grow_and_prune(remaining, rng) for _ in range(_NUM_SPLIT_TRIALS)]
        valid_rules = [
            rule
            for rule in map(remaining.rule, filter(None, candidates))
            if rule.right >= min_precision * (rule.right + rule.wrong)
            and _description_length_gain(rule, remaining) > 0
        ]
        if not valid_rules:
            break
        rules.append(
            max(valid_rules, key=lambda rule: _description_length_gain(rule, remaining))
        )
        remaining = remaining.where(
            ~_all_conditions_hold(rules[-1].conditions, remaining.features)
        )
    return DecisionList(tuple(rules))


def _all_conditions_hold[T: (Column, np.ndarray)](
    conditions: Sequence[Condition], features: Mapping[str, T]
) -> T:
    return reduce(
        operator.and_, (condition.holds(features) for condition in conditions)
    )


def _grow_and_prune(examples: _Examples, rng: np.random.Generator) -> list[Condition]:
    holdout_mask = np.zeros(len(examples.positive), bool)
    for class_mask in (examples.positive, ~examples.positive):
        holdout_mask[rng.permutation(np.flatnonzero(class_mask))[2::3]] = True
    grow_set = examples.where(~holdout_mask)
    prune_set = examples.where(holdout_mask)

    conditions = []
    while not grow_set.positive.all() and (condition := _find_best_condition(grow_set)):
        conditions.append(condition)
        grow_set = grow_set.where(condition.holds(grow_set.features))

    def score_prefix(length: int) -> float:
        # Later rules can recover this rule's false negatives, but cannot undo its false positives.
        rule = prune_set.rule(conditions[:length])
        return (rule.right - rule.wrong) / max(rule.right + rule.wrong, 1)

    pruned = conditions[
        : max(range(1, len(conditions) + 1), key=score_prefix, default=0)
    ]
    # Keep the last bound per feature and direction, since it is always the tightest.
    return list({(cond.feature, cond.above): cond for cond in pruned}.values())


def _find_best_condition(examples: _Examples) -> Condition | None:
    """Return the condition with the highest FOIL gain, breaking ties by the widest margin."""
    size = len(examples.positive)
    positives = examples.positive.sum()
    best, best_score = None, (1e-9, 0.0)
    for name, values in examples.features.items():
        order = np.argsort(values, kind="stable")
        sorted_values = values[order]
        splits = np.flatnonzero(np.diff(sorted_values))
        if not len(splits):
            continue
        positives_below = np.cumsum(examples.positive[order])[splits]
        negative_std = values[~examples.positive].std() + 1e-9
        sides = {
            False: (positives_below, splits + 1),
            True: (positives - positives_below, size - splits - 1),
        }
        for above, (true_positives, covered) in sides.items():
            gains = true_positives * np.log2(
                np.maximum(true_positives, 1) / covered * size / positives
            )
            low, high = sorted_values[splits[gains.argmax()] :][:2]
            score = (round(gains.max(), 9), (high - low) / negative_std)
            if score > best_score:
                threshold = min((low + high) / 2, np.nextafter(high, low))
                best = Condition(name, above, float(threshold))
                best_score = score
    return best


def _description_length_gain(rule: Rule, examples: _Examples) -> float:
    """Return the bits saved in encoding the labels minus the bits needed to encode the rule."""
    size = len(examples.positive)
    positives = int(examples.positive.sum())
    covered = rule.right + rule.wrong
    bits_with_rule = _entropy_bits(covered, rule.right) + _entropy_bits(
        size - covered, positives - rule.right
    )
    bits_per_condition = math.log2(2 * len(examples.features)) + math.log2(size) / 2
    return (
        _entropy_bits(size, positives)
        - bits_with_rule
        - bits_per_condition * len(rule.conditions)
    )


def _entropy_bits(size: int, positives: int) -> float:
    return -sum(
        count * math.log2(count / size)
        for count in (positives, size - positives)
        if count
    )
