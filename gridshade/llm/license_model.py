"""Classify the licenses in a paragraph using one-vs-rest logistic regression on word n-grams."""

import random
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import islice, product

import numpy as np

from gridshade.llm import license_templates as wording
from gridshade.llm.license_templates import UNKNOWN

PhrasesByFamily = Mapping[str, Sequence[str]]
# A paragraph's terms and its license family labels.
Example = tuple[list[str], set[str]]

MAX_NGRAM_LENGTH = 3
ARTICLES = ("a", "an", "the")
# All numbers, such as "version 2.0" or the suffix of "GPLv3", are normalized to a single term.
NUMBER_PATTERN = r"(?:version |v\.? ?)?[0-9][0-9.]*"
NUMBER = "0"

_TERM = re.compile(r"[^\W_]+")
_OOV_TOKEN = "_"
_VARIANTS_PER_SENTENCE = 16
_HOLDOUT_INTERVAL = 4
_STEPS, _STEP_SIZE, _PENALTY = 120, 0.5, 1e-5


@dataclass(frozen=True)
class LicenseModel:
    """A calibrated multi-label classifier and the templates used to verify its predictions.

    Attributes:
        classes: the license families, followed by `UNKNOWN` (no license, or an unrecognized one).
            Classes are scored independently, so a paragraph can match several families. A family's
            final probability is its own probability times the probability of not being unknown.
        weights: each n-gram's contribution to the log odds of each class when present.
        intercepts: each class's log odds for a paragraph with no known n-grams.
        templates: the tokenized names and notices of each family.
    """

    classes: tuple[str, ...]
    weights: Mapping[str, list[float]]
    intercepts: list[float]
    templates: Mapping[str, list[list[str]]]


def terms_of(paragraph: str) -> list[str]:
    """Tokenize into lowercase words, dropping articles and normalizing "licence" and numbers."""
    normalized = re.sub(
        NUMBER_PATTERN, f" {NUMBER} ", paragraph.lower().replace("licence", "license")
    )
    return [term for term in _TERM.findall(normalized) if term not in ARTICLES]


def extract_ngrams(terms: Sequence[str]) -> set[str]:
    """Return the n-grams with at least one term that is neither a stop word nor a number."""
    ngrams = (
        terms[start : start + length]
        for length in range(1, MAX_NGRAM_LENGTH + 1)
        for start in range(len(terms) - length + 1)
    )
    return {
        " ".join(ngram)
        for ngram in ngrams
        if set(ngram) - {NUMBER} - wording.STOP_WORDS
    }


@cache
def default_license_model() -> LicenseModel:
    """Return the model trained on the built-in license names and notices."""
    return train_license_model(wording.NOTICES, wording.NAMES)


def train_license_model(
    notices: PhrasesByFamily,
    names: PhrasesByFamily | None = None,
    labelled: Iterable[tuple[str, str]] = (),
    max_labelled: int = 20_000,
    seed: int = 0,
) -> LicenseModel:
    """Train on notices, names in sentence templates, hard negatives and the caller's examples.

    An initial fit holds out every fourth sentence template, hard negative and labelled example. Its
    holdout predictions calibrate the final fit, separately for the families and the unknown class.

    Args:
        notices, names: phrases keyed by family. Their n-grams are the model's features.
        labelled: paragraphs with their family or `UNKNOWN`; the first `max_labelled` are used.
    """
    names = names or {}
    templates = {
        family: [*_templates(notices.get(family, ()), names.get(family, ()))]
        for family in dict.fromkeys([*names, *notices])
    }
    classes = (*templates, UNKNOWN)
    ngrams = sorted(
        {
            g
            for group in templates.values()
            for terms in group
            for g in extract_ngrams(terms)
        }
    )
    user_examples = [
        (terms_of(text), {label} - {UNKNOWN})
        for text, label in islice(labelled, max_labelled)
    ]
    generator = _ExampleGenerator(
        names, [ngram for ngram in ngrams if " " not in ngram], random.Random(seed)
    )

    train_inputs, holdout_inputs = zip(
        *map(
            _split_holdout,
            (wording.SENTENCE_TEMPLATES, wording.HARD_NEGATIVES, user_examples),
        ),
        strict=True,
    )
    train = generator.examples(notices, *train_inputs)
    holdout = generator.examples({}, *holdout_inputs)
    features, targets = _vectorize_examples([*train, *holdout], ngrams, classes)
    n_train = len(train)
    holdout_log_odds = features[n_train:] @ _fit(features[:n_train], targets[:n_train])
    weights = _fit(features, targets).astype(float)
    for class_slice in (slice(0, -1), slice(-1, None)):
        scale, shift = _calibrate(
            holdout_log_odds[:, class_slice], targets[n_train:, class_slice]
        )
        weights[:, class_slice] *= scale
        weights[-1, class_slice] += shift
    *ngram_weights, intercepts = weights.round(4).tolist()
    return LicenseModel(
        classes, dict(zip(ngrams, ngram_weights, strict=True)), intercepts, templates
    )


def _templates(notices: Sequence[str], names: Sequence[str]) -> Iterator[list[str]]:
    yield from map(terms_of, notices)
    for name in names:
        contexts = (
            wording.CONTEXT_TEMPLATES
            if len(set(terms_of(name)) - {NUMBER}) == 1
            else ["{}"]
        )
        yield from (terms_of(context.format(name)) for context in contexts)


def _split_holdout(items: Sequence) -> tuple[list, list]:
    train = [item for pos, item in enumerate(items, 1) if pos % _HOLDOUT_INTERVAL]
    return train, list(items[_HOLDOUT_INTERVAL - 1 :: _HOLDOUT_INTERVAL])


@dataclass(frozen=True)
class _ExampleGenerator:
    names: PhrasesByFamily
    vocabulary: Sequence[str]
    chance: random.Random

    def examples(
        self,
        notices: PhrasesByFamily,
        templates: list[str],
        hard_negatives: list[str],
        user_examples: list[Example],
    ) -> list[Example]:
        """Generate noise-padded sentences and sentence pairs, plus noise-only negatives."""
        labelled_names = [
            (name, {family}) for family, names in self.names.items() for name in names
        ]
        labelled_names += [(name, set()) for name in wording.UNKNOWN_LICENSE_NAMES]
        texts = [
            (template.format(name), labels)
            for template, (name, labels) in product(templates, labelled_names)
        ]
        for template, (second, second_labels) in product(templates, labelled_names):
            first, first_labels = self.chance.choice(labelled_names)
            texts.append(
                (template.format(f"{first} or {second}"), first_labels | second_labels)
            )
        sentences = [
            (text, {family}) for family, phrases in notices.items() for text in phrases
        ]
        texts += (
            sentences + [(text, set()) for text in hard_negatives]
        ) * _VARIANTS_PER_SENTENCE
        pairs = [self.chance.sample(texts, 2) for _ in range(len(texts) // 2)]
        samples = [(terms_of(text), labels) for text, labels in texts]
        samples += [
            ([*terms_of(a), _OOV_TOKEN, *terms_of(b)], x | y)
            for (a, x), (b, y) in pairs
        ]
        samples += [([], set())] * (len(texts) // 2) + [
            ([word], set()) for word in self.vocabulary
        ]
        augmented = [
            (self._strays() + terms + self._strays(), labels)
            for terms, labels in samples
        ]
        return augmented + user_examples

    def _strays(self) -> list[str]:
        noise_terms = self.chance.choices(
            self.vocabulary, k=self.chance.choice((0, 0, 1, 3))
        )
        return [word for term in noise_terms for word in (_OOV_TOKEN, term, _OOV_TOKEN)]


def _vectorize_examples(
    examples: Sequence[Example], ngrams: Sequence[str], classes: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return binary n-gram features, with a final intercept column, and multi-hot class targets."""
    feature_index = {ngram: i for i, ngram in enumerate(ngrams)}
    features = np.zeros((len(examples), len(ngrams) + 1), np.float32)
    targets = np.zeros((len(examples), len(classes)), np.float32)
    for row, (terms, labels) in enumerate(examples):
        features[
            row,
            [
                -1,
                *(
                    feature_index[ngram]
                    for ngram in extract_ngrams(terms)
                    if ngram in feature_index
                ),
            ],
        ] = 1
        targets[row, list(map(classes.index, labels or {UNKNOWN}))] = 1
    return features, targets


def _fit(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Minimize each class's L2-regularized cross-entropy with AdaGrad."""
    weights = np.zeros((features.shape[1], targets.shape[1]), np.float32)
    weights[-1] = np.log((targets.sum(axis=0) + 1) / ((1 - targets).sum(axis=0) + 1))
    squared_gradient_sum = np.full_like(weights, 1e-6)
    for _ in range(_STEPS):
        errors = (1 + np.tanh(features @ weights / 2)) / 2 - targets
        gradient = features.T @ errors / len(targets) + _PENALTY * weights
        squared_gradient_sum += gradient**2
        weights -= _STEP_SIZE * gradient / np.sqrt(squared_gradient_sum)
    return weights


def _calibrate(log_odds: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Grid-search the Platt scaling factor and shift; return (1, 0) if all targets are equal."""
    if targets.min() == targets.max():
        return 1.0, 0.0

    def log_loss(params: tuple[float, float]) -> float:
        return np.logaddexp(
            0, (log_odds * params[0] + params[1]) * (1 - 2 * targets)
        ).sum()

    scales = np.geomspace(0.5, 3, 13).tolist()
    shifts = np.linspace(-3, 3, 13).tolist()
    return min(product(scales, shifts), key=log_loss)
