"""Align a paragraph with a license family's templates, using only native Spark expressions.

Each term in the vocabulary is encoded as one character and any other term as a dash, so Spark's
Levenshtein distance counts word-level insertions, deletions and substitutions.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridshade.llm.license_model import terms_of
from gridshade.llm.license_templates import NEGATIONS, RESTRICTIONS

PATTERNS_TYPE = "struct<templates: array<string>, restriction: string>"

_FIRST_SYMBOL, _OTHER = 0x100, "-"
# Context window sizes in words: on both sides of a span for restrictions, before it for negations.
_RESTRICTION_WORDS, _DENIAL_WORDS = 5, 4
_QUALIFIED_SHARE = 0.5


class TemplateAligner:
    """Encodes license templates as symbols and scores paragraphs against them."""

    def __init__(self, templates: Mapping[str, Sequence[Sequence[str]]]) -> None:
        self._templates = templates
        phrases = [
            *map(terms_of, RESTRICTIONS + NEGATIONS),
            *sum(map(list, templates.values()), []),
        ]
        self._terms = sorted({term for phrase in phrases for term in phrase})

    def patterns(self) -> dict[str, dict]:
        """Return each family's encoded templates and a regex for restrictions absent from them."""
        by_family = {}
        for family, family_templates in self._templates.items():
            templates = list(map(self._spelt, family_templates))
            restrictions = map(self._spelt, map(terms_of, RESTRICTIONS))
            absent = [
                phrase
                for phrase in restrictions
                if phrase not in _OTHER.join(templates)
            ]
            by_family[family] = {
                "templates": templates,
                "restriction": "|".join(absent) or "(?!)",
            }
        return by_family

    def symbols(self, terms: Column) -> Column:
        """Encode a paragraph's terms as a symbol array, truncating long out-of-vocabulary runs."""
        alphabet = F.lit(self._spelt(self._terms))

        def encode_term(term: Column) -> Column:
            pos = F.array_position(F.lit(self._terms), term).cast("int")
            return F.when(
                term.isin(self._terms), F.substring(alphabet, pos, 1)
            ).otherwise(_OTHER)

        encoded = F.array_join(F.transform(terms, encode_term), "")
        gap = _OTHER * _RESTRICTION_WORDS
        # Return an array: unlike a substring, a slice doesn't require scanning from the start.
        return F.split(F.regexp_replace(encoded, f"{gap}+", gap), "")

    def similarity(self, symbols: Column, patterns: Column) -> Column:
        """Return 1 minus the normalized edit distance for the best-matching template and span.

        A span's score is halved if nearby words negate or restrict it.
        """
        negation_pattern = "|".join(map(self._spelt, map(terms_of, NEGATIONS)))

        def get_span(start: Column, end: Column) -> Column:
            start = F.greatest(start, F.lit(1))
            return F.array_join(F.slice(symbols, start, end - start), "")

        def score_template(template: Column) -> Column:
            def score_span(start: Column) -> Column:
                end = start + F.length(template)
                score = 1 - F.levenshtein(get_span(start, end), template) / F.length(
                    template
                )
                context = get_span(start - _RESTRICTION_WORDS, end + _RESTRICTION_WORDS)
                is_negated = get_span(start - _DENIAL_WORDS, start).rlike(
                    negation_pattern
                )
                is_qualified = is_negated | F.regexp_like(
                    context, patterns["restriction"]
                )
                return score * F.when(is_qualified, _QUALIFIED_SHARE).otherwise(1.0)

            return F.array_max(
                F.transform(F.sequence(F.lit(1), F.size(symbols)), score_span)
            )

        return F.array_max(F.transform(patterns["templates"], score_template))

    def _spelt(self, terms: Iterable[str]) -> str:
        return "".join(chr(_FIRST_SYMBOL + self._terms.index(term)) for term in terms)
