"""Rule-based sentiment scoring as a single native Spark expression.

The rules and constants come from Hutto and Gilbert (2014), "VADER: A Parsimonious
Rule-based Model for Sentiment Analysis of Social Media Text".
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.arrays import bind_once
from lapsewatch.functions.numbers import FLOAT_TOLERANCE
from lapsewatch.functions.text import count_occurrences_capped, has_lower_case, tokens

# Published VADER rule weights.
ALL_CAPS_INCREMENT = 0.733
DAMPING_BY_DISTANCE = {1: 1.0, 2: 0.95, 3: 0.9}
NEGATION_FACTOR = -0.74
WEIGHT_BEFORE_BUT = 0.5
WEIGHT_AFTER_BUT = 1.5
EXCLAMATION_INCREMENT = 0.292
MAX_EXCLAMATIONS = 4
QUESTION_MARK_INCREMENTS = (0.0, 0.0, 0.36, 0.54, 0.96)
NORMALISATION_ALPHA = 15.0

# A lexicon entry has one field per token kind. The valence is stored in the field matching the token's kind.
TOKEN_KINDS = ("word", "booster", "negator")

# Maps a lowercase token to its lexicon entry, or to null if there is none.
Lookup = Callable[[Column], Column]


@dataclass(frozen=True)
class TokenCursor:
    """A position in a tokenised text. Offsets access neighbouring tokens and return null when out of bounds."""

    spelled: Column
    lowered: Column
    entries: Column
    mixed_case: Column
    index: Column

    def token(self, offset: int = 0) -> Column:
        return self._of(self.lowered, offset)

    def entry(self, offset: int = 0) -> Column:
        return self._of(self.entries, offset)

    def emphasis(self, offset: int = 0) -> Column:
        """Return the boost for an all-caps token. It applies only if the text also contains lowercase letters."""
        cased_token = self._of(self.spelled, offset)
        is_emphasised = (
            (cased_token != self.token(offset))
            & (cased_token == F.upper(cased_token))
            & self.mixed_case
        )
        return F.when(is_emphasised, ALL_CAPS_INCREMENT).otherwise(0.0)

    def _of(self, values: Column, offset: int) -> Column:
        return F.get(values, self.index + offset if offset else self.index)


@dataclass(frozen=True)
class RuleSet:
    """Rules for tokenising text and scoring each token in context (null for unscored tokens).

    ``extend`` adds the rule set's built-in entries to a lexicon. ``lookups`` returns every key that
    scoring a text may look up, given the word count of the longest lexicon entry.
    """

    extend: Callable[[DataFrame], DataFrame]
    tokenize: Callable[[Column, Lookup], Column]
    lookups: Callable[[Column, int], Column]
    token_score: Callable[[TokenCursor], Column]


def _core_token_score(at: TokenCursor) -> Column:
    valence = at.entry()["word"]
    magnitude = F.abs(valence) + at.emphasis()
    polarity = F.signum(valence)
    for distance, damping in DAMPING_BY_DISTANCE.items():
        preceding_entry = at.entry(-distance)
        magnitude += F.coalesce(preceding_entry["booster"] * damping, F.lit(0.0))
        polarity *= F.nvl2(
            preceding_entry["negator"], F.lit(NEGATION_FACTOR), F.lit(1.0)
        )
    return F.when(valence.isNotNull(), magnitude * polarity)


CORE_RULES = RuleSet(
    extend=lambda lexicon: lexicon,
    tokenize=lambda text, _lookup: tokens(text),
    lookups=lambda text, _longest: F.transform(tokens(text), F.lower),
    token_score=_core_token_score,
)


def compound_score(text: Column, lookup: Lookup, rules: RuleSet = CORE_RULES) -> Column:
    """Score the sentiment of ``text`` in [-1, 1], to four decimal places. Null, blank or neutral text scores 0."""

    def lowercase_and_score(cased_tokens: Column) -> Column:
        return bind_once(
            F.transform(cased_tokens, F.lower),
            then=lambda lowered: score_tokens(cased_tokens, lowered),
        )

    def score_tokens(cased_tokens: Column, lowered: Column) -> Column:
        def aggregate_scores(
            entries: Column, mixed_case: Column, but_index: Column
        ) -> Column:
            def compute_weighted_score(_entry: Column, index: Column) -> Column:
                score = rules.token_score(
                    TokenCursor(cased_tokens, lowered, entries, mixed_case, index)
                )
                return score * _contrast_weight(index, but_index)

            scores = F.transform(entries, compute_weighted_score)
            return F.aggregate(
                scores,
                F.lit(0.0),
                lambda total, score: F.coalesce(score + total, total),
                normalise,
            )

        but_index = F.array_position(lowered, "but").cast("int") - 1
        return bind_once(
            F.transform(lowered, lookup),
            has_lower_case(text),
            but_index,
            then=aggregate_scores,
        )

    def normalise(total: Column) -> Column:
        boosted_total = F.abs(total) + _punctuation_emphasis(text)
        magnitude = (
            F.rint(10_000 / F.sqrt(1 + NORMALISATION_ALPHA / boosted_total**2)) / 10_000
        )
        return (
            F.when(total > FLOAT_TOLERANCE, magnitude)
            .when(total < -FLOAT_TOLERANCE, 0.0 - magnitude)
            .otherwise(0.0)
        )

    return bind_once(rules.tokenize(text, lookup), then=lowercase_and_score)


def _contrast_weight(index: Column, but_index: Column) -> Column:
    is_unweighted = (but_index < 0) | (index == but_index)
    return (
        F.when(is_unweighted, 1.0)
        .when(index < but_index, WEIGHT_BEFORE_BUT)
        .otherwise(WEIGHT_AFTER_BUT)
    )


def _punctuation_emphasis(text: Column) -> Column:
    n_question_marks = count_occurrences_capped(
        text, "?", len(QUESTION_MARK_INCREMENTS) - 1
    )
    n_exclamations = count_occurrences_capped(text, "!", MAX_EXCLAMATIONS)
    return (
        n_exclamations * EXCLAMATION_INCREMENT
        + F.lit(list(QUESTION_MARK_INCREMENTS))[n_question_marks]
    )
