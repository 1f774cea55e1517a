"""Full sentiment rule set: the core rules plus emoticons, emoji, idioms and modifier phrases.

Tokenisation is lexicon-driven. Each raw token is first looked up as is, so any emoticon or emoji in the lexicon is
recognised. Multi-word entries are matched left to right, longest match first, and merged into a single token.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.arrays import bind_once
from lapsewatch.functions.constants import create_small_df
from lapsewatch.functions.text import NOT_SPACE, TOKEN, tokens
from lapsewatch.functions.valence import (
    DAMPING_BY_DISTANCE,
    NEGATION_FACTOR,
    TokenCursor,
    Lookup,
    RuleSet,
)
from lapsewatch.sources.schemas import SENTIMENT_LEXICON, to_ddl

# Published idiom valences, which override the valences of the individual words.
IDIOMS = {
    "bad ass": 1.5,
    "cut the mustard": 2.0,
    "hand to mouth": -2.0,
    "kiss of death": -1.5,
    "the bomb": 3.0,
    "the shit": 3.0,
    "to die for": 3.0,
    "yeah right": -2.0,
}

# Published phrases that dampen the following words, or intensify them despite containing a negator.
DAMPENER_PHRASES = ("just enough", "kind of", "sort of")
DAMPENER_INCREMENT = -0.293
EMPHASIS_PHRASES = ("never so", "never this", "without doubt")
EMPHASIS_FACTOR = 1.25

# Published valences of common emoticons (lowercased), used as defaults when missing from the lexicon.
EMOTICONS = {
    ":)": 2.0,
    ":-)": 1.3,
    ":d": 2.3,
    ";)": 0.9,
    "<3": 1.9,
    ":(": -1.9,
    ":-(": -1.5,
    ":'(": -2.2,
    ":/": -1.4,
}

# Matches an emoji with its modifiers, or a sequence of other non-whitespace characters.
_RAW_TOKEN = rf"(?=\p{{So}})\X|[{NOT_SPACE}&&\P{{So}}]+"
_PLAIN_WORD = r"^\p{Alnum}{2,}+$"
_SENTENCE_END = r"(?<![.,!?])[.,!?]++$"
# Matches a word with a possible emoticon suffix.
_WORD_WITH_EMOTICON = r"^(\p{Punct}*+\p{L}[\p{L}'’]*+)[.,!?]*+(\p{Punct}.{1,7})$"


def merge_lexicon_defaults(lexicon: DataFrame, defaults: DataFrame) -> DataFrame:
    """Return ``lexicon`` plus the entries from ``defaults`` for any missing tokens."""
    return lexicon.unionByName(defaults.join(lexicon, "token", "left_anti"))


def _phrase_prefix_key(word: Column) -> Column:
    """Build the lookup key for phrases starting with ``word``. Tokens never end in a space, so it cannot collide."""
    return F.concat(word, F.lit(" "))


def _extend_lexicon(lexicon: DataFrame) -> DataFrame:
    """Add the published default entries and, for each word that starts a phrase, the maximum phrase length."""
    records = [
        {"token": token, "kind": "word", "valence": value}
        for token, value in (IDIOMS | EMOTICONS).items()
    ]
    records += [
        {"token": token, "kind": "booster", "valence": DAMPENER_INCREMENT}
        for token in DAMPENER_PHRASES
    ]
    entries = merge_lexicon_defaults(
        lexicon,
        create_small_df(lexicon.sparkSession, records, to_ddl(SENTIMENT_LEXICON)),
    )
    words = F.split("token", " ")
    phrases_by_prefix = entries.filter(F.size(words) > 1).groupBy(
        _phrase_prefix_key(words[0])
    )
    return entries.union(phrases_by_prefix.agg(F.lit("word"), F.max(F.size(words))))


def _token_variants(raw_token: Column) -> tuple[Column, ...]:
    """Return the token without trailing sentence punctuation, its emoticon suffix, and its emoji without modifiers."""
    trimmed = F.regexp_replace(raw_token, _SENTENCE_END, "")
    return (
        trimmed,
        F.regexp_extract(trimmed, _WORD_WITH_EMOTICON, 2),
        F.regexp_extract(raw_token, r"^\p{So}", 0),
    )


def _extract_word_before_emoticon(trimmed: Column) -> Column:
    return tokens(F.regexp_extract(trimmed, _WORD_WITH_EMOTICON, 1))


def _split_tokens(text: Column, lookup: Lookup) -> Column:
    def is_in_lexicon(token: Column) -> Column:
        return bind_once(F.lower(token), then=lookup).isNotNull()

    def split_raw_token(raw_token: Column) -> Column:
        trimmed, emoticon, emoji = _token_variants(raw_token)
        return (
            F.when(
                raw_token.rlike(_PLAIN_WORD) | is_in_lexicon(raw_token),
                F.array(raw_token),
            )
            .when(is_in_lexicon(trimmed), F.array(trimmed))
            .when(
                is_in_lexicon(emoticon),
                F.array_append(_extract_word_before_emoticon(trimmed), emoticon),
            )
            .when(is_in_lexicon(emoji), F.array(emoji))
            .otherwise(tokens(raw_token, TOKEN))
        )

    return F.flatten(F.transform(tokens(text, _RAW_TOKEN), split_raw_token))


def _merge_phrases(words: Column, lookup: Lookup) -> Column:
    """Merge each sequence of words that matches a lexicon phrase into a single token."""

    def join_span(start: Column, end: Column) -> Column:
        return F.array_join(F.slice(words, start + 1, end - start), " ")

    def find_longest_match(word: Column, start: Column) -> Column:
        max_end = F.least(
            start
            + F.nvl(
                lookup(_phrase_prefix_key(F.lower(word)))["word"].cast("int"), F.lit(0)
            ),
            F.size(words),
        )

        def find_match_ends(limit: Column) -> Column:
            ends = F.when(limit > start + 1, F.sequence(start + 2, limit))
            return F.filter(
                ends,
                lambda end: bind_once(
                    F.lower(join_span(start, end)), then=lookup
                ).isNotNull(),
            )

        return F.struct(
            start.alias("start"),
            F.array_max(bind_once(max_end, then=find_match_ends)).alias("end"),
        )

    def merge_match(acc: Column, match: Column) -> Column:
        preceding_words = F.slice(words, acc.end + 1, match.start - acc.end)
        merged = F.concat(
            acc.tokens, preceding_words, F.array(join_span(match.start, match.end))
        )
        return F.when(
            match.start >= acc.end,
            F.struct(merged.alias("tokens"), match.end.alias("end")),
        ).otherwise(acc)

    matches = F.filter(
        F.transform(words, find_longest_match), lambda match: match.end.isNotNull()
    )
    initial = F.struct(
        F.array().cast("array<string>").alias("tokens"), F.lit(0).alias("end")
    )
    return F.aggregate(
        matches,
        initial,
        merge_match,
        lambda acc: F.concat(acc.tokens, F.slice(words, acc.end + 1, F.size(words))),
    )


def _tokenize(text: Column, lookup: Lookup) -> Column:
    return bind_once(
        _split_tokens(text, lookup), then=lambda words: _merge_phrases(words, lookup)
    )


def _candidate_lookup_keys(text: Column, longest: int) -> Column:
    """Return all token variants, phrase prefix keys and n-grams that may be looked up for a text.

    N-grams are built both with and without emoticon suffixes, since these may or may not be in the lexicon.
    """

    def build_ngram_keys(words: Column) -> Column:
        def build_keys_at(word: Column, start: Column) -> Column:
            lengths = range(1, longest + 1)
            return F.array(
                _phrase_prefix_key(word),
                *[F.array_join(F.slice(words, start + 1, n), " ") for n in lengths],
            )

        return F.flatten(F.transform(words, build_keys_at))

    def strip_emoticon(raw_token: Column) -> Column:
        trimmed, emoticon, _ = _token_variants(raw_token)
        return F.when(emoticon != "", _extract_word_before_emoticon(trimmed)).otherwise(
            tokens(raw_token)
        )

    def build_keys(raw_tokens: Column) -> Column:
        variants = F.flatten(
            F.transform(
                raw_tokens, lambda token: F.array(token, *_token_variants(token))
            )
        )
        word_arrays = (
            F.flatten(F.transform(raw_tokens, split))
            for split in (lambda token: tokens(token), strip_emoticon)
        )
        return F.transform(
            F.concat(
                variants,
                *[bind_once(words, then=build_ngram_keys) for words in word_arrays],
            ),
            F.lower,
        )

    return bind_once(tokens(text, _RAW_TOKEN), then=build_keys)


def _bigram_at(at: TokenCursor, offset: int) -> Column:
    """Return the bigram starting at ``offset``, or null if either token is out of bounds."""
    return F.concat(at.token(offset), F.lit(" "), at.token(offset + 1))


def _booster_increment(at: TokenCursor, offset: int) -> Column:
    """Return the amount that the booster or dampener at ``offset`` adds to a word's magnitude."""
    booster = at.entry(offset)["booster"]
    return F.coalesce(booster + F.signum(booster) * at.emphasis(offset), F.lit(0.0))


def _negation_factor(at: TokenCursor, offset: int) -> Column:
    """Return the negation or emphasis multiplier that the token at ``offset`` applies to a later word."""
    token = at.token(offset)
    is_negator = (
        at.entry(offset)["negator"].isNotNull()
        | token.endswith("n't")
        | token.endswith("n’t")
    )
    if offset == -1:
        is_superlative = F.coalesce(at.token(-2).isin("at", "very"), F.lit(False))
        is_negator |= (at.token(-1) == "no") | (
            (at.token(-1) == "least") & ~is_superlative
        )
    is_emphasis = _bigram_at(at, offset).isin(*EMPHASIS_PHRASES)
    return (
        F.when(is_emphasis, EMPHASIS_FACTOR)
        .when(is_negator, NEGATION_FACTOR)
        .otherwise(1.0)
    )


def _token_score(at: TokenCursor) -> Column:
    valence = at.entry()["word"]
    is_modifier = _bigram_at(at, -1).isin(*EMPHASIS_PHRASES) | (
        (at.token() == "no") & at.entry(1)["word"].isNotNull()
    )
    # Emoticons such as :D do not get the all-caps boost.
    magnitude = F.abs(valence) + F.when(
        at.token().rlike(r"\p{L}{2}"), at.emphasis()
    ).otherwise(0.0)
    polarity = F.signum(valence)
    for distance, damping in DAMPING_BY_DISTANCE.items():
        magnitude += _booster_increment(at, -distance) * damping
        polarity *= _negation_factor(at, -distance)
    return F.when(
        valence.isNotNull(), F.when(is_modifier, 0.0).otherwise(magnitude * polarity)
    )


FULL_RULES = RuleSet(_extend_lexicon, _tokenize, _candidate_lookup_keys, _token_score)
