"""Tests for the sentiment rules against a pure Python reference and worked examples."""

import math
import string
from random import Random

import pytest
import regex

from lapsewatch.functions.phrases import FULL_RULES, merge_lexicon_defaults
from lapsewatch.functions.valence import CORE_RULES
from lapsewatch.operators.sentiment import SentimentScorer
from lapsewatch.plans.sentiment import app_review_sentiment, review_sentiment_full_rules
from lapsewatch.sources.schemas import SENTIMENT_LEXICON
from lapsewatch.sources.tables import read_tables
from tests.awkward import LEXICON, random_text
from tests.support import assert_same_rows, make_df


def scores(spark, texts, rules=CORE_RULES, lexicon=LEXICON, **options):
    scorer = SentimentScorer(
        make_df(spark, SENTIMENT_LEXICON, lexicon), rules, **options
    )
    records = [{"text_no": i, "review_text": text} for i, text in enumerate(texts)]
    scored = scorer(
        make_df(spark, {"text_no": "int", "review_text": "string"}, records)
    )
    return [row.sentiment for row in sorted(scored.collect())]


def compound_score(total):
    return round(total / math.sqrt(total * total + 15), 4)


def reference_sentiment(text):
    """Score a text with a pure Python implementation of the core rules."""
    stripped = (
        token.strip(string.punctuation)
        for token in regex.split(r"\p{White_Space}+", text or "")
    )
    cased_words = [word for word in stripped if len(word) > 1]
    words = [word.lower() for word in cased_words]
    lookup = {entry["token"]: (entry["kind"], entry["valence"]) for entry in LEXICON}
    tagged = [lookup.get(word, (None, 0)) for word in words]
    total = 0.0
    for position, (kind, valence) in enumerate(tagged):
        if kind != "word":
            continue
        preceding = tagged[max(0, position - 3) : position][::-1]
        magnitude = abs(valence) + 0.733 * (
            cased_words[position].isupper() and any(map(str.islower, text))
        )
        magnitude += sum(
            boost * decay
            for (tag, boost), decay in zip(preceding, (1, 0.95, 0.9))
            if tag == "booster"
        )
        magnitude *= (-0.74) ** sum(tag == "negator" for tag, _ in preceding)
        if "but" in words:
            magnitude *= 0.5 if position < words.index("but") else 1.5
        total += magnitude if valence > 0 else -magnitude
    if abs(total) <= 1e-9:
        return 0.0
    emphasis = 0.292 * min(text.count("!"), 4) + {0: 0, 1: 0, 2: 0.36, 3: 0.54}.get(
        text.count("?"), 0.96
    )
    return compound_score(total + math.copysign(emphasis, total))


@pytest.fixture(scope="module")
def odd_texts():
    rng = Random(3)
    return [random_text(rng) for _ in range(1500)] + [
        "room " * 4000 + "not good",
        "a" + "!" * 20_000 + " bad",
    ]


def test_missing_and_blank_texts_are_neutral(spark):
    assert (
        scores(spark, [None, "", " \t\xa0", "the room!!!", "good dirty!"]) == [0.0] * 5
    )


def test_core_rules_match_python_reference(spark, odd_texts):
    assert scores(spark, odd_texts) == [reference_sentiment(text) for text in odd_texts]


@pytest.mark.parametrize("rules", [CORE_RULES, FULL_RULES], ids=["core", "full"])
def test_scores_match_with_inlined_or_joined_lexicon(spark, odd_texts, rules):
    assert scores(spark, odd_texts, rules, max_inline_entries=3) == scores(
        spark, odd_texts, rules
    )


def test_empty_lexicon_gives_neutral_scores(spark):
    assert scores(spark, ["good"], lexicon=[]) == [0.0]


def test_full_rules_match_worked_examples(spark):
    totals = {
        "it was kind of good": 1.9 - 0.293,
        "a kind host": 2.4,
        "the least good room": 1.9 * -0.74,
        "at least good": 1.9,
        "never so good": (1.9 + 0.293) * 1.25,
        "never this bad": -2.5 * 1.25,
        "without doubt good": 1.9 * 1.25,
        "never very good": (1.9 + 0.293) * -0.74,
        "it doesn’t look good": 1.9 * -0.74,
        "no good": 1.9 * -0.74,
        "they said no": -1.2,
        "it was VERY good": 1.9 + 0.293 + 0.733,
        "the pool is the bomb": 3.0,
        "a bad ass bar": 1.5,
        "a view to die for!": 3.0 + 0.292,
        "the kiss of death": -1.5,
        "the room :)": 2.0,
        "the room:(.": -1.9,
        "the room :D": 2.3,
        "good\U0001f642": 1.9 + 1.5,
        "see http://example.org": 0.0,
    }
    valences = {"kind": 2.4, "no": -1.2, "doubt": -1.5, "die": -2.9, "\U0001f642": 1.5}
    lexicon = LEXICON + [
        {"token": token, "kind": "word", "valence": value}
        for token, value in valences.items()
    ]
    actual = dict(zip(totals, scores(spark, totals, FULL_RULES, lexicon)))
    assert actual == {text: compound_score(total) for text, total in totals.items()}


def test_lexicon_overrides_default_emoticon(spark):
    lexicon = [{"token": ":)", "kind": "word", "valence": -1.0}]
    assert scores(spark, ["ok :)"], FULL_RULES, lexicon) == [compound_score(-1.0)]


def entries(kind, valences):
    return [
        {"token": token, "kind": kind, "valence": valence}
        for token, valence in valences.items()
    ]


@pytest.mark.parametrize("max_inline_entries", [1000, 0])
def test_scores_custom_emoticons_emoji_and_phrases(spark, max_inline_entries):
    emoticons = {
        ":-d": 3.2,
        ":p": 1.8,
        "=)": 1.2,
        ";-)": 1.9,
        "</3": -2.6,
        ">:(": -2.7,
        "❤️": 3.0,
        "👍": 2.1,
    }
    idioms = {
        "top notch": 3.0,
        "top notch prices": -2.0,
        "notch prices fell": 9.0,
        "not half bad": 1.6,
    }
    lexicon = LEXICON + entries("word", emoticons | idioms)
    lexicon += entries("booster", {"ever so": 0.293}) + entries(
        "negator", {"anything but": -0.74}
    )
    totals = {
        f"room {emoticon.upper()}": valence for emoticon, valence in emoticons.items()
    } | {
        "room :P.": 1.8,
        "good;-)": 1.9 + 1.9,
        "👍🏽👍 🤷": 2 * 2.1,
        "unlisted :-O": 0.0,
        "Top notch": 3.0,
        "top notch prices fell, top notch": -2.0 + 3.0,
        "top": 0.0,
        "not half bad": 1.6,
        "ever so good": 1.9 + 0.293,
        "great and anything but good": 3.1 + 1.9 * -0.74,
    }
    actual = dict(
        zip(
            totals,
            scores(
                spark,
                totals,
                FULL_RULES,
                lexicon,
                max_inline_entries=max_inline_entries,
            ),
        )
    )
    assert actual == {text: compound_score(total) for text, total in totals.items()}


def test_app_review_scores_match_with_inlined_or_joined_lexicon(spark, data_dir):
    app_reviews, *lexicons = read_tables(
        spark, data_dir, "app_reviews", "sentiment_phrases", "sentiment_lexicon"
    )
    scored = app_review_sentiment(spark, data_dir)
    joined = SentimentScorer(
        merge_lexicon_defaults(*lexicons), FULL_RULES, max_inline_entries=0
    )(app_reviews)
    assert_same_rows(scored, joined.select(scored.columns))
    assert scored.where("sentiment <> 0").count() > app_reviews.count() / 2


def test_full_rules_match_core_rules_when_no_extended_rule_applies(spark, data_dir):
    reviews, lexicon = read_tables(spark, data_dir, "reviews", "sentiment_lexicon")
    plain_df = reviews.where(
        ~reviews.review_text.rlike(r"(?i:never)|\p{Lu}{2}|’|\x{1F642}")
    ).select("review_text")
    assert plain_df.count() > reviews.count() / 2
    assert_same_rows(
        SentimentScorer(lexicon, FULL_RULES)(plain_df),
        SentimentScorer(lexicon)(plain_df),
    )


def test_full_rules_score_every_review(spark, awkward_dir):
    scored = review_sentiment_full_rules(spark, awkward_dir).toPandas()
    assert len(scored) == read_tables(spark, awkward_dir, "reviews")[0].count()
    assert scored.sentiment.between(-1, 1).all()
