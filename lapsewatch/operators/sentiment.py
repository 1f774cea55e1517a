"""Lexicon-based sentiment scoring of review text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.constants import nested_literal
from lapsewatch.functions.hashing import DIGEST_COLUMNS, digest
from lapsewatch.functions.valence import (
    CORE_RULES,
    TOKEN_KINDS,
    RuleSet,
    compound_score,
)
from lapsewatch.operators.joins import dimension_join, lookup_join
from lapsewatch.runtime import repartition_if_needed
from lapsewatch.sources.schemas import SENTIMENT_LEXICON, enforce_schema, to_ddl

MAX_INLINE_ENTRIES = 20_000


class SentimentScorer:
    """Add a ``sentiment`` column computed from ``review_text``.

    A lexicon of up to ``max_inline_entries`` tokens is inlined in the query plan as a hash table, so
    scoring needs no shuffle or Python UDF. A larger lexicon is joined to the tokens of the distinct texts.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        rules: RuleSet = CORE_RULES,
        max_inline_entries: int = MAX_INLINE_ENTRIES,
    ):
        self._rules = rules
        self._lexicon = rules.extend(
            enforce_schema(lexicon, SENTIMENT_LEXICON, "lexicon")
        )
        entries = self._lexicon.withColumn("hash", F.hash("token")).take(
            max_inline_entries + 1
        )
        self._inline_score = (
            self._score_inline(entries) if len(entries) <= max_inline_entries else None
        )

    def __call__(self, rows: DataFrame) -> DataFrame:
        if self._inline_score is not None:
            return repartition_if_needed(rows).withColumn(
                "sentiment", self._inline_score
            )
        rows = rows.drop("sentiment")
        scored = lookup_join(
            rows, self._score_distinct_texts(rows), ["review_text"], "left"
        )
        return scored.select(
            *rows.columns, F.coalesce("sentiment", F.lit(0.0)).alias("sentiment")
        )

    def _score_inline(self, entries: list) -> Column:
        # Spark map lookups are linear scans, so hash-bucket the lexicon into many small maps.
        buckets = [{} for _ in range(1 << len(entries).bit_length())]
        for token, kind, valence, token_hash in entries:
            buckets[token_hash % len(buckets)][token] = {kind: valence}
        hash_table = nested_literal(
            buckets,
            f"array<map<string, struct<{to_ddl(dict.fromkeys(TOKEN_KINDS, 'double'))}>>>",
        )

        def lookup_token(token: Column) -> Column:
            return hash_table[F.hash(token).bitwiseAND(len(buckets) - 1)][token]

        return compound_score(F.col("review_text"), lookup_token, self._rules)

    def _score_distinct_texts(self, rows: DataFrame) -> DataFrame:
        text = F.col("review_text")
        max_ngram_size = self._lexicon.agg(
            F.max(F.size(F.split("token", " ")))
        ).first()[0]
        lookup_keys = F.array_distinct(self._rules.lookups(text, max_ngram_size))
        texts = (
            rows.select(text)
            .filter(text.isNotNull())
            .distinct()
            .select(text, *digest("review_text"))
        )
        matches = dimension_join(
            texts.select(*DIGEST_COLUMNS, F.explode(lookup_keys).alias("token")),
            self._lexicon,
            ["token"],
        )
        entry = F.struct(
            *[
                F.when(F.col("kind") == kind, F.col("valence")).alias(kind)
                for kind in TOKEN_KINDS
            ]
        )
        entries = F.collect_list(F.struct("token", entry))
        token_maps = matches.groupBy(*DIGEST_COLUMNS).agg(
            F.map_from_entries(entries).alias("glossary")
        )
        score = compound_score(
            text, lambda token: F.col("glossary")[token], self._rules
        )
        return texts.join(token_maps, list(DIGEST_COLUMNS), "left").select(
            text, score.alias("sentiment")
        )


def with_sentiment(
    rows: DataFrame, lexicon: DataFrame, rules: RuleSet = CORE_RULES
) -> DataFrame:
    """Add a ``sentiment`` score between -1 and 1 for ``review_text``. Null or blank text scores 0."""
    return SentimentScorer(lexicon, rules)(rows)
