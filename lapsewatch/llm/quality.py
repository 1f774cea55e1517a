"""Document quality filtering by perplexity under a language model trained on trusted text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.kneser_ney import (
    totals_to_perplexities,
    train_language_model,
    sum_document_weights,
)
from lapsewatch.llm.minhash import SimilarityConfig
from lapsewatch.llm.near_duplicates import group_near_duplicates
from lapsewatch.llm.staging import filter_by_ids, doc_id, staged, stored, text_or_empty
from lapsewatch.operators.joins import split_join

_BINS_PER_NAT = 1000
_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=2, threshold=0.8)


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents labelled ``quality = 1`` and not ``toxic = 1``."""
    return filter_by_ids(
        docs, labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1")
    )


def compute_language_thresholds(
    scored: DataFrame, quantile: float, tolerance: float
) -> DataFrame:
    """Compute ``max_perplexity`` per ``lang`` as ``tolerance`` times the ``quantile`` of its perplexities.

    Perplexities are rounded up into 0.1% bins, which keeps the histogram small regardless of row count.
    """
    histogram = scored.groupBy(
        "lang", F.ceil(F.ln("perplexity") * _BINS_PER_NAT).alias("step")
    ).count()
    threshold = tolerance * F.exp(
        F.percentile("step", quantile, F.col("count")) / _BINS_PER_NAT
    )
    return histogram.groupBy("lang").agg(threshold.alias("max_perplexity"))


def _key_by_content_hash(docs: DataFrame, is_trusted: bool) -> DataFrame:
    """Key rows by a hash of id and text, as two tables may use one id for different texts. ``owner`` is the old id."""
    return docs.select(
        F.xxhash64(doc_id(), text_or_empty()).alias("doc_id"),
        doc_id().alias("owner"),
        (
            F.col("lang") if "lang" in docs.columns or not is_trusted else F.lit(None)
        ).alias("lang"),
        text_or_empty().alias("text"),
        F.lit(is_trusted).alias("is_trusted"),
    )


def _build_catalogue(
    candidates: DataFrame, trusted: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate and trusted-only texts, and a catalogue with each text's near-duplicate group."""
    by_text = candidates.union(trusted).groupBy("doc_id", "owner")
    lang = F.expr(
        "if(every(is_trusted), min(lang), min(lang) FILTER (WHERE NOT is_trusted)) AS lang"
    )
    catalogue = stored(
        by_text.agg(
            lang,
            F.expr("any(is_trusted) AS trusted"),
            F.expr("any(NOT is_trusted) AS judged"),
        )
    )
    trusted_only = catalogue.filter("NOT judged")
    texts = (
        candidates
        if trusted_only.isEmpty()
        else candidates.union(filter_by_ids(trusted, trusted_only))
    )
    groups = group_near_duplicates(texts, _DUPLICATE_SIMILARITY).selectExpr(
        "doc_id", "n_shingles", "xxhash64(component_id) AS group"
    )
    return texts, stored(catalogue.join(groups.dropDuplicates(["doc_id"]), "doc_id"))


@staged
def _train_and_score(texts: DataFrame, training: DataFrame, order: int) -> DataFrame:
    return sum_document_weights(texts, train_language_model(training, order))


def _compute_thresholds_by_group(
    scored: DataFrame, prefer_trusted: bool, quantile: float, tolerance: float
) -> DataFrame:
    """Compute per-language thresholds from one representative text per near-duplicate group.

    Use the trusted groups if ``prefer_trusted`` is set, otherwise the untrusted ones. A language with no such groups
    falls back to all of its groups.
    """
    group_perplexity = F.expr(
        "min_by(perplexity, struct(NOT trusted, doc_id)) AS perplexity"
    )
    groups = stored(
        scored.groupBy("lang", "group").agg(
            group_perplexity, F.max("trusted").alias("trusted")
        )
    )
    preferred = groups.filter(
        (F.col("trusted") == prefer_trusted) & F.col("perplexity").isNotNull()
    )
    primary, fallback = (
        compute_language_thresholds(df, quantile, tolerance).withColumn(
            "choice", F.lit(priority)
        )
        for priority, df in enumerate([preferred, groups])
    )
    return (
        primary.union(fallback)
        .groupBy("lang")
        .agg(F.min_by("max_perplexity", "choice").alias("max_perplexity"))
    )


@staged
def classify_quality(
    docs: DataFrame,
    trusted: DataFrame,
    order: int = 3,
    quantile: float = 0.5,
    tolerance: float = 3.0,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_words``, ``perplexity``, ``max_perplexity`` and ``kept`` for each document.

    A document is kept if its perplexity is at most ``tolerance`` times the ``quantile`` for trusted documents in its
    language, which may or may not appear in ``docs``. Equal perplexities get the same result. Texts with at least 80%
    word-bigram similarity form a near-duplicate group, and each group counts once regardless of size.

    A model gives its training data far lower perplexity than equally good unseen text. To avoid this leakage, whole
    groups are assigned to two folds, and each fold is scored by a model trained on the other fold's trusted texts.
    A language without held-out trusted text uses the quantile of its own groups, which assumes that fewer than half
    of them are low quality.

    A null ``lang`` is treated as a separate language. Null texts and texts without words are rejected. Rows that share
    an id form one document with their minimum ``lang``, and rows with a null id are dropped. Texts are never truncated,
    other columns are ignored, and empty input returns no rows. Without trusted text, every document with words is kept.
    """
    trusted = _key_by_content_hash(trusted, is_trusted=True)
    texts, catalogue = _build_catalogue(
        _key_by_content_hash(docs.dropna(subset="doc_id"), is_trusted=False), trusted
    )
    # Split at the midpoint of the trusted group ids so both folds get at least one, provided there are two or more.
    min_group, max_group = (
        catalogue.filter("trusted AND n_shingles > 0")
        .agg(F.min("group"), F.max("group"))
        .first()
    )
    in_first_fold = (
        F.lit(False)
        if min_group is None
        else F.col("group").between(min_group, (min_group + max_group) // 2)
    )
    first_totals, second_totals = (
        _train_and_score(
            filter_by_ids(texts, catalogue.filter(in_fold)),
            filter_by_ids(trusted, catalogue.filter("trusted").filter(~in_fold)),
            order,
        )
        for in_fold in (in_first_fold, ~in_first_fold)
    )
    totals = first_totals.union(second_totals)
    thresholds = _compute_thresholds_by_group(
        totals_to_perplexities(totals).join(catalogue, "doc_id"),
        min_group != max_group,
        quantile,
        tolerance,
    )

    doc_totals = totals.join(catalogue.filter("judged"), "doc_id").withColumn(
        "doc_id", F.col("owner")
    )
    languages = doc_totals.groupBy("doc_id").agg(F.min("lang").alias("lang"))
    scored = stored(languages.join(totals_to_perplexities(doc_totals), "doc_id"))
    # Wrap the language in a struct to make the join key null-safe.
    join_key = F.struct("lang").alias("language")
    thresholds = stored(thresholds).select(join_key, "max_perplexity")
    joined = split_join(scored.select("*", join_key), thresholds, ["language"]).drop(
        "language"
    )
    return joined.withColumn("kept", F.expr("nvl(perplexity <= max_perplexity, false)"))


def drop_low_quality(docs: DataFrame, trusted: DataFrame, **kwargs: float) -> DataFrame:
    """Return the documents that pass ``classify_quality``, preserving all columns."""
    return filter_by_ids(docs, classify_quality(docs, trusted, **kwargs).filter("kept"))
