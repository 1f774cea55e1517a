"""Test the language model against its recursive definition and the quality classifier on held-out labels."""

import random
import string
from collections import Counter
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lapsewatch.llm import gram_counts, kneser_ney
from lapsewatch.llm.arrays import HashTable, sort_hashes_with_indices
from lapsewatch.llm.kneser_ney import compute_perplexities, train_language_model
from lapsewatch.llm.packing import pack_columns, unpack_columns
from lapsewatch.llm.quality import (
    classify_quality,
    drop_low_quality,
    compute_language_thresholds,
    select_trusted_documents,
)
from lapsewatch.llm.queries import read_input
from lapsewatch.llm.staging import corpus_bytes, stored
from lapsewatch.llm.word_grams import UNKNOWN, tokenize
from tests.llm.brute_force import KneserNey
from tests.llm.corpora import make_corpus, read_table_rows, collect_sorted


def collect_token_lists(rows, mark_loops):
    tokens, offsets = tokenize(pa.array([text for _, text in rows]), mark_loops)
    return [doc_tokens.tolist() for doc_tokens in np.split(tokens, offsets[1:-1])]


def mask_repeated_words(text):
    words = text.encode().split()
    return [
        None if i > 1 and words[i - 2 : i] == [word] * 2 else word
        for i, word in enumerate(words)
    ]


def random_letters(rng, n_words):
    # Synthetic gibberish with realistic word lengths.
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))
        for _ in range(n_words)
    )


@pytest.mark.parametrize("order", [2, 3, 4])
def test_perplexities_match_recursive_definition(at_scale, tiny_dir, order):
    docs = read_table_rows(tiny_dir, "documents", "doc_id", "text")[:80] + [
        (-(2**63), "the " * 9),
        (2**63 - 1, "unheard"),
    ]
    model = train_language_model(make_corpus(at_scale, docs[:50]), order)
    trusted = [text.encode().split() for _, text in docs[:50]]
    bigrams = {bigram for words in trusted for bigram in zip([None, *words], words)}
    counts = list(Counter(word for _, word in bigrams).values())
    n_unseen = counts.count(1) * (counts.count(1) - 1) // (2 * counts.count(2) + 2)
    reference = KneserNey(trusted, order, len(counts) + 2 + n_unseen)
    expected = {i: reference.perplexity(mask_repeated_words(text)) for i, text in docs}
    scored = compute_perplexities(make_corpus(at_scale, docs), model)
    assert dict(collect_sorted(scored, "doc_id", "perplexity")) == pytest.approx(
        expected, rel=1e-6
    )


def test_distinguishes_rare_from_unseen_words_in_large_vocabulary(spark):
    passages = [
        " ".join(f"w{i:05}" for i in range(start, start + 10))
        for start in range(0, 6010, 10)
    ]
    model = train_language_model(
        make_corpus(spark, [(1, " ".join(passages[:500] * 5 + passages[500:600]))])
    )
    scores = dict(
        collect_sorted(
            compute_perplexities(make_corpus(spark, enumerate(passages)), model),
            "doc_id",
            "perplexity",
        )
    )
    unseen_perplexity = scores.pop(600)
    assert (
        sum(perplexity < unseen_perplexity / 10 for perplexity in scores.values())
        == 600
    )


def test_random_letters_are_rejected(spark, data_dir):
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text", "lang")
    rng = random.Random(1)
    rows = [
        (-i, random_letters(rng, 200), lang)
        for i, lang in enumerate(["en", "fr", "de", "es"] * 5, 1)
    ]
    trusted = select_trusted_documents(docs, read_input(spark, data_dir, "labels"))
    predictions = classify_quality(
        docs.union(spark.createDataFrame(rows, docs.schema)), trusted
    )
    assert predictions.filter("doc_id < 0 AND NOT kept").count() == len(rows)


def test_multi_pass_perplexities_match_single_pass(spark, tiny_dir, monkeypatch):
    docs = read_input(spark, tiny_dir, "documents")

    def train_and_score():
        return dict(
            collect_sorted(
                compute_perplexities(
                    docs, train_language_model(docs.filter("doc_id < 50"))
                ),
                "doc_id",
                "perplexity",
            )
        )

    single_pass_scores = train_and_score()
    monkeypatch.setattr("lapsewatch.llm.kneser_ney.ONE_PASS_GRAMS", 0)
    assert train_and_score() == pytest.approx(single_pass_scores, rel=1e-9)


def test_ngram_counts_are_complete_and_partitioned_by_context_into_small_chunks(
    spark, tiny_dir, monkeypatch
):
    monkeypatch.setattr(gram_counts, "SHARD_GRAMS", 500)
    docs = read_table_rows(tiny_dir, "documents", "doc_id", "text")[:30]
    reference = KneserNey([text.encode().split() for _, text in docs], 3, 1)
    counts = gram_counts.count_grams(
        corpus_bytes(make_corpus(spark, docs)).select("text"), 3
    )
    for order, ngrams in enumerate(counts, 1):
        chunks = list(gram_counts.unpack_chunks(ngrams.parcels.toArrow().to_batches()))
        assert sorted(np.hstack(chunks)[-1]) == sorted(reference.counts[order].values())
    contexts = [context for chunk in chunks for context in set(zip(*chunk[1:-1]))]
    assert len(contexts) == len(set(contexts))
    assert (
        len(chunks) > gram_counts.N_PARTS
        and max(chunk.shape[1] for chunk in chunks) < 1500
    )


def test_large_model_scores_a_subset_of_ngrams_per_pass(spark, tiny_dir, monkeypatch):
    docs = read_input(spark, tiny_dir, "documents").filter("doc_id < 50")
    model = train_language_model(docs)
    monkeypatch.setattr(kneser_ney, "ONE_PASS_GRAMS", 0)
    with mock.patch.object(kneser_ney, "stored", side_effect=stored) as stored_spy:
        n_tokens = (
            kneser_ney.sum_document_weights(docs, model).agg(F.sum("n")).first()[0]
        )
    ngrams_per_pass = [
        call.args[0].agg(F.sum("n")).first()[0] for call in stored_spy.call_args_list
    ]
    assert (
        sum(ngrams_per_pass) == model.order * n_tokens
        and max(ngrams_per_pass) < sum(ngrams_per_pass) / 3
    )


def test_more_shards_preserve_perplexities_without_per_document_fanout(
    spark, monkeypatch
):
    rng = random.Random(1)
    docs = make_corpus(
        spark, [(i, random_letters(rng, 50)) for i in range(400)]
    ).coalesce(1)
    original_join = kneser_ney._join_shard
    n_rows = spark.sparkContext.accumulator(0)

    def counting_join(batches):
        for batch in original_join(batches):
            n_rows.add(len(batch))
            yield batch

    baseline = collect_sorted(
        compute_perplexities(docs, train_language_model(docs.filter("doc_id < 200")))
    )
    monkeypatch.setattr(kneser_ney, "MIN_SHARDS", 40)
    monkeypatch.setattr(kneser_ney, "_join_shard", counting_join)
    assert (
        collect_sorted(
            compute_perplexities(
                docs, train_language_model(docs.filter("doc_id < 200"))
            )
        )
        == baseline
    )
    assert 0 < n_rows.value < 100


def test_perplexities_are_independent_of_block_size(spark, monkeypatch):
    rows = [
        (1, None),
        (2, "a b c"),
        (2, "a b c"),
        (3, "c b a a"),
        (3, ""),
        (4, "x"),
        (5, "a b " * 50),
    ]
    docs = make_corpus(spark, rows).coalesce(1)
    model = train_language_model(make_corpus(spark, rows[:4]))
    single_block_scores = collect_sorted(compute_perplexities(docs, model))
    monkeypatch.setattr(kneser_ney, "_BYTES_AT_ONCE", 1)
    monkeypatch.setattr(kneser_ney, "BLOCK_GRAMS", (0, 0))
    monkeypatch.setattr(kneser_ney, "ONE_PASS_GRAMS", model.n_weights // 3)
    assert (
        collect_sorted(
            compute_perplexities(make_corpus(spark, rows).coalesce(2), model)
        )
        == single_block_scores
    )


@pytest.mark.parametrize(
    "values",
    [[], [5, 4, 5, -1, 2**63 - 1, -(2**63), 4, 0], [7 << 40, -3 << 50, 7 << 40]],
)
def test_hash_sort_is_stable_even_if_only_low_bits_differ(values):
    sorted_hashes, indices = sort_hashes_with_indices(np.array(values, np.int64))
    assert list(zip(sorted_hashes.tolist(), indices.tolist())) == sorted(
        zip(values, range(len(values)))
    )


def test_count_files_are_deleted_as_weights_are_computed(spark, monkeypatch):
    estimate_weights = kneser_ney._longer_weights
    files = []
    remaining_file_counts = []

    def count_and_record_files(texts, order):
        counts = gram_counts.count_grams(texts, order)
        files.extend(map(Path.from_uri, counts[-1].parcels.inputFiles()))
        return counts

    def count_files_and_estimate(*args):
        remaining_file_counts.append(sum(file.exists() for file in files))
        return estimate_weights(*args)

    monkeypatch.setattr(kneser_ney, "ONE_PASS_GRAMS", 0)
    monkeypatch.setattr(kneser_ney, "count_grams", count_and_record_files)
    monkeypatch.setattr(kneser_ney, "_longer_weights", count_files_and_estimate)
    train_language_model(
        make_corpus(spark, [(1, random_letters(random.Random(1), 500))]), order=2
    )
    assert remaining_file_counts == list(range(gram_counts.N_PARTS, 0, -1))


def test_only_byte_identical_words_share_a_token():
    # Synthetic words that differ by one byte, by length, or by the order of their segments.
    words = [
        b"a" * n + byte + b"a" * m
        for n in range(26)
        for m in (0, 1, 8)
        for byte in (b"a", b"\0", b"!", b"\xa0")
    ]
    words += [
        b"12345678abcdefghABCDEFGH",
        b"12345678ABCDEFGHabcdefgh",
        b"abcdefgh12345678ABCDEFGH",
    ]
    texts = [
        b" ".join(words),
        None,
        b"",
        b"\t" + b"\n\v\f\r ".join(reversed(words)),
        *words[:9],
    ]
    tokens, offsets = tokenize(pa.array(texts), mark_loops=False)
    expected = [(text or b"").split() for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert (
        len(set(zip(tokens, sum(expected, [])))) == len(set(tokens)) == len(set(words))
    )


@pytest.mark.parametrize(
    "keys", [[], [7], [-(2**63), -1, 0, 1, 2, 3, 5 << 60, 2**63 - 1], [10, 11, 12, 90]]
)
def test_hash_table_finds_only_stored_keys(keys):
    table = HashTable(np.array(keys, np.int64), np.arange(1, len(keys) + 1))
    lookup_keys = [*keys, -(2**63), 4, 13, 91, 2**63 - 1]
    assert table.get(np.array(lookup_keys)).tolist() == [
        keys.index(key) + 1 if key in keys else 0 for key in lookup_keys
    ]


def test_perplexities_are_independent_of_shuffle_partition_count(spark, data_dir):
    session = spark.newSession()
    model = train_language_model(
        make_corpus(session, [(1, "the of and the a of the and to " * 9)])
    )
    docs = read_input(session, data_dir, "documents").repartition(5)
    baseline = collect_sorted(compute_perplexities(docs, model))
    session.conf.set("spark.sql.shuffle.partitions", "48")
    assert collect_sorted(compute_perplexities(docs, model)) == baseline


def test_repeated_word_masking_does_not_cross_documents():
    token_lists = collect_token_lists(
        [(1, "a a"), (2, "a a a a b a"), (3, ""), (4, "a")], True
    )
    assert [[token == UNKNOWN for token in tokens] for tokens in token_lists] == [
        [0, 0],
        [0, 0, 1, 1, 0, 0],
        [],
        [0],
    ]


def test_column_packing_round_trips():
    columns = [
        np.array([0, -1, 2**63 - 1, -(2**63)]),
        np.zeros(4, np.int64),
        np.array([1, 255, 256, 70_000]),
    ]
    assert np.array_equal(unpack_columns(pack_columns(columns)), columns)


def test_thresholds_use_per_language_quantiles(spark):
    rows = [("en", 10.0)] * 3 + [
        ("en", 900.0),
        ("en", None),
        ("fr", 40.0),
        ("fr", 50.0),
        ("fr", 60.0),
        (None, 7.0),
    ]
    thresholds = compute_language_thresholds(
        spark.createDataFrame(rows, "lang string, perplexity double"),
        quantile=0.5,
        tolerance=2,
    )
    assert dict(collect_sorted(thresholds)) == pytest.approx(
        {"en": 20, "fr": 100, None: 14}, rel=1e-3
    )


def test_classifier_separates_held_out_documents_by_quality(spark, data_dir):
    docs = read_input(spark, data_dir, "documents")
    labels = read_input(spark, data_dir, "labels")
    predictions = classify_quality(
        docs, select_trusted_documents(docs, labels.filter("doc_id % 2 = 0"))
    )
    held_out = predictions.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        held_out.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert predictions.count() == docs.count()
    assert keep_rates[1] >= 0.97 and keep_rates[0] <= 0.15


@pytest.mark.parametrize("is_clean", [False, True])
def test_large_duplicate_group_does_not_skew_rare_language_threshold(
    spark, data_dir, is_clean
):
    rows = read_table_rows(data_dir, "documents", "doc_id", "text", "lang")
    rng = random.Random(1)
    quality = dict(read_table_rows(data_dir, "labels", "doc_id", "quality"))
    high_quality, low_quality = (
        {i: text for i, text, lang in rows if lang == "fr" and quality.get(i) == label}
        for label in (1, 0)
    )
    # Synthetic exact and near duplicates make up a third of all rows: either prose (a third trusted) or gibberish.
    words = (
        max(high_quality.values(), key=len) if is_clean else random_letters(rng, 200)
    ).split()[:200]
    duplicates = []
    for index in range(1, len(rows) // 2 + 1):
        pos = rng.randrange(len(words))
        duplicates.append(
            (
                -index,
                " ".join(
                    words[:pos] + [f"edit{index}"] * (index % 5 > 0) + words[pos:]
                ),
                "fr",
            )
        )
    trusted = [row for row in rows if quality.get(row[0])] + (
        duplicates[::3] if is_clean else []
    )
    input_dfs = (
        spark.createDataFrame(records, "doc_id long, text string, lang string")
        for records in (rows + duplicates, trusted)
    )
    is_kept = dict(collect_sorted(classify_quality(*input_dfs), "doc_id", "kept"))
    assert (
        np.mean([is_kept[i] for i in high_quality]) >= 0.97
        and np.mean([is_kept[i] for i in low_quality]) <= 0.15
    )
    assert {is_kept[i] for i, _, _ in duplicates} == {is_clean}


def test_external_trusted_documents_set_threshold_for_gibberish_corpus(spark, data_dir):
    trusted = select_trusted_documents(
        read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "labels")
    )
    rng = random.Random(1)
    docs = make_corpus(
        spark, [(i, random_letters(rng, 200)) for i in range(20)]
    ).withColumn("lang", F.lit("en"))
    assert (
        collect_sorted(classify_quality(docs, trusted), "n_words", "kept")
        == [(200, False)] * 20
    )


def test_classifies_edge_case_rows_without_trusted_documents(spark):
    rows = [
        (1, None),
        (2, " "),
        (3, "some words"),
        (3, "more"),
        (None, "no id"),
        (4, "a long one " * 100_000),
    ]
    docs = make_corpus(spark, rows).withColumn(
        "lang", F.when(F.col("doc_id") == 4, "en")
    )
    predictions = classify_quality(docs, make_corpus(spark, []))
    expected = [(1, 0, False), (2, 0, False), (3, 3, True), (4, 300_000, True)]
    assert collect_sorted(predictions, "doc_id", "n_words", "kept") == expected
    # An empty vocabulary leaves two equally likely tokens: unknown word and end of text.
    assert predictions.agg(F.max("perplexity")).first()[0] == pytest.approx(2)


def test_empty_corpus_preserves_columns(spark):
    docs = make_corpus(spark, []).withColumn("lang", F.lit("en"))
    filtered_docs = drop_low_quality(docs, make_corpus(spark, [(1, None), (2, "a b")]))
    assert (filtered_docs.columns, filtered_docs.count()) == (docs.columns, 0)
