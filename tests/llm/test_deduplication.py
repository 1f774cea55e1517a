"""Test near-duplicate grouping and repeated-passage detection against the brute-force reference."""

import random
from itertools import accumulate
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lapsewatch.llm import bwt, queries, repeats
from lapsewatch.llm.components import connected_components
from lapsewatch.llm.minhash import SimilarityConfig, compute_shingle_sets, signatures
from lapsewatch.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from lapsewatch.llm.repeats import find_repeats, remove_repeats
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_corpus,
    sort_rows,
    random_words,
    read_table_rows,
    collect_sorted,
)
from tests.support import get_executed_plan


def mutate_words(rng: random.Random, words: list[str], n_changes: int) -> list[str]:
    mutated_positions = set(rng.sample(range(len(words)), n_changes))
    return [
        f"new{rng.random()}" if pos in mutated_positions else word
        for pos, word in enumerate(words)
    ]


def make_near_duplicate_docs() -> list[tuple[int, str]]:
    """Generate high-similarity and near-threshold groups, a transitive chain, texts sharing only a header, and exact duplicates."""
    rng = random.Random(3)
    similar_base, borderline_base, chain_words, header = (
        random_words(rng, 80) for _ in range(4)
    )
    texts = [
        mutate_words(rng, similar_base, rng.choice([1, 1, 2, 5, 7])) for _ in range(300)
    ]
    texts += [mutate_words(rng, borderline_base, rng.randint(1, 5)) for _ in range(40)]
    texts += [chain_words := mutate_words(rng, chain_words, 3) for _ in range(30)]
    texts += [header + random_words(rng, 15) for _ in range(40)] + [similar_base] * 50
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


@pytest.mark.parametrize("block_weight", [1 << 20, 6000])
def test_grouping_is_independent_of_bucket_splitting(at_scale, block_weight):
    groups_df = group_near_duplicates(
        make_corpus(at_scale, make_near_duplicate_docs()),
        SimilarityConfig(shingle_words=2),
        block_weight,
    )
    assert collect_sorted(groups_df) == sort_rows(
        brute_force.near_duplicate_groups(make_near_duplicate_docs(), 2)
    )


def test_finds_near_duplicates_in_oversized_buckets_of_false_positives(spark):
    rng = random.Random(7)
    header = random_words(rng, 60)
    texts = [header + random_words(rng, 20) for _ in range(200)]
    rows = [
        (doc_id, " ".join(words))
        for doc_id, words in enumerate(texts + [words[:-12] for words in texts[:9]])
    ]
    groups_df = group_near_duplicates(
        make_corpus(spark, rows), SimilarityConfig(shingle_words=2), block_weight=3500
    )
    assert collect_sorted(groups_df) == sort_rows(
        brute_force.near_duplicate_groups(rows, 2)
    )


def test_grouping_handles_edge_cases(spark):
    long_doc_words = random_words(random.Random(4), 200_000)
    rows = [
        *enumerate(
            [
                None,
                None,
                "",
                " \n",
                "One",
                "one\t",
                "É a",
                "é a",
                "a b c d e",
                "A b c d e f",
                "a b c d x",
            ]
        ),
        *[
            (20, " ".join(long_doc_words)),
            (-21, " ".join(long_doc_words[500:])),
            (None, "one"),
            (30, "x y"),
            (30, "x y"),
            (31, "x y x y"),
        ],
        *[(40, "p q r"), (40, "s t u"), (40, None), (41, "s t u"), (39, "P Q R")],
    ]
    groups_df = group_near_duplicates(
        make_corpus(spark, rows), SimilarityConfig(shingle_words=2)
    )
    assert collect_sorted(groups_df) == sort_rows(
        brute_force.near_duplicate_groups(rows, 2)
    )
    assert (9, 5, 8, False) in collect_sorted(
        groups_df
    ), "four of five shingles is exactly the threshold"


def test_finds_all_pairs_exactly_at_similarity_threshold(spark):
    texts = [
        " ".join(f"{pair_id}-{pos}" for pos in range(n_words))
        for pair_id in range(2000)
        for n_words in (41, 51)
    ]
    groups_df = group_near_duplicates(
        make_corpus(spark, enumerate(texts)), SimilarityConfig(shingle_words=2)
    )
    assert groups_df.filter("kept").count() == 2000


def test_minhash_collisions_have_binomial_mean_and_variance():
    texts = [
        " ".join(f"{pair_id}-{pos}" for pos in range(80 + 20 * is_longer))
        for pair_id in range(3000)
        for is_longer in (0, 1)
    ]
    minhashes = signatures(*compute_shingle_sets(pa.array(texts), 1), 224)
    collision_counts = (minhashes[::2] == minhashes[1::2]).sum(axis=1)
    assert collision_counts.mean() == pytest.approx(224 * 0.8, rel=0.01)
    assert collision_counts.var() == pytest.approx(224 * 0.8 * 0.2, rel=0.1)


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    docs_df = make_corpus(
        spark,
        [
            (3, "a b c"),
            (2, "A B C"),
            (2, "A B C"),
            (4, None),
            (5, None),
            (None, "a b c"),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted(deduped_df, "doc_id", "kept") == sort_rows(
        (doc_id, "kept") for doc_id in (2, 4, 5, None)
    )


def test_connected_components_handles_long_paths_and_star_graphs(at_scale):
    rng = random.Random(5)
    path = rng.sample(range(1000), 200)
    edges = [
        *zip(path, path[1:]),
        *[(5000, leaf) for leaf in range(4000, 4300)],
        (7000, 7000),
        (9, 9),
    ]
    expected = [
        (node, component_id)
        for node, component_id in brute_force.least_reachable(edges).items()
        if node != component_id
    ]
    assert collect_sorted(
        connected_components(at_scale.createDataFrame(edges))
    ) == sort_rows(expected)


@pytest.mark.parametrize("depth", [3, 50])
def test_merged_bwt_matches_bwt_of_full_input(depth):
    rng, n_strings = random.Random(6), 40
    strings = [
        [n_strings + rng.randrange(2) for _ in range(rng.randrange(20))] + [i]
        for i in range(n_strings)
    ]
    text = np.concatenate(strings)
    offsets = np.array([0, *accumulate(map(len, strings))])
    merged, lcp = bwt.merge(
        [bwt.transform(text, offsets[i : i + 9]) for i in range(0, n_strings, 8)], depth
    )

    rows = [
        (string[pos:], string[pos - 1])
        for string in strings
        for pos in range(len(string))
    ]
    prefixes = sorted(suffix[:depth] for suffix, _ in rows)
    assert [rows[start][0][:depth] for start in merged.suffixes] == prefixes
    assert merged.symbols.tolist() == [rows[start][1] for start in merged.suffixes]
    assert lcp.tolist() == [0] + [
        len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]


def make_overlapping_docs(length: int) -> list[tuple[int | None, str | None]]:
    """Generate texts sharing substrings just under, at and over ``length``, plus periodic, empty and duplicate rows."""
    rng = random.Random(length)

    def random_string(size: int) -> str:
        return "".join(rng.choices("abcé", [9, 9, 9, 1], k=size))

    source = random_string(6 * length)
    passage = random_string(length + 5)
    at_threshold = "e" + "f" * (length - 1)
    too_short = "g" * (length - 1)
    texts = [
        None,
        "",
        "x" * length,
        "y" * (length + 1),
        "zw" * 70_000,
        at_threshold,
        f"1{at_threshold}2",
        f"3{too_short}4",
        f"5{too_short}6",
    ]
    texts += [
        random_string(rng.randrange(length))
        + passage
        + random_string(rng.randrange(length))
        for _ in range(60)
    ]
    for _ in range(60):
        starts = [rng.randrange(5 * length) for _ in range(3)]
        texts.append(
            random_string(3).join(
                source[pos : pos + length + rng.randint(-9, 20)] for pos in starts
            )
        )
        texts.append(
            random_string(length // 2)
            + random_string(rng.randint(1, 9)) * rng.randrange(length // 2)
            + random_string(9)
        )
    duplicate_text = random_string(2 * length)
    return [
        *enumerate(texts),
        (900, duplicate_text),
        (900, duplicate_text),
        (900, random_string(2 * length)),
        (None, passage),
        (None, "other"),
    ]


@pytest.mark.parametrize(
    ("length", "max_route_excerpts"), [(16, 4096), (37, 3), (400, 4096), (400, 5)]
)
def test_repeats_match_brute_force_regardless_of_route_splitting(
    at_scale, length, max_route_excerpts
):
    repeats_df = find_repeats(
        make_corpus(at_scale, make_overlapping_docs(length)), length, max_route_excerpts
    )
    assert collect_sorted(repeats_df) == sort_rows(
        brute_force.repeats(make_overlapping_docs(length), length)
    )


@pytest.mark.parametrize(("length", "n_words"), [(16, 1), (37, 7), (400, 51)])
def test_passages_match_brute_force_without_changing_spans_or_retained_bytes(
    at_scale, length, n_words
):
    rng = random.Random(n_words)
    source = [f"é{word}" for word in random_words(rng, 40 * n_words)]
    duplicate_text = " ".join(random_words(rng, n_words))
    # Both copies of the source are covered by repeated spans, and hold the only other occurrences of its excerpts.
    texts = [
        None,
        "",
        " \n",
        *[" ".join(source)] * 2,
        "a " * n_words,
        "b\t" * (n_words + 1),
        "c d " * 5000,
    ]
    for _ in range(30):
        pos = rng.randrange(len(source))
        excerpt = source[pos : pos + n_words + rng.randint(-1, 2)]
        texts.append(
            " ".join(
                random_words(rng, rng.randrange(3) * n_words)
                + excerpt
                + random_words(rng, rng.randrange(3))
            )
        )
    rows = [
        *enumerate(texts),
        (900, duplicate_text),
        (900, duplicate_text),
        (900, duplicate_text.replace(" ", "\n")),
        (None, f"x {duplicate_text}"),
    ]
    repeats_df = find_repeats(make_corpus(at_scale, rows), length, min_words=n_words)
    expected = zip(
        brute_force.repeats(rows, length), brute_force.passages(rows, length, n_words)
    )
    assert collect_sorted(repeats_df) == sort_rows(
        (*row, passages) for row, passages in expected
    )


def test_shared_passage_over_fifty_short_words_is_reported_but_not_removed(
    spark, tmp_path
):
    over_limit, at_limit = (
        " ".join(random_words(random.Random(n_words), n_words)) for n_words in (51, 50)
    )
    texts = [
        f"one {over_limit} two",
        f"three {over_limit}",
        f"four {at_limit} five",
        f"six {at_limit} seven",
    ]
    pq.write_table(
        pa.table({"doc_id": range(4), "text": texts}), tmp_path / "documents.parquet"
    )
    actual = collect_sorted(
        queries.repeated_passages(spark, str(tmp_path)),
        "doc_id",
        "n_removed",
        "n_passage_bytes",
    )
    assert actual == [
        (0, 0, len(over_limit)),
        (1, 0, len(over_limit)),
        (2, 0, 0),
        (3, 0, 0),
    ]


def test_joins_avoid_shuffling_text_and_preserve_edge_case_passages(
    at_scale, monkeypatch
):
    long_text, short_text = (
        " ".join(random_words(random.Random(n_words), n_words)) for n_words in (200, 51)
    )
    rows = [
        (1, long_text),
        (1, long_text),
        (1, f"a {short_text}"),
        (None, f"{short_text} b"),
        (None, None),
        (None, None),
        (2, ""),
    ]
    plans = []
    original_stored = repeats.stored
    tables_before = at_scale.catalog.listTables()

    def stored_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_stored(df)

    monkeypatch.setattr(repeats, "stored", stored_spy)
    repeats_df = find_repeats(make_corpus(at_scale, rows), min_words=51)
    text_join_plans = [
        plan
        for plan in [*plans, get_executed_plan(repeats_df)]
        if "bytes#" in plan and "Join" in plan
    ]
    assert text_join_plans
    assert all(
        plan.count("Exchange") == plan.count("Join") and "Bucketed: true" in plan
        for plan in text_join_plans
    )
    assert at_scale.catalog.listTables() == tables_before
    expected = zip(brute_force.repeats(rows, 400), brute_force.passages(rows, 400, 51))
    assert collect_sorted(repeats_df) == sort_rows(
        (*row, passages) for row, passages in expected
    )


def test_ngram_inside_repeated_span_is_counted_but_not_joined(spark, monkeypatch):
    words = random_words(random.Random(8), 200)
    source = " ".join(words)
    excerpt = " ".join(words[70:121])
    joined_ngrams = []
    original_split_join = repeats.split_join

    def split_join_spy(df, lookup_df, keys, how="inner"):
        if (keys, how) == (["digest"], "left_semi"):
            joined_ngrams.extend(
                collect_sorted(df.select("doc.doc_id", "start", "end"))
            )
        return original_split_join(df, lookup_df, keys, how)

    monkeypatch.setattr(repeats, "split_join", split_join_spy)
    repeats_df = find_repeats(
        make_corpus(spark, enumerate([source, source, excerpt])), min_words=51
    )
    assert joined_ngrams == [(2, 0, len(excerpt))]
    assert collect_sorted(repeats_df.filter("doc_id = 2"), "spans", "passages") == [
        ([], [{"start": 0, "end": len(excerpt)}])
    ]


def test_empty_input_returns_no_passages(spark):
    assert collect_sorted(find_repeats(make_corpus(spark, []), min_words=51)) == []


def test_repeats_do_not_cross_document_boundaries(spark):
    rows = [(1, "abcdefghij"), (2, "klmnopqrst"), (3, "abcdefghijklmnopqrst")]
    assert (
        collect_sorted(
            find_repeats(make_corpus(spark, rows).orderBy("doc_id").coalesce(1), 16),
            "spans",
        )
        == [([],)] * 3
    )


def test_remove_repeats_respects_utf8_boundaries_and_preserves_columns(spark):
    shared_passage = "a passage that two documents share"
    docs_df = make_corpus(
        spark,
        enumerate(
            [
                f"one é{shared_passage}😀 end",
                f"two ©{shared_passage}😁",
                shared_passage,
                None,
                "",
                "own",
            ],
            1,
        ),
    )
    deduped_df = remove_repeats(docs_df, 20)
    assert deduped_df.columns == docs_df.columns
    expected = [(1, "one  end"), (2, "two "), (4, None), (5, ""), (6, "own")]
    assert collect_sorted(deduped_df) == [
        (*row, *CONFLICTING_COLUMNS) for row in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted(group_near_duplicates(make_corpus(spark, [])))
        == collect_sorted(find_repeats(make_corpus(spark, [])))
        == []
    )


def test_deduplication_queries_match_brute_force(spark, tiny_dir):
    docs = read_table_rows(tiny_dir, "documents", "doc_id", "text")
    expected_groups = brute_force.near_duplicate_groups(docs, 2)
    assert collect_sorted(queries.near_duplicate_groups(spark, tiny_dir)) == sort_rows(
        expected_groups
    )
    passage_byte_counts = [
        sum(span["end"] - span["start"] for span in spans)
        for spans in brute_force.passages(docs, 400, 51)
    ]
    expected_summaries = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            brute_force.sha256(retained_bytes),
            n_passage_bytes,
        )
        for (doc_id, size, spans, retained_bytes), n_passage_bytes in zip(
            brute_force.repeats(docs, 400), passage_byte_counts
        )
    ]
    assert collect_sorted(queries.repeated_passages(spark, tiny_dir)) == sort_rows(
        expected_summaries
    )
