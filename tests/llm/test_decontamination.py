"""Test inverted-index phrase and proximity matching against the brute-force reference."""

import random

import pytest

from lapsewatch.llm import queries
from lapsewatch.llm.decontamination import (
    build_index,
    drop_contaminated,
    find_matches,
    measure_contamination,
)
from tests.llm import brute_force
from tests.llm.corpora import make_corpus, sort_rows, read_table_rows, collect_sorted


def random_texts(seed: int, n_texts: int, max_words: int) -> list[tuple[int, str]]:
    rng = random.Random(seed)
    words = ["a", "A", "b,", "c", "é", "É", "7", "rare"]
    lengths = [rng.randrange(max_words) for _ in range(n_texts)]
    return [
        (i, " ".join(rng.choices(words, [9, 3, 8, 5, 3, 2, 2, 1], k=n)))
        for i, n in enumerate(lengths)
    ]


@pytest.mark.parametrize(
    ("slop", "block_bytes"), [(0, 1 << 20), (0, 300), (1, 1 << 20), (3, 1 << 20)]
)
def test_finds_all_matches_across_segments_and_blocks(at_scale, slop, block_bytes):
    docs = random_texts(1, 80, 40)
    items = random_texts(2, 25, 9)
    index = build_index(make_corpus(at_scale, docs), segment_bytes=1000)
    matches_df = find_matches(
        index, make_corpus(at_scale, items, "item_id"), 4, slop, block_bytes
    )
    expected = brute_force.proximity_matches(docs, items, 4, slop)
    assert collect_sorted(
        matches_df, "doc_id", "item_id", "start", "end", "n_skipped"
    ) == sort_rows(expected)


def test_contamination_report_handles_edge_cases(spark):
    ten_words = "one two three four five six seven eight nine ten"
    items = [
        (10, ten_words + " eleven"),
        (9, ten_words),
        (9, ten_words),
        (2, "Short-item"),
        (3, None),
        (4, "?!"),
        (None, "nameless"),
    ]
    docs = [
        (1, None),
        (3, ten_words.upper().replace(" ", "_\n")),
        (4, ten_words[:-4]),
        (5, "ten"),
        (8, "short"),
        (9, "item"),
    ]
    docs += [
        (2, ""),
        (6, "short item " * 50_000),
        (7, "nameless"),
        (7, "clean"),
        (None, f"{ten_words} eleven twelve"),
    ]
    report_df = measure_contamination(
        make_corpus(spark, docs).coalesce(1), make_corpus(spark, items, "item_id")
    )
    expected = [
        (*row, row[2] > 0) for row in brute_force.contamination(docs, items, 10)
    ]
    assert collect_sorted(
        report_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == sort_rows(expected)


def test_drops_only_contaminated_and_null_id_documents(spark):
    docs_df = make_corpus(
        spark,
        [
            (1, "the Secret answer is here"),
            (2, "secret, but no answer"),
            (3, None),
            (None, "no id"),
        ],
    )
    clean_df = drop_contaminated(
        docs_df, make_corpus(spark, [(1, "secret answer")], "item_id")
    )
    assert clean_df.columns == docs_df.columns
    assert collect_sorted(clean_df, "doc_id") == [(2,), (3,)]


def test_handles_empty_tables_and_empty_texts(spark):
    assert (
        collect_sorted(
            measure_contamination(
                make_corpus(spark, []), make_corpus(spark, [(1, "a")], "item_id")
            )
        )
        == []
    )
    for docs, items in [
        ([(1, "a")], []),
        ([(1, "a")], [(1, "")]),
        ([(1, "")], [(1, "a")]),
    ]:
        report_df = measure_contamination(
            make_corpus(spark, docs), make_corpus(spark, items, "item_id")
        )
        assert collect_sorted(report_df, "doc_id", "contaminated") == [(1, False)]


def test_contamination_query_matches_brute_force(spark, data_dir):
    docs = read_table_rows(data_dir, "documents", "doc_id", "text")
    items = read_table_rows(data_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            brute_force.sha256(",".join(item_ids)),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in brute_force.contamination(
            docs, items, 10
        )
    ]
    assert any(row[-1] for row in expected)
    assert collect_sorted(
        queries.benchmark_contamination(spark, data_dir)
    ) == sort_rows(expected)
