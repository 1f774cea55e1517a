"""Test that each corpus pipeline stage removes the bad data injected for it and leaves other documents unchanged."""

import random
from functools import reduce

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from lapsewatch.llm.queries import SENTENCEPIECE_MODEL
from lapsewatch.llm.staging import stored
from lapsewatch.llm.vocabularies import tokenizer_path
from tests.llm.corpora import make_corpus, read_table_rows, collect_sorted

STAGES = dict(corpus_pipeline.STAGES)


def documents(spark, rows):
    columns = {
        "lang": F.when(F.col("doc_id") > 2, "en"),
        "source": F.lit(None).cast("string"),
    }
    return make_corpus(spark, rows).withColumns(
        {**columns, "n_chars": F.length("text").cast("long")}
    )


def test_each_stage_removes_its_injected_bad_data(spark, tiny_dir):
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_table_rows(tiny_dir, "labels", "doc_id", "quality")
        if quality
    }
    high_quality_docs = [
        row
        for row in read_table_rows(tiny_dir, "documents", "doc_id", "text")
        if row[0] in high_quality_ids
    ]
    rng = random.Random(1)
    words = " ".join(text for _, text in high_quality_docs).split()
    clean, original, first, second, third, passage = (
        " ".join(rng.choices(words, k=n)) for n in [300] * 5 + [51]
    )
    # Synthetic test data: spam, duplicates, a shared passage and a leaked benchmark item.
    injected_docs = {
        1000: clean,
        1001: "BUY!! NOW$$$ " * 80,
        1002: original,
        1003: original,
        1004: f"{original} one more",
        1005: f"{first}\n{passage}",
        1006: f"{passage}\t{second}",
        1007: f"{third} {read_table_rows(tiny_dir, 'benchmark', 'text')[0][0][:150]}",
    }
    docs_df = documents(spark, [*high_quality_docs, *injected_docs.items()])
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs_df.dtypes
        docs_df = stored(stage(spark, docs_df, tiny_dir))
        stage_outputs[name] = dict(
            collect_sorted(docs_df.filter("doc_id >= 1000"), "doc_id", "text")
        )
        assert (
            docs_df.dtypes == input_dtypes
            and docs_df.filter("n_chars <> length(text)").isEmpty()
        )

    assert injected_docs.keys() - stage_outputs["quality_filter"].keys() == {1001}
    assert stage_outputs["quality_filter"].keys() - stage_outputs[
        "near_dedup"
    ].keys() == {1003, 1004}
    assert stage_outputs["passage_dedup"] == stage_outputs["near_dedup"] | {
        1005: f"{first}\n",
        1006: f"\t{second}",
    }
    assert stage_outputs["passage_dedup"].keys() - stage_outputs[
        "decontamination"
    ].keys() == {1007}
    assert stage_outputs["decontamination"][1000] == clean


def test_removes_shared_passage_over_fifty_words_regardless_of_word_length(
    spark, tiny_dir
):
    rng = random.Random(1)
    shared_passage, fifty_words, unique_text = (
        " ".join(rng.choices("0123456789", k=n)) for n in (51, 50, 80)
    )
    affected_docs = {
        1: f"début {shared_passage} one",
        2: f"two\n{shared_passage}",
        3: shared_passage,
    }
    unaffected_docs = {
        4: f"a {fifty_words} b",
        5: f"c {fifty_words} d",
        6: unique_text,
        7: shared_passage[:49],
        8: shared_passage[50:],
    }
    deduped_df = STAGES["passage_dedup"](
        spark, documents(spark, (affected_docs | unaffected_docs).items()), tiny_dir
    )
    assert (
        dict(collect_sorted(deduped_df, "doc_id", "text"))
        == {1: "début  one", 2: "two\n"} | unaffected_docs
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality_filter", [3, 3, 4]),
        ("near_dedup", [1, 2, 3, 4, None]),
        ("passage_dedup", [1, 2, 3, 3, 4, None]),
        ("decontamination", [1, 2, 3, 3, 4]),
        ("piece_encoding", [1, 2, 3, 3, 4, None]),
    ],
)
def test_each_stage_handles_edge_cases(spark, tmp_path, name, expected):
    spark.createDataFrame(
        [(3, None, None), (None, 1, 0)], "doc_id long, quality int, toxic int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    make_corpus(spark, [(None, None), (1, "never said")], "item_id").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, " ".join(map(str, range(200_000)))),
        (None, "no id"),
    ]
    assert collect_sorted(
        STAGES[name](spark, documents(spark, rows), str(tmp_path)), "doc_id"
    ) == [(i,) for i in expected]


def test_empty_corpus_passes_through_all_stages(spark, tiny_dir):
    result_df = reduce(
        lambda df, stage: stored(stage(spark, df, tiny_dir)),
        STAGES.values(),
        documents(spark, []),
    )
    assert (result_df.columns, result_df.count()) == (["doc_id", "ids", "n_tokens"], 0)


def test_full_pipeline_encodes_most_documents_unchanged_without_duplicates(
    spark, tiny_dir
):
    tokenizer = SentencePieceProcessor(model_file=tokenizer_path(SENTENCEPIECE_MODEL))
    texts = dict(read_table_rows(tiny_dir, "documents", "doc_id", "text"))
    decoded = {
        doc_id: tokenizer.decode(token_ids)
        for doc_id, token_ids, _ in collect_sorted(corpus_pipeline.run(spark, tiny_dir))
    }
    assert len(set(decoded.values())) == len(decoded) < len(texts)
    assert len(decoded.items() & texts.items()) > len(texts) / 2
