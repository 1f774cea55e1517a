"""Prepare training tokens from raw documents: filter, deduplicate, decontaminate and encode a corpus.

Each stage consumes the previous stage's output. Results are checkpointed to Parquet and read back, so a failure
loses at most one stage of work. ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Every stage except the last preserves its input columns, regardless of their names. Long texts are not truncated,
and empty input produces empty output. Each stage documents how it handles nulls and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.decontamination import drop_contaminated
from lapsewatch.llm.minhash import SimilarityConfig
from lapsewatch.llm.near_duplicates import drop_near_duplicates
from lapsewatch.llm.pieces import encode_pieces
from lapsewatch.llm.quality import drop_low_quality, select_trusted_documents
from lapsewatch.llm.queries import SENTENCEPIECE_MODEL, read_input
from lapsewatch.llm.repeats import remove_repeats
from lapsewatch.llm.staging import stored
from lapsewatch.llm.vocabularies import tokenizer_path
from lapsewatch.session import build_session

# A passage counts as long if it meets either threshold. Both exceed the length of a sentence that repeats by chance,
# and neither implies the other: 51 words can fit in 101 bytes.
MIN_REPEAT_BYTES = 200
MIN_REPEAT_WORDS = 51


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with excessive perplexity under a language model trained on the trusted documents.

    Rows with no id or no words are also dropped. A null ``lang`` is treated as its own language. Rows with the same
    id are kept or dropped together.
    """
    return drop_low_quality(
        docs, select_trusted_documents(docs, read_input(spark, sf_dir, "labels"))
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster.

    Rows with no id or no words are kept. At most one row is kept per id.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove the remaining long duplicate passages and drop documents that become blank as a result.

    Null and empty texts are unchanged. Ids are ignored, so passages in duplicate rows count as duplicates.
    """
    deduplicated_df = remove_repeats(docs, MIN_REPEAT_BYTES, MIN_REPEAT_WORDS)
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item.

    Null and empty texts are kept. Rows with no id are dropped, and rows with the same id are kept or dropped together.
    """
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"), window=10)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every remaining row as token ids, regardless of its id. Null or empty text produces no tokens."""
    return encode_pieces(docs, tokenizer_path(SENTENCEPIECE_MODEL)).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("quality_filter", filter_quality),
    ("near_dedup", deduplicate_documents),
    ("passage_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return ``doc_id``, ``ids`` and ``n_tokens`` for the remaining rows."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a data directory and write the result to a new Parquet directory."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and encode a corpus."
    )
    parser.add_argument(
        "data",
        help="folder with documents, labels and benchmark, each as <table>.parquet",
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
