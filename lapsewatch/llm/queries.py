"""Queries that run the operators on the tables in a data directory, replacing large outputs with digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm import vector_search
from lapsewatch.llm.decontamination import measure_contamination
from lapsewatch.llm.minhash import SimilarityConfig
from lapsewatch.llm.near_duplicates import group_near_duplicates
from lapsewatch.llm.pieces import encode_pieces
from lapsewatch.llm.quality import classify_quality, select_trusted_documents
from lapsewatch.llm.repeats import find_repeats
from lapsewatch.llm.token_counts import count_tokens
from lapsewatch.llm.token_store import (
    locate_documents,
    read_documents,
    read_catalog,
    write_token_store,
)
from lapsewatch.llm.vocabularies import tokenizer_path
from lapsewatch.runtime import create_scratch_dir, repartition_if_needed

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"
EOS_ID = 2


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_input(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a 4,096-token context window."""
    return count_tokens(
        _read_documents(spark, data_dir),
        tokenizer_path(SENTENCEPIECE_MODEL),
        limit=4096,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on the trusted documents, and whether it is kept."""
    docs = _read_documents(spark, data_dir)
    return classify_quality(
        docs, select_trusted_documents(docs, read_input(spark, data_dir, "labels"))
    )


def token_store_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then fetch each one through the index and checksum its token ids."""
    path = f"{create_scratch_dir(spark)}/tokens"
    write_token_store(
        read_input(spark, data_dir, "documents"),
        path,
        tokenizer_path(BYTE_VOCABULARY),
        EOS_ID,
    )
    fetched = read_documents(
        locate_documents(read_catalog(spark, path), path), path, packed_as="<u4"
    )
    return fetched.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word bigrams have a Jaccard similarity of at least 0.8."""
    return group_near_duplicates(
        _read_documents(spark, data_dir),
        SimilarityConfig(shingle_words=2, threshold=0.8),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors = read_input(spark, data_dir, "embeddings")
    index = vector_search.build_index(vectors, k=5)
    return vector_search.nearest_neighbours(
        index, vectors.filter("vec_id % 50 = 0"), k=5
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and spans in repeats of at least 400 bytes, and hash the remaining text.

    ``n_passage_bytes`` counts those bytes together with shorter repeats of over 50 words, which are not removed.
    """
    return find_repeats(
        _read_documents(spark, data_dir), min_bytes=400, min_words=51
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "aggregate(passages, 0L, (total, passage) -> total + passage.end - passage.start) AS n_passage_bytes",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    report = measure_contamination(
        _read_documents(spark, data_dir),
        read_input(spark, data_dir, "benchmark"),
        window=10,
    )
    item_exprs = [
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
    ]
    return report.selectExpr("doc_id", "n_words", "n_hit", *item_exprs, "contaminated")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the text decoded from them."""
    return encode_pieces(
        _read_documents(spark, data_dir),
        tokenizer_path(SENTENCEPIECE_MODEL),
        round_trip=True,
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
