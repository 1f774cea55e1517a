"""Importing, validating, auditing and merging the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.jobs import ingest
from lapsewatch.operators.quality import audit_sources
from lapsewatch.runtime import create_scratch_dir
from lapsewatch.sources.tables import read_sources, read_table


def import_review_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each CSV export record into a typed review, or report why it was rejected."""
    return ingest.import_exports(
        read_table(spark, data_dir, "review_exports"), create_scratch_dir(spark)
    )


def validate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which reviews would be excluded from the feature book and why."""
    return ingest.run_review_validation(
        read_sources(spark, data_dir), create_scratch_dir(spark)
    )


def source_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the three raw tables for null, duplicate, conflicting and skewed keys."""
    return audit_sources(read_sources(spark, data_dir))


def merge_review_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert yearly batches in order and return the latest version of each review."""
    return ingest.merge_by_year(
        read_table(spark, data_dir, "reviews"), create_scratch_dir(spark)
    )
