"""Review ingestion: file imports, validation, and batch upserts."""

from collections.abc import Iterator
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.dates import parse_date, utc_midnight, utc_year
from lapsewatch.functions.hashing import digest
from lapsewatch.functions.text import is_blank
from lapsewatch.operators import deliveries
from lapsewatch.operators.joins import dimension_join
from lapsewatch.operators.quality import with_review_status
from lapsewatch.runtime import run_concurrently, materialize
from lapsewatch.sources.keyed import KeyedTable
from lapsewatch.sources.progress import ProgressTracker
from lapsewatch.sources.schemas import (
    HOTELS,
    REVIEW_EXPORTS,
    REVIEW_FIELDS,
    REVIEWS,
    TYPED_REVIEWS,
    USERS,
    enforce_schema,
)
from lapsewatch.sources.sqlite import read_sqlite
from lapsewatch.sources.tables import Sources
from lapsewatch.sources.versions import (
    ADDED_TABLE,
    VersionedStore,
    append_batch,
    validate_tag,
    publish_tables,
    read_appended,
    read_published,
)

IMPORTED_FILES = {"file_name": "string"}


def import_sqlite(spark: SparkSession, file: str, data_dir: str) -> None:
    """Copy the three raw tables from an SQLite file to Parquet in ``data_dir``. They must not already exist there."""
    sources = Sources(
        reviews=read_sqlite(spark, file, "reviews", REVIEW_FIELDS).withColumn(
            "loaded_at", F.current_timestamp()
        ),
        hotels=read_sqlite(spark, file, "hotels", HOTELS),
        users=read_sqlite(spark, file, "users", USERS),
    )
    for name, df in sources._asdict().items():
        df.write.parquet(f"{data_dir}/{name}.parquet")


def import_exports(exports: DataFrame, path: str) -> DataFrame:
    """Append records from new files to the ``reviews`` and ``quarantine`` tables under ``path``.

    Returns every input record with its status. A ledger of imported files is published together
    with both tables, so reimporting a file is idempotent even if its record IDs have changed.
    """
    exports = enforce_schema(exports, REVIEW_EXPORTS, "review_exports")
    ledger = read_appended(
        exports.sparkSession, path, IMPORTED_FILES, "ledger"
    ).withColumn("imported", F.lit(True))
    parsed_df = materialize(
        deliveries.parse_exports(
            dimension_join(exports, ledger, IMPORTED_FILES, "left")
        )
    )
    new_df = parsed_df.filter("imported IS NULL")
    tables = {
        "reviews": new_df.filter("status = 'ok'").select(*TYPED_REVIEWS),
        "quarantine": new_df.filter("status <> 'ok'").selectExpr(
            *REVIEW_EXPORTS, "status AS reason"
        ),
        "ledger": new_df.select(*IMPORTED_FILES).distinct(),
    }
    publish_tables(path, tables)
    return parsed_df.select("record_id", "status", *TYPED_REVIEWS)


def read_imported_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read all reviews accepted by ``import_exports`` under ``path``."""
    return read_appended(spark, path, TYPED_REVIEWS, "reviews")


def run_review_validation(sources: Sources, path: str) -> DataFrame:
    """Overwrite the validated reviews under ``path``, and return every review with its status.

    A single pass writes ``reviews`` with parsed dates, partitioned by status. The few rows that are
    not ``ok`` are then copied to ``quarantine`` with their raw values.
    """
    raw_date = F.col("review_date")
    validated_df = with_review_status(sources).withColumn(
        "rejected_date", F.when(F.col("status") != "ok", raw_date)
    )
    with VersionedStore(validated_df.sparkSession, path).publishing() as version:
        reviews = version.write(
            validated_df.withColumn("review_date", parse_date(raw_date)),
            "reviews",
            "status",
        )
        rejected_df = reviews.filter("status <> 'ok'").withColumn(
            "review_date", F.col("rejected_date")
        )
        version.write(rejected_df.drop("rejected_date"), "quarantine")
    blank_text = is_blank(F.col("review_text")).alias("blank_text")
    return reviews.select(
        "review_id", "user_id", "hotel_id", "review_date", "status", blank_text
    )


def read_valid_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read the reviews that passed the latest validation, with parsed dates."""
    return (
        read_published(spark, path, "reviews")
        .filter("status = 'ok'")
        .drop("rejected_date", "status")
    )


def get_current_reviews_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table of ``merge_batch``, which holds the latest row per review and user."""
    return KeyedTable(
        spark,
        f"{path}/reviews",
        deliveries.CURRENT_REVIEWS_SCHEMA,
        deliveries.DELIVERY_KEY,
    )


def _append_to_journal(
    batch_df: DataFrame, journal: VersionedStore, table: KeyedTable
) -> list[str] | None:
    """Append rows not yet in the journal as a new version. An unchanged batch is detected by its fingerprint.

    A new batch is scanned once: the write also observes its fingerprint and the buckets it affects in ``table``.
    Returns those buckets, or ``None`` if the journal already had a version.
    """
    spark = batch_df.sparkSession
    tracker = ProgressTracker(spark, journal.path, "taken")
    checksum = F.sum(digest(*REVIEWS)[0].cast("decimal(38)"))
    fingerprint_col = F.concat_ws(
        ".", F.count("*"), F.coalesce(checksum, F.lit(0))
    ).alias("fingerprint")
    if journal.versions():
        (fingerprint,) = batch_df.agg(fingerprint_col).first()
        new_df = batch_df.exceptAll(read_appended(spark, journal.path, REVIEWS))
        tracker.run_once(
            fingerprint, partial(append_batch, new_df, journal.path, fingerprint)
        )
        return None
    observation = Observation()
    append_batch(
        batch_df.observe(
            observation, fingerprint_col, table.touched_buckets().alias("buckets")
        ),
        journal.path,
        "first",
    )
    tracker.mark(observation.get["fingerprint"])
    return observation.get["buckets"]


def merge_batch(batch_df: DataFrame, path: str, batch_name: str) -> None:
    """Upsert a named batch idempotently. Rows with an incomplete key go to ``<path>/quarantine``.

    A batch may be redelivered, unchanged or with extra rows. Each batch name has a journal of the rows ingested so far,
    and new rows are appended as its next version. Each version is merged exactly once, so a failure loses no data.
    """
    spark = batch_df.sparkSession
    batch_df = enforce_schema(batch_df, REVIEWS, batch_name)
    journal = VersionedStore(spark, f"{path}/journal/{validate_tag(batch_name)}")
    table = get_current_reviews_table(spark, path)
    touched_buckets = _append_to_journal(batch_df, journal, table)

    for version in journal.versions():
        added_df = version.read(ADDED_TABLE)
        merge_id = f"{batch_name}.{version.number}"
        missing_key_df = added_df.filter(~deliveries.has_delivery_key())
        updates_df = deliveries.to_deliveries(added_df)
        upsert = partial(
            table.merge,
            merge_id,
            updates_df,
            deliveries.latest_deliveries,
            is_stored=True,
            touched=touched_buckets,
        )
        run_concurrently(
            spark,
            [
                upsert,
                partial(append_batch, missing_key_df, f"{path}/quarantine", merge_id),
            ],
        )


def iter_yearly_batches(reviews: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield one named batch of reviews per UTC year of ``loaded_at``, plus one for any null timestamps."""
    loaded_at = F.col("loaded_at")
    years = {row[0] for row in reviews.select(utc_year(loaded_at)).distinct().collect()}
    if None in years:
        yield "undated", reviews.filter(loaded_at.isNull())
    sorted_years = sorted(years - {None})
    for year, next_year in zip(sorted_years, [*sorted_years[1:], None]):
        batch_df = reviews.filter(loaded_at >= utc_midnight(date(year, 1, 1)))
        yield str(year), (
            batch_df.filter(loaded_at < utc_midnight(date(next_year, 1, 1)))
            if next_year
            else batch_df
        )


def merge_by_year(reviews: DataFrame, path: str) -> DataFrame:
    """Upsert reviews in yearly batches, skipping rows already merged, and return the resulting table."""
    for batch_name, batch_df in iter_yearly_batches(reviews):
        merge_batch(batch_df, path, batch_name)
    return get_current_reviews_table(reviews.sparkSession, path).read()
