"""The command line: one command per job, and ``query`` for the ready-made queries."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.functions.dates import as_date, period_ends
from lapsewatch.jobs import (
    book,
    dated_sql,
    end_to_end,
    ingest,
    labelling,
    scoring,
    study,
    training,
)
from lapsewatch.jobs.refresh import TableNames, refresh
from lapsewatch.jobs.screening import screen_inputs
from lapsewatch.ml.fitting import MAX_BINS, MAX_DEPTH
from lapsewatch.ml.inputs import DEFAULT_INPUTS, ModelInputs
from lapsewatch.ml.registry import load_registry
from lapsewatch.plans.catalog import all_queries
from lapsewatch.session import build_session
from lapsewatch.sources.names import create_published_view
from lapsewatch.sources.schemas import GUEST_PANEL, REVIEWS
from lapsewatch.sources.tables import Sources, read_sources, read_table
from lapsewatch.sources.versions import VersionedStore, read_published
from lapsewatch.streaming import trackers
from lapsewatch.streaming.feeds import read_file_stream
from lapsewatch.streaming.ingest import review_ingest


def _snapshot_dates(text: str) -> list[date]:
    """``DATE,DATE,...``, or ``FIRST..LAST/MONTHS`` for the ends of the periods of that many months."""
    if ".." not in text:
        return [as_date(part) for part in text.split(",")]
    days, _, months = text.partition("/")
    return period_ends(*days.split(".."), int(months or 12))


_OPTIONS = {
    "data": {"help": "folder with the input tables, each as <table>.parquet"},
    "book": {"help": "path of the feature book"},
    "labelled": {
        "help": "path of the labelled table: one that a job published, or plain Parquet"
    },
    "models": {"help": "path of the model store"},
    "output": {"help": "path to write to"},
    "file": {"help": "path of the file to read"},
    "date": {"type": as_date, "help": "snapshot date, yyyy-MM-dd"},
    "dates": {
        "type": _snapshot_dates,
        "help": "snapshot dates: DATE,DATE,... or FIRST..LAST/MONTHS",
    },
    "last-day": {
        "type": as_date,
        "help": "last day for which the reviews are complete",
    },
    "cut-off": {"type": as_date, "help": "label only the snapshots before this date"},
    "run-id": {
        "help": "name of this run; give the same one again to resume after a stop"
    },
    "max-depth": {
        "type": int,
        "default": MAX_DEPTH,
        "help": "greatest depth of the tree",
    },
    "max-bins": {
        "type": int,
        "default": MAX_BINS,
        "help": "number of thresholds tried per feature",
    },
    "numeric": {
        "nargs": "*",
        "default": DEFAULT_INPUTS.numeric,
        "help": "numeric inputs of the model",
    },
    "categorical": {
        "nargs": "*",
        "default": DEFAULT_INPUTS.categorical,
        "help": "categorical inputs of the model",
    },
    "view": {"help": "name in the session's catalog that shall lead to the output"},
    "views": {
        "nargs": 3,
        "default": (),
        "metavar": ("BOOK", "LABELLED", "SCORES"),
        "help": "names of the tables",
    },
    "incoming": {"help": "folder in which the stream's Parquet files arrive"},
}

# Each stream job, with the date option that it needs.
_STREAM_JOBS = {
    "ingest": None,
    "snapshot": "date",
    "labels": "dates",
    "spells": "last-day",
    "hotels": None,
    "scores": None,
}


def _read_labelled(spark: SparkSession, args: Namespace) -> DataFrame:
    is_published = VersionedStore(spark, args.labelled).versions()
    return (
        read_published(spark, args.labelled)
        if is_published
        else spark.read.parquet(args.labelled)
    )


def _lexicon(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_table(spark, args.data, "sentiment_lexicon")


def _read_registry(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        load_registry(spark, args.models)
        if args.models
        else read_table(spark, args.data, "model_registry")
    )


def _register_output_view(spark: SparkSession, args: Namespace) -> None:
    if args.view:
        create_published_view(spark, args.view, args.output)


def import_sqlite(spark: SparkSession, args: Namespace) -> None:
    """Copy reviews, hotels and users from an SQLite file into a data folder."""
    ingest.import_sqlite(spark, args.file, args.data)


def import_exports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import the comma-separated review exports that are new, and quarantine bad records."""
    records = ingest.import_exports(
        read_table(spark, args.data, "review_exports"), args.output
    )
    return records.groupBy("status").count()


def validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Separate the reviews that the feature book can use from those it would lose."""
    return (
        ingest.run_review_validation(read_sources(spark, args.data), args.output)
        .groupBy("status")
        .count()
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the data folder's reviews, as one delivery batch, into the table of current reviews."""
    ingest.merge_batch(
        read_table(spark, args.data, "reviews"), args.output, args.run_id
    )


def load_snapshots(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build snapshots into the feature book, replacing earlier loads of their dates."""
    book.load_snapshots(
        read_sources(spark, args.data), args.book, args.dates, args.run_id
    )
    return book.summarise_snapshots(spark, args.book).orderBy(
        "ref_date", ascending=False
    )


def remove_snapshot(spark: SparkSession, args: Namespace) -> DataFrame:
    """Take one snapshot out of the feature book, and name its folders that may now be expired."""
    for folder in book.delete_snapshot(spark, args.book, args.date):
        print(f"no longer read, and may be expired: {folder}")
    return book.summarise_snapshots(spark, args.book).orderBy(
        "ref_date", ascending=False
    )


def label(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the table to train on: past texts and fully observed labels."""
    reviews = read_table(spark, args.data, "reviews")
    labelling.rebuild_training_table(
        reviews, args.book, args.output, args.dates, args.last_day
    )
    _register_output_view(spark, args)


def label_follow_ups(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the labelled table that holds the text of each user's next review."""
    labelling.rebuild_follow_up_table(
        read_table(spark, args.data, "reviews"), args.book, args.output, args.cut_off
    )
    _register_output_view(spark, args)


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run an SQL file over reviews, hotels and users once per date, bound to :ref_date."""
    return dated_sql.run_query_file(
        args.file, read_sources(spark, args.data)._asdict(), args.dates, args.output
    )


def explore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the exploratory report of a labelled table."""
    report = study.explore(
        _read_labelled(spark, args), _lexicon(spark, args), args.output
    )
    return report["significance"].orderBy("ranking")


def screen(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write which features are significant and not redundant, to give to train as its inputs."""
    screen_inputs(_read_labelled(spark, args), _lexicon(spark, args), args.output)
    return read_published(spark, args.output).filter("chosen").orderBy("feature")


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and evaluate the churn tree, and publish it as the next model version."""
    labelled = _read_labelled(spark, args)
    lexicon = _lexicon(spark, args)
    settings = {
        "inputs": ModelInputs(args.numeric, args.categorical),
        "max_bins": args.max_bins,
    }
    version = training.train_and_publish(
        labelled, lexicon, args.models, args.run_id, args.max_depth, **settings
    )
    return version.read("metrics").select("split_name", "n_rows", "accuracy", "auc")


def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score the newest snapshot by the latest model of a store, or else of the data folder's registry."""
    scores = scoring.publish_scores(
        _read_labelled(spark, args),
        _lexicon(spark, args),
        _read_registry(spark, args),
        args.output,
    )
    _register_output_view(spark, args)
    return scoring.preview_top_scores(scores)


def refresh_tables(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load one date's snapshot, label the matured ones, score the new one, and name all three tables."""
    sources = read_sources(spark, args.data)
    names = TableNames(*args.views)
    refresh(
        sources,
        _lexicon(spark, args),
        _read_registry(spark, args),
        args.output,
        args.date,
        names,
    )
    return scoring.preview_top_scores(spark.table(names.scores))


def run_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run all stages from raw reviews to published scores."""
    sources = read_sources(spark, args.data)
    lexicon = _lexicon(spark, args)
    scores = end_to_end.run_all_stages(
        sources, lexicon, args.output, args.dates, args.last_day, args.run_id
    )
    return scoring.preview_top_scores(scores)


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Bring a stream job's table up to date with the Parquet files that have arrived in a folder."""
    fixed = partial(read_table, spark, args.data)
    rows = read_file_stream(
        spark, args.incoming, GUEST_PANEL if args.job == "scores" else REVIEWS
    )
    if (option := _STREAM_JOBS[args.job]) and getattr(
        args, option.replace("-", "_")
    ) is None:
        raise SystemExit(f"lapsewatch stream {args.job} needs --{option}")
    match args.job:
        case "ingest":
            job = review_ingest(rows, args.output)
        case "snapshot":
            job = trackers.build_snapshot_job(
                Sources(rows, fixed("hotels"), fixed("users")), args.date, args.output
            )
        case "labels":
            job = trackers.build_labels_job(rows, args.dates, args.output)
        case "spells":
            job = trackers.build_activity_sessions_job(rows, args.last_day, args.output)
        case "hotels":
            job = trackers.build_hotel_sentiment_job(
                rows, fixed("sentiment_lexicon"), args.output
            )
        case "scores":
            job = trackers.build_scoring_job(
                rows,
                fixed("sentiment_lexicon"),
                _read_registry(spark, args),
                args.output,
            )
    return job.catch_up()


def query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a ready-made query. Show its first rows, or write all of them to a new Parquet folder."""
    rows = all_queries()[args.name](spark, args.data)
    return rows.write.parquet(args.output) if args.output else rows


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lapsewatch", description="Hotel guest churn analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, required: str, optional: str = ""
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        options = commands.add_parser(name, help=summary, description=summary)
        options.set_defaults(command=command)
        for option in (*required.split(), *optional.split()):
            options.add_argument(
                f"--{option}", required=option in required.split(), **_OPTIONS[option]
            )
        return options

    add(import_sqlite, "file data")
    add(import_exports, "data output")
    add(validate, "data output")
    add(merge, "data output run-id")
    add(load_snapshots, "data book dates", "run-id")
    add(remove_snapshot, "book date")
    add(label, "data book output dates last-day", "view")
    add(label_follow_ups, "data book output cut-off", "view")
    add(sql, "data file dates output")
    add(explore, "data labelled output")
    add(screen, "data labelled output")
    add(train, "data labelled models", "run-id max-depth max-bins numeric categorical")
    add(score, "data labelled output", "models view")
    add(refresh_tables, "data output date", "models views")
    add(run_all, "data output dates last-day run-id")
    add(stream, "data incoming output", "date dates last-day models").add_argument(
        "job", choices=list(_STREAM_JOBS)
    )
    add(query, "data", "output").add_argument(
        "name", choices=list(all_queries()), metavar="name", help="%(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show its summary, if it has one."""
    args = build_parser().parse_args(argv)
    summary = args.command(SparkSession.getActiveSession() or build_session(), args)
    if summary is not None:
        summary.show(truncate=40)
