"""Command-line interface: `tillwise COMMAND ...`, or `spark-submit tillwise/__main__.py COMMAND ...`.

Ledgers, feeds, segment lists and requests are Parquet; paths may be on any Hadoop file system.
"""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwise.errors import TillwiseError
from tillwise.operators import cleaning
from tillwise.operators.audit import audit_report
from tillwise.operators.popularity import ListLengths
from tillwise.operators.requests import saved_answers
from tillwise.plans import artifacts, refresh
from tillwise.plans.analysis import run_analysis
from tillwise.plans.clean import CleanLedger, merge_feed, write_clean_ledger
from tillwise.plans.ingest import clean_folder, ingest_folder, open_raw_store
from tillwise.plans.segmentation import Settings
from tillwise.plans.serving import publish_recommender, serve_requests
from tillwise.plans.warehouse import Warehouse, apply_feed, start_warehouse
from tillwise.schema import FEED_TYPES, REQUEST_TYPES
from tillwise.session import build_session
from tillwise.sources.arrivals import build_file_stream_reader
from tillwise.sources.model_store import load_model
from tillwise.sources.recommender_store import load_recommender
from tillwise.sources.versioned import KeyedTable, TableSet, VersionedFolder
from tillwise.streaming.customers import start_assignment_stream
from tillwise.streaming.ledger import (
    start_audit_stream,
    start_cleaning_stream,
    open_daily_audit_table,
    start_ingest_stream,
)
from tillwise.streaming.products import answer_log, answer_stream

# argparse option definitions, keyed by the command's keyword-only parameter name.
OPTIONS = {
    "preferred_k": {
        "type": int,
        "default": Settings.preferred_k,
        "help": "clusters to use unless clearly worse",
    },
    "ks": {
        "type": int,
        "nargs": "+",
        "default": Settings.ks,
        "help": "numbers of clusters to try",
    },
    "offers": {
        "type": int,
        "default": ListLengths.offers,
        "help": "products to offer each customer",
    },
    "segment_list": {
        "type": int,
        "default": ListLengths.segment,
        "help": "bestsellers to consider per segment",
    },
    "seed": {
        "type": int,
        "default": Settings.seed,
        "help": "seed of the K-Means starts",
    },
    "estimate": {
        "action": "store_true",
        "help": "estimate silhouettes and Ward, for very many customers",
    },
    "strict": {
        "action": "store_true",
        "help": "stop at a bad date or empty purchase instead of quarantining it",
    },
    "date_format": {
        "help": "Spark pattern of the invoice dates, if not yyyy-MM-dd HH:mm:ss"
    },
    "interval": {
        "help": "keep running and look for input this often, such as '1 minute'"
    },
}


def ingest(spark: SparkSession, csv_folder: str, output: str) -> None:
    """Load a folder of CSV exports into a raw ledger."""
    store = ingest_folder(spark, csv_folder, output)
    _print_rejected_files(store)
    print(f"ledger: {store.current()}/table=ledger")


def watch(
    spark: SparkSession, csv_folder: str, output: str, *, interval: str | None
) -> None:
    """Stream CSV exports from a folder into a raw ledger, ingesting each file exactly once."""
    start_ingest_stream(
        csv_folder, open_raw_store(spark, output), interval
    ).awaitTermination()


def audit(spark: SparkSession, ledger: str, *, date_format: str | None) -> None:
    """Print the audit and the cleaning report of a raw ledger as JSON."""
    raw_df = _read_ledger(spark, ledger, date_format)
    for report_df in (audit_report(raw_df), cleaning.cleaning_report(raw_df)):
        print(report_df.selectExpr("to_json(struct(*))").first()[0])


def validate(spark: SparkSession, ledger: str, *, date_format: str | None) -> None:
    """Fail if a raw ledger or feed does not pass strict validation."""
    cleaning.require_valid(_read_ledger(spark, ledger, date_format))


def clean(
    spark: SparkSession,
    ledger: str,
    warehouse: str,
    *,
    strict: bool,
    date_format: str | None,
) -> None:
    """Write a raw ledger's purchases, returns and quarantined rows to WAREHOUSE/ledger."""
    write_clean_ledger(
        _read_ledger(spark, ledger, date_format), f"{warehouse}/ledger", strict
    )


def clean_exports(
    spark: SparkSession, csv_folder: str, output: str, *, date_format: str | None
) -> None:
    """Write the purchases and returns in a folder of CSV exports to OUTPUT/ledger, with all extra columns."""
    clean_folder(spark, csv_folder, output, date_format)
    _print_rejected_files(open_raw_store(spark, f"{output}/raw"))


def update(
    spark: SparkSession, feed: str, warehouse: str, *, date_format: str | None
) -> None:
    """Merge a feed into WAREHOUSE/ledger, then refresh the feature and neighbor tables."""
    clean_ledger = CleanLedger(spark, f"{warehouse}/ledger")
    merge_feed(clean_ledger, _read_ledger(spark, feed, date_format))
    refresh.refresh_features(
        refresh.FeatureTable(spark, f"{warehouse}/features"), clean_ledger
    )
    refresh.refresh_neighbors(refresh.NeighborTables(spark, warehouse), clean_ledger)


def segment(
    spark: SparkSession,
    csv_folder: str,
    output: str,
    *,
    preferred_k: int,
    seed: int,
    ks: Sequence[int],
    estimate: bool,
    date_format: str | None,
) -> None:
    """Train and save a segmentation model from a folder of CSV exports, and write a customer segment file."""
    settings = Settings(preferred_k, seed, tuple(ks), estimate)
    for name, path in (
        artifacts.segment_from_csv(spark, csv_folder, output, settings, date_format)
        ._asdict()
        .items()
    ):
        print(f"{name}: {path}")
    _print_rejected_files(open_raw_store(spark, f"{output}/{artifacts.RAW_FOLDER}"))


def analyze(
    spark: SparkSession,
    ledger: str,
    output: str,
    *,
    preferred_k: int,
    seed: int,
    ks: Sequence[int],
    estimate: bool,
    offers: int,
    segment_list: int,
    date_format: str | None,
) -> None:
    """Run or resume the full analysis pipeline on a raw ledger."""
    settings = Settings(preferred_k, seed, tuple(ks), estimate)
    run = run_analysis(
        _read_ledger(spark, ledger, date_format),
        output,
        settings,
        _build_list_lengths(offers, segment_list),
    )
    run.table("segmentation", "actions").orderBy("cluster_id").show(truncate=False)
    run.table("evaluation", "scores").show(truncate=False, vertical=True)


def score(
    spark: SparkSession,
    ledger: str,
    model: str,
    output: str,
    *,
    date_format: str | None,
) -> None:
    """Assign a cluster and persona to each customer in a raw ledger using a saved model, and export as CSV."""
    lines_df = cleaning.clean_lines(_read_ledger(spark, ledger, date_format))
    print(
        f"segments: {artifacts.export_segments(load_model(spark, model).score_lines(lines_df), output)}"
    )


def follow(
    spark: SparkSession,
    feed_folder: str,
    model: str,
    output: str,
    *,
    date_format: str | None,
    interval: str | None,
) -> None:
    """Stream a feed into OUTPUT/ledger, OUTPUT/daily_audit and OUTPUT/assignments."""
    feed_df = cleaning.standardize_dates(
        build_file_stream_reader(spark, FEED_TYPES).parquet(feed_folder), date_format
    )
    assignments = KeyedTable(spark, f"{output}/assignments", ["customer_id"])
    active_queries = [
        start_assignment_stream(
            feed_df, load_model(spark, model), assignments, interval
        ),
        start_cleaning_stream(
            feed_df, CleanLedger(spark, f"{output}/ledger"), interval
        ),
        start_audit_stream(
            feed_df, open_daily_audit_table(spark, f"{output}/daily_audit"), interval
        ),
    ]
    while active_queries:
        active_queries = [
            query for query in active_queries if not query.awaitTermination(1)
        ]


def train(
    spark: SparkSession,
    ledger: str,
    segments: str,
    recommender: str,
    *,
    offers: int,
    segment_list: int,
    date_format: str | None,
) -> None:
    """Build the recommender from a raw ledger and a segment list, and publish it to RECOMMENDER."""
    input_dfs = spark.read.parquet(ledger), spark.read.parquet(segments)
    publish_recommender(
        *input_dfs, recommender, date_format, _build_list_lengths(offers, segment_list)
    )


def serve(
    spark: SparkSession,
    recommender: str,
    requests: str,
    feed: str,
    output: str,
    *,
    offers: int,
    date_format: str | None,
) -> None:
    """Serve a request log from a published recommender, using the feed purchases received as of each request."""
    input_dfs = spark.read.parquet(requests), spark.read.parquet(feed)
    serve_requests(
        load_recommender(spark, recommender), *input_dfs, output, date_format, offers
    )
    print(f"answers: {VersionedFolder(spark, output).current()}")


def recommend(
    spark: SparkSession,
    request_folder: str,
    ledger: str,
    segments: str,
    output: str,
    *,
    offers: int,
    segment_list: int,
    date_format: str | None,
    interval: str | None,
) -> None:
    """Serve each request arriving in a folder exactly once. The ledger is read only if OUTPUT/recommender is empty."""
    recommender_path = f"{output}/recommender"
    if not VersionedFolder(spark, recommender_path).number():
        train(
            spark,
            ledger,
            segments,
            recommender_path,
            offers=offers,
            segment_list=segment_list,
            date_format=date_format,
        )
    recommendations = saved_answers(load_recommender(spark, recommender_path), n=offers)
    requests_df = build_file_stream_reader(spark, REQUEST_TYPES).parquet(request_folder)
    answer_stream(
        requests_df, recommendations, answer_log(spark, output), interval
    ).awaitTermination()


def start(
    spark: SparkSession,
    ledger: str,
    segments: str,
    warehouse: str,
    *,
    date_format: str | None,
) -> None:
    """Initialize WAREHOUSE with the cleaned ledger, features and segments that `advance` updates."""
    start_warehouse(
        spark.read.parquet(ledger), spark.read.parquet(segments), warehouse, date_format
    )


def advance(
    spark: SparkSession,
    feed: str,
    model: str,
    warehouse: str,
    *,
    offers: int,
    segment_list: int,
    date_format: str | None,
) -> None:
    """Apply a feed to WAREHOUSE, updating the ledger, features, segments, recommender and all recommendations."""
    limits = _build_list_lengths(offers, segment_list)
    apply_feed(
        Warehouse(spark, warehouse),
        spark.read.parquet(feed),
        load_model(spark, model),
        date_format,
        limits,
    )


COMMANDS = (
    *(ingest, watch, audit, validate, clean, clean_exports, update),
    *(segment, analyze, score, follow),
    *(train, serve, recommend, start, advance),
)


def _build_list_lengths(offers: int, segment_list: int) -> ListLengths:
    return ListLengths(offers, segment_list, cold_start=offers)


def _read_ledger(spark: SparkSession, path: str, date_format: str | None) -> DataFrame:
    return cleaning.standardize_dates(spark.read.parquet(path), date_format)


def _print_rejected_files(store: TableSet) -> None:
    for row in store.read("refused_files").toLocalIterator():
        print(
            f"refused {row.file_name}:",
            row.reason,
            ", ".join(row.missing_columns or []),
        )


def _add_command(
    subparsers: argparse._SubParsersAction, command: Callable[..., None]
) -> None:
    """Register a subcommand, mapping positional parameters to paths and keyword-only parameters to options."""
    parser = subparsers.add_parser(
        command.__name__.replace("_", "-"),
        help=command.__doc__,
        description=command.__doc__,
    )
    parser.set_defaults(command=command)
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        if parameter.kind is parameter.KEYWORD_ONLY:
            parser.add_argument(f"--{name.replace('_', '-')}", **OPTIONS[name])
        else:
            parser.add_argument(name, metavar=name.upper())


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status: 0 on success, 1 on invalid input."""
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Segment customers and recommend products."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        _add_command(subparsers, command)
    args = vars(parser.parse_args(argv))
    try:
        args.pop("command")(SparkSession.getActiveSession() or build_session(), **args)
    except TillwiseError as error:
        print(f"tillwise: {error}", file=sys.stderr)
        return 1
    return 0
