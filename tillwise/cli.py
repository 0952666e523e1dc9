"""Publish, land, train and score retail transactions on Spark."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from tillwise.bundle import Bundle, UnusableBundleError
from tillwise.jobs import merchandising, publish, score, train, upkeep
from tillwise.jobs.audiences import write_audiences
from tillwise.jobs.end_to_end import run_all_stages
from tillwise.operators.kmeans import KMeansSettings
from tillwise.operators.requests import PREDICTION_ENDPOINTS, answer_requests
from tillwise.operators.scoring import SERVICES
from tillwise.plans.catalog import named_queries
from tillwise.reports.models import build_bundle_table
from tillwise.session import build_session, create_local_dataframe
from tillwise.sources.bundles import load_bundle, save_bundle, load_served_bundle
from tillwise.sources.landed import stream_lines
from tillwise.sources.manifests import ManifestStore
from tillwise.sources.tables import LANDED_LINES, SCORE_REQUESTS, TOPIC_MESSAGES
from tillwise.sources.topics import MissingConnectorError, parse_topic
from tillwise.streaming import centers, landing, live, scoring, totals
from tillwise.streaming.sinks import DEFAULT_INTERVAL

Handler = Callable[[SparkSession, Namespace], None]

_SERVICES = {service.name: service for service in SERVICES}
_KMEANS_OPTIONS = {
    f"--{field.name.replace('_', '-')}": {
        "type": type(field.default),
        "default": field.default,
    }
    for field in fields(KMeansSettings)
}

# Argument definitions for all subcommands.
_ARGUMENTS = {
    "workbooks": {"help": "folder of .xlsx files, at any depth"},
    "export": {"help": "table of raw invoice lines"},
    "topic": {
        "type": parse_topic,
        "help": "kafka://SERVERS[/NAME], or a folder of messages",
    },
    "messages": {"help": "Parquet table of topic messages"},
    "landed": {"help": "folder of landed JSON Lines files"},
    "lines": {"help": "Parquet table of landed lines"},
    "requests": {"help": "Parquet table or folder of scoring requests"},
    "tables": {"help": "folder that holds the tables under their usual names"},
    "bundle": {"help": "folder of the saved bundle"},
    "output": {"help": "folder to write to"},
    "progress": {"help": "folder in which the stream saves its progress"},
    "ledger": {"help": "folder of the table that lists the workbooks already sent"},
    "written": {"help": "folder to which a job has written a table or a bundle"},
    "service": {"choices": _SERVICES},
    "endpoint": {
        "choices": [*(service.endpoint for service in SERVICES), *PREDICTION_ENDPOINTS]
    },
    "body": {"help": 'JSON such as {"quantity": 3, "price": 5.35}'},
    "name": {
        "choices": named_queries(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--save": {
        "metavar": "FOLDER",
        "help": "write all rows to a new folder, and show none",
    },
    "--format": {"default": "parquet", "choices": ["parquet", "orc", "csv"]},
    "--model": {"help": "name of the model to use instead of the best one"},
    "--alias": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("SPELLING", "HEADER"),
    },
    "--interval": {
        "default": DEFAULT_INTERVAL,
        "help": "time between batches (%(default)s)",
    },
    "--once": {"action": "store_true", "help": "process what has arrived, then stop"},
    "--superseded": {
        "action": "store_true",
        "help": "list what only earlier versions use",
    },
    "--min-baskets": {"type": int, "default": 3},
    "--min-confidence": {"type": float, "default": 0.1},
    "--retrain-every": {"default": live.RETRAINING_INTERVAL},
    **_KMEANS_OPTIONS,
}
_STREAM_ARGUMENTS = ("output", "progress", "--interval", "--once")
_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand using ``spark``, or a session with the recommended settings if omitted."""
    parser = ArgumentParser(prog="tillwise", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    try:
        spark_conf = dict(setting.partition("=")[::2] for setting in args.conf)
        args.handler(spark or build_session(spark_conf), args)
    except (UnusableBundleError, MissingConnectorError, FileNotFoundError) as error:
        raise SystemExit(str(error)) from error


def _command(name: str, *arguments: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


def _load_bundle_from_args(spark: SparkSession, args: Namespace) -> Bundle:
    return load_bundle(spark, args.bundle)


def _read_export(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.load(
        args.export, args.format, header=True, multiLine=True, escape='"'
    )


def _read_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    return LANDED_LINES.read(spark, args.lines)


def _get_kmeans_settings(args: Namespace) -> KMeansSettings:
    return KMeansSettings(
        *(getattr(args, field.name) for field in fields(KMeansSettings))
    )


def _get_sink_options(args: Namespace) -> tuple[str, str, str | None]:
    return args.output, args.progress, None if args.once else args.interval


@_command("publish-workbooks", "workbooks", "topic", "--alias")
def _publish_workbooks(spark: SparkSession, args: Namespace) -> None:
    """Publish complete rows from a folder of workbooks to the topic."""
    publish.publish_workbooks(spark, args.workbooks, args.topic, dict(args.alias))


@_command("sync-workbooks", "workbooks", "ledger", "topic", "--alias")
def _sync_workbooks(spark: SparkSession, args: Namespace) -> None:
    """Incrementally publish new workbooks and record them in the ledger."""
    publish.sync_workbooks(
        spark, args.workbooks, args.ledger, args.topic, dict(args.alias)
    )


@_command("publish-table", "export", "topic", "--format")
def _publish_table(spark: SparkSession, args: Namespace) -> None:
    """Publish complete rows from an exported table to the topic."""
    publish.publish_table(_read_export(spark, args), args.topic)


@_command("land", "topic", *_STREAM_ARGUMENTS)
def _land(spark: SparkSession, args: Namespace) -> None:
    """Stream all topic messages to the landing folder as JSON Lines."""
    landing.start_landing(
        args.topic.follow(spark), *_get_sink_options(args)
    ).awaitTermination()


@_command("land-distinct", "topic", *_STREAM_ARGUMENTS)
def _land_distinct(spark: SparkSession, args: Namespace) -> None:
    """Stream deduplicated topic records to the landing folder."""
    landing.start_distinct_landing(
        args.topic.follow(spark), *_get_sink_options(args)
    ).awaitTermination()


@_command("train", "landed", "bundle", *_KMEANS_OPTIONS)
def _train(spark: SparkSession, args: Namespace) -> None:
    """Train on a folder of landed files and replace the bundle."""
    train.train_from_folder(spark, args.landed, args.bundle, _get_kmeans_settings(args))


@_command("train-table", "lines", "bundle", *_KMEANS_OPTIONS)
def _train_table(spark: SparkSession, args: Namespace) -> None:
    """Train on a table of landed lines and replace the bundle."""
    train.train_from_table(
        _read_lines(spark, args), args.bundle, settings=_get_kmeans_settings(args)
    )


@_command("train-countries", "lines", "output", *_KMEANS_OPTIONS)
def _train_countries(spark: SparkSession, args: Namespace) -> None:
    """Train one model per country."""
    train.train_by_country(
        _read_lines(spark, args), args.output, _get_kmeans_settings(args)
    )


@_command("import-bundle", "tables", "bundle")
def _import_bundle(spark: SparkSession, args: Namespace) -> None:
    """Save the scaler, center and score tables as a bundle."""
    save_bundle(spark, load_served_bundle(spark, args.tables), args.bundle)


@_command("models", "bundle")
def _models(spark: SparkSession, args: Namespace) -> None:
    """Show the bundle's models. Fail if the bundle cannot be used for scoring."""
    build_bundle_table(spark, _load_bundle_from_args(spark, args)).drop("members").show(
        1000, truncate=False
    )


@_command("ask", "endpoint", "body", "bundle")
def _ask(spark: SparkSession, args: Namespace) -> None:
    """Score a single request and print the response as JSON."""
    request_df = create_local_dataframe(
        spark, [(args.endpoint, args.body)], "endpoint string, body string"
    )
    (row,) = answer_requests(request_df, _load_bundle_from_args(spark, args)).collect()
    if row.status != "ok":
        raise SystemExit(f"Rejected: {row.status}")
    print(json.dumps(row[row.route].asDict(recursive=True), indent=2))


@_command("answer", "service", "requests", "bundle", "output")
def _answer(spark: SparkSession, args: Namespace) -> None:
    """Batch-score a table of requests for one service."""
    requests_df = SCORE_REQUESTS.read(spark, args.requests, spread=True)
    score.score_requests(
        requests_df,
        _SERVICES[args.service],
        _load_bundle_from_args(spark, args),
        args.output,
    )


@_command("serve", "requests", "bundle", *_STREAM_ARGUMENTS)
def _serve(spark: SparkSession, args: Namespace) -> None:
    """Score a stream of requests for all endpoints."""
    requests_df = SCORE_REQUESTS.follow(spark, args.requests)
    scoring.start_answering(
        requests_df, _load_bundle_from_args(spark, args), *_get_sink_options(args)
    ).awaitTermination()


@_command("score", "lines", "bundle", "output")
def _score(spark: SparkSession, args: Namespace) -> None:
    """Score a table of landed lines with all three services."""
    score.score_lines(
        _read_lines(spark, args), _load_bundle_from_args(spark, args), args.output
    )


@_command("merge-scores", "lines", "bundle", "output", "--model")
def _merge_scores(spark: SparkSession, args: Namespace) -> None:
    """Upsert scores into a customer lifetime value table."""
    score.upsert_scores(
        _read_lines(spark, args),
        _load_bundle_from_args(spark, args),
        args.output,
        args.model,
    )


@_command("score-topic", "topic", "bundle", *_STREAM_ARGUMENTS)
def _score_topic(spark: SparkSession, args: Namespace) -> None:
    """Score transactions streamed directly from the topic."""
    messages_df = args.topic.follow(spark)
    bundle = _load_bundle_from_args(spark, args)
    scoring.start_transaction_scoring(
        messages_df, bundle, *_get_sink_options(args)
    ).awaitTermination()


@_command("track-days", "topic", *_STREAM_ARGUMENTS)
def _track_days(spark: SparkSession, args: Namespace) -> None:
    """Maintain running totals by sale date and spend tier."""
    totals.start_daily_totals(
        args.topic.follow(spark), *_get_sink_options(args)
    ).awaitTermination()


@_command("track-customers", "topic", "bundle", *_STREAM_ARGUMENTS)
def _track_customers(spark: SparkSession, args: Namespace) -> None:
    """Maintain a current-state table with one row per customer."""
    messages_df = args.topic.follow(spark)
    bundle = _load_bundle_from_args(spark, args)
    totals.start_customer_table(
        messages_df, bundle, *_get_sink_options(args)
    ).awaitTermination()


@_command("track-clusters", "landed", "bundle", *_STREAM_ARGUMENTS)
def _track_clusters(spark: SparkSession, args: Namespace) -> None:
    """Maintain running cluster quality metrics for landed data."""
    lines_df = stream_lines(spark, args.landed)
    bundle = _load_bundle_from_args(spark, args)
    totals.start_cluster_health(
        lines_df, bundle, *_get_sink_options(args)
    ).awaitTermination()


@_command("track-centers", "lines", "bundle", "output", "--interval", "--once")
def _track_centers(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the best model's centers from each month of new lines."""
    lines_df = LANDED_LINES.follow(spark, args.lines)
    bundle = _load_bundle_from_args(spark, args)
    interval = None if args.once else args.interval
    centers.start_center_updates(
        lines_df, bundle, args.output, interval
    ).awaitTermination()


@_command("quarantine-lines", "export", "output", "--format")
def _quarantine_lines(spark: SparkSession, args: Namespace) -> None:
    """Split an export into complete and incomplete lines."""
    upkeep.quarantine_incomplete(_read_export(spark, args), args.output)


@_command("quarantine-messages", "messages", "output")
def _quarantine_messages(spark: SparkSession, args: Namespace) -> None:
    """Quarantine messages that do not match the record schema."""
    upkeep.quarantine_messages(TOPIC_MESSAGES.read(spark, args.messages), args.output)


@_command("compact", "landed", "output")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact landed files into a table partitioned by landing date."""
    upkeep.compact(landing.read_landed(spark, args.landed), args.output)


@_command("drop-replays", "lines", "output")
def _drop_replays(spark: SparkSession, args: Namespace) -> None:
    """Split landed lines into originals and duplicates replayed after a publisher restart."""
    upkeep.drop_replays(_read_lines(spark, args), args.output)


@_command("audiences", "lines", "output")
def _audiences(spark: SparkSession, args: Namespace) -> None:
    """Write the audience of each marketing channel and show its size."""
    write_audiences(_read_lines(spark, args), args.output).show(truncate=False)


@_command("basket-offers", "lines", "output", "--min-baskets", "--min-confidence")
def _basket_offers(spark: SparkSession, args: Namespace) -> None:
    """Mine product association rules and write each customer's offers."""
    thresholds = args.min_baskets, args.min_confidence
    merchandising.write_basket_offers(
        _read_lines(spark, args), args.output, *thresholds
    )


@_command("net-sales", "lines", "output")
def _net_sales(spark: SparkSession, args: Namespace) -> None:
    """Match returns to their original sales and write each sale net of returns."""
    merchandising.write_net_sales(_read_lines(spark, args), args.output)


@_command("paths", "written", "--superseded")
def _paths(spark: SparkSession, args: Namespace) -> None:
    """Print the name, file format and path of each entry in an output's current manifest."""
    manifest_store = ManifestStore(spark, args.written)
    if manifest_store.latest() is None:
        raise FileNotFoundError(f"Nothing has been written to {args.written}")
    current_entries = map("\t".join, manifest_store.current_paths())
    for line in (
        manifest_store.superseded_paths() if args.superseded else current_entries
    ):
        print(line)


@_command("run-all", "workbooks", "requests", "output")
def _run_all(spark: SparkSession, args: Namespace) -> None:
    """Run the publishing, landing, training and scoring stages sequentially."""
    run_all_stages(
        args.workbooks, SCORE_REQUESTS.read(spark, args.requests), args.output
    )


@_command(
    "live", "topic", "requests", "bundle", "output", "--interval", "--retrain-every"
)
def _live(spark: SparkSession, args: Namespace) -> None:
    """Run landing, retraining and request scoring concurrently until stopped."""
    streams = args.topic.follow(spark), SCORE_REQUESTS.follow(spark, args.requests)
    intervals = args.interval, args.retrain_every
    with live.start_live_system(*streams, args.bundle, args.output, *intervals):
        spark.streams.awaitAnyTermination()


@_command("query", "name", "tables", "--save")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of tables."""
    result_df = named_queries()[args.name](spark, args.tables)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(50, truncate=40)
