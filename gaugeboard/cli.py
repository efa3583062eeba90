"""Run the library's jobs. Use ``@file`` to read additional arguments, such as passwords, from a file."""

from __future__ import annotations

import inspect
import json
import logging
import os
import re
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugeboard.jobs import notes, scoring, signals, sports
from gaugeboard.notes.words import INTERVAL_MS
from gaugeboard.plans.index import all_queries
from gaugeboard.session import build_session
from gaugeboard.sources import catalog, compaction
from gaugeboard.sources.inbox import MAX_ROWS_PER_FILE, Inbox
from gaugeboard.sources.jdbc import DEFAULT_SLICES, Database
from gaugeboard.sources.tables import SCHEMAS, load_table
from gaugeboard.sources.topics import Broker, FolderBroker, KafkaBroker
from gaugeboard.sports.setups import Setup
from gaugeboard.streaming import signals as live_signals
from gaugeboard.streaming.runner import (
    DEFAULT_INTERVAL_SECONDS,
    StreamOptions,
    await_termination,
)
from gaugeboard.streaming.sports import LiveLeaderboards, LiveStandings
from gaugeboard.streaming.words import DailyTopWords, IntervalWordCounts

TOPIC_SINKS = {
    "slot-features": live_signals.LiveSlotFeatures,
    "window-features": live_signals.LiveWindowFeatures,
    "alarms": live_signals.LiveAlarms,
    "sessions": live_signals.LiveSessions,
    "first-copies": live_signals.FirstCopies,
    "axis-pairs": live_signals.AxisPairs,
    "word-counts": IntervalWordCounts,
    "top-words": DailyTopWords,
}
FOLDER_SINKS = {
    "standings": (LiveStandings, "games"),
    "leaderboards": (LiveLeaderboards, "players"),
}
SCORERS = {
    "wear": (scoring.score_wear, "readings"),
    "worn-chance": (scoring.score_worn_chance, "readings"),
    "regimes": (scoring.score_regimes, "readings"),
    "games": (scoring.score_games, "games"),
    "rosters": (scoring.score_rosters, "players"),
    "archetypes": (scoring.score_archetypes, "players"),
}
SETUP_HELP = (
    'any of {"name": "spring", "start": "2020-01-01", "end": "2020-05-01", "aliases": {"76人": "七六人"}, '
    '"limits": {"mins": 20}, "boards": [{"metric": "fouls", "size": 5, "lowest": true}]}'
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected job. The master URL is taken from the Spark configuration."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gaugeboard").setLevel(logging.INFO)
    if options.command == "list":
        for name, query_fn in all_queries().items():
            print(f"{name}: {query_fn.__doc__}")
    else:
        options.run(_build_session(options), options)


def publish_files(spark: SparkSession, options: Namespace) -> None:
    """Publish the data lines of all logger files under a directory to a topic."""
    result = signals.publish_files(
        spark,
        options.folder,
        _build_broker(spark, options),
        options.topic,
        stop_at_empty_line=options.stop_at_empty_line,
    )
    if options.report:
        result.unreadable.write.parquet(options.report)
    print(
        f"published {result.messages.count()} lines, skipped {result.unreadable.count()} unreadable files"
    )


def land_topics(spark: SparkSession, options: Namespace) -> None:
    """Stream signal messages into a readings table in the catalog."""
    signals.land_topics(
        spark,
        _build_broker(spark, options),
        options.topics,
        options.database,
        options.table,
        _build_stream_options(options),
        rate=options.rate,
        per_partition=options.per_partition,
        by_day=options.by_day,
        origin=options.origin,
    )


def preview_features(spark: SparkSession, options: Namespace) -> None:
    """Print the slot features of a readings table without writing them."""
    signals.preview_slot_features(spark, options.table).show(truncate=False)


def export_features(spark: SparkSession, options: Namespace) -> None:
    """Export the slot features of a readings table to a relational database, appending by default."""
    features = signals.export_slot_features(
        spark,
        options.table,
        _build_database(options),
        options.target,
        mode=options.mode,
    )
    features.show(truncate=False)


def export_daily_features(spark: SparkSession, options: Namespace) -> None:
    """Compute features per origin and day from a readings table and append them to another catalog table."""
    signals.export_daily_features(spark, options.table, options.target).show(
        truncate=False
    )


def compact_table(spark: SparkSession, options: Namespace) -> None:
    """Compact the small files of a partitioned catalog table."""
    _write_or_show(
        compaction.compact_table(
            spark, options.table, options.small_bytes, options.target_bytes
        ),
        options,
    )


def signal_chain(spark: SparkSession, options: Namespace) -> None:
    """Publish logger files, ingest them into a readings table and export their slot features."""
    features = signals.run_signal_chain(
        spark,
        options.folder,
        _build_broker(spark, options),
        options.topic,
        options.table,
        _build_database(options),
        options.target,
        _build_stream_options(options),
        rate=options.rate,
        stop_at_empty_line=options.stop_at_empty_line,
    )
    features.show(truncate=False)


def count_words(spark: SparkSession, options: Namespace) -> None:
    """Print or store the word counts for each micro-batch of the given text topics."""

    def show_batch(counts: DataFrame, batch_id: int) -> None:
        print(f"batch {batch_id}")
        counts.show(options.rows, truncate=False)

    sink = IntervalWordCounts(spark, options.output) if options.output else show_batch
    rate_limit_kwargs = {"rate": options.rate, "per_partition": options.per_partition}
    notes.count_topic_words(
        _build_broker(spark, options),
        options.topics,
        options.consumer,
        sink,
        _build_stream_options(options),
        **rate_limit_kwargs,
    )


def rank_teams(spark: SparkSession, options: Namespace) -> None:
    """Rank the teams in a database table of games by their win rate over one season."""
    source = _build_source_table(options, sports.CHINESE_GAME_COLUMNS)
    _write_or_show(
        sports.rank_teams(
            spark, source, options.quarantine_table, options.setup
        ).teams.orderBy("place"),
        options,
    )


def star_teams(spark: SparkSession, options: Namespace) -> None:
    """Find the teams with the most leaderboard players in a database table of players."""
    source = _build_source_table(options, sports.CHINESE_PLAYER_COLUMNS)
    result = sports.find_star_teams(
        spark, source, options.quarantine_table, options.setup
    )
    _write_or_show(result.top.orderBy("place"), options)


def season_report(spark: SparkSession, options: Namespace) -> None:
    """Write each team's standing and star players for one or more setups to a new catalog table."""
    games, players = (
        load_table(spark, options.data, name) for name in ("games", "players")
    )
    sports.store_season_report(
        games, players, options.setup or [Setup()], options.table
    )


def follow_topics(spark: SparkSession, options: Namespace) -> None:
    """Stream messages from the given topics into the selected sink."""
    stream_options = _build_stream_options(options)
    messages = _build_broker(spark, options).stream(
        options.topics, stream_options.intake_limit(options.rate)
    )
    sink_cls = TOPIC_SINKS[options.result]
    sink_kwargs = _optional_kwarg(
        sink_cls, "max_lateness", options.max_lateness
    ) | _optional_kwarg(sink_cls, "salts", options.salts)
    await_termination(
        sink_cls(spark, options.store, **sink_kwargs).start(messages, stream_options)
    )


def follow_folder(spark: SparkSession, options: Namespace) -> None:
    """Stream Parquet files of games or players from a directory into the selected sink."""
    sink_cls, table = FOLDER_SINKS[options.result]
    stream_options = _build_stream_options(options)
    stream_df = Inbox(spark, options.inbox, SCHEMAS[table]).stream(
        stream_options.intake_limit(options.rate)
    )
    await_termination(sink_cls(spark, options.store).start(stream_df, stream_options))


def show_live(spark: SparkSession, options: Namespace) -> None:
    """Read the current snapshot of a streaming sink."""
    sink_cls = TOPIC_SINKS.get(options.result) or FOLDER_SINKS[options.result][0]
    _write_or_show(sink_cls(spark, options.store).read(), options)


def score(spark: SparkSession, options: Namespace) -> None:
    """Apply a saved model to a directory of Parquet tables."""
    scorer, table = SCORERS[options.kind]
    _write_or_show(
        scorer(load_table(spark, options.data, table), options.model), options
    )


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in query on a directory of Parquet tables."""
    query_fn = all_queries()[options.name]
    query_kwargs = _optional_kwarg(query_fn, "model_path", options.save_model)
    query_kwargs |= _optional_kwarg(query_fn, "intake_limit", options.intake_limit)
    _write_or_show(query_fn(spark, options.data, **query_kwargs), options)


def build_parser() -> ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = ArgumentParser(
        prog="gaugeboard", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        handler: Callable, *argument_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for add_group in argument_groups:
            add_group(subparser)
        return subparser

    command = add_command(publish_files, _files_arguments)
    command.add_argument(
        "--report", help="new folder for a Parquet table of the unreadable files"
    )

    command = add_command(
        land_topics, _subscription_arguments, _intake_arguments, _catalog_arguments
    )
    command.add_argument(
        "--database", required=True, help="catalog database, created if needed"
    )
    command.add_argument(
        "--table", required=True, help="readings table in that database"
    )
    command.add_argument(
        "--by-day", action="store_true", help="partition a new table by day of sending"
    )
    command.add_argument("--origin", help="value for the table's origin column")

    command = add_command(export_features, _readings_arguments, _export_arguments)
    command.add_argument(
        "--mode", choices=["append", "overwrite", "errorifexists"], default="append"
    )

    command = add_command(export_daily_features, _readings_arguments)
    command.add_argument(
        "--target",
        required=True,
        help="catalog table that the features are appended to",
    )

    command = add_command(compact_table, _readings_arguments, _output_arguments)
    command.add_argument(
        "--small-bytes",
        type=int,
        default=compaction.SMALL_FILE_BYTES,
        help="mean size to merge below",
    )
    command.add_argument(
        "--target-bytes",
        type=int,
        default=compaction.TARGET_FILE_BYTES,
        help="size to merge to",
    )

    add_command(preview_features, _readings_arguments)
    add_command(
        signal_chain,
        _files_arguments,
        _stream_arguments,
        _readings_arguments,
        _export_arguments,
    )

    for handler in (rank_teams, star_teams):
        command = add_command(
            handler, _source_arguments, _output_arguments, _catalog_arguments
        )
        command.add_argument(
            "--setup", type=_setup, default=Setup(), metavar="JSON", help=SETUP_HELP
        )

    command = add_command(season_report, _data_arguments, _catalog_arguments)
    command.add_argument(
        "--table", required=True, help="new catalog table for the report"
    )
    command.add_argument(
        "--setup",
        type=_setup,
        action="append",
        metavar="JSON",
        help=f"{SETUP_HELP}; may be repeated",
    )

    command = add_command(
        count_words, _subscription_arguments, _intake_arguments, _output_arguments
    )
    command.add_argument(
        "--consumer", required=True, help="name under which progress is kept"
    )
    command.set_defaults(interval=INTERVAL_MS / 1000)

    command = add_command(follow_topics, _subscription_arguments, _store_arguments)
    command.add_argument("result", choices=TOPIC_SINKS)
    command.add_argument(
        "--max-lateness",
        help="bound the state by dropping older messages, such as '3 days'",
    )
    command.add_argument(
        "--salts",
        type=int,
        help="for axis-pairs, split a flood of one stamp this many ways per axis",
    )

    command = add_command(follow_folder, _stream_arguments, _store_arguments)
    command.add_argument("result", choices=FOLDER_SINKS)
    command.add_argument(
        "--inbox", required=True, help="folder in which the Parquet files arrive"
    )

    command = add_command(show_live, _store_arguments, _output_arguments)
    command.add_argument("result", choices=[*TOPIC_SINKS, *FOLDER_SINKS])

    command = add_command(score, _data_arguments, _output_arguments)
    command.add_argument("kind", choices=SCORERS)
    command.add_argument(
        "--model", required=True, help="folder that a query's --save-model wrote"
    )

    command = add_command(query, _data_arguments, _output_arguments)
    command.add_argument(
        "name",
        choices=all_queries(),
        metavar="NAME",
        help="one of the names that 'list' shows",
    )
    command.add_argument(
        "--save-model", help="new folder for the model, for the queries that fit one"
    )
    command.add_argument(
        "--intake-limit",
        type=int,
        help="most messages in a batch, for the queries that land them",
    )
    return parser


def _files_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--folder", required=True, help="root of the logger files")
    parser.add_argument("--topic", required=True)
    parser.add_argument(
        "--stop-at-empty-line",
        action="store_true",
        help="end each file at its first empty line",
    )
    _add_broker_arguments(parser)


def _add_broker_arguments(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    group.add_argument(
        "--topic-folder", help="folder that holds the topics instead of Kafka"
    )
    parser.add_argument(
        "--file-rows",
        type=int,
        default=MAX_ROWS_PER_FILE,
        help="messages per file of that folder",
    )
    parser.add_argument(
        "--kafka-option",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )


def _stream_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="shared folder in which progress is kept"
    )
    parser.add_argument(
        "--interval",
        type=float,
        default=DEFAULT_INTERVAL_SECONDS,
        help="seconds between batches",
    )
    parser.add_argument(
        "--rate", type=float, help="most rows to take in per second of the interval"
    )
    parser.add_argument(
        "--drain", action="store_true", help="work off the backlog, then end"
    )


def _subscription_arguments(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group()
    group.add_argument("--topics", nargs="+", default=[], help="by default all topics")
    group.add_argument(
        "--topic-pattern",
        dest="topics",
        type=re.compile,
        help="pattern for the whole name",
    )
    _add_broker_arguments(parser)
    _stream_arguments(parser)


def _intake_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--per-partition",
        action="store_true",
        help="apply the rate to each partition of a topic",
    )


def _catalog_arguments(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--hive", action="store_true", help="keep tables in the site's Hive metastore"
    )
    group.add_argument(
        "--catalog-folder",
        help="keep tables in this local folder, for one command at a time",
    )
    group.add_argument(
        "--temporary-catalog",
        action="store_true",
        help="accept that tables are forgotten at the end",
    )


def _readings_arguments(parser: ArgumentParser) -> None:
    _catalog_arguments(parser)
    parser.add_argument(
        "--table",
        required=True,
        metavar="DATABASE.TABLE",
        help="readings table in the catalog",
    )


def _add_database_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--jdbc-url", required=True)
    parser.add_argument(
        "--jdbc-option",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )


def _export_arguments(parser: ArgumentParser) -> None:
    _add_database_arguments(parser)
    parser.add_argument(
        "--target",
        required=True,
        help="database table that the features are appended to",
    )


def _source_arguments(parser: ArgumentParser) -> None:
    _add_database_arguments(parser)
    parser.add_argument("--table", required=True, help="database table to read")
    parser.add_argument(
        "--slices", type=int, default=DEFAULT_SLICES, help="number of parallel reads"
    )
    parser.add_argument(
        "--chinese-columns",
        action="store_true",
        help="the table has the scraper's own headings",
    )
    parser.add_argument(
        "--quarantine-table",
        required=True,
        help="catalog table that unusable rows are appended to",
    )


def _store_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--store", required=True, help="shared folder in which the live result is kept"
    )


def _data_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help="folder of Parquet tables")


def _output_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="folder to write the whole result to as Parquet, instead of printing",
    )
    parser.add_argument("--rows", type=int, default=50, help="rows to print")


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected NAME=VALUE")
    return key, value


def _setup(text: str) -> Setup:
    try:
        return Setup.from_settings(**json.loads(text))
    except (TypeError, ValueError) as error:
        raise ArgumentTypeError(str(error)) from error


def _build_session(options: Namespace) -> SparkSession:
    """Build the SparkSession. Exit if the command requires a persistent catalog but the session's is in-memory."""
    settings = {}
    if catalog_dir := getattr(options, "catalog_folder", None):
        catalog_dir = os.path.abspath(catalog_dir)
        settings["spark.hadoop.javax.jdo.option.ConnectionURL"] = (
            f"jdbc:derby:{catalog_dir}/metastore;create=true"
        )
        settings["spark.sql.warehouse.dir"] = f"{catalog_dir}/warehouse"
    if catalog_dir or getattr(options, "hive", False):
        settings["spark.sql.catalogImplementation"] = "hive"
    spark = build_session(f"gaugeboard {options.command}", settings=settings)
    if not (
        getattr(options, "temporary_catalog", True)
        or catalog.is_catalog_persistent(spark)
    ):
        raise SystemExit(
            f"{options.command} needs a catalog that outlives it, but Spark's is in memory. "
            "Pass --hive or --catalog-folder, or --temporary-catalog to go on regardless."
        )
    return spark


def _optional_kwarg(
    func: Callable, param_name: str, value: object
) -> dict[str, object]:
    """Return ``{param_name: value}``, or ``{}`` if the value is None. Exit if it is set but ``func`` does not accept it."""
    if value is None:
        return {}
    if param_name not in inspect.signature(func).parameters:
        raise SystemExit(f"{func.__name__} takes no {param_name.replace('_', ' ')}")
    return {param_name: value}


def _build_broker(spark: SparkSession, options: Namespace) -> Broker:
    if options.kafka:
        return KafkaBroker(spark, options.kafka, dict(options.kafka_option))
    return FolderBroker(spark, options.topic_folder, options.file_rows)


def _build_stream_options(options: Namespace) -> StreamOptions:
    return StreamOptions(options.checkpoint, options.interval, options.drain)


def _build_database(options: Namespace) -> Database:
    return Database(options.jdbc_url, dict(options.jdbc_option))


def _build_source_table(
    options: Namespace, chinese_columns: dict[str, str]
) -> sports.SourceTable:
    column_mapping = chinese_columns if options.chinese_columns else None
    return sports.SourceTable(
        _build_database(options), options.table, options.slices, column_mapping
    )


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)
