"""Command-line interface: `python -m cardwatch COMMAND --help`."""

from __future__ import annotations

import argparse
import dataclasses
import json
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from cardwatch.config import MINUTE_MS, InjectionConfig, RuleConfig
from cardwatch.functions.confusion import OUTCOMES, RATIOS
from cardwatch.functions.payments import event_time
from cardwatch.learning import classifier
from cardwatch.operators import accuracy, card_state, injection, repair, rules
from cardwatch.plans.catalog import JOBS
from cardwatch.session import build_session
from cardwatch.sources.history import StoreHistory
from cardwatch.sources.relational import FETCH_ROWS, RelationalStore
from cardwatch.sources.store import NoStoreError, TransactionStore
from cardwatch.sources.tables import read_store, read_table, stream_table
from cardwatch.sources.topics import open_topic
from cardwatch.sources.versioned import VersionedTable, publish
from cardwatch.streaming import (
    dashboards,
    detector,
    screening,
    serving,
    sessions,
    writers,
)
from cardwatch.streaming.experiment import Experiment
from cardwatch.streaming.queries import Retry, Run, run_until_stopped

Options = argparse.Namespace
AddOptions = Callable[[argparse.ArgumentParser], object]
Command = Callable[[SparkSession, Options], None]

_PAYMENTS_TABLE = "card_transactions"
_COMMANDS: dict[str, tuple[Command, Sequence[AddOptions]]] = {}


def _register_command(name: str, *options: AddOptions) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _option(flag: str, text: str, **kwargs) -> AddOptions:
    return lambda parser: parser.add_argument(flag, help=text, **kwargs)


def _required_option(flag: str, text: str, **kwargs) -> AddOptions:
    return _option(flag, text, required=True, **kwargs)


def _config_options(config_cls: type) -> AddOptions:
    def add_options(parser: argparse.ArgumentParser) -> None:
        group = parser.add_argument_group(
            "settings", config_cls.__doc__.splitlines()[0]
        )
        for field in dataclasses.fields(config_cls):
            arg_type = int if isinstance(field.default, int) else float
            flag = f"--{field.name.replace('_', '-')}"
            group.add_argument(
                flag,
                type=arg_type,
                default=field.default,
                metavar="N",
                help="default: %(default)s",
            )

    return add_options


def _build_config[Settings](config_cls: type[Settings], options: Options) -> Settings:
    return config_cls(
        **{
            field.name: getattr(options, field.name)
            for field in dataclasses.fields(config_cls)
        }
    )


def _add_trigger_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--batch-size",
        type=int,
        help="most rows in a batch; default: spark.cardwatch.segment.rows",
    )
    parser.add_argument(
        "--interval-ms",
        type=int,
        help="keep running at this pace; without it, catch up and stop",
    )


_INPUT = _required_option("--input", "Parquet table or folder of typed rows")
_OUTPUT = _required_option("--output", "folder of the table to write")
_OPTIONAL_OUTPUT = _option(
    "--output", "folder of the table to write; without it, the first rows are shown"
)
_SOURCE = _required_option(
    "--source", "topic to read: kafka://host:port/name, or a folder"
)
_STORE = _required_option("--store", "folder of the document store")
_HISTORY = _required_option("--history", "folder of the history of versions")
_INITIAL = _option("--initial", "table of stored rows with which a new store starts")
_CARDS = _required_option("--cards", "the card registry")
_KEEP_RULE_DETAILS = _option(
    "--keep-rule-details",
    "keep the rules that fired on each insert",
    action="store_true",
)
_RULE_OPTIONS = _config_options(RuleConfig)
_STREAMING_OPTIONS = (
    _required_option("--checkpoint", "folder in which progress and history are kept"),
    _add_trigger_options,
)
_STATE_TTL = _option(
    "--forget-after-min",
    "forget cards this far behind the stream; default: never",
    type=int,
)
_RETRY_OPTIONS = (
    _option(
        "--attempts",
        "tries of a failed batch before the job stops; default: no limit",
        type=int,
    ),
    _option(
        "--retry-pause-sec",
        "default: %(default)s",
        type=float,
        default=Retry().pause_sec,
    ),
)
_BY_TIME = _option(
    "--by-time",
    "order messages by time before offset, as is always done on Kafka",
    action="store_true",
)


def _run(options: Options) -> Run:
    state_ttl_min = getattr(options, "forget_after_min", None)
    return Run(
        options.checkpoint,
        options.interval_ms,
        options.batch_size,
        state_ttl_min and state_ttl_min * MINUTE_MS,
    )


def _build_retry_policy(options: Options) -> Retry:
    return Retry(options.attempts, options.retry_pause_sec)


def _read_message_stream(spark: SparkSession, options: Options) -> DataFrame:
    return open_topic(options.source).read_stream(spark, options.batch_size)


def _read_scored_log(spark: SparkSession, options: Options) -> DataFrame:
    return writers.scored_log(
        _read_message_stream(spark, options),
        options.by_time or open_topic(options.source).is_partitioned,
    )


def _read_input_stream(
    spark: SparkSession, options: Options, table_name: str = _PAYMENTS_TABLE
) -> DataFrame:
    return stream_table(spark, options.input, table_name)


def _open_existing_store(spark: SparkSession, options: Options) -> TransactionStore:
    store = TransactionStore(spark, options.store)
    if not store.exists():
        raise NoStoreError(f"there is no store at {options.store}")
    return store


def _open_store_for_write(spark: SparkSession, options: Options) -> TransactionStore:
    store = TransactionStore(spark, options.store, options.keep_rule_details)
    if options.initial and not store.exists():
        store.load(read_store(spark, options.initial))
    return store


def _show_or_write(df: DataFrame, options: Options) -> None:
    if options.output:
        publish(df, options.output)
    else:
        df.show(truncate=40)


@_register_command(
    "publish",
    _INPUT,
    _required_option("--topic", "topic to write: kafka://host:port/name, or a folder"),
)
def _publish(spark: SparkSession, options: Options) -> None:
    """Publish a table of payments as JSON messages keyed by card."""
    open_topic(options.topic).send_payments(
        read_table(spark, options.input, _PAYMENTS_TABLE)
    )


@_register_command(
    "detect",
    _SOURCE,
    _required_option("--sink", "topic for the scored messages"),
    _option("--snapshot", "card history to start from, as written by `snapshot`"),
    _option("--feed", "folder for a log of the alerts and rule errors; default: none"),
    *_STREAMING_OPTIONS,
    _STATE_TTL,
    _RULE_OPTIONS,
)
def _detect(spark: SparkSession, options: Options) -> None:
    """Run the streaming detector from a raw topic to a scored topic."""
    raw_messages = _read_message_stream(spark, options)
    config = _build_config(RuleConfig, options)
    snapshot = (
        VersionedTable(spark, options.snapshot).read() if options.snapshot else None
    )
    sink = open_topic(options.sink)
    run_until_stopped(
        detector.start_detector(
            raw_messages, sink, _run(options), config, snapshot, options.feed
        )
    )


@_register_command(
    "store",
    _SOURCE,
    _BY_TIME,
    _STORE,
    _INITIAL,
    _KEEP_RULE_DETAILS,
    _option(
        "--report",
        "folder for the report of each flush; default: inside the checkpoint",
    ),
    _option(
        "--flush-size",
        "messages in each reported flush; default: the whole batch",
        type=int,
    ),
    *_STREAMING_OPTIONS,
    *_RETRY_OPTIONS,
)
def _store(spark: SparkSession, options: Options) -> None:
    """Upsert a scored topic into the document store."""
    scored_log = _read_scored_log(spark, options)
    store = _open_store_for_write(spark, options)
    run = _run(options)
    run_until_stopped(
        writers.start_store_writer(
            scored_log,
            store,
            run,
            options.report,
            options.flush_size,
            _build_retry_policy(options),
        )
    )


@_register_command(
    "store-sql",
    _SOURCE,
    _BY_TIME,
    _option(
        "--typed",
        "the source is a folder of typed log rows, not of messages",
        action="store_true",
    ),
    _required_option("--url", "JDBC address of the database"),
    _option("--table", "default: %(default)s", default="processed_transactions"),
    _option(
        "--properties",
        "JSON file of connection properties, such as user and password",
        type=Path,
    ),
    _option(
        "--connections",
        "tasks that load at once; default: the cluster's cores, up to 64",
        type=int,
    ),
    _option("--export", "folder to which the table is read back once the job stops"),
    _option(
        "--fetch-size",
        "rows fetched at a time; default: %(default)s",
        type=int,
        default=FETCH_ROWS,
    ),
    *_STREAMING_OPTIONS,
    *_RETRY_OPTIONS,
)
def _store_sql(spark: SparkSession, options: Options) -> None:
    """Upsert scored rows into a SQL table."""
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    database = RelationalStore(
        spark,
        options.url,
        options.table,
        properties,
        options.connections,
        options.fetch_size,
    )
    scored_log = (
        stream_table(spark, options.source, "scored_transactions")
        if options.typed
        else _read_scored_log(spark, options)
    )
    run_until_stopped(
        writers.start_relational_writer(
            scored_log, database, _run(options), _build_retry_policy(options)
        )
    )
    if options.export:
        publish(database.read(), options.export)


@_register_command(
    "quarantine",
    _SOURCE,
    _option("--scored", "the topic is a scored one", action="store_true"),
    _OUTPUT,
    *_STREAMING_OPTIONS,
)
def _quarantine(spark: SparkSession, options: Options) -> None:
    """Quarantine the messages that the detector or the writers drop, with the rejection reason."""
    raw_messages = _read_message_stream(spark, options)
    run_until_stopped(
        screening.start_quarantine(
            raw_messages, options.output, _run(options), options.scored
        )
    )


@_register_command(
    "repair",
    _required_option("--input", "the dropped messages, as written by `quarantine`"),
    _required_option(
        "--output",
        "folder for the topics `input` and `scored`, and for the table `remaining`",
    ),
)
def _repair(spark: SparkSession, options: Options) -> None:
    """Recover concatenated, wrapped and double-encoded messages for replay."""
    repair.recover_and_publish(
        read_table(spark, options.input, "quarantine"), options.output
    )


@_register_command(
    "correct",
    _SOURCE,
    _required_option("--output", "folder topic for the corrected scored messages"),
    _RULE_OPTIONS,
)
def _correct(spark: SparkSession, options: Options) -> None:
    """Score the payments recoverable from a raw topic, and rescore those whose verdicts they change."""
    repair.publish_corrections(
        open_topic(options.source).read(spark),
        options.output,
        _build_config(RuleConfig, options),
    )


@_register_command(
    "report",
    _required_option(
        "--store", "the document store, or a plain Parquet table of stored rows"
    ),
)
def _report(spark: SparkSession, options: Options) -> None:
    """Print accuracy metrics for the stored verdicts."""
    stored_df = read_store(spark, options.store)
    print(_format_accuracy_line("all", accuracy.accuracy_report(stored_df).first()))
    for row in accuracy.recall_by_type(stored_df).orderBy("report_order").collect():
        print(
            f"{row.label}: cases={row.cases} detected={row.detected} recall={row.recall:.4f}"
        )


@_register_command(
    "experiment",
    _SOURCE,
    _required_option(
        "--folder",
        "where the scored topic, the store and both checkpoints are kept",
        dest="checkpoint",
    ),
    _add_trigger_options,
    *_RETRY_OPTIONS,
    _STATE_TTL,
    _RULE_OPTIONS,
)
def _experiment(spark: SparkSession, options: Options) -> None:
    """Score a raw topic, store the results and print accuracy metrics."""
    experiment = Experiment(spark, _run(options), _build_config(RuleConfig, options))
    raw_messages = _read_message_stream(spark, options)
    if options.interval_ms is not None:
        run_until_stopped(
            experiment.start_detector(raw_messages),
            experiment.start_writer(_build_retry_policy(options)),
        )
        experiment = Experiment(
            spark, dataclasses.replace(_run(options), interval_ms=None)
        )
    else:
        run_until_stopped(experiment.start_detector(raw_messages))
    run_until_stopped(experiment.start_writer(_build_retry_policy(options)))
    for row in experiment.report().orderBy("scope").collect():
        print(_format_accuracy_line(row.scope, row))


def _format_accuracy_line(scope: str, row) -> str:
    counts = (f"{name}={row[name]}" for name in OUTCOMES)
    return " ".join(
        [f"{scope}:", *counts, *(f"{name}={row[name]:.4f}" for name in RATIOS)]
    )


@_register_command(
    "score",
    _INPUT,
    _OUTPUT,
    _option("--clock", "default: arrival", choices=["arrival", "producer"]),
    _RULE_OPTIONS,
)
def _score(spark: SparkSession, options: Options) -> None:
    """Score a table of payments. A rerun overwrites the output."""
    payments = read_table(spark, options.input, _PAYMENTS_TABLE)
    time_col = event_time() if options.clock == "producer" else None
    publish(
        rules.score_transactions(
            payments, _build_config(RuleConfig, options), time_col
        ),
        options.output,
    )


@_register_command("inject", _INPUT, _OUTPUT, _config_options(InjectionConfig))
def _inject(spark: SparkSession, options: Options) -> None:
    """Inject labelled anomalies into a table of payments."""
    payments = read_table(spark, options.input, _PAYMENTS_TABLE)
    injected_df = injection.inject_anomalies(
        payments, _build_config(InjectionConfig, options)
    )
    publish(injection.reassign_seq(injected_df), options.output)


@_register_command("snapshot", _INPUT, _OUTPUT, _RULE_OPTIONS)
def _snapshot(spark: SparkSession, options: Options) -> None:
    """Write a snapshot of per-card state to warm-start a detector."""
    payments = read_table(spark, options.input, _PAYMENTS_TABLE)
    publish(
        card_state.snapshot(payments, _build_config(RuleConfig, options)),
        options.output,
    )


@_register_command("merge", _INPUT, _STORE, _INITIAL, _KEEP_RULE_DETAILS)
def _merge(spark: SparkSession, options: Options) -> None:
    """Upsert a typed log of scored rows into the document store."""
    scored_log = read_table(spark, options.input, "scored_transactions")
    _open_store_for_write(spark, options).upsert(scored_log)


@_register_command("keep-versions", _INPUT, _HISTORY, _INITIAL)
def _append_versions(spark: SparkSession, options: Options) -> None:
    """Append a typed log of scored rows to the version history of the stored transactions."""
    history = StoreHistory(spark, options.history)
    if options.initial:
        history.start(read_store(spark, options.initial))
    history.extend(read_table(spark, options.input, "scored_transactions"))


@_register_command(
    "as-of",
    _HISTORY,
    _required_option("--time-ms", "the moment to look at", type=int),
    _OPTIONAL_OUTPUT,
)
def _read_as_of(spark: SparkSession, options: Options) -> None:
    """Read the store as of a point in time from its version history."""
    _show_or_write(StoreHistory(spark, options.history).as_of(options.time_ms), options)


@_register_command("rescore", _STORE, _OPTIONAL_OUTPUT, _RULE_OPTIONS)
def _rescore(spark: SparkSession, options: Options) -> None:
    """Rescore the store with the given rules, and list the verdicts that change."""
    _show_or_write(
        _open_existing_store(spark, options).rescore(
            _build_config(RuleConfig, options)
        ),
        options,
    )


@_register_command("compact", _STORE)
def _compact(spark: SparkSession, options: Options) -> None:
    """Compact the document store, rewriting it by day and card."""
    _open_existing_store(spark, options).compact()


@_register_command(
    "history", _STORE, _required_option("--card", "the card's id"), _OPTIONAL_OUTPUT
)
def _read_card_history(spark: SparkSession, options: Options) -> None:
    """Read one card's stored rows in write order."""
    _show_or_write(
        _open_existing_store(spark, options).card_history(options.card), options
    )


@_register_command(
    "between",
    _STORE,
    _required_option("--start-ms", "first producer time to include", type=int),
    _required_option("--end-ms", "first producer time to leave out", type=int),
    _OPTIONAL_OUTPUT,
)
def _read_time_range(spark: SparkSession, options: Options) -> None:
    """Read the stored rows within a producer time range."""
    _show_or_write(
        _open_existing_store(spark, options).produced_between(
            options.start_ms, options.end_ms
        ),
        options,
    )


@_register_command(
    "train",
    _INPUT,
    _CARDS,
    _required_option(
        "--test-from-ms", "arrival time from which payments are held out", type=int
    ),
    _required_option(
        "--folder", "new folder for the model, its predictions and their accuracy"
    ),
)
def _train(spark: SparkSession, options: Options) -> None:
    """Train and save the classifier, and compare it with the rules."""
    payments = read_table(spark, options.input, _PAYMENTS_TABLE)
    cards = read_table(spark, options.cards, "cards")
    predictions = classifier.learn_and_evaluate(
        payments, cards, options.test_from_ms, options.folder
    )
    classifier.compare_with_rules(predictions).show()


@_register_command(
    "serve",
    _INPUT,
    _CARDS,
    _required_option("--model", "the model that `train` saved"),
    _OUTPUT,
    *_STREAMING_OPTIONS,
    _STATE_TTL,
)
def _serve(spark: SparkSession, options: Options) -> None:
    """Score a payment stream with the saved classifier."""
    cards = read_table(spark, options.cards, "cards")
    model = PipelineModel.load(options.model)
    run_until_stopped(
        serving.start_model_scoring(
            _read_input_stream(spark, options),
            cards,
            model,
            options.output,
            _run(options),
        )
    )


@_register_command("check-registry", _INPUT, _CARDS, _OUTPUT, *_STREAMING_OPTIONS)
def _check_registry(spark: SparkSession, options: Options) -> None:
    """Validate a payment stream against the card registry."""
    cards = read_table(spark, options.cards, "cards")
    run_until_stopped(
        screening.start_registry_checks(
            _read_input_stream(spark, options), cards, options.output, _run(options)
        )
    )


@_register_command(
    "alert-feed",
    _INPUT,
    _OUTPUT,
    _required_option("--feed", "folder for flagged rows"),
    *_STREAMING_OPTIONS,
    _STATE_TTL,
    _RULE_OPTIONS,
)
def _alert_feed(spark: SparkSession, options: Options) -> None:
    """Score a stream of typed payments, writing all scored rows and a feed of the flagged ones."""
    payments = _read_input_stream(spark, options)
    config = _build_config(RuleConfig, options)
    run_until_stopped(
        detector.start_scoring(
            payments, options.output, _run(options), config, options.feed
        )
    )


_RULE_STREAMS = {
    "event-time": detector.start_event_time_scoring,
    "quiet-alerts": detector.start_quiet_alerts,
    "sessions": sessions.start_burst_sessions,
}
_PLAIN_STREAMS = {
    "deduplicate": (screening.start_deduplication, _PAYMENTS_TABLE),
    "anomaly-counts": (dashboards.start_anomaly_counts, "scored_transactions"),
    "accuracy": (dashboards.start_accuracy, "scored_transactions"),
    "throughput-panel": (dashboards.start_throughput_panel, "metric_samples"),
}


@_register_command(
    "stream",
    _option("job", "what to do", choices=[*_RULE_STREAMS, *_PLAIN_STREAMS]),
    _INPUT,
    _OUTPUT,
    *_STREAMING_OPTIONS,
    _RULE_OPTIONS,
)
def _stream(spark: SparkSession, options: Options) -> None:
    """Run one of the other streaming jobs on a folder that receives typed rows."""
    if options.job in _RULE_STREAMS:
        config = _build_config(RuleConfig, options)
        query = _RULE_STREAMS[options.job](
            _read_input_stream(spark, options), options.output, _run(options), config
        )
    else:
        start_query, table_name = _PLAIN_STREAMS[options.job]
        query = start_query(
            _read_input_stream(spark, options, table_name),
            options.output,
            _run(options),
        )
    run_until_stopped(query)


@_register_command(
    "run",
    _option("job", "one of the names that `jobs` lists", choices=JOBS, metavar="JOB"),
    _required_option("--data", "folder that holds the input tables as NAME.parquet"),
    _OPTIONAL_OUTPUT,
)
def _run_job(spark: SparkSession, options: Options) -> None:
    """Run a predefined job on a data folder."""
    _show_or_write(JOBS[options.job](spark, options.data), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cardwatch", description="Find anomalies in payment-card transactions."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("jobs", help="List the ready-made jobs.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for add_options in options:
            add_options(subparser)
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name}: {job.__doc__}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cardwatch").setLevel(logging.INFO)
    spark = build_session(
        f"cardwatch {options.command}",
        dict(setting.split("=", 1) for setting in options.conf),
    )
    handler, _ = _COMMANDS[options.command]
    try:
        handler(spark, options)
    except (accuracy.EmptyStoreError, NoStoreError) as error:
        print(f"cardwatch: {error}", file=sys.stderr)
        return 1
    return 0
