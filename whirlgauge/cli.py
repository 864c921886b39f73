"""CLI for the end-to-end jobs. Run it with `python -m whirlgauge` or through `spark-submit`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from whirlgauge.models.model import Model
from whirlgauge.models.progress import TrainingSettings
from whirlgauge.models.registry import SERVED_MODEL, Registry, load_model
from whirlgauge.operators.csv_lines import recording_of
from whirlgauge.operators.history import best_epochs, rank_depths
from whirlgauge.plans import ingest, training
from whirlgauge.plans.chain import run_pipeline
from whirlgauge.plans.publish import Publisher
from whirlgauge.plans.report import accuracy_report
from whirlgauge.plans.rescore import rescore
from whirlgauge.plans.training_log import TrainingLog
from whirlgauge.plans.training_set import prepare
from whirlgauge.queries import (
    files,
    frames,
    messages,
    reports,
    scoring,
    spectra,
    streams,
)
from whirlgauge.queries import training as training_queries
from whirlgauge.session import create_session
from whirlgauge.sources.csv_files import read_lines
from whirlgauge.sources.database import Database, TableName
from whirlgauge.sources.tables import SCHEMAS
from whirlgauge.sources.topics import TOPIC_NAME, FolderTopic, KafkaTopic, Topic
from whirlgauge.spec import CHANNELS, DEFAULT_FRAME_SPEC, FrameSpec
from whirlgauge.streaming import serving
from whirlgauge.streaming.frames import score_samples
from whirlgauge.streaming.ingest import watch_folder
from whirlgauge.streaming.running import (
    LIVE,
    Pace,
    Sink,
    StreamRun,
    to_console,
    to_format,
)

QUERIES = {
    name: function
    for module in (
        files,
        frames,
        spectra,
        messages,
        scoring,
        reports,
        training_queries,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_NO_TRAINING_DATA_MESSAGE = (
    "no frames to train on: development recordings have names that end in 0D to 4D"
)


def main(arguments: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    options = build_parser().parse_args(arguments)
    result_df = options.job(
        SparkSession.getActiveSession()
        or create_session(f"whirlgauge {options.command}"),
        options,
    )
    if result_df is not None:
        result_df.show(options.show or 2**31 - 2, truncate=60)


def run_ingest(spark: SparkSession, options) -> None:
    """Incrementally load a directory of CSV recordings into the sample table; reruns add only new data."""
    ingest.load_folder(spark, options.source, options.destination)
    if options.quarantine:
        ingest.quarantine_lines(read_lines(spark, options.source), options.quarantine)


def run_watch(spark: SparkSession, options) -> None:
    """Watch a directory and ingest each recording as it arrives."""
    watch_folder(
        _build_stream_run(spark, options), options.source, options.destination
    ).awaitTermination()


def run_export(spark: SparkSession, options) -> None:
    """Export the sample table to a database, one table per file; reruns append only missing rows."""
    samples_df = ingest.sample_table(spark, options.loaded).read()
    append_fn = (
        Database.append_in_order if options.assigned_ids else Database.append_missing
    )
    table_names = options.table_names
    ingest.copy_to_database(
        samples_df,
        _build_database(options),
        append_fn,
        lambda name: _qualify_table_name(options, table_names.get(name, name)),
    )


def run_publish(spark: SparkSession, options) -> DataFrame:
    """Publish unsent frames and list those that cannot be published."""
    publisher = Publisher(spark, _build_topic(options), options.state)
    publisher.publish(_read_samples(spark, options))
    return publisher.unsent()


def run_sweep(spark: SparkSession, options) -> DataFrame:
    """Train, save and evaluate one network per depth."""
    training_set = prepare(
        _read_samples(spark, options), _build_frame_spec(options), options.seed
    )
    if not training_set.n_train:
        raise SystemExit(_NO_TRAINING_DATA_MESSAGE)
    training_log = TrainingLog(spark, options.log) if options.log else None
    report_df = training.sweep_depths(
        training_set,
        options.models,
        _build_training_settings(options),
        options.depths,
        training_log,
    )
    return report_df.orderBy("hidden_layers")


def run_train(spark: SparkSession, options) -> DataFrame:
    """Train one network in a run directory, resuming from the last checkpoint if there is one."""
    settings = _build_training_settings(options, hidden_layers=options.depth)
    history = training.train_resumably(
        _read_samples(spark, options),
        options.run_folder,
        settings,
        _build_frame_spec(options),
    )
    if not history:
        raise SystemExit(_NO_TRAINING_DATA_MESSAGE)
    return training.history_table(spark, history)


def run_report(spark: SparkSession, options) -> DataFrame:
    """Report the unbalance detection accuracy of each model in a directory, by class and by pair."""
    report_df = accuracy_report(
        _read_samples(spark, options), Registry.from_folder(spark, options.models)
    )
    return report_df.orderBy("model_name", "basis", "group_label")


def run_epochs(spark: SparkSession, options) -> DataFrame:
    """List the best epoch per run and depth in a training log, or rank the depths across all runs."""
    log_df = TrainingLog(spark, options.log).read()
    return (
        rank_depths(log_df).orderBy("hidden_layers")
        if options.rank
        else best_epochs(log_df).orderBy(log_df.columns[:2])
    )


def run_serve(spark: SparkSession, options) -> None:
    """Score every message on the topic."""
    stream_run = _build_stream_run(spark, options)
    topic = _build_topic(options)
    model = _load_selected_model(spark, options)
    if options.strict:
        serving.serve_strictly(
            stream_run, topic, model, options.strict
        ).awaitTermination()
    else:
        serving.serve(stream_run, topic, model, _build_sink(options)).awaitTermination()


def run_monitor(spark: SparkSession, options) -> None:
    """Print the timestamp and prediction of each new message, starting from the latest offset."""
    serving.monitor(
        _build_stream_run(spark, options),
        _build_topic(options),
        _load_selected_model(spark, options),
    ).awaitTermination()


def run_live(spark: SparkSession, options) -> None:
    """Group a stream of individual samples into frames and score them."""
    stream_run = _build_stream_run(spark, options)
    model = _load_selected_model(spark, options)
    score_samples(
        stream_run, options.source, model, _build_sink(options)
    ).awaitTermination()


def run_rescore(spark: SparkSession, options) -> DataFrame:
    """Rescore all messages on the topic and upsert new and changed predictions into a table."""
    merged_df = rescore(
        _build_topic(options).read(spark),
        _load_selected_model(spark, options),
        options.model,
        options.table,
    )
    return merged_df.groupBy("merge_action").count()


def run_chain(spark: SparkSession, options) -> DataFrame:
    """Ingest, publish and score a directory of CSV recordings."""
    return run_pipeline(
        spark, options.source, _load_selected_model(spark, options), options.work_folder
    )


def run_query(spark: SparkSession, options) -> DataFrame | None:
    """Run a built-in query on a directory containing the standard tables."""
    result_df = QUERIES[options.name](spark, options.tables)
    return result_df.write.parquet(options.output) if options.output else result_df


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="whirlgauge", description="Shaft-unbalance analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Callable, positionals: Sequence[str], *arg_groups: Callable
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job, show=0)
        for positional in positionals:
            command.add_argument(positional)
        for add_group in arg_groups:
            add_group(command)
        return command

    ingest_parser = add_command("ingest", run_ingest, ["source", "destination"])
    ingest_parser.add_argument("--quarantine", help="new table for the skipped lines")
    add_command("watch", run_watch, ["source", "destination"], _add_stream)
    export_parser = add_command(
        "export", run_export, ["loaded", "database"], _add_database_settings
    )
    export_parser.add_argument(
        "--table-names",
        type=_read_settings,
        default={},
        help="file of file name=table name lines",
    )
    export_parser.add_argument(
        "--assigned-ids",
        action="store_true",
        help="append all samples to tables that assign ids",
    )
    add_command("publish", run_publish, ["state"], _add_samples, _add_topic, _add_show)
    sweep_parser = add_command(
        "sweep", run_sweep, ["models"], _add_samples, _add_training
    )
    sweep_parser.add_argument("--depths", type=int, nargs="+", default=training.DEPTHS)
    sweep_parser.add_argument(
        "--log", help="training log to which every epoch is added"
    )
    add_command("report", run_report, ["models"], _add_samples)
    add_command("epochs", run_epochs, ["log"], _add_show).add_argument(
        "--rank", action="store_true"
    )
    train_parser = add_command(
        "train", run_train, ["run_folder"], _add_samples, _add_training
    )
    train_parser.add_argument(
        "--depth", type=int, default=TrainingSettings.hidden_layers
    )
    serve_parser = add_command(
        "serve", run_serve, [], _add_topic, _add_model, _add_stream, _add_sink
    )
    serve_parser.add_argument(
        "--strict",
        metavar="FOLDER",
        help="score whole frames only; store verdicts and quarantine here",
    )
    add_command("monitor", run_monitor, [], _add_topic, _add_model, _add_stream)
    add_command("live", run_live, ["source"], _add_model, _add_stream, _add_sink)
    add_command("rescore", run_rescore, ["table"], _add_topic, _add_model)
    add_command("chain", run_chain, ["source", "work_folder"], _add_model, _add_show)
    query_parser = add_command("query", run_query, [], _add_show)
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help=", ".join(sorted(QUERIES))
    )
    query_parser.add_argument("tables")
    query_parser.add_argument(
        "--output", help="write Parquet to this new folder instead of printing"
    )
    return parser


def _add_show(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--show", type=int, default=100, help="rows to print; 0 for all"
    )


def _add_samples(command: argparse.ArgumentParser) -> None:
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--samples", help="Parquet table with recording, sample_id and the measurements"
    )
    source_group.add_argument(
        "--loaded", help="sample table written by ingest or watch"
    )
    source_group.add_argument("--csv", help="folder of CSV recordings, read by header")
    source_group.add_argument(
        "--database", help="JDBC URL; name the recordings with --tables"
    )
    command.add_argument("--tables", nargs="+", default=[])
    _add_database_settings(command)


def _read_samples(spark: SparkSession, options) -> DataFrame:
    if options.loaded:
        return ingest.as_recordings(ingest.sample_table(spark, options.loaded).read())
    if options.csv:
        return ingest.scan_by_header(spark, options.csv).samples()
    if options.database:
        samples_df = _build_database(options).read_all(
            spark, [_qualify_table_name(options, name) for name in options.tables]
        )
        return samples_df.withColumn("recording", recording_of("recording"))
    return spark.read.schema(SCHEMAS["sensor_samples"]).parquet(options.samples)


def _add_database_settings(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--jdbc-settings",
        type=_read_settings,
        default={},
        help="file of key=value JDBC options",
    )
    command.add_argument("--schema", help="database schema of the tables")
    command.add_argument("--tables-at-once", type=int, default=Database.tables_at_once)


def _build_database(options) -> Database:
    return Database(
        options.database, options.jdbc_settings, tables_at_once=options.tables_at_once
    )


def _qualify_table_name(options, name: str) -> TableName:
    return (options.schema, name) if options.schema else name


def _add_topic(command: argparse.ArgumentParser) -> None:
    backend_group = command.add_mutually_exclusive_group(required=True)
    backend_group.add_argument("--brokers", help="Kafka bootstrap servers")
    backend_group.add_argument(
        "--topic-folder", help="folder that stands in for the topic"
    )
    command.add_argument("--topic", default=TOPIC_NAME)
    command.add_argument(
        "--messages-per-file",
        type=int,
        default=1,
        help="in the folder; at most --per-batch",
    )
    command.add_argument(
        "--kafka-settings",
        type=_read_settings,
        default={},
        help="file of key=value Kafka options",
    )


def _build_topic(options) -> Topic:
    if options.brokers:
        return KafkaTopic(options.brokers, options.topic, options.kafka_settings)
    return FolderTopic(options.topic_folder, options.messages_per_file)


def _add_model(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--models", required=True, help="model folder, or folder of the standard tables"
    )
    command.add_argument("--model", default=SERVED_MODEL)


def _load_selected_model(spark: SparkSession, options) -> Model | None:
    return load_model(spark, options.models, options.model)


def _add_stream(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--checkpoint", required=True, help="shared folder for the stream's progress"
    )
    command.add_argument(
        "--per-batch",
        type=int,
        default=LIVE.per_batch,
        help="messages or sample files; 0 for all",
    )
    command.add_argument(
        "--interval",
        type=float,
        default=LIVE.interval_seconds,
        help="seconds between batches",
    )
    command.add_argument(
        "--until-caught-up", action="store_true", help="end when the backlog is done"
    )


def _build_stream_run(spark: SparkSession, options) -> StreamRun:
    trigger = Pace(options.per_batch or None, options.interval, options.until_caught_up)
    return StreamRun(spark, options.checkpoint, trigger)


def _add_sink(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--output", help="path for the verdicts; by default they are printed"
    )
    command.add_argument("--format", default="parquet", help="Spark format of --output")


def _build_sink(options) -> Sink:
    return (
        to_format(options.format, path=options.output)
        if options.output
        else to_console()
    )


def _add_training(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--sample-rate", type=int, default=DEFAULT_FRAME_SPEC.sample_rate
    )
    command.add_argument(
        "--seconds",
        type=float,
        default=DEFAULT_FRAME_SPEC.seconds,
        help="length of a frame",
    )
    command.add_argument("--channels", nargs="+", choices=CHANNELS, default=CHANNELS)
    command.add_argument("--units", type=int, default=TrainingSettings.units)
    command.add_argument(
        "--learning-rate", type=float, default=TrainingSettings.learning_rate
    )
    command.add_argument("--batch-size", type=int, default=TrainingSettings.batch_size)
    command.add_argument("--epochs", type=int, default=TrainingSettings.epochs)
    command.add_argument(
        "--frames-per-shard", type=int, default=TrainingSettings.frames_per_shard
    )
    command.add_argument("--seed", type=int, default=TrainingSettings.seed)


def _build_frame_spec(options) -> FrameSpec:
    return FrameSpec(options.sample_rate, options.seconds, tuple(options.channels))


def _build_training_settings(options, **extra_settings) -> TrainingSettings:
    field_names = (
        "units",
        "learning_rate",
        "batch_size",
        "epochs",
        "seed",
        "frames_per_shard",
    )
    return TrainingSettings(
        **{name: getattr(options, name) for name in field_names}, **extra_settings
    )


def _read_settings(path: str) -> dict[str, str]:
    """Parse a file of `key=value` settings. Using a file keeps credentials off the command line."""
    lines = (
        line.strip() for line in Path(path).read_text(encoding="utf-8").splitlines()
    )
    return dict(
        line.split("=", 1) for line in lines if line and not line.startswith("#")
    )
