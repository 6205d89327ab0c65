"""Command-line interface: ``python -m txnsieve <job> ...``, with one subcommand per job.

A topic is ``kafka://<servers>/<name>`` or a directory. A table is ``jdbc:<url>#<name>``,
``catalog:<database>.<name>`` or a directory. Credentials and other connection options are read from the JSON file
passed as ``--connections``, under the keys ``kafka`` and ``jdbc``, to keep them off the command line.
"""

import argparse
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txnsieve.jobs import (
    anomalies,
    answers,
    deployment,
    loading,
    provisioning,
    replay,
    supervision,
    training,
)
from txnsieve.jobs.table_index import INDEX_SCHEMA, build_table_index
from txnsieve.models.pipelines import import_kmeans_pipeline
from txnsieve.models.store import load_model, save_model
from txnsieve.operators.cleaning import filter_finite_amounts
from txnsieve.operators.reports import run_sql
from txnsieve.schemas import RESULT_WITH_OFFSET_SCHEMA, QUARANTINE_SCHEMA, RESULT_SCHEMA
from txnsieve.session import build_session
from txnsieve.sinks.catalog import CatalogTable
from txnsieve.sinks.jdbc import JdbcDatabase, JdbcTable
from txnsieve.sinks.quarantine import Quarantine
from txnsieve.sinks.tables import FolderTable, Table
from txnsieve.sources.csv_files import CsvExports
from txnsieve.sources.literal import create_dataframe
from txnsieve.sources.text_files import list_folder
from txnsieve.sources.topics import FolderTopic, KafkaTopic, Topic
from txnsieve.streaming import envelopes, ingest, monitors
from txnsieve.streaming.detect import detect as run_detector

ARGUMENTS = {
    "topic": {"help": "the topic"},
    "files": {"help": "a CSV file, or a folder or pattern of them"},
    "history": {"help": "the table of past transactions"},
    "table": {"help": "the table to work on"},
    "outcomes": {"help": "the table of what investigations found"},
    "database": {"help": "the JDBC URL of a database"},
    "index": {"help": "the table index"},
    "cards": {"help": "the table of catalogue cards"},
    "questions": {"help": "the table of questions"},
    "question": {"help": "a question, such as 'show all frauds'"},
    "pipeline": {"help": "the folder of a saved Spark ML k-means pipeline"},
    "candidates": {"nargs": "+", "help": "the paths of the models to choose from"},
    "test_from": {
        "type": datetime.fromisoformat,
        "help": "the UTC date from which transactions are held out",
    },
    "staging": {"help": "the catalog table of staged envelopes"},
    "quarantine": {"help": "the table for rows that are set aside"},
    "folder": {"help": "the job's output folder"},
    "archive": {"help": "the folder of the JSON-lines archive"},
    "model": {"help": "the model's path"},
    "checkpoint": {"help": "this job's own checkpoint folder"},
    "callback": {"help": "the function to call, as module:name"},
    "statement": {"help": "Spark SQL in which the table is called stored_txns"},
    "plan": {"help": "a query of txnsieve.plans, such as scoring.threshold_sweep"},
    "tables": {"help": "the folder of the standard Parquet tables"},
    "--drain": {
        "action": "store_true",
        "help": "stop after the messages that are there now",
    },
    "--interval": {"help": "the time between batches, such as '1 minute'"},
    "--rejected": {
        "help": "a table for the CSV files that are rejected; without it, they are logged"
    },
    "--start": {
        "choices": ["earliest", "latest"],
        "default": "latest",
        "help": "where a first start begins",
    },
    "--rule": {
        "choices": ["distance", "residual"],
        "help": "how to flag; the default suits the model",
    },
    "--threshold": {
        "type": float,
        "help": "use this instead of the model's or the rule's threshold",
    },
    "--k": {"type": int, "default": 3, "help": "the number of centres"},
}
TRIGGER_OPTIONS = ("--drain", "--interval")


class Context:
    """Holds a command's Spark session and parsed arguments, and resolves them to topics and tables."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.args = spark, args
        self._connections = (
            json.loads(Path(args.connections).read_text()) if args.connections else {}
        )

    @property
    def topic(self) -> Topic:
        """The Kafka or file-based topic given by the ``topic`` argument."""
        if not self.args.topic.startswith("kafka://"):
            return FolderTopic(self.args.topic)
        servers, _, name = self.args.topic.removeprefix("kafka://").partition("/")
        return KafkaTopic(servers, name, self._connections.get("kafka", {}))

    @property
    def exports(self) -> CsvExports:
        """The CSV source given by the ``files`` argument."""
        return CsvExports(
            self.spark,
            self.args.files,
            self.table("rejected") if self.args.rejected else None,
        )

    @property
    def quarantine(self) -> Table:
        """The quarantine table for rejected messages."""
        table = self.table("quarantine", QUARANTINE_SCHEMA)
        return Quarantine(table.path) if isinstance(table, FolderTable) else table

    @property
    def database(self) -> JdbcDatabase:
        """The JDBC database given by the ``database`` argument."""
        return JdbcDatabase(self.args.database, self._connections.get("jdbc", {}))

    @property
    def stream_options(self) -> dict:
        """The checkpoint and trigger keyword arguments shared by all streaming jobs."""
        return {
            "checkpoint": self.args.checkpoint,
            "drain": self.args.drain,
            "interval": self.args.interval,
        }

    def table(self, arg_name: str = "table", schema: str | None = None) -> Table:
        """Resolve an argument to a JDBC, catalog or file-based table."""
        location = getattr(self.args, arg_name)
        if location.startswith("jdbc:"):
            url, name = location.rsplit("#", 1)
            return JdbcTable(url, name, self._connections.get("jdbc", {}))
        if location.startswith("catalog:"):
            return CatalogTable(*location.removeprefix("catalog:").split(".", 1))
        return FolderTable(location, schema)

    def rows(self, arg_name: str) -> DataFrame:
        """Read the table given by an argument into a DataFrame."""
        return self.table(arg_name).read(self.spark)

    def result_table(self) -> CatalogTable | JdbcTable:
        """Return the result table, exiting if it is file-based and so cannot be reset."""
        table = self.table()
        if isinstance(table, FolderTable):
            raise SystemExit("a folder cannot be reset; name a catalog: or jdbc: table")
        return table

    def staging_table(self) -> CatalogTable:
        """Return the staging table, exiting if it is not a catalog table."""
        table = self.table("staging")
        if not isinstance(table, CatalogTable):
            raise SystemExit("name the staging table as catalog:<database>.<name>")
        return table


Command = Callable[[Context], DataFrame | StreamingQuery | None]
COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def command(*arg_names: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand named after it, accepting the given ``ARGUMENTS``."""

    def register(handler: Command) -> Command:
        COMMANDS[handler.__name__.replace("_", "-")] = (handler, arg_names)
        return handler

    return register


@command("history", "topic")
def publish(ctx: Context):
    """Publish a table's transactions as JSON messages."""
    loading.publish_transactions(ctx.rows("history"), ctx.topic)


@command("table")
def reset_table(ctx: Context):
    """Drop and recreate a result table in the catalog or a database."""
    ctx.result_table().reset(ctx.spark)


@command("files", "table", "quarantine")
def load_csv(ctx: Context):
    """Load CSV exports into a typed table, and report the rejected files."""
    return loading.load_csv_files(
        ctx.spark, ctx.args.files, ctx.table(), ctx.table("quarantine")
    )


@command("history", "table", "quarantine")
def clean(ctx: Context):
    """Clean the raw transaction history and write it to a typed table."""
    loading.clean_history(ctx.rows("history"), ctx.table(), ctx.table("quarantine"))


@command("topic", "table")
def backfill(ctx: Context):
    """Backfill a raw table with all retained messages, unparsed."""
    loading.backfill_raw(ctx.spark, ctx.topic, ctx.table())


@command("topic", "table", "quarantine")
def merge(ctx: Context):
    """Insert the topic's transactions that are missing from the result table."""
    loading.merge_topic(
        ctx.spark, ctx.topic, ctx.table(schema=RESULT_SCHEMA), ctx.quarantine
    )


@command("topic", "table", "quarantine", "checkpoint", *TRIGGER_OPTIONS)
def ingest_transactions(ctx: Context):
    """Stream transactions into the result table."""
    return ingest.ingest_transactions(
        ctx.spark, ctx.topic, ctx.table(), ctx.quarantine, **ctx.stream_options
    )


@command("topic", "folder", "checkpoint", *TRIGGER_OPTIONS)
def ingest_distinct(ctx: Context):
    """Stream deduplicated transactions into a table."""
    return ingest.deduplicate_records(
        ctx.spark, ctx.topic, ctx.args.folder, **ctx.stream_options
    )


@command("topic", "folder", "quarantine", "checkpoint", *TRIGGER_OPTIONS)
def ingest_corrections(ctx: Context):
    """Upsert the latest version of each transaction into a table."""
    return ingest.apply_corrections(
        ctx.spark, ctx.topic, ctx.args.folder, ctx.quarantine, **ctx.stream_options
    )


@command("topic", "table", "archive", "quarantine", "checkpoint", *TRIGGER_OPTIONS)
def route(ctx: Context):
    """Route transactions to the result table, envelopes to the archive and other messages to quarantine."""
    sinks = (ctx.table(), FolderTable(ctx.args.archive, format="json"), ctx.quarantine)
    return ingest.route_messages(ctx.spark, ctx.topic, *sinks, **ctx.stream_options)


@command("topic", "folder", "checkpoint", *TRIGGER_OPTIONS)
def follow(ctx: Context):
    """Ingest raw message text, starting from the latest offsets."""
    return ingest.ingest_from_latest(
        ctx.spark, ctx.topic, ctx.args.folder, **ctx.stream_options
    )


@command("topic", "callback", "checkpoint", *TRIGGER_OPTIONS)
def tap(ctx: Context):
    """Invoke a callback for each envelope."""
    return envelopes.tap_envelopes(
        ctx.spark,
        ctx.topic,
        pkgutil.resolve_name(ctx.args.callback),
        **ctx.stream_options,
    )


@command("topic", "archive", "checkpoint", *TRIGGER_OPTIONS)
def archive(ctx: Context):
    """Archive envelopes as JSON lines."""
    return envelopes.archive_envelopes(
        ctx.spark, ctx.topic, ctx.args.archive, **ctx.stream_options
    )


@command("archive", "table", "quarantine", "checkpoint")
def compact(ctx: Context):
    """Incrementally compact new archive files into a table."""
    loading.compact_archive(
        ctx.spark,
        ctx.args.archive,
        ctx.table(),
        ctx.table("quarantine"),
        ctx.args.checkpoint,
    )


@command("topic", "staging", "checkpoint", *TRIGGER_OPTIONS)
def stage(ctx: Context):
    """Stream envelopes into a staging table that can be queried with SQL."""
    return envelopes.stage_envelopes(
        ctx.spark, ctx.topic, ctx.staging_table(), **ctx.stream_options
    )


@command("staging", "table")
def flush(ctx: Context):
    """Append a snapshot of the staging table to a raw table."""
    loading.flush_staging(ctx.spark, ctx.staging_table(), ctx.table())


@command("files", "model", "--rejected")
def train_linear(ctx: Context):
    """Train the linear self-regression model."""
    return training.train_linear(ctx.spark, ctx.exports, ctx.args.model)


@command("files", "model", "--k", "--rejected")
def train_kmeans(ctx: Context):
    """Train the k-means clustering model."""
    return training.train_kmeans(ctx.spark, ctx.exports, ctx.args.model, ctx.args.k)


@command("history", "model")
def train_autoencoder(ctx: Context):
    """Train the amount autoencoder."""
    return training.train_autoencoder(ctx.rows("history"), ctx.args.model)


@command("files", "--rejected")
def find_anomalies(ctx: Context):
    """Report anomalies in CSV exports using an autoencoder and k-means."""
    return anomalies.autoencoder_anomalies(ctx.spark, ctx.exports).filter("is_anomaly")


@command(
    "topic",
    "model",
    "table",
    "quarantine",
    "checkpoint",
    "--rule",
    "--threshold",
    "--start",
    *TRIGGER_OPTIONS,
)
def detect(ctx: Context):
    """Score the transaction stream with a saved model and write the flagged transactions."""
    options = {
        name: getattr(ctx.args, name) for name in ("rule", "threshold", "start")
    } | ctx.stream_options
    return run_detector(
        ctx.spark,
        ctx.topic,
        ctx.args.model,
        ctx.quarantine,
        results=ctx.table(),
        **options,
    )


@command("files", "topic", "model", "table", "quarantine", "checkpoint", "--rejected")
def train_then_detect(ctx: Context):
    """Reset the result table, train a model, run detection on the whole topic, and report the stored rows."""
    args = ctx.args
    return deployment.train_then_detect(
        ctx.spark,
        ctx.exports,
        ctx.topic,
        args.model,
        ctx.result_table(),
        ctx.quarantine,
        args.checkpoint,
    )


@command("topic", "model", "folder", "checkpoint", *TRIGGER_OPTIONS)
def monitor_rates(ctx: Context):
    """Maintain hourly alert counts for a saved model."""
    return monitors.monitor_alert_rates(
        ctx.spark, ctx.topic, ctx.args.model, ctx.args.folder, **ctx.stream_options
    )


@command("topic", "folder", "checkpoint", *TRIGGER_OPTIONS)
def monitor_accounts(ctx: Context):
    """Maintain a running profile for each account."""
    return monitors.profile_accounts(
        ctx.spark, ctx.topic, ctx.args.folder, **ctx.stream_options
    )


@command("topic", "history", "table", "checkpoint", *TRIGGER_OPTIONS)
def monitor_locations(ctx: Context):
    """Alert on transactions from a location not previously seen for the account."""
    history_df = ctx.rows("history")
    return monitors.alert_new_locations(
        ctx.spark, ctx.topic, history_df, ctx.table(), **ctx.stream_options
    )


@command("topic", "database", "staging", "checkpoint")
def provision(ctx: Context):
    """Create the database and its tables if missing, and load the topic into them."""
    provisioning.provision_database(
        ctx.spark, ctx.topic, ctx.database, ctx.staging_table(), ctx.args.checkpoint
    )


@command("database")
def discover(ctx: Context):
    """List all tables and columns in a database."""
    return provisioning.discover_columns(ctx.spark, ctx.database)


@command("archive")
def list_archive(ctx: Context):
    """List all entries in the archive directory."""
    return list_folder(ctx.spark, ctx.args.archive)


@command("quarantine", "table")
def replay_quarantine(ctx: Context):
    """Repair the messages in a quarantine directory and move the recovered ones to a result table."""
    replay.replay_quarantine(
        ctx.spark,
        Quarantine(ctx.args.quarantine),
        ctx.table(schema=RESULT_WITH_OFFSET_SCHEMA),
    )


@command("pipeline", "history", "model")
def import_model(ctx: Context):
    """Import a saved k-means pipeline and calibrate its threshold on the transaction history."""
    model = import_kmeans_pipeline(ctx.spark, ctx.args.pipeline)
    save_model(
        ctx.spark,
        model.calibrated(filter_finite_amounts(ctx.rows("history"))),
        ctx.args.model,
    )


@command("history", "outcomes", "test_from", "model")
def train_classifier(ctx: Context):
    """Train a fraud classifier on confirmed outcomes, for use with the detect command."""
    input_dfs = (ctx.rows("history"), ctx.rows("outcomes"))
    test_from = ctx.args.test_from.replace(tzinfo=timezone.utc)
    return supervision.train_fraud_classifier(
        ctx.spark, *input_dfs, test_from, ctx.args.model
    )


@command(
    "topic", "model", "table", "quarantine", "checkpoint", "--start", *TRIGGER_OPTIONS
)
def score(ctx: Context):
    """Score the transaction stream with a saved model and write all scores."""
    options = {"scores": ctx.table(), "start": ctx.args.start} | ctx.stream_options
    return run_detector(ctx.spark, ctx.topic, ctx.args.model, ctx.quarantine, **options)


@command(
    "history",
    "outcomes",
    "topic",
    "model",
    "table",
    "quarantine",
    "checkpoint",
    "candidates",
)
def promote(ctx: Context):
    """Save the candidate model that best separates confirmed frauds, and run it on the topic."""
    candidates = [load_model(ctx.spark, path) for path in ctx.args.candidates]
    outputs = (
        ctx.args.model,
        ctx.table(schema=RESULT_SCHEMA),
        ctx.quarantine,
        ctx.args.checkpoint,
    )
    return supervision.promote_detector(
        candidates, ctx.rows("history"), ctx.rows("outcomes"), ctx.topic, *outputs
    )


@command("database", "cards", "index")
def build_index(ctx: Context):
    """Build an embedding index from a database's table descriptions and the catalogue cards."""
    build_table_index(
        ctx.database.read_all(ctx.spark),
        ctx.rows("cards"),
        ctx.table("index", INDEX_SCHEMA),
    )


@command("questions", "index", "table")
def answer(ctx: Context):
    """Report the nearest tables, generated SQL and natural-language answer for each question."""
    return answers.answer_questions(
        ctx.rows("questions"), ctx.rows("index"), ctx.rows("table")
    )


@command("table", "question")
def ask(ctx: Context):
    """Report the stored transactions that match a question, along with the generated SQL."""
    question_df = create_dataframe(
        ctx.spark, [(1, ctx.args.question)], "question_id bigint, question string"
    )
    return answers.result_rows(question_df, ctx.rows("table")).drop("question_id")


@command("table", "statement")
def sql(ctx: Context):
    """Run a SQL statement against a table and report the result."""
    return run_sql(ctx.spark, ctx.args.statement, {"stored_txns": ctx.rows("table")})


@command("plan", "tables")
def query(ctx: Context):
    """Run a predefined query and report the result."""
    return pkgutil.resolve_name(f"txnsieve.plans.{ctx.args.plan}")(
        ctx.spark, ctx.args.tables
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = argparse.ArgumentParser(prog="txnsieve", description=__doc__)
    parser.add_argument(
        "--connections", help="a JSON file with options for kafka and jdbc"
    )
    parser.add_argument(
        "--output",
        help="a table for the whole report; without it, the first rows are shown",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (handler, arg_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job, then await its streaming query, or write or show its report."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("txnsieve").setLevel(logging.INFO)
    ctx = Context(spark or build_session(f"txnsieve {args.command.__name__}"), args)
    result = args.command(ctx)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None and args.output:
        ctx.table("output").append(result)
    elif result is not None:
        result.show(truncate=False)
