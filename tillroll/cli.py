"""Command-line interface: ``python -m tillroll <command>``."""

import argparse
import inspect
import pkgutil
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillroll import plans
from tillroll.jobs import serving
from tillroll.jobs.ingest import Models, archive_uploads, ingest
from tillroll.jobs.upkeep import compact_by_month
from tillroll.models.codec import codec_installed, pillow_converter
from tillroll.models.hosted import hosted_categorizer, hosted_extractor
from tillroll.operators.images import IDENTITY_CONVERTER
from tillroll.operators.tickets import MESSAGE_KEY, to_messages
from tillroll.session import create_session
from tillroll.sources.images import scan_images
from tillroll.sources.layers import read_silver
from tillroll.sources.topics import FolderTopic, KafkaTopic, Topic
from tillroll.streaming import layers
from tillroll.streaming.queries import await_all
from tillroll.streaming.uploads import UploadIngest


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the requested command, or list the available plans if none is given."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command is None:
        for name, plan in plans.catalog().items():
            print(f"{name}: {inspect.getdoc(plan).splitlines()[0]}")
    else:
        arguments.command(spark or create_session(), arguments)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a plan over a data folder."""
    plan = plans.catalog()[arguments.plan]
    writes_tables = "out_dir" in inspect.signature(plan).parameters
    if arguments.out_dir and not writes_tables:
        raise SystemExit(f"{arguments.plan} keeps no tables; use --save for its result")
    options = {"out_dir": arguments.out_dir} if writes_tables else {}
    result = plan(spark, arguments.data_dir, **options)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(truncate=40)


def _ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Archive a folder of receipt images, and publish the new ones as tickets."""
    models = _build_models(arguments)
    uploads = scan_images(spark, arguments.images)
    archive_uploads(uploads, arguments.tables)
    statuses = ingest(
        uploads,
        arguments.tables,
        _build_topic(arguments),
        models,
        arguments.key or None,
    )
    statuses.groupBy("status").count().show()


def _watch(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish tickets as images arrive in a folder, reading each distinct file only once."""
    models = _build_models(arguments)
    uploads = scan_images(spark, arguments.images, streaming=True)
    interval = None if arguments.once else arguments.every
    job = UploadIngest(spark, arguments.tables)
    await_all(
        job.start(
            uploads, models, interval, _build_topic(arguments), arguments.key or None
        )
    )


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Send the stored tickets to the topic again."""
    silver = read_silver(spark, arguments.silver)
    _build_topic(arguments).publish(to_messages(silver, arguments.key or None))


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Feed the silver and gold tables from the topic."""
    intervals = (
        (None, None)
        if arguments.once
        else (arguments.silver_every, arguments.gold_every)
    )
    messages = _build_topic(arguments).subscribe(spark)
    layers.process_tickets(
        messages,
        arguments.silver,
        arguments.gold,
        *intervals,
        arguments.mode,
        arguments.bronze,
    )


def _dashboard(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Refresh the dashboard's tables from silver."""
    serving.refresh_dashboard(
        spark, arguments.silver, arguments.out_dir, arguments.month
    )


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write a copy of silver with few files per printed month."""
    compact_by_month(
        read_silver(spark, arguments.silver), arguments.out_dir, arguments.nested
    )


def _export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Export silver or gold as JSON records."""
    export_layer = (
        serving.list_silver if arguments.layer == "silver" else serving.list_gold
    )
    export_layer(spark, arguments.table, arguments.out_dir)


def _build_models(arguments: argparse.Namespace) -> Models:
    if not arguments.no_convert and not codec_installed():
        raise SystemExit(
            "converting needs the images extra; install it, or pass --no-convert"
        )
    connect = pkgutil.resolve_name(arguments.connect)
    return Models(
        converter=IDENTITY_CONVERTER if arguments.no_convert else pillow_converter(),
        extractor=hosted_extractor(connect, arguments.threads),
        categorizer=hosted_categorizer(connect, arguments.threads),
    )


def _build_topic(arguments: argparse.Namespace) -> Topic:
    if arguments.kafka:
        return KafkaTopic(arguments.kafka, arguments.topic)
    return FolderTopic(arguments.topic)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillroll", description="Without a command, list the plans."
    )
    parser.set_defaults(command=None)
    subparsers = parser.add_subparsers()

    topic_parser, key_parser, images_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    topic_parser.add_argument(
        "--topic", required=True, help="a folder, or a Kafka topic's name"
    )
    topic_parser.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka's bootstrap servers"
    )
    key_parser.add_argument(
        "--key", default=MESSAGE_KEY, help="message key; empty for none"
    )
    images_parser.add_argument("images")
    images_parser.add_argument(
        "--tables", required=True, help="this job's own folder for its tables"
    )
    images_parser.add_argument(
        "--connect", required=True, metavar="MODULE:FUNCTION", help="the model"
    )
    images_parser.add_argument(
        "--threads", type=int, default=4, help="model calls in flight per task"
    )
    images_parser.add_argument(
        "--no-convert", action="store_true", help="send HEIC and WEBP as they are"
    )

    def add_command(
        name: str, command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    subparser = add_command("run", _run)
    subparser.add_argument("plan", choices=plans.catalog(), metavar="plan")
    subparser.add_argument("data_dir")
    subparser.add_argument(
        "--out-dir", metavar="FOLDER", help="where the plan keeps its tables"
    )
    subparser.add_argument(
        "--save", metavar="FOLDER", help="write the result instead of showing it"
    )

    add_command("ingest", _ingest, images_parser, topic_parser, key_parser)

    subparser = add_command("watch", _watch, images_parser, topic_parser, key_parser)
    subparser.add_argument("--every", default="1 minute")
    subparser.add_argument(
        "--once", action="store_true", help="stop when no new image is left"
    )

    subparser = add_command("publish", _publish, topic_parser, key_parser)
    subparser.add_argument("silver")

    subparser = add_command("stream", _stream, topic_parser)
    subparser.add_argument("--silver", required=True)
    subparser.add_argument("--gold", required=True)
    subparser.add_argument("--bronze", help="also keep the raw messages in this table")
    subparser.add_argument(
        "--mode", choices=("cumulative", "latest"), default="cumulative"
    )
    subparser.add_argument("--silver-every", default=layers.SILVER_INTERVAL)
    subparser.add_argument("--gold-every", default=layers.GOLD_INTERVAL)
    subparser.add_argument(
        "--once", action="store_true", help="stop when the topic is drained"
    )

    subparser = add_command("dashboard", _dashboard)
    subparser.add_argument("silver")
    subparser.add_argument("out_dir")
    subparser.add_argument(
        "--month", action="append", metavar="YYYY-MM", help="may be repeated"
    )

    subparser = add_command("compact", _compact)
    subparser.add_argument("silver")
    subparser.add_argument("out_dir")
    subparser.add_argument(
        "--nested", action="store_true", help="store lists as columns, not JSON"
    )

    subparser = add_command("export", _export)
    subparser.add_argument("layer", choices=("silver", "gold"))
    subparser.add_argument("table")
    subparser.add_argument("out_dir")
    return parser
