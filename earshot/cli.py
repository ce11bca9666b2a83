"""Build, evaluate and serve artist recommenders on Spark."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields

from pyspark.sql import DataFrame, SparkSession

from earshot import queries
from earshot.jobs import ingest, repair, training, workflows
from earshot.operators.model import Settings
from earshot.operators.recommendations import DEFAULT_LENGTH
from earshot.operators.sampling import DEFAULT_SEED
from earshot.queries import inputs
from earshot.session import build_session
from earshot.sources.published import PublishedTable

Arguments = argparse.Namespace


def load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load a dump's three text files into typed tables and account for every line."""
    if args.repair:
        return repair.load_with_repair(spark, args.dump, args.tables).orderBy(
            "attempt", "source"
        )
    return ingest.load_dataset(spark, args.dump, args.tables, strict=not args.lenient)


def top_artists(spark: SparkSession, args: Arguments) -> DataFrame:
    """Name a dump's most played artists."""
    top = workflows.get_top_artists_with_names(
        spark, args.dump, args.count, **_error_handling_options(args)
    )
    return top.orderBy("position")


def recommend(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train on a dump and name one user's best artists."""
    return workflows.recommend_with_names(
        spark,
        args.dump,
        args.user,
        args.count,
        _settings(args),
        **_error_handling_options(args),
    ).orderBy("position")


def inspect_user(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train on a dump and show one user's history beside the best scores."""
    return workflows.inspect_user(
        spark,
        args.dump,
        args.user,
        args.count,
        _settings(args),
        **_error_handling_options(args),
    ).orderBy("section", "position", "artist_id")


def evaluate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare the popularity baseline with eight models on a held-out tenth of a dump."""
    results = workflows.evaluate_models(
        spark, args.dump, args.seed, **_error_handling_options(args)
    )
    return results.orderBy("position")


def train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train on the stored plays and publish the model."""
    plays = inputs.load_canonical_plays(spark, args.data)
    return training.train_and_save(
        plays, PublishedTable(spark, args.model), _settings(args)
    )


def publish_lists(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish every user's best unheard artists from a published model."""
    model, _ = training.load_model(PublishedTable(spark, args.model))
    plays = inputs.load_canonical_plays(spark, args.data)
    return training.publish_unheard(
        model, plays, PublishedTable(spark, args.lists), args.count
    )


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made query on the stored tables."""
    place = {"folder": args.folder} if args.folder else {}
    return args.function(spark, args.data, **place)


def show(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read a published table."""
    return PublishedTable(spark, args.table).read()


def build_parser() -> argparse.ArgumentParser:
    common, dump, user, count, data = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    common.add_argument(
        "--output", help="write the result to this new folder, as Parquet"
    )
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="override a Spark setting",
    )
    dump.add_argument("dump", help="folder with the three text files")
    dump.add_argument(
        "--quarantine", help="set malformed lines aside here instead of failing"
    )
    user.add_argument("--user", type=int, required=True)
    count.add_argument(
        "--count", type=int, default=DEFAULT_LENGTH, help="length of a list"
    )
    data.add_argument("data", help="folder with the stored Parquet tables")

    parser = argparse.ArgumentParser(prog="earshot", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        sub = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents
        )
        sub.set_defaults(run=run)
        return sub

    loading = command(load, common)
    loading.add_argument("dump", help="folder with the three text files")
    loading.add_argument("tables", help="folder for the typed tables")
    modes = loading.add_mutually_exclusive_group()
    modes.add_argument(
        "--lenient", action="store_true", help="set malformed lines aside"
    )
    modes.add_argument(
        "--repair", action="store_true", help="load strictly, then without them"
    )
    command(top_artists, common, dump, count)
    _add_settings_arguments(command(recommend, common, dump, user, count), Settings())
    _add_settings_arguments(
        command(inspect_user, common, dump, user, count), workflows.INSPECTION_SETTINGS
    )
    command(evaluate, common, dump).add_argument(
        "--seed", type=int, default=DEFAULT_SEED
    )

    fitting = command(train, common, data)
    fitting.add_argument("model", help="folder to publish the model in")
    _add_settings_arguments(fitting, Settings())
    listing = command(publish_lists, common, data, count)
    listing.add_argument("model", help="folder of a published model")
    listing.add_argument("lists", help="folder to publish the lists in")
    command(show, common).add_argument("table", help="folder of a published table")

    names = command(query).add_subparsers(required=True, metavar="name")
    for name, function in queries.get_available_queries().items():
        purpose = inspect.getdoc(function).splitlines()[0].replace("%", "%%")
        named = names.add_parser(name, help=purpose, parents=[common, data])
        named.set_defaults(function=function, folder=None)
        if "folder" in inspect.signature(function).parameters:
            named.add_argument(
                "--folder", required=True, help="keeps its tables and state"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    settings = dict(setting.split("=", 1) for setting in args.conf)
    result = args.run(build_session(settings=settings), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=60)


def _add_settings_arguments(
    parser: argparse.ArgumentParser, defaults: Settings
) -> None:
    for name, value in asdict(defaults).items():
        option = f"--{name.replace('_', '-')}"
        parser.add_argument(
            option, type=type(value), default=value, help=f"default {value}"
        )


def _settings(args: Arguments) -> Settings:
    return Settings(
        **{field.name: getattr(args, field.name) for field in fields(Settings)}
    )


def _error_handling_options(args: Arguments) -> dict:
    return {"strict": args.quarantine is None, "quarantine": args.quarantine}
