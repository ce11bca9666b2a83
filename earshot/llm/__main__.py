"""Run a ready-made corpus report on a folder of tables."""

import argparse
import inspect
from collections.abc import Sequence

from earshot.llm import queries
from earshot.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="earshot.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for name, report in inspect.getmembers(queries, inspect.isfunction):
        if report.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=report.__doc__.replace("%", "%%")
            )
            subparser.add_argument("data_dir", help="folder with documents.parquet")
            subparser.add_argument(
                "--output", help="write the result to this new folder, as Parquet"
            )
            if "folder" in inspect.signature(report).parameters:
                subparser.add_argument(
                    "--folder", required=True, help="keeps the files it writes"
                )
            subparser.set_defaults(report=report)

    args = vars(parser.parse_args(argv))
    report = args.pop("report")
    output_path = args.pop("output")
    result_df = report(build_session(), **args)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(50, truncate=60)


if __name__ == "__main__":
    main()
