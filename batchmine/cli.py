"""Command-line interface with one subcommand per batch job, plus ``stream`` and ``query``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from batchmine.jobs.book_author_join import JOIN_STRATEGIES, run_book_author_join
from batchmine.jobs.classifier import (
    run_all_stages,
    run_classification,
    run_evaluation,
    run_training,
)
from batchmine.jobs.collocations import run_collocations
from batchmine.jobs.monthly_average import run_monthly_average
from batchmine.jobs.network import run_message_propagation, run_out_degree_distribution
from batchmine.jobs.streams import STREAMS, run_stream
from batchmine.jobs.word_count import run_word_count
from batchmine.plans.workspace import remove_scratch
from batchmine.queries import (
    catalog,
    classifier,
    network,
    propagation,
    temperatures,
    words,
)
from batchmine.session import build_session
from batchmine.sources.filesystem import resolve_save_mode

QUERIES = {
    name: function
    for module in (words, temperatures, catalog, network, propagation, classifier)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def run_query(
    spark: SparkSession,
    name: str,
    tables_path: str,
    output_path: str | None = None,
    overwrite: bool = False,
) -> DataFrame | None:
    """Run a predefined query on a directory of Parquet tables and return the result or save it as Parquet."""
    mode = resolve_save_mode(spark, [tables_path], [output_path], overwrite)
    result = QUERIES[name](spark, tables_path)
    if output_path is None:
        return result
    result.write.mode(mode).parquet(output_path)
    return None


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Options map to job keyword arguments; omitted options use the job's defaults."""
    parser = argparse.ArgumentParser(
        prog="batchmine", description="Batch and streaming analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(job).splitlines()[0]
        command = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        command.set_defaults(job=job)
        for path_arg in path_args:
            command.add_argument(
                f"--{path_arg}", dest=f"{path_arg}_path", required=True, metavar="PATH"
            )
        parameters = inspect.signature(job).parameters
        if "rejects" in parameters:
            command.add_argument(
                "--rejects",
                metavar="PATH",
                help="keep malformed lines here instead of failing",
            )
        if "overwrite" in parameters:
            command.add_argument(
                "--overwrite",
                action="store_true",
                help="replace the output of an earlier run",
            )
        return command

    command = add_command("word-count", run_word_count, "input", "output")
    command.add_argument(
        "--stop-words", nargs="*", metavar="WORD", help="the words to leave out"
    )

    command = add_command("collocations", run_collocations, "input", "output")
    command.add_argument(
        "--minimum-count", type=int, help="how often a pair must occur"
    )

    command = add_command("monthly-average", run_monthly_average, "input", "output")
    command.add_argument(
        "--minimum-quality", type=float, help="the lowest quality that is kept"
    )

    command = add_command(
        "join-books", run_book_author_join, "authors", "books", "output"
    )
    command.add_argument("--strategy", choices=JOIN_STRATEGIES)

    add_command("out-degrees", run_out_degree_distribution, "input", "output")

    command = add_command("propagate", run_message_propagation, "input", "output")
    command.add_argument(
        "--ratio", type=float, help="the share of sources that start the message"
    )
    command.add_argument(
        "--probability", type=float, help="the chance that an edge forwards it"
    )
    command.add_argument(
        "--rounds", type=int, help="the number of hops that it travels"
    )
    command.add_argument("--seed", type=int)

    add_command("train", run_training, "training", "model")
    add_command("classify", run_classification, "model", "test", "result").add_argument(
        "--smoothing", type=float
    )
    add_command("evaluate", run_evaluation, "result")

    command = add_command(
        "train-and-evaluate", run_all_stages, "training", "test", "work"
    )
    command.add_argument("--smoothing", type=float)
    command.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that finished with the same inputs",
    )

    command = add_command("stream", run_stream, "inbox", "store")
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "--using",
        dest="using_path",
        metavar="PATH",
        help="the authors table or the saved model",
    )
    command.add_argument(
        "--interval",
        help="keep running, with a micro-batch every so often, such as '1 minute'",
    )
    command.add_argument("--files-per-batch", type=int)

    command = add_command("query", run_query, "tables")
    command.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s"
    )
    command.add_argument("--output", dest="output_path", metavar="PATH")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    job, spark = options.pop("job"), build_session()
    try:
        result = job(spark, **options)
        if result is not None:
            result.show(truncate=False)
    finally:
        remove_scratch(spark)
