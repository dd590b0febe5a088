"""Command-line interface. Run ``python -m topicmill``, or pass this file to spark-submit."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from topicmill import queries
from topicmill.functions.text import DEFAULT_SEED, NUM_FEATURES
from topicmill.operators.directions import NotConverged
from topicmill.operators.estimators import ModelTooLarge
from topicmill.operators.report import flatten_report
from topicmill.operators.seeding import TooFewVectors
from topicmill.plans.clustering import Mode, Run, cluster_files
from topicmill.plans.preparation import export_to_corpus
from topicmill.plans.resumable import StateMismatch
from topicmill.session import get_session
from topicmill.sources.sinks import write_table


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules in ``topicmill.queries``, keyed by name."""
    module_names = (module.name for module in pkgutil.iter_modules(queries.__path__))
    modules = [
        importlib.import_module(f"{queries.__name__}.{name}")
        for name in module_names
        if name != "inputs" and not name.endswith("_sql")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="topicmill", description="Group large text collections by topic."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with that many cores",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    prepare_parser = subparsers.add_parser(
        "prepare", help="turn JSON-lines reviews into corpus files"
    )
    prepare_parser.add_argument(
        "export", help="file or folder of JSON lines with a text field"
    )
    prepare_parser.add_argument("corpus", help="folder for the corpus files")
    prepare_parser.add_argument("quarantine", help="folder for malformed lines")
    prepare_parser.set_defaults(action=_prepare)

    cluster_parser = subparsers.add_parser(
        "cluster", help="cluster corpus files and write a JSON report"
    )
    cluster_parser.add_argument(
        "input", help="file or folder with one document per line"
    )
    cluster_parser.add_argument(
        "mode",
        choices=[mode.value for mode in Mode],
        help="W: Lloyd on word counts, T: Lloyd on TF-IDF, K: k-means||, B: bisecting k-means",
    )
    cluster_parser.add_argument("clusters", type=int)
    cluster_parser.add_argument("iterations", type=int)
    cluster_parser.add_argument("report", help="path of the JSON report")
    cluster_parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    cluster_parser.add_argument(
        "--num-features",
        type=int,
        default=NUM_FEATURES,
        help="size of the hashed word space",
    )
    cluster_parser.set_defaults(action=_cluster)

    run_parser = subparsers.add_parser(
        "run", help="run a named job on a folder of the standard tables"
    )
    run_parser.add_argument(
        "job",
        choices=sorted(discover_jobs()),
        metavar="job",
        help="see the list command",
    )
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output", help="folder for the files and state that the job itself writes"
    )
    run_parser.add_argument(
        "--result", help="folder to store the job's result in, as Parquet"
    )
    run_parser.set_defaults(action=_run)

    subparsers.add_parser("list", help="list the named jobs")
    return parser


def _prepare(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return export_to_corpus(spark, options.export, options.corpus, options.quarantine)


def _cluster(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    run_args = (options.mode, options.clusters, options.iterations)
    return flatten_report(
        cluster_files(
            spark,
            options.input,
            *run_args,
            options.report,
            options.seed,
            options.num_features,
        )
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job_kwargs = {"output": options.output} if options.output else {}
    result = discover_jobs()[options.job](spark, options.data_dir, **job_kwargs)
    return write_table(result, options.result) if options.result else result


def _validate_options(options: argparse.Namespace) -> None:
    """Validate the arguments before starting Spark."""
    if options.command == "cluster":
        Run(Mode(options.mode), options.clusters, options.iterations)
    if options.command == "run" and options.output:
        if "output" not in inspect.signature(discover_jobs()[options.job]).parameters:
            raise ValueError(
                f"{options.job} writes no files of its own; use --result to store its result"
            )


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return
    try:
        _validate_options(options)
    except ValueError as exc:
        parser.error(str(exc))
    try:
        options.action(get_session(options.local), options).show(truncate=120)
    except (
        AnalysisException,
        FileExistsError,
        ModelTooLarge,
        NotConverged,
        StateMismatch,
        TooFewVectors,
    ) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")


if __name__ == "__main__":
    main()
