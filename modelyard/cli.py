"""Command-line entry points for file ingestion and cleaning, batch scoring, evaluation, and built-in jobs."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import os
import pkgutil
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from modelyard import plans
from modelyard.evaluation.grading import DEFAULT_THRESHOLDS, METRICS, Thresholds
from modelyard.models.store import ModelStore
from modelyard.plans.uploads.cleaning import ingest_uploads, refine_uploads
from modelyard.serving.files import evaluate_files, score_files
from modelyard.session import build_session
from modelyard.sources.uploads import read_uploads

# The MODELYARD_<NAME> environment variable overrides --<name>, so a scheduler can reconfigure a saved command.
_OVERRIDABLE = {
    "score": ("store", "model", "version", "source", "target"),
    "evaluate": ("store", "model", "version", "dataset"),
}


def main(argv: Sequence[str] | None = None, env: Mapping[str, str] = os.environ) -> int:
    """Run a command and return its exit code."""
    argv = list(sys.argv[1:] if argv is None else argv)
    for name in _OVERRIDABLE.get(argv[0] if argv else "", ()):
        if value := env.get(f"MODELYARD_{name.upper()}"):
            argv.append(f"--{name}={value}")
    options = _build_parser().parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("modelyard").setLevel(logging.INFO)
    try:
        options.command(options)
    except (FileNotFoundError, FileExistsError, LookupError, ValueError) as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1
    return 0


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``modelyard.plans`` that take ``spark`` and ``data_dir`` and return a DataFrame."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            signature = inspect.signature(function)
            is_job = list(signature.parameters)[:2] == [
                "spark",
                "data_dir",
            ] and not name.startswith("_")
            if is_job and signature.return_annotation == "DataFrame":
                jobs[name] = function
    return dict(sorted(jobs.items()))


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _ingest(options: argparse.Namespace) -> None:
    ingest_uploads(read_uploads(_get_spark_session(), options.input), options.output)


def _refine(options: argparse.Namespace) -> None:
    result = refine_uploads(
        _get_spark_session(), options.input, options.output, options.overwrite
    )
    if options.output is None:
        result.table.show()


def _score(options: argparse.Namespace) -> None:
    store = ModelStore(_get_spark_session(), options.store)
    score_files(store, options.model, options.version, options.source, options.target)


def _evaluate(options: argparse.Namespace) -> None:
    store = ModelStore(_get_spark_session(), options.store)
    thresholds = Thresholds(options.metric, options.low, options.mid)
    record = evaluate_files(
        store,
        options.model,
        options.version,
        options.dataset,
        options.positive,
        thresholds,
    )
    print(json.dumps(record.first().asDict()))


def _list(options: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:34} {inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    job = discover_jobs().get(options.job)
    if job is None:
        raise LookupError(f"there is no job {options.job!r}; see the command 'list'")
    if options.store and "store_dir" not in inspect.signature(job).parameters:
        raise ValueError(f"{options.job} does not use a model store")
    result = job(
        _get_spark_session(),
        options.data,
        **({"store_dir": options.store} if options.store else {}),
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="modelyard", description="From raw tables to a graded model, on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        if name in _OVERRIDABLE:
            subparser.add_argument(
                "--store", required=True, help="folder of the model store"
            )
            subparser.add_argument("--model", required=True, help="name of the model")
            subparser.add_argument(
                "--version", type=int, help="version of the model (default: the latest)"
            )
        return subparser

    ingest = add_command(
        "ingest", _ingest, "Load uploaded tumour files into one typed table."
    )
    ingest.add_argument("--input", required=True, help="a CSV file or a folder of them")
    ingest.add_argument(
        "--output",
        required=True,
        help="new folder for the tables 'tumors' and 'rejected_lines'",
    )

    refine = add_command(
        "refine", _refine, "Respell the column names of uploaded tumour files."
    )
    refine.add_argument("--input", required=True, help="a CSV file or a folder of them")
    refine.add_argument(
        "--output", help="folder to write (default: only show the first rows)"
    )
    refine.add_argument(
        "--overwrite", action="store_true", help="replace an existing output"
    )

    score = add_command("score", _score, "Score CSV files with a saved model.")
    score.add_argument("--source", required=True, help="a CSV file or a folder of them")
    score.add_argument(
        "--target", required=True, help="folder for the scored CSV; a rerun replaces it"
    )

    evaluate = add_command(
        "evaluate",
        _evaluate,
        "Grade a saved model on labelled CSV files and record the result.",
    )
    evaluate.add_argument(
        "--dataset", required=True, help="a CSV file or a folder of them"
    )
    evaluate.add_argument(
        "--positive", required=True, help="the class that counts as positive"
    )
    evaluate.add_argument(
        "--metric", choices=list(METRICS), default=DEFAULT_THRESHOLDS.metric
    )
    evaluate.add_argument(
        "--low", type=float, default=DEFAULT_THRESHOLDS.low, help="'poor' up to here"
    )
    evaluate.add_argument(
        "--mid", type=float, default=DEFAULT_THRESHOLDS.mid, help="'good' from here"
    )

    add_command("list", _list, "List the ready-made jobs.")
    run = add_command("run", _run, "Run a ready-made job.")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder of the Parquet tables")
    run.add_argument(
        "--output",
        help="Parquet folder for the result (default: only show the first rows)",
    )
    run.add_argument(
        "--store",
        help="folder of the model store, for jobs that save models or evaluations",
    )
    return parser
