"""Command-line interface: ``python -m spendsort COMMAND ...``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from spendsort.models.text_model import ALGORITHMS
from spendsort.operators.documents import PROFILES, TextProfile
from spendsort.operators.metrics import CLASSIFIERS
from spendsort.operators.steps import FINISHED, INFERENCE, TRAINING
from spendsort.operators.vocabulary import MIN_COUNT
from spendsort.plans.ingestion import DATASET_KINDS, ingest_csv, register_dataset
from spendsort.plans.preparation import Features, prepare_scoring
from spendsort.plans.regression import scale_features, train_regression
from spendsort.plans.reports import MANIFEST, unhandled_changes
from spendsort.plans.scoring import PredictionLog
from spendsort.plans.steps import run_steps
from spendsort.plans.training import MODEL
from spendsort.plans.wide_matrices import (
    MATRIX_PREDICTIONS,
    score_matrix_files,
    train_from_path,
)
from spendsort.queries import (
    classifiers,
    files,
    matrices,
    regression,
    runs,
    scoring,
    streams,
    text,
    versions,
    wide_matrices,
)
from spendsort.session import build_session
from spendsort.sources.delimited import DEFAULT_ENCODING, ENCODINGS
from spendsort.sources.delivered_matrices import header_vocabulary
from spendsort.sources.items import read_items, read_lines
from spendsort.sources.landed import poll_folder, read_files
from spendsort.sources.listing import visible_files
from spendsort.sources.tables import collect_stop_words, stream_files
from spendsort.sources.workspace import Run, Workspace
from spendsort.streaming.folders import POLL_SECONDS, WatchedFolder
from spendsort.streaming.scoring import score_lines
from spendsort.streaming.training import retrain_best


class _StepFailedError(Exception):
    """Raised after a step failure has been logged and reported."""


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.command(spark or build_session(), args)
    except _StepFailedError:
        return 1
    return 0


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Preprocess, then train or predict, and log both steps. Exits with 1 if a step fails."""
    run = Workspace(spark, args.output).start_run()
    if not args.if_changed:
        _run_steps(run, args)
        return
    manifest = f"{args.model_name}_{args.process}_{MANIFEST}"
    with unhandled_changes(
        run, poll_folder(spark, args.input, run.started), manifest
    ) as changes_df:
        if changes_df.isEmpty():
            print(f"Nothing in {args.input} has changed.")
        else:
            _run_steps(run, args)


def _run_steps(run: Run, args: argparse.Namespace) -> None:
    step_results = run_steps(
        run,
        args.process,
        partial(
            read_items if args.process == TRAINING else read_lines,
            run,
            args.input,
            args.encoding,
        ),
        _profile(run.workspace.spark, args),
        model_name=args.model_name,
        algorithms=args.algorithms,
        batch_min_count=args.batch_min_count,
    )
    for step in step_results:
        summary = f"{step.n_rows} rows" if step.status == FINISHED else step.error_text
        print(f"Run {run.id}, {step.step_name}: {step.status} ({summary})")
    if any(step.status != FINISHED for step in step_results):
        raise _StepFailedError
    if args.process == INFERENCE:
        print(f"Predictions: {PredictionLog(run.workspace).latest_folder()}")


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Poll the training/ and scoring/ subdirectories, and retrain on or score new and modified CSV files."""
    watcher = WatchedFolder(
        Workspace(spark, args.output), _profile(spark, args), args.model_name
    )
    watcher.follow(args.input, args.encoding, args.seconds, args.polls)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream Parquet files from a directory for retraining or scoring."""
    workspace = Workspace(spark, args.output)
    if args.process == TRAINING:
        items_df = stream_files(spark, args.input, "labelled_items")
        profile = _profile(spark, args)
        query = retrain_best(
            items_df,
            workspace,
            profile,
            args.model_name,
            args.algorithms,
            args.interval,
        )
    else:
        query = score_lines(
            stream_files(spark, args.input, "scoring_items"),
            workspace,
            args.model_name,
            args.interval,
        )
    query.awaitTermination()


def _train_matrix(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on a wide CSV or Parquet matrix (label in the last column) and save the most accurate classifier."""
    run = Workspace(spark, args.output).start_run()
    imported, model = train_from_path(
        run, args.input, _profile(spark, args), args.algorithms, args.model_name
    )
    print(
        f"Stored {model.tags['Best Model']} ({model.tags['Accuracy']}) as {model.name}, version {model.number}."
    )
    print(
        f"{imported.read('rejects').count()} files or records were set aside in {imported.paths('rejects')[0]}"
    )


def _score_matrix(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score wide CSV or Parquet matrices with the latest model version, matching columns by name."""
    run = Workspace(spark, args.output).start_run()
    score_matrix_files(run, visible_files(spark, args.input), args.model_name)
    log = PredictionLog(run.workspace, MATRIX_PREDICTIONS)
    print(
        f"Predictions: {log.latest_folder()}\n{log.rejects().count()} files or records were set aside."
    )


def _align(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write transaction lines as a matrix aligned to a wide training CSV's schema, and show drift per batch."""
    run = Workspace(spark, args.output).start_run()
    vocabulary = header_vocabulary(visible_files(spark, args.train_input), "file_path")
    features = Features(_profile(spark, args), vocabulary)
    lines = read_lines(run, args.input, args.encoding)
    aligned = prepare_scoring(
        run, lines, features, batch_min_count=args.batch_min_count
    )
    aligned.read("drift").show(truncate=False)
    print(f"Matrix: {aligned.paths('matrix')[0]}")


def _register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register the files under a directory as a new dataset version."""
    run = Workspace(spark, args.output).start_run()
    input_files = (read_files if args.kind == "File" else visible_files)(
        spark, args.input, args.encoding
    )
    version = register_dataset(run, args.name, input_files, args.kind, args.folder)
    print(f"Registered {version.name}, version {version.number}: {version.paths()[0]}")


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest one CSV file of any size as a new dataset version of raw, numbered records."""
    version = ingest_csv(
        Workspace(spark, args.output).start_run(), args.name, args.input, args.encoding
    )
    print(f"Registered {version.name}, version {version.number}: {version.paths()[0]}")
    print(
        f"{version.read('rejects').count()} records were set aside in {version.paths('rejects')[0]}"
    )


def _regress(spark: SparkSession, args: argparse.Namespace) -> None:
    """Scale a Parquet feature table, then fit a linear regression against a label table and save the model."""
    run = Workspace(spark, args.output).start_run()
    scaled = scale_features(run, spark.read.parquet(args.input), args.key)
    score = train_regression(run, scaled, spark.read.parquet(args.target)).score
    print(
        f"R2 {score.r2} and median absolute error {score.median_abs_error} on {score.n_rows} held-out rows"
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a directory containing the standard tables."""
    result_df = args.job(spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in :mod:`spendsort.queries`, keyed by name."""
    return {
        name: query
        for module in (
            classifiers,
            files,
            matrices,
            regression,
            runs,
            scoring,
            streams,
            text,
            versions,
            wide_matrices,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _profile(spark: SparkSession, args: argparse.Namespace) -> TextProfile:
    if args.stop_words:
        return TextProfile.of(
            args.profile, collect_stop_words(spark.read.text(args.stop_words))
        )
    return TextProfile.of(
        args.profile, StopWordsRemover.loadDefaultStopWords("english")
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spendsort")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    path_args = argparse.ArgumentParser(add_help=False)
    path_args.add_argument("--input", required=True, help="the file or folder to read")
    path_args.add_argument(
        "--output", required=True, help="the workspace folder, on shared storage"
    )

    encoding_args = argparse.ArgumentParser(add_help=False)
    encoding_args.add_argument(
        "--encoding", choices=ENCODINGS, default=DEFAULT_ENCODING, help="of CSV input"
    )

    model_args = argparse.ArgumentParser(add_help=False)
    model_args.add_argument("--model-name", default=MODEL)

    text_args = argparse.ArgumentParser(add_help=False)
    text_args.add_argument(
        "--stop-words",
        help="a text file with one word per line (default: Spark's English list)",
    )

    profile_args = argparse.ArgumentParser(add_help=False, parents=[text_args])
    profile_args.add_argument(
        "--profile",
        choices=PROFILES,
        default=PROFILES[0],
        help="how training prepares text",
    )

    fit_args = argparse.ArgumentParser(
        add_help=False, parents=[model_args, profile_args]
    )
    fit_args.add_argument(
        "--algorithms",
        nargs="+",
        choices=ALGORITHMS,
        default=CLASSIFIERS,
        help="those that compete",
    )

    process_args = argparse.ArgumentParser(add_help=False, parents=[fit_args])
    process_args.add_argument("--process", required=True, choices=(TRAINING, INFERENCE))

    batch_args = argparse.ArgumentParser(add_help=False)
    batch_args.add_argument(
        "--batch-min-count",
        type=int,
        default=MIN_COUNT,
        help="1 treats each line on its own",
    )

    run = add_command("run", _run, path_args, process_args, encoding_args, batch_args)
    run.add_argument(
        "--if-changed",
        action="store_true",
        help="only if input files were added or rewritten",
    )

    watch = add_command(
        "watch", _watch, path_args, model_args, text_args, encoding_args
    )
    watch.set_defaults(profile=PROFILES[0])
    watch.add_argument(
        "--seconds",
        type=float,
        default=POLL_SECONDS,
        help="between two polls (default: a minute)",
    )
    watch.add_argument("--polls", type=int, help="stop after so many (default: never)")

    stream = add_command("stream", _stream, path_args, process_args)
    stream.add_argument(
        "--interval",
        help="such as '1 minute' (default: work through what has arrived and stop)",
    )

    add_command("train-matrix", _train_matrix, path_args, fit_args)
    add_command("score-matrix", _score_matrix, path_args, model_args)
    align = add_command(
        "align", _align, path_args, profile_args, encoding_args, batch_args
    )
    align.add_argument(
        "--train-input",
        required=True,
        help="the wide training CSV, or a folder of them",
    )

    register = add_command("register", _register, path_args, encoding_args)
    register.add_argument("--name", required=True)
    register.add_argument("--kind", choices=DATASET_KINDS, required=True)
    register.add_argument(
        "--folder",
        default="",
        help="below the input; training/ and scoring/ have standard columns",
    )

    add_command("ingest", _ingest, path_args, encoding_args).add_argument(
        "--name", required=True
    )

    regress = add_command("regress", _regress, path_args)
    regress.add_argument(
        "--target", required=True, help="a Parquet table with the key and a label"
    )
    regress.add_argument(
        "--key", default="row_id", help="the column that both tables share"
    )

    query_subparsers = add_command("query", _query).add_subparsers(
        required=True, metavar="NAME"
    )
    for name, job in get_builtin_queries().items():
        query = query_subparsers.add_parser(
            name, help=job.__doc__.partition("\n")[0], description=job.__doc__
        )
        query.set_defaults(job=job)
        query.add_argument(
            "--data", required=True, help="the folder that holds the tables"
        )
        query.add_argument(
            "--output",
            help="a new folder for the result as Parquet (default: show the first rows)",
        )
    return parser
