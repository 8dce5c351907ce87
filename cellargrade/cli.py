"""Command-line interface. See ``python -m cellargrade --help``."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from cellargrade.catalog import JOBS
from cellargrade.errors import EmptyInputError
from cellargrade.layout import DELIMITER
from cellargrade.model import MAX_ITER, REG_PARAM
from cellargrade.plans import jobs, recovery
from cellargrade.sources import model_folder, pipeline_folder
from cellargrade.sources.archive import archive_files, archive_landing
from cellargrade.sources.samples import DelimitedFiles
from cellargrade.sources.stored import get_snapshot_folder


def _get_spark_session() -> SparkSession:
    """Get or create a session, using ``spark-submit`` or cluster defaults for master and config."""
    return SparkSession.builder.appName("cellargrade").getOrCreate()


def _build_file_source(args: argparse.Namespace, path: str) -> DelimitedFiles:
    return DelimitedFiles(
        path,
        args.delimiter,
        check_header=args.check_header,
        strict_numbers=args.strict_numbers,
    )


def _train(args: argparse.Namespace) -> None:
    jobs.train(
        _get_spark_session(),
        _build_file_source(args, args.training),
        _build_file_source(args, args.validation),
        args.model,
        reg_param=args.reg_param,
        max_iter=args.max_iter,
        newton=args.newton,
        overwrite=not args.keep_existing,
        as_pipeline=args.as_pipeline,
    )


def _predict(args: argparse.Namespace) -> None:
    jobs.predict(_get_spark_session(), args.model, _build_file_source(args, args.input))


def _score(args: argparse.Namespace) -> None:
    jobs.score_to_table(
        _get_spark_session(),
        args.model,
        _build_file_source(args, args.input),
        args.output,
    )
    print(
        f"Predictions are in {get_snapshot_folder(_get_spark_session(), f'{args.output}/predictions')}"
    )


def _export(args: argparse.Namespace) -> None:
    model = model_folder.load_model(_get_spark_session(), args.model)
    model_folder.export_model(_get_spark_session(), model, args.pipeline)


def _list_versions(args: argparse.Namespace) -> None:
    for index, version in enumerate(
        pipeline_folder.saves(_get_spark_session(), args.pipeline)
    ):
        state = "earlier" if index else "current"
        metadata = (f"{name}={value}" for name, value in version.notes.items())
        print(
            state,
            version.saved_at.isoformat(timespec="seconds"),
            *version.stage_folders,
            *metadata,
        )


def _roll_back(args: argparse.Namespace) -> None:
    model_folder.roll_back(_get_spark_session(), args.pipeline, args.steps)
    _list_versions(args)


def _print_version_metrics(evaluations: list[recovery.VersionEvaluation]) -> None:
    for evaluation in evaluations:
        summary = (
            evaluation.problem or f"F1 {evaluation.f1} on {evaluation.n_rows} rows"
        )
        print(
            f"{evaluation.steps} back",
            evaluation.save.saved_at.isoformat(timespec="seconds"),
            summary,
        )


def _compare_versions(args: argparse.Namespace) -> None:
    evaluations = recovery.evaluate_versions(
        _build_file_source(args, args.input).read(_get_spark_session()), args.pipeline
    )
    best = recovery.select_best_version(evaluations)
    _print_version_metrics(evaluations)
    print(f"The best save lies {best.steps} back")


def _restore_best(args: argparse.Namespace) -> None:
    samples = _build_file_source(args, args.input).read(_get_spark_session())
    evaluations, best = recovery.restore_best_version(
        samples, args.pipeline, min_gain=args.min_gain
    )
    _print_version_metrics(evaluations)
    print(f"Went {best.steps} back" if best.steps else "The current save stays")


def _archive(args: argparse.Namespace) -> None:
    print(
        f"Archived {archive_files(_get_spark_session(), args.input, args.dataset, args.tables)} new files"
    )


def _archive_landing_files(args: argparse.Namespace) -> None:
    print(
        f"Archived {archive_landing(_get_spark_session(), args.landing, args.tables)} new files"
    )


def _run_job(args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    options = (
        {"work_dir": args.work_dir}
        if "work_dir" in inspect.signature(job).parameters
        else {}
    )
    result = job(_get_spark_session(), args.tables, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:<28} {inspect.getdoc(job).splitlines()[0]}")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cellargrade", description="Grade wine samples on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        action,
        description: str,
        *,
        reads_files: bool = False,
        **arguments: str,
    ):
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(action=action)
        for argument, help_text in arguments.items():
            subparser.add_argument(argument, help=help_text)
        if reads_files:
            subparser.add_argument(
                "--delimiter", default=DELIMITER, help="default: %(default)s"
            )
            subparser.add_argument(
                "--check-header", action="store_true", help="fail on other headers"
            )
            subparser.add_argument(
                "--strict-numbers", action="store_true", help="read `1d` as missing"
            )
        return subparser

    files_help = "a delimited file, a folder of them or a glob"
    model_help = "the model's folder"
    tables_help = "the folder of Parquet tables"

    train_parser = add_command(
        "train",
        _train,
        "fit a model, report its validation F1 and save it",
        reads_files=True,
        training=files_help,
        validation=files_help,
        model=model_help,
    )
    train_parser.add_argument(
        "--reg-param", type=float, default=REG_PARAM, help="default: %(default)s"
    )
    train_parser.add_argument(
        "--max-iter", type=int, default=MAX_ITER, help="default: %(default)s"
    )
    train_parser.add_argument(
        "--keep-existing", action="store_true", help="fail if a model is there"
    )
    train_parser.add_argument(
        "--as-pipeline", action="store_true", help="save in MLlib's format"
    )
    train_parser.add_argument(
        "--newton", action="store_true", help="fit in fewer passes than MLlib"
    )

    description = "report a saved model's F1 on labelled files"
    add_command(
        "predict",
        _predict,
        description,
        reads_files=True,
        model=model_help,
        input=files_help,
    )

    description, output_help = (
        "predict every scorable line",
        "gets the Parquet table `predictions`",
    )
    add_command(
        "score",
        _score,
        description,
        reads_files=True,
        model=model_help,
        input=files_help,
        output=output_help,
    )

    description, pipeline_help = (
        "save a model for programs that have only MLlib",
        "the pipeline's folder",
    )
    add_command(
        "export", _export, description, model=model_help, pipeline=pipeline_help
    )
    add_command(
        "saves",
        _list_versions,
        "list a pipeline's saves, newest first",
        pipeline=pipeline_help,
    )
    rollback_parser = add_command(
        "roll-back",
        _roll_back,
        "undo the last saves of a pipeline",
        pipeline=pipeline_help,
    )
    step_choices, help_text = (
        range(1, pipeline_folder.REMEMBERED_SAVES + 1),
        "how many; default: 1",
    )
    rollback_parser.add_argument(
        "--steps",
        type=int,
        default=1,
        choices=step_choices,
        metavar="N",
        help=help_text,
    )

    description = "report the F1 of each of a pipeline's saves on labelled files"
    shared_args = {"pipeline": pipeline_help, "input": files_help}
    add_command(
        "compare-saves", _compare_versions, description, reads_files=True, **shared_args
    )
    description, help_text = (
        "go back to the save of best F1",
        "prefer a newer save within this much F1",
    )
    restore_parser = add_command(
        "restore-best", _restore_best, description, reads_files=True, **shared_args
    )
    restore_parser.add_argument("--min-gain", type=float, default=0.0, help=help_text)

    description, dataset_help = (
        "add delivered files to the archive",
        "training, validation or scoring",
    )
    add_command(
        "archive",
        _archive,
        description,
        input=files_help,
        dataset=dataset_help,
        tables=tables_help,
    )

    description, landing_help = (
        "add noted files to the archive",
        "a folder of drops of notes and files",
    )
    add_command(
        "archive-drops",
        _archive_landing_files,
        description,
        landing=landing_help,
        tables=tables_help,
    )

    run_parser = add_command("run", _run_job, "run a named job on the tables")
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="a name that `list` prints"
    )
    run_parser.add_argument("tables", help=tables_help)
    run_parser.add_argument(
        "--work-dir", help="where a job that writes keeps its output and progress"
    )
    run_parser.add_argument(
        "--output", help="write the result to this new Parquet table"
    )

    add_command("list", _list_jobs, "list the named jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. On invalid input, print a one-line error and return 1."""
    args = _parser().parse_args(argv)
    try:
        args.action(args)
    except (EmptyInputError, FileNotFoundError, FileExistsError) as error:
        print(f"cellargrade: {error}", file=sys.stderr)
        return 1
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise
        print(f"cellargrade: {error.getMessage()}", file=sys.stderr)
        return 1
    return 0
