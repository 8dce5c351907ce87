"""Command-line interface for tokenized releases. See ``python -m cellargrade.llm --help``."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from cellargrade.llm import release
from cellargrade.llm.rows import Scratch, materialize_at


def _release(spark: SparkSession, args: argparse.Namespace) -> int:
    docs = spark.read.parquet(args.docs)
    infill_options = {"percent": args.percent, "seed": args.seed}
    summary = release.write_release(
        docs, args.release, args.ranks, args.group, **infill_options
    )
    print(
        f"Released {summary.n_rows} rows of {summary.n_tokens} tokens under the root {summary.root}"
    )
    return 0


def _verify(spark: SparkSession, args: argparse.Namespace) -> int:
    with Scratch(spark) as scratch:
        errors_df = release.find_integrity_errors(spark, args.release, args.root)
        errors_df = (
            materialize_at(errors_df, args.output)
            if args.output
            else scratch.stored(errors_df)
        )
        if n_errors := errors_df.count():
            errors_df.show(truncate=False)
    print(f"Found {n_errors} faults")
    return int(n_errors > 0)


def _restore(spark: SparkSession, args: argparse.Namespace) -> int:
    texts_df = materialize_at(
        release.read_texts(spark, args.release, args.ranks), args.output
    )
    n_failed = texts_df.filter("text IS NULL").count()
    print(f"Restored {texts_df.count() - n_failed} texts, and failed on {n_failed}")
    return int(n_failed > 0)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cellargrade.llm", description="Release a corpus as tokens."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, action, description: str, **arguments: str):
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(action=action)
        for argument, help_text in arguments.items():
            subparser.add_argument(argument, help=help_text)
        return subparser

    release_help = "the release's folder"
    ranks_help = "a tiktoken rank file"

    description, docs_help = (
        "encode a corpus and print its root",
        "a Parquet table of doc_id and text",
    )
    release_parser = add_command(
        "release",
        _release,
        description,
        docs=docs_help,
        release=release_help,
        ranks=ranks_help,
    )
    release_parser.add_argument(
        "--group", help="a column whose values get a subtree each"
    )
    help_text = "the share of texts to rearrange for infilling; default: %(default)s"
    release_parser.add_argument(
        "--percent",
        type=int,
        default=50,
        choices=range(101),
        metavar="N",
        help=help_text,
    )
    release_parser.add_argument(
        "--seed", type=int, default=42, help="default: %(default)s"
    )

    description, root_help = (
        "list what was changed in a copy",
        "the root, from a source that you trust",
    )
    verify_parser = add_command(
        "verify", _verify, description, release=release_help, root=root_help
    )
    verify_parser.add_argument(
        "--output", help="write all faults to this new Parquet table"
    )

    description, output_help = "decode a release into its texts", "a new Parquet table"
    add_command(
        "restore",
        _restore,
        description,
        release=release_help,
        ranks=ranks_help,
        output=output_help,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return 1 on integrity errors, decoding failures or invalid input."""
    args = _parser().parse_args(argv)
    try:
        return args.action(
            SparkSession.builder.appName("cellargrade.llm").getOrCreate(), args
        )
    except (
        release.ReleaseError,
        FileNotFoundError,
        FileExistsError,
        AnalysisException,
    ) as error:
        print(f"cellargrade.llm: {str(error).splitlines()[0]}", file=sys.stderr)
        return 1
