"""Tests for parsing, archiving and exporting delimited files. Malformed lines are synthetic."""

import os
from dataclasses import replace
from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellargrade import WINE, Layout
from cellargrade.frames import create_small_df
from cellargrade.operators.cleaning import drop_incomplete, keep_finite
from cellargrade.operators.parsing import parse_by_position
from cellargrade.plans import ingest, ingest_sql, jobs
from cellargrade.plans.inputs import read_labelled
from cellargrade.sources import archive, export
from cellargrade.sources.samples import ArchivedFiles, DelimitedFiles
from cellargrade.sources.tables import SCHEMAS, read_table
from cellargrade.sources.stored import get_snapshot_folder
from tests import awkward_tables, brute_force, builders
from tests.builders import INF, NAN
from tests.compare import assert_matches_sql, assert_same_rows

TWO_FEATURE_LAYOUT = Layout(("a", "b.c d"), "y", max_grade=5)

EXPECTED_VALUES_BY_LINE = {
    "1;2;3": (1.0, 2.0, 3.0),
    "2;;3": (2.0, None, 3.0),
    "3;x;3": (3.0, None, 3.0),
    "4;2": (4.0, 2.0, None),
    "5;2;3;9": (5.0, 2.0, 3.0),
    "6;NaN;3": (6.0, NAN, 3.0),
    "7;Inf;3": (7.0, INF, 3.0),
    "8; 2 ;3": (8.0, 2.0, 3.0),
    "9;2,5;3": (9.0, None, 3.0),
    '10;"2";3\r': (10.0, 2.0, 3.0),
    "11;1e2;3": (11.0, 100.0, 3.0),
    '12;"a;b";-1': (12.0, None, -1.0),
    "13;nan;3.5": (13.0, None, 3.5),
}


def parse_lines(spark, lines, layout=WINE, delimiter=";"):
    lines_df = create_small_df(spark, [(line,) for line in lines], "line_text string")
    return parse_by_position(lines_df, layout, delimiter).drop("line_text")


def test_line_parser_and_file_reader_apply_same_rules(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\n \n" + "\n\n".join(["a;b;y", *EXPECTED_VALUES_BY_LINE]), newline=""
    )
    file_df = DelimitedFiles(str(tmp_path), layout=TWO_FEATURE_LAYOUT).read(spark)
    for df in (
        file_df,
        parse_lines(spark, EXPECTED_VALUES_BY_LINE, TWO_FEATURE_LAYOUT),
    ):
        assert df.dtypes == [("a", "double"), ("b_c_d", "double"), ("label", "double")]
        assert_same_rows(df.collect(), EXPECTED_VALUES_BY_LINE.values())

    complete = drop_incomplete(file_df, TWO_FEATURE_LAYOUT.columns).collect()
    scorable = keep_finite(file_df, TWO_FEATURE_LAYOUT.features).collect()
    assert sorted(row.a for row in complete) == [1, 5, 7, 8, 10, 11]
    assert sorted(row.a for row in scorable) == [1, 4, 5, 8, 10, 11]


def test_strict_number_parsing_matches_archive_parser(spark, tmp_path):
    java_only = ["1d", "2.5F", "0x1p3", "Infinity", "-Infinity", "+NaN", "\f4"]
    edge_cases = [
        "+7.",
        ".5",
        "1.2E+01",
        "1e999",
        " Inf",
        "-Inf\t",
        '" 3 "',
        "+Inf",
        "inf",
        "٣",
        "1e",
    ]
    lines = [
        *EXPECTED_VALUES_BY_LINE,
        *(f"-1;{field};3" for field in java_only),
        *(f"0;{x};3" for x in edge_cases),
    ]
    (tmp_path / "a.csv").write_text(
        "\n".join(["a;b.c d;y", *lines]), "utf-8", newline=""
    )

    lenient_source = DelimitedFiles(
        str(tmp_path), layout=TWO_FEATURE_LAYOUT, check_header=True
    )
    strict_df = replace(lenient_source, strict_numbers=True).read(spark)
    assert strict_df.dtypes == lenient_source.read(spark).dtypes
    assert_same_rows(
        strict_df.collect(), parse_lines(spark, lines, TWO_FEATURE_LAYOUT).collect()
    )
    is_misparsed = "a = -1 AND b_c_d IS NOT NULL"
    assert [
        df.filter(is_misparsed).count()
        for df in (lenient_source.read(spark), strict_df)
    ] == [7, 0]


def test_edge_case_lines_match_reference_parser(spark):
    lines = [line for line in awkward_tables.make_edge_case_lines() if len(line) < 1000]
    assert_same_rows(
        parse_lines(spark, lines).collect(), map(brute_force.numbers, lines)
    )


FUZZ_TOKENS = [*'";;;,\t \r.eE+-x$\\|', "7", "25", '""', "NaN", "Inf"]


@pytest.mark.parametrize("delimiter", [";", "\t", "|", "$"])
@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(random=st.randoms(use_true_random=True))
def test_random_lines_match_reference_parser(spark, delimiter, random):
    lines = [
        "".join(random.choices(FUZZ_TOKENS, k=random.randrange(25)))
        for _ in range(1500)
    ]
    lines = [line.replace(";", delimiter) for line in lines]
    expected = [brute_force.numbers(line, delimiter) for line in lines]
    assert_same_rows(parse_lines(spark, lines, delimiter=delimiter).collect(), expected)


@pytest.mark.parametrize("delimiter", ["", ";;", ".", "7", '"'])
def test_rejects_invalid_delimiter(spark, delimiter):
    with pytest.raises(ValueError):
        parse_lines(spark, ["1"], delimiter=delimiter)


def test_columns_map_by_position_unless_header_is_checked(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b.c d;a;y\n1;2;3\n")
    assert DelimitedFiles(str(tmp_path), layout=TWO_FEATURE_LAYOUT).read(
        spark
    ).collect() == [(1, 2, 3)]
    with pytest.raises(Exception, match="header does not conform"):
        DelimitedFiles(
            str(tmp_path), layout=TWO_FEATURE_LAYOUT, check_header=True
        ).read(spark).collect()


def test_first_line_is_always_treated_as_header(spark, tmp_path):
    (tmp_path / "bare.csv").write_text("1;2;3\n4;5;0\n")
    assert DelimitedFiles(str(tmp_path), layout=TWO_FEATURE_LAYOUT).read(
        spark
    ).collect() == [(4, 5, 0)]


def test_delimited_and_archived_files_return_same_rows(spark, medium, tmp_path):
    lines_by_file = {
        file["file_id"]: [] for file in brute_force.read_rows(medium, "sample_files")
    }
    for row in sorted(
        brute_force.read_rows(medium, "sample_lines"), key=lambda row: row["line_no"]
    ):
        lines_by_file.get(row["file_id"], []).append(row["line_text"] + "\n")
    for file_id, lines in lines_by_file.items():
        (tmp_path / f"{file_id}.csv").write_text(
            "".join(lines), encoding="utf-8", newline=""
        )

    archived_df = ArchivedFiles(medium).read(spark).select(*WINE.columns)
    assert_same_rows(
        DelimitedFiles(str(tmp_path)).read(spark).collect(), archived_df.collect()
    )


def test_archive_assigns_line_numbers_across_input_splits(
    spark, tmp_path, settings, monkeypatch
):
    monkeypatch.setattr(archive, "WHOLE_FILE_BYTES", 100)
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "900",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    contents = {
        "big cuvée+1%.csv": [f"line {n}\r" if n % 5 else "" for n in range(900)]
        + ["x" * 3000],
        "small.csv": ["one", "two"],
    }
    for name, lines in contents.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n", newline="")
        mtime = datetime(2025, 3, 9, 2, 30, tzinfo=timezone.utc).timestamp()
        os.utime(tmp_path / name, (mtime, mtime))

    files_df, lines_df = archive.read_deliveries(spark, str(tmp_path), "scoring")
    assert {row.delivered_at for row in files_df.collect()} == {
        datetime(2025, 3, 9, 2, 30)
    }
    assert_same_rows(
        files_df.join(lines_df, "file_id")
        .select("file_name", "line_no", "line_text")
        .collect(),
        [
            (name, *line)
            for name, texts in contents.items()
            for line in enumerate(texts, 1)
        ],
    )


def test_archive_rerun_appends_only_missing_rows(spark, tmp_path):
    landing = tmp_path / "landing"
    tables = str(tmp_path / "tables")
    builders.write_file(landing / "a.csv", builders.make_measurements(5))
    assert archive.archive_files(spark, str(landing), "scoring", tables) == 1

    # Simulate a run that crashed after writing only some of the second file's lines.
    second_path = builders.write_file(landing / "b.csv", builders.make_measurements(7))
    partial_df = archive.read_deliveries(spark, second_path, "scoring")[1].filter(
        "line_no < 4"
    )
    partial_df.write.mode("append").parquet(f"{tables}/sample_lines.parquet")

    assert archive.archive_files(spark, str(landing), "scoring", tables) == 1
    assert archive.archive_files(spark, str(landing), "scoring", tables) == 0
    file_stats = ingest.row_count_gate(spark, tables).collect()
    assert sorted(row.complete_rows for row in file_stats) == [5, 7]


# Edge-case file contents mapped to the lines the archive should store.
EXPECTED_LINES_BY_CONTENT = {
    "": [],
    "\n": [""],
    "\ufeff": ["\ufeff"],
    "\ufeffhead\r\n1;2\r\n": ["\ufeffhead\r", "1;2\r"],
    "\ufeff\nno line feed at the end": ["\ufeff", "no line feed at the end"],
    'a\rb\f"c\nd"\x85é\u2028\n\n \n': ['a\rb\f"c', 'd"\x85é\u2028', "", " "],
    "same\nsame": ["same", "same"],
}


def create_landing_files(spark, batch_dir, contents):
    """Write a landing batch whose manifest lists each file twice. None marks a pending file."""
    (batch_dir / "files").mkdir(parents=True, exist_ok=True)
    manifest = [
        (n, "scoring", "_a [1].csv", n or None, builders.day(n)) for n in contents
    ] * 2
    create_small_df(spark, manifest, SCHEMAS["sample_files"]).write.parquet(
        f"{batch_dir}/notes", "append"
    )
    for file_id, content in contents.items():
        if content is not None:
            (batch_dir / "files" / f"{file_id}.csv").write_bytes(content.encode())


@pytest.mark.parametrize("whole_file_bytes", [3, 1000])
def test_archive_landing_is_lossless_and_idempotent(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(archive, "WHOLE_FILE_BYTES", whole_file_bytes)
    landing = tmp_path / "landing"
    tables = str(tmp_path / "tables")
    contents = dict(enumerate(EXPECTED_LINES_BY_CONTENT, -2))
    assert archive.archive_landing(spark, str(landing), tables) == 0
    assert archive.read_archived_lines(spark, tables).isEmpty()

    create_landing_files(
        spark, landing / "first", {-2: contents[-2], 1: contents[1], 2: None}
    )
    assert archive.archive_landing(spark, str(landing), tables) == 2
    # Simulate a crash after writing one line of a file not yet registered in sample_files.
    builders.add_rows(
        tables, "sample_lines", [{"file_id": 4, "line_no": 2, "line_text": "same"}]
    )
    create_landing_files(spark, landing / "second", contents)
    assert archive.archive_landing(spark, str(landing), tables) == len(contents) - 2
    assert archive.archive_landing(spark, str(landing), tables) == 0

    expected = [
        (n, "scoring", "_a [1].csv", n or None, *line)
        for n, content in contents.items()
        for line in list(enumerate(EXPECTED_LINES_BY_CONTENT[content], 1))
        or [(None, None)]
    ]
    assert_same_rows(archive.read_archived_lines(spark, tables).collect(), expected)
    files_df = read_table(spark, tables, "sample_files").select(
        "file_id", "delivered_at"
    )
    assert_same_rows(files_df.collect(), [(n, builders.day(n)) for n in contents])


def test_existence_is_checked_only_for_empty_and_late_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archive, "NAMES_PER_PAGE", 2)
    checked_names = []
    original_existing = archive.existing

    def spy_existing(spark, folder, names):
        checked_names.append(sorted(names))
        return original_existing(spark, folder, checked_names[-1])

    monkeypatch.setattr(archive, "existing", spy_existing)
    landing = tmp_path / "landing"
    tables = str(tmp_path / "tables")
    create_landing_files(
        spark, landing / "drop", {1: "a", 2: "", 3: None, 4: "", 5: "b", 6: ""}
    )
    assert archive.archive_landing(spark, str(landing), tables) == 5
    assert archive.archive_landing(spark, str(landing), tables) == 0
    (landing / "drop/files/3.csv").write_text("late")
    assert archive.archive_landing(spark, str(landing), tables) == 1
    assert archive.archive_landing(spark, str(landing), tables) == 0

    assert checked_names == [["2.csv", "3.csv", "4.csv", "6.csv"], ["3.csv"], []]
    lines = (
        archive.read_archived_lines(spark, tables)
        .select("file_id", "line_text")
        .collect()
    )
    assert_same_rows(lines, enumerate(["a", None, "late", None, "b", None], 1))


def test_exported_values_round_trip_exactly_with_both_readers(spark, tmp_path):
    values = [
        None,
        NAN,
        INF,
        -INF,
        -0.0,
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        1e23,
        1e-5,
    ]
    rows = [(value,) * len(WINE.columns) for value in values] * 2
    schema = ", ".join(f"{column} double" for column in WINE.columns)
    export.write_delimited(create_small_df(spark, rows, schema), str(tmp_path / "out"))

    files = [path.read_text().splitlines() for path in (tmp_path / "out").glob("*.csv")]
    assert {lines[0] for lines in files} == {builders.HEADER}
    parsed_df = parse_lines(spark, [line for lines in files for line in lines[1:]])
    for df in (DelimitedFiles(str(tmp_path / "out")).read(spark), parsed_df):
        assert sorted(repr(tuple(row)) for row in df.collect()) == sorted(
            map(repr, rows)
        )


def test_export_replaces_previous_export_atomically(spark, small, awkward, tmp_path):
    with pytest.raises(FileNotFoundError):
        export.get_current_export(spark, str(tmp_path))
    ingest.export_sample_files(spark, small, str(tmp_path))
    previous_export = export.get_current_export(spark, str(tmp_path))

    builders.add_rows(
        tmp_path / "half", "training_samples", builders.make_labelled_samples(3)
    )
    df = read_labelled(spark, str(tmp_path / "half"), "training_samples")
    failing_df = df.withColumn("label", F.raise_error("stopped").cast("double"))
    with pytest.raises(Exception, match="stopped"):
        export.export_datasets(
            spark, {"training": df, "validation": failing_df}, str(tmp_path)
        )
    assert export.get_current_export(spark, str(tmp_path)) == previous_export

    rerun_df = ingest.export_sample_files(spark, awkward, str(tmp_path))
    assert_matches_sql(rerun_df, ingest_sql.LABELLED_SAMPLES_BY_DATASET, awkward)
    current_export = export.get_current_export(spark, str(tmp_path))
    assert (
        jobs.train(spark, *current_export.values(), str(tmp_path / "model")).fitted_rows
        > 0
    )


def test_every_data_line_is_clean_or_quarantined_after_rerun(
    spark, awkward, small, tmp_path
):
    ingest.load_with_quarantine(spark, small, str(tmp_path))
    quarantine_df = ingest.load_with_quarantine(spark, awkward, str(tmp_path))
    clean_df = spark.read.parquet(get_snapshot_folder(spark, f"{tmp_path}/clean"))
    parsed_df = ingest.csv_scan(spark, awkward)

    assert_same_rows(clean_df.collect(), drop_incomplete(parsed_df).collect())
    line_keys = [
        df.select("file_id", "line_no").collect()
        for df in (clean_df, quarantine_df, parsed_df)
    ]
    assert_same_rows(line_keys[0] + line_keys[1], line_keys[2])
