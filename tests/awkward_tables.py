"""A small set of tables full of edge cases. All data, including malformed lines, is synthetic."""

from datetime import datetime, timedelta

from cellargrade import WINE, Model
from tests.builders import (
    HEADER,
    INF,
    NAN,
    add_rows,
    make_archived_file,
    day,
    make_labelled_samples,
    line,
    make_measurements,
    model,
    make_reading,
    make_registry_row,
    make_tasting,
    write_tables,
)

EDGE_CASE_FIELDS = [
    *[
        "",
        " ",
        '""',
        '" "',
        "\t7\t",
        '" 7.5 "',
        ' "7"',
        '"7" ',
        '"7',
        '7"',
        '"7;5"',
        '"7""5"',
    ],
    *[
        "+7.",
        ".5",
        "1.2E+01",
        "1e",
        "1e999",
        "-0",
        ".",
        "-",
        "1.2.3",
        "2,5",
        "7 5",
        "<0.01",
    ],
    *[
        "NaN",
        '"NaN"',
        "nan",
        "Inf",
        " -Inf ",
        "+Inf",
        "inf",
        "Infinity",
        "7d",
        "7f",
        "0x1p3",
    ],
    *["７.２", "−1", "7\u00a0", "7\r", "\x0b7", "n/a"],
]
EDGE_CASE_VALUES = [None, NAN, INF, -INF, 0.0, -3.0, 997.0]
EDGE_CASE_GRADES = [None, NAN, INF, -INF, -1.0, 0.0, 5.5, 10.0, 11.0, 99.0]


def make_edge_case_lines() -> list[str]:
    valid_fields = line(make_measurements(1)[0]).split(";")
    lines = [
        ";".join([*valid_fields[:index], field, *valid_fields[index + 1 :]])
        for field in EDGE_CASE_FIELDS
        for index in (0, 6, 11)
    ]
    valid_line = ";".join(valid_fields)
    remark = '"' + "long; remark " * 3000 + '"'
    return [
        *lines,
        *[
            valid_line,
            valid_line,
            valid_line + "\r",
            valid_line + "\r\r",
            valid_line + ";",
            f"{valid_line};{remark}",
        ],
        *[
            valid_line + ";" * 30_000,
            ";".join(valid_fields[:11]),
            ";".join(valid_fields[:3]),
            ";" * 11,
        ],
        *["", "\r", " \t ", " \t\r", "\r ", "# rinsed", HEADER, ",".join(valid_fields)],
    ]


def _make_files():
    rows = make_measurements(400, seed=1)
    data_lines = [line(row) for row in rows]
    quoted_header = ";".join(f'"{header.upper()} "' for header in WINE.headers)
    reversed_column_lines = [
        ";".join(reversed(text.split(";"))) for text in [HEADER, *data_lines[:5]]
    ]
    files_by_dataset = {
        "training": [
            [HEADER, *data_lines[:150]],
            ["", " \t", "\r", HEADER + "\r", *make_edge_case_lines()],
            data_lines[150:200],
            [HEADER],
            [],
        ],
        "validation": [
            ["\ufeff" + quoted_header, *data_lines[200:280]],
            [
                HEADER.replace(";", ","),
                *(line(row, ",") for row in rows[:5]),
                '"1,5",2',
            ],
            [
                HEADER.replace(";", "\t"),
                *(line(row, "\t") for row in rows[:5]),
                '\t\t1\t"\t2"',
            ],
        ],
        "scoring": [
            [HEADER, *data_lines[280:340]],
            [HEADER, *make_edge_case_lines()],
            [
                HEADER.removesuffix(";quality"),
                *(text.rpartition(";")[0] for text in data_lines[:9]),
            ],
            reversed_column_lines,
            [f"pH;;{HEADER};alcohol", *(f"1;2;{text};3" for text in data_lines[:3])],
            [HEADER.replace("density", "\tdensity"), *data_lines[340:360]],
            [HEADER.replace("citric", "cİtric"), *data_lines[360:]],
            ["", "  "],
            ["alcohol"],
        ],
        "retired": [[]],
    }
    file_rows = []
    line_rows = make_archived_file(999, [HEADER, *data_lines[:5]])[1]
    for dataset, files in files_by_dataset.items():
        for content in files:
            file_index = len(file_rows)
            file_row, rows = make_archived_file(
                2**40 + file_index, content, dataset, day(file_index // 2 + 0.99)
            )
            file_rows.append(file_row)
            line_rows += [
                {**row, "line_no": row["line_no"] * 70_001 - 100_000} for row in rows
            ]
    return file_rows, line_rows[::-1]


def _make_labelled_samples(n: int, seed: int) -> list[dict]:
    rows = make_labelled_samples(n, seed)
    rows += [{**rows[i], "density": value} for i, value in enumerate(EDGE_CASE_VALUES)]
    rows += [{**rows[i], "quality": value} for i, value in enumerate(EDGE_CASE_GRADES)]
    rows += [{**rows[0], "lab_id": None, "measured_at": None}] * 3
    rows += [
        {**rows[1], "lab_id": 77},
        {**rows[2], **dict.fromkeys(WINE.features, 0.0)},
        {},
    ]
    return [{**row, "sample_id": 2**35 * (-1) ** i + i} for i, row in enumerate(rows)]


def make_readings() -> list[dict]:
    rows = [
        make_reading(i, i % 90, day(i * 1.3), day(i * 1.3 + i % 7 * 5))
        for i in range(150)
    ]
    rows += [
        make_reading(200 + i, 500, day(40 + i // 3), lab_id=None) for i in range(30)
    ]
    rows += [
        make_reading(300 + i, 501 + i, day(9), density=x)
        for i, x in enumerate(EDGE_CASE_VALUES)
    ]
    rows += [
        make_reading(400, 600, None),
        make_reading(401, 600, None),
        make_reading(402, 1, None, day(300)),
    ]
    rows += [
        make_reading(403, 2, day(500), day(3), ph=NAN),
        make_reading(-5, -5, day(-400), day(20)),
    ]
    rows += [
        make_reading(404, 700, datetime(2025, 3, 9, 2, 30)),
        make_reading(405, 701, day(100)),
    ]
    rows += [{**rows[4], "reading_id": 410 + i} for i in range(25)]
    return rows + rows[::9] + [rows[4]] * 30


def make_tastings() -> list[dict]:
    rows = [
        make_tasting(i, i % 100, day(i * 1.5 + i % 11), 4.0 + i % 4) for i in range(120)
    ]
    rows += [make_tasting(200 + i, 500, day(45), 5.0 + i) for i in range(3)]
    rows += [
        make_tasting(300 + i, 10 + i, day(400), x)
        for i, x in enumerate(EDGE_CASE_GRADES)
    ]
    rows += [
        make_tasting(400, None, day(5)),
        make_tasting(401, 600, None),
        make_tasting(402, 3, None, 8.0),
    ]
    epsilon = timedelta(microseconds=1)
    boundaries = [day(100), day(130)]
    timestamps = [*boundaries, boundaries[0] - epsilon, boundaries[1] + epsilon]
    rows += [
        make_tasting(500 + i, 701, timestamp) for i, timestamp in enumerate(timestamps)
    ]
    rows += [
        make_tasting(510, 700, datetime(2025, 4, 8, 2, 30)),
        make_tasting(511, -5, day(-390)),
    ]
    return rows + rows[::7]


def make_models() -> list[dict]:
    tied_model = Model(WINE.features, [0, 1, 1], [[0] * 11] * 3, model_id=2)
    return [
        make_registry_row(model(1, n_classes=12, seed=1), day(20)),
        make_registry_row(tied_model, day(60)),
        make_registry_row(model(3, seed=3), day(100)),
        make_registry_row(
            model(5, n_classes=7, seed=5).in_order(sorted(WINE.features)), day(100)
        ),
        make_registry_row(model(2**33, seed=7).in_order(WINE.features[::-1]), day(80)),
    ]


def write(tables_dir) -> str:
    file_rows, line_rows = _make_files()
    labs = [
        {"lab_id": n, "lab_name": name}
        for n, name in enumerate([" Öst ", " Öst ", None])
    ]
    write_tables(
        tables_dir,
        sample_files=file_rows,
        sample_lines=line_rows[::2],
        training_samples=_make_labelled_samples(300, seed=2),
        validation_samples=_make_labelled_samples(120, seed=3),
        incoming_samples=make_readings()[::2],
        tastings=make_tastings(),
        saved_models=make_models(),
        labs=[*labs, {"lab_id": 50, "lab_name": "idle"}],
    )
    add_rows(tables_dir, "sample_lines", line_rows[1::2])
    add_rows(tables_dir, "incoming_samples", make_readings()[1::2])
    return str(tables_dir)
