"""DuckDB SQL queries for the expected results of the jobs in ``ingest``."""

from cellargrade.layout import WINE
from cellargrade.plans.common_sql import (
    IS_COMPLETE,
    FEATURES,
    NON_BLANK_LINES,
    PARSED_LINES,
    split_fields_sql,
    parse_number_sql,
)

_EXPECTED_HEADERS = str([header.lower() for header in WINE.headers])
_VALUES = f"[{FEATURES}, label]"

_HEADERS = f"""{NON_BLANK_LINES},
delimited AS (
  SELECT file_id, regexp_replace(content, '^' || chr(65279), '') AS header,
         CASE WHEN contains(header, ';') THEN ';' WHEN contains(header, ',') THEN ','
              WHEN contains(header, chr(9)) THEN chr(9) ELSE ';' END AS sep
  FROM non_blank WHERE place = 1),
headers AS (
  SELECT file_id, sep, list_transform({split_fields_sql("header", "sep")}, lambda name: translate(
           trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS names
  FROM delimited)"""

SAMPLES_BY_POSITION = f"""
WITH {PARSED_LINES}
SELECT file_id, line_no, dataset, {FEATURES}, label FROM parsed"""

_COLUMNS_BY_NAME = ", ".join(
    parse_number_sql(f"fields[list_position(names, '{header.lower()}')]")
    + f" AS {column}"
    for header, column in zip(WINE.headers, WINE.columns)
)
SAMPLES_BY_HEADER = f"""
WITH {_HEADERS}
SELECT file_id, line_no, {_COLUMNS_BY_NAME}
FROM (SELECT *, {split_fields_sql("content", "sep")} AS fields
      FROM non_blank JOIN headers USING (file_id) SEMI JOIN sample_files USING (file_id)
      WHERE place > 1 AND list_has_all(names, {_EXPECTED_HEADERS}[:11]))"""

HEADER_CHECKS = f"""
WITH {_HEADERS}
SELECT file_id, sep AS delimiter, coalesce(len(names), 0)::INT AS n_names,
       (12 - coalesce(len(list_intersect(names, {_EXPECTED_HEADERS})), 0))::INT AS n_missing,
       coalesce(sep = ';' AND names[:12] = {_EXPECTED_HEADERS}, false) AS ok
FROM sample_files LEFT JOIN headers USING (file_id)"""

MISSING_VALUES_PER_COLUMN = f"""
WITH {PARSED_LINES}
SELECT dataset, field_no::INT AS field_no,
       {[*WINE.feature_headers, "label"]}[field_no + 1] AS column_name,
       'double' AS data_type, true AS nullable, count(line_no) AS n_rows,
       count(line_no) FILTER (coalesce(isnan({_VALUES}[field_no + 1]), true)) AS n_missing,
       count(line_no) FILTER (isinf({_VALUES}[field_no + 1])) AS n_infinite
FROM (SELECT DISTINCT dataset FROM sample_files) LEFT JOIN parsed USING (dataset),
     range(12) declared(field_no)
GROUP BY dataset, field_no"""

ROWS_PER_FILE = f"""
WITH {PARSED_LINES}
SELECT file_id, f.dataset, count(line_no) AS data_rows,
       count(line_no) FILTER ({IS_COMPLETE}) AS complete_rows, complete_rows > 0 AS passed,
       sum(complete_rows) OVER (PARTITION BY f.dataset)::BIGINT AS dataset_rows
FROM sample_files f LEFT JOIN parsed USING (file_id) GROUP BY file_id, f.dataset"""

ROWS_PER_DATASET = f"""
SELECT dataset, sum(data_rows)::BIGINT AS data_rows, sum(complete_rows)::BIGINT AS complete_rows
FROM ({ROWS_PER_FILE}) GROUP BY dataset"""

DATASETS_WITH_ROWS = (
    f"SELECT dataset, bool_or(passed) AS passed FROM ({ROWS_PER_FILE}) GROUP BY 1"
)

QUARANTINED_LINES = f"""
WITH {PARSED_LINES},
rejected AS (
  SELECT *, list_position(list_transform({_VALUES}, lambda v: coalesce(isnan(v), true)), true)
            AS at_fault
  FROM parsed WHERE NOT ({IS_COMPLETE}))
SELECT file_id, line_no, dataset, line_text, (at_fault - 1)::INT AS field_no,
       CASE WHEN coalesce(trim(fields[at_fault], ' ' || chr(9)), '') = '' THEN 'missing'
            WHEN isnan({_VALUES}[at_fault]) THEN 'nan' ELSE 'unreadable' END AS reason
FROM rejected"""

LABELLED_SAMPLES_BY_DATASET = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, {', '.join(WINE.features)}, quality FROM {name}_samples"
    for name in ("training", "validation")
)
