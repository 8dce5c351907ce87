"""SQL fragments shared by the DuckDB reference queries.

The queries read each table through a view of the same name. They favour readability over
performance, and deliberately use different approaches from the Spark implementation.
"""

from cellargrade.layout import WINE

FEATURES = ", ".join(WINE.features)
FEATURE_NAMES = str(list(WINE.features))
FINITE_FEATURES = " AND ".join(f"isfinite({feature})" for feature in WINE.features)
IS_COMPLETE = " AND ".join(
    f"coalesce(NOT isnan({column}), false)" for column in WINE.columns
)

TRAINING = "training AS (SELECT *, quality AS label FROM training_samples)"
FITTABLE_TRAINING = f"""{TRAINING},
fitted AS (SELECT * FROM training WHERE {FINITE_FEATURES} AND list_contains(range(11), label))"""
SCORABLE_VALIDATION = (
    f"samples AS (SELECT * FROM validation_samples WHERE {FINITE_FEATURES})"
)
LABELLED_VALIDATION = f"""samples AS (
  SELECT *, quality AS label FROM validation_samples
  WHERE {FINITE_FEATURES} AND isfinite(quality))"""
READINGS = (
    f"samples AS (SELECT DISTINCT * FROM incoming_samples WHERE {FINITE_FEATURES})"
)

NON_BLANK_LINES = r"""non_blank AS (
  SELECT file_id, line_no, line_text, regexp_replace(line_text, '\r$', '') AS content,
         row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS place
  FROM sample_lines WHERE NOT regexp_full_match(line_text, '[ \t]*\r?'))"""


def split_fields_sql(line: str, delimiter: str) -> str:
    """Return SQL that splits a line into a list of fields and strips their enclosing quotes."""
    pattern = f"""'("(?:[^"]|"")*"|[^' || {delimiter} || ']*)' || {delimiter}"""
    return f"""list_transform(regexp_extract_all({line} || {delimiter}, {pattern}, 1),
      lambda f: CASE WHEN len(f) > 1 AND f LIKE '"%"' THEN f[2:-2] ELSE f END)"""


def parse_number_sql(field: str) -> str:
    """Return SQL that parses a field as a double, yielding null if it is not numeric."""
    trimmed = f"trim({field}, ' ' || chr(9))"
    pattern = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Inf|-Inf'"
    return (
        f"CASE WHEN regexp_full_match({trimmed}, {pattern}) THEN {trimmed}::DOUBLE END"
    )


_COLUMNS_BY_POSITION = ", ".join(
    f"{parse_number_sql(f'fields[{n}]')} AS {c}" for n, c in enumerate(WINE.columns, 1)
)
PARSED_LINES = f"""{NON_BLANK_LINES},
split AS (SELECT *, {split_fields_sql("content", "';'")} AS fields
          FROM non_blank JOIN sample_files USING (file_id) WHERE place > 1),
parsed AS (SELECT *, {_COLUMNS_BY_POSITION} FROM split)"""
LABELLED_SCORING_LINES = f"""{PARSED_LINES},
samples AS (SELECT * FROM parsed
            WHERE dataset = 'scoring' AND {FINITE_FEATURES} AND isfinite(label))"""

CURRENT_MODEL = "(SELECT * FROM saved_models ORDER BY model_id DESC LIMIT 1)"
_DOT_PRODUCT = " + ".join(
    f"weights[k][list_position(feature_names, '{feature}')] * {feature}"
    for feature in WINE.features
)


def scored_cte(source: str = f"samples, {CURRENT_MODEL}", name: str = "scored") -> str:
    """Build a CTE that adds margins, probabilities, prediction and confidence.

    ``source`` must provide both the feature columns and the model columns.
    """
    return f"""{name} AS (
  SELECT *, list_transform(odds, lambda x: x / list_sum(odds)) AS probabilities,
         (list_position(margins, top) - 1)::DOUBLE AS prediction, 1 / list_sum(odds) AS confidence
  FROM (SELECT *, list_transform(margins, lambda m: exp(m - top)) AS odds
        FROM (SELECT *, list_max(margins) AS top
              FROM (SELECT *, list_transform(range(1, len(intercepts) + 1),
                                             lambda k: intercepts[k] + {_DOT_PRODUCT}) AS margins
                    FROM {source}))))"""


def weighted_f1_cte(
    source: str = "scored", key: str = "0", name: str = "metrics"
) -> str:
    """Build a CTE with ``key``, ``n_rows``, ``accuracy`` and ``f1`` for each non-empty group."""
    return f"""{name} AS (
  SELECT l.key, sum(labelled)::BIGINT AS n_rows, sum(correct) / sum(labelled) AS accuracy,
         sum(labelled * 2.0 * correct / (labelled + coalesce(predicted, 0))) / sum(labelled) AS f1
  FROM (SELECT {key} AS key, label, count(*) AS labelled,
               count(*) FILTER (label = prediction) AS correct FROM {source} GROUP BY ALL) l
  LEFT JOIN (SELECT {key} AS key, prediction, count(*) AS predicted FROM {source} GROUP BY ALL) p
    ON l.key IS NOT DISTINCT FROM p.key AND label = prediction
  GROUP BY l.key)"""
