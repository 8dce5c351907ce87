"""DuckDB SQL queries for the expected results of the jobs in ``preparation``."""

from cellargrade.layout import WINE
from cellargrade.plans.common_sql import (
    IS_COMPLETE,
    FEATURES,
    FINITE_FEATURES,
    FITTABLE_TRAINING,
    TRAINING,
)

LABELLED_SAMPLES = f"WITH {TRAINING} SELECT sample_id, {FEATURES}, label FROM training"

COMPLETE_SAMPLES = f"{LABELLED_SAMPLES} WHERE {IS_COMPLETE}"

FEATURE_ARRAYS = (
    f"SELECT sample_id, [{FEATURES}] AS features, label FROM ({COMPLETE_SAMPLES})"
)

ROWS_PER_LABEL = f"""
WITH found AS (
  SELECT label, count(*) AS n_rows, count(*) FILTER (NOT ({FINITE_FEATURES})) AS n_infinite,
         n_rows / sum(n_rows) OVER () AS share,
         CASE WHEN list_contains(range(11), label) THEN 'ok' ELSE 'invalid' END AS status
  FROM ({COMPLETE_SAMPLES}) GROUP BY label)
SELECT * FROM found
UNION ALL
SELECT k::DOUBLE, 0, 0, 0, 'empty' FROM range(11) grades(k)
WHERE k < (SELECT max(label) FROM found WHERE status = 'ok')
  AND k NOT IN (SELECT label FROM found)"""

FEATURE_STATISTICS = f"WITH {FITTABLE_TRAINING} " + " UNION ALL ".join(f"""
SELECT '{f}' AS feature, count(*) AS n_rows, avg({f}) AS mean_value, stddev_samp({f}) AS std_dev,
       min({f}) AS min_value, max({f}) AS max_value,
       CASE WHEN min({f}) < max({f}) AND min(label) < max(label)
            THEN corr({f}, label) END AS label_corr
FROM fitted""" for f in WINE.features)
