"""DuckDB reference queries for the jobs in ``audits``."""

from cellargrade.layout import WINE
from cellargrade.plans.common_sql import (
    FEATURES,
    LABELLED_VALIDATION,
    READINGS,
    scored_cte,
    weighted_f1_cte,
)

_FEATURES_MATCH = " AND ".join(
    f"t.{feature} = o.{feature}" for feature in WINE.features
)

F1_PER_BASIS = f"""
WITH {LABELLED_VALIDATION}, {scored_cte()},
once AS (SELECT DISTINCT {FEATURES}, label, prediction FROM scored),
stacked AS (
  SELECT 'all' AS basis, label, prediction FROM scored
  UNION ALL SELECT 'distinct', label, prediction FROM once
  UNION ALL SELECT 'unseen', label, prediction FROM once o
  WHERE NOT EXISTS (SELECT * FROM training_samples t WHERE {_FEATURES_MATCH})),
{weighted_f1_cte("stacked", "basis")}
SELECT key AS basis, n_rows, accuracy, f1 FROM metrics"""

FIRST_VS_LATEST_TASTING = f"""
WITH verdicts AS (
  SELECT list(quality ORDER BY tasted_at NULLS FIRST, tasting_id) AS grades
  FROM (SELECT DISTINCT * FROM tastings WHERE isfinite(quality) AND sample_id IS NOT NULL)
  GROUP BY sample_id HAVING count(*) > 1),
pairs AS (SELECT grades[-1] AS label, grades[1] AS prediction FROM verdicts),
{weighted_f1_cte("pairs")}
SELECT coalesce(max(n_rows), 0) AS n_samples, coalesce(max(accuracy), 0) AS accuracy,
       coalesce(max(f1), 0) AS f1
FROM metrics"""

CHANGED_PREDICTIONS_PER_LAB = f"""
WITH {READINGS}, {scored_cte()},
retested AS (
  SELECT first(lab_id ORDER BY measured_at DESC NULLS LAST, reading_id DESC) AS lab_id,
         list_sort(list(DISTINCT prediction)) AS grades
  FROM scored GROUP BY sample_id HAVING count(*) > 1)
SELECT lab_id, count(*) AS n_retested, count(*) FILTER (len(grades) > 1) AS n_changed,
       max(grades[-1] - grades[1]) AS widest_spread
FROM retested GROUP BY lab_id"""
