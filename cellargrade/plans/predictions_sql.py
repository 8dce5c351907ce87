"""DuckDB SQL queries for the expected results of the jobs in ``predictions``."""

from cellargrade.layout import WINE
from cellargrade.plans.common_sql import (
    FEATURE_NAMES,
    FEATURES,
    FINITE_FEATURES,
    LABELLED_VALIDATION,
    PARSED_LINES,
    READINGS,
    SCORABLE_VALIDATION,
    scored_cte,
)

MARGINS_AND_PROBABILITIES = f"""
WITH {SCORABLE_VALIDATION}, {scored_cte()}
SELECT sample_id, margins, probabilities, prediction FROM scored"""

PREDICTIONS_WITH_LABELS = f"""
WITH {LABELLED_VALIDATION}, {scored_cte()}
SELECT sample_id, [{FEATURES}] AS features, label, prediction FROM scored"""

FIRST_PREDICTIONS = f"{PREDICTIONS_WITH_LABELS} ORDER BY sample_id LIMIT 20"

_MEANS = ", ".join(f"avg({f}) AS mean_{f}" for f in WINE.features)
_CONTRIBUTIONS = ", ".join(
    f"weights[prediction::INT + 1][list_position(feature_names, '{f}')] * ({f} - mean_{f})"
    for f in WINE.features
)
TOP_CONTRIBUTIONS = f"""
WITH {SCORABLE_VALIDATION}, {scored_cte()}
SELECT sample_id, prediction, {FEATURE_NAMES}[list_position(parts, list_max(parts))] AS top_feature,
       list_max(parts) AS contribution
FROM (SELECT *, [{_CONTRIBUTIONS}] AS parts
      FROM scored, (SELECT {_MEANS} FROM training_samples WHERE {FINITE_FEATURES}))"""

SCORED_LINES = f"""
WITH {PARSED_LINES},
samples AS (SELECT * FROM parsed WHERE dataset = 'scoring' AND {FINITE_FEATURES}), {scored_cte()}
SELECT file_id, line_no, model_id, CASE WHEN isfinite(label) THEN label END AS label,
       prediction, confidence
FROM scored"""

LATEST_PREDICTIONS = f"""
WITH {READINGS}, {scored_cte()}
SELECT sample_id, reading_id, prediction, confidence FROM scored
QUALIFY row_number() OVER (
  PARTITION BY sample_id ORDER BY measured_at DESC NULLS LAST, reading_id DESC) = 1"""

ACTIVE_MODEL_PREDICTIONS = f"""
WITH {READINGS},
in_force AS (
  SELECT * FROM samples JOIN saved_models ON saved_at <= received_at
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY saved_at DESC, model_id DESC) = 1),
{scored_cte("in_force")}
SELECT reading_id, model_id, prediction, confidence
FROM samples LEFT JOIN scored USING (reading_id)"""

_PREVIOUS_MODEL = "(SELECT * FROM saved_models ORDER BY model_id DESC LIMIT 1 OFFSET 1)"
PREDICTION_CHANGES_BETWEEN_MODELS = f"""
WITH {READINGS}, {scored_cte()}, {scored_cte(f"samples, {_PREVIOUS_MODEL}", "formerly")}
SELECT f.prediction AS old_prediction, s.prediction AS new_prediction, count(*) AS n_readings,
       count(DISTINCT s.sample_id) AS n_samples,
       n_readings / sum(n_readings) OVER (PARTITION BY f.prediction) AS share
FROM formerly f JOIN scored s USING (reading_id) GROUP BY f.prediction, s.prediction"""

LEAST_CONFIDENT_PER_LAB = f"""
WITH {READINGS}, {scored_cte()}
SELECT reading_id, lab_id,
       row_number() OVER (
         PARTITION BY lab_id ORDER BY round(confidence, 9), reading_id)::INT AS place,
       prediction, confidence
FROM scored QUALIFY place <= 20"""
