"""DuckDB SQL queries for the expected results of the jobs in ``persistence``."""

from cellargrade.plans.common_sql import (
    LABELLED_VALIDATION,
    SCORABLE_VALIDATION,
    scored_cte,
    weighted_f1_cte,
)

REGISTERED_PARAMETERS = """
SELECT model_id, (k - 1)::INT AS class_index, feature_names[j] AS feature,
       (j - 1)::INT AS feature_no, weights[k][j] AS weight, intercepts[k] AS intercept
FROM saved_models, unnest(range(1, len(intercepts) + 1)) classes(k), range(1, 12) features(j)"""

VALIDATION_PREDICTIONS = f"""
WITH {SCORABLE_VALIDATION}, {scored_cte()}
SELECT sample_id, prediction FROM scored"""

_ROLLBACK_MODEL = """(SELECT * FROM (SELECT * FROM saved_models ORDER BY model_id DESC LIMIT 2)
                           ORDER BY model_id LIMIT 1)"""
PREDICTIONS_BEFORE_AND_AFTER_ROLLBACK = f"""
WITH {SCORABLE_VALIDATION}, {scored_cte()}, {scored_cte(f"samples, {_ROLLBACK_MODEL}", "restored")}
SELECT sample_id, s.model_id AS released_model_id, s.prediction AS released_prediction,
       r.model_id AS restored_model_id, r.prediction AS restored_prediction
FROM scored s JOIN restored r USING (sample_id)"""

_LATEST_THREE_MODELS = "(SELECT * FROM saved_models ORDER BY model_id DESC LIMIT 3)"
RECENT_VERSION_METRICS = f"""
WITH {LABELLED_VALIDATION}, {scored_cte(f"samples, {_LATEST_THREE_MODELS}")}, {weighted_f1_cte(key="model_id")}
SELECT (row_number() OVER (ORDER BY key DESC) - 1)::INT AS steps, key AS model_id, n_rows, accuracy,
       f1, row_number() OVER (ORDER BY round(f1, 9) DESC, key DESC) = 1 AS in_service
FROM metrics"""
