"""DuckDB reference queries for the streaming jobs' expected output once all input is processed."""

from cellargrade.plans.common_sql import (
    LABELLED_SCORING_LINES,
    READINGS,
    scored_cte,
    weighted_f1_cte,
)

SCORED_READINGS = f"""
WITH {READINGS}, {scored_cte()}
SELECT reading_id, sample_id, model_id, prediction, confidence FROM scored"""

DAILY_PREDICTION_DISTRIBUTION = f"""
WITH {READINGS}, {scored_cte()}
SELECT r.measured_at::DATE AS measured_on, prediction, count(*) AS n_readings,
       avg(confidence) AS mean_confidence
FROM (SELECT DISTINCT reading_id, measured_at FROM incoming_samples) r
LEFT JOIN scored USING (reading_id)
WHERE r.measured_at IS NOT NULL GROUP BY 1, 2"""

READINGS_WITH_TASTINGS = f"""
WITH {READINGS}, {scored_cte()}
SELECT reading_id, tasting_id, sample_id, quality AS label, prediction
FROM scored JOIN (SELECT DISTINCT * FROM tastings WHERE isfinite(quality)) USING (sample_id)
WHERE tasted_at BETWEEN measured_at AND measured_at + INTERVAL 720 HOURS"""

DAILY_AND_RUNNING_F1 = f"""
WITH {LABELLED_SCORING_LINES}, {scored_cte()},
dated AS (SELECT delivered_at::DATE AS delivered_on, label, prediction FROM scored),
so_far AS (
  SELECT until, label, prediction
  FROM dated JOIN (SELECT DISTINCT delivered_on AS until FROM dated) ON delivered_on <= until),
{weighted_f1_cte("dated", "delivered_on", "daily")}, {weighted_f1_cte("so_far", "until", "running")}
SELECT key AS delivered_on, daily.n_rows, daily.f1, running.n_rows AS running_rows,
       running.f1 AS running_f1
FROM daily JOIN running USING (key)"""
