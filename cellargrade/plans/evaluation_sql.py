"""DuckDB SQL queries that compute the expected results of the ``evaluation`` jobs."""

from cellargrade.plans.common_sql import (
    LABELLED_SCORING_LINES,
    LABELLED_VALIDATION,
    scored_cte,
    weighted_f1_cte,
)

_SCORED = f"WITH {LABELLED_VALIDATION}, {scored_cte()}"

F1_AND_BASELINE = f"""
{_SCORED}, {weighted_f1_cte()},
guessed AS (
  SELECT label,
         (SELECT label FROM samples GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS prediction
  FROM samples),
{weighted_f1_cte("guessed", name="baseline")}
SELECT (SELECT count(*) FROM samples) AS n_rows, coalesce((SELECT f1 FROM metrics), 0) AS f1,
       coalesce((SELECT f1 FROM baseline), 0) AS baseline_f1"""

CONFUSION_COUNTS = f"""
{_SCORED}
SELECT label, prediction, count(*) AS n_rows,
       n_rows / sum(n_rows) OVER (PARTITION BY label) AS label_share
FROM scored GROUP BY label, prediction"""

METRICS_PER_CLASS = f"""
{_SCORED},
counted AS (
  SELECT grade, count(*) FILTER (label = grade) AS n_labelled,
         count(*) FILTER (prediction = grade) AS n_predicted,
         count(*) FILTER (label = grade AND prediction = grade) AS n_correct
  FROM scored, (SELECT label AS grade FROM scored UNION SELECT prediction FROM scored)
  GROUP BY grade)
SELECT grade AS label, n_labelled, n_predicted, n_correct,
       n_correct / greatest(n_predicted, 1) AS class_precision,
       n_correct / greatest(n_labelled, 1) AS class_recall,
       2 * n_correct / (n_labelled + n_predicted) AS f1
FROM counted"""

ACCURACY_PER_CONFIDENCE_BAND = f"""
{_SCORED}
SELECT least(floor(10 * confidence), 9)::INT AS bin, count(*) AS n_rows,
       avg(confidence) AS mean_confidence, avg((label = prediction)::INT) AS accuracy
FROM scored GROUP BY 1"""

F1_PER_LAB = f"""
{_SCORED}, {weighted_f1_cte(key="lab_id")}
SELECT key AS lab_id, lab_name, n_rows, accuracy, f1
FROM metrics LEFT JOIN labs ON key = labs.lab_id"""

F1_PER_FILE = f"""
WITH {LABELLED_SCORING_LINES}, {scored_cte()}, {weighted_f1_cte(key="file_id")}
SELECT file_id, file_name, coalesce(n_rows, 0) AS n_rows, f1
FROM sample_files LEFT JOIN metrics ON key = file_id WHERE dataset = 'scoring'"""

MODEL_RANKING = f"""
WITH {LABELLED_VALIDATION}, {scored_cte("samples, saved_models")}, {weighted_f1_cte(key="model_id")},
losses AS (
  SELECT model_id,
         avg(-ln(greatest(1e-15, CASE WHEN list_contains(range(len(intercepts)), label)
                                      THEN probabilities[label::INT + 1] ELSE 0 END))) AS log_loss
  FROM scored GROUP BY model_id)
SELECT model_id, n_rows, accuracy, f1, log_loss,
       row_number() OVER (ORDER BY round(f1, 9) DESC, model_id DESC)::INT AS place
FROM metrics JOIN losses ON key = model_id"""
