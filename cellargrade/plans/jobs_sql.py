"""DuckDB SQL query for the expected result of the prediction job."""

from cellargrade.plans.common_sql import (
    IS_COMPLETE,
    CURRENT_MODEL,
    LABELLED_SCORING_LINES,
    scored_cte,
    weighted_f1_cte,
)

SCORING_FILES_F1 = f"""
WITH {LABELLED_SCORING_LINES}, {scored_cte()}, {weighted_f1_cte()}
SELECT model_id,
       (SELECT count(*) FROM parsed WHERE dataset = 'scoring' AND {IS_COMPLETE}) AS input_rows,
       coalesce(n_rows, 0) AS scored_rows, coalesce(f1, 0) AS f1
FROM {CURRENT_MODEL} LEFT JOIN metrics ON true"""
