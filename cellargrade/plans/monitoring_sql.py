"""DuckDB SQL queries for the expected results of the jobs in ``monitoring``."""

from cellargrade.plans.common_sql import (
    FEATURE_NAMES,
    FEATURES,
    READINGS,
    scored_cte,
    weighted_f1_cte,
)

_UNPIVOTED_FEATURES = f"unnest({FEATURE_NAMES}) AS feature, unnest([{FEATURES}]) AS x"

MONTHLY_STABILITY_INDEX = f"""
WITH base AS (SELECT * FROM (SELECT {_UNPIVOTED_FEATURES} FROM training_samples) WHERE isfinite(x)),
observed AS (
  SELECT * FROM (SELECT date_trunc('month', measured_at)::DATE AS month_start, {_UNPIVOTED_FEATURES}
                 FROM (SELECT DISTINCT * FROM incoming_samples WHERE measured_at IS NOT NULL))
  WHERE isfinite(x)),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY feature ORDER BY x) AS through,
         count(*) OVER (PARTITION BY feature) AS total FROM base),
cuts AS (
  SELECT feature, list(cut) AS cuts
  FROM (SELECT feature, j, min(x) AS cut FROM ranked, range(1, 10) tenths(j)
        WHERE 10 * through >= j * total GROUP BY ALL) GROUP BY feature),
binned AS (
  SELECT month_start, feature, len(list_filter(cuts, lambda cut: cut < x)) AS x_bin, count(*) AS n
  FROM (SELECT * FROM observed UNION ALL SELECT NULL, * FROM base) JOIN cuts USING (feature)
  GROUP BY ALL),
shares AS (
  SELECT month_start, feature, bin, sum(n)::BIGINT AS n_values,
         (coalesce(sum(n) FILTER (x_bin = bin), 0) + 0.5) / (sum(n) + 5) AS share
  FROM binned, range(10) bins(bin) GROUP BY month_start, feature, bin)
SELECT m.month_start, feature, m.n_values, sum((m.share - b.share) * ln(m.share / b.share)) AS psi
FROM shares m JOIN shares b USING (feature, bin)
WHERE m.month_start IS NOT NULL AND b.month_start IS NULL GROUP BY ALL"""

MONTHLY_F1_FROM_TASTINGS = f"""
WITH {READINGS}, {scored_cte()},
newest AS (
  SELECT sample_id, date_trunc('month', received_at)::DATE AS month_start, prediction FROM scored
  QUALIFY row_number() OVER (
    PARTITION BY sample_id ORDER BY measured_at DESC NULLS LAST, reading_id DESC) = 1),
verdicts AS (
  SELECT sample_id, quality AS label FROM tastings WHERE isfinite(quality)
  QUALIFY row_number() OVER (
    PARTITION BY sample_id ORDER BY tasted_at DESC NULLS LAST, tasting_id DESC) = 1),
tasted AS (SELECT * FROM newest JOIN verdicts USING (sample_id)),
{weighted_f1_cte("tasted", "month_start")}
SELECT month_start, n_samples, coalesce(n_rows, 0) AS n_tasted, f1
FROM (SELECT month_start, count(*) AS n_samples FROM newest GROUP BY 1)
LEFT JOIN metrics ON key = month_start"""
