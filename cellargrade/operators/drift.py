"""Measure feature drift against a baseline with the population stability index (PSI)."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellargrade.frames import create_small_df
from cellargrade.functions import sql
from cellargrade.functions.validity import finite_sql
from cellargrade.operators.profiling import feature_name
from cellargrade.operators.quantiles import QuantileBoundary, compute_exact_quantiles

N_BINS = 10

# Additive smoothing for every bin count, to avoid taking the logarithm of zero for empty bins.
SMOOTHING = 0.5

# Bin indices are bit-packed into integers for the shuffle. All ones marks a null or non-finite value.
_BIN_BITS = 4
_WORD_BITS = 64
_NO_BIN = 2**_BIN_BITS - 1


def _bin_index_sql(feature: str, edges: Sequence[QuantileBoundary]) -> str:
    """Build SQL for the bin index: the number of inner edges strictly below the feature value."""
    value = sql.name(feature)
    cases = [
        f"WHEN {value} <= {sql.double(edge.value)} THEN {n}"
        for n, edge in enumerate(edges[:-1])
    ]
    bin_sql = f"CASE {' '.join(cases)} ELSE {N_BINS - 1} END" if edges else _NO_BIN
    return f"bigint(if({finite_sql(feature)}, {bin_sql}, {_NO_BIN}))"


def _baseline_proportions(edges: Sequence[QuantileBoundary]) -> list[float]:
    cumulative = [0, *(edge.n_at_or_below for edge in edges)]
    total = cumulative[-1] + SMOOTHING * N_BINS
    return [
        (upper - lower + SMOOTHING) / total
        for lower, upper in zip(cumulative, cumulative[1:])
    ]


def population_stability_index(
    base: DataFrame,
    observed: DataFrame,
    features: Sequence[str],
    period: Column,
    row_id: str,
) -> DataFrame:
    """Compute the observed ``n_values`` and ``psi`` against ``base`` per ``period`` and feature.

    Bins are the baseline's exact deciles. Non-finite values are excluded separately per feature.
    Observed rows that share a ``row_id`` are assumed to be duplicates and are counted once.
    Deduplication happens after binning.
    """
    edges = compute_exact_quantiles(base, features, N_BINS)
    word_exprs, unpacked = defaultdict(list), []
    for feature_no, feature in enumerate(features):
        word, shift = divmod(feature_no * _BIN_BITS, _WORD_BITS)
        word_exprs[word].append(
            f"shiftleft({_bin_index_sql(feature, edges.get(feature, []))}, {shift})"
        )
        unpacked.append(f"{feature_no}, shiftright(bins_{word}, {shift}) & {_NO_BIN}")
    packed = [
        F.expr(f"{' | '.join(parts)} AS bins_{word}")
        for word, parts in word_exprs.items()
    ]
    binned = observed.select(row_id, period.alias("period"), *packed)
    binned = binned.filter(F.col("period").isNotNull()).distinct()

    unpivot_expr = F.expr(
        f"stack({len(features)}, {', '.join(unpacked)}) AS (feature_no, bin)"
    )
    bin_counts = (
        binned.select("period", unpivot_expr)
        .filter(F.col("bin") != _NO_BIN)
        .groupBy("period", "feature_no")
        .agg(
            F.count("*").alias("n_values"),
            F.expr(
                f"array({', '.join(f'count_if(bin = {n})' for n in range(N_BINS))}) AS counts"
            ),
        )
    )
    base_rows = [
        (n, _baseline_proportions(edges[f]))
        for n, f in enumerate(features)
        if f in edges
    ]
    base_proportions = create_small_df(
        base.sparkSession, base_rows, "feature_no int, base array<double>"
    )

    def psi_term(count: Column, base_proportion: Column) -> Column:
        proportion = (count + SMOOTHING) / (F.col("n_values") + SMOOTHING * N_BINS)
        return (proportion - base_proportion) * F.ln(proportion / base_proportion)

    psi = F.aggregate(
        F.zip_with("counts", "base", psi_term), F.lit(0.0), lambda acc, x: acc + x
    )
    return bin_counts.join(F.broadcast(base_proportions), "feature_no").select(
        "period", feature_name(features), "n_values", psi.alias("psi")
    )
