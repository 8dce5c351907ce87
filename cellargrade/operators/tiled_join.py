"""A salted inner join that handles skewed keys on one or both sides.

Spark splits a skewed join based on input size, so it misses keys where a few megabytes of rows
produce millions of pairs. Here the rows of such keys are hashed into salt buckets (bands) on each
side, and each pair of bands (a tile) becomes its own join key. Every pair of matching rows is
joined in exactly one tile.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellargrade.frames import materialize_lookup

# Target number of rows on each side of a tile. Once MAX_BANDS is reached, bands grow instead.
ROWS_PER_BAND = 2000
MAX_BANDS = 10_000

# Row counts per key are estimated from a sample with this many rows per band. A poor estimate
# affects performance but not correctness.
SAMPLED_PER_BAND = 20

_SIDES = ("left", "right")


class SkewJoinTiling:
    """Salting plan for the skewed keys of two tables, reusable for joins of any of their subsets."""

    def __init__(
        self, left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
    ):
        self.keys = list(join_keys)
        fraction = min(SAMPLED_PER_BAND / ROWS_PER_BAND, 1.0)

        def estimate_band_count(side: str) -> Column:
            n_bands = F.ceil(
                F.count_if(F.col("side") == side) / (ROWS_PER_BAND * fraction)
            )
            return F.least(F.greatest(n_bands, F.lit(1)), F.lit(MAX_BANDS)).alias(
                f"{side}_bands"
            )

        keys_df = left_df.select(*join_keys, F.lit("left").alias("side")).union(
            right_df.select(*join_keys, F.lit("right"))
        )
        band_counts_df = (
            keys_df.sample(fraction, seed=1)
            .groupBy(*join_keys)
            .agg(*map(estimate_band_count, _SIDES))
        )
        self._busy, self._any_busy = materialize_lookup(
            band_counts_df.filter("left_bands * right_bands > 1")
        )

    def _tiled(self, df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        """Hash each row to a band on this side and replicate it for every band on the other."""
        band_counts = {side: F.coalesce(f"{side}_bands", F.lit(1)) for side in _SIDES}
        return df.join(self._busy, self.keys, "left").select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), band_counts[this_side]).alias(
                f"{this_side}_band"
            ),
            F.explode(F.sequence(F.lit(0), band_counts[other_side] - 1)).alias(
                f"{other_side}_band"
            ),
        )

    def join(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        if not self._any_busy:
            return left_df.join(right_df, self.keys)
        salted_keys = [*self.keys, "left_band", "right_band"]
        # An explicit partition count stops AQE from coalescing tiles based on their small input.
        # Repartition both sides, because Spark may choose to broadcast either one.
        n_partitions = int(
            left_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        left_df = self._tiled(left_df, "left", "right").repartition(
            n_partitions, *salted_keys
        )
        right_df = self._tiled(right_df, "right", "left").repartition(
            n_partitions, *salted_keys
        )
        return left_df.join(right_df, salted_keys).drop(*salted_keys[-2:])
