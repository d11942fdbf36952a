"""Input drift of the numeric predictors between the training years and later splits.

Population stability index per predictor and split: the training values are cut at
their deciles (exact percentiles, one aggregate row), every row is placed in its bin,
bin shares are counted per split with one partial aggregate, and
PSI = sum over bins of (share_split - share_train) * ln(share_split / share_train),
with shares floored at `eps` so empty bins stay finite. Missing values form their
own bin, so a rise in missing inputs counts as drift too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.frames import with_scalars


def population_stability(rows: DataFrame, features: tuple[str, ...], bins: int = 10,
                         eps: float = 1e-4, reference: str = "train") -> DataFrame:
    """(feature, split, psi, n, missing_share) for every split other than `reference`."""
    probs = [i / bins for i in range(1, bins)]
    edges = rows.where(F.col("split") == reference).agg(*[
        F.percentile(F.col(c).cast("double"), probs).alias(f"e_{c}") for c in features])
    stacked = with_scalars(rows, edges).select("split", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v"),
                 F.col(f"e_{c}").alias("edges")) for c in features])).alias("s"))
    v = F.col("s.v")
    # Bin = number of decile edges strictly below the value; -1 for missing values.
    below = F.size(F.filter(F.col("s.edges"), lambda e: e < v))
    binned = stacked.select("split", F.col("s.feature").alias("feature"),
                            F.when(v.isNull() | F.isnan(v), -1).otherwise(below).alias("bin"))
    counts = binned.groupBy("feature", "split", "bin").agg(F.count(F.lit(1)).alias("c"))
    totals = counts.groupBy("feature", "split").agg(F.sum("c").alias("n"))
    shares = counts.join(totals, ["feature", "split"]).withColumn("share", F.col("c") / F.col("n"))
    ref = shares.where(F.col("split") == reference).select(
        "feature", "bin", F.col("share").alias("ref_share"))
    other = shares.where(F.col("split") != reference)
    all_bins = ref.select("feature", "bin").unionByName(other.select("feature", "bin")).distinct()
    splits = other.select("feature", "split", "n").distinct()
    grid = splits.join(all_bins, "feature")
    j = (grid.join(other.select("feature", "split", "bin", "share"), ["feature", "split", "bin"],
                   "left")
         .join(ref, ["feature", "bin"], "left"))
    s = F.greatest(F.coalesce(F.col("share"), F.lit(0.0)), F.lit(eps))
    r = F.greatest(F.coalesce(F.col("ref_share"), F.lit(0.0)), F.lit(eps))
    return (j.groupBy("feature", "split", "n")
            .agg(F.sum((s - r) * F.log(s / r)).alias("psi"),
                 F.sum(F.when(F.col("bin") == -1, F.coalesce(F.col("share"), F.lit(0.0)))
                       .otherwise(0.0)).alias("missing_share"))
            .select("feature", "split", "psi", "n", "missing_share"))
