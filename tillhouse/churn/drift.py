"""Measure feature drift since training to decide when to retrain the model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.churn.dataset import MODEL_INPUTS
from tillhouse.functions.numbers import round_half_up, safe_ratio
from tillhouse.operators.frames import alias_columns, union_with_label
from tillhouse.operators.ordering import with_running_total
from tillhouse.runtime.jobs import create_local_df
from tillhouse.runtime.scratch import materialize
from tillhouse.schemas import INT, LONG, TEXT, build_schema

_SIDES = ("base", "current")

# Round so that means differing only by floating-point summation order fall into the same bin.
_DECIMALS = 6

# Lower bound on a bin's fraction of rows, which keeps the logarithm finite for empty bins.
_MIN_BIN_FRACTION = 0.0001


def compute_feature_drift(
    base_df: DataFrame,
    current_df: DataFrame,
    features: Sequence[str] = MODEL_INPUTS,
    num_bins: int = 10,
) -> DataFrame:
    """Return both datasets' row counts and means and the population stability index per feature.

    Bin edges are the exact quantiles of `base_df`. Duplicate edges are merged, and a value on an
    edge falls in the lower bin. As a rule of thumb, a `psi` below 0.1 is stable and one above 0.25
    calls for retraining. Features must be numeric and non-null. If either dataset is empty, its
    mean and `psi` are null.
    """
    if num_bins < 1:
        raise ValueError("there must be at least one bin")
    counts_df = materialize(_value_counts(base_df, current_df, features))
    sizes = (
        counts_df.filter(F.col("place") == 0)
        .agg(*(F.sum(side) for side in _SIDES))
        .first()
    )
    row_counts = {
        side: F.lit(size or 0).cast(LONG) for side, size in zip(_SIDES, sizes)
    }

    # Derive each value's bin from the number of base rows below it to avoid collecting bin edges.
    # Each preceding feature adds the full base row count to the running total, so subtract that.
    cumulative_df = with_running_total(counts_df, ["place", "value"], "base", "so_far")
    rows_below = F.col("so_far") - F.col("base") - F.col("place") * row_counts["base"]
    edges_below = F.call_function(
        "div", rows_below * num_bins, F.greatest(row_counts["base"], F.lit(1))
    )
    binned_df = cumulative_df.groupBy(
        "place", F.least(edges_below, F.lit(num_bins - 1))
    ).agg(
        *(F.sum(side).alias(side) for side in _SIDES),
        *(F.sum(F.col(side) * F.col("value")).alias(f"{side}_sum") for side in _SIDES),
    )

    def bin_fraction(side: str) -> Column:
        return F.greatest(
            safe_ratio(F.col(side), row_counts[side]), F.lit(_MIN_BIN_FRACTION)
        )

    psi_term = (bin_fraction("current") - bin_fraction("base")) * F.ln(
        bin_fraction("current") / bin_fraction("base")
    )
    summary_df = binned_df.groupBy("place").agg(
        *(
            safe_ratio(F.sum(f"{side}_sum"), row_counts[side]).alias(f"{side}_mean")
            for side in _SIDES
        ),
        F.when(F.lit(all(sizes)), F.sum(psi_term)).alias("psi"),
    )
    feature_names_df = create_local_df(
        base_df.sparkSession, enumerate(features), build_schema(place=INT, feature=TEXT)
    )
    return feature_names_df.join(summary_df, "place", "left").select(
        "feature",
        *alias_columns(
            base_rows=row_counts["base"], current_rows=row_counts["current"]
        ),
        "base_mean",
        "current_mean",
        "psi",
    )


def _value_counts(
    base_df: DataFrame, current_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Count each dataset's rows by feature index (`place`) and value."""
    values = F.array(
        *(round_half_up(F.col(name), _DECIMALS).cast("double") for name in features)
    )
    exploded = F.posexplode(values).alias("place", "value")
    combined_df = union_with_label(
        {"base": base_df.select(exploded), "current": current_df.select(exploded)},
        "side",
    )
    return combined_df.groupBy("place", "value").agg(
        *(F.count_if(F.col("side") == side).alias(side) for side in _SIDES)
    )
