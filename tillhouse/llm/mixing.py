"""Mix sources to target weights by upsampling or downsampling their documents.

Sizes are summed per source and targets are converted to sampling rates. Each document is emitted
floor(rate) times, plus once more if its hash falls below the rate's fractional part. Sources are
never collected to the driver, so there can be any number of them. Null is a source like any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import column, unpack_row, pack_row
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordering import with_row_number
from tillhouse.runtime.scratch import materialize

_FRACTION_BITS = 53


def compute_source_sizes(
    documents: DataFrame, size: Column, source_column: str = "source"
) -> DataFrame:
    """Sum the document `size` per `source` as `source_size`. Null sizes count as 0."""
    sizes_df = documents.select(
        column(source_column).alias("source"), size.alias("size")
    )
    total_size = F.coalesce(F.sum("size"), F.lit(0)).alias("source_size")
    return materialize(sizes_df.groupBy("source").agg(total_size))


def assign_weights_round_robin(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    numbered_df = with_row_number(
        sources, [F.col("source").asc_nulls_last()], "turn", after=-1
    )
    weight = F.lit([float(weight) for weight in weights])[F.col("turn") % len(weights)]
    return numbered_df.select("source", "source_size", weight.alias("weight"))


def compute_sampling_rates(
    sources: DataFrame, scale: float, max_rate: float
) -> DataFrame:
    """Allocate `scale` times the total size by `weight`, giving each source a `target` and `rate`.

    Each target is capped at `max_rate` times the source's size. The excess is redistributed by
    weight, or left unused if all sources are capped. A source with no size or weight gets rate 0.
    """
    if scale < 0 or not 0 <= max_rate < 2**31:
        raise ValueError("scale and max_rate must be finite and not negative")
    size = F.col("source_size")
    weight = F.greatest(F.col("weight"), F.lit(0.0))
    cap = size * float(max_rate)

    # Water-filling: raise the allocation per unit of weight until no more sources reach their cap.
    size_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * size_per_weight >= cap
        num_capped, total_size, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(size),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        size_per_weight = max(
            size_per_weight, (scale * total_size - (capped_size or 0)) / uncapped_weight
        )
        prev_num_capped = num_capped

    target = F.least(weight * size_per_weight, cap)
    rate = F.coalesce(F.try_divide(target, size), F.lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def count_copies(
    documents: DataFrame,
    rates: DataFrame,
    sampling_key: Column,
    *,
    seed: int = 0,
    source_column: str = "source",
) -> DataFrame:
    """Add the source's `source_size` and `target`, and the number of `copies`, to each document.

    Sampling depends only on `seed` and `sampling_key`, so it is consistent across reruns and
    duplicate rows. Documents whose source has no rate get zero copies; documents without text are
    sampled normally. The three output columns overwrite existing columns of the same name. Empty
    input returns an empty result.
    """
    counts_df = _sample_copy_counts(documents, rates, sampling_key, seed, source_column)
    return unpack_row(counts_df, ["source_size", "target", "copies"])


def mix_sources(
    documents: DataFrame,
    rates: DataFrame,
    sampling_key: Column,
    *,
    seed: int = 0,
    source_column: str = "source",
) -> DataFrame:
    """Emit each document unchanged, repeated the number of times given by `count_copies`."""
    counts_df = _sample_copy_counts(documents, rates, sampling_key, seed, source_column)
    return unpack_row(
        counts_df.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    )


def _sample_copy_counts(
    documents: DataFrame,
    rates: DataFrame,
    sampling_key: Column,
    seed: int,
    source_column: str,
) -> DataFrame:
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), sampling_key), 64 - _FRACTION_BITS
    )
    packed_df = documents.select(
        pack_row(documents),
        column(source_column).alias("source"),
        (hash_bits / float(1 << _FRACTION_BITS)).alias("draw"),
    )
    rate = F.coalesce("rate", F.lit(0.0))
    copies = F.floor(rate) + (F.col("draw") < rate - F.floor(rate)).cast("long")
    return skew_join(packed_df, rates, "source", null_safe=True).withColumn(
        "copies", copies.cast("int")
    )
