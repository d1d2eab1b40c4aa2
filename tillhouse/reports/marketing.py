"""Marketing reports: return on ad spend (ROAS) and campaign funnel rates."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import safe_ratio
from tillhouse.operators.frames import alias_columns
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ordering import rank_rows
from tillhouse.quality.suites import marketing_metric_rules
from tillhouse.schemas import MONEY_TOTAL


def return_on_ad_spend(performance: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute spend, revenue and `roas` per source, ranked by descending ROAS.

    A source with zero spend has a null ROAS and is sorted first so that it stands out.
    """
    per_campaign = performance.groupBy("campaign_id").agg(
        *alias_columns(spend=F.sum("spend"), revenue=F.sum("revenue"))
    )
    totals = alias_columns(
        total_spend=F.sum(F.col("spend") * F.col("copies")).cast(MONEY_TOTAL),
        total_revenue=F.sum(F.col("revenue") * F.col("copies")).cast(MONEY_TOTAL),
    )
    per_source = (
        join_dimension(per_campaign, campaigns, "campaign_id", "source")
        .groupBy("source")
        .agg(*totals)
        .withColumn(
            "roas", _divide_and_round(F.col("total_revenue"), F.col("total_spend"))
        )
    )
    return rank_rows(per_source, [F.desc_nulls_first("roas"), "source"])


def funnel_rates(campaigns: DataFrame) -> DataFrame:
    """Compute click-through rate, conversion rate and cost per conversion by source and goal.

    Rows that fail the marketing metric rules are excluded from the rates.
    """
    is_invalid = reduce(or_, (rule.is_broken() for rule in marketing_metric_rules()))

    def sum_valid(column: str) -> Column:
        return F.sum(F.when(~is_invalid, F.col(column).cast(MONEY_TOTAL)))

    return campaigns.groupBy("source", "goal").agg(
        *alias_columns(
            sound_rows=F.count_if(~is_invalid),
            unsound_rows=F.count_if(is_invalid),
            click_rate=safe_ratio(sum_valid("clicks"), sum_valid("impressions")),
            conversion_rate=safe_ratio(sum_valid("conversions"), sum_valid("clicks")),
            cost_per_conversion=safe_ratio(
                sum_valid("spend"), sum_valid("conversions")
            ),
        )
    )


def _divide_and_round(amount: Column, divisor: Column) -> Column:
    """Divide and round half away from zero to two decimals. Return null for a zero divisor.

    Decimal division already rounds, so truncate to three decimals first to avoid double rounding.
    """
    scaled = amount * 1000
    thousandths = F.try_divide(scaled - F.try_mod(scaled, divisor), divisor)
    return F.round(thousandths / 1000, 2).cast(MONEY_TOTAL)
