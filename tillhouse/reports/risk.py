"""Churn risk reports. Each accepts either model scores or recency scores."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.churn.scores import (
    HIGH_RISK,
    MEDIUM_RISK_THRESHOLD,
    RISK_LEVELS,
    SCORE_COLUMNS,
)
from tillhouse.operators.frames import explode_records, alias_columns
from tillhouse.operators.ordering import with_row_number, rank_summary, top_n
from tillhouse.operators.sampling import sample_rows
from tillhouse.schemas import CUSTOMER_IDENTITY

ALL_LEVELS = "All"


def headline_metrics(scores: DataFrame) -> DataFrame:
    """Return one row with total and at-risk customer counts, score statistics and total revenue."""
    score = F.col("churn_risk_score")
    return scores.agg(
        *alias_columns(
            total_customers=F.count("*"),
            high_risk=F.count_if(F.col("risk_level") == HIGH_RISK),
            at_least_50=F.count_if(score >= MEDIUM_RISK_THRESHOLD),
            avg_score=F.avg(score),
            max_score=F.max(score),
            min_score=F.min(score),
            total_revenue=F.zeroifnull(F.sum("total_spent")),
        )
    )


def band_counts(scores: DataFrame) -> DataFrame:
    """Count customers in each of the three risk bands, largest first. Empty bands report 0."""
    bands = (
        alias_columns(
            risk_level=F.lit(level), customers=F.count_if(F.col("risk_level") == level)
        )
        for level in RISK_LEVELS
    )
    return rank_summary(
        scores.select(explode_records(bands)), [F.desc("customers"), "risk_level"]
    )


def filter_by_band(scores: DataFrame, level: str = ALL_LEVELS) -> DataFrame:
    """Filter customers to one risk band, or return all of them for `ALL_LEVELS`."""
    if level not in (*RISK_LEVELS, ALL_LEVELS):
        raise ValueError(
            f"the band must be {ALL_LEVELS!r} or one of {RISK_LEVELS}, not {level!r}"
        )
    return (
        scores if level == ALL_LEVELS else scores.filter(F.col("risk_level") == level)
    )


def risk_ranking(scores: DataFrame, level: str = ALL_LEVELS) -> DataFrame:
    """Rank customers by descending churn risk, both overall and within their risk band.

    Each band is a score range, so its rows are contiguous in the ranking. The rank within a band is
    the overall rank minus the customer count of all higher bands, which avoids a second sort.
    """
    ranked = with_row_number(
        scores.select(*SCORE_COLUMNS), _risk_sort_keys(), "rank_no"
    )
    sizes = ranked.agg(
        *(F.count_if(F.col("risk_level") == band) for band in RISK_LEVELS)
    ).first()
    band_offset = F.coalesce(
        *(
            F.when(F.col("risk_level") == band, offset)
            for band, offset in zip(RISK_LEVELS, accumulate(sizes, initial=0))
        )
    )
    band_rank = (F.col("rank_no") - band_offset).alias("level_rank_no")
    return (
        filter_by_band(ranked, level)
        .select("rank_no", band_rank, *SCORE_COLUMNS)
        .drop("customer_id")
    )


def riskiest_customers(scores: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top customers by churn risk score, with their support metrics."""
    return top_n(scores, _risk_sort_keys(), limit).select(
        "rank_no",
        "name",
        "city",
        "segment",
        "churn_risk_score",
        "risk_level",
        "ticket_count",
        "avg_satisfaction",
        "avg_resolution_hours",
        "days_since_last_order",
    )


def sample_scatter_points(
    scores: DataFrame, seed: int, sample_size: int = 2_000
) -> DataFrame:
    """Return a reproducible random sample of customers for plotting risk against inactivity."""
    plot_cols = ["days_since_last_order", "churn_risk_score", "risk_level"]
    return sample_rows(
        scores.select(*CUSTOMER_IDENTITY, *plot_cols),
        CUSTOMER_IDENTITY,
        sample_size,
        seed,
    )


def _risk_sort_keys() -> list[Column | str]:
    return [F.desc("churn_risk_score"), *CUSTOMER_IDENTITY]
