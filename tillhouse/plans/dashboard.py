"""Report tables for the overview, risk, marketing and support dashboard pages."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import alias_columns, union_with_label
from tillhouse.reports import marketing, revenue, risk, support
from tillhouse.runtime.jobs import run_concurrently
from tillhouse.sources.store import TableStore
from tillhouse.warehouse.load import TableReader

# Column summed as each report's control total for reconciliation. Defaults to `total_revenue`.
_CONTROL_TOTAL_COLUMNS = {
    "risk_distribution": "customers",
    "ranked_risk_table": "total_spent",
    "support_summary": "ticket_count",
}


def refresh_reports(
    read_table: TableReader, scores: DataFrame, target: TableStore
) -> DataFrame:
    """Overwrite the seven report tables in `target`, propagating the error if a report fails.

    `scores` is read by three reports, so pass a materialized table. Returns one row per `report`
    with the `row_count` and `control_total` of the written table.
    """
    orders = read_table("fact_orders")
    builders: dict[str, Callable[[], DataFrame]] = {
        "overview_kpis": lambda: risk.headline_metrics(scores),
        "risk_distribution": lambda: risk.band_counts(scores),
        "ranked_risk_table": lambda: risk.risk_ranking(scores),
        "revenue_by_category": lambda: revenue.category_ranking(
            orders, read_table("dim_product")
        ),
        "revenue_by_city": lambda: revenue.top_cities(
            orders, read_table("dim_customer")
        ),
        "marketing_roas": lambda: marketing.return_on_ad_spend(
            read_table("fact_marketing_perf"), read_table("dim_campaign")
        ),
        "support_summary": lambda: support.issue_summary(
            read_table("fact_support_tickets")
        ),
    }
    run_concurrently(
        target.spark, lambda name: target.replace(name, builders[name]()), builders
    )

    def compute_control_totals(name: str) -> DataFrame:
        total = F.zeroifnull(F.sum(_CONTROL_TOTAL_COLUMNS.get(name, "total_revenue")))
        metrics = alias_columns(
            row_count=F.count("*"), control_total=total.cast("decimal(38,2)")
        )
        return target.read(name).agg(*metrics)

    return union_with_label(
        {name: compute_control_totals(name) for name in builders}, "report"
    )
