"""Entry points for running the data quality checks on an input directory."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.operators.frames import union_with_label
from tillhouse.quality import scorecard
from tillhouse.quality.evaluate import TableValidation, quarantine
from tillhouse.quality.profile import count_missing_values, find_duplicate_keys
from tillhouse.quality.rules import ForeignKey, RowRule, Rule
from tillhouse.quality.suites import order_rules
from tillhouse.runtime.jobs import run_concurrently
from tillhouse.sources.catalog import scratch_store
from tillhouse.sources.inputs import Inputs, read_inputs
from tillhouse.warehouse.load import TableReader, make_source_reader


def validate_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 58 rules, store their results and failure samples, and return the scorecard."""
    with scratch_store(spark) as results_store:
        return scorecard.validate_tables(
            _get_table_reader(spark, data_dir), results_store
        )


def validate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the six customer dimension rules."""
    return _validate_table(spark, data_dir, "dim_customer")


def validate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the eight product dimension rules."""
    return _validate_table(spark, data_dir, "dim_product")


def validate_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the five campaign dimension rules."""
    return _validate_table(spark, data_dir, "dim_campaign")


def validate_marketing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the eight campaign performance fact table rules."""
    return _validate_table(spark, data_dir, "fact_marketing_perf")


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the nine order fact table rules."""
    return _validate_table(spark, data_dir, "fact_orders")


def validate_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the ten web session fact table rules."""
    return _validate_table(spark, data_dir, "fact_customer_activity")


def validate_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the twelve support ticket fact table rules."""
    return _validate_table(spark, data_dir, "fact_support_tickets")


def rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all 58 rules in a single DataFrame."""
    return scorecard.all_verdicts(
        scorecard.build_warehouse_validations(spark, _get_table_reader(spark, data_dir))
    )


def rule_failure_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five complete failing rows for each of the 58 rules."""
    return scorecard.all_samples(
        scorecard.build_warehouse_validations(spark, _get_table_reader(spark, data_dir))
    )


def quarantine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid and invalid orders separately and return the invalid ones with `failed_rules`."""
    inputs = read_inputs(spark, data_dir)
    rules = order_rules(inputs.customers, inputs.products)
    with scratch_store(spark) as store:
        quarantine(store, inputs.orders, rules, "orders_clean", "orders_quarantine")
        return store.read("orders_quarantine")


def _tolerant_order_rules(inputs: Inputs) -> list[Rule]:
    strict_fk = partial(ForeignKey, strict=True)
    return [
        strict_fk(
            "G1", "known_customer", ("customer_id",), inputs.customers, threshold_pct=92
        ),
        strict_fk(
            "G2", "known_product", ("product_id",), inputs.products, threshold_pct=99
        ),
        RowRule("G3", "positive_price", F.col("price") > 0, threshold_pct=99),
        RowRule("G4", "positive_quantity", F.col("quantity") > 0, threshold_pct=99),
    ]


def monthly_quality_gate(
    spark: SparkSession,
    data_dir: str,
    build_rules: Callable[[Inputs], list[Rule]] = _tolerant_order_rules,
) -> DataFrame:
    """Validate each month of orders against the given rules and their pass rate thresholds."""
    inputs = read_inputs(spark, data_dir)
    orders = inputs.orders.withColumn("order_month", month_start(F.col("order_date")))
    results_df = TableValidation.of(
        orders, build_rules(inputs), by=["order_month"]
    ).verdicts()
    return results_df.select(
        "order_month",
        "rule_name",
        "threshold_pct",
        "total_count",
        "failed_count",
        "pass_rate",
        "passed",
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts for every column with missing values across the six sheets."""
    sheets = read_inputs(spark, data_dir).sheets()
    return union_with_label(
        {name: count_missing_values(df) for name, df in sheets.items()}, "table_name"
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate natural keys in the six sheets, flagging those with conflicting rows."""
    sheets = read_inputs(spark, data_dir).sheets()
    duplicates = run_concurrently(
        spark, lambda df: find_duplicate_keys(df, df.columns[0]), sheets.values()
    )
    return union_with_label(dict(zip(sheets, duplicates)), "table_name")


def _get_table_reader(spark: SparkSession, data_dir: str) -> TableReader:
    return make_source_reader(read_inputs(spark, data_dir))


def _validate_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return (
        scorecard.build_table_validation(_get_table_reader(spark, data_dir), table)
        .verdicts()
        .drop("threshold_pct")
    )
