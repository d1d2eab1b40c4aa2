"""Warehouse-wide data quality validation. Rule failures are reported but never fail the job."""

from collections.abc import Container, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import alias_columns, union_with_label
from tillhouse.quality.evaluate import TableValidation
from tillhouse.quality.suites import SUITES
from tillhouse.runtime.jobs import run_concurrently
from tillhouse.sources.store import TableStore
from tillhouse.warehouse.backfill import CUSTOMER_FACTS
from tillhouse.warehouse.load import TableReader

RESULTS_TABLE = "quality_rule_results"
SAMPLES_TABLE = "quality_failure_samples"

# A table with more failed rules than this is marked as critical.
_MAX_FAILURES_FOR_WARNING = 2


def build_table_validation(read_table: TableReader, table: str) -> TableValidation:
    """Build the validation for one warehouse table from its rule suite."""
    suite = SUITES[table]
    return TableValidation.of(
        read_table(table), suite.rules(read_table), natural_key=suite.natural_key
    )


def build_warehouse_validations(
    spark: SparkSession, read_table: TableReader, sifted: Container[str] = ()
) -> dict[str, TableValidation]:
    """Build validations for all seven tables with rule suites, precomputing violating keys.

    For tables in `sifted`, failing rows are also precomputed and reused for results and samples.
    """

    def build_validation(table: str) -> TableValidation:
        if table not in sifted:
            return build_table_validation(read_table, table).stored()
        suite = SUITES[table]
        return TableValidation.sifted(
            read_table(table), suite.rules(read_table), suite.natural_key
        )

    return dict(zip(SUITES, run_concurrently(spark, build_validation, SUITES)))


def all_verdicts(inspections: Mapping[str, TableValidation]) -> DataFrame:
    """Return the result of each rule across all tables."""
    results = {
        table: validation.verdicts() for table, validation in inspections.items()
    }
    return union_with_label(results, "table_name").drop("threshold_pct")


def all_samples(inspections: Mapping[str, TableValidation]) -> DataFrame:
    """Return the first failing rows for each rule across all tables."""
    samples = {table: validation.samples() for table, validation in inspections.items()}
    columns = ["rule_id", "sample_no", "table_name", "natural_key", "row_json"]
    return union_with_label(samples, "table_name").select(*columns)


def scorecard(results: DataFrame) -> DataFrame:
    """Return one row per table with its pass/fail counts, its status and the overall status."""
    failed = F.col("rules_failed")

    def severity_label(pass_label: str, warn_label: str, fail_label: str) -> Column:
        label = F.when(failed == 0, pass_label).when(
            failed <= _MAX_FAILURES_FOR_WARNING, warn_label
        )
        return label.otherwise(fail_label)

    per_table = results.groupBy("table_name").agg(
        *alias_columns(
            rules_total=F.count("*"),
            rules_passed=F.count_if("passed"),
            rules_failed=F.count_if(~F.col("passed")),
        )
    )
    all_passed = F.max(failed).over(Window.partitionBy()) == 0
    return per_table.withColumns(
        {
            "status": severity_label("CLEAN", "WARN", "FAIL"),
            "marker": severity_label("ALL CLEAR", "WARNINGS", "CRITICAL"),
            "overall": F.when(all_passed, "ALL CLEAR").otherwise("ISSUES FOUND"),
        }
    )


def validate_tables(read_table: TableReader, store: TableStore) -> DataFrame:
    """Write rule results and failure samples to `store`, and return the scorecard."""
    validations = build_warehouse_validations(
        store.spark, read_table, sifted=CUSTOMER_FACTS.values()
    )
    builders = {RESULTS_TABLE: all_verdicts, SAMPLES_TABLE: all_samples}
    run_concurrently(
        store.spark,
        lambda table: store.replace(table, builders[table](validations)),
        builders,
    )
    return scorecard(store.read(RESULTS_TABLE))
