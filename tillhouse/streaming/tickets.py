"""Streaming job that evaluates data quality rules on support tickets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import explode_records, clear_nan, alias_columns
from tillhouse.quality.evaluate import aggregate_rule_counts, rule_count_columns
from tillhouse.quality.rules import KeyRule, RowRule, Rule
from tillhouse.quality.suites import ticket_rules
from tillhouse.runtime.paths import SharedPath
from tillhouse.schemas import DOUBLE, BOOLEAN, LONG, TEXT, build_schema
from tillhouse.sources.incremental import KeyedTable, upsert_by_key
from tillhouse.streaming.job import StreamJob

# The agent dimension is derived from the tickets, so no ticket can violate this rule. It
# applies as soon as there is at least one ticket.
_KNOWN_AGENT_RULE_ID = "T10"

_ALL_ROWS = "all rows"
_RESULTS_SCHEMA = build_schema(
    rule_id=TEXT, passed=BOOLEAN, failed_count=LONG, total_count=LONG, pass_rate=DOUBLE
)


class TicketQualityJob:
    """Maintains the results of the twelve ticket quality rules over all tickets seen so far.

    Streaming state holds row counts per rule and, for key rules, per key value. Only the counts
    of violating values are written out. When a duplicate arrives in a later batch, its id is
    upserted with a count of two, so the earlier row also counts as failed without being reread.
    """

    def __init__(self, folder: SharedPath) -> None:
        self._offences = KeyedTable(
            folder / "offences",
            build_schema(rule_id=TEXT, value=TEXT, _rows=LONG),
            upsert_by_key("rule_id", "value"),
        )
        self._results = KeyedTable(
            folder / "results", _RESULTS_SCHEMA, lambda dfs: dfs[-1], compact_every=1
        )

    def job(self, tickets: DataFrame, customers: DataFrame) -> StreamJob:
        # Hint a sort-merge join: ids compress so well that Spark would broadcast millions per batch.
        known_customers = customers.hint("merge")
        rules = [
            rule
            for rule in ticket_rules(known_customers, agents=None)
            if rule.applies()
        ]
        rules.append(RowRule(_KNOWN_AGENT_RULE_ID, "agent_id is known", F.lit(True)))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Repartition, or the batch's `coalesce` would limit the join to a few tasks.
            repartitioned_df = batch_df.repartition(
                batch_df.sparkSession.sparkContext.defaultParallelism
            )
            # In a union, all but one branch would miss the cache and repeat the state update.
            for violations in _filter_violations(repartitioned_df, rules):
                self._offences.merge(violations)
            self._results.merge(_results(self._offences.read(), rules))

        return StreamJob(
            _counts(clear_nan(tickets), rules), process_batch, stateful=True
        )

    def read(self) -> DataFrame:
        return self._results.read()


def _counts(tickets: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    null_value = F.lit(None).cast(TEXT)

    def build_grouping_key(rule: Rule) -> list[Column]:
        if isinstance(rule, KeyRule):
            return alias_columns(
                rule_id=F.lit(rule.rule_id), value=F.col(*rule.columns)
            )
        return alias_columns(
            rule_id=F.when(rule.is_broken(), rule.rule_id), value=null_value
        )

    grouping_keys = [
        alias_columns(rule_id=F.lit(_ALL_ROWS), value=null_value),
        *map(build_grouping_key, rules),
    ]
    exploded_df = tickets.select(explode_records(grouping_keys)).dropna(
        subset="rule_id"
    )
    return exploded_df.groupBy("rule_id", "value").agg(F.count("*").alias("_rows"))


def _filter_violations(counts: DataFrame, rules: Sequence[Rule]) -> list[DataFrame]:
    key_rules = {rule.rule_id: rule for rule in rules if isinstance(rule, KeyRule)}
    violation_dfs = [counts.filter(~F.col("rule_id").isin(*key_rules))]
    for rule_id, rule in key_rules.items():
        (column,) = rule.columns
        key_counts = counts.filter(F.col("rule_id") == rule_id).withColumnRenamed(
            "value", column
        )
        violation_dfs.append(
            rule.offenders(key_counts).withColumnRenamed(column, "value")
        )
    return violation_dfs


def _results(violations: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    def count_rows(rule_id: str) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col("rule_id") == rule_id, F.col("_rows"))))

    rule_counts = (
        rule_count_columns(rule, count_rows(rule.rule_id), count_rows(_ALL_ROWS))
        for rule in rules
    )
    is_applicable = (F.col("rule_id") != _KNOWN_AGENT_RULE_ID) | (
        F.col("total_count") > 0
    )
    return (
        aggregate_rule_counts(violations.select(explode_records(rule_counts)))
        .filter(is_applicable)
        .select(*_RESULTS_SCHEMA.names)
    )
