"""Evaluate data quality rules: per-rule results, per-row violations and samples of invalid rows."""

from __future__ import annotations

from collections.abc import Container, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import percent
from tillhouse.operators.frames import explode_records, clear_nan, alias_columns, stack
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.quality.rules import KeyRule, RowRule, Rule, Unique
from tillhouse.runtime.jobs import run_concurrently
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.store import TableStore

SAMPLES_PER_RULE = 5

# Maximum number of violating keys to broadcast, which avoids shuffling the validated table.
_FEW = 10_000


@dataclass(frozen=True)
class _ScanResult:
    """Scan output used to compute rule results and samples without rereading the table."""

    bad_rows: DataFrame
    sample_candidates: DataFrame
    row_count: int


@dataclass(frozen=True)
class TableValidation:
    """A table's rows, its applicable rules, and the keys that violate each key rule.

    All row rules are evaluated in a single pass. Key rules use row counts per distinct key, and
    full rows are compared only when their id is duplicated. NaN is treated as null.
    """

    rows: DataFrame
    rules: Sequence[Rule]
    offenders: Mapping[KeyRule, DataFrame]
    by: Sequence[str]
    natural_key: str
    _sifted: _ScanResult | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        rules: Iterable[Rule],
        by: Sequence[str] = (),
        natural_key: str | None = None,
    ) -> TableValidation:
        """Build a validation for the whole table, or for each `by` group independently.

        Samples are ordered by `natural_key`, which defaults to the first column.
        """
        rows, rules = clear_nan(df), [rule for rule in rules if rule.applies()]
        natural_key = natural_key or df.columns[0]

        def find_violations(rule: KeyRule, source_df: DataFrame) -> DataFrame:
            return rule.offenders(_count_by_key(source_df, rule, by, natural_key))

        violations = {
            rule: find_violations(rule, rows)
            for rule in rules
            if isinstance(rule, KeyRule)
        }
        for superset_rule, subset_rule in _find_subset_rules(rules).items():
            duplicate_keys_df = violations[subset_rule] = materialize(
                violations[subset_rule]
            )
            candidates_df = skew_join(
                rows,
                duplicate_keys_df,
                _grouping_keys(subset_rule, by),
                how="left_semi",
                null_safe=True,
            )
            violations[superset_rule] = find_violations(superset_rule, candidates_df)
        return cls(rows, rules, violations, by, natural_key)

    @classmethod
    def sifted(
        cls, df: DataFrame, rules: Sequence[Rule], natural_key: str
    ) -> TableValidation:
        """Build a materialized validation whose results and samples share one full-row scan.

        The scan materializes the invalid rows, which is worthwhile for a large, mostly valid table.
        The last key rule's counts are also materialized to derive the table's row count. At least
        one key rule is therefore required, ideally with the lowest-cardinality one last.
        """
        superset_rules = _find_subset_rules(rules)
        validation = cls.of(
            df,
            [rule for rule in rules if rule not in superset_rules],
            natural_key=natural_key,
        )
        *_, last_rule = validation.offenders
        counts_df = materialize(
            _count_by_key(validation.rows, last_rule, (), natural_key)
        )
        validation = replace(
            validation,
            offenders={
                **validation.offenders,
                last_rule: last_rule.offenders(counts_df),
            },
        ).stored()

        # A row that violates a superset rule also violates its subset rule, so it is included here.
        failures_df = materialize(
            validation._failures(SAMPLES_PER_RULE, in_full=superset_rules.values())
        )
        superset_validation = cls.of(
            failures_df.drop("failed_rules"), superset_rules, natural_key=natural_key
        ).stored()
        return replace(
            validation,
            rules=[
                rule
                for rule in rules
                if rule in validation.rules or rule in superset_rules
            ],
            offenders={**validation.offenders, **superset_validation.offenders},
            _sifted=_ScanResult(
                bad_rows=superset_validation.rows,
                sample_candidates=stack(
                    [failures_df, superset_validation._failures(SAMPLES_PER_RULE)]
                ),
                row_count=counts_df.agg(F.sum("_rows")).first()[0] or 0,
            ),
        )

    def stored(self) -> TableValidation:
        """Materialize the violating keys for reuse. Joins on them are cheap when there are few."""
        materialized_dfs = run_concurrently(
            self.rows.sparkSession, materialize, self.offenders.values()
        )
        return replace(self, offenders=dict(zip(self.offenders, materialized_dfs)))

    def verdicts(self) -> DataFrame:
        """Return each rule's pass/fail status, row counts and pass rate."""
        if not self.rules:
            return replace(self, rules=[Rule("", "")]).verdicts().limit(0)

        rows, total_count = self.rows, F.count("*")
        if self._sifted:
            rows, total_count = self._sifted.bad_rows, F.lit(self._sifted.row_count)

        def build_count_columns(rule: Rule) -> list[Column]:
            failed_count = (
                F.count_if(rule.is_broken()) if isinstance(rule, RowRule) else F.lit(0)
            )
            return rule_count_columns(rule, failed_count, total_count)

        partial_counts = [
            rows.groupBy(*self.by).agg(
                explode_records(map(build_count_columns, self.rules))
            )
        ]
        for rule, violations_df in self.offenders.items():
            partial_counts.append(
                violations_df.select(
                    *self.by, *rule_count_columns(rule, F.col("_rows"), F.lit(0))
                )
            )
        return aggregate_rule_counts(stack(partial_counts), self.by)

    def marked(self) -> DataFrame:
        """Return all rows with `failed_rules`, a comma-separated list of violated rule ids."""
        return self._marked(
            {rule for rule, df in self.offenders.items() if df.count() <= _FEW}
        )

    def samples(self, count: int = SAMPLES_PER_RULE) -> DataFrame:
        """Return the first `count` failing rows per rule by natural key, each serialized as JSON."""
        natural_key = self.natural_key
        can_reuse_scan = self._sifted and count <= SAMPLES_PER_RULE
        failures_df = (
            self._sifted.sample_candidates if can_reuse_scan else self._failures(count)
        )
        failures_df = failures_df.withColumn(
            "_rule", F.explode(F.split("failed_rules", ","))
        )
        columns = self.rows.columns
        return top_n_per_group(
            failures_df, ["_rule"], [natural_key, *columns], count, "_no"
        ).select(
            *alias_columns(
                rule_id=F.col("_rule"),
                sample_no=F.col("_no"),
                natural_key=F.col(natural_key),
                row_json=F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}),
            )
        )

    def _failures(self, count: int, in_full: Container[KeyRule] = ()) -> DataFrame:
        """Return the invalid rows with `failed_rules`.

        Key rules not listed in `in_full` flag only their first `count` violating keys.
        """
        limited_rules = (rule for rule in self.offenders if rule not in in_full)
        first_violations = {
            rule: self._first_offenders(rule, count) for rule in limited_rules
        }
        flagged_df = replace(
            self, offenders={**self.offenders, **first_violations}
        )._marked(first_violations)
        return flagged_df.filter("failed_rules != ''")

    def _marked(self, broadcast_rules: Container[KeyRule]) -> DataFrame:
        flagged_df, failed_rule_ids = self.rows, []
        for index, rule in enumerate(self.rules):
            if isinstance(rule, RowRule):
                failed_rule_ids.append(F.when(rule.is_broken(), rule.rule_id))
                continue
            keys = _grouping_keys(rule, self.by)
            flag_col = f"_broken_{index}"
            violations_df = self.offenders[rule].select(
                *keys, F.lit(rule.rule_id).alias(flag_col)
            )
            use_broadcast = rule in broadcast_rules
            flagged_df = skew_join(
                flagged_df,
                violations_df,
                keys,
                null_safe=True,
                keys_from=self.rows,
                small=use_broadcast,
            )
            failed_rule_ids.append(F.col(flag_col))
        return flagged_df.select(
            *self.rows.columns, F.concat_ws(",", *failed_rule_ids).alias("failed_rules")
        )

    def _first_offenders(self, rule: KeyRule, count: int) -> DataFrame:
        """Return a rule's first `count` violating keys, few enough to avoid shuffling full rows."""
        keys = _grouping_keys(rule, self.by)
        sort_col = self.natural_key if self.natural_key in rule.columns else "_first"
        return self.offenders[rule].orderBy(sort_col, *keys).limit(count).select(*keys)


def rule_count_columns(
    rule: Rule, failed_count: Column, total_count: Column
) -> list[Column]:
    """Build the columns of a rule's partial counts, as input to `aggregate_rule_counts`."""
    return alias_columns(
        rule_id=F.lit(rule.rule_id),
        rule_name=F.lit(rule.name),
        threshold_pct=F.lit(float(rule.threshold_pct)),
        failed_count=failed_count.cast("long"),
        total_count=total_count.cast("long"),
    )


def aggregate_rule_counts(
    partial_counts_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Sum partial counts per rule. `passed` uses the exact rate, not the rounded `pass_rate`."""
    counts_df = partial_counts_df.groupBy(
        *by, "rule_id", "rule_name", "threshold_pct"
    ).agg(
        *alias_columns(
            failed_count=F.sum("failed_count"), total_count=F.sum("total_count")
        )
    )
    total_count = F.col("total_count")
    passed_count = total_count - F.col("failed_count")
    passed = (total_count > 0) & (
        passed_count * 100
        >= F.col("threshold_pct").cast("decimal(15,12)") * total_count
    )
    return counts_df.select(
        *by,
        "rule_id",
        "rule_name",
        "threshold_pct",
        passed.alias("passed"),
        "failed_count",
        "total_count",
        percent(passed_count, total_count).alias("pass_rate"),
    )


def quarantine(
    store: TableStore,
    df: DataFrame,
    rules: Iterable[Rule],
    clean_table: str,
    quarantine_table: str,
) -> None:
    """Write valid and invalid rows to separate tables, adding `failed_rules` to invalid rows."""
    rules = list(rules)
    superset_rules = _find_subset_rules(rules)
    flagged_df = (
        TableValidation.of(df, [rule for rule in rules if rule not in superset_rules])
        .stored()
        .marked()
    )
    flagged_df = materialize(flagged_df)
    is_valid = F.col("failed_rules") == ""

    # Rows that violate a superset rule have already failed its subset rule, so superset rules only
    # need to be checked on the invalid rows.
    invalid = TableValidation.of(
        flagged_df.filter(~is_valid).withColumnRenamed("failed_rules", "_known"),
        superset_rules,
    )
    failed_rule_ids = F.split(F.concat_ws(",", "_known", "failed_rules"), ",")
    ordered_rule_ids = F.array_intersect(
        F.lit([rule.rule_id for rule in rules]), failed_rule_ids
    )
    invalid = (
        invalid.stored()
        .marked()
        .withColumn("failed_rules", F.array_join(ordered_rule_ids, ","))
    )
    valid = flagged_df.filter(is_valid).drop("failed_rules")
    outputs = {clean_table: valid, quarantine_table: invalid.drop("_known")}
    run_concurrently(
        store.spark, lambda table: store.reload(table, outputs[table]), outputs
    )


def _find_subset_rules(rules: Sequence[Rule]) -> dict[Unique, Unique]:
    """Map each uniqueness rule to one on a strict subset of its columns, where one exists.

    Any row that violates the superset rule also violates the subset rule.
    """
    unique_rules = [rule for rule in rules if isinstance(rule, Unique)]
    return {
        superset: subset
        for superset in unique_rules
        for subset in unique_rules
        if set(subset.columns) < set(superset.columns)
    }


def _count_by_key(
    df: DataFrame, rule: KeyRule, by: Sequence[str], natural_key: str
) -> DataFrame:
    agg_exprs = alias_columns(_rows=F.count("*"))
    if natural_key not in rule.columns:
        agg_exprs += alias_columns(_first=F.min(F.struct(natural_key)))
    return df.groupBy(*_grouping_keys(rule, by)).agg(*agg_exprs)


def _grouping_keys(rule: KeyRule, by: Sequence[str]) -> list[str]:
    return list(dict.fromkeys([*by, *rule.columns]))
