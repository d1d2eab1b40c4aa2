"""Data quality rule types and factory functions for common checks."""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import is_set


@dataclass(frozen=True, eq=False)
class Rule:
    """Base rule. Passes if the data is non-empty and at least `threshold_pct`% of rows pass."""

    rule_id: str
    name: str
    threshold_pct: float = field(default=100.0, kw_only=True)

    def applies(self) -> bool:
        """Return whether the rule can be evaluated. If not, it is omitted from the results."""
        return True


@dataclass(frozen=True, eq=False)
class RowRule(Rule):
    """Row-level rule. A row passes when `condition` is true; null is treated as false."""

    condition: Column

    def is_broken(self) -> Column:
        return ~F.coalesce(self.condition, F.lit(False))


@dataclass(frozen=True, eq=False)
class KeyRule(Rule, ABC):
    """Key-level rule. Rows with the same values in `columns` pass or fail together."""

    columns: tuple[str, ...]

    @abstractmethod
    def offenders(self, key_counts: DataFrame) -> DataFrame:
        """Return the violating keys, given distinct keys with their row counts in `_rows`."""


@dataclass(frozen=True, eq=False)
class Unique(KeyRule):
    """Uniqueness check. Every row with a duplicate key fails, and nulls compare as equal."""

    def offenders(self, key_counts: DataFrame) -> DataFrame:
        return key_counts.filter(F.col("_rows") > 1)


@dataclass(frozen=True, eq=False)
class ForeignKey(KeyRule):
    """Referential integrity check. Each key must exist in the same-named columns of `parent`.

    By default the comparison is null-safe, and the rule is skipped if `parent` is empty or None.
    A `strict` rule also applies to an empty parent, and null keys always fail.
    """

    parent: DataFrame | None
    strict: bool = False

    def applies(self) -> bool:
        return self.parent is not None and (self.strict or not self.parent.isEmpty())

    def offenders(self, key_counts: DataFrame) -> DataFrame:
        parent_keys = self.parent.select(
            *(F.col(c).alias(f"_known_{c}") for c in self.columns)
        )
        key_pairs = [
            (F.col(column), F.col(f"_known_{column}")) for column in self.columns
        ]
        join_conditions = [
            fk == pk if self.strict else fk.eqNullSafe(pk) for fk, pk in key_pairs
        ]
        return key_counts.join(parent_keys.distinct(), join_conditions, "left_anti")


def not_null(rule_id: str, column: str) -> Rule:
    return RowRule(rule_id, f"{column} is not null", F.col(column).isNotNull())


def unique(rule_id: str, column: str) -> Rule:
    return Unique(rule_id, f"{column} is unique", (column,))


def one_of(rule_id: str, column: str, allowed_values: Iterable[str]) -> Rule:
    """Require an exact match with one of `allowed_values`, including case and whitespace."""
    return RowRule(rule_id, f"{column} is known", F.col(column).isin(*allowed_values))


def exists_in(
    rule_id: str, column: str, parent_name: str, parent: DataFrame | None
) -> Rule:
    return ForeignKey(rule_id, f"{column} exists in {parent_name}", (column,), parent)


def valid_timestamp(rule_id: str, column: str, parsed: Column | None = None) -> Rule:
    """Require a non-null date or timestamp. For a string column, pass its `parsed` expression."""
    value = F.col(column) if parsed is None else parsed
    return RowRule(rule_id, f"{column} is valid", value.isNotNull())


def holds(rule_id: str, predicate: str) -> RowRule:
    """Build a rule from a SQL predicate, which is also used as the rule name."""
    return RowRule(rule_id, predicate, F.expr(predicate))


def always_true(rule_id: str, flag: str) -> Rule:
    return RowRule(rule_id, f"{flag} is true for all", is_set(F.col(flag)))


def implies(rule_id: str, stage: str, previous_stage: str) -> Rule:
    """Require the previous funnel stage to be set whenever `stage` is set."""
    condition = ~is_set(F.col(stage)) | is_set(F.col(previous_stage))
    return RowRule(rule_id, f"{stage} implies {previous_stage}", condition)
