"""Key constraints. Each `check_` function returns the violations, so an empty result is a pass."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from chronomart.functions.comparison import all_not_null
from chronomart.operators.joins import lookup_join
from chronomart.operators.rows import union_all

ROW_COUNT = "row_count"
PRIMARY_KEY, UNIQUE, NOT_NULL, FOREIGN_KEY = KINDS = (
    "primary_key",
    "unique",
    "not_null",
    "foreign_key",
)


class CheckFailed(RuntimeError):
    """Raised when rows violate a required data quality rule."""


def check_unique(
    rows: DataFrame, columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return duplicate keys with their `row_count` and `aggregates`, ignoring keys that contain a null."""
    return _count_values(
        rows.filter(all_not_null(columns)), columns, **aggregates
    ).filter(col(ROW_COUNT) > 1)


def find_duplicate_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return all rows whose key fails `check_unique`."""
    return lookup_join(
        rows, check_unique(rows, columns).select(*columns), columns, "left_semi"
    )


def check_not_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per required column that is null, identified by `column_name`."""
    null_columns = array_compact(array(*(when(isnull(name), name) for name in columns)))
    return rows.filter(~all_not_null(columns)).withColumn(
        "column_name", explode(null_columns)
    )


def check_primary_key(
    rows: DataFrame, columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return invalid keys with their `violation` ('null' or 'repeated'), `row_count` and `aggregates`."""
    violation = when(~all_not_null(columns), "null").when(
        col(ROW_COUNT) > 1, "repeated"
    )
    flagged = _count_values(rows, columns, **aggregates).withColumn(
        "violation", violation
    )
    return flagged.filter(isnotnull("violation")).select(
        *columns, "violation", ROW_COUNT, *aggregates
    )


def check_foreign_key(
    rows: DataFrame,
    columns: Sequence[str],
    parent: DataFrame,
    parent_columns: Sequence[str],
) -> DataFrame:
    """Return foreign keys missing from `parent` with their `row_count`, ignoring keys that contain a null."""
    flagged = _mark_orphans(
        _count_values(rows, columns), columns, parent, parent_columns
    )
    return flagged.filter("_orphan").drop("_orphan")


def require_empty(violations: DataFrame, rule: str) -> None:
    """Raise `CheckFailed`, with a few examples, if there are any violations."""
    examples = violations.take(3)
    if examples:
        raise CheckFailed(
            f"{rule} is violated, for example by {[row.asDict() for row in examples]}"
        )


@dataclass(frozen=True)
class Rule:
    """A declared constraint of one of the `KINDS`. A foreign key also names its parent table and columns."""

    name: str
    kind: str
    table: str
    columns: Sequence[str]
    parent: str | None = None
    parent_columns: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(
                f"rule {self.name}: the kind must be one of {', '.join(KINDS)}"
            )
        if self.kind == FOREIGN_KEY and not (
            self.parent and len(self.parent_columns) == len(self.columns)
        ):
            raise ValueError(
                f"rule {self.name}: a foreign key needs a parent, with one column for each of its own"
            )


@dataclass(frozen=True)
class RuleSwitches:
    """Flags that enable or disable rules, globally or by kind."""

    enabled: bool = True
    primary_key: bool = True
    unique: bool = True
    not_null: bool = True
    foreign_key: bool = True

    def allows(self, rule: Rule) -> bool:
        return self.enabled and getattr(self, rule.kind)


def evaluate_rules(
    rules: Sequence[Rule],
    tables: Mapping[str, DataFrame],
    per: Sequence[str] = (),
    switches: RuleSwitches | None = None,
) -> DataFrame:
    """Return the number of `violations` for each enabled rule, grouped by the `per` columns.

    Primary-key and unique rules count distinct violating keys; not-null and foreign-key rules count violating
    rows. Foreign keys are matched against parent rows with the same `per` values.
    """
    if not rules:
        raise ValueError("no rules are declared")
    enabled_rules = [
        rule for rule in rules if switches is None or switches.allows(rule)
    ]
    results = [_evaluate_rule(rule, tables, per) for rule in enabled_rules]
    return union_all(results or [_evaluate_rule(rules[0], tables, per).limit(0)])


def _evaluate_rule(
    rule: Rule, tables: Mapping[str, DataFrame], per: Sequence[str]
) -> DataFrame:
    rows = tables[rule.table]
    count = col(ROW_COUNT)
    has_no_nulls = all_not_null(rule.columns)
    columns = [*per, *rule.columns]
    value_counts = (
        rows.withColumn(ROW_COUNT, lit(1))
        if rule.kind == NOT_NULL
        else _count_values(rows, columns)
    )
    if rule.kind == FOREIGN_KEY:
        value_counts = _mark_orphans(
            value_counts, columns, tables[rule.parent], [*per, *rule.parent_columns]
        )
    violations = {
        PRIMARY_KEY: when(~has_no_nulls | (count > 1), 1),
        UNIQUE: when(has_no_nulls & (count > 1), 1),
        NOT_NULL: when(~has_no_nulls, count),
        FOREIGN_KEY: when(col("_orphan"), count),
    }[rule.kind]
    totals = value_counts.groupBy(*per).agg(
        zeroifnull(F.sum(count)).alias("rows_tested"),
        zeroifnull(F.sum(violations)).alias("violations"),
    )
    metadata = {
        "rule": rule.name,
        "kind": rule.kind,
        "table": rule.table,
        "columns": ", ".join(rule.columns),
    }
    return totals.select(
        *(lit(value).alias(name) for name, value in metadata.items()),
        "*",
        (col("violations") == 0).alias("passed"),
    )


def _count_values(
    rows: DataFrame, columns: Iterable[str], **aggregates: Column
) -> DataFrame:
    agg_exprs = (value.alias(name) for name, value in aggregates.items())
    return rows.groupBy(*columns).agg(F.count("*").alias(ROW_COUNT), *agg_exprs)


def _mark_orphans(
    child_keys: DataFrame,
    columns: Sequence[str],
    parent: DataFrame,
    parent_columns: Sequence[str],
) -> DataFrame:
    """Flag non-null keys missing from `parent`. Both join sides are distinct, so hot keys cause no skew."""
    parent_keys = (
        parent.select(*parent_columns)
        .distinct()
        .toDF(*columns)
        .withColumn("_orphan", lit(False))
    )
    joined = child_keys.join(parent_keys, list(columns), "left")
    return joined.withColumn("_orphan", coalesce("_orphan", all_not_null(columns)))
