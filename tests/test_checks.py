"""Tests for key constraints, both as individual checks and as declarative rules."""

import pytest

from chronomart import Rule, RuleSwitches, evaluate_rules
from chronomart.jobs.audit import record_rule_outcomes
from chronomart.operators import checks
from chronomart.sources.local import local_rows
from tests.helpers import collect_sorted

RULES = [
    Rule("pk", "primary_key", "child", ["a", "b"]),
    Rule("uk", "unique", "child", ["a", "b"]),
    Rule("nn", "not_null", "child", ["b"]),
    Rule("fk", "foreign_key", "child", ["a"], "parent", ["id"]),
]


@pytest.fixture
def tables(spark):
    child = [(1, "x"), (1, "x"), (1, ""), (2, None), (2, None), (None, None)]
    parent = [(1,), (1,), (None,)]
    return {
        "child": local_rows(spark, child, "a int, b string"),
        "parent": local_rows(spark, parent, "id int"),
    }


def test_each_check_returns_its_violations(tables):
    child = tables["child"]
    assert collect_sorted(
        checks.check_unique(child, ["a", "b"]), "a", "b", "row_count"
    ) == [(1, "x", 2)]
    assert collect_sorted(checks.check_not_null(child, ["a", "b"]), "column_name") == [
        ("a",),
        ("b",),
        ("b",),
        ("b",),
    ]
    assert collect_sorted(
        checks.check_foreign_key(child, ["a"], tables["parent"], ["id"]),
        "a",
        "row_count",
    ) == [(2, 2)]
    assert collect_sorted(
        checks.check_primary_key(child, ["a", "b"]), "a", "violation", "row_count"
    ) == [
        (None, "null", 1),
        (1, "repeated", 2),
        (2, "null", 2),
    ]


@pytest.mark.parametrize(
    ("switches", "expected"),
    [
        (None, [("fk", 6, 2), ("nn", 6, 3), ("pk", 6, 3), ("uk", 6, 1)]),
        (RuleSwitches(foreign_key=False, unique=False), [("nn", 6, 3), ("pk", 6, 3)]),
        (RuleSwitches(enabled=False), []),
    ],
)
def test_rules_can_be_disabled_by_kind_or_globally(tables, switches, expected):
    assert (
        collect_sorted(
            evaluate_rules(RULES, tables, switches=switches),
            "rule",
            "rows_tested",
            "violations",
        )
        == expected
    )


def test_outcomes_are_appended_to_audit_table_and_empty_tables_pass(tables, warehouse):
    audit = warehouse.table("tests")
    failing = record_rule_outcomes(audit, evaluate_rules(RULES, tables))
    passing = record_rule_outcomes(
        audit, evaluate_rules(RULES, {**tables, "child": tables["child"].limit(0)})
    )
    assert (failing.passed, passing.passed) == (False, True)
    assert (passing.outcomes.count(), audit.read().count()) == (4, 8)


@pytest.mark.parametrize("kind", ["sorted", "foreign_key"])
def test_invalid_rule_definition_is_rejected(kind):
    with pytest.raises(ValueError, match="broken"):
        Rule("broken", kind, "child", ["a"])
