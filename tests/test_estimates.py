"""Tests that compare sketch estimates and samples with exact counts."""

import bisect
import math
from datetime import date

import pytest

from chronomart.operators import sketches
from chronomart.operators.sampling import sample_entities
from chronomart.plans.estimates import queries
from chronomart.sources.local import local_rows
from tests.helpers import bag, connect_duckdb, day, collect_sorted


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.1"


@pytest.fixture(scope="module")
def exact(folder):
    with connect_duckdb(folder) as connection:
        yield lambda sql: connection.sql(sql).fetchall()


def test_approx_active_members(spark, folder, exact):
    expected = exact("""
        SELECT period, count(DISTINCT employee_id), count(DISTINCT supplier_id),
            count(DISTINCT employee_id || ' ' || supplier_id)
        FROM order_lines, unnest([strftime(ordered_at, '%Y-%m'), strftime(ordered_at, '%Y'), 'all']) periods(period)
        WHERE period IS NOT NULL GROUP BY period ORDER BY period
    """)
    estimates = sorted(queries.approx_active_members(spark, str(folder)).collect())
    assert [row[0] for row in estimates] == [row[0] for row in expected]
    assert [row[1:] for row in estimates] == [
        pytest.approx(row[1:], rel=0.05, abs=2) for row in expected
    ]


def test_monthly_sketches_estimate_distinct_counts_for_any_month_range(spark):
    rows = [
        (day(1), 1, 2),
        (day(2), 2, 1),
        (day(40), 1, None),
        (day(40), 3, None),
        (day(70), 4, 4),
        (None, 5, 5),
    ]
    df = local_rows(spark, rows, "at timestamp_ntz, a int, b int")
    monthly = sketches.build_monthly_sketches(
        df, "at", {"ones": ["a"], "pairs": ["a", "b"]}
    )
    assert tuple(
        sketches.estimate_distinct_between(
            monthly, date(2024, 1, 1), date(2024, 2, 1)
        ).first()
    ) == (3, 2)
    assert tuple(
        sketches.estimate_distinct_between(
            monthly, date(2024, 2, 1), date(2024, 2, 1)
        ).first()
    ) == (2, 0)
    assert tuple(sketches.estimate_distinct_per_period(monthly.limit(0)).first()) == (
        "all",
        0,
        0,
    )


def test_approx_change_volume(spark, folder, exact):
    runs = exact("""
        SELECT list((supplier_id, supplier_name)) FILTER (supplier_id IS NOT NULL)
        FROM supplier_extracts GROUP BY run_ts ORDER BY run_ts
    """)
    states = [set(), *(set(run) for (run,) in runs)]
    estimates = sorted(queries.approx_change_volume(spark, str(folder)).collect())
    for row, old, new in zip(estimates, states[:-1], states[1:], strict=True):
        assert row[1:] == pytest.approx(
            (len(new), len(new - old), len(old - new)), abs=0.03 * len(old | new)
        )


def test_change_volume_beyond_sketch_capacity_and_with_all_null_keys(spark):
    def make_extract(run_day, ids, key_expr="id"):
        return ids.selectExpr(
            f"TIMESTAMP_NTZ '{day(run_day)}' AS run_ts",
            f"{key_expr} AS id",
            "string(NULL) AS name",
        )

    extracts = make_extract(1, spark.range(300_000)).union(
        make_extract(2, spark.range(60_000, 400_000))
    )
    run_sketches = sketches.build_run_state_sketches(
        extracts.union(make_extract(3, spark.range(1), "NULL")), ["id"], ["name"]
    )
    estimates = collect_sorted(
        sketches.estimate_change_volumes(run_sketches),
        "run_ts",
        "states",
        "opened",
        "closed",
    )
    expected = [(300_000, 300_000, 0), (340_000, 100_000, 60_000), (0, 0, 340_000)]
    assert [row[1:] for row in estimates] == [
        pytest.approx(row, abs=9000) for row in expected
    ]
    assert all(len(row["sketch"]) < 600_000 for row in run_sketches.collect())


def test_approx_hot_keys(spark, folder, exact):
    estimates = queries.approx_hot_keys(spark, str(folder)).collect()
    for source, column in queries.JOIN_KEY_COLUMNS:
        counts = dict(
            exact(
                f"SELECT {column}, count(*) FROM {source.name} WHERE {column} IS NOT NULL GROUP BY ALL"
            )
        )
        total = sum(counts.values())
        rows = {
            row["business_id"]: row
            for row in estimates
            if row["source"] == f"{source.name}.{column}"
        }
        assert (
            rows.keys()
            >= {key for key, count in counts.items() if count >= 0.01 * total}
            != set()
        )
        for key, row in rows.items():
            assert row["total_rows"] == total and counts[key] >= 0.005 * total
            assert abs(row["estimated_rows"] - counts[key]) <= 0.005 * total


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(500_000).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS id"
    )
    assert sketches.find_frequent_values(df, "id", 0.0075).collect() == [
        (-1, pytest.approx(5000, abs=250), 500_000)
    ]


def test_approx_version_lifetimes(spark, folder, exact):
    estimates = queries.approx_version_lifetimes(spark, str(folder)).collect()
    for entity in ("employee", "supplier"):
        lifetimes_by_year = exact(f"""
            SELECT year(valid_from), list_sort(list((epoch_us(valid_to) - epoch_us(valid_from)) // 1000000))
            FROM {entity}_history WHERE valid_to > valid_from GROUP BY ALL
        """)
        for year, lifetimes in lifetimes_by_year:
            rows = sorted(row[2:] for row in estimates if row[:2] == (entity, year))
            assert [row[:2] for row in rows] == [
                (percentile, len(lifetimes)) for percentile in (10, 50, 90, 99)
            ]
            for percentile, count, seconds in rows:
                min_rank = bisect.bisect_left(lifetimes, seconds) + 1
                max_rank = bisect.bisect_right(lifetimes, seconds)
                assert (
                    min_rank <= max_rank
                    and min_rank - count / 100 - 1
                    <= percentile * count / 100
                    <= max_rank + count / 100 + 1
                )


def test_entity_sample_keeps_all_rows_for_ten_percent_of_suppliers(
    spark, folder, exact
):
    population = exact("""
        SELECT supplier_id, count(supplier_key), count(row_id), count(line_id)
        FROM (FROM supplier_history UNION ALL BY NAME FROM supplier_extracts UNION ALL BY NAME FROM order_lines)
        WHERE supplier_id IS NOT NULL GROUP BY ALL
    """)
    sample = bag(queries.history_entity_sample(spark, str(folder)))
    assert set(sample) <= set(population)
    assert abs(sample.total() - len(population) / 10) <= 1.5 * math.sqrt(
        len(population)
    )


def test_sampling_depends_only_on_key_value(spark):
    small_sample = sample_entities(
        spark.range(1000).selectExpr("int(id) AS id"), ["id"], 0.1
    )
    large_sample = sample_entities(spark.range(-500, 5000).repartition(3), ["id"], 0.1)
    assert bag(small_sample) == bag(large_sample.filter("id BETWEEN 0 AND 999"))
