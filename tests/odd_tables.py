"""Synthetic source tables covering edge cases (ties, nulls, duplicates, boundary values) and key skew."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import connect_duckdb

IDS = [None, 0, -3, 2**40, *range(1, 12)]
NAMES = [
    None,
    "",
    " ",
    "N/A",
    "ann",
    "Ann",
    "ann ",
    "Straße",
    "STRASSE",
    "é",
    "é",
    "a|b",
]
BOUNDARIES = [
    datetime(*month, 1) for month in ((2021, 1), (2022, 1), (2023, 1), (2023, 7))
]
TIMES = [
    ts + timedelta(microseconds=offset)
    for ts in BOUNDARIES
    for offset in (-1, 0, 500, 40 * 86_400_000_000)
]
RUN_TIMES = [
    datetime(2024, 1, 1) + timedelta(days=days)
    for days in (0, 1e-9, 30, 60, 90, 91, 150)
]
CREDIT_LIMITS = [
    None,
    *map(Decimal, ("0", "100", "106", "110", "110.01", "-100", "9999999999.99")),
]
TERMS = [
    {"term": term, "term_value": value}
    for term in (None, "", "a|1")
    for value in (None, "x")
]

# Candidate values for each column, keyed by column name.
VALUES_BY_COLUMN = {
    **dict.fromkeys(
        ["employee_id", "supplier_id", "manager_id", "buyer_id", "order_id"], IDS
    ),
    **dict.fromkeys(
        [
            "employee_first_name",
            "employee_last_name",
            "supplier_name",
            "department",
            "notes",
        ],
        NAMES,
    ),
    **dict.fromkeys(
        ["job_grade", "lead_days", "rating", "line_number", "quantity"],
        [None, 0, 1, -2],
    ),
    **dict.fromkeys(["credit_limit", "amount"], CREDIT_LIMITS),
    **dict.fromkeys(["updated_at", "valid_from", "loaded_at"], TIMES),
    **dict.fromkeys(
        ["modified_at", "ordered_at"],
        [None, datetime(1969, 12, 31, 23), *TIMES, *RUN_TIMES],
    ),
    **dict.fromkeys(
        ["changed_at", "received_at"],
        [run + timedelta(minutes=m) for run in RUN_TIMES for m in (-10, 0, 11)],
    ),
    "address": [
        None,
        dict.fromkeys(["street", "town", "postcode"]),
        {"street": "", "town": "a", "postcode": None},
    ],
    "categories": [None, [], [None], ["a", "b"], ["b", "a"]],
    "change_hash": [1, 2, -1712319331],
    "change_type": ["insert", "update", "delete", "Update"],
    "current_flag": ["Y", "N", "y"],
    "hired_on": [None, date(2020, 2, 29), date(2030, 1, 1)],
    "is_active": [None, True, False],
    "op": ["insert", "update", "delete", "DELETE"],
    "tax_code": [None, None, "", " n/a ", "x", " X", "y"],
    "terms": [None, [], [None], TERMS, TERMS[::-1], TERMS[2:] + TERMS[2:3]],
    "valid_to": [None] * 8 + TIMES,
    "version_id": ["v", "V", *map(str, range(40))],
}


def write_edge_case_tables(schema_dir: Path, target_dir: Path, seed: int = 0) -> Path:
    """Write tables of random edge-case values using the schemas of the Parquet files in `schema_dir`."""
    rng = random.Random(seed)

    def generate_row() -> dict:
        return {name: rng.choice(values) for name, values in VALUES_BY_COLUMN.items()}

    def mutate_row(row: dict) -> dict:
        return row | {
            name: value for name, value in generate_row().items() if rng.random() < 0.12
        }

    def write_table(
        table: str,
        rows: list[dict],
        id_column: str | None = None,
        num_duplicates: int = 12,
    ) -> list[dict]:
        rows = [
            row | {id_column: row_number}
            for row_number, row in enumerate(rows, start=1)
        ]
        schema = pq.read_schema(schema_dir / f"{table}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows + rng.sample(rows, num_duplicates), schema),
            target_dir / f"{table}.parquet",
        )
        return rows

    for entity in ("employee", "supplier"):
        source_rows, extracts = [generate_row() for _ in range(18)], []
        for run_ts in RUN_TIMES:
            source_rows = list(map(mutate_row, source_rows))
            # Null out every business key in one run per entity, so that run has no valid rows.
            null_key_override = {f"{entity}_id": None} if run_ts == RUN_TIMES[4] else {}
            extracts += [
                row | {"run_ts": run_ts} | null_key_override for row in source_rows
            ]
        write_table(f"{entity}_extracts", extracts, "row_id")
        history = write_table(
            f"{entity}_history",
            [generate_row() for _ in range(90)],
            f"{entity}_key",
            num_duplicates=0,
        )
    write_table(
        "supplier_pending",
        [
            mutate_row(row) | {"valid_to": generate_row()["valid_to"]}
            for row in history * 2
        ],
    )
    write_table(
        "supplier_changes", [mutate_row(row) for row in source_rows * 12], "change_id"
    )
    write_table(
        "order_lines",
        [
            generate_row() | {"supplier_id": rng.choice([*IDS, 98, 99])}
            for _ in range(400)
        ],
        "line_id",
    )
    write_table(
        "customer", [{"c_name": name} for name in NAMES], "c_custkey", num_duplicates=0
    )
    return target_dir


# Table name -> (row ID column, key columns to skew, columns to inject nulls into).
SKEW_AND_NULL_COLUMNS = {
    "employee_extracts": (
        "row_id",
        ["employee_id", "manager_id"],
        ["department", "employee_last_name"],
    ),
    "supplier_extracts": ("row_id", ["supplier_id"], ["supplier_name", "credit_limit"]),
    "employee_history": (
        "employee_key",
        ["employee_id"],
        ["employee_first_name", "valid_to", "current_flag"],
    ),
    "supplier_history": (
        "supplier_key",
        ["supplier_id"],
        ["supplier_name", "valid_to", "current_flag"],
    ),
    "supplier_pending": ("supplier_key", ["supplier_id"], ["valid_to"]),
    "supplier_changes": ("change_id", ["supplier_id", "buyer_id"], ["supplier_name"]),
    "order_lines": (
        "line_id",
        ["employee_id", "supplier_id"],
        ["ordered_at", "amount"],
    ),
}


def write_skewed_copy(source_dir: Path, target_dir: Path) -> Path:
    """Copy the tables, assigning about a third of the rows to one hot key and nulling about 10% of selected values."""
    with connect_duckdb(source_dir) as connection:
        for table, (
            id_column,
            skew_columns,
            null_columns,
        ) in SKEW_AND_NULL_COLUMNS.items():
            replacements = [
                f"if(hash({id_column}, '{name}') % 3 = 0, 2, {name}) AS {name}"
                for name in skew_columns
            ]
            replacements += [
                f"if(hash({id_column}, '{name}') % 10 = 0, NULL, {name}) AS {name}"
                for name in null_columns
            ]
            skewed = connection.sql(
                f"SELECT * REPLACE ({', '.join(replacements)}) FROM {table}"
            )
            skewed.write_parquet(str(target_dir / f"{table}.parquet"))
    return target_dir
