"""SCD Type 1 tables, which keep only the latest row for each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chronomart.jobs.partitions import upsert_into
from chronomart.jobs.screening import ExtractValidator
from chronomart.sources.tables import Table


def upsert_runs(table: Table, extracts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert each extract, oldest first, and return the table. Keys missing from an extract are not deleted."""
    validator = ExtractValidator(extracts, keys)
    for run in validator.runs:
        upsert_into(table, validator.accepted(run), keys)
    return table.latest().read_or_empty(extracts)
