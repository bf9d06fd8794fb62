"""A stored map from business keys to dense surrogate keys, which grows batch by batch."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from chronomart.functions.comparison import all_not_null
from chronomart.operators.keys import assign_surrogate_keys, max_key_or_zero
from chronomart.operators.rows import get_new_key_rows
from chronomart.sources.scratch import observe, short_lived_scratch
from chronomart.sources.tables import Table


@dataclass(frozen=True)
class KeyMap:
    table: Table
    keys: Sequence[str]
    surrogate_key: str

    def read(self) -> DataFrame:
        return self.table.read()

    def issue(self, batch: DataFrame, **metadata_columns: Column) -> int:
        """Assign the next surrogate keys to the batch's new business keys, in key order, and return the count.

        Business keys containing a null are skipped. `metadata_columns` are constants stored with the new entries.
        Existing entries are never rewritten, and reprocessing a batch assigns no new keys.
        """
        revision = self.table.latest()
        last_key = revision.progress.get("last_key", 0)
        batch_keys = batch.filter(all_not_null(self.keys)).select(*self.keys)
        new_keys = (
            get_new_key_rows(batch_keys, revision.read(), self.keys)
            if revision.exists
            else batch_keys.distinct()
        )
        with short_lived_scratch(self.table.spark):
            assigned_keys = assign_surrogate_keys(
                new_keys, self.keys, self.surrogate_key, last_key
            ).withColumns(metadata_columns)
            entries, observation = observe(
                assigned_keys, last_key=max_key_or_zero(self.surrogate_key)
            )
            published = revision.append(entries).publish(
                last_key=max(last_key, observation.get["last_key"])
            )
        return published.progress["last_key"] - last_key
