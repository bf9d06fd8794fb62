"""A file-based warehouse with the directory layout `<root>/<schema>/<table>`."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from chronomart.sources.scratch import new_scratch_path
from chronomart.sources.tables import Table
from chronomart.sources.views import View


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    root: str
    default_schema: str = "default"

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def schema_name(self, schema: str | None) -> str:
        """Return the trimmed schema name, with no prefix added, or the default if it is None or blank."""
        return (schema or "").strip() or self.default_schema

    def path(self, name: str, schema: str | None = None) -> str:
        return f"{self.root.rstrip('/')}/{self.schema_name(schema)}/{name}"

    def table(self, name: str, schema: str | None = None) -> Table:
        return Table(self.spark, self.path(name, schema))

    def expose(
        self,
        name: str,
        schema: str | None = None,
        comments: Mapping[str, str] | None = None,
    ) -> str:
        """Register the table as the catalog view `<schema>.<name>` and return that name for `spark.table` or SQL.

        The view is saved in the table's metadata, so every later publish updates it, regardless of the job.
        `comments` maps column names to descriptions.
        """
        view = View(self.schema_name(schema), name, dict(comments or {}))
        self.table(name, schema).latest().publish(view=view)
        return view.full_name
