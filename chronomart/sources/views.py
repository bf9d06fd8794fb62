"""Catalog views that let any Spark user query a published table without this library."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


class View(NamedTuple):
    """The catalog view `<schema>.<name>` and its column comments."""

    schema: str
    name: str
    comments: Mapping[str, str]

    @property
    def full_name(self) -> str:
        return f"{_quote_identifier(self.schema)}.{_quote_identifier(self.name)}"

    def point_at(
        self,
        spark: SparkSession,
        root: str,
        folders: Sequence[str],
        columns: StructType,
    ) -> None:
        """Create or update the view to select `columns` from the given Parquet directories under `root`."""
        query = _build_select_sql(root, folders, columns)
        if spark.catalog.tableExists(self.full_name) and not self.comments:
            # Unlike replacing the view, ALTER VIEW keeps it available throughout, but it drops column comments.
            spark.sql(f"ALTER VIEW {self.full_name} AS {query}")
            return
        column_defs = (
            f"{_quote_identifier(name)} COMMENT {_quote_literal(self.comments.get(name, ''))}"
            for name in columns.names
        )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(self.schema)}")
        spark.sql(
            f"CREATE OR REPLACE VIEW {self.full_name} ({', '.join(column_defs)}) AS {query}"
        )


def _build_select_sql(root: str, folders: Sequence[str], columns: StructType) -> str:
    if not folders:
        null_columns = (
            f"CAST(NULL AS {field.dataType.simpleString()}) {_quote_identifier(field.name)}"
            for field in columns
        )
        return f"SELECT {', '.join(null_columns)} WHERE false"
    path_glob = _quote_identifier(root + "/{" + ",".join(folders) + "}")
    return f"SELECT {', '.join(map(_quote_identifier, columns.names))} FROM parquet.{path_glob} WITH (mergeSchema = true)"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
