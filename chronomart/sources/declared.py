"""Source tables with a declared schema."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chronomart.sources.tables import Table

CATALOG_PREFIX = "catalog:"
SELF_DESCRIBING_FORMATS = ("parquet", "orc")


class MissingColumnsError(ValueError):
    """Raised when a source is missing required columns."""


@dataclass(frozen=True)
class Source:
    """An external table, defined by its name, DDL schema string and file format."""

    name: str
    columns: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def read(
        self, spark: SparkSession, location: str, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Read `columns` (default: all declared columns), cast to their declared types.

        `location` is either a folder containing the files `<name>.<format>` or a stored table `<name>`, or
        `catalog:<schema>` for a catalog table.

        A missing column raises an error, because filling it with nulls would make every row appear changed.
        Text formats have no embedded schema to validate, so a line that violates the declared schema fails the job.
        """
        declared_schema = self.schema
        required_schema = (
            StructType([declared_schema[name] for name in columns])
            if columns
            else declared_schema
        )
        source_df = self._load(spark, location)
        source_cols = {name.lower() for name in source_df.columns}
        missing_cols = [
            name for name in required_schema.names if name.lower() not in source_cols
        ]
        if missing_cols:
            raise MissingColumnsError(
                f"source {self.name} lacks {', '.join(missing_cols)}"
            )
        return source_df.to(required_schema)

    def read_stream(
        self, spark: SparkSession, folder: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the files that land in `folder` as a stream, oldest first."""
        reader = (
            spark.readStream.format(self.format)
            .schema(self.schema)
            .options(**self.options)
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.load(folder)

    def _load(self, spark: SparkSession, location: str) -> DataFrame:
        if location.startswith(CATALOG_PREFIX):
            return spark.table(f"{location.removeprefix(CATALOG_PREFIX)}.{self.name}")
        table = Table(spark, f"{location}/{self.name}")
        if table.latest().exists:
            return table.read()
        reader = spark.read.format(self.format)
        if self.format not in SELF_DESCRIBING_FORMATS:
            reader = reader.schema(self.schema).options(
                mode="FAILFAST", enforceSchema=False
            )
        return reader.options(**self.options).load(
            f"{location}/{self.name}.{self.format}"
        )
