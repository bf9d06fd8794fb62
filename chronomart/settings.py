"""Partitioning, bucketing and skew settings, read from the Spark session configuration."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    key: str
    default: int
    minimum: int = 0

    def get(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < self.minimum:
            raise ValueError(f"{self.key} must be at least {self.minimum}, not {value}")
        return value


# Skew threshold: a key with fewer rows than this is not worth splitting across window tasks.
HOT_KEY_ROWS = IntSetting("spark.chronomart.hotKeyRows", 100_000, minimum=1)

# A key with more versions than this is split into time bins (cells) before facts are joined to it.
VERSIONS_PER_CELL = IntSetting("spark.chronomart.versionsPerCell", 200, minimum=6)

# A similarity bucket with more strings than this is split before comparison.
TEXTS_PER_BUCKET = IntSetting("spark.chronomart.textsPerBucket", 100, minimum=1)

# Number of surrogate keys per range partition in history and dimension tables.
KEYS_PER_RANGE = IntSetting("spark.chronomart.keysPerRange", 1_000_000, minimum=1)

# Number of hash buckets for other keyed tables; 0 means one per cluster core.
KEY_BUCKETS = IntSetting("spark.chronomart.keyBuckets", 0)

# Number of deliveries stored per folder in a stream's ledger.
DELIVERIES_PER_FOLDER = IntSetting(
    "spark.chronomart.deliveriesPerFolder", 100, minimum=1
)
