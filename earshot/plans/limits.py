"""Size thresholds for choosing execution plans. They never drop rows or change results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigurableLimit:
    """A limit that can be overridden per session through the Spark config key ``setting``."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.setting, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.setting} must be at least 1, not {value}")
        return value


# Maximum row count at which an id table, such as the alias map, is broadcast rather than shuffled.
BROADCAST_ROWS = ConfigurableLimit("spark.earshot.broadcastRows", 2_000_000)

# Play rows per training block. The rows of a heavy user or artist are split across many blocks.
TRAINING_BLOCK_ROWS = ConfigurableLimit("spark.earshot.trainingBlockRows", 4_000_000)

# Maximum MB a training job shuffles before its files are cleaned up. One iteration always runs.
TRAINING_JOB_MEGABYTES = ConfigurableLimit("spark.earshot.trainingJobMegabytes", 1_500)

# Maximum MB shuffled per training iteration. Above this, vectors are exchanged through tables.
TRAINING_SHUFFLE_MEGABYTES = ConfigurableLimit(
    "spark.earshot.trainingShuffleMegabytes", 500
)

# Vectors per side of each tile in a top-k search.
TILE_VECTORS = ConfigurableLimit("spark.earshot.tileVectors", 100_000)

# Multiply-adds per block of the sparse matrix product that counts shared listeners.
OVERLAP_BLOCK_WORK = ConfigurableLimit("spark.earshot.overlapBlockWork", 8_000_000)
