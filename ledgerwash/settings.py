"""Session-level thresholds at which operators switch to their large-data strategies.

They affect only how work is distributed across tasks, never the results.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark configuration property with a default value."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum measured size of a lookup table that is broadcast rather than shuffled.
BROADCAST_BYTES = Setting("spark.ledgerwash.broadcastBytes", 32 * 2**20)

# In a shuffle lookup join, keys with more rows than this are salted across several tasks.
ROWS_PER_SALT = Setting("spark.ledgerwash.rowsPerSalt", 20_000)

# Maximum rows per group that a single task may sort or buffer.
GROUP_ROWS = Setting("spark.ledgerwash.groupRows", 200_000)

# Maximum names per side compared in one cell of a similarity join bucket.
NAMES_PER_CELL = Setting("spark.ledgerwash.cellNames", 4096)

# Maximum names per block that a similarity join compares without a metric index.
MAX_UNINDEXED_NAMES = Setting("spark.ledgerwash.unindexedNames", 512)

# Approximate limit on similar pairs per name in the first pass of a fuzzy merge.
WAVE_PAIRS_PER_NAME = Setting("spark.ledgerwash.wavePairsPerName", 16)

# Clustered table batches with up to this many rows are fully scanned, without Bloom filters.
MAX_UNFILTERED_ROWS = Setting("spark.ledgerwash.unfilteredRows", 4096)

# Maximum keys that a clustered table lookup collects to the driver. Larger key sets are checked
# against the Bloom filters on the executors.
MAX_COLLECTED_KEYS = Setting("spark.ledgerwash.collectedKeys", 2**16)

SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
