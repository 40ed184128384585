"""Size thresholds that determine a job's execution plan. They do not affect its results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    """An integer limit that can be overridden with the Spark session config ``key``."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Lookup tables above this size use a shuffle join, and only their hot keys are broadcast.
MAX_BROADCAST_BYTES = ConfigLimit("spark.plaudit.broadcastBytes", 64 << 20)
# Word lists above this length are joined instead of being inlined in the query plan.
MAX_INLINE_ENTRIES = ConfigLimit("spark.plaudit.inlineEntries", 50_000)
# Approximate maximum number of feature counts per block of logistic regression rows.
MAX_BLOCK_ENTRIES = ConfigLimit("spark.plaudit.blockEntries", 16_000_000)
# Approximate maximum number of logistic regression coefficients per shard, including all fits and solver history.
MAX_DENSE_COEFFICIENTS = ConfigLimit("spark.plaudit.denseCoefficients", 4_000_000)
# Logistic regression raises an error if it does not converge within this many iterations.
MAX_SOLVER_ITERATIONS = ConfigLimit("spark.plaudit.solverSteps", 2_000)
