"""Measure Spark task result sizes and shuffle, spill and output bytes from the event log."""

from __future__ import annotations

import json
import random
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def measure_data_transfer(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Yield a counter of data transfer in MB, populated when the context exits.

    ``to_application`` counts task results sent to the driver; ``moved`` counts data shuffled, spilled or written.
    """
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    megabytes = Counter()
    folder.mkdir()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield megabytes
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "events").read_text().split("\n"):
        if '"SparkListenerTaskEnd"' in line and (
            metrics := json.loads(line).get("Task Metrics")
        ):
            bytes_written = (
                metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
                + metrics["Output Metrics"]["Bytes Written"]
            )
            megabytes["to_application"] += metrics["Result Size"] / 1e6
            megabytes["moved"] += (bytes_written + metrics["Disk Bytes Spilled"]) / 1e6


def make_large_vocab_reviews(n_rows: int, n_rare_words: int) -> list[tuple]:
    """Generate prepared reviews from a few common words correlated with the label and many random rare words."""
    rng, rows = random.Random(5), []
    for review_id in range(n_rows):
        label = review_id % 2
        words = [
            f"w{int(rng.triangular(0, 60, 15 + 30 * label))}"
            for _ in range(rng.randint(0, 30))
        ]
        words += [
            f"r{rng.randrange(5 * n_rows * n_rare_words)}"
            for _ in range(rng.randint(0, 2 * n_rare_words))
        ]
        rows.append(
            (
                review_id,
                "train" if review_id % 5 else "test",
                " ".join(words + words[-1:]) or None,
                label,
                1,
                1,
                [],
            )
        )
    return rows
