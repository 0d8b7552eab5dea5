"""Spark session setup, with default configuration tuned for the jobs."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_STEPS = 4

# These settings do not affect job results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Adaptive query execution splits skewed join partitions. Above 2000 shuffle partitions it only
    # detects skew if the sizes of unusually large blocks are recorded accurately.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Triples compress by more than 10x, so even one megabyte is worth splitting into partitions.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Text takes many times more memory in a Python worker, so keep Arrow batches small.
    "spark.sql.execution.arrow.maxBytesPerBatch": "6000000",
    # Streaming state is never evicted, so keep it in RocksDB rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and spark-submit options override the defaults."""
    builder = SparkSession.builder.appName("tripleloom")
    if master:
        builder = builder.master(master)
    submit_conf = _get_submit_conf()
    defaults = {
        name: submit_conf.get(name, value) for name, value in DEFAULT_SETTINGS.items()
    }
    return builder.config(map=defaults | dict(settings or {})).getOrCreate()


def _get_submit_conf() -> SparkConf:
    # Under spark-submit the JVM is already running; attach to it to read the submitted options.
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        SparkContext._ensure_initialized()
    return SparkConf()


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently to use idle cores, and return their results in order.

    Spark jobs inherit the caller's job group. A step's error is raised once running steps finish.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_STEPS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Return a Spark size setting, such as ``10MB``, in bytes."""
    setting = spark.conf.get(name).strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
