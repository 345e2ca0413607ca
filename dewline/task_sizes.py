"""Partition size limits for tasks that sort readings.

Spark sizes partitions by compressed bytes, but readings are more than ten times larger in memory.
"""

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

MAX_TASK_BYTES = 16 * 1024 * 1024
TASK_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SETTINGS = (TASK_BYTES_SETTING, "spark.sql.files.maxPartitionBytes")

_lock = Lock()
_open_blocks: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Cap the session's partition size settings at ``MAX_TASK_BYTES`` until the last context across all threads exits."""
    with _lock:
        if spark not in _open_blocks:
            _original_settings[spark] = {
                name: spark.conf.get(name, None) for name in _SETTINGS
            }
            for name in _SETTINGS:
                spark.conf.set(
                    name, min(_parse_bytes(spark.conf.get(name)), MAX_TASK_BYTES)
                )
        _open_blocks[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _open_blocks[spark] -= 1
            if not _open_blocks[spark]:
                del _open_blocks[spark]
                for name, original_value in _original_settings.pop(spark).items():
                    if original_value is None:
                        spark.conf.unset(name)
                    else:
                        spark.conf.set(name, original_value)


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
