"""Temporary Spark configuration scoped to a single step."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_lock = Lock()
_active_scope_counts: Counter[tuple[SparkSession, str]] = Counter()


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` for the duration of the block, skipping keys that are explicitly set on the session.

    Keys are reference-counted: if blocks overlap across threads, a key stays set until the last one exits.
    """
    with _lock:
        applied_keys = [
            key
            for key in settings
            if (spark, key) in _active_scope_counts or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            spark.conf.set(key, settings[key])
            _active_scope_counts[spark, key] += 1
    try:
        yield
    finally:
        with _lock:
            for key in applied_keys:
                _active_scope_counts[spark, key] -= 1
                if not _active_scope_counts[spark, key]:
                    del _active_scope_counts[spark, key]
                    spark.conf.unset(key)
