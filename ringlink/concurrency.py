"""Submit independent Spark jobs concurrently, so that one job's straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Hashable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import wraps
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_CONCURRENT_STEPS = 6


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run ``steps`` in a thread pool and return their results in order. Errors are raised after all steps finish."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def computed_once(method: Callable[..., Result]) -> Callable[..., Result]:
    """Memoise a method per instance and arguments. Concurrent callers block until the result is available."""

    @wraps(method)
    def wrapper(self: object, *args: Hashable) -> Result:
        cache_entry = (
            vars(self)
            .setdefault("_computed", {})
            .setdefault((method, args), {"lock": Lock()})
        )
        with cache_entry["lock"]:
            if "result" not in cache_entry:
                cache_entry["result"] = method(self, *args)
        return cache_entry["result"]

    return wrapper


def stage(method: Callable[..., Result]) -> property:
    """Create a thread-safe cached property using :func:`computed_once`."""
    return property(computed_once(method))
