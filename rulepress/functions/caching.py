"""Cache large constant expressions that take hundreds of JVM calls to build."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize a column builder, keyed by its arguments and the active SparkContext."""

    @lru_cache(maxsize=1024)
    def cached_build(_: SparkContext, *args: Hashable) -> Column:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> Column:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
