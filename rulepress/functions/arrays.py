"""Small helpers for array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    collect_list,
    collect_set,
    sort_array,
    struct,
    transform,
)


def empty_string_array() -> Column:
    """Return an empty ``array<string>``."""
    return array().cast("array<string>")


def or_empty(name: str) -> Column:
    """Return the named array column with nulls replaced by empty arrays."""
    return coalesce(name, array()).alias(name)


def sorted_list(column: Column | str) -> Column:
    """Aggregate a group's non-null values into an array in ascending order."""
    return sort_array(collect_list(column))


def sorted_set(column: Column | str) -> Column:
    """Aggregate a group's distinct non-null values into an array in ascending order."""
    return sort_array(collect_set(column))


def concat_in_order(text: str, by: str) -> Column:
    """Concatenate a group's ``text`` values, ordered by the ``by`` column."""
    return array_join(sorted_list(struct(by, text))[text], "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression used inside a lambda for every array element.
    """
    return transform(array(value), body)[0]
