"""Detect record boundaries in a block of LF-terminated lines.

Boundaries depend only on delimiters and line endings, so a text and its much shorter *shape* split
at the same lines. The parser *state* between lines is the delimiter count of the incomplete record.
Public functions take column names and read the file's record width from the ``width`` column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    element_at,
    format_string,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from rulepress.functions.arrays import let
from rulepress.functions.caching import built_once
from rulepress.functions.delimited import (
    PADDING,
    count_character,
    delimiter_pattern,
    is_blank,
    is_terminated,
    strip_last_character,
)

# Placeholder for any text that is neither a delimiter nor padding.
_FILLER = "x"


@built_once
def shape_of(text: str, sep: str) -> Column:
    """Collapse the content of each field to a single placeholder character."""
    delimiter = delimiter_pattern(sep)
    return regexp_replace(text, rf"[^{delimiter}{PADDING}][^{delimiter}\n]*+", _FILLER)


@built_once
def terminated_counts(shape: str, sep: str) -> Column:
    """Return the distinct delimiter counts of lines that end with a delimiter."""
    lines = array_distinct(split(shape, "\n"))
    terminated = F.filter(lines, lambda line: is_terminated(line, sep))
    return array_distinct(
        transform(terminated, lambda line: count_character(line, sep))
    )


@built_once
def pieces(text: str, state: str, sep: str) -> Column:
    """Split the text into segments at record boundaries.

    The last segment holds the incomplete record, which may be empty. It is the only segment that
    does not end in LF, because a placeholder character is appended to it.
    """
    return _split_records(col(text), col(state), sep)


@built_once
def first_piece(text: str, state: str, sep: str) -> Column:
    """Return the text up to the first record boundary, or all of it if there is none."""
    pattern = format_string(rf"\A{_record_pattern(sep)}", col("width") - col(state))
    return coalesce(regexp_substr(text, pattern), text)


@built_once
def record_count(shape: str, state: str, sep: str) -> Column:
    """Count the records that end in a block, assuming it is the last block of its file."""

    def count_records(segments: Column) -> Column:
        return array_size(segments) - is_blank(
            strip_last_character(element_at(segments, -1))
        ).cast("int")

    return let(pieces(shape, state, sep), count_records)


@built_once
def moves(shape: str, sep: str) -> Column:
    """Compute a block's state transition for every possible entry state.

    Each transition holds the exit ``state``, the number of completed records (``closed``) and the
    number of lines after the block's last completed record (``open``).

    A line containing a full record also terminates any incomplete record before it. Only the prefix
    through the first such line depends on the entry state, so the suffix is scanned just once.
    """
    single_line_record = _record_pattern(sep, not_across=r"\n")
    prefix_pattern = format_string(rf"(?sm)\A.*?^{single_line_record}", "width")

    def build_transitions(prefix: Column) -> Column:
        prefix_transitions = transform(
            sequence(lit(0), "width"),
            lambda state: _compute_transition(prefix, state, sep),
        )
        suffix_transition = _compute_transition(
            substr(shape, length(prefix) + 1), lit(0), sep
        )
        return let(
            suffix_transition,
            lambda second: transform(
                prefix_transitions, lambda first: _combine_transitions(first, second)
            ),
        )

    return let(coalesce(regexp_substr(shape, prefix_pattern), shape), build_transitions)


def _record_pattern(sep: str, not_across: str = "") -> str:
    """Build a record regex template with a placeholder for the remaining delimiter count.

    The record ends if the line ends after that many delimiters. Otherwise it extends to the end of
    the line containing the next delimiter.
    """
    delimiter = delimiter_pattern(sep).replace("%", "%%")
    field = f"[^{delimiter}{not_across}]*+{delimiter}"
    line_end = rf"(?<={delimiter})[{PADDING}&&[^\n]]*+\n"
    return rf"(?:{field}){{%d}}+(?:{line_end}|{field}[^\n]*+\n)"


def _split_records(text: Column, state: Column, sep: str) -> Column:
    record = _record_pattern(sep)
    pattern = format_string(
        rf"\A{record}|(?!\A){record}|(?s).+", col("width") - state, "width"
    )
    return regexp_extract_all(concat(text, lit(_FILLER)), pattern, 0)


def _compute_transition(shape: Column, state: Column, sep: str) -> Column:
    def build_transition(segments: Column) -> Column:
        n_closed = size(segments) - 1
        carried_state = when(n_closed == 0, state).otherwise(0)
        exit_state = carried_state + count_character(element_at(segments, -1), sep)
        n_open_lines = count_character(element_at(segments, -1), "\n")
        return struct(
            exit_state.alias("state"),
            n_closed.alias("closed"),
            n_open_lines.alias("open"),
        )

    return let(_split_records(shape, state, sep), build_transition)


def _combine_transitions(first: Column, second: Column) -> Column:
    """Combine the prefix and suffix transitions by summing their fields.

    States can be summed too, because the prefix ends in state 0 unless the suffix is empty.
    """
    return struct(
        *(
            (first[name] + second[name]).alias(name)
            for name in ("state", "closed", "open")
        )
    )
