"""Text helpers: address splitting, whole-number parsing and HTML escaping."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(col: Column) -> Column:
    """NULL for NULL, empty or all-space text; otherwise the text trimmed of spaces."""
    trimmed = F.trim(col)
    return F.when(trimmed != F.lit(""), trimmed)


def parse_whole_number(col: Column, what: str = "value") -> Column:
    """Read text as a whole number (bigint), ignoring surrounding spaces.

    NULL, empty or all-space text gives NULL. Any other text that is not an
    optionally signed run of digits fails the job, whatever the session's ANSI
    setting, because a silently dropped figure would corrupt a running total.
    """
    text = blank_to_null(col)
    return (
        F.when(text.isNull(), F.lit(None).cast("bigint"))
        .when(text.rlike(r"^[+-]?[0-9]+\z"), text.cast("bigint"))
        .otherwise(
            F.raise_error(F.concat(F.lit(f"not a whole number in {what}: '"), col, F.lit("'"))).cast(
                "bigint"
            )
        )
    )


def split_at_first(col: Column, sep: str = ",") -> tuple[Column, Column]:
    """Split at the first ``sep``: (text before, text after).

    Without a separator the first part is NULL and the second the whole text;
    spaces and later separators are kept in the second part.
    """
    pos = F.instr(col, sep)
    head = F.when(pos > 0, F.substring_index(col, sep, 1))
    tail = F.when(pos > 0, col.substr(pos + len(sep), F.length(col))).otherwise(col)
    return head, tail


def part_from_right(parts: Column, n: int, max_parts: int = 4) -> Column:
    """The ``n``-th element from the right of a split array, like PARSENAME.

    NULL when the part is missing or empty, or when there are more than
    ``max_parts`` parts.
    """
    return F.when(
        F.size(parts) <= max_parts,
        F.nullif(F.try_element_at(parts, F.lit(-n)), F.lit("")),
    )


_HTML_ENTITIES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")]


def html_escape(col: Column) -> Column:
    """Escape ``&``, ``<`` and ``>`` (ampersand first) for an HTML cell."""
    out = col
    for raw, entity in _HTML_ENTITIES:
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out
