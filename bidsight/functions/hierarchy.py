"""Buyer hierarchy and item list splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidsight.functions.text import clean_text, col_of, let, strip_ws


def _trim_expr(x: Column) -> Column:
    return strip_ws(x)


def split_department(c: Column | str) -> tuple[Column, Column, Column]:
    """(ministry, department, buyer) from ``Ministry / Department / Office``.

    The text is cleaned first. Ministry is the part before the first slash
    and department the rest; without a slash ministry is null and the whole
    text is the department. Buyer is the last non-empty slash-separated piece.
    """
    parts = let(clean_text(c), _split_parts)
    return parts["ministry"], parts["department"], parts["buyer"]


def _split_parts(d: Column) -> Column:
    has_slash = d.contains("/")
    rest = F.substring(d, F.instr(d, "/") + 1, F.length(d))
    pieces = F.filter(F.transform(F.split(d, "/"), _trim_expr), lambda x: x != "")
    return F.struct(
        F.when(has_slash, strip_ws(F.substring_index(d, "/", 1))).alias("ministry"),
        F.when(has_slash, strip_ws(rest)).otherwise(d).alias("department"),
        F.try_element_at(pieces, F.lit(-1)).alias("buyer"),
    )


def buyer_from_department(c: Column | str) -> Column:
    """Last non-empty slash-separated piece of the text, trimmed."""
    pieces = F.filter(F.transform(F.split(col_of(c), "/"), _trim_expr), lambda x: x != "")
    return F.try_element_at(pieces, F.lit(-1))


def split_items(c: Column | str) -> Column:
    """Comma-split category into stripped, non-empty items; null stays null."""
    return F.filter(F.transform(F.split(col_of(c), ","), _trim_expr), lambda x: x != "")


def items_count(c: Column | str) -> Column:
    """Number of elements of a stored item list, 0 when the list is null."""
    items = col_of(c)
    return F.when(items.isNull(), 0).otherwise(F.size(items)).cast("long")
