"""``Column -> Column`` cleaners applied across whole tables."""

from bidsight.functions.dates import clean_datetime, datetime_warning
from bidsight.functions.flags import clean_bool, qualified_status
from bidsight.functions.hierarchy import (
    buyer_from_department,
    items_count,
    split_department,
    split_items,
)
from bidsight.functions.numbers import clean_amount, clean_int, digits_to_int, round2
from bidsight.functions.text import (
    BID_ID_PATTERN,
    clean_text,
    extract_bid_id,
    first_line,
    has_bid_id,
    is_blank,
    nfkc,
    strip_ws,
)

__all__ = [
    "BID_ID_PATTERN",
    "buyer_from_department",
    "clean_amount",
    "clean_bool",
    "clean_datetime",
    "clean_int",
    "clean_text",
    "datetime_warning",
    "digits_to_int",
    "extract_bid_id",
    "first_line",
    "has_bid_id",
    "is_blank",
    "items_count",
    "nfkc",
    "qualified_status",
    "round2",
    "split_department",
    "split_items",
    "strip_ws",
]
