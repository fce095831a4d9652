"""Boolean cleaner for qualification flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidsight.functions.text import col_of, strip_ws

# The fixed vocabulary, compared after stripping and lower-casing.
TRUE_WORDS = ["true", "yes", "1", "qualified"]
FALSE_WORDS = ["false", "no", "0", "disqualified", "n/a", ""]


def clean_bool(c: Column | str) -> Column:
    """True, false or null from the fixed vocabulary; null raw stays null."""
    t = F.lower(strip_ws(col_of(c)))
    return F.when(t.isin(TRUE_WORDS), F.lit(True)).when(t.isin(FALSE_WORDS), F.lit(False))


def qualified_status(c: Column | str) -> Column:
    """A technical status text that reads as qualified.

    ``Qualified`` and ``Technically Qualified`` qualify; ``Disqualified`` and
    ``Not Qualified`` do not, although they contain the word.
    """
    t = F.lower(col_of(c))
    return F.coalesce(
        t.contains("qualified") & ~t.contains("disqualified") & ~t.contains("not qualified"),
        F.lit(False),
    )
