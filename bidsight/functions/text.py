"""Text cleaners: Unicode compatibility form, blanks, first line, sentinels.

Everything runs inside the JVM. Spark SQL has no Unicode normalization
function, so NFKC comes from ICU4J (shipped with Spark for collations)
through ``reflect``; only values holding a non-ASCII character take that
path, because ASCII text is already in NFKC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's ``str.isspace`` sees it: Java's Unicode
# ``\s`` plus the four ASCII information separators.
WHITESPACE_CLASS = r"[\s\x1c-\x1f]"
# The same characters listed out, for ``btrim`` (no regular expression).
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Text that cleaning turns into null (matched case-sensitively).
TEXT_SENTINELS = ["", "N/A", "null", "None", "na", "NA"]

# The canonical tender number: GEM/<year>/<one upper-case letter>/<digits>.
BID_ID_PATTERN = r"GEM/[0-9]{4}/[A-Z]/[0-9]+"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Column expressions are trees: an intermediate used several times is
    copied into every use. Binding it through a one-element ``transform``
    computes it once and keeps the generated code small.
    """
    return F.get(F.transform(F.array(value), body), 0)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (line feeds included)."""
    return F.btrim(col_of(c), F.lit(WHITESPACE_CHARS))


def nfkc(c: Column | str) -> Column:
    """Unicode NFKC; ASCII values (and null) pass through untouched."""
    c = col_of(c)
    normalized = F.call_function(
        "reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c, F.lit(True)
    )
    return F.when(c.rlike(r"[^\x00-\x7F]"), normalized).otherwise(c)


def first_line(c: Column | str) -> Column:
    """Text before the first line feed, stripped."""
    return strip_ws(F.substring_index(col_of(c), "\n", 1))


def clean_text(c: Column | str) -> Column:
    """The text cleaner of every normalize job.

    NFKC, runs of spaces and tabs to one space, strip, first line, strip,
    then the sentinels (empty, ``N/A``, ``null``, ``None``, ``na``, ``NA``)
    to null. Case is kept; zero-width characters are kept.
    """
    t = nfkc(c)
    t = F.regexp_replace(t, "[ \t]+", " ")
    t = strip_ws(t)
    t = F.substring_index(t, "\n", 1)
    t = strip_ws(t)
    return let(t, lambda v: F.when(v.isin(TEXT_SENTINELS), F.lit(None).cast("string")).otherwise(v))


def extract_bid_id(c: Column | str) -> Column:
    """Leftmost canonical tender number inside the text, or null."""
    return F.regexp_substr(col_of(c), F.lit(BID_ID_PATTERN))


def has_bid_id(c: Column | str) -> Column:
    """True when the text holds a canonical tender number (false for null)."""
    return F.coalesce(col_of(c).rlike(BID_ID_PATTERN), F.lit(False))


def is_blank(c: Column | str) -> Column:
    """Null, or nothing but white space."""
    c = col_of(c)
    return c.isNull() | (strip_ws(c) == "")
