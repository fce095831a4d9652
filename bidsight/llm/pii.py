"""Personal data in text: patterns propose spans, checksums confirm, context adjusts.

Everything runs as Spark column expressions. A kind's pattern is applied once to cut
a text into matches and the gaps between them, whose lengths give the positions.

========  ===========================================  =====================
kind      confirmed by                                 kept
========  ===========================================  =====================
email     its pattern                                  always
ip        four parts of at most 255                    always
card      16 to 19 digits, Luhn checksum               always
phone     ``+`` and 8 to 15 digits                     always
iban      mod-97 checksum                              always
ssn       its pattern                                  if the context says so
========  ===========================================  =====================

The patterns start a match only where no longer one could have started, and never
give back what they took, so they stay linear on texts such as long runs of digits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidsight.functions.text import let

SPAN = "struct<kind:string,start:int,end:int,score:double>"
GROUP_ITEMS = 200
PAGE_CHARS = 2000
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
MIN_SCORE = 0.5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Luhn checksum: from the right, every second digit counts double, less 9 beyond 9."""
    doubled = lambda i: F.substring(_digits(value), -i, F.lit(1)).cast("int") * (2 - i % 2)
    return F.aggregate(
        F.sequence(F.lit(1), F.length(_digits(value))),
        F.lit(0),
        lambda total, i: total + doubled(i) - F.when(doubled(i) > 9, 9).otherwise(0),
    ) % 10 == 0


def _mod97(value: Column) -> Column:
    """IBAN checksum: country and check digits moved to the end, letters as 10 to 35."""
    code = F.replace(value, F.lit(" "), F.lit(""))
    code = F.concat(F.substring(code, F.lit(5), F.length(code)), F.substring(code, 1, 4))

    def step(rest: Column, i: Column) -> Column:
        char = F.ascii(F.substring(code, i, F.lit(1)))
        return F.when(char < 65, (rest * 10 + char - 48) % 97).otherwise((rest * 100 + char - 55) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(code)), F.lit(0), step) == 1


def _ip_parts(value: Column) -> Column:
    """Four parts of at most 255, whatever their leading zeros."""
    return F.forall(F.split(value, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))) <= 3) & F.forall(
        F.split(value, r"\."), lambda p: F.right(p, F.lit(3)).cast("int") <= 255
    )


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: where to look, what confirms a match, how sure that is."""

    name: str
    pattern: str
    hint: str  # a pattern that every text with a match contains, cheap to search
    valid: Callable[[Column], Column]
    score: float
    context: str


BASE_KINDS = [
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@", lambda v: F.lit(True), 0.9, "mail|contact|write",
    ),
    Kind(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]",
        _ip_parts, 0.6, r"\bip\b|address|server|host",
    ),
    Kind(
        "card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
        "[0-9](?:[ -]?[0-9]){15}", _luhn, 0.7, "card|credit|debit|visa|master",
    ),
    Kind(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]",
        lambda v: F.length(_digits(v)).between(8, 15), 0.6, "phone|tel|call|mobile|fax",
    ),
]
CHECKED_KINDS = [
    Kind(
        "iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        "[A-Z]{2}[0-9]{2}", _mod97, 0.7, "iban|account|bank|konto|cuenta|compte",
    ),
    Kind(
        "ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]-[0-9]{2}-[0-9]",
        lambda v: F.lit(True), 0.3, r"\bssn\b|social security|tax id",
    ),
]


def _in_order(items: Column, of: str, step: Callable[[Column, Column], Column]) -> Column:
    """Walk an array with a position: ``at``, where the walk ends, and ``out``, what it gave.

    ``step(at, item)`` returns the next ``at`` and an ``out`` of type ``of``. Adding to an
    array copies it, so results are gathered by groups of items, and these joined at the end.
    """

    def add(state: Column, item: Column) -> Column:
        return let(
            step(state["at"], item),
            lambda new: F.struct(new["at"].alias("at"), F.concat(state["out"], F.array(new["out"])).cast(f"array<{of}>").alias("out")),
        )

    def add_group(state: Column, number: Column) -> Column:
        group = F.slice(items, number * GROUP_ITEMS + 1, F.lit(GROUP_ITEMS))
        none = F.array().cast(f"array<{of}>")
        return let(
            F.aggregate(group, F.struct(state["at"].alias("at"), none.alias("out")), add),
            lambda new: F.struct(
                new["at"].alias("at"), F.concat(state["out"], F.array(new["out"])).cast(f"array<array<{of}>>").alias("out")
            ),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.floor(F.size(items) / GROUP_ITEMS).cast("int")),
        F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{of}>>").alias("out")),
        add_group,
        lambda state: F.struct(state["at"].alias("at"), F.flatten(state["out"]).alias("out")),
    )


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind, by start."""

    def place(at: Column, row: Column) -> Column:
        hit, before, after = row["hits"], row["gaps"], row["2"]
        start = at + F.length(before)
        near = F.lower(F.concat_ws(" ", F.right(before, F.lit(CONTEXT_CHARS)), F.left(after, F.lit(CONTEXT_CHARS))))
        score = F.when(
            kind.valid(hit), kind.score + F.when(near.rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
        ).otherwise(0.0)
        end = start + F.length(hit)
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), score.alias("score"))
        return F.struct(end.alias("at"), span.alias("out"))

    def found(parts: Column) -> Column:
        count = F.size(parts["hits"])
        rows = F.slice(F.arrays_zip(parts["hits"], parts["gaps"], F.slice(parts["gaps"], F.lit(2), count)), F.lit(1), count)
        return F.filter(let(rows, lambda r: _in_order(r, SPAN, place))["out"], lambda s: s["score"] >= MIN_SCORE)

    parts = F.struct(
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("hits"),
        F.split(text, kind.pattern, -1).alias("gaps"),
    )
    return F.when(text.rlike(kind.hint), let(parts, found)).otherwise(F.array().cast(f"array<{SPAN}>"))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data of every row of ``docs`` (``doc_id``, ``text``).

    Positions are code points of the whole text, ends exclusive. A null text counts as
    empty and has no spans. Rows are judged one by one, so repeated rows and null ids
    are returned as they come; other columns are ignored.

    Returns ``doc_id``; the counts ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``;
    ``base_sha256``, the digest of the spans of these four kinds; ``spans``, all spans
    as ``kind:start:end``; and ``scores``, the confidence of each.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select(
        "doc_id",
        F.struct(*[_spans(text, k).alias(k.name) for k in BASE_KINDS]).alias("base"),
        F.concat(*[_spans(text, k) for k in CHECKED_KINDS]).alias("more"),
    )
    base = F.concat(*[F.col(f"base.{k.name}") for k in BASE_KINDS])
    return found.select(
        "doc_id",
        *[F.size(f"base.{k.name}").cast("long").alias(f"n_{k.name}") for k in BASE_KINDS],
        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
        _listed(F.concat(base, "more")).alias("spans"),
        F.transform(F.concat(base, "more"), lambda s: s["score"]).alias("scores"),
    )


def mask_personal_data(text: Column) -> Column:
    """``text`` with every span of personal data replaced by its kind, as in ``[EMAIL]``.

    Of spans that overlap, the first gives the name and all are covered. Null stays null.
    """

    def part(pages: Column, start: Column, end: Column) -> Column:
        """Code points ``start`` to ``end``, looked up in the pages that hold them."""
        first = F.floor(start / PAGE_CHARS).cast("int")
        held = F.slice(pages, first + 1, F.floor(end / PAGE_CHARS).cast("int") - first + 1)
        return F.substring(F.array_join(held, ""), start - first * PAGE_CHARS + 1, end - start)

    def masked(found: Column) -> Column:
        def step(at: Column, span: Column) -> Column:
            name = F.concat(part(found["pages"], at, span["start"]), F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.struct(
                F.greatest(at, span["end"]).alias("at"), F.when(span["start"] >= at, name).otherwise("").alias("out")
            )

        return let(
            _in_order(found["spans"], "string", step),
            lambda done: F.concat(F.array_join(done["out"], ""), part(found["pages"], done["at"], F.length(text))),
        )

    spans = F.concat(*[_spans(text, k) for k in BASE_KINDS + CHECKED_KINDS])
    pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PAGE_CHARS}}}"), F.lit(0))
    ordered = lambda s: F.struct(F.array_sort(s, lambda a, b: a["start"] - b["start"]).alias("spans"), pages.alias("pages"))
    return F.when(
        text.isNotNull(), let(spans, lambda s: F.when(F.size(s) == 0, text).otherwise(let(ordered(s), masked)))
    )
