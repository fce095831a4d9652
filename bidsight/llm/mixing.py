"""Mix documents so that domains reach target shares of all tokens.

Documents belong to domains softly. A naive Bayes classifier learned from labelled
documents gives each document a probability for every domain, and a document's tokens
count towards the domains in these proportions. A rate for each document, how often it
is to be seen, is then fitted by projected gradient steps on the squared distance
between the expected tokens of the domains and their targets. A step needs only one sum
for each domain, so documents never leave the executors.

Everything runs as Spark DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidsight.functions.text import let
from bidsight.llm.tables import shuffled, staged

BUCKETS = 4096
#: Words of one text repeat its style, so a text counts as at most this many independent ones.
EVIDENCE_WORDS = 20
MAX_LABELLED = 20_000


@dataclass(frozen=True)
class DomainModel:
    """Log-probabilities of word buckets by domain."""

    domains: list[str]
    weights: list[list[float]]

    def memberships(self, words: Column) -> Column:
        """Probability of each domain (an array in the order of ``domains``) for an array of words."""

        def evidence(buckets: Column) -> Column:
            scale = F.least(F.lit(1.0), EVIDENCE_WORDS / F.greatest(F.size(buckets), F.lit(1)))
            return F.array(*[scale * total(buckets, _doubles(w)) for w in self.weights])

        def total(buckets: Column, weights: Column) -> Column:
            return F.aggregate(buckets, F.lit(0.0), lambda so_far, b: so_far + F.get(weights, b))

        def normalised(logs: Column) -> Column:
            return let(
                F.transform(logs, lambda x: F.exp(x - F.array_max(logs))),
                lambda e: F.transform(e, lambda x: x / F.aggregate(e, F.lit(0.0), lambda a, b: a + b)),
            )

        return let(let(F.transform(words, _bucket), evidence), normalised)


def _doubles(values: list[float]) -> Column:
    """An array literal, parsed once when the query is planned."""
    return F.from_json(F.lit(str([round(v, 6) for v in values])), "array<double>")


def _logs(counts: list[float]) -> list[float]:
    total = sum(counts)
    return [log(n / total) for n in counts]


def _bucket(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(BUCKETS))


def _words(text: Column) -> Column:
    """The words of a text; none for null or empty."""
    return F.when(F.length(text) > 0, F.split(text, " ")).otherwise(F.array().cast("array<string>"))


def learn_domains(docs: DataFrame, labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> DomainModel:
    """Learn domains from ``labelled`` (``doc_id``, ``domain``), using at most ``max_labelled`` of its documents.

    Rows with a null id or domain teach nothing. Every domain counts as equally likely
    beforehand.
    """
    labelled = (
        labelled.where("doc_id is not null and domain is not null").groupBy("doc_id").agg(F.min("domain").alias("domain"))
        .orderBy(shuffled(F.col("doc_id")), "doc_id").limit(max_labelled)
    )
    counts = (
        docs.select("doc_id", "text").join(F.broadcast(labelled), "doc_id")
        .select("domain", F.explode(_words(F.col("text"))).alias("word"))
        .groupBy("domain", _bucket(F.col("word")).alias("bucket")).count()
    )
    seen: dict[str, list[float]] = {}
    for domain, bucket, count in counts.collect():
        seen.setdefault(domain, [0.5] * BUCKETS)[bucket] += count
    domains = sorted(seen)
    return DomainModel(domains, [_logs(seen[d]) for d in domains])


def mix(
    docs: DataFrame,
    model: DomainModel,
    targets: dict[str, float],
    keep: list[str],
    min_rate: float = 1.0,
    tolerance: float = 1e-4,
    max_steps: int = 60,
) -> DataFrame:
    """Rates that bring the expected token shares of the domains to ``targets``.

    A document's tokens are its words. ``targets`` are relative; domains that the model
    knows and ``targets`` lacks get none beyond what ``min_rate`` leaves them. The total
    is the smallest for which no domain needs fewer tokens than ``min_rate`` times what
    it has, so with the default of 1 no document is lost, and rare domains repeat. Steps
    end when one moves no domain by more than ``tolerance`` of all tokens.

    Returns for every row of ``docs`` a struct ``row`` of its ``keep`` columns, ``tokens``,
    ``memberships``, ``rate`` and ``copies``, the whole number of times to see it (rates
    are rounded up or down by a hash of the id and the row's place in ``docs``, so that they
    hold on average, also over exact copies and repeated ids).
    Null and empty texts have no tokens and the rate 1. Rows are treated one by one,
    repeated rows and null ids alike. Without a known domain every rate is 1.
    """
    text = F.col("text")
    members = staged(
        docs.select(
            F.struct(*keep).alias("row"),
            F.size(_words(text)).alias("tokens"),
            (F.xxhash64("doc_id", F.monotonically_increasing_id()).bitwiseAND(F.lit((1 << 32) - 1)) / float(1 << 32)).alias("chance"),
            (model.memberships(_words(text)) if model.domains else F.array().cast("array<double>")).alias("memberships"),
        ),
        "memberships",
    )
    n = range(len(model.domains))
    share = [F.col("memberships")[i] for i in n]
    held = lambda rate: [
        float(x or 0) for x in members.agg(F.lit(0), *[F.sum(rate * F.col("tokens") * share[i]) for i in n]).first()[1:]
    ]
    rate, before = F.lit(1.0), held(F.lit(1.0))
    wanted = [max(targets.get(d, 0.0), 0.0) for d in model.domains]
    reachable = [(b, w) for b, w in zip(before, wanted) if b > 0 and w > 0]
    if reachable:
        total = max(min_rate * b / w for b, w in reachable)
        goal, now = [w * total for w in wanted], before
        for _ in range(max_steps):
            # The gradient by rate, for each token of a document and scaled by what the domains hold.
            step = [(a - g) / b if b else 0.0 for a, g, b in zip(now, goal, before)]
            rate = F.greatest(F.lit(min_rate), rate - sum((share[i] * step[i] for i in n), F.lit(0.0)))
            last, now = now, held(rate)
            if max(abs(a - b) for a, b in zip(now, last)) <= tolerance * sum(goal):
                break
    rate = F.when(F.col("tokens") > 0, rate).otherwise(1.0)
    return members.select(
        "row", "tokens", "memberships", rate.alias("rate"), F.floor(rate + F.col("chance")).cast("int").alias("copies")
    )
