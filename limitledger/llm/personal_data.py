"""Find personal data in text by weak supervision.

Patterns propose spans.  Simple labelers vote on each span: its exact shape, a gazetteer of
domain endings, words near it, and its digits.  No span is labelled by hand: expectation
maximisation estimates from the votes alone how reliable every labeler is, and the resulting
classifier gives each span the chance of being personal data.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limitledger.llm.spans import described, labelled, match_spans

# The look-behind parts keep long runs from being searched again from each of their characters.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+"
CARD = r"[0-9]++(?:[\x20-][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Telephone numbers without a country code, and identity numbers in groups.
NUMBER = r"\(?[0-9]{3}\)?[\x20.-][0-9]{2,4}[\x20.-][0-9]{4}"

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "number")
CONTEXT = r"(?i)(mail|phone|tel|call|contact|fax|card|account|address|host|ssn|mobile)[^\n]{0,24}$"
ENDINGS = r"\.(com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$"
LABELERS = 4


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def candidate_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and one list of spans per kind, each span with its votes as a string of 0 and 1."""
    body = F.coalesce(F.col("text"), F.lit(""))
    octet = lambda part: part.rlike("^0*([0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$")
    long_enough = lambda s, low, high: F.length(_digits(s["match"])).between(low, high)
    card = lambda s: long_enough(s, 13, 19) & F.call_function("luhn_check", _digits(s["match"]))
    found = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).select(
        "doc_id",
        "text",
        match_spans(body, EMAIL).alias("email"),
        F.filter(match_spans(body, IP), lambda s: F.forall(F.split(s["match"], r"\."), octet)).alias("ip"),
        F.filter(match_spans(body, CARD), card).alias("card"),
        F.filter(match_spans(body, PHONE), lambda s: long_enough(s, 9, 15)).alias("phone"),
        match_spans(body, NUMBER).alias("number"),
    )
    base = F.concat(*BASE_KINDS)
    apart = lambda s: ~F.exists(base, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    found = found.withColumn("number", F.filter("number", apart))

    def voted(kind: str) -> Column:
        def votes(s: Column) -> Column:
            before = F.substr(F.col("text"), F.greatest(s["start"] - 39, F.lit(1)), F.least(s["start"], F.lit(40)))
            shape = s["match"].rlike(r"^\(?[0-9]{3}\)?[\x20-][0-9]{3}-[0-9]{4}$") if kind == "number" else F.lit(True)
            known = s["match"].rlike(ENDINGS) if kind == "email" else F.lit(kind in BASE_KINDS)
            varied = F.size(F.array_distinct(F.split(_digits(s["match"]), ""))) >= 4
            marks = [F.when(mark, "1").otherwise("0") for mark in (shape, known, before.rlike(CONTEXT), varied)]
            return s.withField("votes", F.concat(*marks))

        return F.transform(kind, votes)

    return found.select("doc_id", *[voted(kind).alias(kind) for kind in KINDS])


@dataclass(frozen=True)
class Reliability:
    """Share of personal spans, and how often each labeler votes for personal and for other spans."""

    share: float
    hits: tuple[float, ...]
    false_alarms: tuple[float, ...]

    def chance(self, votes: str) -> float:
        """Chance that a span with these votes is personal data."""
        odds = math.log(self.share / (1 - self.share))
        for vote, hit, alarm in zip(votes, self.hits, self.false_alarms):
            odds += math.log(hit / alarm) if vote == "1" else math.log((1 - hit) / (1 - alarm))
        return 1 / (1 + math.exp(-odds))


def estimate_reliability(spans: DataFrame, rounds: int = 50) -> Reliability:
    """Fit the labelers' reliabilities to the votes on all spans by expectation maximisation.

    The votes are counted by Spark; the steps run on the counts, one for each of the 16
    combinations of votes.
    """
    each = spans.select(F.explode(F.flatten(F.array(*[F.transform(kind, lambda s: s["votes"]) for kind in KINDS]))).alias("votes"))
    counts = {row["votes"]: row["count"] for row in each.groupBy("votes").count().collect()}
    fitted = Reliability(0.5, (0.8,) * LABELERS, (0.3,) * LABELERS)
    for _ in range(rounds if counts else 0):
        weights = {votes: (n * fitted.chance(votes), n * (1 - fitted.chance(votes))) for votes, n in counts.items()}
        totals = [sum(w[side] for w in weights.values()) for side in (0, 1)]
        # One span in each corner keeps every estimate between 0 and 1.
        rates = [
            tuple((sum(w[side] for v, w in weights.items() if v[k] == "1") + prior) / (totals[side] + 1) for k in range(LABELERS))
            for side, prior in ((0, 0.8), (1, 0.3))
        ]
        fitted = Reliability((totals[0] + 1) / (sum(totals) + 2), *rates)
    return fitted


def find_personal_data(spans: DataFrame, reliability: Reliability, least: float = 0.5) -> DataFrame:
    """Keep all base spans, and those of kind ``number`` that the classifier accepts.

    ``spans`` comes from ``candidate_spans``.  A null or empty text has no spans.
    """
    accepted = [v for v in (f"{n:0{LABELERS}b}" for n in range(2**LABELERS)) if reliability.chance(v) >= least]
    return spans.withColumn("number", F.filter("number", lambda s: s["votes"].isin(accepted)))


def personal_data_report(found: DataFrame) -> DataFrame:
    """Counts per kind, and the spans by kind and start as text and as a digest."""
    lists = [F.sort_array(labelled(F.col(kind), kind, turn)) for turn, kind in enumerate(KINDS)]
    return found.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(described(F.concat(*lists[:4])), 256).alias("base_sha256"),
        described(F.concat(*lists)).alias("spans"),
    )
