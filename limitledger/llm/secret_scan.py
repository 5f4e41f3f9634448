"""Find passwords, access keys and other secrets in text.

Known shapes are found by pattern.  Further secrets are long tokens that look random: two
character Markov models, one of random strings and one of ordinary words and identifiers, score how likely
each follows its first character on, and the log-likelihood ratio decides.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limitledger.llm.spans import described, labelled, match_spans

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
ASSIGNED = r"""(?i)^(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
TOKEN = "[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"


def labelled_samples(docs: DataFrame, text: str = "text", sample_docs: int = 1000, random_strings: int = 5000) -> DataFrame:
    """Training strings ``sample, is_random``: ordinary words and identifiers against random strings.

    The ordinary strings are the words with letters only of the ``sample_docs`` documents with
    the smallest hash, and identifiers as people and programs write them: long numbers, dates,
    acronyms, and names and paths made of those words and numbers.  The random ones are digests in base
    64 and hexadecimal.
    """
    some = docs.select(F.col(text).alias("text")).orderBy(F.xxhash64("text"), "text").limit(sample_docs)
    found = some.select(F.regexp_extract_all("text", F.lit("[A-Za-z]{4,}"), F.lit(0)).alias("words"))
    words = found.select(F.explode("words").alias("sample"), F.lit(False).alias("is_random"))
    names = found.select(F.explode(F.transform("words", _names)).alias("samples"))
    numbers = docs.sparkSession.range(random_strings).select(_numbers(F.col("id")).alias("samples"))
    identifiers = names.union(numbers).select(F.explode("samples").alias("sample"), F.lit(False).alias("is_random"))
    digest = F.sha2(F.col("id").cast("string"), 256)
    made = docs.sparkSession.range(random_strings).select(
        F.explode(F.array(F.base64(F.unhex(digest)), digest)).alias("sample"), F.lit(True).alias("is_random")
    )
    return words.union(identifiers).union(made)


def _digits(value: Column, count: int) -> Column:
    """``count`` decimal digits, at most 18, that follow from ``value``."""
    return F.lpad(F.pmod(F.xxhash64(value), F.lit(10**count)).cast("string"), count, "0")


def _names(word: Column) -> Column:
    """Names and paths that hold ``word``, as in code, file systems and web addresses."""
    small, number = F.lower(word), _digits(word, 2)
    short = F.initcap(F.substr(F.regexp_replace(small, "(?<=.)[aeiou]", ""), F.lit(1), F.lit(4)))  # as in tmp or cfg
    return F.array(
        F.concat(small, F.lit("_"), small, F.lit("_"), number),
        F.concat(small, F.lit("-"), small, F.lit("-"), number),
        F.concat(F.lit("/"), small, F.lit("/"), small, number, F.lit("/"), small),
        F.concat(F.upper(word), F.lit("_"), F.upper(word), number, F.lit("="), number),
        F.concat(small, short, _digits(word, 1), F.initcap(word), short, number, F.initcap(word)),
    )


def _numbers(value: Column) -> Column:
    """A long number, dates and times with a running number, and acronyms, that follow from ``value``."""
    letter = lambda turn: F.char(F.lit(97) + F.pmod(F.xxhash64(value, F.lit(turn)), F.lit(26)))
    acronym = F.concat(letter(0), letter(1), letter(2))  # such as utf or xml, of any letters
    moment = F.timestamp_seconds(F.pmod(F.xxhash64(value), F.lit(2_000_000_000)))
    stamp = lambda pattern: F.date_format(moment, pattern)
    return F.array(
        F.concat(_digits(value, 18), _digits(-value - 1, 12)),
        F.concat(stamp("yyyy-MM-dd"), F.lit("_"), stamp("HH-mm-ss"), F.lit("_"), _digits(value, 4)),
        F.concat(stamp("yyyy/MM/dd"), F.lit("/"), _digits(value, 6), F.lit("-"), _digits(value, 4)),
        F.concat(stamp("yyyyMMdd"), F.lit("T"), stamp("HHmmss"), F.lit("Z")),
        F.concat(acronym, _digits(value, 1), F.initcap(acronym)),
    )


def likelihood_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every pair of characters in ``ALPHABET``, first character by row."""
    size = len(ALPHABET)
    place = F.explode(F.sequence(F.lit(1), F.length("sample") - 1))
    pairs = samples.where(F.length("sample") > 1).select("is_random", "sample", place.alias("at"))
    counted = pairs.groupBy("is_random", F.expr("substring(sample, at, 2)").alias("pair")).count().collect()
    counts = {(row["is_random"], row["pair"]): row["count"] for row in counted}
    ratios = []
    for a in ALPHABET:
        totals = [sum(counts.get((kind, a + b), 0) + 0.5 for b in ALPHABET) for kind in (True, False)]
        ratios += [
            math.log((counts.get((True, a + b), 0) + 0.5) / totals[0]) - math.log((counts.get((False, a + b), 0) + 0.5) / totals[1])
            for b in ALPHABET
        ]
    assert len(ratios) == size * size
    return ratios


def randomness(string: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio per pair of characters; above 0 the string looks random."""
    table = F.from_json(F.lit(json.dumps([round(r, 4) for r in ratios])), "array<double>")
    code = lambda at: F.call_function("locate", F.substr(string, at, F.lit(1)), F.lit(ALPHABET))
    add = lambda total, at: total + F.get(table, (code(at) - 1) * len(ALPHABET) + code(at + 1) - 1)
    pairs = F.length(string) - 1
    return F.aggregate(F.sequence(F.lit(1), pairs), F.lit(0.0), add, lambda total: total / pairs)


def find_secrets(docs: DataFrame, ratios: list[float], doc_id: str = "doc_id", text: str = "text", least: float = 0.5) -> DataFrame:
    """Secrets in every whole text: ``doc_id, assign, access, hex, random``, each a list of spans.

    ``assign`` holds a name such as ``password`` with a value of eight characters or more,
    ``access`` a key that starts with AKIA, ``hex`` 32 or more hexadecimal digits, and
    ``random`` other tokens of 20 or more characters with a digit whose ``randomness`` reaches
    ``least``.  A null or empty text has no spans.  One row per row of ``docs``.
    """
    body = F.coalesce(F.col("text"), F.lit(""))
    long_value = lambda s: F.length(F.regexp_extract(s["match"], ASSIGNED, 1)) >= 8
    found = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).select(
        "doc_id",
        F.filter(match_spans(body, ASSIGN), long_value).alias("assign"),
        match_spans(body, ACCESS).alias("access"),
        match_spans(body, HEX).alias("hex"),
        F.filter(match_spans(body, TOKEN), lambda s: s["match"].rlike("[0-9]")).alias("random"),
    )
    known = F.concat("assign", "access", "hex")
    apart = lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    return found.withColumn("random", F.filter("random", lambda s: apart(s) & (randomness(s["match"], ratios) >= least)))


def secret_report(found: DataFrame) -> DataFrame:
    """Counts per kind, and the spans in order of their start as text and as a digest."""
    kinds = ["assign", "access", "hex", "random"]
    lists = [labelled(F.col(kind), kind, turn) for turn, kind in enumerate(kinds)]
    base, every = F.sort_array(F.concat(*lists[:3])), F.sort_array(F.concat(*lists))
    return found.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(described(base), 256).alias("base_sha256"),
        described(every).alias("spans"),
    )


def without_secrets(docs: DataFrame, ratios: list[float], text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mark``; a null text stays null, all rows and columns stay."""
    kinds = ["assign", "access", "hex", "random"]
    found = find_secrets(docs.select(F.struct("*").alias("_row"), F.col(text).alias("text")), ratios, doc_id="_row")
    found = found.withColumnRenamed("doc_id", "_row")
    spans = F.array_sort(F.flatten(F.array(*kinds)))
    body = F.col("_row").getField(text)

    def cut(state: Column, span: Column) -> Column:
        gap = F.substr(body, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        piece = F.when(span["start"] >= state["at"], F.concat(gap, F.lit(mark))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], piece).alias("out"))

    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    cleaned = F.aggregate(spans, first, cut, lambda s: F.concat(s["out"], F.substr(body, s["at"] + 1, F.length(body))))
    kept = [F.when(F.size(spans) > 0, cleaned).otherwise(body).alias(n) if n == text else F.col("_row").getField(n).alias(n) for n in docs.columns]
    return found.select(*kept)
