"""Tell the language of a text by prediction by partial matching.

Each language has a tree of byte contexts up to three bytes long.  A byte seen after the
longest context costs little; an unseen one pays for an escape to the next shorter context.
The counts are frozen after training, so the exact code length of a text under every language
is a table lookup per byte.  The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limitledger.llm import hashing

# Contexts of three bytes seen fewer times than this in training fall back to two bytes.
LEAST_VISITS = 8


@dataclass
class LanguageModel:
    """Code lengths in bits: ``bits[rows[context], symbol]`` has one value per language."""

    languages: list[str]
    codes: np.ndarray
    rows: np.ndarray
    bits: np.ndarray


def _grams(codes: np.ndarray, offsets: np.ndarray, base: int) -> np.ndarray:
    """The three symbols before each position and its own as one number; a text starts after zeros."""
    codes = codes.astype(np.int64)
    grams = codes.copy()
    for back in (1, 2, 3):
        before = np.zeros_like(codes)
        before[back:] = codes[:-back]
        for k in range(back):
            first = offsets[:-1][np.diff(offsets) > k] + k
            before[first] = 0
        grams += before * base**back
    return grams


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = np.array(batch.column(0).to_pylist(), object)
        for first, end, texts in hashing.text_slices(batch.column(1)):
            grams = _grams(texts.data, texts.offsets, 256)
            owner = np.repeat(names[first:end], np.diff(texts.offsets))
            for name in sorted(set(names[first:end])):
                values, counts = np.unique(grams[owner == name], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(values)), pa.array(values), pa.array(counts)], ["lang", "gram", "n"])


def train_language_model(docs: DataFrame, text: str = "text", lang: str = "lang", sample_docs: int = 600) -> LanguageModel:
    """Fit the context trees on at most ``sample_docs`` whole documents of each language.

    The sample is chosen by a hash of the text.  Rows with a null text or language take no
    part.  Only counts of four-byte strings reach the driver.
    """
    pick = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    sample = (
        docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
        .dropna()
        .withColumn("_turn", F.row_number().over(pick))
        .where(F.col("_turn") <= sample_docs)
        .select("lang", "text")
    )
    counted = sample.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = counted.toPandas()
    return fit_contexts(table["lang"].to_numpy(), table["gram"].to_numpy(np.int64), table["n"].to_numpy(np.int64))


def fit_contexts(lang: np.ndarray, gram: np.ndarray, n: np.ndarray) -> LanguageModel:
    """Code lengths with escapes (method C) from counts of four-byte strings per language."""
    languages = sorted(set(lang))
    seen = np.unique(np.concatenate([(gram >> shift) & 255 for shift in (0, 8, 16, 24)])) if len(gram) else np.zeros(0, int)
    seen = seen[seen > 0]
    codes = np.zeros(256, np.int64)
    codes[seen] = np.arange(1, len(seen) + 1)
    size = len(seen) + 1
    symbols = [codes[(gram >> shift) & 255] for shift in (24, 16, 8, 0)]
    context = (symbols[0] * size + symbols[1]) * size + symbols[2]
    visits = np.bincount(context, weights=n, minlength=size**3)
    deep = np.flatnonzero(visits >= LEAST_VISITS)
    rows = np.tile(np.arange(size * size, dtype=np.int32), size)
    rows[deep] = size * size + np.arange(len(deep), dtype=np.int32)
    bits = np.zeros((size * size + len(deep), size, len(languages)), np.float32)
    for k, name in enumerate(languages):
        own = np.array(lang == name)
        c, w = context[own], n[own]
        last = symbols[3][own]
        chance = np.full(size, 1 / 256)
        for order, length in ((c * 0, 1), (c % size, size), (c % size**2, size**2)):
            counts = np.bincount(order * size + last, weights=w, minlength=length * size).reshape(length, size)
            chance = _with_escape(counts, chance[np.arange(length) % len(chance)] if chance.ndim > 1 else chance)
        place = np.searchsorted(deep, c)
        kept = (place < len(deep)) & (np.append(deep, -1)[place] == c)
        counts = np.bincount(place[kept] * size + last[kept], weights=w[kept], minlength=len(deep) * size).reshape(-1, size)
        full = np.concatenate([chance, _with_escape(counts, chance[deep % size**2])])
        bits[:, :, k] = -np.log2(full)
    return LanguageModel(languages, codes, rows, bits)


def _with_escape(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Chances in each context; unseen symbols share the escape as the shorter context would."""
    kinds, total = (counts > 0).sum(1, keepdims=True), counts.sum(1, keepdims=True)
    all_of = np.maximum(kinds + total, 1)
    escape = np.where(total > 0, kinds / all_of, 1.0)
    return np.where(counts > 0, counts / all_of, escape * shorter)


def code_lengths(model: LanguageModel, texts: hashing.Texts) -> np.ndarray:
    """Bits of each text under each language."""
    size = model.bits.shape[1]
    grams = _grams(model.codes[texts.data], texts.offsets, size)
    costs = model.bits.reshape(-1, len(model.languages))[model.rows[grams // size].astype(np.int64) * size + grams % size]
    sums = np.zeros((len(costs) + 1, len(model.languages)))
    np.cumsum(costs, axis=0, dtype=np.float64, out=sums[1:])
    return np.diff(sums[texts.offsets], axis=0)


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "language") -> DataFrame:
    """Add a struct column ``lang_pred, score`` from the whole text alone.

    ``score`` is the share of the winner among all languages, from 0 to 1; ties go to the first
    name.  A null text, a text without a letter, and any text under a model without languages
    get ``und`` and 0.  A column named ``into`` is replaced; all others pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(column: pa.Array) -> pa.Array:
        known, names, scores = shared.value, [], []
        for _, _, texts in hashing.text_slices(column):
            bits = code_lengths(known, texts)
            winner = bits.argmin(1)
            odds = np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000))
            names += [known.languages[i] for i in winner]
            scores += (1 / odds.sum(1)).tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    unknown = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    if not model.languages:
        return docs.withColumn(into, unknown)
    readable = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn(into, F.when(readable, predict(F.col(text))).otherwise(unknown))
