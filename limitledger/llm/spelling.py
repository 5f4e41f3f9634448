"""Group spelling variants: words one inserted, deleted or replaced letter apart.

Two words differ by one edit exactly if their common prefix and common suffix together reach the
longer length minus one.  Words are therefore compared densely, as matrices of code points padded on
the right for prefixes and on the left for suffixes, in tiles of words that can reach that sum:
they share the first two thirds of their letters, the last two thirds, or about one third at
either end.  Every near pair lies in such a tile.  A tile that many words share is cut into
blocks, and each pair of blocks is compared by a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limitledger.llm.storage import stored

# Most words of one tile that a task compares with each other or with those of another block.
BLOCK_WORDS = 4096

# Cells of the matrices compared at once.
CHUNK_CELLS = 1 << 22

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column, min_length: int = 1) -> Column:
    """The maximal runs of Latin letters of a text with ``min_length`` letters or more, A to Z in
    lower case; other capitals stay.  Null gives null."""
    return F.regexp_extract_all(text, F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{min_length},}}"), F.lit(0))


def lower_latin(word: Column) -> Column:
    """A to Z in lower case, any other letter as it is."""
    plain = F.octet_length(word) == F.length(word)
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, _UPPER, _UPPER.lower()))


def _shared(longer: Column | int) -> tuple:
    """Letters shared at one end alone, and at both ends otherwise, by near words of this longer length."""
    one = (longer * 2) // 3 if isinstance(longer, int) else F.floor(longer * 2 / 3).cast("int")
    return one, longer - one


def _tile_rows(words: DataFrame) -> DataFrame:
    """Every word in the tiles that may hold its near words: ``tile, longer, kind, word, n``.

    A word meets those of its own length and of one less as the longer, and those of one more as the
    shorter word."""
    longer = F.col("longer")
    one, both = _shared(longer)
    keys = [F.left("word", one), F.right("word", one), F.concat(F.left("word", both), F.lit(" "), F.right("word", both))]
    sized = words.withColumn("longer", F.explode(F.array(F.length("word"), F.length("word") + 1)))
    return sized.select("word", "n", "longer", F.posexplode(F.array(*keys)).alias("kind", "key")).select(
        F.xxhash64("longer", "kind", "key").alias("tile"), "longer", "kind", "word", "n"
    )


def _blocked(rows: DataFrame, block_words: int) -> DataFrame:
    """Tile rows without the tiles that hold no pair, and with large ones cut into pairs of blocks.

    The sizes of the tiles are joined to the rows, so that a tile of many words is spread."""
    is_longer = F.length("word") == F.col("longer")
    sizes = rows.groupBy("tile").agg(F.count("*").alias("size"), F.count(F.when(is_longer, 1)).alias("long"))
    sized = rows.join(sizes.where("size > 1 AND long > 0").drop("long"), "tile")
    blocks = F.ceil(F.col("size") / block_words).cast("int")
    own = F.pmod(F.xxhash64("word"), blocks).cast("int")
    paired = sized.withColumns({"block": own, "other": F.explode(F.sequence(F.lit(0), blocks - 1))})
    pair = [F.least("block", "other"), F.greatest("block", "other")]
    return paired.select(
        F.when(F.col("size") <= block_words, F.col("tile")).otherwise(F.xxhash64("tile", *pair)).alias("tile"),
        "longer", "kind", is_longer.alias("is_longer"), (F.col("block") == pair[0]).alias("first"),
        (pair[0] == pair[1]).alias("alone"), "word", "n",
    )


def _code_matrices(words: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of each word, padded on the right and on the left."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    row = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    left, right = np.zeros((2, len(words), width), np.uint32)
    left[row, place] = codes
    right[row, place + np.repeat(width - lengths, lengths)] = codes
    return left, right


def _common(matrix: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of equal columns before the first that differs."""
    differs = matrix[a] != matrix[b]
    return np.where(differs.any(1), differs.argmax(1), matrix.shape[1])


def _near_pairs(table: pa.Table, longer: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows, one edit apart, among rows sorted by tile and with the longer words of a tile first."""
    tile, kind, is_longer, first, alone = (
        table.column(c).to_numpy() for c in ("tile", "kind", "is_longer", "first", "alone")
    )
    left, right = _code_matrices(table.column("word").combine_chunks(), longer)
    right = right[:, ::-1]
    ends = np.searchsorted(tile, tile, "right")
    partners = np.where(is_longer, ends - np.arange(len(tile)) - 1, 0)
    sums = np.cumsum(partners)
    step = max(1, CHUNK_CELLS // longer)
    cuts = [0, *np.searchsorted(sums, np.arange(step, int(sums[-1]), step)).tolist(), len(tile)]
    one, _ = _shared(longer)
    found = []
    for low, high in zip(cuts, cuts[1:]):
        counts = partners[low:high]
        a = np.repeat(np.arange(low, high), counts)
        b = a + np.arange(len(a)) - np.repeat(np.cumsum(counts) - counts, counts) + 1
        # Two blocks meet here; either one's own pairs are compared where it is alone.
        met = alone[a] | (first[a] != first[b])
        a, b = a[met], b[met]
        prefix, suffix = _common(left, a, b), _common(right, a, b)
        near = prefix + suffix >= longer - 1
        # A pair that meets in several tiles counts in the first kind of them.
        near &= (kind[a] == 0) | ((prefix < one) & ((kind[a] == 1) | (suffix < one)))
        found.append((a[near], b[near]))
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


_NEAR = "word string, n_near long, near_n long, near string"


def _best_near(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """For the words of whole tiles, the number of near words in them and the most frequent of these."""
    lengths = table.column("longer").to_numpy()
    edges = [0, *(np.flatnonzero(np.diff(lengths)) + 1).tolist(), len(lengths)]
    for low, high in zip(edges, edges[1:]):
        part = table.slice(low, high - low)
        a, b = _near_pairs(part, int(lengths[low]))
        if not len(a):
            continue
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        n, order = part.column("n").to_numpy(), pc.rank(part.column("word"), tiebreaker="dense").to_numpy()
        sort = np.lexsort((order[b], -n[b], a))
        row, start, count = np.unique(a[sort], return_index=True, return_counts=True)
        best = b[sort][start]
        words = part.column("word").combine_chunks()
        yield pa.RecordBatch.from_arrays(
            [words.take(pa.array(row)), pa.array(count), pa.array(n[best]), words.take(pa.array(best))],
            ["word", "n_near", "near_n", "near"],
        )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare tiles that come sorted; the last tile of a batch waits for its rest."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]).combine_chunks() if held is not None else table
        if not len(table):
            continue
        tiles = table.column("tile").to_numpy()
        earlier = np.flatnonzero(tiles != tiles[-1])
        cut = int(earlier[-1]) + 1 if len(earlier) else 0
        if cut:
            yield from _best_near(table.slice(0, cut))
        held = table.slice(cut)
    if held is not None and len(held):
        yield from _best_near(held)


def near_words(counted: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``word, n_near, near``: how many words of ``counted`` (distinct ``word`` and its ``n``) are one edit
    away, and the most frequent of them as ``n, word``, the first in code-point order among equals.
    Words without a near one are left out."""
    tiles = _blocked(_tile_rows(counted), block_words).repartition("longer", "tile").sortWithinPartitions("longer", "tile", F.desc("is_longer"))
    compared = tiles.mapInArrow(_compare, _NEAR)
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("word")))
    return compared.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.struct((-F.col("best.order")).alias("n"), F.col("best.word").alias("word")).alias("near")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word reached from each word by following its form.

    Forms grow more frequent, so chains end; each turn doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root")))


def spelling_variants(
    words: DataFrame, word: str = "word", min_length: int = 7, min_count: int = 2, ratio: int = 10, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """The usual form of every rare spelling among the words of a corpus.

    ``words`` has a row for each occurrence of a word.  Words of at least ``min_length`` code points
    and ``min_count`` occurrences are returned once each: ``word, form, root, n, n_near, form_n``.
    ``form`` is the most frequent word one edit away (the first in code-point order among equals)
    if it occurs at least ``ratio`` times as often, else null; ``root`` is where following the forms
    ends, the word itself without a form.  Null words do not count; case and accents do, as given.
    An empty table gives an empty result; other columns are ignored."""
    kept = words.select(F.col(f"`{word}`").alias("word")).where(F.length("word") >= min_length)
    counted = stored(kept.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    near = near_words(counted, block_words)
    is_form = F.col("near.n") >= ratio * F.col("n")
    found = stored(
        counted.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("near.word")).alias("form"), F.when(is_form, F.col("near.n")).alias("form_n"),
        )
    )
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
