"""Groups spelling variants: words one edit away from a far more frequent form.

All edits of a word are far too many to be looked up in a shuffle.  They are first tried on
Bloom filters of the vocabulary, one for each word length, which every task holds; the few
that pass are joined with the vocabulary, which removes the false ones.

A word's hash is the exclusive or of one random number for each letter and its place, so the
hashes of its edits follow from it without writing them out.
"""

from __future__ import annotations

import math
import string

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricestruct.functions.shipping import ship_module
from pricestruct.llm.staging import stage

ship_module(__name__)

BITS_A_WORD = 20
LAST_SHARD = 64            # words of this length and all longer ones share a filter
PIECE_BLOCKS = 1 << 18     # 64-bit blocks of a filter that one task builds: 2 MB
PASS_PIECES = 32           # pieces that all tasks hold at a time
PROBES = 1 << 17           # edits tried in one go
PLACES = 4096              # places of a long word changed in one go


def numbers(places, letters) -> np.ndarray:
    """A random 64-bit number for each letter at each place."""
    x = (np.asarray(places, np.uint64) * np.uint64(256) + letters + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def by_length(words: pd.Series):
    """(positions, letters as a matrix) of the words of each length."""
    coded = np.array([w.encode("latin-1") for w in words], dtype=object)
    sizes = np.array([len(w) for w in coded], dtype=np.int64)
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        yield at, np.frombuffer(b"".join(coded[at]), np.uint8).reshape(len(at), size)


def hashes(letters: np.ndarray) -> np.ndarray:
    return np.bitwise_xor.reduce(numbers(np.arange(letters.shape[1]), letters), axis=1)


def block_of(hashed: np.ndarray, n_blocks: int) -> np.ndarray:
    return ((hashed >> np.uint64(32)) * np.uint64(n_blocks) >> np.uint64(32)).view(np.int64)


def bits_of(hashed: np.ndarray) -> np.ndarray:
    """The four bits, at most, that a word sets in its block."""
    bits = np.zeros(hashed.shape, np.uint64)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << (hashed >> np.uint64(shift) & np.uint64(63))
    return bits


def build_piece(words: pd.DataFrame) -> pd.DataFrame:
    """One piece of a filter, and the letters that its words have."""
    blocks, letters = np.zeros(PIECE_BLOCKS, np.uint64), np.zeros(256, bool)
    for at, matrix in by_length(words["word"]):
        hashed = hashes(matrix)
        n_blocks = int(words["n_blocks"].iat[0])
        np.bitwise_or.at(blocks, block_of(hashed, n_blocks) % PIECE_BLOCKS, bits_of(hashed))
        letters[np.unique(matrix)] = True
    return pd.DataFrame({"shard": words["shard"].iloc[:1], "piece": words["piece"].iloc[:1],
                         "blocks": [blocks.tobytes()], "letters": [np.flatnonzero(letters).astype(np.uint8).tobytes()]})


class Filters:
    """The pieces that tasks hold in one pass; those of one shard follow each other."""

    def __init__(self, pieces, n_blocks: dict[int, int]):
        self.shards = {}
        for shard in {p["shard"] for p in pieces}:
            own = sorted((p for p in pieces if p["shard"] == shard), key=lambda p: p["piece"])
            letters = np.unique(np.frombuffer(b"".join(p["letters"] for p in own), np.uint8))
            self.shards[shard] = (own[0]["piece"] * PIECE_BLOCKS, np.frombuffer(b"".join(p["blocks"] for p in own), np.uint64),
                                  letters, n_blocks[shard])

    def letters(self, length: int) -> np.ndarray:
        return self.shards[min(length, LAST_SHARD)][2] if min(length, LAST_SHARD) in self.shards else np.empty(0, np.uint8)

    def may_hold(self, hashed: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
        """Where ``hashed`` has words that the filter may hold."""
        if min(length, LAST_SHARD) not in self.shards:
            return np.nonzero(np.zeros(hashed.shape, bool))
        first, blocks, _, n_blocks = self.shards[min(length, LAST_SHARD)]
        flat = hashed.reshape(-1)
        at = block_of(flat, n_blocks) - first
        # one bit rules most out, so that the others are looked up for few
        some = np.flatnonzero(blocks.take(at, mode="clip") >> (flat & np.uint64(63)) & np.uint64(1))
        at, bits = at[some], bits_of(flat[some])
        inside = (at >= 0) & (at < len(blocks))
        return np.unravel_index(some[inside & (blocks.take(at, mode="clip") & bits == bits)], hashed.shape)


def likely_edits(letters: np.ndarray, filters: Filters):
    """(word's row, its edit) for every edit that the filters may hold.

    A pair of words is found from one side only: a letter is replaced by later ones, and
    the longer word loses a letter, of equal neighbours the last.
    """
    size = letters.shape[1]
    others = filters.letters(size)
    step = max(1, PROBES // (min(size, PLACES) * max(1, len(others))))
    for at in range(0, len(letters), step):
        rows = letters[at:at + step]
        own = numbers(np.arange(size), rows)
        whole = np.bitwise_xor.reduce(own, axis=1)
        for left in range(0, size if len(others) else 0, PLACES):
            places = np.arange(left, min(left + PLACES, size))
            swapped = (whole[:, None] ^ own[:, places])[:, :, None] ^ numbers(places[:, None], others)
            row, place, letter = filters.may_hold(swapped, size)
            later = others[letter] > rows[row, places[place]]
            for row, place, letter in zip(row[later], place[later], letter[later]):
                word = rows[row].copy()
                word[places[place]] = others[letter]
                yield at + row, word.tobytes().decode("latin-1")
        before = np.bitwise_xor.accumulate(own, axis=1) ^ own
        moved = numbers(np.arange(size) - 1 + (np.arange(size) == 0), rows)
        after = np.bitwise_xor.reduce(moved, axis=1)[:, None] ^ np.bitwise_xor.accumulate(moved, axis=1)
        row, place = filters.may_hold(before ^ after, size - 1)
        last = (place == size - 1) | (rows[row, place] != rows[row, np.minimum(place + 1, size - 1)])
        for row, place in zip(row[last], place[last]):
            yield at + row, np.delete(rows[row], place).tobytes().decode("latin-1")


def words_of(docs: DataFrame) -> DataFrame:
    """docs' columns and ``word``: every run of letters, A to Z in lower case.  A null text has none."""
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.withColumn("word", F.explode(F.split(lowered, "[^a-zÀ-ÿ]+"))).filter("word <> ''")


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for all pairs of words that differ by one letter, both ways round.

    ``vocabulary`` holds distinct words of letters up to U+00FF, and n.  Filters larger than
    a pass are tried piece after piece, so what a task holds does not grow with the vocabulary.
    """
    shard = F.least(F.length("word"), F.lit(LAST_SHARD)).alias("shard")
    sizes = {r["shard"]: r["count"] for r in vocabulary.groupBy(shard).count().collect()}     # one row a length
    n_blocks = {s: math.ceil(n * BITS_A_WORD / 64) for s, n in sizes.items()}
    pieces = [(s, p) for s in sorted(n_blocks) for p in range(math.ceil(n_blocks[s] / PIECE_BLOCKS))]

    @F.pandas_udf("struct<shard: int, piece: int, n_blocks: long>")
    def place(words: pd.Series) -> pd.DataFrame:
        found = np.zeros((len(words), 3), np.int64)
        for at, matrix in by_length(words):
            own = min(matrix.shape[1], LAST_SHARD)
            found[at] = np.stack(np.broadcast_arrays(
                own, block_of(hashes(matrix), n_blocks[own]) // PIECE_BLOCKS, n_blocks[own]), axis=1)
        return pd.DataFrame(found, columns=["shard", "piece", "n_blocks"])

    filters = stage(vocabulary.select("word", place("word").alias("at")).select("word", "at.*").groupBy("shard", "piece")
                    .applyInPandas(build_piece, "shard int, piece int, blocks binary, letters binary"), "word-filters")
    spark = vocabulary.sparkSession
    found = spark.createDataFrame([], "word string, n long, near string")
    for at in range(0, len(pieces), PASS_PIECES):
        (s0, p0), (s1, p1) = pieces[at], pieces[min(at + PASS_PIECES, len(pieces)) - 1]
        here = filters.filter(f"(shard, piece) >= ({s0}, {p0}) and (shard, piece) <= ({s1}, {p1})").collect()
        held = spark.sparkContext.broadcast(Filters(here, n_blocks))

        def probe(batches, held=held):
            for batch in batches:
                rows = []
                for places, letters in by_length(batch["word"]):
                    rows += [(places[row], edit) for row, edit in likely_edits(letters, held.value)]
                taken = batch.iloc[[row for row, _ in rows]]
                yield pd.DataFrame({"word": taken["word"].to_numpy(), "n": taken["n"].to_numpy(np.int64),
                                    "near": pd.Series([edit for _, edit in rows], dtype=object)})

        found = found.union(vocabulary.select("word", "n").mapInPandas(probe, "word string, n long, near string"))
    pairs = stage(found.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
                  .select("word", "n", "near", "near_n"), "near-words")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` from word to word ends.

    Each round doubles the steps taken.  Forms grow in frequency, so the ways end.
    """
    ways = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while True:
        ways = stage(ways, "word-roots")
        if ways.filter("moved").isEmpty():
            return ways.select("word", "root")
        ahead = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ways = ways.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))


def spelling_variants(words: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every word with the form that it is probably a variant of.

    ``words`` has one row an occurrence (see :func:`words_of`); nulls are ignored.  Words of at
    least ``least_length`` letters and ``least_count`` occurrences count.  Two words are near if
    one inserted, deleted or replaced letter turns one into the other.  The most frequent near
    word, of equals the first in code-point order, is a word's form if it occurs at least
    ``ratio`` times as often.  ``root`` is where the forms end; a word without a form is its own.

    Returns word, form, root, n, n_near, form_n.
    """
    vocabulary = stage(words.filter(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                       .filter(F.col("n") >= least_count), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = near_pairs(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.n") >= ratio * F.col("n")
    rows = stage(vocabulary.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.n")).alias("form_n")), "word-forms")
    return (rows.join(last_forms(rows.filter("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
