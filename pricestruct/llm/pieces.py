"""Encoding of texts into the pieces of a SentencePiece model, and back.

An automaton over all pieces reads a text once.  At every character it reports the pieces
that end there, and each may improve the best score of a segmentation up to that place.
The result is the segmentation with the highest sum of piece scores.  Models trained by
merging have no such scores, only the order of the merges; there every piece costs one, and
up to one more the later it was merged, which gives few and common pieces.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from math import inf

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestruct.functions.shipping import ship_module

ship_module(__name__)

SPACE = "▁"       # how pieces spell a space
UNKNOWN_COST = 10.0    # an unknown character scores so much less than the worst piece
CACHED_WORDS = 600_000
CACHED_LENGTH = 64
BATCH_DOCS = 256        # documents whose ids are held at a time


def piece_scores(scores: dict[int, float]) -> dict[int, float]:
    """Scores as they are in the model, unless whole numbers show that they only order the
    merges."""
    if not all(score <= 0 and score.is_integer() for score in scores.values()):
        return scores
    order = sorted(scores, key=lambda i: -scores[i])
    return {i: -1 - place / len(order) for place, i in enumerate(order)}


def character_runs(texts: list[str]) -> list[str]:
    """Characters that pieces join, in groups: no piece goes over from one group to another,
    nor to a character that is in none.  The largest group comes first."""
    group: dict[str, set[str]] = {}
    for text in texts:
        if len(text) > 1 and not group.get(text[0], set()).issuperset(text):
            joined = set(text).union(*(group[c] for c in text if c in group))
            group.update(dict.fromkeys(joined, joined))
    different = {id(g): g for g in group.values()}.values()
    return ["".join(sorted(g)) for g in sorted(different, key=lambda g: (-len(g), min(g)))]


class WordPaths(dict):
    """Packed ids by word.  The first words to come stay, as common words come early."""

    def __init__(self, codec: PieceCodec):
        super().__init__()
        self.codec = codec

    def __missing__(self, word: str) -> bytes:
        ids = array("i", self.codec.best_path(word)).tobytes()
        if len(self) < CACHED_WORDS and len(word) < CACHED_LENGTH:
            self[word] = ids
        return ids


class PieceCodec:
    """Encoder and decoder for one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        special = lambda i: (self.model.is_control(i) or self.model.is_unknown(i)
                             or self.model.is_unused(i) or self.model.is_byte(i))
        self.texts = {i: self.model.id_to_piece(i) for i in ids if not special(i)}
        self.bytes = {int(self.model.id_to_piece(i)[3:5], 16): i for i in ids if self.model.is_byte(i)}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.scores = scores = piece_scores({i: self.model.get_score(i) for i in self.texts})
        self.unknown_score = min(scores.values(), default=0.0) - UNKNOWN_COST
        self.characters = {t for t in self.texts.values() if len(t) == 1}
        self.automaton = ahocorasick.Automaton()
        for i, text in self.texts.items():
            self.automaton.add_word(text, (len(text), scores[i], i))
        self.automaton.make_automaton()
        self.spellings = [self.texts.get(i) for i in ids]
        # Without a piece that goes on over a space, words can be encoded one by one, and so
        # can the parts of a word between which no piece goes over, such as a final comma.
        bare = [t.lstrip(SPACE) for t in self.texts.values()]
        runs = "".join(f"[{re.escape(run)}]+|" for run in character_runs(bare))
        one_by_one = not any(SPACE in t for t in bare)
        self.units = re.compile(f"(?s){SPACE}*(?:{runs}[^{SPACE}])|{SPACE}+" if one_by_one else "(?s).+")
        self.paths = WordPaths(self)

    def best_path(self, unit: str) -> list[int]:
        """Ids of the best segmentation of one unit."""
        steps = self.automaton.iter(unit)
        if not self.characters.issuperset(unit):
            unknown = [(i, (1, self.unknown_score, -1)) for i, c in enumerate(unit) if c not in self.characters]
            steps = sorted([*steps, *unknown], key=lambda step: step[0])
        best = [-inf] * len(unit) + [0.0]      # by last character; place -1 is the start
        last: list[tuple] = [()] * len(unit)
        for end, piece in steps:
            size, score, _ = piece
            total = best[end - size] + score
            if total > best[end]:
                best[end] = total
                last[end] = piece
        path: list[int] = []
        at = len(unit) - 1
        while at >= 0:
            size, _, piece = last[at]
            if piece < 0:
                path += self.spelled(unit[at])[::-1]
            else:
                path.append(piece)
            at -= size
        path.reverse()
        return path

    def spelled(self, character: str) -> list[int]:
        """An unknown character as its bytes, or as the unknown piece."""
        return [self.bytes[b] for b in character.encode()] if self.bytes else [self.model.unk_id()]

    def encode(self, text: str) -> list[int]:
        return self.encode_normalised(self.model.normalize(text))[0].tolist()

    def encode_normalised(self, text: str) -> tuple[np.ndarray, bool]:
        """Ids of a normalised text, and whether they decode to it."""
        ids = np.frombuffer(b"".join(map(self.paths.__getitem__, self.units.findall(text))), np.int32)
        return ids, self.decode(ids.tolist()) == text

    def decode(self, ids) -> str:
        """The normalised text that ``ids`` spell."""
        plain = [self.spellings[i] for i in ids]
        if None not in plain:
            return "".join(plain)
        out: list[str] = []
        pending = bytearray()
        for i in ids:
            byte = self.byte_of.get(i)
            if byte is not None:
                pending.append(byte)
                continue
            if pending:
                out.append(pending.decode(errors="replace"))
                pending.clear()
            out.append(self.texts.get(i, ""))
        out.append(pending.decode(errors="replace"))
        return "".join(out)


def read_model(spark: SparkSession, path: str) -> bytes:
    """A model file, read by Spark where the path has a scheme, else by this process."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """Add ``ids`` and ``exact`` (the ids decode to the normalised text) to every document.

    A null text has null ids, an empty one none.  Columns of these names are replaced.
    """
    @F.pandas_udf("ids array<int>, exact boolean")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = PieceCodec(model)
        for batch in (b[at:at + BATCH_DOCS] for b in batches for at in range(0, len(b), BATCH_DOCS)):
            ids, exact = [], []
            for text in batch:
                if text is None:
                    ids.append(None)
                    exact.append(None)
                    continue
                found, same = codec.encode_normalised(codec.model.normalize(text))
                ids.append(found)
                exact.append(same)
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "exact": pd.Series(exact, dtype=object)})

    return (docs.withColumn("_encoded", encoded(F.col(text_col).cast("string")))
            .withColumns({"ids": F.col("_encoded.ids"), "exact": F.col("_encoded.exact")}).drop("_encoded"))


def decode(encoded: DataFrame, model: bytes, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the text that the ids spell, with plain spaces and without the one
    that the model puts before a text.  Null ids give null."""
    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = PieceCodec(model)
        lead = codec.model.normalize("a") == f"{SPACE}a"
        for batch in batches:
            yield pd.Series([None if ids is None else
                             codec.decode(ids.tolist()).replace(SPACE, " ")[lead:] for ids in batch], dtype=object)

    return encoded.withColumn("decoded", text(ids_col))


def document_pieces(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every stored document; the model file defaults to the one in the folder
    that TOKENIZER_DIR names."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return encode(docs, read_model(spark, path)).select("doc_id", F.size("ids").alias("n_tokens"), "ids", "exact")
