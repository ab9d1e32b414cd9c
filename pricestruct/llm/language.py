"""Language of a text, read byte by byte by a small bidirectional recurrent network.

Texts are cut into windows of fixed length that all run through the network at once, one
byte of every window a step.  Each position gets a probability for every language; a
document's probabilities are the means over the letters of its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricestruct.functions.shipping import ship_module
from pricestruct.llm.staging import send_few_texts

ship_module(__name__)

UNKNOWN = "und"
WINDOW = 64          # bytes that the network reads in one go
BLOCK = 4096         # windows in a block; bounds a task's memory

# The training sample: so many documents of each language, so many characters of each,
# from a place that depends on the document.  At most 2 MB for four languages.
SAMPLE_DOCS = 600
SAMPLE_CHARS = 768


def letters(codes: np.ndarray) -> np.ndarray:
    """Bytes of letters: a to z in either case and all parts of longer characters."""
    return ((codes | 32) - 97 < 26) | (codes >= 128)


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in windows, the last of each filled up with zeros: codes by place and
    window, and the text that each window is from."""
    padded = [t + bytes(-len(t) % WINDOW) for t in texts]
    codes = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, WINDOW)
    owner = np.repeat(np.arange(len(texts)), [len(p) // WINDOW for p in padded])
    return codes.T, owner


@dataclass
class GatedNetwork:
    """Gated recurrent units in both directions and a softmax at every position.

    ``inputs`` (direction, 3 * hidden, 256) holds what each byte adds to the update gate,
    the reset gate and the candidate state; ``recurrent`` (direction, 3 * hidden, hidden)
    what the state adds; ``out`` (direction, languages, hidden) and ``bias`` (languages, 1)
    make the scores.
    """

    languages: list[str]
    inputs: np.ndarray
    recurrent: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], hidden: int, rng: np.random.Generator) -> "GatedNetwork":
        draw = lambda *shape: rng.normal(0, 1, shape).astype(np.float32)
        return cls(languages, draw(2, 3 * hidden, 256) * 0.3, draw(2, 3 * hidden, hidden) / hidden ** 0.5,
                   draw(2, len(languages), hidden) * 0.3, np.zeros((len(languages), 1), np.float32))

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.out, self.bias]

    def run(self, codes: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Probabilities by place, language and window; ``trace`` gets each step's gates."""
        steps, n = codes.shape
        hidden = self.recurrent.shape[2]
        both = (codes, codes[::-1])
        state = np.zeros((2, hidden, n), np.float32)
        states = np.empty((steps, 2, hidden, n), np.float32)
        added = np.empty((2, 3 * hidden, n), np.float32)
        for t in range(steps):
            for d in (0, 1):
                np.take(self.inputs[d], both[d][t], axis=1, out=added[d], mode="clip")
            carried = np.matmul(self.recurrent, state)
            gates = added[:, :2 * hidden] + carried[:, :2 * hidden]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            update, reset = gates[:, :hidden], gates[:, hidden:]
            fresh = np.tanh(added[:, 2 * hidden:] + reset * carried[:, 2 * hidden:])
            if trace is not None:
                trace.append((state, gates, fresh, carried[:, 2 * hidden:]))
            state = np.add(fresh, update * (state - fresh), out=states[t])
        scores = np.matmul(self.out[0], states[:, 0]) + np.matmul(self.out[1], states[::-1, 1]) + self.bias
        if trace is not None:
            trace.append(states)
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def gradients(self, codes: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        """Slopes of the mean cross-entropy over all letters, by backpropagation through
        time.  ``target`` is the language of each window."""
        trace: list = []
        error = self.run(codes, trace)
        states = trace.pop()
        steps, n = codes.shape
        hidden = self.recurrent.shape[2]
        error[:, target, np.arange(n)] -= 1
        weight = letters(codes).astype(np.float32)
        error *= (weight / max(1.0, weight.sum()))[:, None]
        d_out = np.stack([np.einsum("tcn,thn->ch", error, s, optimize=True)
                          for s in (states[:, 0], states[::-1, 1])])
        d_bias = error.sum(axis=(0, 2))[:, None]
        above = np.stack([np.matmul(self.out[0].T, error), np.matmul(self.out[1].T, error[::-1])], axis=1)
        d_recurrent = np.zeros_like(self.recurrent)
        d_added = np.empty((2, 3 * hidden, steps, n), np.float32)
        back = np.zeros((2, hidden, n), np.float32)
        for t in reversed(range(steps)):
            state, gates, fresh, carried = trace[t]
            update, reset = gates[:, :hidden], gates[:, hidden:]
            back = back + above[t]
            d_fresh = back * (1 - update) * (1 - fresh ** 2)
            d_gates = np.concatenate([back * (state - fresh), d_fresh * carried], axis=1) * gates * (1 - gates)
            d_added[:, :2 * hidden, t], d_added[:, 2 * hidden:, t] = d_gates, d_fresh
            d_carried = np.concatenate([d_gates, d_fresh * reset], axis=1)
            d_recurrent += np.matmul(d_carried, state.transpose(0, 2, 1))
            back = back * update + np.matmul(self.recurrent.transpose(0, 2, 1), d_carried)
        d_inputs = []
        for d, seen in ((0, codes), (1, codes[::-1])):
            one_hot = (seen.ravel()[:, None] == np.arange(256)).astype(np.float32)
            d_inputs.append(d_added[d].reshape(3 * hidden, -1) @ one_hot)
        return [np.stack(d_inputs), d_recurrent, d_out, d_bias]


def train(texts: list[str], labels: list[str], hidden: int = 8, steps: int = 260, batch: int = 128,
          seed: int = 7) -> GatedNetwork | None:
    """Fit a network to labelled texts with Adam; every language gets an equal share of
    each batch.  None without any letter to learn from."""
    rng = np.random.default_rng(seed)
    codes, owner = windows([t.encode() for t in texts])
    names = sorted(set(labels))
    label = np.array([names.index(x) for x in labels], np.int64)[owner]
    full = letters(codes).sum(axis=0) > 0
    pools = {k: np.flatnonzero(full & (label == k)) for k in range(len(names))}
    pools = {k: pool for k, pool in pools.items() if len(pool)}
    if not pools:
        return None
    names, pools = [names[k] for k in pools], list(pools.values())
    net = GatedNetwork.fresh(names, hidden, rng)
    mean = [np.zeros_like(p) for p in net.parameters]
    square = [np.zeros_like(p) for p in net.parameters]
    share = max(1, batch // len(pools))
    for step in range(1, steps + 1):
        rows = np.concatenate([rng.choice(pool, share) for pool in pools])
        slopes = net.gradients(codes[:, rows], np.repeat(np.arange(len(pools)), share))
        rate = 0.03 * min(1.0, 2 * (1 - (step - 1) / steps))
        for p, g, m, s in zip(net.parameters, slopes, mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return net


def pooled(net: GatedNetwork, texts: list[bytes]) -> np.ndarray:
    """Mean probabilities over the letters of each text; zeros for a text without any."""
    codes, owner = windows(texts)
    total = np.zeros((len(texts), len(net.languages)))
    count = np.zeros(len(texts))
    for at in range(0, len(owner), BLOCK):
        block = np.ascontiguousarray(codes[:, at:at + BLOCK])
        weight = letters(block)
        sums = np.einsum("tcn,tn->nc", net.run(block), weight.astype(np.float32))
        own, first = np.unique(owner[at:at + BLOCK], return_index=True)
        total[own] += np.add.reduceat(sums, first, axis=0)
        count[own] += np.add.reduceat(weight.sum(axis=0), first)
    return total / np.maximum(count, 1)[:, None]


def training_sample(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """A bounded, repeatable choice of excerpts: (text, lang).

    Documents are ordered by a hash.  The languages' sizes tell below which hash about three
    times the wanted number lie, so that only those few are sorted.
    """
    text, order = F.col(text_col), F.xxhash64(F.col(id_col).cast("string"), F.col(text_col))
    start = 1 + F.pmod(order, F.greatest(F.length(text) - SAMPLE_CHARS, F.lit(1)))
    labelled = docs.filter(text.isNotNull() & F.col(lang_col).isNotNull())
    excerpts = labelled.select(F.substring(text, start.cast("int"), F.lit(SAMPLE_CHARS)).alias("text"),
                               F.col(lang_col).alias("lang"), order.alias("order"))
    # one row a language, of which the network can only have a few
    sizes = labelled.groupBy(F.col(lang_col).alias("lang")).agg(F.count(F.lit(1)).alias("size"))
    early = (F.col("order") / F.lit(2.0 ** 64) + 0.5) * F.col("size") < 3 * SAMPLE_DOCS
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("order", "text"))
    return (excerpts.join(F.broadcast(sizes), "lang").filter(early).withColumn("turn", turn)
            .filter(F.col("turn") <= SAMPLE_DOCS).select("text", "lang"))


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang") -> GatedNetwork | None:
    """Train on a sample of labelled documents; None if there are none."""
    rows = training_sample(docs, id_col, text_col, lang_col).toPandas().sort_values(["lang", "text"])
    return train(rows["text"].tolist(), rows["lang"].tolist()) if len(rows) else None


def identify(docs: DataFrame, net: GatedNetwork | None, text_col: str = "text") -> DataFrame:
    """Add lang_pred and score (0 to 1) to every document, from its whole text.

    A text that is null or has no letter is ``und`` with score 0, as is every text without
    a network.  Columns named lang_pred or score are replaced.
    """
    send_few_texts(docs.sparkSession)

    @F.pandas_udf("lang_pred string, score double")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t if isinstance(t, str) and any(map(str.isalpha, t)) else "" for t in batch]
            if net is None or not any(texts):
                yield pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0})
                continue
            share = pooled(net, [t.encode() for t in texts])
            best = share.argmax(axis=1)
            names = np.array([*net.languages, UNKNOWN], object)
            known = np.array([bool(t) for t in texts])
            yield pd.DataFrame({"lang_pred": names[np.where(known, best, -1)],
                                "score": np.where(known, share.max(axis=1).clip(0, 1), 0.0)})

    return (docs.withColumn("_label", label(F.col(text_col).cast("string")))
            .withColumns({"lang_pred": F.col("_label.lang_pred"), "score": F.col("_label.score")})
            .drop("_label"))


def held_out(id_col: str = "doc_id"):
    """A quarter of the documents, by checksum of the id, that training never sees."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Label every stored document with a network fitted to the documents not held out."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    net = learn(docs.filter(~held_out()))
    return identify(docs.select("doc_id", "text"), net).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
