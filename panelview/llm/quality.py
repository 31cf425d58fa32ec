"""Text quality from a small byte-level convolutional network, trained and run in numpy.

A text's UTF-8 bytes are cut into overlapping chunks that cover all of it. A
layer of learned filters reads each chunk: the embedded bytes, and how often a
byte equals the one a few places before it, which shows repetition. Each filter
keeps its highest answer over the text, and a logistic layer combines them.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HALF = 16
EMBEDDED = 8
LAGS = range(2, 26)
FILTERS = 24
BLOCK = 1 << 20
ONES = np.uint64(0x0101010101010101)


@dataclass
class ByteNetwork:
    """Weights: byte embedding, filters over the two halves of a chunk, their bias, and the output layer."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fresh(cls, seed: int) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        inputs = HALF * EMBEDDED + len(LAGS)
        return cls(
            rng.normal(0, 0.5, (256, EMBEDDED)).astype(np.float32),
            rng.normal(0, 0.06, (2, inputs, FILTERS)).astype(np.float32),
            np.zeros(FILTERS, np.float32),
            rng.normal(0, 0.3, FILTERS).astype(np.float32),
            np.zeros(1, np.float32),
        )

    def answers(self, halves: np.ndarray) -> np.ndarray:
        """What each filter says of each chunk, given the inputs of all half chunks in order."""
        both = halves[:-1] @ self.filters[0]
        both += halves[1:] @ self.filters[1]
        return both

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        z = np.maximum(pooled + self.bias, 0) @ self.output + self.output_bias[0]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def halves_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and repetition counts of each half chunk of ``data``, whose length is a multiple of ``HALF``."""
    repeats = np.zeros((len(data) // HALF, len(LAGS)), np.float32)
    same = np.zeros(len(data), np.uint8)
    for n, lag in enumerate(LAGS):
        same[:lag] = 0
        np.equal(data[lag:], data[:-lag], out=same[lag:].view(bool))
        eights = (same.view(np.uint64) * ONES) >> np.uint64(56)
        repeats[:, n] = eights.reshape(-1, HALF // 8).sum(axis=1)
    return data.reshape(-1, HALF), repeats / HALF


def padded(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, each filled with zeros to two half chunks or more, and the first half chunk of each."""
    counts = np.array([max(2, -(-len(t) // HALF)) for t in texts])
    data = b"".join(t.ljust(n * HALF, b"\0") for t, n in zip(texts, counts.tolist()))
    return np.frombuffer(data, np.uint8), np.cumsum(counts) - counts


def inputs_of(network: ByteNetwork, data: np.ndarray) -> np.ndarray:
    letters, repeats = halves_of(data)
    return np.hstack([network.embedding[letters].reshape(len(letters), -1), repeats])


def score_texts(network: ByteNetwork, texts: list[bytes]) -> np.ndarray:
    """Probability of good quality for each text, over all of its chunks."""
    pooled = np.full((len(texts), FILTERS), -np.inf, np.float32)
    i = 0
    while i < len(texts):
        j, size = i + 1, len(texts[i])
        while j < len(texts) and size + len(texts[j]) <= BLOCK:
            size, j = size + len(texts[j]), j + 1
        if size > BLOCK:
            for at in range(0, size, BLOCK):
                # Blocks of a long text overlap by a half chunk and the longest lag, so no chunk is missed.
                part = texts[i][max(0, at - 4 * HALF) : at + BLOCK]
                answers = network.answers(inputs_of(network, padded([part])[0]))
                pooled[i] = np.maximum(pooled[i], answers[3 * (at > 0) :].max(axis=0))
        else:
            data, first = padded(texts[i:j])
            answers = network.answers(inputs_of(network, data))
            answers[first[1:] - 1] = -np.inf
            pooled[i:j] = np.maximum.reduceat(answers, first, axis=0)
        i = j
    return network.probability(pooled)


def train(texts: list[bytes], labels: np.ndarray, steps: int = 750, batch: int = 48, rate: float = 4e-3, seed: int = 7) -> ByteNetwork:
    """A network fitted to ``labels`` (1 good, 0 bad) by Adam on the logistic loss; both labels weigh the same.

    Where all labels are equal, or there are none, every text gets the same score.
    """
    net = ByteNetwork.fresh(seed)
    rng = np.random.default_rng(seed)
    share = labels.mean() if len(labels) else 0.5
    if share in (0, 1) or not len(labels):
        net.output[:], net.output_bias[:] = 0, 4 * (2 * share - 1)
        return net
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    names = [f.name for f in fields(net)]
    mean = {k: np.zeros_like(getattr(net, k)) for k in names}
    square = {k: np.zeros_like(getattr(net, k)) for k in names}
    order = np.empty(0, np.int64)
    for step in range(1, steps + 1):
        if len(order) < batch:
            order = np.r_[order, rng.permutation(len(texts))]
        rows, order = order[:batch], order[batch:]
        data, first = padded([texts[r] for r in rows])
        letters, repeats = halves_of(data)
        halves = np.hstack([net.embedding[letters].reshape(len(letters), -1), repeats])
        answers = net.answers(halves)
        answers[first[1:] - 1] = -np.inf
        ends = np.r_[first[1:], len(answers) + 1] - 1
        top = np.stack([a + answers[a:b].argmax(axis=0) for a, b in zip(first, ends)])
        pooled = answers[top, np.arange(FILTERS)]
        hidden = np.maximum(pooled + net.bias, 0)
        wrong = ((net.probability(pooled) - labels[rows]) * weight[rows] / len(rows)).astype(np.float32)
        back = wrong[:, None] * net.output * (hidden > 0)
        slope = {k: np.zeros_like(getattr(net, k)) for k in names}
        slope["output"], slope["output_bias"][0] = wrong @ hidden, wrong.sum()
        slope["bias"] = back.sum(axis=0)
        for half in (0, 1):
            seen = halves[top + half]
            slope["filters"][half] = np.einsum("rfi,rf->if", seen, back)
            inner = np.einsum("rf,if->rfi", back, net.filters[half][: HALF * EMBEDDED])
            np.add.at(slope["embedding"], letters[top + half].ravel(), inner.reshape(-1, EMBEDDED))
        pace = rate * (1 - step / (steps + 1))
        for k in names:
            mean[k] = 0.9 * mean[k] + 0.1 * slope[k]
            square[k] = 0.99 * square[k] + 0.01 * slope[k] ** 2
            getattr(net, k)[...] -= pace * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)
    return net


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = 3000, most_bytes: int = 16384) -> ByteNetwork:
    """A network trained on ``docs`` whose doc_id is in ``labels`` (doc_id, quality 1 good or 0 bad).

    Learns from a fixed sample of ``most_rows`` labels, taken by a hash of doc_id,
    and of these from texts of up to ``most_bytes``, so the driver holds a bounded
    amount of text. Rows with nulls teach nothing.
    """
    usable = labels.select("doc_id", "quality").where("doc_id is not null and quality in (0, 1)")
    sample = usable.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).where(F.octet_length("text") <= most_bytes)
    rows = texts.join(F.broadcast(sample), "doc_id").toPandas().sort_values("doc_id", ignore_index=True)
    return train([bytes(t) for t in rows.text], rows.quality.to_numpy(np.float32))


def with_quality(docs: DataFrame, network: ByteNetwork, into: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality in column ``into``; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(score_texts(network, [t or b"" for t in texts]), dtype="float64")

    return docs.withColumn(into, score(F.col("text").cast("binary")))
