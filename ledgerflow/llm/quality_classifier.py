"""Quality classifier: a convolutional network over the bytes of a text, in NumPy.

Each byte has a learned vector.  Learned filters look at 16 bytes at a time and move on by
4, so neighbouring chunks overlap and together cover the whole text.  The strongest response
of every filter over the text is kept, and a logistic layer combines these into the
probability that the text is good.

The network is trained on Spark's driver with a bounded sample of labelled documents, and
its weights, a few thousand numbers, travel with the scoring function.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import append_columns, bounded_sample, column, id_bucket, read_table, text_part

STEP, SPAN = 4, 4  # a chunk is SPAN steps of STEP bytes
DIM, FILTERS = 4, 24
# Bytes scored at once; longer texts are read in parts that overlap by a chunk.
PART = 1 << 17
SAMPLE_DOCUMENTS = 12_000
SAMPLE_LETTERS = 10_000
UPDATES, BATCH, RATE = 2200, 32, 0.01


@dataclass
class ByteNetwork:
    """Weights: byte vectors (256, DIM), filters (SPAN*STEP*DIM, FILTERS) and output layer."""

    bytes_: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    offset: np.ndarray

    @classmethod
    def fresh(cls, seed: int) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        draw = lambda scale, *shape: (scale * rng.standard_normal(shape)).astype(np.float32)
        wide = SPAN * STEP * DIM
        return cls(draw(0.5, 256, DIM), draw(wide**-0.5, wide, FILTERS), np.zeros(FILTERS, np.float32), draw(0.1, FILTERS), np.zeros(1, np.float32))

    def parameters(self) -> list[np.ndarray]:
        return [self.bytes_, self.filters, self.bias, self.output, self.offset]

    def responses(self, codes: np.ndarray) -> np.ndarray:
        """Filter responses of all chunks of ``codes``, whose length is a multiple of STEP."""
        steps = self.bytes_[codes].reshape(-1, STEP * DIM)
        wide = self.filters.reshape(SPAN, STEP * DIM, FILTERS)
        count = len(steps) - SPAN + 1
        total = steps[:count] @ wide[0]
        for k in range(1, SPAN):
            total += steps[k : k + count] @ wide[k]
        return total

    def strongest(self, texts: list[bytes | None]) -> np.ndarray:
        """Each filter's strongest response over each text, at least zero."""
        best = np.zeros((len(texts), FILTERS), np.float32)
        for rows, codes, starts, ends in _parts(texts):
            edges = np.stack([starts, ends], axis=1).ravel()
            peaks = np.maximum.reduceat(np.concatenate([self.responses(codes), np.zeros((1, FILTERS), np.float32)]), edges)[::2]
            np.maximum.at(best, rows, peaks + self.bias)
        return best

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        """Probability of each text to be good."""
        return _sigmoid((self.strongest(texts) @ self.output + self.offset[0]).astype(np.float64))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _padded(text: bytes) -> bytes:
    """Zero bytes up to a whole step, and one chunk's worth behind, so every byte is covered."""
    return text + bytes(-len(text) % STEP + (SPAN - 1) * STEP + STEP * (not text))


def _parts(texts: list[bytes | None]):
    """Texts joined to byte arrays of about PART, with the range of chunks of each text."""
    rows, joined, starts, ends, size = [], [], [], [], 0
    for row, text in enumerate(texts):
        text = text or b""
        for at in range(0, max(len(text), 1), PART):
            piece = _padded(text[at : at + PART + (SPAN - 1) * STEP])
            rows.append(row)
            starts.append(size // STEP)
            size += len(piece)
            ends.append(size // STEP - SPAN + 1)
            joined.append(piece)
            if size >= PART:
                yield np.array(rows), np.frombuffer(b"".join(joined), np.uint8), np.array(starts), np.array(ends)
                rows, joined, starts, ends, size = [], [], [], [], 0
    if rows:
        yield np.array(rows), np.frombuffer(b"".join(joined), np.uint8), np.array(starts), np.array(ends)


def _gradients(net: ByteNetwork, texts: list[bytes], labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean log loss.  Only the strongest chunk of a filter learns."""
    peaks, chunks = np.zeros((len(texts), FILTERS), np.float32), []
    for row, text in enumerate(texts):
        codes = np.frombuffer(_padded(text), np.uint8)
        found = net.responses(codes)
        at = found.argmax(axis=0)
        peaks[row] = found[at, np.arange(FILTERS)] + net.bias
        chunks.append(codes[at[:, None] * STEP + np.arange(SPAN * STEP)])
    active = np.maximum(peaks, 0)
    error = ((_sigmoid(active @ net.output + net.offset[0]) - labels) / len(labels)).astype(np.float32)
    back = error[:, None] * net.output * (peaks > 0)
    codes = np.stack(chunks)  # text, filter, byte of the chunk
    seen = net.bytes_[codes].reshape(len(texts), FILTERS, -1)
    to_filters = np.einsum("tf,tfw->wf", back, seen)
    to_bytes = np.zeros_like(net.bytes_)
    np.add.at(to_bytes, codes, (back[:, :, None] * net.filters.T).reshape(*codes.shape, DIM))
    return [to_bytes, to_filters, back.sum(axis=0), active.T @ error, np.array([error.sum()], np.float32)]


def train(texts: list[bytes], labels: np.ndarray, seed: int = 3) -> ByteNetwork:
    """Fit the network with Adam.  Without labelled texts it scores everything one half."""
    net, rng = ByteNetwork.fresh(seed), np.random.default_rng(seed)
    if not texts:
        net.output[:] = 0
        return net
    first = [np.zeros_like(p) for p in net.parameters()]
    second = [np.zeros_like(p) for p in net.parameters()]
    epochs = -(-UPDATES * BATCH // len(texts))
    total, done = epochs * -(-len(texts) // BATCH), 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            picked, done = order[at : at + BATCH], done + 1
            rate = RATE * (1 - done / (total + 1)) * np.sqrt(1 - 0.999**done) / (1 - 0.9**done)
            for p, g, m, v in zip(net.parameters(), _gradients(net, [texts[i] for i in picked], labels[picked]), first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= (rate * m / (np.sqrt(v) + 1e-8)).astype(np.float32)
    return net


def train_quality_classifier(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality"
) -> ByteNetwork:
    """Fit the network on about ``SAMPLE_DOCUMENTS`` labelled texts.

    Of a long text a part of ``SAMPLE_LETTERS`` characters counts.
    Rows with a null label or text teach nothing.
    """
    chosen = bounded_sample(
        labels.select(column(doc_id).alias("id"), column(label).cast("float").alias("label")).dropna(), SAMPLE_DOCUMENTS
    )
    texts = docs.select(column(doc_id).alias("id"), column(text).alias("text")).dropna()
    found = texts.join(F.broadcast(chosen), "id")  # both bounds are proven above
    rows = found.select("id", text_part(F.col("text"), SAMPLE_LETTERS).cast("binary").alias("text"), "label").collect()
    rows.sort(key=lambda r: (r["id"], bytes(r["text"])))
    return train([bytes(r["text"]) for r in rows], np.array([r["label"] for r in rows], np.float32))


def add_quality_score(docs: DataFrame, net: ByteNetwork, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the probability that the text is good; a null text counts as empty."""
    return append_columns(docs, f"{score} double", lambda: lambda texts: [net.scores(texts)], text)


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents whose score, learned from ``labels``, reaches ``threshold``."""
    scored = add_quality_score(docs, train_quality_classifier(docs, labels), score="__score")
    return scored.filter(F.col("__score") >= threshold).drop("__score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = id_bucket(F.col("doc_id"), 5) == 0
    net = train_quality_classifier(docs, read_table(spark, folder, "labels").filter(~held_out))
    return add_quality_score(docs, net).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
