"""Language identification from averaged subword embeddings.

A text is the average of the learned vectors of its subwords, hashed into a fixed number of
buckets, and a linear softmax turns that average into language probabilities.  Both are
trained by stochastic gradient descent in NumPy on a bounded sample.  A part of the sample is
kept aside to calibrate the probabilities and to find the score below which a prediction is
rejected.

Averaging and the linear layer commute, so scoring adds up one small row of logits per
subword.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import append_columns, column, id_bucket, read_table, text_part, without
from ledgerflow.operators.joins import broadcast_if_small

BUCKETS = 1 << 15
DIM = 12
SUBWORDS = (3, 4)
PART = 1 << 17
SAMPLE_DOCUMENTS = 6000
SAMPLE_LETTERS = 10_000
UPDATES, RATE = 30_000, 2.0
# Share of accepted predictions that must be right on the texts kept aside.
ACCURACY = 0.99
UNKNOWN = "und"

LETTER = re.compile(rb"[A-Za-z]")
# Letters in lower case; ASCII characters that are not letters become a space.
FOLD = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256)).lower()


def has_letter(text: bytes | None) -> bool:
    """Whether the text holds a letter of any script."""
    return bool(text) and (LETTER.search(text) is not None or any(map(str.isalpha, text.decode("utf-8", "replace"))))


def subword_buckets(text: bytes) -> np.ndarray:
    """Buckets of all runs of 3 and 4 bytes that a word and the spaces around it contain."""
    codes = np.frombuffer(b" " + text.translate(FOLD) + b" ", np.uint8).astype(np.uint32)
    found = []
    for width in SUBWORDS:
        count = len(codes) - width + 1
        if count < 1:
            continue
        packed = np.zeros(count, np.uint32)
        within = np.ones(count, bool)
        for k in range(width):
            part = codes[k : k + count]
            packed |= part << np.uint32(8 * k)
            if 0 < k < width - 1:
                within &= part != 32
        packed = packed[within] * np.uint32(2654435761) + np.uint32(width)
        found.append((packed ^ (packed >> np.uint32(15))) * np.uint32(2246822519) >> np.uint32(17))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


@dataclass
class LanguageModel:
    """Logits per subword bucket, the temperature that calibrates them and the least score."""

    languages: list[str]
    logits: np.ndarray
    offset: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def text_logits(self, text: bytes) -> np.ndarray:
        """Average logits of the text's subwords; longer texts are summed part by part."""
        total, count = np.zeros(len(self.languages)), 0
        for at in range(0, len(text), PART):
            buckets = subword_buckets(text[at : at + PART])
            total += self.logits[buckets].sum(axis=0, dtype=np.float64)
            count += len(buckets)
        return total / max(count, 1) + self.offset

    def predict(self, texts: list[bytes | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, calibrated probability and whether it is accepted, per text."""
        names, scores = [], np.zeros(len(texts))
        for row, text in enumerate(texts):
            if not self.languages or not has_letter(text):
                names.append(UNKNOWN)
                continue
            chances = softmax(self.text_logits(text) / self.temperature)
            names.append(self.languages[int(chances.argmax())])
            scores[row] = chances.max()
        return names, scores, (scores >= self.least_score) & (np.array(names) != UNKNOWN)


def softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def train(texts: list[bytes], languages: list[str], seed: int = 5) -> LanguageModel:
    """Fit embeddings and softmax on nine tenths of the texts and calibrate on the rest."""
    names = sorted(set(languages))
    target = np.array([names.index(x) for x in languages], np.int64)
    rng = np.random.default_rng(seed)
    vectors = (rng.standard_normal((BUCKETS, DIM)) / DIM).astype(np.float32)
    weights, offset = np.zeros((DIM, len(names)), np.float32), np.zeros(len(names), np.float32)
    features = [np.unique(subword_buckets(t), return_counts=True) for t in texts]
    order = [i for i in rng.permutation(len(texts)) if len(features[i][0])]
    aside, learned = order[: len(order) // 10], order[len(order) // 10 :]
    for step in range(UPDATES if learned else 0):
        row = learned[step % len(learned)]
        buckets, counts = features[row]
        share = (counts / counts.sum()).astype(np.float32)
        mean = share @ vectors[buckets]
        error = softmax(mean @ weights + offset)
        error[target[row]] -= 1
        error *= RATE * (1 - step / UPDATES)
        vectors[buckets] -= share[:, None] * (weights @ error)
        weights -= mean[:, None] * error
        offset -= error
    model = LanguageModel(names, vectors @ weights, offset.astype(np.float64))
    return calibrated(model, [texts[i] for i in aside], target[aside])


def calibrated(model: LanguageModel, texts: list[bytes], target: np.ndarray) -> LanguageModel:
    """Set the temperature with the least log loss, and the least score whose accepted
    predictions are right as often as ``ACCURACY`` asks.

    The loss counts one more text than there are, labelled at random, so that a model
    without mistakes on a small sample does not claim to be certain.
    """
    if not texts:
        return model
    logits = np.stack([model.text_logits(t) for t in texts])
    rows = np.arange(len(texts))
    doubt = 1 / (len(texts) + 1)

    def loss(temperature: float) -> float:
        chances = np.log(np.maximum(softmax(logits / temperature), 1e-300))
        return -((1 - doubt) * chances[rows, target] + doubt * chances.mean(axis=1)).mean()

    model.temperature = float(min(np.geomspace(0.1, 10, 41), key=loss))
    chances = softmax(logits / model.temperature)
    order = np.argsort(-chances.max(axis=1), kind="stable")
    right = np.cumsum(chances.argmax(axis=1)[order] == target[order]) / (rows + 1)
    good = np.flatnonzero(right >= ACCURACY)
    if len(good) and good[-1] < len(order) - 1:
        model.least_score = float(chances.max(axis=1)[order[good[-1]]])
    return model


def train_language_model(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit a model on about ``SAMPLE_DOCUMENTS`` texts.

    They are drawn uniformly, but a rare language gives as many as half of an even share, or all
    that it has.  Of a long text a part of
    ``SAMPLE_LETTERS`` characters counts.  Rows without a text or a language teach nothing.
    """
    rows = docs.select(column(text).alias("text"), column(lang).alias("lang")).dropna()
    sizes = rows.groupBy("lang").agg(F.count("*").alias("rows"))
    kinds, total = sizes.agg(F.count("*"), F.coalesce(F.sum("rows"), F.lit(0))).head()
    share = F.greatest(F.lit(SAMPLE_DOCUMENTS / max(total, 1)), SAMPLE_DOCUMENTS / max(2 * kinds, 1) / F.col("rows"))
    drawn = rows.join(broadcast_if_small(sizes), "lang").filter(F.rand(7) < share)
    sample = drawn.select(text_part(F.col("text"), SAMPLE_LETTERS).cast("binary").alias("text"), "lang").collect()
    sample.sort(key=lambda r: (r["lang"], bytes(r["text"])))
    return train([bytes(r["text"]) for r in sample], [r["lang"] for r in sample])


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, its probability ``score`` and ``accepted``.

    A text that is null or has no letter is ``und`` with score zero.  Columns named like an
    added one are replaced.
    """
    return append_columns(
        docs, "lang_pred string, score double, accepted boolean", lambda: model.predict, text
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from about two thirds of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = id_bucket(F.col("doc_id"), 3) == 1
    model = train_language_model(docs.filter(~held_out))
    return identify_language(without(docs, ["lang"]), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )
