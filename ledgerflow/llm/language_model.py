"""Score texts with a log-bilinear language model trained by noise-contrastive estimation.

The model predicts a unit from the two before it.  Units are the most frequent words, and for
all other words the class of their last two letters.  Within a class, every word that the corpus
holds often enough to learn from has a vector of its own and is predicted from the same context,
among the words of its class that are about as frequent; rarer words have their share of the
training counts.  So the vocabulary with vectors grows with the corpus, and every word, also an
unseen one, has a normalised probability.

* Word counts cover all training texts.  The frequent ones travel to the tasks; the rest, a
  small part of a text, are joined, so the vocabulary may outgrow any machine.
* Every task trains a copy of the model on its own texts, against noise drawn from the units'
  frequencies, and Spark averages the copies, weighted by their tokens.
* There are few enough pairs of units that batched matrix products give the normalising sum
  of every context before scoring starts.  Within classes, a word competes with at most
  ``GROUP_WORDS`` others, so a token costs the same however large the vocabulary is.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import (
    PIECE_BYTES, append_columns, bounded_sample, column, id_bucket, pieces, read_table, stored, text_part,
    without,
)

WORD_UNITS, CLASS_UNITS = 500, 200
FREQUENT_WORDS = 100_000
LEARNED_COUNT, GROUP_WORDS = 20, 128  # training tokens a word needs for a vector; words that compete
# Texts and tokens worked on at once: enough for most groups to get more than a few tokens.
TEXT_BYTES, BLOCK = 4 * PIECE_BYTES, 1 << 19
DIM, NOISE, BATCH, WORD_BATCH = 16, 32, 4096, 512
RATE, WORD_RATE = 0.05, 0.2
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
END = 0  # the unit that ends a text and stands before its first word


@dataclass
class Vocabulary:
    """Frequent words with their units and counts, and the classes of all other words."""

    numbers: dict[bytes, int]  # word: its place in units and counts
    units: np.ndarray
    counts: np.ndarray
    classes: dict[bytes, int]  # last two letters: unit
    unit_counts: np.ndarray  # training tokens of each unit
    class_totals: np.ndarray  # smoothed tokens of each class unit, 1 for word units
    tokens: int
    words: int
    groups: np.ndarray  # the group a frequent word competes in, -1 for none
    cuts: np.ndarray  # where each group begins, and where the last one ends

    def read(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Units of a text's words, their numbers (-1: not frequent), and the words without one."""
        words = text.lower().split() if text else []
        find = self.numbers.get
        numbers = np.array([find(w, -1) for w in words], np.int64)
        units = self.units[numbers]
        rare = np.flatnonzero(numbers < 0)
        names = [words[k] for k in rare.tolist()]
        other = len(self.unit_counts) - 1
        units[rare] = [self.classes.get(ending(w), other) for w in names]
        return units, numbers, names

    def grouped(self, numbers: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """The words of each group that occurs among ``numbers``, with the places where it does."""
        groups = self.groups[numbers]
        order = np.argsort(groups, kind="stable")
        order = order[np.searchsorted(groups[order], 0) :]
        first = np.flatnonzero(np.diff(groups[order], prepend=-1))
        for at in np.split(order, first[1:]) if len(order) else ():
            group = groups[at[0]]
            yield slice(self.cuts[group], self.cuts[group + 1]), at


@dataclass
class LanguageModel:
    """Weights per unit and, for the words of all groups in a row, a vector and a bias."""

    units: np.ndarray
    words: np.ndarray


def ending(word: bytes) -> bytes:
    return word.decode("utf-8", "replace")[-2:].encode()


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) over all texts, with A-Z in lower case."""
    # Other white space and letter case are dealt with once per distinct run between spaces.
    runs = docs.select(F.explode(F.split(column(text), " ")).alias("run")).groupBy("run").agg(F.count("*").alias("n"))
    words = F.explode(F.split(F.translate("run", UPPER, LOWER), r"[\x09-\x0D]+")).alias("word")
    return stored(runs.select("n", words).filter("word <> ''").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def build_vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """Choose units and frequent words from the counts of ``texts`` texts."""
    total = counts.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    band, least, taken = F.floor(16 * F.log2("n")), None, 0
    for row in counts.groupBy(band.alias("band")).count().orderBy(F.desc("band")).collect():
        taken += row["count"]
        if taken > FREQUENT_WORDS:
            break
        least = row["band"]
    chosen = counts.filter(band >= least).collect() if least is not None else []
    chosen.sort(key=lambda r: (-r["n"], r["word"]))
    top = [r["word"] for r in chosen[:WORD_UNITS]]
    # Classes are counted over all words that are not units themselves.
    others = counts.filter(~F.col("word").isin(top)) if top else counts
    ends = others.groupBy(F.substring("word", -2, 2).alias("end")).agg(F.sum("n").alias("n"), F.count("*").alias("v"))
    classes = ends.orderBy(F.desc("n"), "end").limit(CLASS_UNITS).collect()
    units = {r["end"].encode(): 1 + len(top) + k for k, r in enumerate(classes)}
    other = 1 + len(top) + len(classes)
    unit_counts, class_totals = np.zeros(other + 1), np.ones(other + 1)
    unit_counts[END] = texts
    unit_counts[1 : len(top) + 1] = [r["n"] for r in chosen[: len(top)]]
    unit_counts[len(top) + 1 : other] = [r["n"] for r in classes]
    unit_counts[other] = (total["n"] or 0) + texts - unit_counts.sum()
    kinds = np.array([r["v"] for r in classes] + [total["v"] - len(top) - sum(r["v"] for r in classes)])
    # Each word weighs its count and a tenth; so does, with a tenth, whatever is unseen.
    class_totals[len(top) + 1 :] = unit_counts[len(top) + 1 :] + 0.1 * (kinds + 1)
    # Learned words come in the order of their classes, most frequent first, then those without a vector.
    def class_order(row: Row) -> tuple:
        known = row["n"] >= LEARNED_COUNT
        return not known, units.get(ending(row["word"].encode()), other) if known else 0, -row["n"], row["word"]

    chosen = chosen[: len(top)] + sorted(chosen[len(top) :], key=class_order)
    names = [r["word"].encode() for r in chosen]
    place = [1 + k if k < len(top) else units.get(ending(w), other) for k, w in enumerate(names)]
    groups, cuts = np.full(len(names) + 1, -1), []
    for k in range(len(top), len(names)):
        if chosen[k]["n"] < LEARNED_COUNT:
            break
        if not cuts or place[k] != place[k - 1] or k - cuts[-1] == GROUP_WORDS:
            cuts.append(k)
        groups[k] = len(cuts) - 1
    cuts.append(len(top) + int((groups >= 0).sum()))
    return Vocabulary(
        {w: k for k, w in enumerate(names)}, np.array([*place, other], np.int64), np.array([*(r["n"] for r in chosen), 0], float),
        units, unit_counts, class_totals, (total["n"] or 0) + texts, total["v"] + (texts > 0), groups, np.array(cuts),
    )


def fresh(frequency: np.ndarray, seed: int = 2) -> np.ndarray:
    """Weights per unit: as target, one and two places before it, and a bias.

    The biases make it a model of the units' frequencies to begin with.
    """
    weights = 0.1 * np.random.default_rng(seed).standard_normal((len(frequency), 3 * DIM + 1))
    weights[:, -1] = np.log(np.maximum(frequency, 1e-9))
    return weights.astype(np.float32)


def add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add each line of ``values`` to its row of the table; rows may repeat."""
    order = np.argsort(rows, kind="stable")
    first = np.flatnonzero(np.diff(rows[order], prepend=-1))
    table[rows[order[first]]] += np.add.reduceat(values[order], first, axis=0)


def learn(weights: np.ndarray, seen: np.ndarray, units: np.ndarray, frequency: np.ndarray, seed: int) -> None:
    """One pass of noise-contrastive estimation over a sequence of units, with AdaGrad.

    It changes ``weights`` and ``seen``, the squared steps that slow later ones down.
    """
    rng, target, near, far = np.random.default_rng(seed), slice(0, DIM), slice(DIM, 2 * DIM), slice(2 * DIM, 3 * DIM)
    expected = np.log(NOISE * np.maximum(frequency, 1e-12)).astype(np.float32)
    steps = np.cumsum(frequency)
    for at in range(2, len(units), BATCH):
        word = units[at : at + BATCH]
        one, two = units[at - 1 : at - 1 + len(word)], units[at - 2 : at - 2 + len(word)]
        noise = np.minimum(np.searchsorted(steps, rng.random(NOISE) * steps[-1]), len(frequency) - 1)
        context = weights[one, near] + weights[two, far]
        real = (context * weights[word, target]).sum(axis=1) + weights[word, -1] - expected[word]
        false = context @ weights[noise, target].T + weights[noise, -1] - expected[noise]
        up = (1 / (1 + np.exp(np.clip(real, -30, 30)))) / len(word)
        down = (1 / (1 + np.exp(-np.clip(false, -30, 30)))) / len(word)
        change = np.zeros_like(weights)
        to_context = up[:, None] * weights[word, target] - down @ weights[noise, target]
        add_rows(change[:, target], word, up[:, None] * context)
        change[:, -1] += np.bincount(word, up, len(weights))
        add_rows(change[:, near], one, to_context)
        add_rows(change[:, far], two, to_context)
        np.add.at(change[:, target], noise, -down.T @ context)
        np.add.at(change[:, -1], noise, -down.sum(axis=0))
        seen += (change * len(word) / 64) ** 2
        weights += RATE * change * len(word) / 64 / np.sqrt(seen)


def in_a_row(read: list[tuple[np.ndarray, np.ndarray, list[bytes]]]) -> tuple[np.ndarray, np.ndarray]:
    """Units and word numbers of texts in a row, with two ends before the first and after each."""
    ends, none = np.full(2, END), np.full(2, -1)
    units = np.concatenate([ends, *(x for units, _, _ in read for x in (units, ends))])
    return units, np.concatenate([none, *(x for _, numbers, _ in read for x in (numbers, none))])


def contexts(weights: np.ndarray, units: np.ndarray, start: int, stop: int) -> np.ndarray:
    """What the two units before each of the places ``start`` to ``stop`` say about it."""
    near, far = weights[:, DIM : 2 * DIM], weights[:, 2 * DIM : 3 * DIM]
    return near[units[start - 1 : stop - 1]] + far[units[start - 2 : stop - 2]]


def learn_words(
    model: LanguageModel, seen: LanguageModel, vocabulary: Vocabulary, units: np.ndarray, numbers: np.ndarray
) -> None:
    """One pass of noise-contrastive estimation for the words within classes, with AdaGrad.

    The noise for a token is every word of its group once, so a word's score tends to the
    logarithm of its probability within the group.  The units before it learn too, so that they
    also hold what tells the words of one class apart.
    """
    first = vocabulary.cuts[0]
    for start in range(2, len(units), BLOCK):
        stop = min(start + BLOCK, len(units))
        context, targets = contexts(model.units, units, start, stop), numbers[start:stop]
        to_context = np.zeros_like(context)
        for group, places in vocabulary.grouped(targets):
            rows = slice(group.start - first, group.stop - first)
            table, steps = model.words[rows], seen.words[rows]
            for at in range(0, len(places), WORD_BATCH):
                some = places[at : at + WORD_BATCH]
                before = context[some]
                error = before @ -table[:, :DIM].T
                error -= table[:, -1]
                np.exp(np.minimum(error, 30, out=error), out=error)
                error += 1
                np.divide(-1, error, out=error)
                own = np.arange(len(some)), targets[some] - group.start
                error[own] = 1 + 2 * error[own]  # as the true word and once more as noise
                to_context[some] = error @ table[:, :DIM]
                change = np.column_stack((error.T @ before, error.sum(axis=0))) / 64
                steps += change**2
                table += WORD_RATE * change / np.sqrt(steps)
        change = np.zeros((len(model.units), 2 * DIM), np.float32)
        add_rows(change[:, :DIM], units[start - 1 : stop - 1], to_context)
        add_rows(change[:, DIM:], units[start - 2 : stop - 2], to_context)
        change *= min(BATCH / (stop - start), 1) / 64
        before = slice(DIM, 3 * DIM)
        seen.units[:, before] += change**2
        model.units[:, before] += RATE * change / np.sqrt(seen.units[:, before])


def train(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> LanguageModel:
    """Average of the models that the tasks train on their texts.

    All start from a model of about a thousand texts, so that their dimensions agree.
    """
    frequency = vocabulary.unit_counts / max(vocabulary.unit_counts.sum(), 1)
    texts = docs.select(column(text).cast("binary").alias("text"))
    few = bounded_sample(docs.select(text_part(column(text), 10_000).cast("binary").alias("text")).dropna(), 1000).collect()
    # Words begin with their share of their group and no opinion on contexts.
    first, last = vocabulary.cuts[0], vocabulary.cuts[-1]
    words = np.zeros((last - first, DIM + 1), np.float32)
    if len(words):
        totals = np.add.reduceat(vocabulary.counts[first:last], vocabulary.cuts[:-1] - first)
        words[:, -1] = np.log(vocabulary.counts[first:last] / totals[vocabulary.groups[first:last]])
    start = LanguageModel(fresh(frequency), words)
    start_seen = LanguageModel(np.full_like(start.units, 1e-2), np.full_like(words, 1e-2))
    size = len(start.units)

    def study(model: LanguageModel, seen: LanguageModel, some: list[bytes | None], seed: int) -> int:
        units, numbers = in_a_row([vocabulary.read(t) for t in some])
        learn(model.units, seen.units, units, frequency, seed)
        learn_words(model, seen, vocabulary, units, numbers)
        return len(units)

    for k in range(3 if few else 0):
        study(start, start_seen, [bytes(r["text"]) for r in few], k)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen, tokens = deepcopy(start), deepcopy(start_seen), 0
        for batch in batches:
            for _, part in pieces(batch, batch.column(0), TEXT_BYTES) if batch.num_rows else ():
                tokens += study(model, seen, part.to_pylist(), tokens)
        if tokens:
            # A unit has three rows: as target with its bias, and one and two places before it.
            parts = model.units[:, :-1].reshape(-1, DIM)
            bias = np.column_stack((model.units[:, -1], np.zeros((size, 2)))).reshape(-1, 1)
            rows = np.concatenate((np.hstack((parts, bias)), model.words)).astype(np.float32)
            for at in range(0, len(rows), BATCH):
                some = rows[at : at + BATCH]
                values = pa.ListArray.from_arrays(np.arange(0, some.size + 1, DIM + 1, dtype=np.int32), some.ravel())
                row, weight = np.arange(at, at + len(some), dtype=np.int32), np.full(len(some), tokens)
                yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(weight), values], ["row", "tokens", "v"])

    fitted = texts.mapInArrow(fit, "row int, tokens bigint, v array<float>")
    means = [(F.sum(F.col("v")[k] * F.col("tokens")) / F.sum("tokens")).cast("float").alias(f"v{k}") for k in range(DIM + 1)]
    mean = fitted.groupBy("row").agg(*means).toArrow().sort_by("row")
    if not mean.num_rows:
        return start
    rows = np.column_stack([mean.column(f"v{k}").to_numpy() for k in range(DIM + 1)])
    units = np.hstack((rows[: 3 * size, :DIM].reshape(size, 3 * DIM), rows[: 3 * size : 3, DIM:]))
    return LanguageModel(units, rows[3 * size :])


def log_sums(weights: np.ndarray) -> np.ndarray:
    """Log of the normalising sum for each pair of units before a word."""
    target, near, far, bias = weights[:, :DIM], weights[:, DIM : 2 * DIM], weights[:, 2 * DIM : 3 * DIM], weights[:, -1]
    sums = np.zeros((len(weights), len(weights)), np.float32)
    for unit in range(len(weights)):
        scores = (near[unit] + far) @ target.T + bias
        top = scores.max(axis=1)
        sums[unit] = top + np.log(np.exp(scores - top[:, None]).sum(axis=1))
    return sums


def word_chances(model: LanguageModel, vocabulary: Vocabulary, numbers: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Log probability of each word within its group, and 0 for words without one."""
    found, first = np.zeros(len(numbers)), vocabulary.cuts[0]
    for group, places in vocabulary.grouped(numbers):
        table = model.words[group.start - first : group.stop - first]
        for at in range(0, len(places), BATCH):
            some = places[at : at + BATCH]
            scores = context[some] @ table[:, :DIM].T + table[:, -1]
            scores -= scores.max(axis=1, keepdims=True)
            own = scores[np.arange(len(some)), numbers[some] - group.start]
            found[some] = own - np.log(np.exp(scores, out=scores).sum(axis=1))
    return found


def score_texts(docs: DataFrame, vocabulary: Vocabulary, counts: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, ``n_known``, ``base_score`` and ``score``, without the text.

    Scores are log10 probabilities of the whole text and its end: ``base_score`` by smoothed
    word counts alone, ``score`` by the model.  A null text is scored as an empty one.
    """
    weights, sums = model.units, log_sums(model.units)
    per_token = np.log10(vocabulary.tokens + 0.1 * (vocabulary.words + 1))
    smoothed = np.log10(vocabulary.counts + 0.1)
    end_score = np.log10(vocabulary.unit_counts[END] + 0.1)
    # What a word, or the group it competes in, has of its class; rare words get theirs below.
    inside = np.append(smoothed[:-1], 0.0)
    if len(vocabulary.cuts) > 1:
        learned = slice(vocabulary.cuts[0], vocabulary.cuts[-1])
        totals = np.add.reduceat(vocabulary.counts[learned] + 0.1, vocabulary.cuts[:-1] - vocabulary.cuts[0])
        inside[learned] = np.log10(totals)[vocabulary.groups[learned]]
    in_class = vocabulary.units >= len(vocabulary.unit_counts) - 1 - len(vocabulary.classes)
    inside[~in_class] = 0
    class_totals = np.log10(vocabulary.class_totals)

    def score(texts: list[bytes | None]) -> tuple:
        read = [vocabulary.read(t) for t in texts]
        units, numbers = in_a_row(read)
        found = np.zeros(len(units))
        for start in range(2, len(units), BLOCK):
            stop = min(start + BLOCK, len(units))
            context, word, number = contexts(weights, units, start, stop), units[start:stop], numbers[start:stop]
            model_log = (context * weights[word, :DIM]).sum(axis=1) + weights[word, -1]
            model_log = model_log - sums[units[start - 1 : stop - 1], units[start - 2 : stop - 2]]
            model_log = model_log + word_chances(model, vocabulary, number, context)
            found[start:stop] = model_log / np.log(10) + inside[number] - class_totals[word]
        sizes = np.array([len(u) for u, _, _ in read])
        starts = 2 + np.cumsum(sizes + 2) - sizes - 2
        found[starts + sizes + 1] = 0  # the second end after each text is not a token
        base = np.where(numbers >= 0, smoothed[numbers], 0.0)
        common = np.add.reduceat(numbers >= 0, starts, dtype=np.int64)
        return (
            sizes + 1, common + (vocabulary.unit_counts[END] > 0),
            np.add.reduceat(base, starts) + end_score - (sizes + 1) * per_token, np.add.reduceat(found, starts),
            [names for _, _, names in read],
        )

    added = "n_tokens bigint, n_known bigint, base_score double, score double, __rare array<binary>"
    kept = docs.withColumn("__row", F.monotonically_increasing_id())
    scored = append_columns(kept, added, lambda: score, text, piece_bytes=TEXT_BYTES)
    scored = stored(without(scored, [text]), "scores")
    words = scored.select("__row", F.explode(F.col("__rare").cast("array<string>")).alias("word")).join(counts, "word", "left")
    rest = words.groupBy("__row").agg(
        F.count("n").alias("__known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("__log")
    )
    more = F.coalesce("__log", F.lit(0.0))
    return scored.drop("__rare").join(rest, "__row", "left").withColumns(
        {
            "n_known": F.col("n_known") + F.coalesce("__known", F.lit(0)),
            "base_score": F.col("base_score") + more,
            "score": F.col("score") + more,
        }
    ).drop("__row", "__known", "__log")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned from about nine tenths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = id_bucket(F.col("doc_id"), 10) == 0
    learned = docs.filter(~held_out)
    counts = count_words(learned)
    vocabulary = build_vocabulary(counts, learned.count())
    return score_texts(docs, vocabulary, counts, train(learned, vocabulary)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"), "base_score", "score",
    )
