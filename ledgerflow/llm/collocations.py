"""Mine phrases whose words occur together more often than each on its own.

Words are numbered by falling frequency, so the pairs that occur most lie in one corner of the
table of all pairs.  That table is cut into square tiles.  A task counts a well filled tile by
direct addressing, one counter per cell, and all other pairs by sorting their coordinates.
Pairs that turn out frequent are numbered by frequency in turn, and counting each with the
word behind it the same way gives the phrases of three words.

Tasks hold at most ``VOCABULARY`` words and ``RANKED_PAIRS`` pairs.  In a corpus with more
frequent ones, phrases with a word outside the vocabulary are counted as text, and those that
begin with an unranked pair by their word numbers, so that counts are exact at any size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import column, pieces, read_table, stored

VOCABULARY = 1 << 20
WORD_BYTES = 64  # longer words are never in the vocabulary
RANKED_PAIRS = 1 << 21
ID_BITS = 21  # three word numbers fit one long
TILE_BITS = 11
PIECE_BYTES = 4 << 20
TASK_WORDS = 4_000_000  # words a task gathers before it counts them
UNKNOWN, BREAK = -1, -2

# Capitals become small letters, marks that end a piece become a full stop.
FOLD = bytes(46 if chr(c) in ".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c for c in bytes(range(256)).lower())


def split_words(texts: list[bytes | None]) -> pa.Array:
    """The texts' words in order, with a full stop for each end of a piece or text."""
    codes = np.frombuffer(b"\n".join([*[t or b"" for t in texts], b""]).translate(FOLD), np.uint8)
    seen, stop = codes != 32, codes == 46
    first = seen.copy()
    first[1:] &= ~seen[:-1] | stop[:-1] | stop[1:]
    starts = np.append((np.cumsum(seen, dtype=np.int32) - 1)[first], np.int32(seen.sum())).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(codes[seen])])


def word_ids(words: pa.Array, vocabulary: dict[bytes, int]) -> np.ndarray:
    """Numbers of the words, looked up once for each distinct one."""
    encoded = words.dictionary_encode()
    found = [BREAK if w == b"." else vocabulary.get(w, UNKNOWN) for w in encoded.dictionary.to_pylist()]
    return np.array(found, np.int64)[encoded.indices.to_numpy()]


def count_tiles(left: np.ndarray, right: np.ndarray, tile_bits: int = TILE_BITS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (left, right) and how often each occurs.

    Tiles with at least one pair per 16 cells are counted by direct addressing.
    """
    if not len(left):
        return left, right, left
    side, cells = 1 << tile_bits, 1 << 2 * tile_bits
    across = (int(right.max()) >> tile_bits) + 1
    tile = (left >> tile_bits) * across + (right >> tile_bits)
    numbers, sizes = np.unique(tile, return_counts=True)
    dense, found = numbers[sizes >= cells // 16], []
    for number in dense:
        inside = tile == number
        counts = np.bincount((left[inside] & (side - 1)) << tile_bits | right[inside] & (side - 1), minlength=cells)
        cell = np.flatnonzero(counts)
        found.append((((number // across) << tile_bits) + (cell >> tile_bits), ((number % across) << tile_bits) + (cell & (side - 1)), counts[cell]))
    rest = ~np.isin(tile, dense)
    keys, counts = np.unique(left[rest] << 32 | right[rest], return_counts=True)
    found.append((keys >> 32, keys & 0xFFFFFFFF, counts))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def pair_counts(ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and counts of all neighbouring words of the vocabulary."""
    known = (ids[:-1] >= 0) & (ids[1:] >= 0)
    left, right, counts = count_tiles(ids[:-1][known], ids[1:][known])
    yield left << ID_BITS | right, counts


def triple_counts(ids: np.ndarray, pairs: np.ndarray, ranks: np.ndarray, complete: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and counts of three words in a row that can be frequent.

    ``pairs`` has the ranked pairs' keys in order and ``ranks`` their numbers by frequency.
    If it is ``complete``, both pairs of a frequent triple are in it.
    """
    known = (ids[:-1] >= 0) & (ids[1:] >= 0)
    keys = ids[:-1] << ID_BITS | ids[1:]
    at = np.minimum(np.searchsorted(pairs, keys), max(len(pairs) - 1, 0))
    ranked = known & (pairs[at] == keys) if len(pairs) else np.zeros(len(keys), bool)
    both = known[:-1] & known[1:]
    first = ranked[:-1] & (ranked[1:] if complete else both)
    by_rank = np.empty_like(pairs)
    by_rank[ranks] = pairs
    unit, word, counts = count_tiles(ranks[at[:-1][first]], ids[2:][first])
    yield by_rank[unit] << ID_BITS | word, counts
    if not complete:
        yield np.unique((keys[:-1] << ID_BITS | ids[2:])[both & ~ranked[:-1]], return_counts=True)


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes | None]]]:
    """The batch's texts as lists of one language and bounded size each."""
    langs = batch.column(0).dictionary_encode()
    codes = langs.indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(codes[order])) + 1):
        rows = batch.take(pa.array(part))
        for _, texts in pieces(rows, rows.column(1), PIECE_BYTES):
            yield langs.dictionary[int(codes[part[0]])].as_py(), texts.to_pylist()


def _texts(docs: DataFrame, text: str, lang: str) -> DataFrame:
    return docs.select(F.coalesce(column(lang).cast("string"), F.lit("und")).alias("lang"), column(text).cast("binary").alias("text"))


def count_words(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, phrase, n): how often each word occurs in each language; null languages are ``und``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, texts in _by_language(batch) if batch.num_rows else ():
                words = split_words(texts)
                found = pc.value_counts(words.filter(pc.not_equal(words, b".")))
                rows = [pa.repeat(name, len(found)), found.field(0), found.field(1)]
                yield pa.RecordBatch.from_arrays(rows, ["lang", "phrase", "n"])

    counted = _texts(docs, text, lang).mapInArrow(run, "lang string, phrase binary, n bigint")
    return counted.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))


def _count_keys(texts: DataFrame, vocabulary, count: Callable) -> DataFrame:
    """(key, n) over all texts, where ``count`` turns word numbers into keys and counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[str, dict[bytes, int]] = {}
        for number, (name, word) in enumerate(zip(*vocabulary.value, strict=True)):
            tables.setdefault(name, {})[word] = number
        held, size = [np.array([BREAK])], 0

        def counted() -> Iterator[pa.RecordBatch]:
            for keys, counts in count(np.concatenate(held)):
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(counts, pa.int64())], ["key", "n"])

        for batch in batches:
            for name, part in _by_language(batch) if batch.num_rows else ():
                held.append(word_ids(split_words(part), tables.get(name, {})))
                size += len(held[-1])
                if size >= TASK_WORDS:
                    yield from counted()
                    held, size = [np.array([BREAK])], 0
        yield from counted()

    return texts.mapInArrow(run, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def _rare_phrases(texts: DataFrame, vocabulary) -> DataFrame:
    """(lang, phrase, n) of two and three words of which one is not in the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[str, dict[bytes, int]] = {}
        for name, word in zip(*vocabulary.value, strict=True):
            tables.setdefault(name, {})[word] = 0
        for batch in batches:
            for name, part in _by_language(batch) if batch.num_rows else ():
                words = split_words(part)
                ids = word_ids(words, tables.get(name, {}))
                for width in (2, 3):
                    if len(ids) < width:
                        continue
                    windows = np.lib.stride_tricks.sliding_window_view(ids, width)
                    at = np.flatnonzero((windows == UNKNOWN).any(axis=1) & (windows != BREAK).all(axis=1))
                    joined = pc.binary_join_element_wise(*[words.take(pa.array(at + k)) for k in range(width)], b" ")
                    found = pc.value_counts(joined)
                    yield pa.RecordBatch.from_arrays([pa.repeat(name, len(found)), found.field(0), found.field(1)], ["lang", "phrase", "n"])

    counted = texts.mapInArrow(run, "lang string, phrase binary, n bigint")
    return counted.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))


def count_phrases(
    docs: DataFrame, words: DataFrame, least: int = 10, text: str = "text", lang: str = "lang",
    most_words: int = VOCABULARY, most_pairs: int = RANKED_PAIRS,
) -> DataFrame:
    """(lang, phrase, n) of all phrases of two and three words that occur ``least`` times.

    ``words`` is the result of :func:`count_words`.
    """
    spark, texts = docs.sparkSession, _texts(docs, text, lang)
    frequent = words.filter(F.col("n") >= least)
    ranked = frequent.filter(F.octet_length("phrase") <= WORD_BYTES).orderBy(F.desc("n"), "lang", "phrase").limit(most_words)
    # One task numbers the vocabulary, whose size is bounded.
    number = F.row_number().over(Window.orderBy(F.desc("n"), "lang", "phrase")) - 1
    known = stored(ranked.select(number.cast("bigint").alias("id"), "lang", "phrase"), "vocabulary")
    listed = known.orderBy("id").select("lang", F.col("phrase").cast("binary")).toArrow()
    vocabulary = spark.sparkContext.broadcast((listed["lang"].to_pylist(), listed["phrase"].to_pylist()))

    pairs = stored(_count_keys(texts, vocabulary, pair_counts).filter(F.col("n") >= least), "pairs")
    top = pairs.orderBy(F.desc("n"), "key").limit(most_pairs + 1).select("key").toArrow()["key"].to_numpy()
    complete, top = len(top) <= most_pairs, top[:most_pairs]
    order = np.argsort(top)
    held = spark.sparkContext.broadcast((top[order], order))
    triples = _count_keys(texts, vocabulary, lambda ids: triple_counts(ids, *held.value, complete))
    triples = stored(triples.filter(F.col("n") >= least), "triples")

    def named(keys: DataFrame, width: int) -> DataFrame:
        for k in range(width):
            part = F.shiftright("key", ID_BITS * (width - 1 - k)).bitwiseAND((1 << ID_BITS) - 1)
            other = known.select(F.col("id").alias(f"id{k}"), F.col("phrase").alias(f"word{k}"), *["lang"] * (not k))
            keys = keys.withColumn(f"id{k}", part).join(other, f"id{k}")
        return keys.select("lang", F.concat_ws(" ", *[f"word{k}" for k in range(width)]).alias("phrase"), "n")

    found = named(pairs, 2).unionAll(named(triples, 3))
    if frequent.count() > known.count():
        found = found.unionAll(_rare_phrases(texts, vocabulary).filter(F.col("n") >= least))
    return found


def binding_score() -> Column:
    """A million times a*a / (l*r), rounded down; exact where the products pass 64 bits."""
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    return F.call_function("div", exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)"), exact("l") * exact("r"))


def mine_phrases(
    docs: DataFrame, top: int = 2000, least: int = 10, share: int = 50, text: str = "text", lang: str = "lang",
    most_words: int = VOCABULARY, most_pairs: int = RANKED_PAIRS,
) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` is how often the phrase occurs.  It is cut in two where its parts, which occur ``l``
    and ``r`` times, bind it least, and scores a million times a*a / (l*r), rounded down.  A
    phrase goes if a longer one that holds it has at least ``share`` percent of its count.
    ``n`` is the number of words of the language.

    Null texts count as empty and null languages as ``und``.  Repeated rows count each time.
    No documents, or none with a frequent phrase, give no rows.
    """
    words = stored(count_words(docs, text, lang), "words")
    phrases = stored(count_phrases(docs, words, least, text, lang, most_words, most_pairs), "phrases")
    width = F.size(F.split("phrase", " "))
    parts = words.unionAll(phrases.filter(width == 2))
    left = parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    cuts = (
        phrases.select("lang", "phrase", F.col("n").alias("a"), width.alias("width"))
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("width") - 1)))
        .withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
        .withColumn("right", F.expr("substring_index(phrase, ' ', cut - width)"))
    )
    scored = (
        cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(binding_score().alias("score"), "cut", "l", "r")).alias("best"))
    )
    longer = phrases.filter(width == 3).select(
        "lang", F.explode(F.array(F.expr("substring_index(phrase, ' ', 2)"), F.expr("substring_index(phrase, ' ', -2)"))).alias("phrase"), "n"
    )
    longest = longer.groupBy("lang", "phrase").agg(F.max("n").alias("held"))
    kept = scored.join(longest, ["lang", "phrase"], "left").filter(
        F.col("held").isNull() | (100 * F.col("held") < share * F.col("a"))
    )
    kept = kept.select("lang", "phrase", "a", "best.l", "best.r", "best.score")
    # Phrases are ranked in cells first, so no task gets all phrases of a language.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    cells = kept.withColumn("cell", F.pmod(F.xxhash64("phrase"), F.lit(256)))
    best = cells.withColumn("place", F.row_number().over(Window.partitionBy("lang", "cell").orderBy(*order)))
    ranked = best.filter(F.col("place") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.filter(F.col("rank") <= top).join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The first 2000 phrases of each language of the documents."""
    return mine_phrases(read_table(spark, folder, "documents").select("text", "lang"))
