"""Find benchmark items copied into documents.

Every window of a document that is as long as a benchmark item gets a SimHash fingerprint
of its five-word shingles.  A multi-index finds all items of that length whose fingerprint
is within ``RADIUS`` bits: the bits are cut into ``BLOCKS`` blocks, and two fingerprints
within the radius differ in at most ``RADIUS // BLOCKS`` bits of at least one block, so
looking up every block with that many flips misses none.  The candidates are then compared
exactly, as multisets of shingles.

A window can only be similar enough if most of its shingles occur in some item.  A running
count of those passes over all other windows before anything is fingerprinted.

The items are the query set: they go to every task, ``ITEMS_PER_PASS`` at a time, so a large
benchmark takes more passes rather than more memory.
"""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import append_columns, column, read_table, without

SHINGLE_WORDS = 5
BLOCKS = 5
RADIUS = 19
ITEMS_PER_PASS = 2000
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)
# Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
FOLD = bytes(c if chr(c).isalnum() and c < 128 or c > 127 else 32 for c in range(256)).lower()


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return text.translate(FOLD).split() if text else []


def shingle_keys(ids: np.ndarray, width: int) -> np.ndarray:
    """A mixed 64-bit key for each run of ``width`` word numbers."""
    count = len(ids) - width + 1
    keys = np.zeros(max(count, 0), np.uint64)
    for k in range(width):
        keys += (ids[k : k + count].astype(np.uint64) + np.uint64(k + 1)) * MIX[k]
        keys ^= keys >> np.uint64(29)
        keys *= MIX[(k + 2) % 5]
    return keys ^ (keys >> np.uint64(32))


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """SimHash of each row of a matrix of shingle keys."""
    bits = np.unpackbits(keys.view(np.uint8).reshape(*keys.shape, 8), axis=2, bitorder="little")
    return np.packbits(2 * bits.sum(axis=1, dtype=np.int32) > keys.shape[1], axis=1, bitorder="little").view(np.uint64)[:, 0]


class ItemIndex:
    """Multi-index over the fingerprints of benchmark items, grouped by their word count."""

    def __init__(self, items: list[tuple[object, bytes | None]], similarity: float):
        worded = [(key, words) for key, text in items if (words := words_of(text))]
        self.similarity = similarity
        self.ids = [key for key, _ in worded]
        self.vocabulary = {w: n for n, w in enumerate(sorted({w for _, ws in worded for w in ws}), 1)}
        numbers = [np.array([self.vocabulary[w] for w in words], np.int64) for _, words in worded]
        self.lengths = np.array([len(n) for n in numbers], np.int64)
        self.keys = [shingle_keys(n, min(SHINGLE_WORDS, len(n))) for n in numbers]
        self.codes = np.array([fingerprints(k[None, :])[0] for k in self.keys], np.uint64)
        widths = np.minimum(self.lengths, SHINGLE_WORDS)
        self.known = {
            int(w): np.unique(np.concatenate([k for k, v in zip(self.keys, widths, strict=True) if v == w]))
            for w in np.unique(widths)
        }
        edges = [64 * b // BLOCKS for b in range(BLOCKS + 1)]
        self.blocks = []
        for low, high in zip(edges, edges[1:], strict=False):
            size = high - low
            flips = [0] + [sum(1 << b for b in c) for n in range(1, RADIUS // BLOCKS + 1) for c in combinations(range(size), n)]
            values = self._block(self.codes, low, size)[:, None] ^ np.array(flips, np.uint64)[None, :]
            order = np.argsort(values, axis=None, kind="stable")
            self.blocks.append((low, size, values.ravel()[order], (order // len(flips)).astype(np.int32)))

    @staticmethod
    def _block(codes: np.ndarray, low: int, size: int) -> np.ndarray:
        return (codes >> np.uint64(low)) & np.uint64((1 << size) - 1)

    def within_radius(self, codes: np.ndarray, length: int) -> set[tuple[int, int]]:
        """(position in ``codes``, item) for all items of this length within the radius."""
        found = set()
        for low, size, values, items in self.blocks:
            looked_up = self._block(codes, low, size)
            first, last = np.searchsorted(values, looked_up), np.searchsorted(values, looked_up, side="right")
            at = np.repeat(np.arange(len(codes)), last - first)
            run = np.arange(len(at)) - np.repeat(np.cumsum(last - first) - (last - first), last - first)
            item = items[first[at] + run]
            near = (self.lengths[item] == length) & (np.bitwise_count(codes[at] ^ self.codes[item]) <= RADIUS)
            found.update(zip(at[near].tolist(), item[near].tolist(), strict=True))
        return found

    def search(self, texts: list[bytes | None]) -> list[list[tuple]]:
        """Per text: (item id, similarity, first word, words) of the best window per item."""
        found: list[dict[int, tuple]] = [{} for _ in texts]
        number = self.vocabulary.get
        documents = [np.array([number(w, 0) for w in words_of(t)], np.int64) for t in texts]
        # Texts are searched as one sequence.  The gap between two keeps shingles apart.
        gap = np.full(SHINGLE_WORDS, -1, np.int64)
        # Behind the last one there is room for the longest item, as there is behind the others.
        room = -np.arange(1, 1 + int(self.lengths.max(initial=0)))
        sequence = np.concatenate([*[part for ids in documents for part in (ids, gap)], room])
        sizes = np.array([len(ids) for ids in documents], np.int64)
        begins = np.cumsum(sizes + SHINGLE_WORDS) - sizes - SHINGLE_WORDS
        for width, known in self.known.items():
            foreign = np.concatenate(([0], np.cumsum(sequence <= 0)))
            whole = np.flatnonzero(foreign[width:] == foreign[:-width])
            if not len(whole):
                continue
            keys = shingle_keys(sequence, width)
            hits = np.zeros(len(keys) + 1, np.int64)
            hits[whole + 1] = known[np.searchsorted(known, keys[whole]) % len(known)] == keys[whole]
            if not hits.any():
                continue
            hits = np.cumsum(hits)
            for length in np.unique(self.lengths[np.minimum(self.lengths, SHINGLE_WORDS) == width]).tolist():
                self._search_length(length, length - width + 1, width, keys, hits, begins, sizes, found)
        return [[(self.ids[i], *best) for i, best in sorted(items.items())] for items in found]

    def _search_length(self, length, shingles, width, keys, hits, begins, sizes, found) -> None:
        if len(keys) < shingles:
            return
        starts = np.flatnonzero(hits[shingles:] - hits[:-shingles] >= self.similarity * shingles)
        for at in range(0, len(starts), 4096):
            part = starts[at : at + 4096]
            windows = keys[part[:, None] + np.arange(shingles)[None, :]]
            for row, item in self.within_radius(fingerprints(windows), length):
                start = int(part[row])
                doc = int(np.searchsorted(begins, start, side="right")) - 1
                first = start - int(begins[doc])
                # A window that overruns the text is compared by the shingles it has.
                own = Counter(windows[row][: max(0, int(sizes[doc]) - width + 1 - first)].tolist())
                other = Counter(self.keys[item].tolist())
                similarity = sum((own & other).values()) / sum((own | other).values())
                best = found[doc].get(item)
                if similarity >= self.similarity and (best is None or (-similarity, first) < (-best[0], best[1])):
                    found[doc][item] = (similarity, first, length)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    similarity: float = 0.8,
    item_id: str = "item_id",
    text: str = "text",
    matches: str = "matches",
) -> DataFrame:
    """``docs`` with a column ``matches``, an array of (item_id, similarity, start_word, words).

    An item matches if some window of its own length shares at least ``similarity`` of its
    shingles; items of fewer than five words must occur word for word.  Each match names the
    item's best window, the first of equals.  Null texts and texts without words match
    nothing, neither as items nor as documents.
    """
    passes = 1 + benchmark.count() // ITEMS_PER_PASS
    kind = benchmark.schema[item_id].dataType.simpleString()
    items = benchmark.select(column(item_id).alias("id"), column(text).cast("binary").alias("text"))
    found, parts = without(docs, [matches]), []
    for k in range(passes):
        index = ItemIndex(
            [(r["id"], r["text"] and bytes(r["text"])) for r in items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k).collect()],
            similarity,
        )
        if index.ids:
            parts.append(f"__matches{k}")
            added = f"{parts[-1]} array<struct<item_id:{kind},similarity:double,start_word:int,words:int>>"
            found = append_columns(found, added, lambda index=index: lambda texts: [index.search(texts)], text)
    none = F.array().cast(f"array<struct<item_id:{kind},similarity:double,start_word:int,words:int>>")
    return found.withColumn(matches, F.concat(none, *parts)).drop(*parts)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item."""
    found = find_benchmark_items(docs, benchmark, similarity, matches="__found")
    return found.filter(F.size("__found") == 0).select(*map(column, docs.columns))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item and its best window."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_items(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("matches").alias("match")).select("doc_id", "match.*")
