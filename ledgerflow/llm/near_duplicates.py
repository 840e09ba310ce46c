"""Near-duplicate documents: SimHash fingerprints within a few bits of one another.

A fingerprint has one bit per position that is set in over half of the text's shingle
hashes.  To link every pair of fingerprints that differ in at most ``max_distance`` bits:

1. The 64 bits are cut into ``max_distance + 1`` blocks; two such fingerprints agree on a
   whole block, so Spark brings together the fingerprints of each (block, value) cell.
2. A cell is searched with a hierarchical index: fingerprints are sorted by their rank in
   the Gray code, which puts similar ones side by side, and consecutive ones are grouped,
   level upon level.  A node keeps the bits that all below it share.  Pairs of nodes whose
   shared bits already differ too often are dropped with everything below them.
3. Cells report a spanning forest of their links, never all pairs, and the components of
   the joined forests are the groups of near duplicates.

Equal fingerprints are one node from the start, so exact copies cost nothing, and a cell of
more than ``CELL_ROWS`` fingerprints is searched as pairs of its parts by several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import append_columns, column, read_table, stored
from ledgerflow.llm.components import connected_components

HASH_SEED = 42
CELL_ROWS = 50_000
FAN_OUT = 16
PAIRS_AT_ONCE = 4096


def simhash(text: bytes | None, shingle_words: int) -> int:
    """Unsigned 64-bit fingerprint of the text's word shingles; 0 for a text without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    if len(words) > shingle_words:
        starts, ends = starts[: 1 - shingle_words or None], ends[shingle_words - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 16):
        spans = zip(starts[at : at + (1 << 16)].tolist(), ends[at : at + (1 << 16)].tolist(), strict=True)
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view(np.uint64)[0])


def add_fingerprints(docs: DataFrame, shingle_words: int = 3, text: str = "text") -> DataFrame:
    """``docs`` with a column ``fingerprint``, the SimHash as a signed 64-bit number."""

    def start_task():
        def compute(texts):
            prints = np.array([simhash(t, shingle_words) for t in texts], np.uint64)
            return [prints.view(np.int64)]

        return compute

    return append_columns(docs, "fingerprint bigint", start_task, text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Hierarchy over the fingerprints of one or more cells, sorted by Gray rank.

    Level 0 holds the fingerprints.  A node of a higher level covers up to ``FAN_OUT``
    neighbours below it in the same cell; ``ones`` has the bits set in all of them and
    ``shared`` the bits on which all of them agree.  The top level has one node per cell.
    """

    def __init__(self, cells: np.ndarray, codes: np.ndarray):
        order = np.lexsort((gray_rank(codes), cells))
        self.codes, cells = codes[order], cells[order]
        self.ones, self.any = [self.codes], [self.codes]
        self.children, self.items = [], [np.arange(len(codes))]
        while True:
            first = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1])))
            if len(first) == len(cells):
                break
            inside = np.arange(len(cells)) - np.repeat(first, np.diff(np.append(first, len(cells))))
            starts = np.flatnonzero(inside % FAN_OUT == 0)
            self.children.append(np.append(starts, len(cells)))
            self.ones.append(np.bitwise_and.reduceat(self.ones[-1], starts))
            self.any.append(np.bitwise_or.reduceat(self.any[-1], starts))
            self.items.append(self.items[-1][starts])
            cells = cells[starts]

    def forest(self, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Links (code, lowest code of its group) that connect all codes within reach."""
        label = np.arange(len(self.codes))
        top = np.arange(len(self.ones[-1]))
        stack = [(len(self.children), top, top)]
        while stack:
            level, a, b = stack.pop()
            if len(a) > PAIRS_AT_ONCE:
                stack.append((level, a[PAIRS_AT_ONCE:], b[PAIRS_AT_ONCE:]))
                a, b = a[:PAIRS_AT_ONCE], b[:PAIRS_AT_ONCE]
            if level == 0:
                label = merge(label, a, b)
                continue
            low = np.minimum.reduceat(label, self.items[level])
            high = np.maximum.reduceat(label, self.items[level])
            open_pairs = (np.minimum(low[a], low[b]) != np.maximum(high[a], high[b])) | (
                (a == b) & (low[a] != high[a])
            )
            a, b = self._below(level, a[open_pairs], b[open_pairs])
            ones, some = self.ones[level - 1], self.any[level - 1]
            shared = ~(ones ^ some)
            apart = np.bitwise_count((ones[a] ^ ones[b]) & shared[a] & shared[b])
            near = (apart <= max_distance) & ((a < b) if level == 1 else (a <= b))
            if near.any():
                stack.append((level - 1, a[near], b[near]))
        linked = np.flatnonzero(label != np.arange(len(label)))
        return self.codes[linked], self.codes[label[linked]]

    def _below(self, level: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of a child of ``a[i]`` and a child of ``b[i]``."""
        first = self.children[level - 1]
        wide, count = first[b + 1] - first[b], (first[a + 1] - first[a]) * (first[b + 1] - first[b])
        pair = np.repeat(np.arange(len(a)), count)
        at = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
        return first[a][pair] + at // wide[pair], first[b][pair] + at % wide[pair]


def merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of ``a[i]`` and ``b[i]``; a group's label is its lowest member."""
    while True:
        one, other = label[a], label[b]
        apart = one != other
        if not apart.any():
            return label
        a, b, one, other = a[apart], b[apart], one[apart], other[apart]
        root = np.arange(len(label))
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(root, deeper := root[root]):
            root = deeper
        label = root[label]


def _cell_links(max_distance: int):
    def search(cells: list[np.ndarray], codes: list[np.ndarray]) -> pa.RecordBatch:
        index = GrayIndex(np.concatenate(cells), np.concatenate(codes).view(np.uint64))
        links = index.forest(max_distance)
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in links], ["node", "root"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells: list[np.ndarray] = []
        codes: list[np.ndarray] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            cell, code = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            # Cells arrive in order: all but the last of this batch are complete.
            last = int(np.searchsorted(cell, cell[-1]))
            if last or (cells and cells[-1][-1] != cell[-1]):
                yield search([*cells, cell[:last]], [*codes, code[:last]])
                cells, codes = [], []
            cells.append(cell[last:])
            codes.append(code[last:])
        if cells:
            yield search(cells, codes)

    return run


def fingerprint_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links (node, root) that connect all distinct fingerprints within ``max_distance`` bits."""
    edges = [64 * k // (max_distance + 1) for k in range(max_distance + 2)]
    blocks = [
        F.struct(
            F.lit(k).alias("block"),
            F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << high - low) - 1).alias("bits"),
        )
        for k, (low, high) in enumerate(zip(edges, edges[1:], strict=False))
    ] if max_distance else [F.struct(F.lit(0).alias("block"), F.col("fingerprint").alias("bits"))]
    rows = prints.select("fingerprint", F.explode(F.array(*blocks)).alias("c")).select("fingerprint", "c.*")
    large = (
        rows.groupBy("block", "bits").count().filter(F.col("count") > CELL_ROWS)
        .select("block", "bits", F.ceil(F.col("count") / CELL_ROWS).alias("parts"))
    )
    part = F.pmod(F.xxhash64("fingerprint"), F.coalesce("parts", F.lit(1)))
    others = F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("parts", F.lit(1)) - 1))
    cells = (
        rows.join(large, ["block", "bits"], "left")
        .select("fingerprint", "block", "bits", part.alias("part"), others.alias("other"))
        .select(
            F.xxhash64("block", "bits", F.least("part", "other"), F.greatest("part", "other")).alias("cell"),
            "fingerprint",
        )
    )
    return (
        cells.repartition("cell").sortWithinPartitions("cell")
        .mapInArrow(_cell_links(max_distance), "node bigint, root bigint")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_key``, ``fingerprint``, ``root`` and ``component_id``.

    ``component_id`` is the smallest id that links of at most ``max_distance`` bits reach.
    Null texts and texts without words have fingerprint zero and are linked like any other.
    Rows with a null id take part; a group with null ids alone has a null component.  Ids may
    be null or repeated, so only ``root``, a fingerprint of the group, tells groups apart.
    ``text_key`` is a hash of the text by which a row can be found again.
    """
    source = docs.select(
        column(doc_id).alias("doc_id"),
        F.xxhash64(column(text)).alias("text_key"),
        column(text).alias("text"),
    )
    rows = stored(add_fingerprints(source, shingle_words).drop("text"), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "prints")
    roots = connected_components(fingerprint_links(prints, max_distance))
    grouped = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    lowest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(grouped.join(lowest, "root").select("fingerprint", "root", "component_id"), "fingerprint").select(
        "doc_id", "text_key", "fingerprint", "root", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    A null id comes after all others.  A row delivered several times with the same id and text
    is one document and stays once.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance, doc_id, text)
    documents = groups.groupBy("root", "doc_id", "text_key").agg(F.count("*").alias("rows"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "rows"))
    chosen = documents.groupBy("root").agg(first.alias("first")).select(
        F.col("first.doc_id").alias("__id"), F.col("first.text_key").alias("__key"), F.col("first.rows").alias("__rows")
    )
    kept = stored(chosen, "kept")

    def among(wanted: DataFrame) -> DataFrame:
        same = column(doc_id).eqNullSafe(wanted["__id"]) & (F.xxhash64(column(text)) == wanted["__key"])
        return docs.join(wanted, same, "left_semi")

    once = among(kept.filter("__rows = 1"))
    return once.union(among(kept.filter("__rows > 1")).dropDuplicates([doc_id, text]))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, at most three bits apart."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
