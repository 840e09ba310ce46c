"""Mix the sources of a corpus so that each has its target share of the words.

The words of a source, document after document, are cut into blocks of equal length.  The mix
is a series of output shards with room for a fixed number of blocks.  How many of them each
source gives to a shard is drawn at random, in proportion to the words that it still owes.
These slots go through the source's blocks in a pseudorandom order, which a keyed permutation
of the block numbers gives without a table, and begin again when all have been used.  Joining
slots and blocks by number yields the mix.

One row per source, and one number per source and shard, pass through Spark's driver; blocks
and documents do not.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import column, read_table, stored, without
from ledgerflow.operators.joins import broadcast_if_small, join_null_safe

BLOCK_WORDS = 2048
SHARD_SLOTS = 1 << 16
CELL_ROWS = 100_000  # rows of a source that one task puts in order, about
LEAST_CELLS = 256
WORD = r"[^\x20\x09-\x0D]+"
KEYS = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5]


@dataclass
class Mixture:
    """The documents laid out in blocks, and the slots that take them.

    ``documents`` has ``__source`` (number), ``__start`` (the first word's place in its source)
    and ``size``; ``slots`` has shard, slot, source, block and words (how many it takes).
    """

    documents: DataFrame
    slots: DataFrame
    sources: DataFrame  # __source, source, source_size, target
    block_words: int


def source_targets(sizes: Sequence[int], weights: Sequence[int], most: int = 3) -> list[float]:
    """Words each source should give, so that all together give as many as they have.

    Words are shared by weight.  A source gives ``most`` times its size at most; what is over
    is shared by weight among the others.
    """
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), sum(sizes)
    while open_:
        weight = sum(weights[k] for k in open_)
        over = {k for k in open_ if left * weights[k] > most * sizes[k] * weight}
        for k in over or open_:
            targets[k] = float(most * sizes[k]) if over else left * weights[k] / weight
        if not over:
            break
        left -= sum(most * sizes[k] for k in over)
        open_ -= over
    return targets


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray, back: bool = False) -> np.ndarray:
    """Where a pseudorandom permutation of 0..size-1 puts each index, or with ``back`` its inverse.

    Four Feistel rounds permute the next larger square; a number that leaves the range goes
    through them again until it is back in it.
    """
    index, size, key = (np.atleast_1d(np.asarray(v)).astype(np.uint64) for v in (index, size, key))
    index, size, key = np.broadcast_arrays(index, size, key)
    side = np.ceil(np.sqrt(size.astype(float))).astype(np.uint64)
    side += side * side < size
    out, todo = index.copy(), np.arange(len(index))
    while len(todo):
        n, k = side[todo], key[todo]
        high, low = out[todo] // n, out[todo] % n
        for constant in KEYS[::-1] if back else KEYS:
            if back:
                high, low = low, high
            mixed = (low + k) * np.uint64(constant)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(KEYS[0])
            mixed = (mixed >> np.uint64(32)) % n
            if back:
                high = (high + n - mixed) % n
            else:
                high, low = low, (high + mixed) % n
        out[todo] = high * n + low
        todo = todo[out[todo] >= size[todo]]
    return out.astype(np.int64)


def _key(source: np.ndarray | int, round_: np.ndarray | int, seed: int) -> np.ndarray:
    return (np.asarray(source, np.int64) << 8) + round_ + (seed << 40)


def slots_due(size: int, words: int, source: int, block: int, seed: int) -> tuple[int, int]:
    """Slots that take ``words`` words of a source of ``size`` words, and the last one's words."""
    if not words:
        return 0, 0
    blocks = -(-size // block)
    rounds, rest = divmod(words - 1, size)
    rest += 1
    short = int(permuted(blocks - 1, blocks, _key(source, rounds, seed), back=True)[0])
    before = lambda slots: slots * block - (blocks * block - size) * (short < slots)
    slots = -(-rest // block)
    slots += before(slots) < rest
    return rounds * blocks + slots, rest - before(slots - 1)


def draw_shards(due: Sequence[int], shard_slots: int, seed: int) -> np.ndarray:
    """Slots of each shard (row) that each source (column) fills; the columns add up to ``due``."""
    left, rng = np.array(due, np.int64), np.random.default_rng(seed)
    rows = []
    while (total := int(left.sum())) > shard_slots:
        drawn = np.minimum(rng.multinomial(shard_slots, left / total), left)
        while missing := shard_slots - int(drawn.sum()):
            open_ = left - drawn
            drawn = np.minimum(drawn + rng.multinomial(missing, open_ / open_.sum()), left)
        rows.append(drawn)
        left = left - drawn
    return np.array([*rows, left] if total else np.zeros((0, len(left))), np.int64)


def _slots(spark: SparkSession, sizes: list[int], words: list[int], block: int, shard_slots: int, seed: int) -> DataFrame:
    """One row per slot: shard, slot, source, block and words."""
    due = [slots_due(size, take, k, block, seed) for k, (size, take) in enumerate(zip(sizes, words, strict=True))]
    drawn = draw_shards([d[0] for d in due], shard_slots, seed)
    shard, source = np.nonzero(drawn)
    took, room = np.cumsum(drawn, axis=0) - drawn, np.cumsum(drawn, axis=1) - drawn
    table = pa.table({
        "shard": shard, "source": source, "n": drawn[shard, source], "first": took[shard, source], "place": room[shard, source],
        "room": drawn.sum(axis=1)[shard], "size": np.array(sizes, np.int64)[source], "due": np.array([d[0] for d in due], np.int64)[source],
        "last": np.array([d[1] for d in due], np.int64)[source],
    })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                step, blocks = np.arange(r["n"]), -(-r["size"] // block)
                at = r["first"] + step
                number = permuted(at % blocks, blocks, _key(r["source"], at // blocks, seed))
                takes = np.minimum(block, r["size"] - number * block)
                takes[at == r["due"] - 1] = r["last"]
                slot = permuted(r["place"] + step, r["room"], _key(r["shard"], 255, seed))
                same = lambda value: pa.repeat(pa.scalar(value, pa.int64()), len(step))
                yield pa.RecordBatch.from_arrays(
                    [same(r["shard"]), pa.array(slot), same(r["source"]), pa.array(number), pa.array(takes)],
                    ["shard", "slot", "source", "block", "words"],
                )

    rows = spark.createDataFrame(table.to_pandas(), "shard long, source long, n long, first long, place long, room long, size long, due long, last long")
    return rows.repartition(max(1, min(len(table), len(table) // 100 + 8))).mapInArrow(run, "shard long, slot long, source long, block long, words long")


def count_words(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = (5, 2, 1), most: int = 3, block_words: int = BLOCK_WORDS, seed: int = 1,
    shard_slots: int = SHARD_SLOTS, doc_id: str = "doc_id", text: str = "text", source: str = "source", with_text: bool = True,
) -> Mixture:
    """Plan a mix of all sources of ``docs``, as many words long as they have together.

    ``weights`` go to the sources in order of their names' code points, null last, and repeat.
    No source gives more than ``most`` times its words, and no document either.  The same
    documents give the same mix, however they are stored.  Null and empty texts take no part,
    repeated rows each do.  Columns of ``docs`` named ``size`` are replaced.

    The documents keep their text, for :func:`mixed_texts`, only if ``with_text`` is set.
    """
    spark = docs.sparkSession
    body = column(text)
    rows = without(docs, ["size"]).withColumns({
        "size": count_words(body), "__name": column(source).cast("string"),
        "__order": F.xxhash64(column(doc_id).cast("string"), body),
    })
    rows = stored(rows if with_text else without(rows, [text]), "sizes")
    found = rows.groupBy("__name").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    found.sort(key=lambda r: (r["__name"] is None, r["__name"] or ""))
    sizes = [r["size"] for r in found]
    targets = source_targets(sizes, [weights[k % len(weights)] for k in range(len(found))], most)
    sources = spark.createDataFrame(
        [(k, r["__name"], r["size"], t) for k, (r, t) in enumerate(zip(found, targets, strict=True))],
        "__source bigint, source string, source_size bigint, target double",
    )
    cells = LEAST_CELLS + max((r["rows"] for r in found), default=0) // CELL_ROWS
    numbers = sources.select("__source", F.col("source").alias("__name"))
    numbered = join_null_safe(rows, broadcast_if_small(numbers), ["__name"]).withColumn("__cell", F.pmod("__order", F.lit(cells)))
    # A running sum inside each cell of a source, and one over the cells.
    before = Window.partitionBy("__source").orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    sums = numbered.groupBy("__source", "__cell").agg(F.sum("size").alias("__words"))
    sums = sums.select("__source", "__cell", F.coalesce(F.sum("__words").over(before), F.lit(0)).alias("__before"))
    inside = Window.partitionBy("__source", "__cell").orderBy("__order", column(doc_id), "size").rowsBetween(Window.unboundedPreceding, 0)
    laid = (
        numbered.withColumn("__inside", F.sum("size").over(inside) - F.col("size"))
        .join(sums, ["__source", "__cell"])
        .withColumn("__start", F.col("__before") + F.col("__inside"))
        .drop("__name", "__order", "__cell", "__inside", "__before")
    )
    slots = _slots(spark, sizes, [int(t) for t in targets], block_words, shard_slots, seed)
    return Mixture(stored(laid, "layout"), slots, sources, block_words)


def _pieces(mixture: Mixture, *kept: str) -> DataFrame:
    """Which words of which document each slot takes: ``from`` counts from the document's start."""
    size, block = mixture.block_words, F.col("block") * mixture.block_words
    docs = mixture.documents.filter(F.col("size") > 0).select("__source", "__start", "size", *map(column, kept))
    blocks = F.sequence(F.floor(F.col("__start") / size), F.floor((F.col("__start") + F.col("size") - 1) / size))
    slots = mixture.slots.withColumnRenamed("source", "__source")
    first = F.greatest("__start", block)
    return (
        docs.withColumn("block", F.explode(blocks))
        .join(slots, ["__source", "block"])
        .withColumns({"from": first - F.col("__start"), "taken": F.least(F.col("__start") + F.col("size"), block + F.col("words")) - first})
        .filter(F.col("taken") > 0)
    )


def taken_words(mixture: Mixture) -> DataFrame:
    """The documents with their source's size and target, and ``taken``: words in the mix."""
    taken = _pieces(mixture).groupBy("__source", "__start").agg(F.sum("taken").alias("taken"), F.lit(True).alias("__some"))
    docs = without(mixture.documents, ["source", "source_size", "target", "taken"])
    # An empty document may begin where another does, but takes nothing.
    docs = docs.withColumn("__some", F.col("size") > 0).join(taken, ["__source", "__start", "__some"], "left")
    return docs.join(broadcast_if_small(mixture.sources), "__source").drop("__source", "__start", "__some").fillna(0, ["taken"])


def mixed_texts(mixture: Mixture, text: str = "text") -> DataFrame:
    """The mix: shard, slot, source and the words of each slot, joined by spaces."""
    words = F.filter(F.split(column(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    part = F.array_join(F.slice(words, (F.col("from") + 1).cast("int"), F.col("taken").cast("int")), " ")
    pieces = _pieces(mixture, text).select("__source", "shard", "slot", F.struct("__start", part.alias("part")).alias("piece"))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list("piece")), lambda p: p["part"]), " ")
    slots = pieces.groupBy("__source", "shard", "slot").agg(joined.alias("text"))
    return slots.join(broadcast_if_small(mixture.sources), "__source").select("shard", "slot", "source", "text")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return taken_words(mix_sources(docs, with_text=False)).select("doc_id", "size", "source_size", "target", "taken")
