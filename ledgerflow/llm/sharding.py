"""Shuffle rows uniformly into shards of exact size.

A uniform shuffle sends a hypergeometric number of each input partition's rows to each
shard.  That matrix of counts is drawn first, from the partitions' row counts alone.  Then
every partition permutes its rows and deals them out by its line of the matrix, and every
shard permutes what it has received, which numbers its rows without gaps.

Only the matrix, one small line per group of input rows, passes through Spark's driver.
Both permutations number rows inside cells of about ``CELL_ROWS`` rows, so a shard may be
far larger than a task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import column, read_table, stored, without

CELL_ROWS = 1_000_000


def communication_matrix(rows: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard, for a uniform shuffle.

    ``rows`` has the partitions' row counts.  Shard sizes differ by one at most.
    """
    rng = np.random.default_rng(seed)
    total = int(rows.sum())
    room = np.full(shards, total // shards) + (np.arange(shards) < total % shards)
    matrix = np.zeros((len(rows), shards), np.int64)
    for k, count in enumerate(rows):
        left, free = int(count), int(room.sum())
        for shard in range(shards - 1):
            free -= int(room[shard])
            matrix[k, shard] = _hypergeometric(rng, int(room[shard]), free, left)
            left -= int(matrix[k, shard])
        matrix[k, -1] = left
        room -= matrix[k]
    return matrix


def _hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` picks without replacement are good; exact for any population.

    NumPy samples populations below 10^9.  A larger one is thinned by two binomial draws,
    which pick about the right number; the surplus is put back, or the rest drawn, likewise.
    """
    found, sign = 0, 1
    while draws:
        if good + bad < 10**9:
            return found + sign * int(rng.hypergeometric(good, bad, draws))
        share = draws / (good + bad)
        hits, misses = int(rng.binomial(good, share)), int(rng.binomial(bad, share))
        found += sign * hits
        if hits + misses > draws:
            good, bad, draws, sign = hits, misses, hits + misses - draws, -sign
        else:
            good, bad, draws = good - hits, bad - misses, draws - hits - misses
    return found


def _numbered(df: DataFrame, groups: list[str], key: str, name: str, cells: int) -> DataFrame:
    """Number the rows of each group from 0 in an order given by the random ``key``.

    The key first deals the rows to ``cells`` cells.  Rows are sorted inside a cell, and the
    rows of earlier cells are added from a small table of counts.
    """
    df = df.withColumn("__cell", F.shiftrightunsigned(key, 32) % cells)
    counts = df.groupBy(*groups, "__cell").agg(F.count("*").alias("__rows"))
    before = Window.partitionBy(*groups).orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *groups, "__cell", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__before")
    )
    inside = F.row_number().over(Window.partitionBy(*groups, "__cell").orderBy(key, "__row"))
    return (
        df.join(offsets, [*groups, "__cell"])
        .withColumn(name, F.col("__before") + inside - 1)
        .drop("__cell", "__before")
    )


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 1) -> DataFrame:
    """``df`` with ``shard`` (int, from 0) and ``slot`` (long, gapless from 0 in each shard).

    Every arrangement of the rows over all slots is equally likely; shard sizes differ by
    one at most.  The rows' values, nulls and repeats included, play no part.  With fewer
    rows than shards the last shards stay empty.  Columns of ``df`` named ``shard`` or
    ``slot`` are replaced.
    """
    # Row numbers and random keys are written, so that a retried task sees the same ones.
    rows = stored(
        without(df, ["shard", "slot"]).withColumns(
            {
                "__row": F.monotonically_increasing_id(),
                "__from": F.spark_partition_id(),
                "__deal": (F.rand(seed) * 2**62).cast("bigint"),
                "__slot": (F.rand(seed + 1) * 2**62).cast("bigint"),
            }
        ),
        "shuffle",
    )
    sent = rows.groupBy("__from").agg(F.count("*").alias("n")).orderBy("__from").collect()
    if not sent:
        kept = [c for c in rows.columns if not c.startswith("__")]
        return rows.select(*map(column, kept), F.lit(0).alias("shard"), F.lit(0).cast("bigint").alias("slot"))
    counts = np.array([r["n"] for r in sent], np.int64)
    ends = communication_matrix(counts, shards, seed).cumsum(axis=1)
    matrix = df.sparkSession.createDataFrame(
        [(r["__from"], e) for r, e in zip(sent, ends.tolist(), strict=True)],
        "__from int, __ends array<bigint>",
    )
    cells = 1 + int(counts.max()) // CELL_ROWS
    dealt = _numbered(rows, ["__from"], "__deal", "__at", cells).join(matrix, "__from")
    dealt = dealt.withColumn("shard", F.size(F.filter("__ends", lambda end: end <= F.col("__at"))))
    cells = 1 + int(counts.sum()) // shards // CELL_ROWS
    placed = _numbered(dealt, ["shard"], "__slot", "slot", cells)
    return placed.drop("__row", "__from", "__deal", "__slot", "__at", "__ends")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents shuffled into eight shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return shuffle_into_shards(docs, 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
