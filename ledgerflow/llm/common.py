"""Helpers shared by the corpus operators: tables, written intermediates and text batches.

Operators that need imperative work per text run it in ``mapInArrow``: Spark partitions the
rows, and :func:`append_columns` hands each task its texts in pieces of bounded size, so a
task's memory does not depend on how many or how long the texts of its partition are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.session import run_folder

# Bytes of text a task works on at once; a single longer text is a piece of its own.
PIECE_BYTES = 1 << 20

TEXT = "__text"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    It cuts the lineage: what follows reads the files, also after an executor is lost.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def column(name: str) -> Column:
    """The column of exactly this name, whatever characters the name holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def without(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``df`` less the columns named like one of ``names`` in any letter case."""
    gone = {name.lower() for name in names}
    return df.select([column(c) for c in df.columns if c.lower() not in gone])


def id_bucket(doc_id: Column, buckets: int) -> Column:
    """CRC-32 of the id written as text, modulo ``buckets``: a fixed split of documents."""
    return F.crc32(doc_id.cast("string").cast("binary")) % buckets


def pieces(batch: pa.RecordBatch, texts: pa.Array, size: int) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Consecutive row ranges of ``batch`` with up to ``size`` bytes of text, or one row."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(ends, int(ends[start]) + size, side="right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield batch.slice(start, stop - start), texts.slice(start, stop - start)
        start = stop


def append_columns(
    df: DataFrame,
    added: str,
    start_task: Callable[[], Callable[[list[bytes | None]], Sequence]],
    text: str = "text",
    arrow: bool = False,
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """``df`` with the columns of the DDL string ``added``, computed from its text column.

    ``start_task`` runs once per task and returns the function that maps a list of UTF-8
    texts (None for null) to one sequence of values per added column.  With ``arrow`` it gets
    the texts as a binary Arrow array instead.  A column of ``df`` named like an added one is
    replaced.
    """
    new = StructType.fromDDL(added)
    kept = without(df, new.names)
    source = df.select(*map(column, kept.columns), column(text).cast("binary").alias(TEXT))
    schema = StructType(list(kept.schema.fields) + list(new.fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = [field.type for field in to_arrow_schema(new)]
        compute = start_task()
        for batch in batches:
            if not batch.num_rows:
                continue
            rest = batch.select(range(batch.num_columns - 1))
            for rows, texts in pieces(rest, batch.column(batch.num_columns - 1), piece_bytes):
                values = compute(texts if arrow else texts.to_pylist())
                arrays = [
                    v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(values, types, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    list(rows.columns) + arrays, rows.schema.names + new.names
                )

    return source.mapInArrow(run, schema)


def text_part(text: Column, letters: int) -> Column:
    """The text, or ``letters`` characters in a row from anywhere in a longer one.

    Where they begin depends on the text alone, so equal texts give equal parts.
    """
    spare = F.greatest(F.length(text) - letters, F.lit(0)) + 1
    return F.substr(text, (F.pmod(F.xxhash64(text), spare) + 1).cast("int"), F.lit(letters))


def bounded_sample(df: DataFrame, rows: int, seed: int = 7) -> DataFrame:
    """About ``rows`` rows of ``df`` drawn uniformly, or all of them if there are fewer."""
    total = df.count()
    return df if total <= rows else df.filter(F.rand(seed) < rows / total)
