"""Streaming ingest: arriving ledger rows split into the typed ledger and the quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.sources.ledger import ingest, quarantine
from ledgerflow.sources.tables import RAW_LEDGER_SCHEMA, TYPED_LEDGER_SCHEMA
from ledgerflow.streaming.sinks import read_appended, write_batch

QUARANTINE_SCHEMA = T.StructType(
    list(RAW_LEDGER_SCHEMA.fields) + [T.StructField("reason", T.StringType())]
)


def start_query(writer, checkpoint: str, available_now: bool, interval: str):
    """Start ``writer`` with its checkpoint: drain what has arrived, or run on a timer."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def start_ingest(
    raw_stream: DataFrame,
    ledger_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append each micro-batch's valid rows to the typed ledger and bad ones to quarantine.

    Each table is one scan of the batch's files, which costs less than caching every row for
    the second write.  Both tables are written per batch with overwrite (see :mod:`ledgerflow.streaming.sinks`), so a replayed batch
    replaces its own output and every input row lands exactly once in one of the tables.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(ingest(batch), ledger_path, batch_id)
        write_batch(quarantine(batch), quarantine_path, batch_id)

    writer = raw_stream.writeStream.foreachBatch(write)
    return start_query(writer, checkpoint, available_now, interval)


def read_typed_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The typed ledger written by :func:`start_ingest`."""
    return read_appended(spark, ledger_path, TYPED_LEDGER_SCHEMA)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The quarantine written by :func:`start_ingest`."""
    return read_appended(spark, quarantine_path, QUARANTINE_SCHEMA)
