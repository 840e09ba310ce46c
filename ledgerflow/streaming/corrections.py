"""Uploaded corrections matched to the ledger rows they correct, whichever arrives first.

Rows can arrive any time apart, so a join of two streams would have to keep all of both in its
state.  Instead every micro-batch is stored as it arrives and matched with what is stored:
its ledger rows with all corrections so far, and its corrections with all earlier ledger rows.
Corrections are few.  They are the broadcast side of both joins, as long as they are small
enough, and the earlier ledger is read only for the days that new corrections name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.joins import broadcast_if_small
from ledgerflow.sources.ledger import ingest
from ledgerflow.sources.uploads import parse_uploads
from ledgerflow.streaming.ingest import start_query
from ledgerflow.streaming.sinks import BATCH, read_appended, read_batches, write_batch

KEY_FIELDS = [T.StructField("user_id", T.LongType()), T.StructField("report_date", T.DateType())]
UPLOAD_FIELDS = [
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("uploaded_at", T.TimestampType()),
]
OLD_FIELDS = [T.StructField(name, T.LongType()) for name in ("old_purchase", "old_redeem")]
NEW_FIELDS = [T.StructField(name, T.LongType()) for name in ("new_purchase", "new_redeem")]
ARRIVAL = T.StructField("load_ts", T.TimestampType())

ROW_SCHEMA = T.StructType([*KEY_FIELDS, ARRIVAL, *OLD_FIELDS])
CORRECTION_SCHEMA = T.StructType([*KEY_FIELDS, *UPLOAD_FIELDS, *NEW_FIELDS])
MATCH_SCHEMA = T.StructType(
    [*UPLOAD_FIELDS[:2], *KEY_FIELDS, UPLOAD_FIELDS[2], ARRIVAL, OLD_FIELDS[0], NEW_FIELDS[0], OLD_FIELDS[1], NEW_FIELDS[1]]
)
KEYS = ["user_id", "report_date"]


def match_corrections(rows: DataFrame, corrections: DataFrame) -> DataFrame:
    """Every pair of a ledger row and a correction of the same account and day.

    ``rows`` follow ``ROW_SCHEMA`` and ``corrections`` ``CORRECTION_SCHEMA``.
    """
    return rows.join(broadcast_if_small(corrections), KEYS).select(*MATCH_SCHEMA.fieldNames())


def ledger_amounts(ledger: DataFrame) -> DataFrame:
    """The part of the typed ledger that a match shows."""
    renamed = ledger.withColumnsRenamed({"total_purchase_amt": "old_purchase", "total_redeem_amt": "old_redeem"})
    return renamed.select(*ROW_SCHEMA.fieldNames())


def corrected_amounts(parsed: DataFrame) -> DataFrame:
    """The part of the parsed corrections that a match shows."""
    renamed = parsed.withColumnsRenamed({"total_purchase_amt": "new_purchase", "total_redeem_amt": "new_redeem"})
    return renamed.select(*CORRECTION_SCHEMA.fieldNames())


def start_correction_matches(
    raw_stream: DataFrame,
    uploads: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append the matches of each micro-batch of ledger rows and upload lines.

    One query reads both streams, so one checkpoint says what has been matched.  A batch reads
    only what earlier batches stored and replaces its own output, so running it again after a
    failure changes nothing.
    """
    rows_at, corrections_at, matches_at = (f"{table}/{name}" for name in ("rows", "corrections", "matches"))
    whole = lambda df, name: F.struct(*df.columns).alias(name)
    both = raw_stream.select(whole(raw_stream, "row")).unionByName(
        uploads.select(whole(uploads, "line")), allowMissingColumns=True
    )

    def match(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = ledger_amounts(ingest(batch.where(F.col("row").isNotNull()).select("row.*")))
        write_batch(arrived, rows_at, batch_id)
        parsed = parse_uploads(batch.where(F.col("line").isNotNull()).select("line.*"))
        write_batch(corrected_amounts(parsed), corrections_at, batch_id)
        rows = read_batches(spark, rows_at, ROW_SCHEMA)
        corrections = read_batches(spark, corrections_at, CORRECTION_SCHEMA).where(F.col(BATCH) <= batch_id)
        new = corrections.where(F.col(BATCH) == batch_id).drop(BATCH)
        matches = match_corrections(rows.where(F.col(BATCH) == batch_id).drop(BATCH), corrections.drop(BATCH))
        period = new.agg(F.min("report_date").alias("first"), F.max("report_date").alias("last")).head()
        if period["first"] is not None:
            named = F.col("report_date").between(F.lit(period["first"]), F.lit(period["last"]))
            matches = matches.unionAll(match_corrections(rows.where((F.col(BATCH) < batch_id) & named).drop(BATCH), new))
        write_batch(matches, matches_at, batch_id)

    return start_query(both.writeStream.foreachBatch(match), checkpoint, available_now, interval)


def read_correction_matches(spark: SparkSession, table: str) -> DataFrame:
    """All matches so far."""
    return read_appended(spark, f"{table}/matches", MATCH_SCHEMA)
