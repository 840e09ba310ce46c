"""Company-wide rankings of accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.numeric import flow
from ledgerflow.operators.joins import broadcast_if_small, join_null_safe
from ledgerflow.operators.oracle import VALID_LEDGER
from ledgerflow.session import checkpoint_root

VALUE_PARTS = 64


def ranked_top(frame: DataFrame, groups: list[str], k: int, value: str = "total_flow") -> DataFrame:
    """Rows of ``frame`` whose rank by ``value`` within their group is at most ``k``.

    ``rank`` is SQL's ``RANK()`` by ``value`` descending with nulls last: ties share a
    rank and leave gaps, so a group may return more than ``k`` rows.  No group is sorted
    whole in one task, however many rows tie:

    1. rows are counted per ``(group, value)``, which collapses ties and combines on
       every task before the shuffle;
    2. each group keeps its ``k`` largest distinct values: first within each of
       ``VALUE_PARTS`` parts of the group, then of what these kept, so no task sorts all
       values however large ``k`` is;
    3. a value's rank is 1 plus the number of rows with a larger value in its group;
    4. the ranked values (at most ``k`` per group) are joined back to the rows through a
       size-checked broadcast, so the rows are not shuffled for it.

    ``frame`` is read twice, by the size check and by the join, so it is checkpointed
    first into the session's checkpoint folder: the work behind it (the ledger scan and
    aggregation) runs once.
    """
    checkpoint_root(frame.sparkSession)
    frame = frame.checkpoint()
    order = Window.partitionBy(*groups).orderBy(F.col(value).desc_nulls_last())
    per_value = frame.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_rows"))
    # Values are distinct here, so a row number ranks them.
    part = Window.partitionBy(*groups, "_part").orderBy(F.col(value).desc_nulls_last())
    candidates = (
        per_value.withColumn("_part", F.pmod(F.hash(value), F.lit(VALUE_PARTS)))
        .withColumn("_place", F.row_number().over(part))
        .where(F.col("_place") <= k)
    )
    top_values = candidates.withColumn("_dense", F.dense_rank().over(order)).where(
        F.col("_dense") <= k
    )
    above = F.sum("_rows").over(order.rowsBetween(Window.unboundedPreceding, -1))
    ranks = top_values.select(
        *groups, value, (F.coalesce(above, F.lit(0)) + 1).cast("int").alias("rank")
    ).where(F.col("rank") <= k)
    return join_null_safe(frame, broadcast_if_small(ranks), groups + [value])


def top_users_overall(ledger: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` accounts with the largest total flow over all history, ties kept.

    Accounts whose rows never carry both amounts have no total and are left out.  The
    ranking counts ties instead of sorting them (see :func:`ranked_top`), so even when
    most accounts share the ``k``-th total no task sorts them all.
    """
    per_user = (
        ledger.groupBy("user_id")
        .agg(F.sum(flow()).alias("total_flow"))
        .where(F.col("total_flow").isNotNull())
    )
    return (
        ranked_top(per_user, [], k)
        .orderBy("rank", "user_id")
        .select("user_id", "total_flow", "rank")
    )


TOP_USERS_OVERALL_SQL = (
    VALID_LEDGER
    + """
, f AS (SELECT user_id,
               CAST(SUM(total_purchase_amt + total_redeem_amt) AS BIGINT) AS total_flow
        FROM valid GROUP BY user_id HAVING total_flow IS NOT NULL),
r AS (SELECT *, CAST(RANK() OVER (ORDER BY total_flow DESC) AS INTEGER) AS rank FROM f)
SELECT user_id, total_flow, rank FROM r WHERE rank <= 100 ORDER BY rank, user_id
"""
)
