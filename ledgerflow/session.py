"""Session settings and the shared folder for checkpoints and job output.

Lineage is cut with reliable checkpoints (or written tables) in the folder the cluster
names in ``spark.checkpoint.dir``, so a lost executor never forces a recomputation from
the raw ledger.  That folder is read from the session; only a local session without one
gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


# Target bytes of one scan split and of one shuffle partition after adaptive coalescing:
# large enough that task overhead stays small, small enough that a task's sort and
# aggregation buffers fit in an executor core's share of memory without heavy spilling.
PARTITION_BYTES = 256 * 1024 * 1024
# Upper bound on the initial shuffle partitions: every map task writes one block per
# reducer, so the block count grows with maps times reducers.
MAX_SHUFFLE_PARTITIONS = 50_000


def scale_conf(
    shuffle_bytes: int,
    partition_bytes: int = PARTITION_BYTES,
    min_partitions: int = 200,
) -> dict[str, str]:
    """Partition settings for a job whose largest shuffle moves about ``shuffle_bytes``.

    The ledger-grained shuffles here (deduplication, restatements, the date-partitioned
    store) move about the ledger's size; every report aggregates partially before its
    shuffle and moves far less.  The initial shuffle partition count is sized so each
    partition holds about ``partition_bytes``; adaptive execution then merges small
    partitions and splits skewed ones to the same advisory size.
    """
    partitions = -(-shuffle_bytes // partition_bytes)
    partitions = max(min_partitions, min(MAX_SHUFFLE_PARTITIONS, partitions))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }


def build_session(
    master: str | None = None,
    app_name: str = "ledgerflow",
    shuffle_bytes: int | None = None,
    **conf: str,
) -> SparkSession:
    """Create or reuse a session with adaptive execution and UTC as the session time zone.

    With ``shuffle_bytes`` the partition settings of :func:`scale_conf` are added; keyword
    settings given by the caller win over both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sized = scale_conf(shuffle_bytes) if shuffle_bytes else {}
    for key, value in {**RECOMMENDED_CONF, **sized, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from ``spark.checkpoint.dir``.  A local session without one gets a new private
    folder; a cluster session without one is an error, since a machine-local folder would
    not survive the loss of that machine.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        root = tempfile.mkdtemp(prefix="ledgerflow-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
