"""Partition settings derived from the expected shuffle volume."""

from __future__ import annotations

from ledgerflow.session import MAX_SHUFFLE_PARTITIONS, PARTITION_BYTES, scale_conf


def test_partitions_follow_shuffle_bytes():
    conf = scale_conf(1000 * PARTITION_BYTES)
    assert conf["spark.sql.shuffle.partitions"] == "1000"
    assert conf["spark.sql.files.maxPartitionBytes"] == str(PARTITION_BYTES)
    assert conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == str(PARTITION_BYTES)


def test_partitions_are_bounded_both_ways():
    assert scale_conf(1)["spark.sql.shuffle.partitions"] == "200"
    hundred_tb = 100 * 1024**4
    assert scale_conf(hundred_tb)["spark.sql.shuffle.partitions"] == str(MAX_SHUFFLE_PARTITIONS)
    # At the cap each partition holds about 2 GiB before adaptive splitting of skew.
    assert hundred_tb / MAX_SHUFFLE_PARTITIONS < 2.2 * 1024**3
