"""Test that hot-key and large-table optimizations preserve results and isolate affected rows."""

import pytest
from pyspark.sql import functions as F

from boardwatch.operators import skew, snapshots
from tests.support import assert_rows_equal, at


@pytest.mark.parametrize("broadcast_bytes, joins", [(10**6, True), (1, False)])
def test_shuffles_only_duplicate_keys_when_they_fit_broadcast_threshold(
    spark, tmp_path, monkeypatch, capsys, broadcast_bytes, joins
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    pages = spark.range(0, 2010, numPartitions=spark.sparkContext.defaultParallelism)
    pages.selectExpr("string(id % 2000) AS html", "id % 2000 AS id").write.parquet(
        f"{tmp_path}/in"
    )
    deduplicated = skew.drop_sparse_duplicates(
        spark.read.parquet(f"{tmp_path}/in"), "id"
    )
    deduplicated.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == joins
    assert_rows_equal(deduplicated, [(str(i), i) for i in range(2000)])


def test_hot_key_detection_skips_scan_when_largest_key_size_is_configured(spark):
    unreadable_df = spark.range(10**6).select(
        F.raise_error("scanned").cast("int").alias("key")
    )
    spark.conf.set(skew.LARGEST_KEY_SETTING, 1000)
    try:
        assert skew.build_hot_key_filter(unreadable_df, ["key"]) is None
    finally:
        spark.conf.unset(skew.LARGEST_KEY_SETTING)
