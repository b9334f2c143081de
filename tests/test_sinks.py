"""Result tables appear whole, once, and nothing already written is removed."""

import os
import tempfile

import pytest

from folioflow.sources import sinks

SCHEMA = "k string, v long"


@pytest.fixture
def root():
    return os.path.join(tempfile.mkdtemp(prefix="sinks-"), "t")


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_a_replayed_batch_counts_once(spark, root):
    assert _rows(sinks.read_batches(spark, root, SCHEMA)) == []
    for batch, rows in ((0, [("a", 1), ("a", 1)]), (1, [("b", 2)]), (1, [("b", 2)]), (2, [])):
        sinks.append_batch(spark.createDataFrame(rows, SCHEMA), root, batch)
    assert _rows(sinks.read_batches(spark, root, SCHEMA)) == [("a", 1, 0), ("a", 1, 0), ("b", 2, 1)]


def test_a_write_cut_short_is_never_seen(spark, root):
    sinks.append_batch(spark.createDataFrame([("a", 1)], SCHEMA), root, 0)

    def half(path):
        spark.createDataFrame([("b", 2)], SCHEMA).write.parquet(path)
        raise RuntimeError("lost power")

    with pytest.raises(RuntimeError):
        sinks.write_whole(spark, f"{root}/batch_id=1", half)
    # Made-up leftover of a job that ended without a chance to clean up.
    spark.createDataFrame([("c", 3)], SCHEMA).write.parquet(f"{root}/_writing-left")
    assert _rows(sinks.read_batches(spark, root, SCHEMA)) == [("a", 1, 0)]
    assert sorted(os.listdir(root)) == ["_writing-left", "batch_id=0"]


def test_tables_of_one_version_appear_together(spark, root):
    assert sinks.newest_version(spark, root) is None
    old, new = (spark.createDataFrame([(k, 1)], SCHEMA) for k in "ab")
    first = sinks.publish({"x": old, "y": old}, root)
    with pytest.raises(Exception, match="no_such_column"):
        sinks.publish({"x": new, "y": new.selectExpr("raise_error('no_such_column') as k")}, root)
    assert sinks.newest_version(spark, root) == first
    second = sinks.publish({"x": new, "y": new}, root)
    assert sinks.newest_version(spark, root) == second
    assert [_rows(spark.read.parquet(f"{second}/{name}")) for name in "xy"] == [[("b", 1)]] * 2
    assert _rows(spark.read.parquet(f"{first}/x")) == [("a", 1)]


def test_input_version_follows_the_files(spark, root):
    spark.createDataFrame([("a", 1)], SCHEMA).write.parquet(root)
    before = sinks.input_version(spark.read.parquet(root))
    assert before == sinks.input_version(spark.read.parquet(root))
    spark.createDataFrame([("b", 1)], SCHEMA).write.mode("append").parquet(root)
    assert before != sinks.input_version(spark.read.parquet(root))
