from pathlib import Path
from types import SimpleNamespace

import pytest

from itinera.sources.partitioning import SINGLE_PARTITION, range_partitioning
from itinera.sources.scratch import get_checkpoint_dir
from itinera.sources.warehouse import Warehouse
from tests.rows import make_df, tuples


def test_failed_transaction_leaves_tables_unchanged(spark, warehouse):
    with warehouse.change() as txn:
        txn.replace("a", spark.range(1))
    with pytest.raises(ZeroDivisionError), warehouse.change() as txn:
        txn.replace("a", spark.range(5))
        txn.append("b", spark.range(5))
        raise ZeroDivisionError
    reopened = Warehouse(spark, warehouse.root)
    assert list(reopened.snapshot().tables) == ["a"] and reopened.read("a").count() == 1


def test_replace_preserves_files_of_previous_snapshot(spark, warehouse):
    for num_rows in (2, 3):
        old_snapshot = warehouse.snapshot()
        with warehouse.change() as txn:
            txn.replace("a", spark.range(num_rows))
    assert (old_snapshot.read("a").count(), warehouse.read("a").count()) == (2, 3)
    assert (
        warehouse.snapshot().paths("a") != old_snapshot.paths("a")
        and Path(*old_snapshot.paths("a")).is_dir()
    )


@pytest.mark.parametrize("by", [SINGLE_PARTITION, range_partitioning("key", 2)])
def test_upsert_keeps_latest_values_and_writes_plain_parquet(spark, warehouse, by):
    expected = {}
    for version, keys in enumerate(
        (["1", "2", None], ["2", None], ["2", "c"], ["c"], ["-9", None])
    ):
        with warehouse.change() as txn:
            txn.upsert(
                "t", make_df(spark, key=keys, value=[version] * len(keys)), ["key"], by
            )
        expected |= dict.fromkeys(keys, version)
        stored = warehouse.read("t").collect()
        assert dict(stored) == expected and len(stored) == len(expected)
    assert (
        dict(spark.read.parquet(*warehouse.snapshot().paths("t")).collect()) == expected
    )


def test_small_update_reads_and_writes_only_affected_partition(spark, warehouse):
    with warehouse.change() as txn:
        txn.append(
            "t",
            spark.range(10_000).selectExpr("id", "xxhash64(id) AS value"),
            range_partitioning("id", 1250),
        )
    paths_before = set(warehouse.snapshot().paths("t"))
    with warehouse.change() as txn:
        txn.upsert(
            "t", spark.range(7, 900).selectExpr("int(id) AS id", "0 AS value"), ["id"]
        )
    paths_after = set(warehouse.snapshot().paths("t"))
    assert (
        len(paths_before) == len(paths_after) == 8
        and len(paths_after - paths_before) == 1
    )
    assert warehouse.read("t").count() == 10_000 and tuples(
        warehouse.read("t").where("id = 7")
    ) == [(7, 0)]
    assert warehouse.snapshot().read("t", near=spark.range(7, 8)).count() == 1250
    with pytest.raises(ValueError, match="not read"), warehouse.change() as txn:
        txn.edit("t", spark.range(1), lambda df: df.selectExpr("id + 1 AS id", "value"))


def test_repeated_appends_keep_one_directory_per_partition(spark, warehouse):
    for batch_id in range(20):
        with warehouse.change() as txn:
            txn.append(
                "log",
                spark.range(batch_id, batch_id + 1, 1, 1),
                range_partitioning("id", 8),
            )
        assert len(warehouse.snapshot().paths("log")) == batch_id // 8 + 1
    assert tuples(warehouse.read("log")) == [(batch_id,) for batch_id in range(20)]


def test_concurrent_transactions_conflict_only_on_same_table(spark, warehouse):
    first_txn, independent_txn, conflicting_txn = (warehouse.begin() for _ in range(3))
    for txn, table, num_rows in (
        (first_txn, "a", 1),
        (independent_txn, "b", 2),
        (conflicting_txn, "a", 3),
    ):
        txn.append(table, spark.range(num_rows))
    warehouse.commit(first_txn)
    warehouse.commit(independent_txn)
    with pytest.raises(RuntimeError, match="changed a"):
        warehouse.commit(conflicting_txn)
    assert [tuples(warehouse.read(table)) for table in "ab"] == [[(0,)], [(0,), (1,)]]


def test_default_warehouse_root_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in Warehouse(spark).root


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_checkpoint_dir_raises(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
