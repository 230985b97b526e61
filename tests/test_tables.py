"""Test that table writes are atomic and idempotent."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from quotemill.session import get_checkpoint_dir
from quotemill.sources.tables import AppendTable, KeyedTable
from tests.rows import with_failing_column

SCHEMA = "key string, value bigint"


@pytest.fixture
def pairs(spark):
    return lambda **values: spark.createDataFrame(
        list(values.items()), SCHEMA
    ).coalesce(1)


def content(table) -> list[tuple]:
    return sorted(table.read().collect())


def test_append_is_idempotent_and_atomic(spark, tmp_path, pairs):
    table = AppendTable(spark, str(tmp_path / "table"), SCHEMA)
    assert content(table) == []

    assert table.append(pairs(a=1), "first")
    assert not table.append(pairs(a=1), "first")
    with pytest.raises(Exception, match="lost"):
        table.append(
            pairs(b=2).union(with_failing_column(pairs(c=3), "value")), "second"
        )
    assert content(table) == [("a", 1)]

    assert table.append(pairs(b=2, c=3), "second")
    assert content(table) == [("a", 1), ("b", 2), ("c", 3)]


def test_uncommitted_write_is_invisible_to_batch_and_streaming_reads(
    spark, tmp_path, pairs
):
    table = AppendTable(spark, str(tmp_path / "table"), SCHEMA)
    table.append(pairs(a=1), "first")
    pairs(b=2).write.parquet(table.folder.path_of("_pending-left-behind"))

    streamed_rows = []
    writer = table.stream().writeStream.option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    writer = writer.foreachBatch(
        lambda batch_df, _: streamed_rows.extend(batch_df.collect())
    )
    writer.trigger(availableNow=True).start().awaitTermination()

    assert streamed_rows == content(table) == [("a", 1)]


def test_table_replacement_is_atomic_and_isolates_existing_readers(warehouse, pairs):
    original_df = warehouse.publish_table("marts", "example", pairs(a=1))
    warehouse.publish_table("marts", "example", pairs(b=2))
    with pytest.raises(Exception, match="lost"):
        warehouse.publish_table(
            "marts", "example", with_failing_column(pairs(c=3), "value")
        )

    assert original_df.collect() == [("a", 1)]
    assert warehouse.relation("marts", "example").collect() == [("b", 2)]


@pytest.mark.parametrize("max_changes", [1, 16])
def test_upsert_inserts_updates_and_deletes_by_key(spark, tmp_path, pairs, max_changes):
    table = KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"], max_changes)
    table.upsert(pairs(a=1, b=1, c=1), 0)
    table.upsert(pairs(b=2, d=2), 1)
    table.upsert(
        pairs(b=None, c=0, d=0).selectExpr("*", "value <=> 0 AS gone"),
        5,
        removed="gone",
    )
    table.upsert(pairs(c=4), 6)
    table.upsert(pairs(a=-1), 6)

    assert content(table) == [("a", 1), ("b", None), ("c", 4)]


def test_superseded_paths_lists_only_unreferenced_commits(warehouse, pairs):
    append_table = AppendTable(warehouse.spark, warehouse.path("raw", "loads"), SCHEMA)
    keyed_table = warehouse.keyed("live", "keyed", SCHEMA, ["key"])
    snapshot_table = warehouse.snapshot("marts", "snapshot")
    snapshot_paths = []
    for version in range(2):
        append_table.append(pairs(a=version), f"load-{version}")
        keyed_table.upsert(pairs(a=version), version)
        snapshot_table.replace(pairs(a=version))
        snapshot_paths.append(snapshot_table.location())

    assert warehouse.superseded_paths() == snapshot_paths[:1]


def make_session_without_checkpoint_dir(master: str) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(
        get_checkpoint_dir(make_session_without_checkpoint_dir("local[2]"))
    ).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_session_without_checkpoint_dir("yarn"))
