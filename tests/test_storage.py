"""Tests for table storage, data contracts, change logs and the checkpoint directory."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from playledger.sources.changelog import ChangeLog
from playledger.sources.folders import materialize, shared_folder
from playledger.sources.tables import Contract, ContractViolation, Table
from tests.builders import make_df, values
from tests.comparing import get_physical_plan

SCHEMA_DDL = "id string, amount bigint"


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = Table(spark, str(tmp_path), Contract(SCHEMA_DDL, key="id"))
    seeded_table.replace(make_df(spark, SCHEMA_DDL, [("a", 1)]))
    return seeded_table


def test_replace_can_read_from_target_table(table):
    table.replace(table.read().withColumn("amount", F.col("amount") + 1))
    assert values(table.read()) == [("a", 2)]


@pytest.mark.parametrize(
    ("columns", "verdict"),
    [
        (["id"], (False, "amount", 0)),
        (["amount"], (False, "id", 0)),
        (["id", "amount", "'x' as note"], (False, "note", 0)),
        (["id", "int(amount) as amount"], (False, "amount", 0)),
        (["nullif(id, 'a') as id", "amount"], (False, "id", 1)),
    ],
)
def test_contract_violation_rejects_write_without_side_effects(
    table, tmp_path, columns, verdict
):
    invalid_df = table.read().selectExpr(*columns)
    assert table.offer(invalid_df) == verdict
    with pytest.raises(ContractViolation, match=verdict[1]):
        table.replace(invalid_df)
    assert values(table.read()) == [("a", 1)]
    assert len(list(tmp_path.iterdir())) == 1


def test_failed_write_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="executor lost"):
        table.replace(
            table.read().selectExpr(
                "id", "if(amount > 0, raise_error('executor lost'), amount) as amount"
            )
        )
    assert values(table.read()) == [("a", 1)]


def test_orphan_files_are_ignored_and_not_deleted(spark, table, tmp_path):
    orphan_dir = tmp_path / "00000001.run.killed"
    make_df(spark, SCHEMA_DDL, [("half", 0)]).write.parquet(str(orphan_dir))
    assert values(table.read()) == [("a", 1)]
    table.replace(make_df(spark, SCHEMA_DDL, [("b", 2)]))
    assert values(table.read()) == [("b", 2)]
    assert orphan_dir.exists()


def test_partitioned_table_preserves_column_order_even_when_empty(spark, tmp_path):
    table = Table(
        spark,
        str(tmp_path),
        Contract("month date, id string", key="id", partition_by=("month",)),
    )
    for rows in ([("2026-01-01", "a"), (None, "b")], []):
        input_df = make_df(spark, "month date, id string", rows)
        table.replace(input_df)
        assert (table.read().dtypes, values(table.read())) == (
            input_df.dtypes,
            values(input_df),
        )


def test_large_write_is_rebalanced_to_avoid_small_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("playledger.sources.tables.REBALANCE_FROM_BYTES", 1)
    table = Table(
        spark, str(tmp_path), Contract("id bigint, part bigint", partition_by=("part",))
    )
    stored_df = table.replace(
        spark.range(0, 600, 1, 6).selectExpr("id", "id % 3 as part")
    )
    assert (stored_df.count(), len(stored_df.inputFiles())) == (600, 3)


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "nothing"), Contract(SCHEMA_DDL)).read()


def test_change_log_matches_reference_dict_across_replays_and_compactions(
    spark, tmp_path
):
    log = ChangeLog(spark, str(tmp_path), SCHEMA_DDL, ["id"], compact_every=2)
    batches = [
        ({"a": 1, "b": 1, None: 1}, []),
        ({"a": 2}, ["a", "b"]),
        ({None: 3, "c": 3}, ["unknown"]),
        ({}, ["a"]),
        ({"b": 5}, [None]),
        ({"a": 6}, []),
    ]
    expected = {}
    for batch_id, (upserts, deletes) in enumerate(batches):
        log.write(batch_id, make_df(spark, SCHEMA_DDL, [("first attempt", 0)]))
        assert dict(values(log.read(before=batch_id))) == expected
        rows = make_df(spark, SCHEMA_DDL, list(upserts.items()))
        keys = make_df(spark, "id string", list(zip(deletes)))
        log.write(batch_id, rows, keys, replacing="true")
        expected = {
            key: amount for key, amount in expected.items() if key not in deletes
        } | upserts
        actual = values(log.read())
        assert (dict(actual), len(actual)) == (expected, len(expected))
    assert not list(tmp_path.glob("*.batch-0.*"))


def test_reads_and_compactions_skip_unrelated_partitions(spark, tmp_path):
    log = ChangeLog(
        spark,
        str(tmp_path),
        SCHEMA_DDL,
        ["id"],
        compact_every=1,
        part=F.col("amount").cast("int"),
    )
    log.write(0, make_df(spark, SCHEMA_DDL, [("resting", 1), ("moving", 2)]))
    for batch_id in (1, 2, 3, 4):
        old_df, new_df = (
            make_df(spark, SCHEMA_DDL, [("moving", batch_id + offset)])
            for offset in (1, 2)
        )
        log.write(batch_id, new_df, deletes=old_df)
    assert values(log.read()) == [("moving", 6), ("resting", 1)]
    assert [
        path.parts[-3].split(".")[1] for path in tmp_path.glob("*/rows/part=1")
    ] == ["snapshot-0"]
    assert values(log.read(parts=[5, 6])) == [("moving", 6)]
    partition_filters = re.findall(
        r"PartitionFilters: \[(.*?)\]", get_physical_plan(log.read(parts=[5, 6]))
    )
    assert partition_filters and all(
        "part" in condition for condition in partition_filters
    )


def test_rewriting_first_batch_invalidates_later_batches_and_snapshots(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path), SCHEMA_DDL, compact_every=1)
    for batch_id, amount in ((0, 1), (1, 2), (0, 3)):
        log.write(batch_id, make_df(spark, SCHEMA_DDL, [("a", amount)]))
    assert (values(log.read()), log.next_batch()) == ([("a", 3)], 1)


def test_compaction_retains_files_from_previous_runs(spark, tmp_path):
    ChangeLog(spark, str(tmp_path), SCHEMA_DDL).write(
        0, make_df(spark, SCHEMA_DDL, [("a", 0)])
    )
    log = ChangeLog(spark, str(tmp_path), SCHEMA_DDL, compact_every=1)
    for batch_id in (1, 2, 3):
        log.write(batch_id, make_df(spark, SCHEMA_DDL, [("a", batch_id)]))
    assert values(log.read(), "amount") == [0, 1, 2, 3]
    assert list(tmp_path.glob("*.batch-0.*"))


def test_materialize_writes_to_checkpoint_dir(spark):
    (file_uri,) = materialize(spark.range(0, 3, 1, 1), "numbers").inputFiles()
    assert Path(file_uri.removeprefix("file:")).is_relative_to(
        shared_folder(spark).removeprefix("file:")
    )


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_creates_and_reuses_checkpoint_dir():
    dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: dirs[-1],
        setCheckpointDir=dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert Path(shared_folder(session)).is_dir()
    assert dirs == [None, shared_folder(session)]
