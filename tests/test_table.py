from pathlib import Path
from types import SimpleNamespace

import pytest

from comove.errors import SetupError, WriteConflict
from comove.sources import table as table_module
from comove.sources.table import Table, publish
from comove.workspace import (
    CHECKPOINT_DIR_KEY,
    Folder,
    released_stashes,
    get_shared_root,
    materialize,
)
from tests.support import frame, collect_sorted_rows

SCHEMA = "name string, edition int, x double"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA, key=["name"])


def rows(spark, *values):
    return frame(spark, SCHEMA, values)


def test_unwritten_table_is_empty(table):
    assert (
        table.read().columns,
        collect_sorted_rows(table.read()),
        table.versions(),
    ) == (["name", "edition", "x"], [], [])


def test_upsert_replaces_all_rows_for_matching_keys_only(spark, table):
    table.upsert(rows(spark, ("a", 1, 1), ("a", 1, 2), ("b", 1, 3)))
    table.upsert(rows(spark, ("a", 2, None), ("c", 2, 4)))
    table.upsert(rows(spark, ("c", 3, 5), ("c", 3, 6)))
    assert collect_sorted_rows(table.read()) == [
        ("a", 2, None),
        ("b", 1, 3),
        ("c", 3, 5),
        ("c", 3, 6),
    ]
    assert collect_sorted_rows(
        table.lookup(frame(spark, "name string", [("a",), ("a",), ("z",)]))
    ) == [("a", 2, None)]


def test_table_without_key_is_append_only(spark, tmp_path):
    log_table = Table(spark, str(tmp_path), SCHEMA)
    for _ in range(2):
        log_table.upsert(rows(spark, ("a", 1, 1)))
    assert collect_sorted_rows(log_table.read()) == [("a", 1, 1)] * 2


def test_failed_write_is_not_visible_to_readers(spark, table):
    table.replace(rows(spark, ("a", 1, 1)))
    failing_df = spark.range(8).selectExpr(
        "'b' AS name", "2 AS edition", "1 / (id - 7) AS x"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == [("a", 1, 1)]
    table.replace(rows(spark, ("c", 3, 3)))
    assert (
        collect_sorted_rows(table.read()),
        [version.number for version in table.versions()],
    ) == ([("c", 3, 3)], [1, 2])


def test_reads_have_snapshot_isolation(spark, table):
    table.replace(rows(spark, ("a", 1, 1)))
    snapshot_df = table.read()
    table.replace(rows(spark))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [("a", 1, 1)],
        [],
    )


def test_conditional_writes_skip_redundant_rows(spark, table):
    table.replace(rows(spark, ("a", 2, None), ("b", 2, 1)))
    assert collect_sorted_rows(
        table.insert_new(rows(spark, ("a", 9, 9), ("c", 1, 1)))
    ) == [("c", 1, 1)]
    assert collect_sorted_rows(
        table.upsert_newer(
            rows(spark, ("a", 1, 7), ("b", 3, 7), ("c", 1, 7)), ["edition"]
        )
    ) == [("b", 3, 7)]
    updates_df = rows(spark, ("a", 2, None), ("b", 2, 1))
    assert collect_sorted_rows(
        table.upsert_changed(updates_df, updates_df.select("name"))
    ) == [("b", 2, 1)]


def test_empty_write_creates_no_version_or_directory(spark, table, tmp_path):
    for _ in range(2):
        table.insert_new(rows(spark, ("a", 1, 1)))
    assert len(table.versions()) == len(list(tmp_path.glob("table/v*"))) == 1


@pytest.mark.parametrize("moment", ["after the read", "just before the marker"])
def test_slower_concurrent_writer_raises_conflict_without_changing_table(
    spark, table, tmp_path, monkeypatch, moment
):
    table.replace(rows(spark, ("a", 1, 1)))
    other_writer = Table(spark, f"{tmp_path}/table", SCHEMA, ["name"])
    snapshot_df = table.read()
    original_create = Folder.create

    def create_after_concurrent_write(folder, name, text):
        monkeypatch.undo()
        other_writer.upsert(rows(spark, ("a", 2, 5)))
        return original_create(folder, name, text)

    if moment == "after the read":
        other_writer.upsert(rows(spark, ("a", 2, 5)))
    else:
        monkeypatch.setattr(Folder, "create", create_after_concurrent_write)
    with pytest.raises(WriteConflict, match="Another writer"):
        table.upsert(snapshot_df.withColumn("x", 2 * snapshot_df.x))
    assert (
        collect_sorted_rows(table.read()),
        len(list(tmp_path.glob("table/v*"))),
    ) == ([("a", 2, 5)], 2)


def test_empty_commit_marker_from_interrupted_write_only_skips_version_number(
    spark, table, tmp_path
):
    table.replace(rows(spark, ("a", 1, 1)))
    (tmp_path / "table/_v000002.commit").touch()
    table.upsert(rows(spark, ("b", 1, 1)))
    assert ([version.number for version in table.versions()], table.read().count()) == (
        [1, 3],
        2,
    )


def test_run_deletes_own_expired_versions_and_only_lists_those_of_earlier_runs(
    spark, table, tmp_path
):
    table.replace(rows(spark, ("a", 1, 1)))
    # Simulate a new process by clearing the record of versions written by this one.
    del table_module._own_versions[f"{tmp_path}/table"]
    for edition in range(2, 6):
        table.replace(rows(spark, ("a", edition, 1)))
    assert sorted(int(folder.name[1:7]) for folder in tmp_path.glob("table/v*")) == [
        1,
        4,
        5,
    ]
    assert [version.number for version in table.expired_versions()] == [1]


@pytest.mark.parametrize(
    ("n_untouched", "folded_into"), [(1, "full"), (20_000, "folded")]
)
def test_delta_compaction_does_not_rewrite_much_larger_base(
    spark, table, n_untouched, folded_into
):
    table.max_deltas, table.kept_states = 2, 99
    base_rows = [(f"z{i}", 0, i) for i in range(n_untouched)]
    table.replace(rows(spark, *base_rows))
    for edition in range(5):
        table.upsert(rows(spark, ("a", edition, 0), (f"only{edition}", edition, 0)))
        assert len(table.live_versions()) <= 3
    assert table.versions()[3].kind == folded_into
    inserted_rows = [(f"only{edition}", edition, 0) for edition in range(5)]
    assert collect_sorted_rows(table.read()) == [
        ("a", 4, 0),
        *inserted_rows,
        *sorted(base_rows),
    ]


def test_publish_partitions_files_and_preserves_column_order(spark, tmp_path):
    written_df = publish(
        rows(spark, ("a", 1, 1), ("b", 2, 2)),
        str(tmp_path),
        key=["name"],
        folders=["edition"],
    )
    assert collect_sorted_rows(written_df) == [("a", 1, 1), ("b", 2, 2)]
    assert {Path(file).parent.name for file in written_df.inputFiles()} == {
        "edition=1",
        "edition=2",
    }


def test_materialize_writes_under_shared_root(spark):
    materialized_df = materialize(rows(spark, ("a", 1, 1)), "test")
    assert all(
        get_shared_root(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_cleanup_deletes_intermediate_files_but_keeps_results(spark):
    with released_stashes():
        files = [
            materialize(rows(spark, ("a", 1, 1)), "test", is_result).inputFiles()[0]
            for is_result in (False, True)
        ]
    assert [Folder(spark, file).exists() for file in files] == [False, True]


def test_shared_root_must_be_configured_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_root(make_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(SetupError, match=CHECKPOINT_DIR_KEY):
        get_shared_root(make_cluster_session({}))
