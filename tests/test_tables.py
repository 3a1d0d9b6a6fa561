from pathlib import Path
from unittest.mock import Mock

import pytest

from reelrank.sources.inputs import create_dataframe
from reelrank.sources.tables import AppendTable, VersionedTable
from reelrank.sources.workspace import resolve_output_folder, get_shared_folder
from tests.support import (
    collect_sorted_rows,
    count_scanned_rows,
    stopped_before_publishing,
)

SCHEMA = "key BIGINT, value STRING"


@pytest.fixture
def rows(spark):
    return lambda *values: create_dataframe(spark, values, SCHEMA)


def test_interrupted_write_leaves_no_partial_output(output, rows, tmp_path):
    with stopped_before_publishing("output"):
        output.write_once(rows((1, "lost")))
    assert not list(tmp_path.iterdir())
    assert collect_sorted_rows(output.write_once(rows((1, "kept")))) == [(1, "kept")]
    assert collect_sorted_rows(output.write_once(rows((1, "too late")))) == [
        (1, "kept")
    ]


def test_orphaned_staging_folder_is_neither_read_nor_deleted(output, rows):
    orphaned_df = (output / "_draft-of-another-run").write_once(rows((1, "unfinished")))
    table = AppendTable(output, SCHEMA)
    table.append(rows((2, "b")), 1)
    with stopped_before_publishing("batch=2"):
        table.append(rows((3, "c")), 2)
    assert collect_sorted_rows(table.read()) == [(2, "b")]
    assert collect_sorted_rows(orphaned_df) == [(1, "unfinished")]


def test_published_folder_is_never_overwritten(output, rows):
    with pytest.raises(FileExistsError), output.staged() as staging_folder:
        rows((1, "slow writer")).write.parquet(staging_folder.path)
        output.write_once(rows((1, "fast writer")))
    assert collect_sorted_rows(output.read()) == [(1, "fast writer")]


def test_resume_rejects_changed_settings(output):
    output.claim({"ranks": (4, 8)})
    output.claim({"ranks": (4, 8)})
    with pytest.raises(ValueError, match="other settings"):
        output.claim({"ranks": (4,)})


def test_batch_append_is_idempotent(output, rows):
    table = AppendTable(output, SCHEMA)
    with stopped_before_publishing("batch=1"):
        table.append(rows((1, "a")), 1)
    assert collect_sorted_rows(table.read()) == []
    for batch_name in (1, "2024/05 =?", 1):
        table.append(rows((1, "a")), batch_name)
    assert collect_sorted_rows(table.read()) == [(1, "a"), (1, "a")]


def test_revisions_replace_all_rows_per_key_and_are_compacted(output, rows):
    table = VersionedTable(output, SCHEMA, ["key"], max_revisions=2)
    assert collect_sorted_rows(table.read()) == []
    table.revise(rows((1, "a"), (1, "b"), (2, "c"), (3, None)))
    first_snapshot_df = table.read()
    table.revise(rows((1, "d")), touched=rows((1, None), (2, None)))
    assert collect_sorted_rows(table.read()) == [(1, "d"), (3, None)]
    table.revise(rows((2, "e")))
    assert table.version(2).read().count() == 1
    assert collect_sorted_rows(table.read(lambda df: df.filter("key > 1"))) == [
        (2, "e"),
        (3, None),
    ]
    table.revise(rows((4, "f")), touched=rows((1, None)))
    assert (
        collect_sorted_rows(table.version(3).read())
        == collect_sorted_rows(table.read())
        == [(2, "e"), (3, None), (4, "f")]
    )
    table.revise(rows((4, "g")))
    assert collect_sorted_rows(table.read()) == [(2, "e"), (3, None), (4, "g")]
    table.replace(rows((9, "z")))
    assert collect_sorted_rows(table.read()) == [(9, "z")]
    assert collect_sorted_rows(first_snapshot_df) == [
        (1, "a"),
        (1, "b"),
        (2, "c"),
        (3, None),
    ]


@pytest.mark.parametrize("unmarked", [None, 1, 2, 3])
def test_revisions_with_full_and_partial_tombstone_coverage_can_be_mixed(
    output, rows, unmarked
):
    table = VersionedTable(output, SCHEMA, ["key"], max_revisions=2)
    expected = dict.fromkeys([-3, -2, -1, 1, 2, 3, 4], "old")
    table.replace(rows((None, "no key"), *expected.items()))
    for key in (1, 2, 3, 4):
        changed_keys_df = (
            rows((-key, None))
            if key == unmarked
            else rows((-key, None), (key, None), (key, None))
        )
        table.revise(rows((key, "new")), changed_keys_df, only_touched=key != unmarked)
        expected[key] = "new"
        expected.pop(-key, None)
        assert collect_sorted_rows(table.read()) == [
            (None, "no key"),
            *expected.items(),
        ]


def test_revision_without_tombstone_metadata_is_fully_scanned(output, rows):
    table = VersionedTable(output, SCHEMA, ["key"])
    table.replace(rows((1, "old"), (2, "old")))
    table.version(1).write_once(rows((1, "new")).selectExpr("*", "false AS _erased"))
    table.version(1).write_json("_revision.json", {"base": 0})
    assert collect_sorted_rows(table.read()) == [(1, "new"), (2, "old")]


def test_retention_deletes_only_own_unreferenced_versions(output, rows):
    VersionedTable(output, SCHEMA).replace(rows((0, "of an earlier run")))
    table = VersionedTable(output, SCHEMA, ["key"], max_revisions=2, keep=2)
    for key in range(1, 7):
        previous_df = table.read()
        table.revise(rows((key, "new")))
        assert (previous_df.count(), table.read().count()) == (key, key + 1)
    assert sorted(output.child_numbers("version=")) == [0, 3, 4, 5, 6]
    assert VersionedTable(output, SCHEMA).count() == 7


def test_large_version_history_is_listed_only_once(output, rows, monkeypatch):
    for version in range(10_000):
        Path(output.path, f"version={version}").mkdir(parents=True)
    table = VersionedTable(output, SCHEMA)
    assert table.count() == 10_000
    monkeypatch.delattr(type(output), "child_numbers")
    table.replace(rows((1, "a")))
    assert (table.count(), collect_sorted_rows(table.read())) == (10_001, [(1, "a")])


def test_default_output_paths_are_unique_and_under_shared_folder(spark):
    first, second = (resolve_output_folder(spark, None, "job") for _ in range(2))
    assert first.path.startswith(get_shared_folder(spark))
    assert first.path != second.path


def test_two_jobs_cannot_share_an_output_folder(spark, output):
    assert resolve_output_folder(spark, output.path, "one") == resolve_output_folder(
        spark, output.path, "one"
    )
    with pytest.raises(ValueError, match="'job': 'one'"):
        resolve_output_folder(spark, output.path, "another")


def mock_session(master: str, conf: dict) -> Mock:
    return Mock(
        conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_folder(
            mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert Path(get_shared_folder(mock_session("local[2]", {}))).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(mock_session(master, {}))
