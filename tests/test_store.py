from pathlib import Path

import pytest
from pyspark.sql import functions as F

import linkrank
from linkrank.sources.store import TableStore
from tests.support import (
    LONG_MAX,
    LONG_MIN,
    collect_by_key,
    get_executed_plan,
    rows,
    count_shuffled_scans,
)

KEY_VALUE_SCHEMA = "key long, value string"
COMPARISON_SCHEMA = (
    "node long, membership string, position_with int, position_without int"
)


def test_reading_missing_table_raises(store):
    with pytest.raises(FileNotFoundError, match="no table 'ranks'"):
        store.read("ranks")


def test_interrupted_commit_leaves_table_unchanged(store, table):
    with store.commit(step=1) as commit:
        commit.replace("items", table([(1, "old")], KEY_VALUE_SCHEMA))
    with pytest.raises(InterruptedError), store.commit(step=2) as commit:
        commit.replace("items", table([(1, "new")], KEY_VALUE_SCHEMA))
        assert rows(store.read("items")) == [(1, "old")]
        uncommitted_folders = commit.folders("items")
        raise InterruptedError
    assert rows(store.read("items")) == [(1, "old")]
    assert store.latest().notes == {"step": 1}
    assert store.unused_folders() == uncommitted_folders


def test_reader_keeps_its_snapshot_when_table_is_replaced(store, table):
    with store.commit() as commit:
        commit.replace("items", table([(1, "old")], KEY_VALUE_SCHEMA))
    snapshot_df = store.read("items")
    with store.commit() as commit:
        commit.replace("items", table([(2, "new")], KEY_VALUE_SCHEMA))
    assert (rows(snapshot_df), rows(store.read("items"))) == (
        [(1, "old")],
        [(2, "new")],
    )


def test_latest_returns_most_recent_commit(store):
    for version in range(1, 19):
        with store.commit(step=version):
            pass
        assert (store.latest().number, store.latest().notes) == (
            version,
            {"step": version},
        )


def test_second_of_two_concurrent_commits_fails(store):
    with pytest.raises(FileExistsError), store.commit(writer="slow"), store.commit(
        writer="fast"
    ):
        pass
    assert store.latest().notes == {"writer": "fast"}


def test_upserts_and_inserts_are_correct_across_compactions(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr("linkrank.sources.store.MAX_BUCKET_BYTES", 500)
    store = TableStore(spark, tmp_path / "it's 100% a store")
    base_folders = set()
    batches = [
        {1: "a", 2: "a", 3: "a"},
        {1: None, 2: "gone"},
        {3: "gone", 4: "c"},
        {2: "d"},
        {},
    ]
    for batch in batches:
        changes_df = table(batch.items(), KEY_VALUE_SCHEMA)
        with store.commit() as commit:
            written_df = commit.upsert(
                "latest", changes_df, ["key"], delete=F.col("value") == "gone"
            )
            commit.insert_new("first", changes_df, ["key"])
        assert (
            collect_by_key(written_df) == batch
            and len(store.latest().folders("latest")) <= 2
        )
        base_folders.add(store.latest().folders("latest")[0])
    assert len(base_folders) > 1 and store.latest().tables["latest"].n_buckets > 8
    assert collect_by_key(store.read("latest")) == {1: None, 2: "d", 4: "c"}
    assert collect_by_key(store.read("first")) == {1: "a", 2: "a", 3: "a", 4: "c"}
    assert rows(store.latest().lookup("latest", table([(2,), (3,)], "key int"))) == [
        (2, "d")
    ]
    assert spark.catalog.listTables() == []


@pytest.mark.parametrize("max_hashed_keys", [0, 10**6])
def test_lookup_does_not_shuffle_stored_rows(
    spark, store, settings, no_broadcasts, monkeypatch, max_hashed_keys
):
    monkeypatch.setattr("linkrank.sources.store.MAX_HASHED_KEYS", max_hashed_keys)
    for ids_df in (spark.range(5000), spark.range(4900, 5100)):
        with store.commit() as commit:
            commit.upsert(
                "edges", ids_df.selectExpr("id AS src", "id % 2 AS dst"), ["src", "dst"]
            )
    settings("spark.sql.shuffle.partitions", "19")
    keys_df = (
        spark.range(4000, 6000).selectExpr("id % 2 AS dst", "id AS src").distinct()
    )
    result_df = store.latest().lookup("edges", keys_df)
    assert (
        get_executed_plan(result_df).count("Bucketed: true")
        == get_executed_plan(result_df).count("FileScan")
        > 0
    )
    assert count_shuffled_scans(result_df.repartition("dst")) > 0
    assert (
        count_shuffled_scans(result_df)
        == count_shuffled_scans(store.read("edges"))
        == 0
    )
    assert result_df.count() == 1100


def test_lookup_with_few_keys_prunes_buckets(spark, store, settings):
    settings("spark.sql.maxMetadataStringLength", "1000")
    with store.commit() as commit:
        commit.upsert("items", spark.range(100), ["id"])
    result_df = store.latest().lookup("items", spark.range(7, 8))
    assert (
        "EqualTo(_bucket," in get_executed_plan(result_df).partition("PushedFilters")[2]
    )
    assert rows(result_df) == [(7,)]


@pytest.mark.parametrize("per_merge", [2, 64])
def test_partitioned_append_with_and_without_compaction(
    store, table, monkeypatch, per_merge
):
    monkeypatch.setattr("linkrank.sources.store.FOLDERS_PER_MERGE", per_merge)
    for batch in ([(-1, "a"), (5, "b")], [], [(5, "c")], [(5, "d"), (6, "e")]):
        with store.commit() as commit:
            appended_df = commit.append(
                "log", table(batch, KEY_VALUE_SCHEMA), partition="key"
            )
        assert rows(appended_df) == [row[1:] for row in batch]
    assert rows(store.latest().read_partitions("log", [-1, 6, 7])) == [("a",), ("e",)]
    assert rows(store.read("log")) == [(value,) for value in "abcde"]
    assert len(store.latest().folders("log")) == (4 if per_merge == 2 else 5)
    unused_folders = tuple(store.unused_folders())
    assert unused_folders and not any(
        folder.startswith(unused_folders) for folder in store.latest().folders("log")
    )


def test_rejects_second_upsert_of_table_in_same_commit(store, table):
    with pytest.raises(ValueError, match="already changed"), store.commit() as commit:
        for value in "ab":
            commit.upsert("items", table([(1, value)], KEY_VALUE_SCHEMA), ["key"])


@pytest.mark.parametrize("format", ["parquet", "orc", "json", "csv"])
def test_ranks_round_trip_without_precision_loss(spark, table, tmp_path, format):
    sorted_ranks = [
        (7, 1.7976931348623157e308),
        (LONG_MIN, 2e23),
        (LONG_MAX, 2e23),
        (1, 0.1 + 0.2),
    ]
    sorted_ranks += [(0, 0.3), (-3, 5e-324)]
    store = linkrank.write_ranks(
        table(sorted_ranks[::-1], "node long, rank double"), tmp_path, format
    )
    assert rows(store.read("ranks")) == sorted(sorted_ranks)
    expected_report = [
        (line_no, *pair) for line_no, pair in enumerate(sorted_ranks, start=1)
    ]
    assert rows(linkrank.read_rank_report(spark, tmp_path)) == expected_report


def test_report_order_is_preserved_across_files_and_splits(spark, tmp_path, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.files.maxPartitionBytes", "500")
    settings("spark.sql.files.maxRecordsPerFile", "100")
    ranks_df = spark.range(1500).selectExpr("id AS node", "double(id % 7) AS rank")
    linkrank.write_ranks(ranks_df.selectExpr("node + 9000 AS node", "rank"), tmp_path)
    store = linkrank.write_ranks(ranks_df, tmp_path, "text")

    expected = sorted(rows(ranks_df), key=lambda pair: (-pair[1], pair[0]))
    files = sorted(Path(*store.latest().folders("report")).glob("part-*"))
    assert len(files) > 8 and list(store.latest().tables) == ["report"]
    assert "".join(map(Path.read_text, files)) == "".join(
        f"{pair}\n" for pair in expected
    )
    expected_report = [
        (line_no, *pair) for line_no, pair in enumerate(expected, start=1)
    ]
    assert rows(linkrank.read_rank_report(spark, tmp_path)) == expected_report


def test_write_comparison_partitions_by_membership_and_overwrites(table, tmp_path):
    linkrank.write_comparison(
        table([(9, "only_without", None, 1)], COMPARISON_SCHEMA), tmp_path
    )
    new_rows = [(1, "common", 1, 2), (2, "only_with", 2, None)]
    store = linkrank.write_comparison(table(new_rows, COMPARISON_SCHEMA), tmp_path)
    assert rows(store.read("comparison")) == new_rows
    partitions = Path(*store.latest().folders("comparison")).glob("membership=*")
    assert sorted(partition.name for partition in partitions) == [
        "membership=common",
        "membership=only_with",
    ]


def test_text_comparison_sorts_each_partition_by_rank(table, tmp_path):
    comparison_rows = [
        (5, "common", 3, 1),
        (7, "only_without", None, 2),
        (9, "common", 1, 3),
    ]
    store = linkrank.write_comparison(
        table(comparison_rows, COMPARISON_SCHEMA), tmp_path, "text"
    )
    files = Path(*store.latest().folders("comparison")).glob("*/part-*")
    assert {file.parent.name: file.read_text() for file in files} == {
        "membership=common": "9\n5\n",
        "membership=only_without": "7\n",
    }
