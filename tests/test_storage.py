from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from millpond.errors import (
    ConcurrentWriteError,
    NoDataError,
    SchemaMismatchError,
    TableExistsError,
)
from millpond.functions.times import utc
from millpond.operators.frames import create_frame
from millpond.operators.runs import Run, list_runs
from millpond.storage.folders import CommitLog
from millpond.storage.lake import Lake
from millpond.storage.scratch import materialize, workspace
from tests.support.tables import assert_same_rows, rows_of

MONDAY = utc(2024, 10, 7)
TUESDAY = utc(2024, 10, 8)


@pytest.fixture
def numbers(spark):
    """Return a factory that builds a DataFrame from ``(fetched_at, n)`` tuples."""
    return lambda *rows: create_frame(spark, rows, "fetched_at timestamp, n bigint")


def get_part_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder.path).rglob("part-*")}


class TestLake:
    @pytest.mark.parametrize("root", ["", "  "])
    def test_rejects_blank_root(self, spark, root):
        with pytest.raises(ValueError):
            Lake(spark, root)

    def test_tables_with_arbitrary_names_stay_within_zone(self, spark, lake):
        assert lake.table_names() == []
        names = ["", "..", "_a", "=_a", "a", "a/b", "a*", "a%2A", "a_archive"]
        for row_count, name in enumerate(names):
            lake.table(name).write(spark.range(row_count, numPartitions=1))
        assert lake.table_names() == sorted(names)
        assert [lake.table(name).read().count() for name in names] == list(
            range(len(names))
        )
        assert lake.root.names() == ["silver"]

    def test_conflicting_commit_raises_concurrent_write_error(self, lake):
        CommitLog(lake.root).add(0, {"writer": 1})
        with pytest.raises(ConcurrentWriteError):
            CommitLog(lake.root).add(0, {"writer": 2})
        assert CommitLog(lake.root).entries() == [{"writer": 1}]

    def test_intermediate_results_are_stored_in_checkpoint_dir(self, spark):
        checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
        materialized_df = materialize(spark.range(3))
        paths_before = set(checkpoint_dir.iterdir())
        with workspace() as materialize_temp:
            assert all(
                str(checkpoint_dir) in file
                for file in materialize_temp(materialized_df).inputFiles()
            )
        assert set(checkpoint_dir.iterdir()) == paths_before
        assert materialized_df.count() == 3


class TestSnapshots:
    def test_reading_dataset_without_snapshots_raises(self, lake):
        for read in (
            lake.snapshots("a").latest,
            lake.snapshots("a").read,
            lake.batches("a").read_batches,
        ):
            with pytest.raises(NoDataError):
                read()

    def test_latest_uses_fetch_time_not_write_order(self, lake, numbers):
        store = lake.snapshots("a")
        latest_fetched_at = TUESDAY + timedelta(microseconds=1)
        for df in (numbers((latest_fetched_at, 3), (TUESDAY, 2)), numbers((MONDAY, 1))):
            store.write(df, list_runs(df))
        lake.snapshots("a_archive").write(
            numbers((utc(2025, 1, 1), 9)), [Run(utc(2025, 1, 1), 1)]
        )

        latest_df = store.read([store.latest()])
        assert rows_of(latest_df) == [(latest_fetched_at, 3)]
        assert len(latest_df.inputFiles()) == 1
        assert store.latest(as_of=TUESDAY).run.fetched_at == TUESDAY
        with pytest.raises(NoDataError):
            store.latest(as_of=utc(2024, 1, 1))

    def test_uncommitted_load_is_not_visible_and_is_retried(self, lake, numbers):
        store = lake.snapshots("a")
        df = numbers((MONDAY, 1), (TUESDAY, 2))
        runs = [Run(MONDAY, 1), Run(TUESDAY, 1)]
        store.write(df, runs[:1])
        store.stage(df, runs[1:])
        assert rows_of(store.read()) == [(MONDAY, 1)]

        mtimes_before = get_part_file_mtimes(store.folder)
        reopened_store = lake.snapshots("a")
        assert reopened_store.pending(runs) == runs[1:]
        reopened_store.write(df, runs)
        assert_same_rows(reopened_store.read(), rows_of(df))
        assert mtimes_before.items() <= get_part_file_mtimes(store.folder).items()

    def test_late_rows_create_new_snapshot_but_expired_rows_do_not(self, lake, numbers):
        store = lake.snapshots("a", file_format="json")
        for df in (
            numbers((MONDAY, 1)),
            numbers((MONDAY, 1), (MONDAY, 2)),
            numbers((MONDAY, 2)),
        ):
            store.write(df, list_runs(df))
        assert_same_rows(store.read(), [(MONDAY, 1), (MONDAY, 2)])

    def test_each_run_keeps_only_its_own_columns(self, spark, lake):
        df = create_frame(
            spark,
            [(MONDAY, {"a": "1"}), (TUESDAY, {"A": "2"})],
            "fetched_at timestamp, cells map<string, string>",
        )
        store = lake.snapshots("a")
        store.write_widened(df, list_runs(df))
        assert [
            store.read([snapshot]).columns[1:] for snapshot in store.snapshots()
        ] == [["a"], ["A"]]
        assert_same_rows(store.read(), [(MONDAY, "1", None), (TUESDAY, None, "2")])

    def test_batches_have_one_file_each_and_are_numbered_per_run(self, spark, lake):
        row_counts = {
            utc(2024, 10, day): count
            for day, count in enumerate((1, 1_999, 2_000, 2_001, 4_001), start=1)
        }
        df = create_frame(
            spark, row_counts.items(), "fetched_at timestamp, size int"
        ).selectExpr("fetched_at", "explode(sequence(1, size)) AS n")
        store = lake.batches("a")
        store.write_batches(df.repartition(5), list_runs(df), order=[F.col("n")])

        stored_df = store.read_batches()
        assert stored_df.filter("batch_number != (n - 1) div 2000 + 1").isEmpty()
        assert stored_df.count() == sum(row_counts.values())
        assert sorted(
            path.parent.name.removeprefix("batch=202410")
            for path in get_part_file_mtimes(store.folder)
        ) == [
            *(
                "01_0001",
                "02_0001",
                "03_0001",
                "04_0001",
                "04_0002",
                "05_0001",
                "05_0002",
                "05_0003",
            )
        ]


class TestPartitions:
    def test_rewriting_batch_overwrites_only_its_partition(self, spark, lake):
        store = lake.partitions("a")
        schema = "batch_id int, n int"
        store.write(create_frame(spark, [(0, 1), (1, 2), (1, 3)], schema))
        mtimes_before = get_part_file_mtimes(store.folder)
        other_batch_files = store.read(0).inputFiles()
        store.write(create_frame(spark, [(1, 4)], schema))

        assert_same_rows(store.read(), [(0, 1), (1, 4)])
        assert store.read(0).inputFiles() == other_batch_files
        assert mtimes_before.items() < get_part_file_mtimes(store.folder).items()
        assert all("batch_id=1" in file for file in store.read(1).inputFiles())
        assert store.read(7).isEmpty()
        with pytest.raises(SchemaMismatchError):
            store.write(create_frame(spark, [(1, "4")], "batch_id int, n string"))


class TestVersionedTables:
    def test_each_version_keeps_its_rows_and_schema(self, spark, lake):
        table = lake.table("a")
        versions = [
            ("a int", [(1,)]),
            ("a int, b string", [(2, "x")]),
            ("b string", []),
        ]
        for schema, rows in versions:
            table.write(create_frame(spark, rows, schema), note=schema)
        assert table.versions() == [2, 1, 0]
        assert [rows_of(table.read(version)) for version in range(3)] == [
            rows for _, rows in versions
        ]
        assert table.read().columns == ["b"]
        assert rows_of(
            table.history().select("version", "userMetadata", "row_count")
        ) == [
            (2, "b string", 0),
            (1, "a int, b string", 1),
            (0, "a int", 1),
        ]
        for missing_version in (3, -1):
            with pytest.raises(NoDataError):
                table.read(missing_version)

    def test_rejected_or_failed_write_leaves_table_unchanged(self, spark, lake):
        table = lake.table("a")
        table.write(spark.range(3))
        cases = [
            (TableExistsError, spark.range(1), "error"),
            (ValueError, spark.range(1), "replace"),
            (TypeError, [1], "overwrite"),
            (SchemaMismatchError, spark.range(1).toDF("other"), "append"),
            (
                Exception,
                spark.range(9).selectExpr(
                    "IF(id = 8, raise_error('broken'), id) AS id"
                ),
                "overwrite",
            ),
        ]
        for expected_error, data, mode in cases:
            with pytest.raises(expected_error):
                table.write(data, mode)
        assert (table.versions(), table.read().count()) == ([0], 3)

    def test_file_inventory_matches_storage(self, spark, lake):
        table = lake.table("a")
        table.write(spark.range(10, numPartitions=2))
        table.write(spark.range(3, numPartitions=1), "append")
        inventory = table.files().collect()
        assert sorted((file.version, file.row_count) for file in inventory) == [
            (0, 5),
            (0, 5),
            (1, 3),
            (1, 5),
            (1, 5),
        ]
        assert all(
            Path(table.folder.path, file.path).stat().st_size == file.size_bytes
            for file in inventory
        )

    def test_commit_log_entry_does_not_grow_with_file_count(self, spark, lake):
        commit = lake.table("a").write(spark.range(40, numPartitions=40))
        assert (commit.row_count, len(commit.folders)) == (40, 1)
        assert commit.size_bytes == sum(
            path.stat().st_size for path in get_part_file_mtimes(lake.root)
        )
        assert "part-" not in next(Path(lake.root.path).rglob("0*.json")).read_text()

    def test_catch_up_commits_only_timestamps_with_new_rows(self, lake, numbers):
        table, rows = lake.table("a"), [(MONDAY, 1)]
        for new_rows in ([], [], [(MONDAY, 2), (TUESDAY, 3)], []):
            rows += new_rows
            table.catch_up(numbers(*rows), F.col("fetched_at"))
        assert [table.describe(version).row_count for version in table.versions()] == [
            1,
            2,
            1,
        ]

    def test_upsert_rewrites_only_affected_files(self, spark, lake):
        table = lake.table("a")
        table.write(spark.range(8, numPartitions=4).withColumn("state", F.lit("old")))
        table.upsert(
            create_frame(spark, [(7, "new"), (9, "new")], "id bigint, state string"),
            ["id"],
        )
        assert_same_rows(
            table.read(), [*((key, "old") for key in range(7)), (7, "new"), (9, "new")]
        )
        assert table.files().groupBy("path").count().filter("count = 2").count() == 3
        file_totals = (
            table.files()
            .filter("version = 1")
            .agg(F.sum("row_count"), F.sum("size_bytes"))
            .first()
        )
        assert (
            file_totals == (9, table.describe().size_bytes)
            and table.describe().row_count == 9
        )
        assert table.read(0).filter("state = 'new'").isEmpty()
