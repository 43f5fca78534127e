import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from bestiary.session import setting
from bestiary.sources import table as table_module
from bestiary.sources.table import ADDED, WHOLE, Table
from bestiary.sources.workspace import cached, materialize, new_workspace_path
from tests.builders import make_dataframe, rows


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "table")


@pytest.fixture
def pairs(spark):
    return lambda *values: make_dataframe(
        spark, [{"k": k, "v": v} for k, v in values], "k long, v string"
    )


def test_read_raises_for_missing_table(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError, match="no table"):
        table.read()


def test_create_rejects_existing_table_or_data(spark, tmp_path, table, pairs):
    table.create(pairs((1, "a")))
    pairs((1, "a")).write.parquet(str(tmp_path / "foreign"))
    for target in (table, Table(spark, tmp_path / "foreign")):
        with pytest.raises(FileExistsError):
            target.create(pairs((2, "b")))
    assert rows(table.read()) == [(1, "a")]


def test_failed_write_leaves_table_unchanged(table, pairs):
    table.replace(pairs((1, "a")))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            pairs((2, "b")).withColumn(
                "v", F.raise_error("disk on fire").cast("string")
            )
        )
    assert rows(table.read()) == [(1, "a")]
    assert table.next_version() == 1


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_conflicting_concurrent_write_is_not_committed(
    spark, table, pairs, monkeypatch, write
):
    original_parquet = DataFrameWriter.parquet

    def write_after_concurrent_commit(writer, path):
        monkeypatch.undo()
        Table(spark, table.folder.path).append(pairs((1, "faster")), "faster")
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_concurrent_commit)
    with pytest.raises(FileExistsError, match="another job"):
        write(table, pairs((2, "slower")), "slower")
    assert rows(table.read()) == [(1, "faster")]


def test_replace_accepts_dataframe_derived_from_same_table(table, pairs):
    table.replace(pairs((1, "a")))
    table.replace(table.read().withColumn("v", F.upper("v")))
    assert rows(table.read()) == [(1, "A")]
    assert rows(table.read(version=0)) == [(1, "a")]


def test_labelled_write_is_idempotent(table, pairs):
    assert table.append(pairs((1, "a")), "batch-1") == table.append(
        pairs((1, "a")), "batch-1"
    )
    table.append(pairs((1, "a")))
    assert table.read().count() == 2
    with pytest.raises(ValueError, match="label"):
        table.append(pairs(), "../elsewhere")


def test_append_widens_schema_without_dropping_columns(spark, table):
    table.append(
        make_dataframe(
            spark,
            [{"n": 1, "s": {"x": 1}, "old": "kept"}],
            "n long, s struct<x:long>, old string",
        )
    )
    table.append(
        make_dataframe(spark, [{"n": 2.5, "s": {"y": 2}}], "n double, s struct<y:long>")
    )
    assert rows(Table(spark, table.folder.path).read(), "n", "s.x", "s.y", "old") == [
        (1.0, 1, None, "kept"),
        (2.5, None, 2, None),
    ]


def test_upsert_writes_only_incoming_rows(table, pairs):
    table.create(pairs((1, "a"), (2, "b")))
    table.upsert(pairs((2, "c"), (3, "d"), (3, "e")), ["k"])
    last_write = table.upsert(pairs((3, None)), ["k"])
    assert rows(table.read()) == [(1, "a"), (2, "c"), (3, None)]
    assert rows(table.read(version=1)) == [(1, "a"), (2, "c"), (3, "d"), (3, "e")]
    assert rows(table.rows_of([last_write])) == [(3, None)]


def test_compaction_preserves_rows_tombstones_and_labels(table, pairs, monkeypatch):
    monkeypatch.setattr(table_module, "COMPACT_AFTER_WRITES", 2)
    for step, (key, change_type) in enumerate(
        [(1, "insert"), (2, "insert"), (1, "delete"), (2, "update_postimage")]
    ):
        table.upsert(
            pairs((key, str(step))).withColumn("_change_type", F.lit(change_type)),
            ["k"],
            f"step-{step}",
        )
    assert [(write.version, write.kind) for write in table.writes()] == [
        (0, ADDED),
        (1, ADDED),
        (2, ADDED),
        (2, WHOLE),
        (3, ADDED),
    ]
    assert rows(table.read(), "k", "v") == [(2, "3")]
    assert rows(table.read(tombstones=True), "k", "v") == [(1, "2"), (2, "3")]
    assert table.find("step-0").version == 0


def test_filtered_read_uses_partition_pruning(table, pairs):
    table.replace(pairs((1, "a"), (2, "b")), partition_by=["k"])
    filtered_df = table.read().where(F.col("k") == 2)
    assert rows(filtered_df) == [(2, "b")]
    assert (
        "PartitionFilters: [isnotnull(k"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_small_cached_result_coalesces_shuffle_partitions(spark, table):
    shuffled_df = spark.range(500).groupBy((F.col("id") % 100).alias("key")).count()
    with setting(spark, "spark.sql.shuffle.partitions", "50"), cached(
        shuffled_df
    ) as counts_df:
        table.append(counts_df)
    assert len(table.read().inputFiles()) == 1


def test_intermediate_results_are_written_under_checkpoint_dir(spark, pairs):
    root = spark.conf.get("spark.checkpoint.dir")
    assert new_workspace_path(spark, "x").startswith(root) and new_workspace_path(
        spark, "x"
    ) != new_workspace_path(spark, "x")
    assert all(root in path for path in materialize(pairs((1, "a")), "x").inputFiles())


def test_compaction_sorts_each_file_by_first_key(spark, tmp_path):
    table = Table(spark, tmp_path)
    for start_id in (0, 50):
        table.upsert(
            spark.range(start_id, start_id + 100).selectExpr("id % 7 AS day", "id"),
            ["day", "id"],
        )
    table.compact()
    days_per_file = [
        pq.read_table(path)["day"].to_pylist()
        for path in tmp_path.glob("whole/*/*.parquet")
    ]
    assert sum(map(len, days_per_file)) == 150
    assert all(days == sorted(days) for days in days_per_file)
