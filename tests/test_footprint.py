"""Test the jobs' disk usage and the number of full documents they shuffle."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from bestiary.model import FETCH_ORDER
from bestiary.operators import backfill, history, patches, quality, sieve
from bestiary.operators.keyed import prefilter_latest
from bestiary.plans.streams import stream_run_metrics
from bestiary.sources import workspace
from bestiary.sources.replay import StreamReplayer
from bestiary.sources.table import Table
from bestiary.streaming import ingest
from bestiary.streaming.runner import run_foreach_batch
from tests.builders import make_record, records, rows


@pytest.fixture
def regrouped(spark, monkeypatch):
    """Record the input row count of each dropDuplicates call on full documents."""
    row_counts, df_class = [], type(spark.range(0))
    drop_duplicates = df_class.dropDuplicates

    def spy_drop_duplicates(self: DataFrame, *args) -> DataFrame:
        if {"moves", "new"} & set(self.columns):
            row_counts.append(self.count())
        return drop_duplicates(self, *args)

    monkeypatch.setattr(df_class, "dropDuplicates", spy_drop_duplicates)
    return row_counts


def run_replay(
    documents_df: DataFrame, directory: Path, file_format: str = "parquet"
) -> StreamReplayer:
    replayer = StreamReplayer(
        documents_df, F.lit(0), f"{directory}/replay", file_format
    )
    assert list(replayer.deliveries()) == [0]
    return replayer


@pytest.fixture
def shared_here(spark, tmp_path, monkeypatch):
    """Place the shared workspace under the test's temporary directory."""
    monkeypatch.setattr(workspace, "CHECKPOINT_SETTING", "spark.no.such.setting")
    monkeypatch.setattr(
        spark.sparkContext, "getCheckpointDir", lambda: f"{tmp_path}/shared"
    )


def list_data_files(directory: Path) -> list[Path]:
    return sorted(
        path
        for path in directory.rglob("*")
        if path.is_file() and not path.name.startswith(".")
    )


@pytest.mark.parametrize("words", [1, 16, sieve.WORDS])
def test_key_prefilter_has_no_false_negatives_and_loses_no_rows(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "WORDS", words)
    keys_df = spark.range(500).select(F.nullif("id", F.lit(7)).alias("key"))
    prefilter = sieve.KeyPrefilter(
        keys_df.where("key IS NULL OR key % 5 = 0").select(F.col("key").cast("int")),
        ["key"],
    )
    assert {(None,), *((key,) for key in range(0, 500, 5))} <= set(
        rows(prefilter.passed(keys_df))
    )
    assert rows(prefilter.passed(keys_df).union(prefilter.stopped(keys_df))) == rows(
        keys_df
    )


def test_foreach_batch_prunes_columns_and_leaves_no_parquet_files(spark, tmp_path):
    replayer = run_replay(records(spark, make_record(1, 7, 1)), tmp_path)
    plans = []

    def capture_plan(batch_df: DataFrame, label: str) -> None:
        plans.append(
            batch_df.select("id")._jdf.queryExecution().executedPlan().toString()
        )

    assert (
        run_foreach_batch(
            replayer.stream(), capture_plan, "columns", f"{tmp_path}/checkpoint"
        ).input_rows
        == 1
    )
    assert "ReadSchema: struct<id:bigint>" in plans[0]
    assert not list((tmp_path / "checkpoint").rglob("*.parquet"))


def test_ingest_shuffles_only_duplicate_records(spark, tmp_path, regrouped):
    replayer = run_replay(
        records(spark, *(make_record(n, 7, n) for n in [*range(50), 3])), tmp_path
    )
    ingest.ingest_once(replayer.stream(), f"{tmp_path}/history")
    assert rows(Table(spark, f"{tmp_path}/history").read(), "record_id") == [
        (n,) for n in range(50)
    ]
    assert regrouped == [2]


def test_prefilter_latest_drops_superseded_records(spark):
    records_df = records(
        spark, *(make_record(n, 7, n % 3, second=n) for n in range(60))
    )
    assert rows(prefilter_latest(records_df, ["id"], FETCH_ORDER), "record_id") == [
        (57,),
        (58,),
        (59,),
    ]


def test_rows_are_replayed_as_compressed_json(spark, tmp_path):
    records_df = records(spark, *(make_record(n, 7, n) for n in range(400))).coalesce(1)
    replayer = run_replay(records_df, tmp_path, "json")
    uncompressed_size = records_df.select(
        F.sum(F.length(F.to_json(F.struct("*"))))
    ).first()[0]
    assert (
        sum(path.stat().st_size for path in list_data_files(tmp_path))
        < uncompressed_size / 5
    )
    ingest.ingest_json(
        spark,
        replayer.inbox,
        replayer.schema,
        f"{tmp_path}/history",
        f"{tmp_path}/checkpoint",
    )
    assert (
        spark.read.parquet(f"{tmp_path}/history").orderBy("record_id").collect()
        == records_df.collect()
    )


def test_run_metrics_count_all_rows_in_compressed_input(spark, tmp_path, shared_here):
    records_df = records(spark, *(make_record(n, n % 2, n) for n in [*range(5), 0]))
    records_df.write.parquet(f"{tmp_path}/harvest_docs.parquet")
    assert rows(stream_run_metrics(spark, str(tmp_path))) == [
        (1, 0, 4, 4),
        (2, 1, 2, 6),
        (3, None, 0, 6),
    ]
    assert list(tmp_path.rglob("*.json.gz")) and not list(tmp_path.rglob("part-*.json"))


def slowly_changing_records(spark) -> DataFrame:
    """Return records for two ids across 30 harvests, with one content change per id."""
    record_args = [
        (n, n // 2, n % 2, "before" if n < 20 else "after") for n in range(60)
    ]
    return records(spark, *(make_record(*args, second=args[0]) for args in record_args))


def test_only_first_record_of_each_version_is_shuffled(spark):
    versions_df = history.versions(slowly_changing_records(spark))
    assert rows(versions_df, "record_id", "observations") == [
        (0, 10),
        (1, 10),
        (20, 20),
        (21, 20),
    ]
    assert "_bits" in versions_df._jdf.queryExecution().optimizedPlan().toString()


def test_patch_encoding_shuffles_only_records_needed_by_each_join(spark, regrouped):
    base_df, patches_df = patches.encode_as_patches(slowly_changing_records(spark))
    assert rows(base_df, "record_id") == [(0,), (1,)]
    assert rows(patches_df.where(F.size("patches") > 0), "record_id") == [(20,), (21,)]
    assert regrouped == [2, 2]


def test_backfill_join_excludes_ids_without_late_records(spark):
    records_df = slowly_changing_records(spark)
    resume_points_df = backfill.resumptions(
        history.versions(records_df), records(spark, make_record(99, 0, 1, second=30))
    )
    backfill_df = backfill.select_rows_to_backfill(records_df, resume_points_df)
    assert rows(backfill_df, "record_id") == [(n,) for n in range(21, 60, 2)]
    assert "_bits" in backfill_df._jdf.queryExecution().optimizedPlan().toString()


def test_validation_shuffles_only_duplicate_and_superseded_records(spark, regrouped):
    records_df = records(
        spark,
        *(make_record(n, 7, n) for n in [*range(40), 3]),
        make_record(40, 7, 5, second=9),
    )
    validated_df = quality.with_rule_violations(records_df)
    assert validated_df.count() == 41
    assert rows(
        validated_df.where(F.array_contains("findings", "superseded")), "record_id"
    ) == [(5,)]
    assert regrouped == [3]
