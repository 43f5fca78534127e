"""Harvest plans that use logged API responses in place of the live service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.functions import documents as doc
from bestiary.functions import http
from bestiary.functions import json_values as js
from bestiary.jobs.chains import Lake, harvest_load_clean
from bestiary.model import DOCUMENT_SCHEMA
from bestiary.operators import responses, throttling
from bestiary.operators.clean import to_serving_rows, with_type_columns
from bestiary.plans.common import init_creatures_table
from bestiary.sources.dataset import read_input
from bestiary.sources.service import RecordedService
from bestiary.sources.snapshots import SnapshotFolder
from bestiary.sources.workspace import new_workspace_path

BASE_URL = "https://api.creatures.example/v2/creature/"
MAX_TRIES = 3


def refetch_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id ranges to refetch: those with missing, failed or unusable responses after three attempts."""
    service = RecordedService(read_input(spark, data_dir, "api_responses"), MAX_TRIES)
    api_responses = service.answer(
        responses.expand_id_ranges(read_input(spark, data_dir, "harvest_ranges"))
    )
    return responses.find_refetch_ranges(responses.with_verdict(api_responses))


def harvest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each harvest's responses by outcome, with exact median and p95 latency."""
    return responses.summarize_response_health(
        read_input(spark, data_dir, "api_responses")
    )


def retry_after_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each Retry-After delay and whether the harvester retried too early, to help tune the request rate."""
    response_log, headers = (
        read_input(spark, data_dir, name)
        for name in ("api_responses", "response_headers")
    )
    return throttling.compute_retry_after_waits(response_log, headers)


def harvest_to_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch pipeline from API responses to the clean table and return its rows."""
    response_log = read_input(spark, data_dir, "api_responses")
    lake = Lake.under(new_workspace_path(spark, "batch-chain"))
    init_creatures_table(spark, data_dir, lake.stored)
    clean_table = harvest_load_clean(
        spark,
        response_log.select("snapshot_epoch", "id").distinct(),
        RecordedService(response_log),
        lake,
    )

    # Unchanged documents are not written to the stored table, so read the harvested ids from the snapshots.
    harvested_ids = (
        SnapshotFolder(spark, lake.snapshots)
        .documents()
        .select("id", F.lit(True).alias("harvested"))
        .distinct()
    )
    serving_df = (
        with_type_columns(to_serving_rows(clean_table.read()))
        .join(harvested_ids, "id", "left")
        .fillna({"harvested": False})
    )
    game_names = doc.join_with_commas("game_names").alias("game_names")
    return serving_df.select(
        "id", "harvested", "name", "weight", "height", "bmi", "primary_type", game_names
    )
