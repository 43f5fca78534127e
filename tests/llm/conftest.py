import pytest

from bestiary.session import setting


@pytest.fixture
def many_tasks(spark):
    """Disable auto-broadcast joins and partition coalescing, and shrink Arrow batches so that groups span them."""
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.shuffle.partitions", "3"),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "50"),
    ):
        yield
