"""Data skew tests: a group holding a third of all rows must be distributed across tasks."""

import pytest
from pyspark.sql import functions as F

from bestiary.llm.components import with_component_ids
from bestiary.llm.embedding_dedup import find_embedding_duplicates
from bestiary.llm.jaccard import jaccard_components
from bestiary.llm.spans import build_span_index
from tests.llm.corpus import documents, generate_text


@pytest.fixture
def copies(spark):
    return documents(
        spark, [(n, generate_text(n if n % 3 else 0, 30)) for n in range(600)]
    )


def max_task_share(df) -> float:
    """Return the largest fraction of the skewed group (IDs divisible by 3) produced by a single task."""
    assignments = (
        df.select(F.spark_partition_id(), df.columns[0])
        .toPandas()
        .set_axis(["task", "id"], axis=1)
    )
    return (
        assignments[assignments["id"] % 3 == 0]["task"]
        .value_counts(normalize=True)
        .max()
    )


def test_large_component_is_distributed_across_tasks(spark, many_tasks):
    nodes_df = spark.range(600).selectExpr("id AS node", "id AS first_id")
    roots_df = nodes_df.where("node % 3 = 0 AND node > 0").selectExpr(
        "node", "0L AS root"
    )
    assert (
        max_task_share(
            with_component_ids(nodes_df, roots_df).select("node", "component_id")
        )
        < 0.7
    )


def test_similarity_join_distributes_exact_duplicates(copies, many_tasks):
    assert (
        max_task_share(jaccard_components(copies).where("component_id <= doc_id")) < 0.7
    )


def test_span_index_distributes_exact_duplicates(copies, many_tasks):
    assert (
        max_task_share(
            build_span_index(copies, 100, 1_000).documents.select("doc_id", "original")
        )
        < 0.7
    )


def test_embedding_dedup_distributes_identical_vectors(spark, many_tasks):
    embedding_expr = "transform(sequence(1, 16), n -> sin(hash(n, if(id % 3 = 0, 0, id)))) AS embedding"
    vectors_df = spark.range(600).selectExpr(
        "id AS vec_id", "1 AS label", embedding_expr
    )
    assert (
        max_task_share(
            find_embedding_duplicates(vectors_df).where("component_id <= vec_id")
        )
        < 0.7
    )
