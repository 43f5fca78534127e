from pyspark.sql import functions as F

from bestiary.llm.alignment import align_tokens
from bestiary.llm.token_transfer import transfer_labels, transfer_scores, token_groups
from bestiary.session import create_small_df
from tests.builders import rows
from tests.llm.corpus import documents, generate_text

GROUPS = "1,2|7;3|8,9;4|5"


def test_parses_groups_into_token_ids(spark):
    df = create_small_df(
        spark, enumerate([GROUPS, "", None]), "key long, groups string"
    )
    assert rows(df, "key", token_groups()) == [
        (0, [([1, 2], [7]), ([3], [8, 9]), ([4], [5])]),
        (1, []),
        (2, None),
    ]


def test_transfers_values_in_both_directions(spark):
    cases = [
        (GROUPS, [1, 2, 4, 8]),
        (GROUPS, [1, None, 4, 8]),
        (GROUPS, [1]),
        (GROUPS, None),
        ("", []),
        (None, []),
    ]
    input_rows = [(key, *case) for key, case in enumerate(cases)]
    df = create_small_df(spark, input_rows, "key long, groups string, own array<int>")
    assert rows(
        df,
        "key",
        transfer_scores("own"),
        transfer_scores("own", "b"),
        transfer_labels("own"),
    ) == [
        (0, [3, 2, 2, 8], [0.5, 0.5, 6, 8], [1, 4, 4, 8]),
        (1, [None, 2, 2, 8], [0.5, 0.5, None, 8], [1, 4, 4, 8]),
        (2, None, None, None),
        (3, None, None, None),
        (4, [], [], []),
        (5, None, None, None),
    ]


def test_transfer_on_aligned_texts_matches_python_reference(spark):
    aligned_df = align_tokens(
        documents(spark, [(1, generate_text(1, 50_000)), (2, "é語😀 tokenisation")])
    )
    positions = F.sequence(F.lit(0), F.col("n_a") - 1)
    for groups, n_b, scores, labels in rows(
        aligned_df,
        "groups",
        "n_b",
        transfer_scores(positions),
        transfer_labels(positions),
    ):
        offset = 0
        expected_scores = []
        expected_labels = []
        for group in groups.split(";"):
            count_a, count_b = (side.count(",") + 1 for side in group.split("|"))
            expected_scores += [
                sum(range(offset, offset + count_a)) / count_b
            ] * count_b
            expected_labels += [offset] * count_b
            offset += count_a
        assert (len(scores), scores, labels) == (n_b, expected_scores, expected_labels)
