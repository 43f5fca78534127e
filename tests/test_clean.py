import pytest
from pyspark.sql import functions as F

from bestiary.jobs.clean import rebuild_clean, rebuild_serving
from bestiary.jobs.dashboard import Dashboard
from bestiary.jobs.maintenance import explode_child_tables
from bestiary.operators.clean import (
    stringify_collections,
    clean,
    clean_and_merge_history,
    to_serving_rows,
)
from bestiary.operators.nested import unnest
from bestiary.sources.dataset import read_input
from bestiary.sources.table import Table
from tests.builders import document, documents, games, rows, types


def test_cleans_valid_documents_with_and_without_unit_scaling(spark):
    source_df = documents(
        spark, document(1), document(2, "fernback", height=10, weight=130)
    )
    assert clean(source_df).first().asDict() == {
        "name": "Mossling",
        "id": 1,
        "base_experience": 64,
        "weight": 6.9,
        "height": 0.7,
        "sprite": "img/1.png",
        "type_slots": {1: "fern", 2: "venom"},
        "game_names": ["ashvane", "tidelorn"],
        "bmi": 14.08,
    }
    assert rows(clean(source_df), "id", "bmi") == [(1, 14.08), (2, 13.0)]
    assert rows(clean(source_df, scale_units=False), "weight", "height", "bmi") == [
        (69, 7, 1.41),
        (130, 10, 1.3),
    ]


def test_name_capitalization_splits_on_spaces_only(spark):
    names = {
        "AB-CD ef": "Ab-cd Ef",
        "SIR.MOSS": "Sir.moss",
        " éa\tb": " Éa\tb",
        "": "",
        None: None,
    }
    cleaned_df = clean(
        documents(spark, *(document(n, name) for n, name in enumerate(names)))
    )
    assert rows(cleaned_df, "id", "name") == list(enumerate(names.values()))


def test_bmi_is_null_without_height_and_rounds_half_away_from_zero(spark):
    sizes = [(0, 5), (None, 5), (5, None), (20, 402), (20, -402)]
    source_df = documents(
        spark,
        *(
            document(n, height=height, weight=weight)
            for n, (height, weight) in enumerate(sizes)
        )
    )
    assert rows(clean(source_df, scale_units=False), "id", "bmi") == list(
        enumerate([None, None, None, 1.01, -1.01])
    )


@pytest.mark.parametrize(
    ("entries", "slots", "ordered"),
    [
        (None, {}, [None, None]),
        ([], {}, [None, None]),
        (types((2, "b")), {2: "b"}, ["b", None]),
        (types((10, "c"), (2, "b"), (1, "a")), {1: "a", 2: "b", 10: "c"}, ["a", "b"]),
        (types((1, "z"), (1, "Z"), (1, "z"), (2, "Z")), {1: "Z", 2: "Z"}, ["Z", "Z"]),
        (
            [None, {"slot": 1}, *types((None, "a"), (2, None), (3, "c"))],
            {3: "c"},
            ["c", None],
        ),
    ],
)
def test_converts_types_to_map_and_ordered_pair(spark, entries, slots, ordered):
    cleaned_df = clean(documents(spark, document(1, types=entries)))
    assert cleaned_df.first()["type_slots"] == slots
    assert to_serving_rows(cleaned_df).first()["type_slots_ordered"] == ordered


def test_merge_history_combines_collections_of_matching_documents(spark):
    history_df = documents(
        spark,
        document(1, types=types((2, "b")), game_indices=games("y", "x", None)),
        document(1, types=types((2, "a"), (1, "c")), game_indices=None),
        document(1, "MOSSLING", types=None, game_indices=[]),
    )
    assert rows(
        stringify_collections(clean_and_merge_history(history_df)),
        "name",
        "type_slots",
        "game_names",
    ) == [
        ("Mossling", "", ""),
        ("Mossling", "1:c,2:a", "x,y"),
    ]


def test_merge_history_matches_clean_for_unique_ids(spark, odd_dir):
    creatures_df = read_input(spark, odd_dir, "creatures")
    assert rows(stringify_collections(clean_and_merge_history(creatures_df))) == rows(
        stringify_collections(clean(creatures_df))
    )


def test_unnest_keeps_or_drops_empty_arrays(spark):
    source_df = documents(
        spark, document(1), document(2, types=[]), document(3, game_indices=[None])
    )
    counts = [
        rows(
            unnest(source_df, ["types", "game_indices"], keep_empty=keep)
            .groupBy("id")
            .count()
        )
        for keep in (True, False)
    ]
    assert counts == [[(1, 4), (2, 2), (3, 2)], [(1, 4), (3, 2)]]


def test_child_tables_include_all_element_fields(spark, tmp_path):
    moves = [
        {"learn_level": 5, "learn_method": "growth", "move": {"name": "tackle"}},
        None,
    ]
    tables = explode_child_tables(
        documents(spark, document(1, moves=moves)),
        str(tmp_path),
        ["moves", "past_types"],
    )
    assert tables["moves"].read().columns == [
        "id",
        "position",
        "learn_level",
        "learn_method",
        "move_name",
    ]
    assert rows(tables["moves"].read()) == [
        (1, 0, 5, "growth", "tackle"),
        (1, 1, None, None, None),
    ]
    assert tables["past_types"].read().columns == [
        "id",
        "position",
        "era_name",
        "types",
    ]


def test_rebuild_overwrites_rows_and_schema(spark, tmp_path):
    Table(spark, tmp_path / "clean").create(
        spark.range(3).withColumn("stale", F.lit(True))
    )
    documents(spark, document(8)).write.parquet(str(tmp_path / "source"))
    rebuilt_df = rebuild_clean(spark, tmp_path / "source", tmp_path / "clean").read()
    assert "stale" not in rebuilt_df.columns
    assert rows(rebuilt_df, "id") == [(8,)]


@pytest.mark.parametrize("rebuild", [rebuild_clean, rebuild_serving])
def test_dashboard_queries_rebuilt_table(spark, tmp_path, rebuild):
    Table(spark, tmp_path / "source").create(
        documents(
            spark,
            document(
                5, "MOSSLING", game_indices=games("x", "y"), types=types((2, "venom"))
            ),
            document(3, game_indices=games("x")),
            document(9, "pebblit", game_indices=None),
        )
    )
    dashboard = Dashboard(
        spark, rebuild(spark, tmp_path / "source", tmp_path / "table").folder.path
    )
    assert rows(dashboard.games()) == [("x", 2, 1), ("y", 1, 0)]
    assert rows(dashboard.names()) == [("Mossling", 2, 3), ("Pebblit", 1, 9)]
    assert rows(dashboard.names(["y", "x", "y"])) == [("Mossling", 1, 5)]
    assert rows(dashboard.matches("Mossling"), "id") == [(3,), (5,)]
    assert dashboard.card("Mossling").id == 3
    card = dashboard.card("Mossling", ["y"])
    assert (card.id, card.primary_type, card.secondary_type, card.sprite) == (
        5,
        "venom",
        None,
        "img/5.png",
    )
    assert dashboard.card("mossling") is None
    assert dashboard.card("Pebblit", ["x"]) is None
