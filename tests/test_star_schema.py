import pytest

from bestiary.jobs.star_schema import StarSchema
from bestiary.sources.table import Table
from tests.builders import document, documents, games, rows


def make_document_with_games(id: int, *game_names: str | None) -> dict:
    return document(id, game_indices=games(*game_names), types=None)


def test_surrogate_keys_are_stable_across_link_removal_crash_and_replay(
    spark, tmp_path, monkeypatch
):
    star_schema = StarSchema(spark, str(tmp_path))
    first_df = documents(
        spark,
        make_document_with_games(1, "m", "Z", "m", None),
        make_document_with_games(2, ""),
        make_document_with_games(3, "m"),
    )
    assert star_schema.load(first_df, "first") == 0
    second_df = documents(
        spark,
        make_document_with_games(1, "a", "m"),
        make_document_with_games(2),
        make_document_with_games(None, "never"),
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "upsert", lambda *_: 1 / 0)
        star_schema.load(second_df, "second")
    assert rows(star_schema.named_links(), "id", "member_name") == [
        (1, "Z"),
        (1, "m"),
        (2, ""),
        (3, "m"),
    ]

    assert [star_schema.load(second_df, "second") for _ in range(2)] == [1, 1]
    assert rows(star_schema.members()) == [
        ("game", 1, "", 0),
        ("game", 2, "Z", 0),
        ("game", 3, "m", 0),
        ("game", 4, "a", 1),
    ]
    assert rows(star_schema.links()) == [(1, "game", 3), (1, "game", 4), (3, "game", 3)]
