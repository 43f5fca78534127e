"""Test reports against hand-computed results on a small synthetic dataset with ties, nulls and duplicates."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from bestiary.model import DELETE, INSERT, POSTIMAGE, PREIMAGE
from bestiary.plans import catalogue, dashboard, feed, harvesting, history, landing
from bestiary.session import create_small_df
from tests.builders import (
    START_TIME,
    at,
    change,
    changes,
    document,
    games,
    make_record,
    records,
    rows,
    stored,
    types,
)

E1, E2, E3 = (int(START_TIME.timestamp()) + seconds for seconds in (0, 100, 200))
DAY, NEXT_DAY = date(2024, 1, 1), date(2024, 1, 2)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    game_indices = games("tidelorn", "ashvane", "ashvane", None)
    duplicate_name_fields = {
        "types": types((1, "fern"), (1, "ash")),
        "base_experience": None,
        "species": {"name": "moss"},
    }
    ember_fields = {
        "game_indices": games("ashvane", "x"),
        "height": 0,
        "types": None,
        "base_experience": 10,
    }
    null_name_fields = {"weight": None, "types": types((2, "fern"))}
    creatures_df = stored(
        spark,
        document(1),
        document(2, "MOSSLING", game_indices=game_indices, **duplicate_name_fields),
        document(3, "ember kin", **ember_fields),
        document(4, None, game_indices=None, **null_name_fields),
    )
    changes_df = changes(
        spark,
        change(21, PREIMAGE, 1),
        *[change(21, POSTIMAGE, 1, "Moss", game_indices=games("tidelorn", "x"))] * 2,
        # Version 22 reverses the game list and version 23 restores it.
        *(
            change(
                version,
                change_type,
                2,
                "MOSSLING",
                game_indices=game_indices[::step],
                **duplicate_name_fields,
            )
            for version, change_type, step in (
                (22, PREIMAGE, 1),
                (22, POSTIMAGE, -1),
                (23, PREIMAGE, -1),
                (23, POSTIMAGE, 1),
            )
        ),
        change(25, INSERT, 5, "late", types=None),
        change(26, INSERT, 6, "brief"),
        change(27, DELETE, 6, "brief"),
        change(30, DELETE, 3, "ember kin", **ember_fields),
        # Two updates with missing preimages.
        change(35, POSTIMAGE, 4, None, game_indices=[], **null_name_fields),
        change(45, POSTIMAGE, 1, "Moss", game_indices=[]),
    )
    harvest_df = records(
        spark,
        make_record(1, E1, 1, "a"),
        *[make_record(2, E1, 1, "b")] * 2,
        make_record(3, E1, 2, "é😀", 1, landed_at=at(250)),
        make_record(4, E1, None, None, 2),
        make_record(5, E2, 1, "b", 100),
        make_record(6, E2, 7, "", 101, landed_at=at(200)),
        make_record(7, E3, 1, "c", 200),
        make_record(8, E3, 2, "mossling", 201),
        *(
            make_record(10 + n, epoch, 9, name, 100 * n)
            for n, (epoch, name) in enumerate(zip((E1, E2, E3), "pqp"))
        ),
    )
    request_rows = [
        *[(1, at(21), "Mossling", ["ashvane", None, "ashvane"])] * 2,
        (2, at(20.5), "Mossling", None),
        (3, at(86_400), "Ember Kin", ["tidelorn"]),
        (4, at(5), " mossling", []),
        (5, at(5), None, ["nope"]),
        (6, at(29), "Ember Kin", ["x", "ashvane"]),
        (7, at(5), "Nobody", None),
    ]
    response_rows = [
        *[(1, 4091, 200, 10, '{"id":4091}')] * 2,
        (2, 4092, 500, 5, None),
        (3, 4093, None, 30, None),
        (4, 4094, 200, 20, "<html>"),
        (5, 4099, 404, None, None),
    ]
    file_rows = [
        ("9_1.json", at(9), '[{"id":1,"a":null},{"id":1,"a":2},{"b":1},3]'),
        ("10_1.json", at(2), '{"id":2,"B":"é"}'),
        # Intentionally truncated and empty files.
        ("10_2.json", at(3), "[{"),
        ("11_1.json", at(1), ""),
        ("12_1.json.tmp", at(1), "[]"),
    ]
    tables = {
        "creatures": creatures_df,
        "creature_changes": changes_df,
        "harvest_docs": harvest_df,
        "lookup_requests": create_small_df(
            spark,
            request_rows,
            "request_id long, requested_at timestamp, name string, games array<string>",
        ),
        "api_responses": create_small_df(
            spark,
            response_rows,
            "response_id long, id long, status int, elapsed_ms long, body string",
        ).withColumns(
            {"snapshot_epoch": F.lit(10).cast("long"), "fetched_at": F.lit(START_TIME)}
        ),
        "harvest_ranges": create_small_df(
            spark,
            [(1, 10, 4090, 4100), (2, 10, 4095, 4096)],
            "range_id long, snapshot_epoch long, first_id long, last_id long",
        ),
        "landing_files": create_small_df(
            spark, file_rows, "file_name string, landed_at timestamp, content string"
        ),
    }
    folder = tmp_path_factory.mktemp("by-hand")
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


# Maps each plan to the columns to compare (all if empty) and the expected rows.
EXPECTED = {
    feed.net_changes: (
        "",
        [
            (1, "update", "mossling", "Moss", 69, 69),
            (3, "delete", "ember kin", None, 69, None),
            (4, "update", None, None, None, None),
            (5, "insert", None, "late", None, 69),
        ],
    ),
    feed.field_change_audit: (
        "",
        [
            (1, 21, "game_indices,name", True),
            (2, 22, "game_indices", False),
            (2, 23, "game_indices", False),
        ],
    ),
    feed.game_membership_changes: (
        "",
        [
            (1, 21, "ashvane", "removed"),
            (1, 21, "x", "added"),
            (3, 30, "ashvane", "removed"),
            (3, 30, "x", "removed"),
            *(
                (id, version, game, action)
                for id, version, action in (
                    (5, 25, "added"),
                    (6, 26, "added"),
                    (6, 27, "removed"),
                )
                for game in ("ashvane", "tidelorn")
            ),
        ],
    ),
    feed.clean_table_drift: (
        "",
        [
            (1, "stale", 45, 21),
            (4, "never_streamed", 35, None),
            (5, "never_streamed", 25, None),
            (6, "not_deleted", None, 26),
        ],
    ),
    history.snapshot_diff_summary: (
        "",
        [(E1, None, 3, 0, 0, 0), (E2, E1, 1, 1, 1, 1), (E3, E2, 1, 1, 2, 0)],
    ),
    history.stale_copies: ("id snapshot_epoch", [(9, E3)]),
    history.creature_freshness: (
        "",
        [
            (1, True, 3, E1, E3, 0, 0),
            (2, True, 2, E1, E3, 0, 1),
            (3, True, 0, None, None, 3, 0),
            (4, True, 0, None, None, 3, 0),
            (7, False, 1, E2, E2, 1, 0),
            (9, False, 3, E1, E3, 0, 0),
        ],
    ),
    history.late_arrival_report: (
        "",
        [(E1, 5, 1, 1, 249.0), (E2, 3, 1, 0, 99.0), (E3, 3, 0, 0, 1.0)],
    ),
    catalogue.type_profile: (
        "level primary_type secondary_type creature_count avg_experience",
        [
            ("pair", "(none)", "(none)", 1, 10.0),
            ("pair", "ash", "(none)", 1, None),
            ("pair", "fern", "(none)", 1, 64.0),
            ("pair", "fern", "venom", 1, 64.0),
            ("primary", "(none)", "(all)", 1, 10.0),
            ("primary", "ash", "(all)", 1, None),
            ("primary", "fern", "(all)", 2, 64.0),
            ("total", "(all)", "(all)", 4, 46.0),
        ],
    ),
    catalogue.top_bmi_per_game: (
        "",
        [
            (game, id, id, "Mossling", 14.08)
            for game in ("ashvane", "tidelorn")
            for id in (1, 2)
        ],
    ),
    catalogue.game_overlap: (
        "",
        [
            ("ashvane", "tidelorn", 2, 1, 0, 2 / 3),
            ("ashvane", "x", 1, 2, 0, 1 / 3),
            ("tidelorn", "x", 0, 2, 1, 0.0),
        ],
    ),
    catalogue.frequent_game_sets: (
        "",
        [
            ("ashvane", 1, 3, False),
            ("ashvane,tidelorn", 2, 2, True),
            ("ashvane,x", 2, 1, True),
            ("tidelorn", 1, 2, False),
            ("x", 1, 1, False),
        ],
    ),
    dashboard.facet_drilldown: (
        "",
        [
            ("", "ashvane", 3, 0.75),
            ("", "tidelorn", 2, 0.5),
            ("", "x", 1, 0.25),
            ("ashvane", "tidelorn", 2, 2 / 3),
            ("ashvane", "x", 1, 1 / 3),
            ("tidelorn", "ashvane", 2, 1.0),
        ],
    ),
    dashboard.selection_candidates: (
        "",
        [
            ("", 3, 4, 2, 1),
            ("ashvane", 1, 3, 2, 1),
            ("ashvane,x", 1, 1, 1, 3),
            ("nope", 1, 0, 0, None),
            ("tidelorn", 1, 2, 1, 1),
        ],
    ),
    dashboard.lookup_as_of_request: (
        "request_id id version base_experience",
        [
            (1, 2, 0, None),
            (2, 1, 0, 64),
            *((n, None, None, None) for n in (3, 4, 5)),
            (6, 3, 0, 10),
            (7, None, None, None),
        ],
    ),
    dashboard.lookup_miss_reasons: (
        "",
        [
            (DAY, "case_or_padding", 1, 1),
            (DAY, "found", 3, 2),
            (DAY, "no_name", 1, 0),
            (DAY, "unknown_name", 1, 1),
            (NEXT_DAY, "filtered_out", 1, 1),
        ],
    ),
    dashboard.lookup_by_name: (
        "",
        [
            ("Ember Kin", 3, 10, 6.9, 0.0, "img/3.png", 2, True),
            ("Mossling", 1, 64, 6.9, 0.7, "img/1.png", 2, True),
            ("Mossling", 2, None, 6.9, 0.7, "img/2.png", 2, False),
        ],
    ),
    dashboard.name_collisions: ("", [("Mossling", 2, 2, 1, 2, 1)]),
    harvesting.harvest_health: (
        "outcome responses ids share p50_ms p95_ms",
        [
            ("no_answer", 1, 1, 0.2, 30, 30),
            ("not_found", 1, 1, 0.2, None, None),
            ("ok", 2, 2, 0.4, 10, 20),
            ("server_error", 1, 1, 0.2, 5, 5),
        ],
    ),
    # The second range crosses the processing block boundary at id 4096.
    harvesting.refetch_ranges: (
        "",
        [
            (10, 4090, 4090, 1, 0, 0),
            (10, 4092, 4098, 4, 2, 1),
            (10, 4100, 4100, 1, 0, 0),
        ],
    ),
    landing.snapshot_catalog: (
        "snapshot_epoch files invalid_files documents distinct_ids bytes is_latest",
        [
            (9, 1, 0, 3, 1, 44, False),
            (10, 2, 1, 1, 1, 19, False),
            (11, 1, 1, 0, 0, 0, True),
        ],
    ),
    landing.schema_drift_report: (
        "",
        [
            (9, "a", 2, 1, "first"),
            (9, "id", 2, 2, "first"),
            (10, "B", 1, 1, "added"),
            (10, "a", 0, 0, "dropped"),
            (10, "id", 1, 1, "kept"),
        ],
    ),
}


@pytest.mark.parametrize("plan", EXPECTED, ids=lambda plan: plan.__name__)
def test_report_returns_expected_rows(spark, data_dir, plan):
    columns, expected = EXPECTED[plan]
    assert rows(plan(spark, data_dir), *columns.split()) == expected


def test_profiles_string_and_array_columns(spark, data_dir):
    profile_df = history.column_profile(spark, data_dir)
    assert rows(
        profile_df.where(
            f"field = 'name' OR field IN ('types', 'moves') AND snapshot_epoch = {E1}"
        )
    ) == [
        (E1, "moves", 5, 5, 0, 0, None),
        (E1, "name", 5, 1, 0, 4, 2),
        (E1, "types", 5, 0, 0, 1, 2),
        (E2, "name", 3, 0, 1, 3, 1),
        (E3, "name", 3, 0, 0, 3, 8),
    ]


def test_game_cover_breaks_ties_by_name_and_counts_distinct_creatures(spark, tmp_path):
    game_lists = [
        games("b", "b"),
        games("b", "a"),
        games("a", "Z"),
        games("Z"),
        games(None),
        None,
    ]
    creatures_df = stored(
        spark,
        *(
            document(id, game_indices=game_indices)
            for id, game_indices in enumerate(game_lists)
        ),
    )
    creatures_df.write.parquet(str(tmp_path / "creatures.parquet"))
    assert rows(catalogue.game_cover(spark, str(tmp_path))) == [
        (1, "Z", 2, 2),
        (2, "b", 2, 4),
    ]
