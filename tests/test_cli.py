import json

import pytest

from bestiary.cli import main
from tests.builders import (
    change,
    changes,
    document,
    games,
    write_landing_file,
    make_record,
    records,
    stored,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_command


def test_harvest_to_lookup_end_to_end(run, tmp_path):
    write_landing_file(tmp_path / "mirror", "1", document(1))
    write_landing_file(
        tmp_path / "mirror", "2", document(2, "pebblit", game_indices=games("x"))
    )
    snapshots, stored, clean, mirror = (
        tmp_path / name for name in ("snapshots", "stored", "clean", "clean-mirror")
    )
    assert "ok" in run(
        "harvest",
        f"{(tmp_path / 'mirror').as_uri()}/",
        snapshots,
        "--last",
        2,
        "--epoch",
        5,
    )
    assert json.loads(run("load", snapshots, stored)) == [{"epoch": 5, "version": 0}]
    run("clean", stored, clean)
    assert json.loads(run("refresh", stored, mirror, "--mirror"))["input_rows"] == 2
    assert "tidelorn" in run("games", clean)
    assert "Mossling" not in run("names", clean, "--game", "x")
    for table in (clean, mirror):
        card = json.loads(run("lookup", table, "Pebblit", "--game", "x"))
        assert (card["id"], card["primary_type"], card["bmi"]) == (2, "fern", 14.08)
    assert json.loads(run("lookup", clean, "Nobody")) is None
    assert json.loads(run("suggest", clean, " peblit")) == {"suggestion": "Pebblit"}
    assert json.loads(run("restore", stored, 0)) == {"version": 1}
    assert "table_rows" in run("history", stored)


def test_landing_commands(spark, run, tmp_path):
    path = write_landing_file(
        tmp_path / "landing", "7_1.json", [document(1, catch_rate=45)]
    )
    assert json.loads(
        run("load-landing", tmp_path / "landing", tmp_path / "stored")
    ) == {"epoch": 7, "version": 0}
    assert json.loads(run("load-json", tmp_path / "stored", path)) == {"version": 1}
    assert json.loads(run("compact", tmp_path / "stored")) == {"version": 1}
    assert (
        "catch_rate"
        in json.loads(run("convert", tmp_path / "landing", tmp_path / "table"))[
            "columns"
        ]
    )
    report = run(
        "ingest",
        tmp_path / "landing",
        tmp_path / "history",
        tmp_path / "state",
        "--schema-from",
        path,
    )
    assert json.loads(report)["input_rows"] == 1
    assert spark.read.parquet(str(tmp_path / "history")).first().catch_rate == 45
    write_landing_file(tmp_path / "harvests", "10.json", [document(2, catch_rate=3)])
    assert json.loads(
        run("load-json", tmp_path / "stored", tmp_path / "harvests", "--newest")
    ) == {"version": 2}
    assert (
        json.loads(
            run("ingest-landing", tmp_path / "landing", tmp_path / "tables", "--widen")
        )["batches"]
        == 1
    )


def test_inspects_landing_dir_and_loads_pending_snapshots(run, tmp_path):
    landing_dir = tmp_path / "landing"
    table = tmp_path / "stored"
    write_landing_file(landing_dir, "7_1.json", [{"id": 1}, {"id": 2}])
    write_landing_file(landing_dir, "8_1.json", [{"id": 2, "catch_rate": 45}])
    assert "is_latest" in run("catalog", landing_dir) and "catch_rate" in run(
        "drift", landing_dir
    )
    fields = json.loads(run("infer-schema", landing_dir, tmp_path / "schemas"))[
        "fields"
    ]
    assert {field["name"] for field in fields} == {"id", "catch_rate"}
    loaded = [{"epoch": 7, "version": 0}, {"epoch": 8, "version": 1}]
    assert json.loads(run("load-landing", "--all", landing_dir, table)) == {
        "loaded": loaded,
        "overtaken": [],
    }
    trace_output = run("trace", table, 2)
    assert "8_1.json" in trace_output and "7_1.json" not in trace_output


def test_plan_prints_or_writes_report(spark, run, tmp_path, odd_dir):
    assert "game_facets: The games on offer" in run("plans")
    assert "creature_count" in run("plan", "game_facets", odd_dir)
    run("plan", "game_facets", odd_dir, "--output", tmp_path / "report")
    assert spark.read.parquet(str(tmp_path / "report")).count() == 8


def test_missing_snapshot_or_table_prints_one_line_error(spark, capsys, tmp_path):
    assert main(["load", str(tmp_path), str(tmp_path / "stored")]) == 1
    assert capsys.readouterr().err.startswith("bestiary: no finished snapshot")
    assert main(["games", str(tmp_path / "clean")]) == 1
    assert capsys.readouterr().err.startswith("bestiary: no table at")


def test_single_file_harvest_and_truncated_file_recovery(run, tmp_path):
    for id in (1, 2):
        write_landing_file(tmp_path / "mirror", str(id), document(id, weight="heavy"))
    options = (
        "--last",
        2,
        "--epoch",
        5,
        "--rate",
        100,
        "--single-file",
        tmp_path / "files",
    )
    run(
        "harvest",
        f"{(tmp_path / 'mirror').as_uri()}/",
        tmp_path / "snapshots",
        *options,
    )
    text = (tmp_path / "files" / "5.json").read_text()
    assert [doc["id"] for doc in json.loads(text)] == [1, 2]
    assert json.loads(
        run("load-json", "--newest", tmp_path / "stored", tmp_path / "files")
    ) == {"version": 0}
    # Deliberately truncate the JSON.
    write_landing_file(tmp_path / "landing", "5_1.json", text[:-9])
    assert "5_1.json" in run("salvage", tmp_path / "landing", tmp_path / "saved")
    assert "/weight" in run(
        "load-typed",
        tmp_path / "saved/landing",
        tmp_path / "typed",
        "--like",
        tmp_path / "stored",
    )


def test_history_and_change_feed_commands(spark, run, tmp_path):
    tables = {
        "history": records(
            spark, make_record(1, 1, 1, "a", 1), make_record(3, 1, 1, "c", 3)
        ),
        "late": records(spark, make_record(2, 1, 1, "b", 2)),
        "base": stored(spark, document(1)),
        "export": changes(spark, change(1, "update_postimage", 1)),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / name))
    history, late, base, export = (tmp_path / name for name in tables)
    run("versions", history, tmp_path / "versions")
    assert "retimed" in run("backfill", history, tmp_path / "versions", late)
    assert json.loads(run("to-patches", history, tmp_path / "patched")) == {
        "patches": 1
    }
    run("from-patches", tmp_path / "patched", tmp_path / "restored")
    assert json.loads(run("load-star", tmp_path / "restored", tmp_path / "star")) == [
        {"epoch": 1, "version": 0}
    ]
    assert json.loads(run("repair-feed", base, export, tmp_path / "repaired")) == {
        "added": 1,
        "kept": 1,
    }
