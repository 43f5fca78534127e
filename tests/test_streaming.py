import json
import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from bestiary.model import DELETE, DOCUMENT_SCHEMA, INSERT, POSTIMAGE, PREIMAGE
from bestiary.operators.clean import stringify_collections, clean, to_serving_rows
from bestiary.sources.filesystem import Folder
from bestiary.sources.table import Table
from bestiary.streaming import clean as clean_streams
from bestiary.streaming import ingest, monitors
from bestiary.streaming.seen import WEEK_SECONDS, DeduplicationStore, week_index
from tests.builders import (
    StreamInputFolder,
    at,
    change,
    changes,
    document,
    documents,
    make_dataframe,
    games,
    write_landing_file,
    make_record,
    records,
    rows,
)

REQUESTS_SCHEMA = "request_id long, session_id long, requested_at timestamp, games array<string>, name string"
RESPONSES_SCHEMA = "response_id long, fetched_at timestamp, status int, elapsed_ms long"


@pytest.fixture
def inbox(tmp_path):
    return StreamInputFolder(tmp_path / "inbox")


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def crash(monkeypatch):
    """Return a context manager that fails a streaming run just before or after it commits a write to a table."""

    @contextmanager
    def inject_failure(table_name: str, *, after: bool):
        original_publish = Folder.publish_as

        def publish_with_failure(folder, target):
            should_fail = f"/{table_name}/added/" in target.path
            if after or not should_fail:
                original_publish(folder, target)
            if should_fail:
                raise OSError("lost the cluster")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost the cluster"
        ):
            patch.setattr(Folder, "publish_as", publish_with_failure)
            yield

    return inject_failure


def requests(spark, *values):
    columns = ("request_id", "session_id", "requested_at", "name", "games")
    return make_dataframe(
        spark,
        [
            dict(zip(columns, (request_id, session_id, at(second), *rest)))
            for request_id, session_id, second, *rest in values
        ],
        REQUESTS_SCHEMA,
    )


def test_json_ingest_processes_each_file_once_and_reports_all_batches(
    spark, tmp_path, out
):
    def run_ingest():
        report = ingest.ingest_json(
            spark,
            str(tmp_path / "in"),
            DOCUMENT_SCHEMA,
            out,
            f"{out}-state",
            name="nightly",
            files_per_batch=1,
        )
        return report.name, report.batches, report.input_rows

    write_landing_file(tmp_path / "in", "a.json", [document(1), document(2)])
    write_landing_file(tmp_path / "in", "b.json", document(None))
    assert run_ingest() == ("nightly", 2, 3)
    # A file moved into the input folder keeps its modification time, which can be arbitrarily old.
    os.utime(
        write_landing_file(tmp_path / "in", "c.json", [document(1, "Mossling")]),
        (86_400, 86_400),
    )
    assert run_ingest() == ("nightly", 1, 1)
    assert run_ingest() == ("nightly", 0, 0)
    assert rows(spark.read.parquet(out), "id", "name") == [
        (None, "mossling"),
        (1, "Mossling"),
        (1, "mossling"),
        (2, "mossling"),
    ]


def test_records_are_appended_exactly_once_across_runs_and_crashes(
    spark, inbox, out, crash
):
    ingest.ingest_once(
        inbox.deliver(records(spark, make_record(1, 10, 1), make_record(1, 10, 1))), out
    )
    stream = inbox.deliver(
        records(
            spark,
            make_record(1, 10, 1),
            make_record(2, 10, 1, second=-(10**6)),
            make_record(3, 10, None),
        )
    )
    with crash("out", after=True):
        ingest.ingest_once(stream, out)
    assert ingest.ingest_once(stream, out).name == "ingest_once"
    assert rows(Table(spark, out).read(), "record_id") == [(1,), (2,), (3,)]


def test_each_landing_file_is_logged_exactly_once(spark, tmp_path, out, crash):
    folder = tmp_path / "landing"
    write_landing_file(
        folder,
        "1_1.json",
        json.dumps([document(1, extra=None), {"detail": "gone"}], indent=2),
    )
    write_landing_file(folder, "_hidden note.txt", "x")
    job = ingest.LandingIngest(spark, folder, out)
    with crash("log", after=False):
        job.run()
    # Intentionally truncated and empty files.
    write_landing_file(folder, "1_2.json", "[{")
    write_landing_file(folder, "1_3.json", "")
    write_landing_file(folder, "a b.txt", "x")
    job.run()
    assert job.run().input_rows == 0
    assert rows(job.log.read()) == [
        ("1_1.json", "loaded", 2, 1, "detail,extra"),
        ("1_2.json", "quarantined", 0, 0, ""),
        ("1_3.json", "quarantined", 0, 0, ""),
        ("_hidden note.txt", "ignored", 0, 0, ""),
        ("a b.txt", "ignored", 0, 0, ""),
    ]
    assert rows(job.history.read(), "file_name", "id") == [
        ("1_1.json", None),
        ("1_1.json", 1),
    ]
    assert rows(job.quarantine.read()) == [("1_2.json", "[{"), ("1_3.json", "")]


def test_incremental_schema_widening_matches_batch_inference(spark, tmp_path, out):
    payloads = [
        {
            "id": 1,
            "rate": 2,
            "habitat": 3,
            "notes": None,
            "sprites": {"front_default": "a"},
        },
        {
            "id": 2,
            "rate": 2.5,
            "habitat": "fen",
            "notes": {"by": 7},
            "sprites": {"alt": "b"},
        },
    ]
    for epoch, payload in enumerate(payloads):
        write_landing_file(tmp_path / "landing", f"{epoch}_1.json", payload)
        assert (
            ingest.LandingIngest(spark, tmp_path / "landing", out)
            .run_widening()
            .input_rows
            == 1
        )
    history_df = Table(spark, f"{out}/history").read()
    assert rows(
        history_df,
        "id",
        "rate",
        "habitat",
        "notes.by",
        "sprites.front_default",
        "sprites.alt",
    ) == [
        (1, 2.0, "3", None, "a", None),
        (2, 2.5, "fen", 7, None, "b"),
    ]


def test_incremental_cleaning_skips_stale_versions_deletes_and_empty_arrays(
    spark, inbox, out
):
    clean_streams.follow_feed(
        inbox.deliver(
            changes(
                spark,
                change(2, POSTIMAGE, 1, "two"),
                change(1, INSERT, 2),
                change(1, INSERT, 3),
            )
        ),
        out,
    )
    next_batch_df = changes(
        spark,
        change(1, INSERT, 1, "one"),
        change(3, DELETE, 2),
        change(3, POSTIMAGE, 3, "bare", game_indices=[]),
    )
    clean_streams.follow_feed(inbox.deliver(next_batch_df), out)
    assert rows(Table(spark, out).read(), "id", "name") == [
        (1, "Two"),
        (2, "Mossling"),
        (3, "Mossling"),
    ]


def test_late_change_does_not_restore_deleted_row(spark, inbox, out):
    for batch in (
        [change(5, DELETE, 1), change(5, DELETE, 2)],
        [change(4, POSTIMAGE, 1), change(6, INSERT, 2, types=None)],
    ):
        clean_streams.mirror_feed(inbox.deliver(changes(spark, *batch)), out)
    assert rows(Table(spark, out).read(), "id", "_commit_version") == [(2, 6)]


@pytest.mark.parametrize("after", [False, True])
def test_games_are_counted_exactly_once_after_crash(spark, inbox, out, crash, after):
    clean_streams.count_games(
        inbox.deliver(changes(spark, change(0, INSERT, 1), change(0, INSERT, 2))), out
    )
    stream = inbox.deliver(
        changes(
            spark,
            change(2, POSTIMAGE, 1, game_indices=games("ashvane", "x")),
            change(2, DELETE, 2),
        )
    )
    with crash("counts", after=after):
        clean_streams.count_games(stream, out)
    clean_streams.count_games(
        inbox.deliver(
            changes(spark, change(1, POSTIMAGE, 2, game_indices=games("late")))
        ),
        out,
    )
    assert rows(Table(spark, f"{out}/counts").read()) == [
        ("ashvane", 1),
        ("tidelorn", 0),
        ("x", 1),
    ]


def test_update_images_are_paired_across_batches_and_rename_is_published_once(
    spark, inbox, out, crash
):
    preimage = change(1, PREIMAGE, 1, "moss")
    postimage = change(1, POSTIMAGE, 1, "MOSS")
    clean_streams.publish_renames(
        inbox.deliver(changes(spark, postimage, change(2, PREIMAGE, 1))), out
    )
    with crash("renames", after=False):
        clean_streams.publish_renames(inbox.deliver(changes(spark, preimage)), out)
    clean_streams.publish_renames(
        inbox.deliver(changes(spark, preimage, postimage)), out
    )
    assert rows(
        Table(spark, f"{out}/renames").read(), "old_name", "new_name", "case_only"
    ) == [("moss", "MOSS", True)]


def test_response_is_counted_once_per_sliding_window(spark, inbox, out, crash):
    failed_response = {"response_id": 1, "fetched_at": at(900), "status": None}
    monitors.watch_failures(
        inbox.deliver(make_dataframe(spark, [failed_response], RESPONSES_SCHEMA)), out
    )
    late_response = {
        "response_id": 2,
        "fetched_at": at(899),
        "status": 404,
        "elapsed_ms": 5,
    }
    stream = inbox.deliver(
        make_dataframe(spark, [failed_response, late_response], RESPONSES_SCHEMA)
    )
    with crash("periods", after=True):
        monitors.watch_failures(stream, out)
    monitors.watch_failures(stream, out)
    window_metrics = [
        row[1:]
        for row in rows(Table(spark, f"{out}/periods").read().drop("period_date"))
    ]
    assert window_metrics == [(1, 0, 5), (2, 1, 5), (2, 1, 5), (2, 1, 5), (1, 1, None)]


def test_request_is_counted_once_for_matched_creature(spark, inbox, out):
    serving_df = to_serving_rows(
        clean(documents(spark, document(1), document(2, game_indices=games("x"))))
    )
    first_request = (1, None, 0, "Mossling", None)
    for batch in (
        [first_request],
        [
            first_request,
            (2, 1, 5, "Mossling", []),
            (3, 1, 5, "Mossling", ["x", None]),
            (4, 1, 5, "Nobody", []),
        ],
    ):
        monitors.count_lookups(inbox.deliver(requests(spark, *batch)), serving_df, out)
    assert rows(Table(spark, f"{out}/demand").read(), "id", "lookups") == [
        (1, 2),
        (2, 1),
    ]


def test_late_request_merges_two_visits(spark, inbox, out):
    def read_visits():
        return rows(
            Table(spark, f"{out}/visits").read(),
            "session_id",
            "requests",
            "names",
            "max_games",
        )

    initial_requests_df = requests(
        spark,
        (1, 1, 0, "A", ["x", "x"]),
        (2, 1, 3_600, "A", None),
        (3, 2, 0, None, []),
        (4, 2, 1_800.001, "B", []),
    )
    monitors.track_visits(inbox.deliver(initial_requests_df), out)
    assert read_visits() == [(1, 1, 1, 0), (1, 1, 1, 1), (2, 1, 0, 0), (2, 1, 1, 0)]
    monitors.track_visits(
        inbox.deliver(requests(spark, (5, 1, 1_800, "B", []), (6, None, 0, "A", []))),
        out,
    )
    assert read_visits() == [(1, 3, 2, 1), (2, 1, 0, 0), (2, 1, 1, 0)]


def test_deduplication_reads_only_weeks_in_batch(spark, tmp_path):
    dedup_store = DeduplicationStore(
        spark, tmp_path, ["response_id"], week_index("fetched_at")
    )

    def add_batch(label: str, *ids: int) -> list[int]:
        batch_df = make_dataframe(
            spark,
            [
                {"response_id": id, "fetched_at": at(id // 10 * WEEK_SECONDS)}
                for id in ids
            ],
            RESPONSES_SCHEMA,
        )
        return [id for (id,) in rows(dedup_store.add(batch_df, label), "response_id")]

    for week in range(6):
        assert add_batch(f"week-{week}", 10 * week, 10 * week) == [10 * week]
    # Corrupt the files for the intermediate weeks so that reading any of them fails.
    for path in tmp_path.glob("*/week-[1234]/*.parquet"):
        path.write_text("not to be read")
    assert add_batch("late", 0, 1, 50, 51) == add_batch("late", 0, 1, 50, 51) == [1, 51]


@contextmanager
def unreadable(paths):
    """Temporarily corrupt Parquet row data, leaving footers intact, so reads succeed only through data skipping."""
    originals = {path: path.read_bytes() for path in paths}
    assert originals
    for path, content in originals.items():
        footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        path.write_bytes(
            content[:4] + bytes(footer_offset - 4) + content[footer_offset:]
        )
        path.with_name(f".{path.name}.crc").unlink()
    yield
    for path, content in originals.items():
        path.write_bytes(content)


@pytest.mark.parametrize(
    "figures, total",
    [("periods", "responses"), ("demand", "lookups"), ("visits", "requests")],
)
def test_batch_skips_unaffected_aggregates(spark, inbox, out, figures, total):
    serving_df = to_serving_rows(clean(documents(spark, document(1))))

    def run_monitor(event_id: int, week: int) -> None:
        second = week * WEEK_SECONDS + 7_200
        if figures == "periods":
            responses_df = make_dataframe(
                spark,
                [{"response_id": event_id, "fetched_at": at(second)}],
                RESPONSES_SCHEMA,
            )
            monitors.watch_failures(inbox.deliver(responses_df), out, slide="1 hour")
            return
        stream = inbox.deliver(
            requests(spark, (event_id, week, second, "Mossling", []))
        )
        (
            monitors.count_lookups(stream, serving_df, out)
            if figures == "demand"
            else monitors.track_visits(stream, out)
        )

    for week in range(3):
        run_monitor(week, week)
    table = Table(spark, f"{out}/{figures}")
    with unreadable(Path(out, figures).glob("added/*[12]_*/*.parquet")):
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            table.read().collect()
        run_monitor(3, 0)
    assert rows(table.read(), total) == [(1,), (1,), (2,)]


def test_late_request_extends_visit_from_earlier_week(spark, inbox, out):
    for request_id, second in enumerate([0, 3 * WEEK_SECONDS, 60]):
        report = monitors.track_visits(
            inbox.deliver(requests(spark, (request_id, 1, second, "A", []))), out
        )
    assert rows(Table(spark, f"{out}/visits").read(), "requests") == [(1,), (2,)]
    assert [progress["sources"][0]["endOffset"] for progress in report.progress] == [
        {"logOffset": 2}
    ]
