"""Generate a synthetic dataset with one hot key and a high rate of every data quality issue the tables allow."""

import json
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from bestiary.model import (
    DELETE,
    DOCUMENT_SCHEMA,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
    STAT_NAMES,
)
from tests.builders import START_TIME, at

GAMES = [
    "lanternfen",
    "sablewend",
    "étoilune",
    "windlorn",
    "Windlorn",
    "ashvane ",
    "zz",
    "a",
]
TYPES = ["fern", "Fern", "venom", "ëmber"]
NAMES = [
    None,
    "",
    "unknown",
    "UNKNOWN",
    " moss",
    "moss ",
    "a|b",
    'say "hi"',
    "old  ÉBB-tide",
    "tab\tbed",
    "世 x",
]
HOT_ID, HOT_NAME, HOT_SESSION = 7, "memeleske", 1
IDS = [-3, 0, *range(1, 150), 10**12]
WEEK_SECONDS = 7 * 86_400
EPOCHS = [int(START_TIME.timestamp()) + week * WEEK_SECONDS for week in range(4)]

_TIME = pa.timestamp("us", "UTC")
_LONG = pa.int64()
_TEXT = pa.string()


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    generator = _EdgeCaseGenerator(seed)
    document_fields = list(to_arrow_schema(DOCUMENT_SCHEMA))
    cdc_fields = [
        ("_change_type", _TEXT),
        ("_commit_version", _LONG),
        ("_commit_timestamp", _TIME),
    ]
    fetch_fields = [
        ("record_id", _LONG),
        ("snapshot_epoch", _LONG),
        ("fetched_at", _TIME),
        ("landed_at", _TIME),
    ]
    request_fields = [
        ("response_id", _LONG),
        ("snapshot_epoch", _LONG),
        ("id", _LONG),
        ("fetched_at", _TIME),
    ]
    tables = {
        "creatures": (generator.creatures(), [*document_fields, ("commit_dt", _TIME)]),
        "creature_changes": (
            generator.changes(),
            [*document_fields, ("commit_dt", _TIME), *cdc_fields],
        ),
        "harvest_docs": (generator.records(), [*fetch_fields, *document_fields]),
        "landing_files": (
            generator.files(),
            [("file_name", _TEXT), ("landed_at", _TIME), ("content", _TEXT)],
        ),
        "harvest_ranges": (
            generator.ranges(),
            [
                (name, _LONG)
                for name in ("range_id", "snapshot_epoch", "first_id", "last_id")
            ],
        ),
        "api_responses": (
            generator.responses(),
            [
                *request_fields,
                ("status", pa.int32()),
                ("elapsed_ms", _LONG),
                ("body", _TEXT),
            ],
        ),
        "lookup_requests": (
            generator.requests(),
            [
                ("request_id", _LONG),
                ("session_id", _LONG),
                ("requested_at", _TIME),
                ("games", pa.list_(_TEXT)),
                ("name", _TEXT),
            ],
        ),
        "response_headers": (
            generator.headers(),
            [("response_id", _LONG), ("retry_after", _TEXT)],
        ),
    }
    for name, (rows, fields) in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(fields)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice
        # Use only a few variants per id so that documents often repeat or revert to an earlier value.
        self.contents = {
            id: [self._document(id) for _ in range(3)] for id in [None, *IDS]
        }

    def creatures(self) -> list[dict]:
        return [
            {**self.contents[id][0], "commit_dt": at(-86_400 - id % 99)}
            for id in IDS
            if self._often()
        ]

    def changes(self) -> list[dict]:
        rows = []
        for version in range(1, 51):
            for id in {HOT_ID, *self.random.sample(IDS, 12)}:
                change_types = self.pick(
                    [[PREIMAGE, POSTIMAGE]] * 6
                    + [[INSERT], [DELETE], [PREIMAGE], [POSTIMAGE], [DELETE, INSERT]]
                )
                # Commit timestamps do not always increase with the version.
                commit_ts = at(3_600 * (version + self.pick([0, 0, 0, -5])))
                metadata = {
                    "commit_dt": commit_ts,
                    "_commit_version": version,
                    "_commit_timestamp": commit_ts,
                }
                rows += [
                    {**self._version_of(id), **metadata, "_change_type": change_type}
                    for change_type in change_types
                ]
        return self._with_copies(rows)

    def records(self) -> list[dict]:
        rows = []
        for record_id in self.random.sample(range(10_000), 900):
            epoch = self.pick(EPOCHS)
            fetched_at = at(
                epoch
                - EPOCHS[0]
                + self.random.randrange(40)
                + self.pick([0, 0, 0.000_001])
            )
            delay = timedelta(
                seconds=self.pick([0.5, 1, 60, WEEK_SECONDS, 2 * WEEK_SECONDS])
            )
            metadata = {
                "record_id": record_id,
                "snapshot_epoch": epoch,
                "fetched_at": fetched_at,
                "landed_at": fetched_at + delay,
            }
            rows.append(
                {**self._version_of(self._id() if self._often() else None), **metadata}
            )
        # Add a snapshot that contains only null ids.
        rows.append(
            {
                "record_id": -1,
                "snapshot_epoch": EPOCHS[1] + 5,
                "fetched_at": START_TIME,
                "landed_at": START_TIME,
            }
        )
        return self._with_copies(rows)

    def files(self) -> list[dict]:
        files = {
            **dict.fromkeys(
                [
                    "notes_1.txt",
                    "my notes.txt",
                    "100%.txt",
                    "[1]_{2}.json",
                    "1_1 (2).json",
                ],
                "not JSON",
            ),
            **dict.fromkeys(
                [".hidden", "_SUCCESS", "1_1.json._COPYING_", "12:00.txt", "1_1.JSON"],
                "[]",
            ),
            f"{EPOCHS[3]}_1.json.tmp": "[]",
            "12_x.json": "{}",
            "5_1.json": "",
            "5_2.json": "[]",
        }
        for snapshot_index, epoch in enumerate([99, *EPOCHS[:3]]):
            for part in range(8, 20):
                documents = [
                    self._landed(snapshot_index)
                    for _ in range(self.random.randrange(7))
                ]
                invalid_elements = [[], [], [None, 3, [1], {"detail": "gone"}]]
                payload = (
                    documents[0]
                    if len(documents) == 1
                    else documents + self.pick(invalid_elements)
                )
                text = json.dumps(payload, indent=self.pick([None, None, 2]))
                invalid_texts = [text[:-1], text + "]", "", "7", "null"]
                files[f"{epoch}_{part}.json"] = (
                    text if self._often() else self.pick(invalid_texts)
                )
        return [
            {
                "file_name": name,
                "landed_at": at(self.random.randrange(999)),
                "content": text,
            }
            for name, text in files.items()
        ]

    def ranges(self) -> list[dict]:
        bounds = [
            (first, first + self.random.randrange(-3, 25))
            for first in self.random.choices(range(-9, 150), k=30)
        ]
        bounds += [(4_090, 4_100), (4_095, 4_096), (10**12, 10**12)]
        return [
            {
                "range_id": range_id,
                "snapshot_epoch": self.pick(EPOCHS[:2]),
                "first_id": first,
                "last_id": last,
            }
            for range_id, (first, last) in enumerate(bounds)
        ]

    def responses(self) -> list[dict]:
        rows = []
        for response_id in self.random.sample(range(10_000), 700):
            id = self._id()
            metadata = {
                "status": self.pick([200] * 6 + [None, 204, 404, 429, 500, 599, 600]),
                "elapsed_ms": self.pick(
                    [None, 0, 5, 5, 20_000, self.random.randrange(99_999)]
                ),
                "fetched_at": at(self.random.randrange(-8, 20) * 450),
            }
            rows.append(
                {
                    "response_id": response_id,
                    "snapshot_epoch": self.pick(EPOCHS[:3]),
                    "id": id,
                    "body": self._body(id),
                    **metadata,
                }
            )
        return self._with_copies(rows)

    def requests(self) -> list[dict]:
        rows = []
        for request_id in range(700):
            name = self._name()
            display_name = name and " ".join(
                word[:1].upper() + word[1:] for word in name.lower().split(" ")
            )
            rows.append(
                {
                    "request_id": request_id,
                    "session_id": self.pick(
                        [HOT_SESSION, None, self.random.randrange(30)]
                    ),
                    "requested_at": at(
                        self.random.randrange(-9, 220) * 900
                        + self.pick([0, 0, 0.000_001])
                    ),
                    "games": self._list(lambda: self.pick([*GAMES, "no such game"]), 4),
                    "name": self.pick(
                        [display_name, display_name, display_name, name, "Nobody"]
                    ),
                }
            )
        return self._with_copies(rows)

    def headers(self) -> list[dict]:
        dates = [
            "Mon, 01 Jan 2024 01:00:07 GMT",
            "Sun, 31 Dec 2023 00:00:00 GMT",
            "Fri, 30 Feb 2024 00:00:00 GMT",
        ]
        values = [
            None,
            "",
            "0",
            "007",
            " 900\t",
            "450",
            "-5",
            "+5",
            "1.5",
            "9" * 20,
            "٣",
            "2024-01-01",
            *dates,
        ]
        return self._with_copies(
            [
                {"response_id": id, "retry_after": self.pick(values)}
                for id in range(0, 10_000, 3)
            ]
        )

    def _often(self) -> bool:
        return self.random.random() < 0.88

    def _or_null(self, value):
        return value if self._often() else None

    def _list(self, make_element, max_length: int) -> list | None:
        return self._or_null(
            [
                self._or_null(make_element())
                for _ in range(self.random.randrange(max_length + 1))
            ]
        )

    def _named(self, names) -> dict | None:
        return self._or_null({"name": self._or_null(self.pick(names))})

    def _id(self) -> int:
        return self.pick([HOT_ID, self.pick(IDS), self.pick(IDS)])

    def _name(self) -> str | None:
        return self.pick(
            [
                HOT_NAME,
                HOT_NAME.upper(),
                self.pick(NAMES),
                *(f"kin {self.random.randrange(400)}",) * 2,
            ]
        )

    def _version_of(self, id: int | None) -> dict:
        return self.contents[id][self.pick([0, 0, 0, 1, 2])]

    def _document(self, id: int | None) -> dict:
        def nullable_int(*values: int) -> int | None:
            return self._or_null(self.pick(values))

        def make_types() -> list | None:
            return self._list(
                lambda: {
                    "slot": nullable_int(1, 1, 2, 2, 10),
                    "type": self._named(TYPES),
                },
                4,
            )

        return {
            "id": id,
            "name": self._name(),
            "base_experience": nullable_int(0, 64, 250),
            "height": nullable_int(0, 4, 7, 20, -2),
            "weight": nullable_int(0, -1, 69, 402, 9_999_999),
            "is_default": self._or_null(self._often()),
            "abilities": self._list(
                lambda: {
                    "ability": self._named("ab"),
                    "is_hidden": None,
                    "slot": nullable_int(1, 2),
                },
                2,
            ),
            "forms": self._list(lambda: self._named(["", "common"]), 1),
            "game_indices": self._list(
                lambda: {
                    "game_index": nullable_int(1, 2),
                    "version": self._named(GAMES),
                },
                12,
            ),
            "held_items": self._list(
                lambda: {"item": self._named("cd"), "rarity": nullable_int(5, 50)}, 1
            ),
            "moves": self._list(
                lambda: {
                    "learn_level": nullable_int(1, 9),
                    "learn_method": "growth",
                    "move": self._named("efghij"),
                },
                5,
            ),
            "past_types": self._list(
                lambda: {"era": self._named(["old"]), "types": make_types()}, 1
            ),
            "species": self._named("klm"),
            "sprites": self._or_null(
                {
                    "back_default": None,
                    "front_default": self._or_null(self.pick(["", f"img/{id}.png"])),
                }
            ),
            "stats": self._list(
                lambda: {
                    "base_stat": nullable_int(5, 50, 90),
                    "effort": 0,
                    "stat": self._named([*STAT_NAMES, "luck"]),
                },
                30,
            ),
            "types": make_types(),
        }

    def _landed(self, snapshot_index: int) -> dict:
        """Return a landing document with the schema drift of the given snapshot."""
        document = dict(self._version_of(self._id()))
        if snapshot_index == 1:
            document.update(
                self.pick(
                    [
                        {},
                        {"catch_rate": "high"},
                        {"catch_rate": 4.5},
                        {"name": 12},
                        {"id": "7"},
                        {"id": 7.0},
                    ]
                )
            )
        if snapshot_index in (1, 3):
            del document["base_experience"]
        if snapshot_index >= 1 and not self._often():
            document.update(
                calls={"seconds": 2 if snapshot_index == 1 else 2.5},
                habitat=self.pick([3, "fen"]),
                tags=[],
                notes=None,
            )
        if snapshot_index == 2:
            document.update(
                self.pick(
                    [{}, {"catch_rate": 45}, {"sprites": {"front_alt": "img/alt.png"}}]
                )
            )
        return document

    def _body(self, id: int) -> str | None:
        invalid_fields = self.pick(
            [{}] * 6
            + [
                {"id": id + 1},
                {"id": None},
                {"id": str(id)},
                {"weight": "69"},
                {"height": 7.0},
                {"name": 5},
            ]
        )
        text = json.dumps(
            {**self._version_of(id), **invalid_fields},
            ensure_ascii=False,
            indent=self.pick([None, None, 1]),
        )
        invalid_texts = [
            None,
            " \n",
            text[:-1],
            f"{text} x",
            f"{text}{text}",
            "[]",
            "<html>",
            "null",
        ]
        return text if self._often() else self.pick(invalid_texts)

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows + self.random.choices(rows, k=len(rows) // 10) + [self.pick(rows)] * 50
        )
        return self.random.sample(rows, len(rows))
