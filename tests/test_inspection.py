import json
import os
from datetime import UTC, datetime

from pyspark.sql import functions as F

from bestiary.jobs import inspection
from bestiary.plans import landing
from bestiary.session import create_small_df
from tests.builders import rows


def at(seconds: int) -> datetime:
    return datetime.fromtimestamp(seconds, UTC)


def test_arrival_log_overrides_file_mtimes_only_for_logged_snapshots(spark, tmp_path):
    for name in ("1_0.json", "1_1.json", "2_0.json"):
        (tmp_path / name).write_text('[{"id": 1}]')
        os.utime(tmp_path / name, (900, 900))
    log = [
        ("1_0.json", at(20)),
        ("1_0.json", at(20)),
        ("1_1.json", at(10)),
        ("2_0.json", None),
        ("3_0.json", at(30)),
    ]
    catalog_df = inspection.catalog(
        spark,
        str(tmp_path),
        create_small_df(spark, log, "file_name string, landed_at timestamp"),
    )
    actual = rows(
        catalog_df,
        "snapshot_epoch",
        "files",
        F.unix_seconds("last_landed_at"),
        "is_latest",
    )
    assert actual == [(1, 2, 20, False), (2, 1, 900, True)]
