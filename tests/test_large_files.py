"""Test that large files are read in byte ranges and written in parts, with the same results as small files."""

import json
import os
import subprocess
import sys
import weakref
from pathlib import Path
from random import Random

import pytest

import bestiary
from bestiary.operators.evolution import infer_schema
from bestiary.sources.filesystem import Folder
from bestiary.sources.table import Table
from bestiary.streaming.ingest import LandingIngest
from tests.builders import records, rows

CONVERT_SCRIPT = """
import sys
from bestiary.jobs.load import files_to_table
from bestiary.session import open_session
settings = {"spark.driver.memory": "500m", "spark.sql.shuffle.partitions": "2", "spark.checkpoint.dir": "scratch"}
files_to_table(open_session("convert", "local[2]", settings), *sys.argv[1:])
"""


def adversarial_json_values(rng: Random, depth: int = 0) -> object:
    """Generate a random JSON value whose strings contain JSON delimiters and escape characters."""
    text = "".join(rng.choices('\\\\\\"",[]{}: é', k=rng.randrange(9)))
    children = [
        adversarial_json_values(rng, depth + 1)
        for _ in range(rng.randrange(4) if depth < 3 else 0)
    ]
    return rng.choice(
        [text, children, {"id": rng.randrange(99), text: children}, {"id": None}]
    )


def test_converts_file_larger_than_heap(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    with open(tmp_path / "landing" / "1_1.json", "w") as file:
        for id in range(30_000):
            file.write(f'{"," if id else "["}{{"id":{id},"name":"{"x" * 20_000}"}}')
        file.write("]")
    env = {**os.environ, "PYTHONPATH": str(Path(bestiary.__file__).parents[1])}
    subprocess.run(
        [sys.executable, "-c", CONVERT_SCRIPT, "landing", "table"],
        cwd=tmp_path,
        env=env,
        check=True,
    )
    converted_df = Table(spark, tmp_path / "table").read()
    metrics = converted_df.selectExpr(
        "count(*)", "count(DISTINCT id)", "min(length(name))"
    ).first()
    assert metrics == (30_000, 30_000, 20_000)
    assert len(converted_df.inputFiles()) > 8


@pytest.fixture(params=["copying", "concatenating"])
def file_system(request, spark, tmp_path, monkeypatch):
    """Run on both the default local file system (no concat support) and the raw one (concat, but no checksums)."""
    if request.param == "concatenating":
        monkeypatch.setattr(
            Folder, "_system", Folder(spark, tmp_path)._system.getRawFileSystem()
        )
    assert Folder(spark, tmp_path).can_concatenate() == (
        request.param == "concatenating"
    )
