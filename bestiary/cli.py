"""The command line: `python -m bestiary <command>`, or the same through spark-submit."""

import argparse
import json
import sys
from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.jobs import clean, harvest, inspection, load, recovery, rescue
from bestiary.jobs.dashboard import Dashboard
from bestiary.jobs.patched_history import PatchedHistory
from bestiary.jobs.star_schema import StarSchema
from bestiary.model import DOCUMENT_SCHEMA, drop_metadata_fields
from bestiary.operators import history
from bestiary.operators.evolution import SchemaMismatch, extended
from bestiary.plans import get_all_plans
from bestiary.session import open_session
from bestiary.sources.fetcher import Fetcher
from bestiary.sources.landing import read_files, read_json
from bestiary.sources.service import LiveService
from bestiary.sources.snapshots import SnapshotFolder
from bestiary.sources.stored import StoredTable
from bestiary.sources.table import Table, read_table
from bestiary.streaming.clean import refresh_clean
from bestiary.streaming.ingest import LandingIngest, ingest_json


def _harvest(spark: SparkSession, args: argparse.Namespace) -> object:
    service = LiveService(
        args.base_url, args.concurrency, Fetcher(args.timeout, args.tries), args.rate
    )
    ranges = harvest.id_range(spark, args.first, args.last, args.epoch)
    answers = harvest.harvest(spark, service, args.snapshots, ranges)
    if args.single_file:
        harvest.export_snapshot(
            SnapshotFolder(spark, args.snapshots),
            ranges.first().snapshot_epoch,
            args.single_file,
        )
    return answers.groupBy("snapshot_epoch", "status", "verdict").agg(
        F.count("*").alias("ids")
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> object:
    snapshots = SnapshotFolder(spark, args.snapshots)
    epochs = snapshots.epochs() if args.all else [snapshots.newest()]
    writes = load.load_snapshots(
        snapshots, StoredTable(spark, args.stored), epochs, evolve=not args.fixed_schema
    )
    return [
        {"epoch": epoch, "version": write.version}
        for epoch, write in zip(epochs, writes)
    ]


def _load_landing(spark: SparkSession, args: argparse.Namespace) -> object:
    if args.all:
        loaded, overtaken = load.load_landed_snapshots(
            spark, args.landing, args.stored, evolve=not args.fixed_schema
        )
        return {"loaded": [one._asdict() for one in loaded], "overtaken": overtaken}
    return load.load_latest_snapshot(
        spark, args.landing, args.stored, evolve=not args.fixed_schema
    )._asdict()


def _catalog(spark: SparkSession, args: argparse.Namespace) -> object:
    return inspection.catalog(spark, args.landing).orderBy(F.desc("snapshot_epoch"))


def _drift(spark: SparkSession, args: argparse.Namespace) -> object:
    changed = inspection.schema_drift(spark, args.landing).where(
        F.col("status").isin("added", "dropped")
    )
    return changed.orderBy(F.desc("snapshot_epoch"), "field")


def _infer_schema(spark: SparkSession, args: argparse.Namespace) -> object:
    return inspection.save_schema(spark, args.landing, args.schemas).jsonValue()


def _trace(spark: SparkSession, args: argparse.Namespace) -> object:
    rows = StoredTable(spark, args.stored).traced().where(F.col("id").isin(args.ids))
    return rows.select(
        "id", "_commit_version", "commit_dt", "_file_name", "_position"
    ).orderBy("id")


def _load_json(spark: SparkSession, args: argparse.Namespace) -> object:
    if args.newest:
        loads = [
            load.load_newest_harvest(spark, folder, args.stored, evolve=args.evolve)
            for folder in args.files
        ]
        return {"version": loads[-1].version}
    write = load.load_json(
        spark, args.files, args.stored, evolve=args.evolve, multi_line=args.multi_line
    )
    return {"version": write.version}


def _convert(spark: SparkSession, args: argparse.Namespace) -> object:
    return {
        "columns": load.files_to_table(spark, args.landing, args.table).schema().names
    }


def _load_typed(spark: SparkSession, args: argparse.Namespace) -> object:
    texts = read_files(spark, args.landing).withColumnRenamed("file_name", "source")
    table = rescue.load_losslessly(
        texts, drop_metadata_fields(read_table(spark, args.like).schema), args.table
    )
    return (
        table.read()
        .select(F.inline(rescue.RESCUED))
        .groupBy("path", "reason")
        .count()
        .orderBy(F.desc("count"))
    )


def _load_star(spark: SparkSession, args: argparse.Namespace) -> object:
    star = StarSchema(spark, args.star)
    records = read_table(spark, args.history)
    return [
        {"epoch": epoch, "version": star.load_harvest(records, epoch)}
        for epoch in history.collect_harvest_epochs(records)
    ]


def _salvage(spark: SparkSession, args: argparse.Namespace) -> object:
    documents = recovery.salvage_files(spark, args.landing, args.destination).documents
    return documents.groupBy("file_name").agg(
        F.count("*").alias("documents"), F.count_if("needed").alias("needed")
    )


def _repair_feed(spark: SparkSession, args: argparse.Namespace) -> object:
    repaired = recovery.repair_feed(
        read_table(spark, args.base), read_table(spark, args.export), args.destination
    )
    return dict(repaired.changes.groupBy("_repair").count().collect())


def _versions(spark: SparkSession, args: argparse.Namespace) -> object:
    return {
        "version": Table(spark, args.versions)
        .replace(history.versions(read_table(spark, args.history)))
        .version
    }


def _backfill(spark: SparkSession, args: argparse.Namespace) -> object:
    return recovery.backfill_versions(
        args.versions, args.history, read_table(spark, args.late)
    )


def _to_patches(spark: SparkSession, args: argparse.Namespace) -> object:
    stored = PatchedHistory(spark, args.patched).create(read_table(spark, args.history))
    return {"patches": stored.patches().agg(F.sum(F.size("patches"))).first()[0] or 0}


def _from_patches(spark: SparkSession, args: argparse.Namespace) -> object:
    return {
        "version": Table(spark, args.history)
        .create(PatchedHistory(spark, args.patched).restore())
        .version
    }


def _ingest(spark: SparkSession, args: argparse.Namespace) -> object:
    schema = DOCUMENT_SCHEMA
    if args.schema_from:
        schema = extended(schema, read_json(spark, args.schema_from).schema)
    return asdict(
        ingest_json(spark, args.source, schema, args.history, args.checkpoint)
    )


def _ingest_landing(spark: SparkSession, args: argparse.Namespace) -> object:
    job = LandingIngest(spark, args.landing, args.destination)
    return asdict(job.run_widening() if args.widen else job.run())


def _clean(spark: SparkSession, args: argparse.Namespace) -> object:
    return {
        "version": clean.rebuild_clean(
            spark, args.source, args.clean, pool=args.pool
        ).next_version()
        - 1
    }


def _refresh(spark: SparkSession, args: argparse.Namespace) -> object:
    return asdict(refresh_clean(spark, args.stored, args.clean, mirror=args.mirror))


def _games(spark: SparkSession, args: argparse.Namespace) -> object:
    return Dashboard(spark, args.clean).games().orderBy("game_name")


def _names(spark: SparkSession, args: argparse.Namespace) -> object:
    return Dashboard(spark, args.clean).names(args.game).orderBy("name")


def _lookup(spark: SparkSession, args: argparse.Namespace) -> object:
    card = Dashboard(spark, args.clean).card(args.name, args.game)
    return card and card.asDict()


def _suggest(spark: SparkSession, args: argparse.Namespace) -> object:
    return {"suggestion": Dashboard(spark, args.clean).suggestion(args.name)}


def _history(spark: SparkSession, args: argparse.Namespace) -> object:
    return StoredTable(spark, args.stored).history().orderBy(F.desc("_commit_version"))


def _restore(spark: SparkSession, args: argparse.Namespace) -> object:
    return {
        "version": StoredTable(spark, args.stored)
        .restore(args.version, F.lit(datetime.now(UTC)))
        .version
    }


def _compact(spark: SparkSession, args: argparse.Namespace) -> object:
    table = Table(spark, args.table)
    table.compact()
    return {"version": table.next_version() - 1}


def _plan(spark: SparkSession, args: argparse.Namespace) -> object:
    report = get_all_plans()[args.name](spark, args.data_dir)
    if args.output is None:
        return report
    report.write.parquet(args.output)
    return {"output": args.output}


def build_parser() -> argparse.ArgumentParser:
    root = argparse.ArgumentParser(
        prog="bestiary", description=sys.modules[__package__].__doc__
    )
    root.add_argument(
        "--master",
        help="the Spark master; by default what spark-submit says, or local[*]",
    )
    root.add_argument(
        "--rows",
        type=int,
        default=50,
        help="how many rows of a report to print (default 50)",
    )
    commands = root.add_subparsers(required=True, metavar="command")

    def command(run, summary: str, *paths: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.strip("_").replace("_", "-"), help=summary, description=summary
        )
        sub.set_defaults(run=run)
        for path in paths:
            sub.add_argument(path)
        return sub

    sub = command(
        _harvest,
        "fetch a range of ids and save a JSON snapshot",
        "base_url",
        "snapshots",
    )
    sub.add_argument("--first", type=int, default=harvest.FIRST_ID)
    sub.add_argument("--last", type=int, default=harvest.LAST_ID)
    sub.add_argument(
        "--epoch",
        type=int,
        help="the snapshot to write or replace; by default the present time",
    )
    sub.add_argument(
        "--concurrency",
        type=int,
        default=LiveService.concurrency,
        help="open requests in all",
    )
    sub.add_argument(
        "--timeout",
        type=float,
        default=Fetcher.timeout_seconds,
        help="seconds per request",
    )
    sub.add_argument("--tries", type=int, default=Fetcher.max_tries)
    sub.add_argument(
        "--rate",
        type=float,
        help="requests a second in all; less while the service answers 429",
    )
    sub.add_argument(
        "--single-file",
        metavar="FOLDER",
        help="also save the harvest there as one <epoch>.json",
    )

    sub = command(
        _load,
        "merge the newest harvested snapshot into the stored table",
        "snapshots",
        "stored",
    )
    sub.add_argument(
        "--all",
        action="store_true",
        help="merge every snapshot that is not loaded yet, oldest first",
    )
    sub.add_argument("--fixed-schema", action="store_true", help="fail on new fields")

    sub = command(
        _load_landing,
        "merge a landing folder's newest snapshot into the stored table",
        "landing",
        "stored",
    )
    sub.add_argument(
        "--all",
        action="store_true",
        help="merge every snapshot since the last load, oldest first",
    )
    sub.add_argument(
        "--fixed-schema", action="store_true", help="fail on new or missing fields"
    )

    command(
        _catalog,
        "list a landing folder's snapshots with their size and soundness",
        "landing",
    )
    command(
        _drift,
        "show the fields that each snapshot of a landing folder adds or drops",
        "landing",
    )
    command(
        _infer_schema,
        "find and save the schema that fits a landing folder",
        "landing",
        "schemas",
    )
    sub = command(
        _trace, "show the landed file that stored rows were written from", "stored"
    )
    sub.add_argument("ids", nargs="+", type=int)

    sub = command(
        _load_json, "merge JSON files of any name into the stored table", "stored"
    )
    sub.add_argument("files", nargs="+")
    sub.add_argument(
        "--newest",
        action="store_true",
        help="given a folder of <epoch>.json files, take the newest",
    )
    sub.add_argument(
        "--evolve", action="store_true", help="accept new and missing fields"
    )
    sub.add_argument(
        "--multi-line",
        action="store_true",
        help="each file is one pretty-printed value",
    )

    command(_convert, "turn a landing folder into a new table", "landing", "table")

    sub = command(
        _load_typed,
        "append landed files under fixed types, keeping what does not fit",
        "landing",
        "table",
    )
    sub.add_argument(
        "--like",
        required=True,
        metavar="TABLE",
        help="the table whose fields and types to use",
    )
    command(
        _load_star,
        "load a history's new harvests into dimension and link tables",
        "history",
        "star",
    )

    command(
        _salvage,
        "recover the whole documents of cut-off files",
        "landing",
        "destination",
    )
    command(
        _repair_feed,
        "rebuild a sound change feed from a flawed export",
        "base",
        "export",
        "destination",
    )
    command(
        _versions,
        "rebuild the table of versions with their spans of validity",
        "history",
        "versions",
    )
    command(
        _backfill,
        "fold late records into a table of versions",
        "history",
        "versions",
        "late",
    )
    command(
        _to_patches,
        "store a history as first documents and patches",
        "history",
        "patched",
    )
    command(
        _from_patches, "restore a patched history as a new table", "patched", "history"
    )

    sub = command(
        _ingest,
        "append waiting JSON files to a history table",
        "source",
        "history",
        "checkpoint",
    )
    sub.add_argument(
        "--schema-from",
        metavar="FILES",
        help="also keep the further fields that these JSON files have",
    )

    sub = command(
        _ingest_landing,
        "stream a landing folder into history, quarantine and log",
        "landing",
        "destination",
    )
    sub.add_argument(
        "--widen", action="store_true", help="add the fields that new files bring"
    )

    sub = command(_clean, "rebuild the clean table", "source", "clean")
    sub.add_argument(
        "--pool", action="store_true", help="the source is a history table"
    )

    sub = command(
        _refresh,
        "apply the stored table's new changes to a clean table",
        "stored",
        "clean",
    )
    sub.add_argument(
        "--mirror",
        action="store_true",
        help="keep it equal to a rebuild: same units, deletes applied",
    )

    command(_games, "list the games of a clean table", "clean")
    for sub in (
        command(_names, "list the names that appear in all given games", "clean"),
        command(_lookup, "show one creature", "clean", "name"),
    ):
        sub.add_argument(
            "--game", action="append", default=[], help="may be given several times"
        )

    command(_suggest, "offer a name in place of a misspelt one", "clean", "name")

    command(_history, "show what each load did to the stored table", "stored")
    sub = command(_restore, "undo the loads after a version, by a new load", "stored")
    sub.add_argument("version", type=int)
    command(_compact, "fold a table's recent writes into one", "table")

    commands.add_parser("plans", help="list the ready-made plans").set_defaults(
        run=None
    )
    sub = command(_plan, "run a ready-made plan over a data folder")
    sub.add_argument("name", choices=sorted(get_all_plans()), metavar="name")
    sub.add_argument("data_dir")
    sub.add_argument(
        "--output",
        help="write the whole report to this new Parquet folder instead of printing",
    )
    return root


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Reports are printed as tables, and everything else as one line of JSON."""
    args = build_parser().parse_args(argv)
    if args.run is None:
        for name, plan in get_all_plans().items():
            print(f"{name}: {plan.__doc__}")
        return 0
    try:
        result = args.run(open_session(master=args.master), args)
    except (FileExistsError, FileNotFoundError, SchemaMismatch) as problem:
        print(f"bestiary: {problem}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame):
        result.show(args.rows, truncate=60)
    else:
        print(json.dumps(result, default=str, ensure_ascii=False))
    return 0
