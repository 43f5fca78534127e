"""Delta-encode a history as base documents plus patches, and decode it again.

A patch has a `path` (a JSON Pointer), an `action`, and the new `value` as JSON text. `add` and `remove` apply to
indexes present in only one of two arrays; `replace` applies to a changed scalar or a value that is null on one
side. Records can be heavily skewed by id, so both encoding and decoding work on range-partitioned chunks.
"""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from bestiary.functions.fingerprint import JSON_OPTIONS, content_digest
from bestiary.functions.pointers import patched, pointer_step
from bestiary.functions.quoting import string_literal_sql, quoted
from bestiary.model import METADATA_COLUMNS, FETCH_ORDER
from bestiary.operators.history import has_id
from bestiary.operators.ordered import CHUNK_COLUMN, assign_range_chunks, prefix_scan
from bestiary.operators.sieve import KeyPrefilter, join_and_deduplicate
from bestiary.sources.workspace import materialize

_JSON_OPTIONS_WITH_NULLS = {**JSON_OPTIONS, "ignoreNullFields": "false"}


def diff_structs(old: str, new: str, data_type: StructType) -> Column:
    """Return the patches that turn struct column `old` into `new`, which must have the same type.

    Paths nested under a patched path get no patches of their own.
    """
    return F.expr(_build_diff_sql(quoted(old), quoted(new), data_type, "''", 0))


def encode_as_patches(
    records: DataFrame, chunks: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return each id's first record in full, and its later records as metadata plus `patches`, which may be empty.

    Changes are detected from hashes alone. Only the documents on either side of a change are diffed.
    """
    records_with_id = records.where(has_id())
    content_schema = _get_content_schema(records)
    metadata_columns = [name for name in records.columns if name in METADATA_COLUMNS]
    digests = records_with_id.select(
        *metadata_columns, content_digest(records).alias("digest")
    ).distinct()
    scanned = prefix_scan(
        assign_range_chunks(digests, ["id", *FETCH_ORDER], chunks),
        ["id"],
        FETCH_ORDER,
        ["record_id", "digest"],
    )
    changed_from = F.when(
        F.col("previous.digest") != F.col("digest"), F.col("previous.record_id")
    )
    transitions = scanned.select(
        *metadata_columns,
        F.col("previous").isNull().alias("first"),
        changed_from.alias("changed_from"),
    )
    transitions = materialize(transitions, "patch-steps")

    is_changed = F.col("changed_from").isNotNull()
    required_ids = transitions.where(F.col("first") | is_changed).select(
        F.explode(F.array("record_id", "changed_from"))
    )
    documents = records_with_id.select(
        "record_id", F.struct(*map(quoted, content_schema.names)).alias("new")
    )
    documents = materialize(
        KeyPrefilter(required_ids.toDF("record_id"), ["record_id"]).passed(documents),
        "patch-documents",
    )

    base_records = join_and_deduplicate(
        documents, transitions.where("first"), "record_id"
    ).select(*metadata_columns, "new.*")
    new_documents = join_and_deduplicate(
        documents, transitions.where(is_changed), "record_id"
    )
    old_documents = KeyPrefilter(
        transitions.where(is_changed), ["changed_from"]
    ).passed(documents.toDF("changed_from", "old"))
    pairs = new_documents.join(
        old_documents.dropDuplicates(["changed_from"]), "changed_from"
    )
    deltas = pairs.select(
        *metadata_columns, diff_structs("old", "new", content_schema).alias("patches")
    )
    empty_deltas = transitions.where(~F.col("first") & ~is_changed).select(
        *metadata_columns, F.array()
    )
    return base_records.select(*map(quoted, records.columns)), deltas.union(
        empty_deltas
    )


def restored(
    base_records: DataFrame, deltas: DataFrame, chunks: int | None = None
) -> DataFrame:
    """Reconstruct the full records from the two tables returned by `encode_as_patches`.

    When an id continues into another chunk, its patches in the current chunk are compacted to the last one per path.
    Applying those yields each chunk's starting document, so the chunks can then be replayed in parallel.
    """
    content_schema = _get_content_schema(base_records)
    chunked_deltas = assign_range_chunks(deltas, ["id", *FETCH_ORDER], chunks)
    next_chunk = F.lead(CHUNK_COLUMN).over(
        Window.partitionBy("id").orderBy(CHUNK_COLUMN)
    )
    id_chunks = materialize(
        chunked_deltas.select("id", CHUNK_COLUMN)
        .distinct()
        .withColumn("following", next_chunk),
        "patch-chunks",
    )
    net_patches = (
        chunked_deltas.join(
            id_chunks.where(F.col("following").isNotNull()), ["id", CHUNK_COLUMN]
        )
        .select(
            "id",
            F.col("following").alias(CHUNK_COLUMN),
            *FETCH_ORDER,
            F.posexplode("patches").alias("place", "patch"),
        )
        .groupBy("id", CHUNK_COLUMN, "patch.path")
        .agg(F.max(F.struct(*FETCH_ORDER, "place", "patch")).alias("last"))
        .groupBy("id", CHUNK_COLUMN)
        .agg(F.sort_array(F.collect_list("last"))["patch"].alias("patches"))
    )
    base_json = base_records.select(
        "id",
        F.to_json(F.struct(*map(quoted, content_schema.names)), JSON_OPTIONS).alias(
            "text"
        ),
    )
    chunk_starts = _replay_patches(
        base_json,
        id_chunks.select("id", CHUNK_COLUMN).join(
            net_patches, ["id", CHUNK_COLUMN], "left"
        ),
        ["id"],
        [CHUNK_COLUMN],
    )
    replayed = _replay_patches(
        chunk_starts, chunked_deltas, ["id", CHUNK_COLUMN], FETCH_ORDER
    )
    metadata_columns = [name for name in deltas.columns if name in METADATA_COLUMNS]
    parsed = F.from_json("text", content_schema, {**JSON_OPTIONS, "mode": "FAILFAST"})
    return base_records.unionByName(
        replayed.select(*metadata_columns, F.inline(F.array(parsed)))
    )


def _get_content_schema(records: DataFrame) -> StructType:
    return StructType(
        [field for field in records.schema if field.name not in METADATA_COLUMNS]
    )


def _replay_patches(
    base_json: DataFrame,
    deltas: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Apply each key's deltas in order to its document in `base_json`, replacing `patches` with the resulting `text`."""
    sorted_rows = (
        deltas.unionByName(base_json, allowMissingColumns=True)
        .repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
    )

    def replay_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = None
        # A tiny delta can expand into a large document, so process small slices to limit memory use.
        for batch_slice in (
            batch.slice(offset, 256)
            for batch in batches
            for offset in range(0, batch.num_rows, 256)
        ):
            texts = []
            for base_text, patches in zip(
                batch_slice["text"].to_pylist(), batch_slice["patches"].to_pylist()
            ):
                text = (
                    patched(
                        text, ((patch["path"], patch["value"]) for patch in patches)
                    )
                    if patches
                    else base_text or text
                )
                texts.append(text)
            output_batch = batch_slice.drop_columns(["patches", "text"]).append_column(
                "text", pa.array(texts, pa.string())
            )
            yield output_batch.filter(batch_slice["text"].is_null())

    return sorted_rows.mapInArrow(replay_partition, sorted_rows.drop("patches").schema)


def _build_diff_sql(
    old: str, new: str, data_type: DataType, path: str, depth: int
) -> str:
    equals_sql = (
        f"{old} <=> {new}"
        if _is_comparable(data_type)
        else f"{_build_json_sql(old)} = {_build_json_sql(new)}"
    )
    replace_sql = diff_sql = _build_patch_sql(path, "replace", _build_json_sql(new))
    if isinstance(data_type, StructType):
        field_diffs = []
        for field in data_type:
            field_refs = (f"{side}.{quoted(field.name)}" for side in (old, new))
            field_diffs.append(
                _build_diff_sql(
                    *field_refs,
                    field.dataType,
                    f"{path} || {string_literal_sql(pointer_step(field.name))}",
                    depth,
                )
            )
        diff_sql = f"concat({', '.join(field_diffs)})"
    elif isinstance(data_type, ArrayType):
        index = f"place{depth}"
        element_path = f"{path} || '/' || {index}"
        diff_sql = f"""flatten(transform(sequence(0, greatest(size({old}), size({new})) - 1), {index} -> CASE
            WHEN {index} >= size({old}) THEN {_build_patch_sql(element_path, 'add', _build_json_sql(f'{new}[{index}]'))}
            WHEN {index} >= size({new}) THEN {_build_patch_sql(element_path, 'remove', 'string(NULL)')}
            ELSE {_build_diff_sql(f'{old}[{index}]', f'{new}[{index}]', data_type.elementType, element_path, depth + 1)} END))"""
    return f"CASE WHEN {equals_sql} THEN array() WHEN {old} IS NULL OR {new} IS NULL THEN {replace_sql} ELSE {diff_sql} END"


def _build_patch_sql(path: str, action: str, value: str) -> str:
    return (
        f"array(named_struct('path', {path}, 'action', '{action}', 'value', {value}))"
    )


def _build_json_sql(value: str) -> str:
    """Build SQL that serializes any value to JSON.

    `to_json` rejects scalars, so the value is wrapped in an array and the outer brackets are stripped.
    """
    options = ", ".join(
        string_literal_sql(text)
        for option in _JSON_OPTIONS_WITH_NULLS.items()
        for text in option
    )
    return rf"regexp_replace(to_json(array({value}), map({options})), r'\A\[|\]\z', '')"


def _is_comparable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_comparable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_comparable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))
