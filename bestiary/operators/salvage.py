"""Recover complete elements from truncated or corrupt JSON arrays.

The recovered array is the longest prefix of a file that becomes a valid array when a closing bracket is appended.
Partial elements are never repaired. This module is pickled by value and shipped with each task, so the parser
must not depend on other modules in the package.
"""

import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.operators import landing
from bestiary.operators.skew import salted_join

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WHITESPACE_PATTERN = re.compile(r"[ \t\r\n]*")


def find_last_complete_element_end(content: bytes, start_delimiter: str = "[") -> int:
    """Return the end offset of the last complete array element after `start_delimiter`, or 0 if there is none."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    # Validate values without building them. Latin-1 maps each byte to one character and preserves JSON syntax.
    parser = json.JSONDecoder(
        parse_int=len,
        parse_float=len,
        parse_constant=reject_constant,
        object_pairs_hook=len,
    )
    text = content.decode("latin-1")
    end = 0
    pos = _WHITESPACE_PATTERN.match(text).end()
    delimiter = start_delimiter
    while text.startswith(delimiter, pos):
        try:
            _, pos = parser.raw_decode(
                text, _WHITESPACE_PATTERN.match(text, pos + 1).end()
            )
        except (ValueError, RecursionError):
            break
        end = pos = _WHITESPACE_PATTERN.match(text, pos).end()
        delimiter = ","
    return end


def recover(parts: DataFrame) -> DataFrame:
    """Split the `bytes` of each corrupt file part (see `JsonFiles.damaged`) after its last complete element.

    `content` is a valid JSON array of the complete elements, or null if there are none. `rest` holds the
    remaining bytes, starting at offset `rest_start`.
    """

    def find_end_offsets(contents: pa.Array, start_delimiters: pa.Array) -> pa.Array:
        pairs = zip(contents, start_delimiters.to_pylist())
        return pa.array(
            [
                find_last_complete_element_end(content.as_py() or b"", delimiter)
                for content, delimiter in pairs
            ],
            pa.int32(),
        )

    is_continuation = F.col("start") > 0
    end = F.col("_end")
    bytes_to_parse = F.when(F.col("first_position").isNotNull(), F.col("bytes"))
    with_end_offsets = parts.withColumn(
        "_end",
        F.arrow_udf(find_end_offsets, "int")(
            bytes_to_parse, F.when(is_continuation, ",").otherwise("[")
        ),
    )
    prefix = F.substring("bytes", F.lit(1), end)
    array_prefix = F.when(is_continuation, F.overlay(prefix, F.lit(b"["), 1)).otherwise(
        prefix
    )
    output_columns = {
        "content": F.when(end > 0, F.concat(array_prefix.cast("string"), F.lit("]"))),
        "rest_start": F.col("start") + end,
        "rest": F.substr("bytes", end + 1),
    }
    return with_end_offsets.withColumns(output_columns).drop("bytes", "_end")


def with_needed_flag(
    recovered_entries: DataFrame, valid_entries: DataFrame
) -> DataFrame:
    """Flag recovered entries as `needed` if their id is non-null and absent from their snapshot's `valid_entries`."""
    join_keys = ["snapshot_epoch", "id"]
    existing_keys = (
        valid_entries.select(*join_keys).distinct().withColumn("_held", F.lit(True))
    )
    joined = salted_join(
        recovered_entries, existing_keys, join_keys, landing.FILE_ORDER, "left"
    )
    return joined.withColumn(
        "needed", F.col("id").isNotNull() & F.col("_held").isNull()
    ).drop("_held")
