"""Document fingerprints as bottom-k sketches: the k smallest hashes of a text's word shingles.

A sketch is an `array<long>` in ascending order. Merging sketches gives the sketch of their union, so the parts
of a book or the pages of a site can be sketched independently. Merging and estimation are SQL expressions.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bestiary.llm.arrays import counts_to_offsets, to_list_array, ranges
from bestiary.llm.frames import apply_text_kernel, unique_column_name
from bestiary.llm.shingles import SHINGLE_WORDS, shingle_sets

# Standard error is at most 0.5 / sqrt(k) for Jaccard similarity, and about 1 / sqrt(k) (relative) for distinct counts.
SKETCH_SIZE = 128
_FAN_IN = 64


def sketch(
    text: Column | str, k: int = SKETCH_SIZE, shingle_size: int = SHINGLE_WORDS
) -> Column:
    """Compute a deterministic sketch of the full text, ignoring case and whitespace differences.

    Null text or text with no words gives an empty sketch. Text with fewer than `shingle_size` words gives one hash.
    """

    def kernel(texts: pa.Array) -> pa.Array:
        hashes, counts = shingle_sets(texts, shingle_size)
        sketch_sizes = np.minimum(counts, k)
        return to_list_array(
            hashes[ranges(counts_to_offsets(counts)[:-1], sketch_sizes)], sketch_sizes
        )

    return apply_text_kernel(kernel, "array<long>", text)


def fingerprint_documents(documents: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """Add a `sketch` column computed from `text`, overwriting any existing one.

    Duplicate rows and other columns are preserved. Empty input gives empty output.
    """
    return documents.withColumn("sketch", sketch("text", k))


def merge_sketches(sketches: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge an array of sketches into the sketch of their union. Shingles spanning two parts are not included."""
    return F.slice(F.sort_array(F.array_distinct(F.flatten(sketches))), 1, k)


def merge_sketches_by_key(
    df: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE, levels: int = 4
) -> DataFrame:
    """Return one merged `sketch` per key. Null keys are grouped normally, and null sketches are treated as empty.

    Uses a tree aggregation of depth `levels` with a fan-in of about 64, so a skewed key (say, a third of all
    rows) is not collected in a single task. Four levels are enough for a billion rows per key.
    """
    bucket_col = unique_column_name(df.select(*keys), "branch")
    merged = df.select(
        *keys,
        "sketch",
        F.pmod(F.xxhash64("sketch"), F.lit(_FAN_IN**levels)).alias(bucket_col)
    )
    for _ in range(levels + 1):
        merged = merged.groupBy(*keys, bucket_col).agg(
            merge_sketches(F.collect_set("sketch"), k).alias("sketch")
        )
        merged = merged.withColumn(bucket_col, F.floor(F.col(bucket_col) / _FAN_IN))
    return merged.drop(bucket_col)


def estimate_jaccard(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate Jaccard similarity. The result is exact if the union has at most k shingles, and 1 if it is empty."""
    union = merge_sketches(F.array(a, b), k)
    intersection_size = F.size(F.array_intersect(F.array_intersect(a, b), union))
    return F.coalesce(F.try_divide(intersection_size, F.size(union)), F.lit(1.0))


def estimate_containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of `a`'s shingles that are also in `b`, using only hashes in the range `b` covers.

    Returns 1 if `a` is empty, and null if `b`'s set is so much larger that its k-th hash is below all of `a`'s.
    """
    comparable_hashes = F.filter(
        a, lambda value: (F.size(b) < k) | (value <= F.try_element_at(b, F.lit(k)))
    )
    return F.when(F.size(a) == 0, 1.0).otherwise(
        F.try_divide(F.size(F.array_intersect(a, b)), F.size(comparable_hashes))
    )


def estimate_distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the distinct shingle count from a sketch's k-th smallest hash. Counts below k are exact."""
    hash_space_fraction = F.try_element_at(hashes, F.lit(k)) / float(1 << 64) + 0.5
    return F.when(F.size(hashes) < k, F.size(hashes)).otherwise(
        (k - 1) / hash_space_fraction
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a lowercase hex string with 16 digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )
