"""Suggest corrections for unknown creature names using an equi-join on single-edit patterns.

Each known name is indexed by itself and by every pattern with one character replaced by a wildcard. A
requested name looks up the patterns within one edit of it. Each pattern keeps only its best known name,
so there are no pairwise comparisons and the cost scales with the total length of the names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bestiary.functions.documents import loose_name
from bestiary.operators.skew import salted_join


def suggest_corrections(names: DataFrame, creatures: DataFrame) -> DataFrame:
    """Return a `suggestion` and its `id` for each distinct `name` that is not a known display name.

    Matching ignores case and padding, and allows `edits` of at most 1: a substitution, deletion, insertion
    or adjacent transposition. Candidates are ranked by fewest edits, then lowest id. All three columns are
    null if there is no match. Other columns of `names` are preserved.
    """
    known_names = (
        creatures.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.min("id").alias("id"))
    )
    unknown_names = names.where(F.col("name").isNotNull()).join(
        known_names, "name", "left_anti"
    )

    # A pattern is hashed as the strings before and after its wildcard, and a full name as a single string.
    prefix = F.left(F.col("loose"), F.col("at"))
    suffix = _suffix_from(1)
    at_end = suffix == ""
    exact_or_wildcard_key = F.when(at_end, F.xxhash64("loose")).otherwise(
        F.xxhash64(prefix, _suffix_from(2))
    )
    insertion_key = F.xxhash64(prefix, suffix)
    deletion_key = F.xxhash64(F.concat(prefix, _suffix_from(2)))
    transposition_key = F.xxhash64(
        F.concat(prefix, F.reverse(F.left(suffix, F.lit(2))), _suffix_from(3))
    )

    pattern_index = (
        _explode_edit_positions(known_names)
        .groupBy(exact_or_wildcard_key.alias("key"))
        .agg(F.min("id").alias("id"))
    )
    edit_keys = F.posexplode(
        F.array(exact_or_wildcard_key, insertion_key, deletion_key, transposition_key)
    ).alias("slip", "key")
    candidates = _explode_edit_positions(unknown_names).select(
        "name", at_end.alias("at_end"), edit_keys
    )
    is_exact_match = F.col("at_end") & (F.col("slip") == 0)
    # Force a sort-merge join: Spark's size estimates ignore the explode, so it might broadcast a large side.
    best_matches = (
        candidates.hint("merge")
        .join(pattern_index, "key")
        .groupBy("name")
        .agg(
            F.min(F.when(is_exact_match, F.col("id"))).alias("same"),
            F.min("id").alias("near"),
        )
        .select(
            "name",
            F.coalesce("same", "near").alias("id"),
            F.col("same").isNull().cast("int").alias("edits"),
        )
    )
    suggestions = salted_join(
        best_matches,
        known_names.withColumnRenamed("name", "suggestion"),
        ["id"],
        ["name"],
    )
    return unknown_names.join(suggestions, "name", "left").select(
        *names.columns, "suggestion", "id", "edits"
    )


def _explode_edit_positions(names: DataFrame) -> DataFrame:
    """Return one row per zero-based edit position (`at`) in the normalized name (`loose`), including its end."""
    normalized = names.withColumn("loose", loose_name())
    return normalized.withColumn(
        "at", F.explode(F.sequence(F.lit(0), F.length("loose")))
    )


def _suffix_from(offset: int) -> Column:
    """Return the suffix of the normalized name starting at one-based position `at` + `offset`."""
    return F.substr(F.col("loose"), F.col("at") + offset)
