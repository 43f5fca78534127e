"""Per-document column expressions for the clean table and the dashboard."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from bestiary.model import STAT_NAMES

# Source heights are in decimetres and weights in hectograms; dividing by 10 gives metres and kilograms.
UNIT_DIVISOR = 10
BMI_DECIMALS = 2

MISSING_TYPE_LABEL = "(none)"

_MAX_DIRECT_LOOKUPS = 4


def format_display_name(name: Column | str = "name") -> Column:
    """Title-case a name for the dashboard. Only spaces separate words: 'AB-CD ef' becomes 'Ab-cd Ef'."""
    return F.initcap(name)


def loose_name() -> Column:
    """Normalise the name by lowercasing and trimming it."""
    return F.trim(F.lower("name"))


def sprite() -> Column:
    """Return the URL of the front sprite image."""
    return F.col("sprites.front_default")


def to_metric_units(col_name: str) -> Column:
    """Convert a raw height or weight to metres or kilograms."""
    return F.col(col_name) / UNIT_DIVISOR


def exact_bmi(weight: Column, height: Column) -> Column:
    """Compute the unrounded BMI (weight / height squared), or null if the height is zero."""
    return F.try_divide(weight.cast("double"), F.pow(height, 2))


def bmi(weight: Column, height: Column) -> Column:
    """Compute the BMI for display, rounding half away from zero."""
    return F.round(exact_bmi(weight, height), BMI_DECIMALS)


def sorted_distinct_strings(values: Column | str) -> Column:
    """Deduplicate a string array, drop nulls and sort by code point. A null array becomes empty."""
    return F.sort_array(
        F.array_except(F.coalesce(values, F.array()), F.array(F.lit(None)))
    )


def game_names() -> Column:
    """Return the sorted, distinct names of the games a document appears in."""
    return sorted_distinct_strings("game_indices.version.name")


def move_names() -> Column:
    """Return a document's sorted, distinct move names."""
    return sorted_distinct_strings("moves.move.name")


def type_entries() -> Column:
    """Return a document's types as unordered (slot, name) structs, dropping those with a null slot or name."""
    return F.expr("""filter(
               coalesce(transform(types, entry -> struct(entry.slot AS slot, entry.type.name AS name)), array()),
               entry -> entry.slot IS NOT NULL AND entry.name IS NOT NULL)""")


def build_slot_map(entries: Column) -> Column:
    """Build a map from (slot, name) structs, ordered by slot. Duplicate slots keep the name that sorts first."""

    def append_if_new_slot(acc: Column, entry: Column) -> Column:
        is_duplicate = F.try_element_at(acc, F.lit(-1))["slot"] == entry["slot"]
        return F.when(is_duplicate, acc).otherwise(F.concat(acc, F.array(entry)))

    empty_array = F.array().cast("array<struct<slot:bigint,name:string>>")
    return F.map_from_entries(
        F.aggregate(F.sort_array(entries), empty_array, append_if_new_slot)
    )


def type_slots() -> Column:
    """Return a document's types as a map from slot to name."""
    return build_slot_map(type_entries())


def primary_type() -> Column:
    """Return the type name in a document's lowest slot, or null if it has no valid type."""
    return F.array_min(type_entries())["name"]


def ordered_types(slots: Column | str = "type_slots") -> Column:
    """Return the type names in the two lowest slots of a slot map, padded with nulls to length two."""
    names = F.sort_array(F.map_entries(slots))["value"]
    return F.slice(
        F.concat(F.coalesce(names, F.array()), F.array(F.lit(None), F.lit(None))), 1, 2
    )


def format_slots(slots: Column | str = "type_slots") -> Column:
    """Format a slot map as a string, such as '1:brine,2:shale'."""
    entries = F.sort_array(F.map_entries(slots))
    return join_with_commas(
        F.transform(
            entries, lambda entry: F.concat_ws(":", entry["key"], entry["value"])
        )
    )


def join_with_commas(values: Column | str) -> Column:
    """Join an array into a comma-separated string. Assumes game, type and field names contain no commas."""
    return F.array_join(values, ",")


def is_non_empty(col_name: str) -> Column:
    """Check whether an array is neither null nor empty."""
    return F.coalesce(F.array_size(col_name), F.lit(0)) > 0


def contains_all(values: Column | str, required: Column | str) -> Column:
    """Check whether an array contains every element of `required`, which must not contain nulls.

    An empty `required` matches even a null array. `array_except` builds a hash table per row,
    so the first few elements are checked with `array_contains` instead.
    """
    array_col = F.coalesce(values, F.array())
    num_required = F.array_size(required)
    head_checks = [
        (num_required <= i) | F.array_contains(array_col, F.get(required, i))
        for i in range(_MAX_DIRECT_LOOKUPS)
    ]
    tail_check = (num_required <= _MAX_DIRECT_LOOKUPS) | (
        F.array_size(F.array_except(required, array_col)) == 0
    )
    return F.coalesce(reduce(and_, [*head_checks, tail_check]), F.lit(False))


def stat_columns() -> list[Column]:
    """Return one column per stat, holding the document's maximum `base_stat` for that stat."""
    return [
        F.expr(
            f"array_max(filter(stats, entry -> entry.stat.name = '{name}').base_stat)"
        ).alias(name)
        for name in STAT_NAMES
    ]


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of the conditions that are true for a row."""
    return F.array_except(
        F.array(*(F.when(cond, name) for name, cond in conditions.items())),
        F.array(F.lit(None)),
    )
