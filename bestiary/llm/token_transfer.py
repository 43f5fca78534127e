"""Transfer per-token values, such as log-probabilities or loss masks, across the `groups` of `alignment.align_tokens`.

All functions build column expressions that run in time linear in the number of tokens. `source` is the side the
values belong to, `a` or `b`, and the result has one value per token of the other side. The result is empty for a
text without tokens, and null if the number of values does not match the number of `source` tokens.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPPOSITE_SIDE = {"a": "b", "b": "a"}


def token_groups(groups: Column | str = "groups") -> Column:
    """Parse the alignment groups into an array of structs holding the token ids of sides `a` and `b`."""

    def parse_group(group: Column) -> Column:
        a, b = (
            F.split(F.substring_index(group, "|", end), ",").cast("array<int>")
            for end in (1, -1)
        )
        return F.struct(a.alias("a"), b.alias("b"))

    return F.transform(F.regexp_extract_all(groups, F.lit("[^;]+"), 0), parse_group)


def transfer_scores(
    scores: Column | str, source: str = "a", groups: Column | str = "groups"
) -> Column:
    """Distribute each group's total score evenly over its target tokens, preserving the group total.

    A null score makes its whole group null.
    """

    def distribute_evenly(
        values: Column, start: Column, n_source: Column, n_target: Column
    ) -> Column:
        indices = F.sequence(start, start + n_source - 1)
        return (
            F.aggregate(
                indices, F.lit(0.0), lambda acc, index: acc + F.get(values, index)
            )
            / n_target
        )

    return _transfer_values(scores, source, groups, distribute_evenly)


def transfer_labels(
    labels: Column | str, source: str = "a", groups: Column | str = "groups"
) -> Column:
    """Assign each target token the label of the first source token in its group. Labels may be of any type."""
    return _transfer_values(
        labels, source, groups, lambda values, start, *_: F.get(values, start)
    )


def _transfer_values(
    values: Column | str,
    source: str,
    groups: Column | str,
    aggregate_group: Callable[..., Column],
) -> Column:
    target = _OPPOSITE_SIDE[source]

    def mark_group_start(group: Column) -> Column:
        """Attach the group's sizes to its first source token, whose index in the text is that of the group's first value."""
        sizes = F.struct(
            F.size(group[source]).alias("n_source"),
            F.size(group[target]).alias("n_target"),
        )
        return F.transform(group[source], lambda _, index: F.when(index == 0, sizes))

    def map_to_target(source_values: Column, group_markers: Column) -> Column:
        def repeat_group_value(sizes: Column, start: Column) -> Column:
            value = aggregate_group(
                source_values, start, sizes["n_source"], sizes["n_target"]
            )
            return F.array_repeat(
                F.when(sizes.isNotNull(), value),
                F.coalesce(sizes["n_target"], F.lit(0)),
            )

        return F.when(
            F.array_size(source_values) == F.array_size(group_markers),
            F.flatten(F.transform(group_markers, repeat_group_value)),
        )

    # Bind both arrays to lambda arguments so that they are evaluated once per text rather than once per token.
    return F.zip_with(
        F.array(values),
        F.array(F.flatten(F.transform(token_groups(groups), mark_group_start))),
        map_to_target,
    )[0]
