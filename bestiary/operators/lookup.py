"""Dashboard lookups, for a single request or a whole request log.

`served` is the clean table in its serving form. Each distinct lookup key is resolved only once,
and creatures are pre-aggregated by name and game set, so a popular name costs no more than a rare one.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bestiary.functions import documents as doc
from bestiary.functions.instants import utc_date
from bestiary.operators.clean import with_type_columns
from bestiary.operators.containment import containment_join
from bestiary.operators.feed import collect_commit_micros, build_state_history
from bestiary.operators.skew import salted_join

_LOOKUP_KEY = ("name", "selection")
_MAX_TIME_INDEX = 2**31 - 1
CARD_COLUMNS = ("id", "sprite", "primary_type", "secondary_type")


def filter_by_games(served: DataFrame, games: Iterable[str]) -> DataFrame:
    """Return the creatures that appear in all of `games`, or every creature if no games are given."""
    required_games = sorted({game for game in games if game is not None})
    return (
        served.where(doc.contains_all("game_names", F.lit(required_games)))
        if required_games
        else served
    )


def get_candidate_names(served: DataFrame, games: Iterable[str]) -> DataFrame:
    """Return the picker's name options for the selected games, each with its creature count and lowest id."""
    named_creatures = filter_by_games(served, games).where(F.col("name").isNotNull())
    return named_creatures.groupBy("name").agg(
        F.count("*").alias("creature_count"), F.min("id").alias("first_id")
    )


def find_matches(served: DataFrame, games: Iterable[str], name: str) -> DataFrame:
    """Return the creatures with exactly this display name that appear in all of `games`."""
    return filter_by_games(served.where(F.col("name") == name), games)


def card(served: DataFrame, games: Iterable[str], name: str) -> DataFrame:
    """Return the match with the lowest id, with its two types as columns. Empty if nothing matches."""
    return with_type_columns(find_matches(served, games, name).orderBy("id").limit(1))


def normalize_requests(requests: DataFrame, *extra_columns: str) -> DataFrame:
    """Return distinct requests with `request_id`, `name`, the sorted games as `selection`, and `extra_columns`."""
    return requests.select(
        "request_id",
        "name",
        doc.sorted_distinct_strings("games").alias("selection"),
        *extra_columns
    ).distinct()


def answer(
    lookups: DataFrame, served: DataFrame, show: Sequence[str] = CARD_COLUMNS
) -> DataFrame:
    """Add the `matches` count and the lowest-id match's `show` columns to each row from `normalize_requests`."""
    return resolve_from_index(lookups, build_name_index(served, show))


def build_name_index(
    served: DataFrame, show: Sequence[str] = CARD_COLUMNS
) -> DataFrame:
    """Group creatures by name and game set, keeping each group's count and the card of its lowest id."""
    return (
        with_type_columns(served)
        .groupBy("name", "game_names")
        .agg(
            F.count("*").alias("matches"),
            F.min("id").alias("least"),
            F.min_by(F.struct(*show), "id").alias("card"),
        )
    )


def resolve_from_index(lookups: DataFrame, name_index: DataFrame) -> DataFrame:
    """Resolve lookups like `answer`, using an index from `build_name_index` that can be reused across batches."""
    results = (
        containment_join(lookups.select(*_LOOKUP_KEY).distinct(), name_index, ["name"])
        .groupBy(*_LOOKUP_KEY)
        .agg(F.sum("matches").alias("matches"), F.min_by("card", "least").alias("card"))
    )
    resolved = salted_join(lookups, results, _LOOKUP_KEY, ["request_id"], "left")
    return resolved.select(
        *lookups.columns, F.coalesce("matches", F.lit(0)).alias("matches"), "card.*"
    )


def resolve_requests_as_of(
    requests: DataFrame, base: DataFrame, changes: DataFrame, show: Sequence[str]
) -> DataFrame:
    """Return each request's lowest-id match in the table as of `requested_at` (a point-in-time lookup).

    The table changes only at commits, so timestamps map to a time index, `moment`: the number of commits so far.
    Each lookup key is resolved once per time index at which it was requested, so each request joins to
    at most one row, no matter how many creatures and historical states share its name.
    """
    commit_times = F.lit(collect_commit_micros(changes)).cast("array<long>")
    time_index = F.array_size(
        F.filter(
            commit_times,
            lambda commit_time: commit_time <= F.unix_micros("requested_at"),
        )
    )
    lookups = normalize_requests(requests, "requested_at").withColumn(
        "moment", time_index
    )
    lookup_keys = lookups.groupBy(*_LOOKUP_KEY).agg(
        F.collect_set("moment").alias("moments")
    )

    state_columns = [
        doc.format_display_name().alias("name"),
        doc.game_names().alias("game_names"),
        *map(F.col, show),
    ]
    start_index = F.coalesce(
        F.array_position(commit_times, F.unix_micros("valid_from")), F.lit(0)
    )
    end_index = F.coalesce(
        F.array_position(commit_times, F.unix_micros("valid_to")),
        F.lit(_MAX_TIME_INDEX),
    )
    name_index = (
        build_state_history(base, changes, state_columns)
        .withColumns({"since": start_index, "until": end_index})
        .groupBy("name", "game_names", "since", "until")
        .agg(
            F.min(
                F.struct("id", F.col("_commit_version").alias("version"), *show)
            ).alias("found")
        )
    )
    # A state valid for the entire history outranks every higher id with the same name and games, so prune those.
    always_valid_id = F.when(
        (F.col("since") == 0) & (F.col("until") == _MAX_TIME_INDEX), F.col("found.id")
    )
    candidates = name_index.withColumn(
        "bar", F.min(always_valid_id).over(Window.partitionBy("name", "game_names"))
    ).where(F.col("bar").isNull() | (F.col("found.id") <= F.col("bar")))

    valid_indexes = F.filter(
        "moments", lambda index: (F.col("since") <= index) & (index < F.col("until"))
    )
    results = (
        containment_join(lookup_keys, candidates, ["name"])
        .groupBy(*_LOOKUP_KEY, "moments", "since", "until")
        .agg(F.min("found").alias("found"))
        .withColumn("moment", F.explode(valid_indexes))
        .groupBy(*_LOOKUP_KEY, "moment")
        .agg(F.min("found").alias("found"))
    )
    resolved = salted_join(
        lookups, results, [*_LOOKUP_KEY, "moment"], ["request_id"], "left"
    )
    return resolved.select("request_id", "found.*")


def count_requests_by_name(requests: DataFrame) -> DataFrame:
    """Count the distinct `requests` for each `name`."""
    return requests.groupBy("name").agg(
        F.count_distinct("request_id").alias("requests")
    )


def get_requested_creatures(requests: DataFrame, served: DataFrame) -> DataFrame:
    """Return creatures whose name was requested, with a `requests` count and `is_first` on each name's lowest id."""
    name_stats = (
        served.groupBy("name")
        .agg(F.min("id").alias("first_id"))
        .join(count_requests_by_name(requests), "name")
    )
    return salted_join(served, name_stats, ["name"], ["id"]).withColumn(
        "is_first", F.col("id") == F.col("first_id")
    )


def count_lookup_outcomes(
    requests: DataFrame, served: DataFrame, stored_names: DataFrame
) -> DataFrame:
    """Count requests per UTC day and outcome, which is either `found` or the reason for the miss.

    `stored_names` holds the names before cleaning. Requests are pre-aggregated by day and lookup key, and
    then by day and name, so a popular name contributes only a few rows per day to each join.
    """
    daily_counts = (
        normalize_requests(requests, "requested_at")
        .groupBy(utc_date("requested_at").alias("request_date"), *_LOOKUP_KEY)
        .count()
    )
    name_index = served.select("name", "game_names").distinct()
    matched_keys = (
        containment_join(
            daily_counts.select(*_LOOKUP_KEY).distinct(), name_index, ["name"]
        )
        .select(*_LOOKUP_KEY)
        .distinct()
    )
    normalized_names = stored_names.select(
        doc.loose_name().alias("loose_name")
    ).distinct()
    outcome = (
        F.when(F.col("name").isNull(), "no_name")
        .when(F.col("found"), "found")
        .when(F.col("shown"), "filtered_out")
        .when(F.col("near"), "case_or_padding")
        .otherwise("unknown_name")
    )
    return (
        daily_counts.join(
            matched_keys.withColumn("found", F.lit(True)), list(_LOOKUP_KEY), "left"
        )
        .groupBy("request_date", "name", "found")
        .agg(F.sum("count").alias("count"))
        .withColumn("loose_name", doc.loose_name())
        .join(
            name_index.select("name").distinct().withColumn("shown", F.lit(True)),
            "name",
            "left",
        )
        .join(normalized_names.withColumn("near", F.lit(True)), "loose_name", "left")
        .groupBy("request_date", outcome.alias("outcome"))
        .agg(F.sum("count").alias("requests"), F.count_distinct("name").alias("names"))
    )
