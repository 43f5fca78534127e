"""Dashboard queries on the clean table. Queries run on the cluster; only their results reach the driver."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession

from bestiary.operators import games as game_operators
from bestiary.operators import lookup, spelling
from bestiary.operators.clean import to_serving_rows
from bestiary.session import create_small_df
from bestiary.sources.table import read_table


class Dashboard:
    """Query interface for a clean or serving table, pinned to the table version at construction time."""

    def __init__(self, spark: SparkSession, path: str):
        df = read_table(spark, path)
        self.served = to_serving_rows(df) if "type_slots" in df.columns else df

    def games(self) -> DataFrame:
        """Return the games available as filters, with a creature count for each."""
        return game_operators.compute_game_facets(self.served)

    def names(self, games: Iterable[str] = ()) -> DataFrame:
        """Return the candidate names for the selected games."""
        return lookup.get_candidate_names(self.served, games)

    def matches(self, name: str, games: Iterable[str] = ()) -> DataFrame:
        """Return every creature with this name that appears in all selected games."""
        return lookup.find_matches(self.served, games, name)

    def card(self, name: str, games: Iterable[str] = ()) -> Row | None:
        """Return the match with the lowest id, including its types and image, or None if nothing matches."""
        return lookup.card(self.served, games, name).first()

    def suggestion(self, name: str) -> str | None:
        """Suggest a spelling correction for an unknown name, or None if the name exists or has no close match."""
        query_df = create_small_df(self.served.sparkSession, [(name,)], "name string")
        row = spelling.suggest_corrections(query_df, self.served).first()
        return row and row["suggestion"]
