"""The catalogue as dimension and link tables, for reporting tools that join on integer surrogate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.model import DELETE, FETCH_ORDER, INSERT
from bestiary.operators.history import has_id
from bestiary.operators.keyed import latest_per_key
from bestiary.operators.ordered import assign_range_chunks, prefix_scan
from bestiary.sources.table import Table
from bestiary.sources.workspace import materialize

# The SQL expression that extracts each dimension's member names from a document.
DIMENSIONS = {
    "species": "array(species.name)",
    "game": "game_indices.version.name",
    "type": "types.type.name",
    "ability": "abilities.ability.name",
    "move": "moves.move.name",
}

_MEMBER_KEY_COLUMNS = ["dimension", "member_name"]


class StarSchema:
    """Two tables under one path: `dimensions` gives each name a stable surrogate key, and `links` maps ids to keys.

    Loads commit members before links, and readers read links before members, so a reader never sees an orphaned
    key. A load interrupted between the two commits reuses its committed members when retried.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._members = Table(spark, f"{path}/dimensions")
        self._links = Table(spark, f"{path}/links")

    def members(self) -> DataFrame:
        """Return `dimension`, `member_key`, `member_name`, and the `first_version` in which the name appeared."""
        return self._members.read()

    def links(self) -> DataFrame:
        """Return the `id`, `dimension` and `member_key` of each link."""
        return self._links.read().select("id", "dimension", "member_key")

    def named_links(self) -> DataFrame:
        """Return `links` joined to `members`."""
        joined = self.links().join(self.members(), ["dimension", "member_key"])
        return joined.select(
            "id", "dimension", "member_key", "member_name", "first_version"
        )

    def load_harvest(self, records: DataFrame, epoch: int) -> int:
        """Load the latest record per id from one harvest. See `load`."""
        harvest_df = records.where(has_id() & (F.col("snapshot_epoch") == epoch))
        return self._load(
            latest_per_key(
                _extract_dimension_members(harvest_df, *FETCH_ORDER),
                ["id"],
                FETCH_ORDER,
            ),
            f"harvest-{epoch}",
        )

    def load(self, documents: DataFrame, label: str) -> int:
        """Load documents with unique ids as the next version and return its number. Idempotent per `label`.

        New members get consecutive keys after their dimension's maximum key, in code point order of their names.
        Each document replaces all links for its id, even if it has none. Links for other ids are unchanged.
        """
        return self._load(_extract_dimension_members(documents.where(has_id())), label)

    def _load(self, names: DataFrame, label: str) -> int:
        if existing_commit := self._links.find(label):
            return existing_commit.version
        # Materialize this side, like the members table, so that the planner can split skewed names in the join.
        exploded = materialize(
            names.select("id", F.inline_outer("names")), "named-links"
        )
        if not self._members.find(label):
            self._members.append(
                self._numbered(
                    exploded.select(*_MEMBER_KEY_COLUMNS).dropna().distinct()
                ),
                label,
            )
        inserts = exploded.join(self.members(), _MEMBER_KEY_COLUMNS).select(
            "id", "dimension", "member_key"
        )
        deletes = exploded.where(F.col("dimension").isNull()).select(
            "id", F.lit(DELETE).alias("_change_type")
        )
        changes = inserts.withColumn("_change_type", F.lit(INSERT)).unionByName(
            deletes, allowMissingColumns=True
        )
        return self._links.upsert(changes, ["id"], label).version

    def _numbered(self, names: DataFrame) -> DataFrame:
        """Assign surrogate keys to new names. Works in chunks because a dimension can be as large as the catalogue."""
        key_offset = F.lit(0)
        if self._members.exists():
            names = names.join(self.members(), _MEMBER_KEY_COLUMNS, "left_anti")
            for dimension, max_key in (
                self.members().groupBy("dimension").agg(F.max("member_key")).collect()
            ):
                key_offset = F.when(F.col("dimension") == dimension, max_key).otherwise(
                    key_offset
                )
        version = F.lit(self._links.next_version()).cast("long").alias("first_version")
        ranked = prefix_scan(
            assign_range_chunks(names, _MEMBER_KEY_COLUMNS),
            ["dimension"],
            ["member_name"],
        )
        return ranked.select(
            "dimension",
            (key_offset + F.col("running")).alias("member_key"),
            "member_name",
            version,
        )


def _extract_dimension_members(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Collect each document's distinct, non-null member names and their dimensions into a `names` array."""
    per_dimension = (
        f"transform(array_distinct(array_compact(coalesce({names_expr}, array()))), "
        f"member -> named_struct('dimension', '{dimension}', 'member_name', member))"
        for dimension, names_expr in DIMENSIONS.items()
    )
    return documents.select(
        "id",
        *extra_columns,
        F.expr(f"concat({', '.join(per_dimension)})").alias("names"),
    )
