"""History of harvested documents: versioning, diffs between harvests, and gap detection.

`records` has one row per fetch and may contain duplicate deliveries. It can be heavily skewed by id, so no
operator here shuffles all of an id's records to one task. Aggregates have only one row per id and harvest.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bestiary.functions.fingerprint import content_digest, content_hash
from bestiary.functions.instants import MICROS_PER_SECOND, from_epoch
from bestiary.model import FETCH_ORDER
from bestiary.operators.keyed import latest_per_key
from bestiary.operators.ordered import CHUNK_COLUMN, assign_range_chunks, prefix_scan
from bestiary.operators.sieve import KeyPrefilter, join_and_deduplicate
from bestiary.operators.skew import salted_join
from bestiary.sources.workspace import materialize

HARVEST_KEY = ("snapshot_epoch", "id")


def has_id() -> Column:
    return F.col("id").isNotNull()


def collect_harvest_epochs(records: DataFrame) -> list[int]:
    """Return the harvest epochs, oldest first. Collects only one value per harvest, regardless of its size."""
    return _aggregate_epochs(records).first()["epochs"]


def _aggregate_epochs(records: DataFrame) -> DataFrame:
    return records.agg(F.sort_array(F.collect_set("snapshot_epoch")).alias("epochs"))


def get_latest_fetches(records: DataFrame) -> DataFrame:
    """Return the most recently fetched record for each harvest and id."""
    return latest_per_key(records.where(has_id()), HARVEST_KEY, FETCH_ORDER)


def prefilter_unchanged(
    records: DataFrame, stored_hashes: DataFrame | None = None
) -> DataFrame:
    """Filter out most records that a merge of changed content would skip, without shuffling full records.

    An id's records in a harvest are unchanged if the latest fetch has the same content as in the id's previous
    harvest. Its first harvest is compared with `stored_hashes`, the `id` and `hash` of the stored rows.
    """
    latest = get_latest_fetches(
        records.select(
            *HARVEST_KEY, *FETCH_ORDER, content_digest(records).alias("digest")
        )
    )
    digests = latest.select(*HARVEST_KEY, "digest")
    if stored_hashes is not None:
        digests = digests.unionByName(
            stored_hashes.select("id", F.unhex("hash").alias("digest")),
            allowMissingColumns=True,
        )
    previous_digest = F.lag("digest").over(
        Window.partitionBy("id").orderBy(F.asc_nulls_first("snapshot_epoch"))
    )
    compared = digests.withColumn("same", previous_digest.eqNullSafe(F.col("digest")))
    return KeyPrefilter(
        compared.where(F.col("snapshot_epoch").isNotNull() & ~F.col("same")),
        HARVEST_KEY,
    ).passed(records)


def compacted(records: DataFrame) -> DataFrame:
    """Return the result of `get_latest_fetches` with `replaced`, the number of records each one supersedes."""
    replaced_counts = records.groupBy(*HARVEST_KEY).agg(
        (F.count_distinct("record_id") - 1).alias("replaced")
    )
    return get_latest_fetches(records).join(replaced_counts, list(HARVEST_KEY))


def find_first_occurrences(records: DataFrame) -> DataFrame:
    """Return each record's content `fingerprint` and `same_as`, the lowest `record_id` with the same id and content."""
    # Struct equality is null-safe for fields, so records with a null id match each other.
    document_key = F.struct("id", content_hash(records).alias("fingerprint")).alias(
        "document"
    )
    fingerprints = materialize(
        records.select("record_id", document_key).distinct(), "fingerprints"
    )
    first_occurrences = fingerprints.groupBy("document").agg(
        F.min("record_id").alias("same_as")
    )
    return salted_join(
        fingerprints, first_occurrences, ["document"], ["record_id"]
    ).select("record_id", "document.*", "same_as")


def versions(records: DataFrame, chunks: int | None = None) -> DataFrame:
    """Return the first record of each run of equal content per id, with `version`, validity range and `observations`.

    The scans shuffle only keys and hashes; full documents are joined back only for records that start a version.
    """
    records_with_id = records.where(has_id())
    digests = records_with_id.select(
        "id", *FETCH_ORDER, content_digest(records).alias("digest")
    ).distinct()
    scanned = prefix_scan(
        assign_range_chunks(digests, ["id", *FETCH_ORDER], chunks),
        ["id"],
        FETCH_ORDER,
        ["digest"],
    )
    version_starts = scanned.where(
        ~F.col("digest").eqNullSafe(F.col("previous.digest"))
    ).select(
        "id",
        *FETCH_ORDER,
        CHUNK_COLUMN,
        F.col("running").alias("position"),
        F.col("total").alias("records")
    )
    version_ranges = prefix_scan(
        materialize(version_starts, "version-starts"),
        ["id"],
        FETCH_ORDER,
        ["fetched_at", "position"],
    ).select(
        "record_id",
        F.col("running").alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.col("next.fetched_at").alias("valid_to"),
        (F.coalesce("next.position", F.col("records") + 1) - F.col("position")).alias(
            "observations"
        ),
    )
    return join_and_deduplicate(
        records_with_id, materialize(version_ranges, "versions"), "record_id"
    )


def diff_harvests(records: DataFrame) -> DataFrame:
    """Count the added, missing, changed and unchanged ids in each harvest relative to the previous one."""
    latest = get_latest_fetches(
        records.select(
            *HARVEST_KEY, *FETCH_ORDER, content_digest(records).alias("digest")
        )
    )
    id_window = Window.partitionBy("id").orderBy("snapshot_epoch")
    transitions = latest.select(
        "snapshot_epoch",
        F.lag("snapshot_epoch").over(id_window).alias("seen_before"),
        (F.lag("digest").over(id_window) == F.col("digest")).alias("same"),
    )
    transition_counts = transitions.groupBy(
        "snapshot_epoch", "seen_before", "same"
    ).count()
    in_previous_harvest = F.col("seen_before") == F.col("previous_epoch")

    def count_ids_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    harvest_counts = (
        _aggregate_epochs(records)
        .select("epochs", F.posexplode("epochs").alias("number", "snapshot_epoch"))
        .withColumn("previous_epoch", F.get("epochs", F.col("number") - 1))
        .join(transition_counts, "snapshot_epoch", "left")
        .groupBy("snapshot_epoch", "previous_epoch")
        .agg(
            count_ids_where(F.lit(True)).alias("ids"),
            count_ids_where(in_previous_harvest & ~F.col("same")).alias("changed"),
            count_ids_where(in_previous_harvest & F.col("same")).alias("unchanged"),
        )
    )
    previous_counts = harvest_counts.select(
        F.col("snapshot_epoch").alias("previous_epoch"),
        F.col("ids").alias("ids_before"),
    )
    overlap_count = F.col("changed") + F.col("unchanged")
    return harvest_counts.join(previous_counts, "previous_epoch", "left").select(
        "snapshot_epoch",
        "previous_epoch",
        (F.col("ids") - overlap_count).alias("added"),
        (F.coalesce("ids_before", F.lit(0)) - overlap_count).alias("missing"),
        "changed",
        "unchanged",
    )


def find_reversions(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Find harvested documents that revert to earlier, already superseded content for their id.

    A stale cache response produces this pattern, and loading it would undo a change.
    `same_as_epoch` is the last harvest that had the content, or null if only the stored table did.
    """
    latest = get_latest_fetches(
        records.select(
            *HARVEST_KEY, *FETCH_ORDER, content_digest(records).alias("digest")
        )
    )
    digests = latest.unionByName(
        stored.select("id", content_digest(stored).alias("digest")),
        allowMissingColumns=True,
    )
    oldest_first = F.asc_nulls_first("snapshot_epoch")
    is_changed = F.lag("digest").over(
        Window.partitionBy("id").orderBy(oldest_first)
    ) != F.col("digest")
    digest_window = Window.partitionBy("id", "digest").orderBy(oldest_first)
    return (
        digests.withColumn("differs", is_changed)
        .withColumns(
            {
                "is_known": F.row_number().over(digest_window) > 1,
                "same_as_epoch": F.lag("snapshot_epoch").over(digest_window),
            }
        )
        .where(F.col("differs") & F.col("is_known"))
        .select("snapshot_epoch", "id", "record_id", "same_as_epoch")
    )


def compute_freshness(stored: DataFrame, records: DataFrame) -> DataFrame:
    """For each stored or harvested id, report when it was harvested and how many harvests missed it."""
    epochs = _aggregate_epochs(records).scalar()
    harvested_ids = records.where(has_id()).select(
        *HARVEST_KEY, F.lit(False).alias("stored")
    )
    observations = (
        harvested_ids.unionByName(
            stored.select("id", F.lit(True).alias("stored")), allowMissingColumns=True
        )
        .distinct()
        .withColumn("number", F.array_position(epochs, F.col("snapshot_epoch")))
    )
    missed_harvests = (
        F.col("number")
        - F.lag("number").over(Window.partitionBy("id").orderBy("number"))
        - 1
    )
    id_stats = (
        observations.withColumn("absence", missed_harvests)
        .groupBy("id")
        .agg(
            F.bool_or("stored").alias("stored"),
            F.count("snapshot_epoch").alias("harvests_seen"),
            F.min("snapshot_epoch").alias("first_epoch"),
            F.max("snapshot_epoch").alias("last_epoch"),
            F.coalesce(F.max("number"), F.lit(0)).alias("missed_since"),
            F.coalesce(F.max("absence"), F.lit(0)).alias("longest_absence"),
        )
    )
    return id_stats.withColumn(
        "missed_since", F.array_size(epochs) - F.col("missed_since")
    )


def count_late_arrivals(records: DataFrame) -> DataFrame:
    """Count, per harvest, records that landed after the next harvest began or after a later harvest of their id."""
    arrivals = records.select(
        "record_id", *HARVEST_KEY, "fetched_at", "landed_at"
    ).distinct()
    newer_window = (
        Window.partitionBy("id")
        .orderBy(F.desc("snapshot_epoch"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newer_arrivals = (
        records.where(has_id())
        .groupBy(*HARVEST_KEY)
        .agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("last"))
        .withColumn("rival_landed_at", F.min("first").over(newer_window))
        .where(F.col("rival_landed_at") < F.col("last"))
        .select(*HARVEST_KEY, "rival_landed_at")
    )
    epochs = _aggregate_epochs(records).scalar()
    next_epoch = F.get(
        epochs, F.array_position(epochs, F.col("snapshot_epoch")).cast("int")
    )
    delay_micros = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    return (
        salted_join(arrivals, newer_arrivals, HARVEST_KEY, ["record_id"], "left")
        .withColumn("is_late", F.col("landed_at") >= from_epoch(next_epoch))
        .groupBy("snapshot_epoch")
        .agg(
            F.count("*").alias("records"),
            F.count_if("is_late").alias("late"),
            F.count_if(F.col("rival_landed_at") < F.col("landed_at")).alias(
                "overtaken"
            ),
            (F.max(delay_micros) / MICROS_PER_SECOND).alias("max_delay_seconds"),
        )
    )


def find_id_gaps(
    records: DataFrame, stored: DataFrame, chunks: int | None = None
) -> DataFrame:
    """Find the id ranges that each harvest skipped, with the number of `stored` ids in each range.

    That number is the difference between two cumulative counts of stored ids, which avoids
    a range join and makes the cost of a gap independent of its width.
    """
    harvested_ids = records.where(has_id()).select(
        *HARVEST_KEY, F.lit(0).alias("stored")
    )
    all_ids = (
        harvested_ids.unionByName(
            stored.select("id", F.lit(1).alias("stored")), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(
            F.max("stored").alias("stored"),
            F.collect_set("snapshot_epoch").alias("epochs"),
        )
    )
    running_counts = prefix_scan(
        assign_range_chunks(all_ids, ["id"], chunks), [], ["id"], weight=F.col("stored")
    ).select(
        F.explode("epochs").alias("snapshot_epoch"),
        "id",
        "stored",
        F.col("running").alias("stored_so_far"),
        CHUNK_COLUMN,
    )
    scanned = prefix_scan(
        running_counts, ["snapshot_epoch"], ["id"], ["id", "stored_so_far"]
    )
    return scanned.where(F.col("previous.id") + 1 < F.col("id")).select(
        "snapshot_epoch",
        (F.col("previous.id") + 1).alias("first_id"),
        (F.col("id") - 1).alias("last_id"),
        (F.col("id") - F.col("previous.id") - 1).alias("missing"),
        (
            F.col("stored_so_far") - F.col("stored") - F.col("previous.stored_so_far")
        ).alias("stored"),
    )
