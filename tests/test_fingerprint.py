from hashlib import sha256

from pyspark.sql import functions as F

from bestiary.functions.fingerprint import content_hash, delimited_hash
from tests.builders import at, document, documents, make_dataframe, make_record, records


def count_distinct_hashes(df, hash_fn) -> int:
    return df.select(hash_fn(df)).distinct().count()


def test_delimited_hash_concatenates_values_in_column_name_order(spark):
    df = make_dataframe(
        spark,
        [
            {
                "id": 1,
                "weight": 3,
                "name": "é",
                "species": {"name": None},
                "forms": [None],
                "is_default": True,
            }
        ],
        "id long, weight long, name string, height long, species struct<name:string>, "
        "forms array<string>, is_default boolean",
    )
    assert (
        df.select(delimited_hash(df)).first()[0]
        == sha256("[null]|true|é|{}|3".encode()).hexdigest()
    )


def test_only_content_hash_distinguishes_values_shifted_across_columns(spark):
    values = [{"a": "x|y"}, {"b": "x|y"}, {"a": "x", "b": "y"}]
    df = make_dataframe(spark, values, "a string, b string")
    assert count_distinct_hashes(df, delimited_hash) == 1
    assert count_distinct_hashes(df, content_hash) == 3


def test_content_hash_distinguishes_null_from_empty_values(spark):
    variants = [
        {},
        {"forms": []},
        {"forms": [None]},
        {"forms": [{}]},
        {"forms": [{"name": ""}]},
        {"species": {}},
    ]
    assert (
        count_distinct_hashes(
            documents(spark, *(document(1, **fields) for fields in variants)),
            content_hash,
        )
        == 6
    )


def test_hashes_ignore_keys_and_timestamps(spark):
    df = records(
        spark,
        make_record(1, 10, 1, sprites=None),
        make_record(2, 20, 2, second=9, sprites=None),
    )
    assert (
        count_distinct_hashes(df, content_hash)
        == count_distinct_hashes(df, delimited_hash)
        == 1
    )


def test_added_column_changes_content_hash_only_when_non_null(spark):
    base_df = documents(spark, document(1))
    extended_dfs = [
        base_df.withColumn("tmp_x", F.lit(value).cast("long")) for value in (None, 1)
    ]
    before, with_null, with_value = (
        df.select(content_hash(df)).first()[0] for df in (base_df, *extended_dfs)
    )
    assert before == with_null != with_value


def test_content_hash_has_microsecond_precision(spark):
    timestamps_df = make_dataframe(
        spark, [{"seen": at(0)}, {"seen": at(0.000_001)}], "seen timestamp"
    )
    assert count_distinct_hashes(timestamps_df, content_hash) == 2
