"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA_DIR OUTPUT

Each stage consumes the previous stage's output. Results are written to the shared folder and read back,
so losing an executor recomputes at most part of one stage. Every stage but the last preserves the columns
of `documents`, including any extra ones. All stages accept an empty table and process texts of any
length without truncation.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.llm import jaccard, language, mixing, packing, secret_scan
from bestiary.llm.frames import prepare_for_udfs, stored, with_temp_columns
from bestiary.llm.queries import fit_flattened_mixture, with_mixture_columns
from bestiary.session import open_session
from bestiary.sources.dataset import read_input

MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents without a clear dominant language, and fill null `lang` values with the prediction.

    Null texts and texts without letters are dropped, as are all rows if no document has a `lang` to train on.
    The score threshold is inclusive, and ties between languages are broken by name. Duplicate rows are kept.
    """

    def filter_by_language_score(df: DataFrame) -> DataFrame:
        predictions = language.identify_languages(df, language.fit_language_model(df))
        confident = predictions.where(F.col("score") >= MIN_LANGUAGE_SCORE)
        return confident.withColumn("lang", F.coalesce("lang", "lang_pred"))

    return with_temp_columns(
        prepare_for_udfs(docs),
        ("lang_pred", "score", "spans"),
        filter_by_language_score,
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each cluster.

    Texts without words are kept, and rows with null ids are dropped. The similarity threshold is
    inclusive, and duplicate rows collapse into one.
    """
    return jaccard.drop_near_duplicates(prepare_for_udfs(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask every secret and update `n_chars`. No rows are dropped, and null texts stay null.

    Overlapping secrets share one mask, and duplicate rows are masked identically.
    """
    docs = prepare_for_udfs(docs)
    masked = secret_scan.mask_secrets(
        docs, secret_scan.fit_secret_model(secret_scan.label_findings_by_rules(docs))
    )
    has_mask = F.col("text").contains(secret_scan.MASK)
    return masked.withColumn(
        "n_chars", F.when(has_mask, F.length("text")).otherwise(F.col("n_chars"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, flattening the distribution over source, language and topic.

    A null source or language forms its own group. Texts are weighted by their full token count, which is zero
    if null or empty. Ties between topics go to the first. Duplicate rows are sampled or dropped together.
    """

    def sample_documents(df: DataFrame) -> DataFrame:
        df = with_mixture_columns(df)
        return mixing.sample_mixture(df, fit_flattened_mixture(df)).where("sampled")

    return with_temp_columns(
        prepare_for_udfs(docs),
        ("topic", "n_tokens", "probability", "sampled"),
        sample_documents,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a packed sequence.

    A null text yields one token, and only texts longer than a sequence are split. Chunks of equal
    length are packed in arbitrary order, and duplicate rows are all included.
    """
    return packing.pack_chunks(
        packing.tokenize_and_chunk(prepare_for_udfs(docs)).withColumn(
            "ids_crc32", F.crc32("token_ids")
        )
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the `documents` table of a data folder."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    data_dir, output = sys.argv[1:]
    run(open_session("corpus"), data_dir).write.parquet(output)
