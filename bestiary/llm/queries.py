"""Queries that run the corpus operators with production settings, each taking `(spark, data_dir)`.

The data directory contains the Parquet tables `documents` (doc_id, text, lang, source, n_chars),
`pages` (page_id, url, html), `embeddings` (vec_id, embedding, label) and `benchmark` (item_id, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.llm import (
    alignment,
    embedding_dedup,
    extraction,
    host_rules,
    jaccard,
    language,
    mixing,
    packing,
    quality,
    repeats,
    search,
    secret_scan,
    topics,
)
from bestiary.llm.frames import prepare_for_udfs, stored
from bestiary.sources.dataset import read_input, read_repartitioned

MIXTURE_TOKEN_SHARE = 0.5


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and its length in code points."""
    pages_df = extraction.extract_main_text(_read_texts(spark, data_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2048-token sequences and return each chunk's position and token ID checksum."""
    chunks_df = packing.tokenize_and_chunk(_read_texts(spark, data_dir, "documents"))
    return packing.pack_chunks(
        chunks_df.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, holding out a quarter of the documents from training."""
    documents = _read_texts(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out("doc_id")
    )
    model = language.fit_language_model(documents.where(~F.col("held_out")))
    return language.identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "spans"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a sample of half the tokens, flattened by source, language and topic, with each document's probability.

    `miss` is the maximum relative error between any marginal and its target.
    """
    passthrough_cols = ["doc_id", "source", "lang"]
    documents = with_mixture_columns(
        _read_texts(spark, data_dir, "documents"), passthrough_cols
    )
    documents = stored(
        documents.select(*passthrough_cols, "topic", "n_tokens"), "token-counts"
    )
    mixture = fit_flattened_mixture(documents)
    return mixing.sample_mixture(documents, mixture).withColumn(
        "miss", F.lit(mixture.miss)
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of the rule-based findings."""
    documents = _read_texts(spark, data_dir, "documents")
    model = secret_scan.fit_secret_model(secret_scan.label_findings_by_rules(documents))
    scanned_df = secret_scan.scan_secrets(documents, model, whole_matches=True)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.BASE_RULES
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.BASE_RULES)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges and connected component within its label, at a cosine similarity threshold of 0.93."""
    return embedding_dedup.find_embedding_duplicates(
        read_input(spark, data_dir, "embeddings")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and `keep` flag, using a model trained without labelled data."""
    documents = _read_texts(spark, data_dir, "documents")
    return quality.score_quality(
        documents, quality.fit_quality_model(documents)
    ).select("doc_id", "quality_score", "keep")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences. Return removal counts and a digest of the rest."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return repeats.remove_repeats(_read_texts(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and connected component at a Jaccard threshold of 0.8."""
    return jaccard.jaccard_components(_read_texts(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten matching documents for each benchmark item, to detect test set contamination."""
    return search.search(
        _read_texts(spark, data_dir, "documents"),
        read_input(spark, data_dir, "benchmark"),
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and report how frequent its aligned token pairs are."""
    aligned_df = alignment.align_tokens(
        _read_texts(spark, data_dir, "documents").select("doc_id", "text")
    )
    count_cols = ("n_a", "n_b", "n_groups", "n_links")
    digest = (
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    scored_df = alignment.with_link_counts(
        aligned_df.select("doc_id", *count_cols, digest, "links")
    )
    return scored_df.select(
        "doc_id", *count_cols, "n_best", "count_sum", "groups_sha256"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules, host verdict and `kept` flag, using `source` as the host."""
    documents = read_repartitioned(spark, data_dir, "documents").select(
        "doc_id", F.col("source").alias("host"), "text"
    )
    metrics_df = stored(host_rules.apply_rules(documents).drop("text"), "rule-measures")
    verdicts_df = host_rules.apply_host_verdicts(
        metrics_df, host_rules.classify_hosts(metrics_df)
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return verdicts_df.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        failed_rules,
        "host",
        "host_junk_rate",
        "host_verdict",
    )


def with_mixture_columns(
    documents: DataFrame, keep_cols: list[str] | None = None
) -> DataFrame:
    """Add `topic` and `n_tokens`, which the documents table lacks, retaining `keep_cols` (all columns by default)."""
    return topics.fit_and_assign_topics(documents, keep_cols)


def fit_flattened_mixture(documents: DataFrame) -> mixing.Mixture:
    """Fit a mixture that retains half the tokens and flattens sources, languages, and topics within each language."""
    topic_weights = mixing.flatten_weights_within_parent(documents, "topic", "lang")
    targets = {
        "source": mixing.FlattenedTarget(),
        "lang": mixing.FlattenedTarget(),
        "topic": topic_weights,
    }
    return mixing.fit_mixture(documents, targets, MIXTURE_TOKEN_SHARE)


def _read_texts(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return prepare_for_udfs(read_input(spark, data_dir, table))


def _is_held_out(key: str) -> Column:
    return (F.crc32(F.col(key).cast("string")) % 4).eqNullSafe(2)
