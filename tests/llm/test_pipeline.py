import pyarrow as pa

import corpus_pipeline
from bestiary.llm.frames import stored
from bestiary.llm.tokens import ByteLevelEncoder, read_tokenizer
from tests.builders import rows
from tests.llm.corpus import documents, apply_random_edits, generate_text

# Fake credential used only for testing.
SECRET = 'token = "0123456789abcdef0123456789abcdef"'


def test_stages_handle_edge_case_rows_and_preserve_schema(spark):
    records = [
        (n, generate_text(n, 120, "ab"[n % 2] * 2), "ab"[n % 2] * 2, f"s{n % 3}")
        for n in range(40)
    ]
    records += [
        (50, None),
        (51, ""),
        (52, "123 456"),
        (53, apply_random_edits(records[0][1], 0, 1)),
        records[1],
        (None, records[2][1]),
    ]
    records += [
        (54, f"{generate_text(54, 60)} {SECRET}", None, None),
        (55, generate_text(55, 5_000)),
    ]
    df = documents(
        spark,
        records,
        clashing=["score", "secrets", "Topic", "sampled", "key", "piece"],
    )
    schema, results = df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == schema
        results[name] = df = stored(stage(spark, df, "unused"), name)

    def get_doc_ids(stage_name: str) -> list:
        return [doc_id for (doc_id,) in rows(results[stage_name], "doc_id")]

    assert get_doc_ids("language_id") == [None, 0, 1, *range(1, 40), 53, 54, 55]
    assert (
        get_doc_ids("near_duplicates")
        == get_doc_ids("secret_scan")
        == [*range(40), 54, 55]
    )
    masked_text = f'{generate_text(54, 60)} token = "[SECRET]"'
    assert rows(
        results["secret_scan"].where("doc_id = 54"), "text", "n_chars", "lang"
    ) == [(masked_text, len(masked_text), "aa")]
    assert 5 < len(get_doc_ids("source_mixing")) < 40 and set(
        get_doc_ids("packing")
    ) == set(get_doc_ids("source_mixing"))
    assert rows(
        results["source_mixing"]
        .select("score", "secrets", "Topic", "sampled")
        .distinct()
    ) == [("own",) * 4]


def test_stages_do_not_truncate_long_documents(spark):
    texts = {n: generate_text(n, 100_000) for n in range(5)}
    df = documents(spark, texts.items())
    for name, stage in corpus_pipeline.STAGES[:-1]:
        df = stored(stage(spark, df, "unused"), name)
        output_texts = dict(rows(df, "doc_id", "text"))
        assert (
            output_texts
            and output_texts.items() <= texts.items()
            and (output_texts == texts or name == "source_mixing")
        )
    packed_lengths_df = (
        corpus_pipeline.pack_sequences(spark, df, "unused")
        .groupBy("doc_id")
        .sum("length")
    )
    token_counts = ByteLevelEncoder(read_tokenizer()).encode(
        pa.array(output_texts.values())
    )[1]
    assert rows(packed_lengths_df) == [*zip(output_texts, token_counts + 1)]


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
