import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, random_text
from tests.support.compare import assert_rows_equal

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies int, removed string"


def write_data_dir(spark, data_dir, rows: list[tuple], labels: list[tuple]) -> str:
    documents = [
        (doc_id, text, None, source, text and len(text) or None, 7, "x")
        for doc_id, text, source in rows
    ]
    spark.createDataFrame(documents, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path, merging):
    rng = random.Random(1)
    # "grobnak" is a made-up insult.
    texts = {
        n: f"{random_text(rng, 80)}{' grobnak' * (n % 10 == 0)}\n{random_text(rng, 80)}"
        for n in range(400)
    }
    shared_line = texts[1].split("\n")[1]
    unique_line = random_text(rng, 50)
    texts |= {
        401: texts[2],
        402: f"{unique_line}\n{shared_line}",
        403: texts[3].replace("\n", " ") + " more",
        405: random_text(rng, 10_000),
    }
    texts |= {501 + n: text for n, text in enumerate(EDGE_CASE_TEXTS)}
    rows = [(n, text, [None, "a", "b"][n % 3]) for n, text in texts.items()]
    labels = [(n, int(n % 10 == 0)) for n in range(250)] + [(None, 1), (251, None)]
    data_dir = write_data_dir(
        spark, tmp_path, [*rows, rows[5], (None, "no id", "a")], labels
    )

    encoded_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/work")
    stages = [
        pq.read_table(f"{tmp_path}/work/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage.column_names == corpus_pipeline.COLUMNS for stage in stages)
    non_toxic, line_deduped, doc_deduped, mixed = (
        Counter(stage["doc_id"].to_pylist()) for stage in stages
    )
    assert texts.keys() - non_toxic.keys() == set(range(0, 400, 10))
    assert non_toxic - line_deduped == {401: 1}
    assert line_deduped - doc_deduped == {403: 1, 5: 1, None: 1}
    assert set(mixed.values()) == {1, 2} and mixed.keys() < doc_deduped.keys()
    assert [
        (row["text"], row["n_chars"])
        for row in stages[1].to_pylist()
        if row["doc_id"] == 402
    ] == [(unique_line, len(unique_line))]

    words_before_mix, words_after_mix = (
        sum(len((text or "").split()) for text in stage["text"].to_pylist())
        for stage in stages[2:]
    )
    assert words_after_mix == pytest.approx(1.5 * words_before_mix, abs=5000)
    token_ids = {
        n: merging.encode_ordinary(text or "")
        for n, text in (texts | {402: unique_line}).items()
    }
    assert_rows_equal(
        encoded_df.select("doc_id", "token_ids", "n_tokens"),
        [(n, token_ids[n], len(token_ids[n])) for n in mixed.elements()],
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [], [])).collect()
        == []
    )
