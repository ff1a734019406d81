"""Test the corpus pipeline stages in sequence, using synthetic rows."""

from collections import Counter

import pyarrow as pa

import corpus_pipeline
from rinkcast.llm.queries import load_multilingual_tokenizer
from tests.llm import made_up

BENCHMARK_ITEM = made_up.prose(500, 30)
CLEAN_TEXTS = [
    made_up.prose(n, 400, lang) for n in range(5) for lang in ("north", "south")
]
BAD_TEXTS_BY_ID = {
    100: "ελληνικό κείμενο χωρίς προφίλ",
    101: CLEAN_TEXTS[0],
    102: CLEAN_TEXTS[1] + " llo",
    103: f"{made_up.prose(501)} {BENCHMARK_ITEM}",
    104: f"{made_up.prose(502)} someone@mail.example",
}


def make_documents() -> list[dict]:
    clean_docs = [
        row | {"lang": ("north", "south")[row["doc_id"] % 2]}
        for row in made_up.numbered(CLEAN_TEXTS)
    ]
    bad_docs = [
        {"doc_id": doc_id, "text": text} for doc_id, text in BAD_TEXTS_BY_ID.items()
    ]
    return clean_docs + bad_docs + made_up.make_edge_case_documents()


def test_applies_each_stage_and_preserves_clean_documents(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path, benchmark=[{"item_id": 1, "text": BENCHMARK_ITEM}]
    )
    docs_df = made_up.with_clashing_columns(
        made_up.make_df(spark, make_documents()), "token_ids"
    )
    input_dtypes, dropped_ids = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        counts_before = Counter(row.doc_id for row in docs_df.collect())
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        dropped_ids[name] = set(
            counts_before - Counter(row.doc_id for row in docs_df.collect())
        )

    assert dropped_ids.pop("language_id") - {905} == {
        100,
        900,
        901,
        902,
        903,
        904,
        None,
    }
    assert list(dropped_ids.values()) == [{101, 102, 950}, {103}, set(), set()]
    tokens = (
        docs_df.orderBy("doc_id")
        .where("doc_id < 900")
        .toArrow()["token_ids"]
        .combine_chunks()
    )
    texts = load_multilingual_tokenizer().decode(tokens).cast(pa.string()).to_pylist()
    assert texts == [*CLEAN_TEXTS, f"{made_up.prose(502)} [EMAIL]"]


def test_handles_empty_input(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path, documents=[], benchmark=[])
    tokenized_df = corpus_pipeline.run(spark, data_dir)
    assert "token_ids" in tokenized_df.columns and tokenized_df.collect() == []


def test_retains_most_of_sample_corpus_without_duplicates(spark, sample_data):
    n_documents = spark.read.parquet(f"{sample_data}/sf0.01/documents.parquet").count()
    rows = (
        corpus_pipeline.run(spark, f"{sample_data}/sf0.01").drop("token_ids").collect()
    )
    assert 0.75 * n_documents < len(rows) < 0.95 * n_documents
    assert len({row.decoded_sha256 for row in rows}) == len(rows)
