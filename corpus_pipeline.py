"""Corpus pipeline: language filtering, deduplication, decontamination, PII redaction, tokenization.

Each stage writes Parquet to the shared folder and the next stage reads it back, so losing an
executor only requires rerunning its tasks from the current stage.

Every stage processes texts without truncation, returns no rows for empty input, and passes through
extra columns regardless of their names. Only the last stage adds columns, overwriting any existing
columns with the same name.
"""

from pyspark.sql import DataFrame, SparkSession

from rinkcast.llm import bpe, decontamination, language_id, sanitisation, simhash
from rinkcast.llm.documents import load_corpus_table
from rinkcast.llm.queries import load_multilingual_tokenizer
from rinkcast.session import new_work_folder
from rinkcast.sources.tables import write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language profiles from the `lang` labels and drop documents that match no profile.

    Texts that are null, empty or contain no letters are dropped. A null `lang` does not exclude a
    document. Each row, including duplicates, is classified on its full text. All columns are kept.
    """
    return language_id.filter_by_language(docs, language_id.train_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Fingerprints cover the full text; null and empty texts form one group. All columns are kept.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text overlaps a `benchmark` item, keeping null and empty texts.

    Each row is checked on its full text, regardless of its id. All columns are kept.
    """
    return decontamination.drop_contaminated(
        docs, load_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask personal identifiers and the words that reveal them, without dropping any rows.

    The full text is searched. Rows with null text or no matches are unchanged, and only `text` and
    `n_chars` can be modified.
    """
    return sanitisation.redact(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and add digests of the ids and the decoded text.

    All rows are kept. Null or empty texts have no tokens, and long texts are not truncated. Other
    columns are kept unless their names collide with an output column.
    """
    encoded_df = bpe.encode_documents(docs, load_multilingual_tokenizer(), decode=True)
    return bpe.with_token_digests(encoded_df).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` on the `documents` table in `sf_dir`. Empty input produces no rows."""
    work_dir = new_work_folder(spark, "corpus")
    docs = load_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs
