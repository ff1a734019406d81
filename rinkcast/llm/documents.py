"""Shared helpers for corpus operators: document keys and adding result columns.

Ids may be null or duplicated, so a document is identified by both its id and its text. Operators
pass unknown columns through, and their output columns replace input columns of the same name.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkcast.sources.tables import read_table, table_path

# A run of letters, accents and digits, as a Java regular expression.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

_REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id",),
    "benchmark": ("item_id", "text"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the named corpus table from `data_dir` with all of its columns."""
    return read_table(spark, table_path(data_dir, name), _REQUIRED_COLUMNS[name])


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def text_digest() -> Column:
    """Return a 16-byte MD5 digest to shuffle in place of the text, or null if the text is null."""
    return F.unhex(F.md5("text")).alias("text_digest")


def document_key() -> Column:
    """Return a null-safe composite key of the document id and text digest."""
    return F.struct("doc_id", text_digest()).alias("document")


def id_fold(n_folds: int) -> Column:
    """Return the document's 0-based fold, based only on its id, or null if the id is null."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Iterable[str]
) -> DataFrame:
    """Expand `struct_col`, whose fields are `field_names`, into top-level columns.

    Later filters cannot be pushed through a generator, so an expensive struct is computed only once.
    """
    return df.drop(*field_names).select("*", F.inline(F.array(struct_col)))


def join_documents(docs: DataFrame, keyed_df: DataFrame, how: str) -> DataFrame:
    """Join `docs` to a DataFrame whose `document` column holds the `document_key`."""
    docs = docs.drop(*(name for name in keyed_df.columns if name != "document"))
    return docs.join(keyed_df, document_key() == keyed_df["document"], how).drop(
        keyed_df["document"]
    )
