"""Small test corpora in synthetic languages."""

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkcast.frames import from_records
from tests.support import write_rows

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}

SYLLABLES = {
    "north": "sk rå vin hol mø ber tor sten gar dal fjo ek".split(),
    "south": "ma ri lo ña que ci za pu ta bé llo ia".split(),
    "east": "ко ва ли ны ст ро же му да ть".split(),
}

# Column names that collide with the operators' intermediate columns.
CLASHING_COLUMNS = (
    "row",
    "key",
    "_key",
    "size",
    "part",
    "count",
    "document",
    "text_digest",
    "fingerprint",
    "words",
    "at",
    "seed",
    "bits",
    "clue",
    "mentions",
    "spans",
    "terms",
    "label",
    "host",
    "dotted.name",
)


def prose(seed: int, n_words: int = 120, lang: str = "north") -> str:
    """Generate sentences of random words. Texts from different seeds share no passages."""
    rng = random.Random(f"{lang}{seed}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    ]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=n_words)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def numbered(texts: Iterable[str | None], first_id: int = 0, **columns) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or ""), **columns}
        for doc_id, text in enumerate(texts, first_id)
    ]


def make_edge_case_documents() -> list[dict]:
    """Return documents covering nulls, empty and very long texts, and duplicate rows and IDs."""
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "1234 ... 56",
        "Ä",
        "😀 a\xa0b\x1cc İ",
        prose(900, 30_000),
    ]
    duplicate = {
        "doc_id": 950,
        "text": prose(901),
        "lang": "north",
        "source": "a.example",
    }
    return [
        *numbered(texts, 900, source="b.example"),
        duplicate,
        duplicate,
        duplicate | {"text": prose(902)},
        {"text": prose(903), "lang": "north"},
        {"text": prose(904)},
        {},
    ]


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], table: str = "documents"
) -> DataFrame:
    return from_records(spark, rows, TABLE_SCHEMAS[table])


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        dict.fromkeys([*CLASHING_COLUMNS, *extra_columns], F.lit("theirs"))
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
    return str(data_dir)
