"""Tests that shards are contiguous and balanced regardless of input partitioning."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rinkcast.errors import InputError
from rinkcast.llm import queries, sharding
from tests.llm import made_up


def make_corpus() -> list[dict]:
    """Build a skewed corpus in which a third of the rows are duplicates of one document."""
    texts = [made_up.prose(n, 1 + n * 37 % 300) for n in range(300)]
    return made_up.numbered(texts) + [{"doc_id": 120, "text": made_up.prose(7)}] * 150


def test_query_matches_global_cumulative_sum(spark, tmp_path, many_slices):
    docs = make_corpus() + made_up.make_edge_case_documents()
    encoded = [(row.get("doc_id"), (row.get("text") or "").encode()) for row in docs]
    records = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded]
    records.sort(
        key=lambda record: (record[0] is not None, record[0] or 0, *record[1:])
    )
    total_bytes = sum(record[1] for record in records)
    offset = 0
    rows_per_shard = Counter()
    expected = []
    for record in records:
        shard = (2 * offset + record[1]) * 8 // (2 * total_bytes)
        expected.append((*record, "bytes", shard, rows_per_shard[shard], None))
        offset += record[1]
        rows_per_shard[shard] += 1

    result_df = queries.balanced_shards(
        spark, made_up.write_tables(tmp_path, documents=docs)
    )
    assert [
        tuple(row) for row in result_df.orderBy("shard", "slot").collect()
    ] == expected


def test_written_shards_are_balanced_ordered_and_complete(spark, tmp_path, many_slices):
    input_df = made_up.with_clashing_columns(
        made_up.make_df(spark, make_corpus()), "shard", "slot", "start"
    )
    manifest = (
        sharding.write_shards(input_df, str(tmp_path / "out"), 7)
        .orderBy("shard")
        .collect()
    )

    sizes = [len(row["text"].encode()) + 1 for row in make_corpus()]
    assert [row.shard for row in manifest] == list(range(7))
    assert all(abs(row.n_bytes - sum(sizes) / 7) < max(sizes) for row in manifest)
    assert all(
        shard.last_id <= next_shard.first_id
        for shard, next_shard in zip(manifest, manifest[1:])
    )
    for row in manifest:
        files = (tmp_path / "out" / f"shard={row.shard}").glob("*.parquet")
        slots_per_file = sorted(
            pq.ParquetFile(file).read()["slot"].to_pylist() for file in files
        )
        assert [slot for slots in slots_per_file for slot in slots] == list(
            range(row.n_docs)
        )
    written_df = spark.read.parquet(str(tmp_path / "out")).drop("shard", "slot")
    assert Counter(written_df.collect()) == Counter(
        input_df.drop("shard", "slot").collect()
    )


def test_fewer_rows_than_shards_empty_input_and_invalid_shard_count(spark):
    docs_df = made_up.make_df(spark, made_up.numbered(["a", "b"]))
    assigned = sharding.assign_shards(docs_df, 8, sharding.stored_size()).collect()
    assert sorted((row.doc_id, row.shard, row.slot) for row in assigned) == [
        (0, 2, 0),
        (1, 6, 0),
    ]
    assert sharding.assign_shards(docs_df.limit(0), 8, F.lit(1)).collect() == []
    with pytest.raises(InputError):
        sharding.assign_shards(docs_df, 0, F.lit(1))
