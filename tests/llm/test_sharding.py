"""Tests that shards are balanced and preserve the source mixture, regardless of partitioning."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from blotter.llm import queries
from blotter.llm.sharding import assign_shards, write_shards
from tests.llm import corpus


def make_source_mixture(spark, source_sizes):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return spark.createDataFrame(list(enumerate(sources)), "doc_id long, source string")


def assert_balanced_and_contiguous(rows, n_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(n_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    counts = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert max(counts) - min(counts) <= 1


def test_every_shard_matches_source_mixture(spark):
    source_sizes = {"hot": 1500, "books": 403, "": 97, None: 51}
    rows = assign_shards(make_source_mixture(spark, source_sizes), 7).collect()
    assert_balanced_and_contiguous(rows, 7)
    counts = Counter((row.shard, row.source) for row in rows)
    for source, size in source_sizes.items():
        assert all(abs(counts[shard, source] - size / 7) < 2 for shard in range(7))


def test_single_row_sources_are_distributed_across_all_shards(spark):
    source_sizes = {"hot": 1200} | {f"tiny{n}": 1 for n in range(400)}
    rows = assign_shards(make_source_mixture(spark, source_sizes), 4).collect()
    singleton_counts = Counter(row.shard for row in rows if row.source != "hot")
    assert all(70 < singleton_counts[shard] < 130 for shard in range(4))


def test_assignment_depends_on_seed_not_partitioning(spark, as_if_large):
    docs = make_source_mixture(spark, {"a": 200, "b": 100})
    baseline = set(assign_shards(docs, 5, seed=1).collect())
    spark.conf.set("spark.blotter.taskRows", "1000")
    assert set(assign_shards(docs.repartition(7), 5, seed=1).collect()) == baseline
    assert len(set(assign_shards(docs, 5, seed=2).collect()) & baseline) < 10


def test_assigns_slot_to_every_edge_case_row(spark):
    docs = corpus.with_clashing_columns(
        corpus.make_documents(spark, corpus.edge_case_rows())
    )
    rows = assign_shards(docs.withColumn("shard", docs.text), 24).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        corpus.edge_case_rows()
    )
    assert_balanced_and_contiguous(rows, 24)
    assert corpus.preserves_clashing_columns(rows)
    assert assign_shards(corpus.make_documents(spark, []), 3).collect() == []


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        make_source_mixture(spark, {"a": 60, "b": 30}), str(tmp_path / "shards"), 3
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == [*range(30)]


def test_report_includes_size_and_checksum_of_every_document(spark, data_dir):
    rows = queries.interleaved_shards(spark, data_dir).collect()
    assert_balanced_and_contiguous(rows, 24)
    assert sorted(row[:3] for row in rows) == sorted(
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in corpus.read_sample_table(
            data_dir, "documents", "doc_id", "text"
        )
    )
