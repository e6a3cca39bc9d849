"""Test that shards are balanced, contiguous, stratified by source and deterministic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from assaymill.llm.sharding import assign_shards, write_shards
from tests.llm.samples import collect_sorted_rows, table, with_conflicting_columns

SOURCE_COUNTS = {"hot": 700, "books": 201, None: 77, "code": 9}
SOURCE_COUNTS |= {f"blog{n}": 1 for n in range(80)}
ROWS = list(enumerate(Counter(SOURCE_COUNTS).elements()))


def create_corpus_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), source=pa.string())


def assert_balanced_and_contiguous(shard_slots, n_shards):
    sizes = [sum(shard == n for shard, _ in shard_slots) for n in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(shard_slots) == [
        (n, s) for n in range(n_shards) for s in range(sizes[n])
    ]


def test_every_shard_matches_source_distribution(spark):
    assignments = collect_sorted_rows(assign_shards(create_corpus_df(spark, ROWS), 8))
    assert [row[:2] for row in assignments] == ROWS
    assert_balanced_and_contiguous([row[2:] for row in assignments], 8)
    source_shard_counts = Counter(row[1:3] for row in assignments)
    assert all(
        abs(source_shard_counts[s, n] - SOURCE_COUNTS[s] / 8) <= 4
        for s in SOURCE_COUNTS
        for n in range(8)
    )
    assert assignments == collect_sorted_rows(
        assign_shards(create_corpus_df(spark, ROWS[::-1]).repartition(5), 8)
    )
    assert assignments != collect_sorted_rows(
        assign_shards(create_corpus_df(spark, ROWS), 8, seed=1)
    )


def test_duplicate_and_null_keys_get_distinct_slots(spark):
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, [(1, "a"), (1, "a"), (None, None)])
    )
    sharded_df = assign_shards(docs_df, 8)
    assert sorted(sharded_df.columns) == sorted(docs_df.columns)
    rows = collect_sorted_rows(sharded_df, "doc_id", "rank", "shard", "slot")
    assert [row[:2] for row in rows] == [(None, "extra"), (1, "extra"), (1, "extra")]
    assert_balanced_and_contiguous([row[2:] for row in rows], 8)


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(create_corpus_df(spark, ROWS), str(tmp_path / "shards"), 3)
    slots_by_shard = [
        [slot for f in sorted(d.glob("*.parquet")) for slot in pq.read_table(f)["slot"]]
        for d in tmp_path.glob("shards/shard=*")
    ]
    assert sum(map(len, slots_by_shard)) == len(ROWS)
    assert all(
        [s.as_py() for s in slots] == list(range(len(slots)))
        for slots in slots_by_shard
    )


def test_empty_table_has_no_shards(spark):
    assert assign_shards(create_corpus_df(spark, []), 8).isEmpty()
