"""Tests that resharding minimizes bytes moved, preserves rows, and skips unaffected files."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from playtrends.llm import queries
from playtrends.llm.flow import plan_transfers
from playtrends.llm.resharding import compute_even_capacities, reshard, write_layout
from tests.llm.corpus import documents, edge_case_rows, read_sample_rows

shard_sizes_strategy = st.dictionaries(st.integers(0, 9), st.integers(0, 50))


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@given(
    shard_sizes_strategy,
    shard_sizes_strategy,
    st.lists(st.sampled_from("abc"), min_size=10, max_size=10),
)
@settings(max_examples=300, deadline=None, database=None)
def test_plan_minimizes_total_and_cross_zone_bytes(sizes, capacities, zones):
    assume(sum(sizes.values()) <= sum(capacities.values()))
    plan = plan_transfers(sizes, capacities, dict(enumerate(zones)))
    for shard in range(10):
        assert sum(t.size for t in plan if t.old == shard) == sizes.get(shard, 0)
        assert sum(t.size for t in plan if t.new == shard) <= capacities.get(shard, 0)
    surplus = [sizes.get(shard, 0) - capacities.get(shard, 0) for shard in range(10)]
    assert sum(t.size for t in plan if t.old != t.new) == sum(
        max(0, s) for s in surplus
    )
    surplus_by_zone = [
        sum(s for s, shard_zone in zip(surplus, zones) if shard_zone == zone)
        for zone in "abc"
    ]
    cross_zone_bytes = sum(t.size for t in plan if zones[t.old] != zones[t.new])
    assert cross_zone_bytes == sum(max(0, s) for s in surplus_by_zone)


def test_plan_bounds_transfer_count_and_rejects_insufficient_capacity():
    sizes = {shard: 10**9 + shard for shard in range(5000)}
    assert (
        len(plan_transfers(sizes, compute_even_capacities(sum(sizes.values()), 6000)))
        <= 11_000
    )
    with pytest.raises(ValueError):
        plan_transfers({0: 10}, {0: 4, 1: 5})


def test_rewrites_only_files_with_moved_rows(spark, tmp_path):
    docs_df = documents(spark, [(n, "x" * 84) for n in range(600)], partitions=4)
    old_layout = write_layout(docs_df, col("doc_id") % 3, str(tmp_path / "old"))
    new_layout = reshard(
        old_layout, {0: 20_000, 1: 18_000, 2: 20_000, 3: 2000}, str(tmp_path / "new")
    )
    assert new_layout.sizes() == {0: 20_000, 1: 18_000, 2: 20_000, 3: 2000}

    before, after = (
        {row.document.doc_id: row for row in x.read().collect()}
        for x in (old_layout, new_layout)
    )
    assert sum(before[n].shard != after[n].shard for n in range(600)) == 20
    replaced_files = {row.file for row in before.values()} - {
        row.file for row in after.values()
    }
    assert replaced_files == {before[n].file for n in before if after[n].shard == 3}
    assert len(replaced_files) == 1
    assert all(
        after[n] == row for n, row in before.items() if row.file not in replaced_files
    )
    assert_contiguous_slots(after.values())


def test_scaling_up_and_down_preserves_edge_case_rows(spark, tmp_path):
    docs_df = documents(spark, edge_case_rows())
    layout = write_layout(
        docs_df, col("doc_id") % 2, str(tmp_path / "with space" / "start")
    )
    total_bytes = sum(layout.sizes().values())
    for num_shards in (25, 1):
        layout = reshard(
            layout,
            compute_even_capacities(total_bytes, num_shards),
            str(tmp_path / str(num_shards)),
        )
        rows = layout.read().collect()
        assert Counter(row.document for row in rows) == Counter(docs_df.collect())
        assert {row.shard for row in rows} <= set(range(num_shards))
        assert_contiguous_slots(rows)


def test_empty_layout_stays_empty(spark, tmp_path):
    old_layout = write_layout(documents(spark, []), lit(0), str(tmp_path / "old"))
    assert (
        reshard(old_layout, compute_even_capacities(0, 4), str(tmp_path / "new"))
        .read()
        .isEmpty()
    )


def test_query_produces_forty_balanced_shards(spark, sample):
    texts = {
        doc_id: text.encode() for doc_id, text in read_sample_rows(sample("sf0.01"))
    }
    rows = queries.balanced_shards(spark, sample("sf0.01")).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    sizes = [sum(row.size for row in rows if row.shard == shard) for shard in range(40)]
    assert max(sizes) - min(sizes) <= max(row.size for row in rows)
    assert_contiguous_slots(rows)
