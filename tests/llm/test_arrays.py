from unittest.mock import Mock, call

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from signalyard.llm import arrays
from signalyard.llm.parcels import (
    pack_by_shard,
    pack_rows,
    hash_to_shard,
    unpack_columns,
    append_packed_columns,
)
from signalyard.llm.running import rank_distinct_values
from tests.llm.support import EDGE_CASE_TEXTS, split_words

TEXT_FRAGMENTS = [*"aAb \n\t\0é", "x" * 7, "x" * 8, "x" * 30]
NUMBERS = st.sampled_from(
    [0, 1, 255, 256, 2**16, 2**24 - 1, 2**24, 2**64 - 1]
) | st.integers(0, 2**64 - 1)


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), NUMBERS, NUMBERS)))
def test_pack_by_shard_preserves_row_order_within_shards(rows):
    shards, *columns = np.array(rows, np.uint64).reshape(-1, 3).T
    actual = zip(
        *(
            column.tolist()
            for column in unpack_columns(pack_by_shard(shards, columns), 2)
        )
    )
    assert list(actual) == [row[1:] for row in sorted(rows, key=lambda row: row[0])]


def test_appends_columns_to_packed_rows():
    first, second = unpack_columns(
        append_packed_columns(pack_rows(300, [np.arange(5)]), [np.full(5, 0.25)]), 2
    )
    assert (
        first.tolist() == list(range(5)) and second.view(float).tolist() == [0.25] * 5
    )


def test_hash_to_shard_partitions_by_hash_range():
    assert hash_to_shard(
        np.array([0, 2**63 - 1, 2**63, 2**64 - 1], np.uint64), 1000
    ).tolist() == [0, 499, 500, 999]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TEXTS)
        | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_word_hashes_match_iff_words_match(texts):
    counts, hashes = arrays.hash_words(pa.array(texts, pa.string()))
    words = [word for text in texts for word in split_words(text, lower=True)]
    assert counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


@given(st.lists(NUMBERS))
def test_key_groups_handle_keys_differing_only_in_low_bits(keys):
    keys = np.array(keys, np.uint64)
    for groups in (arrays.KeyGroups(keys), arrays.KeyGroups(keys, by=keys % 2)):
        assert sorted(zip(keys[groups.examples], groups.sizes)) == list(
            zip(*np.unique(keys, return_counts=True))
        )
        assert groups.spread(keys[groups.examples]).tolist() == keys.tolist()


def test_blocks_are_bounded_and_never_split_a_text(monkeypatch):
    monkeypatch.setattr(arrays, "BLOCK_BYTES", 100)
    texts = [None, "x" * 500, *["y" * 30] * 9, ""]
    batches = [
        pa.record_batch({"text": pa.array(texts[offset : offset + 5], pa.string())})
        for offset in (0, 5, 10)
    ]
    text_blocks = [block["text"].to_pylist() for block in arrays.blocks(batches)]
    assert sum(text_blocks, []) == texts and max(map(len, text_blocks)) == 3


def test_iter_text_blocks_yields_small_blocks_and_releases_memory(monkeypatch):
    pools = Mock()
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pools.default)
    monkeypatch.setattr(pa, "system_memory_pool", lambda: pools.system)
    texts = [None, *["x" * 1024] * 4000]
    text_blocks = [
        block.to_pylist() for block in arrays.iter_text_blocks(pa.array(texts))
    ]
    assert sum(text_blocks, []) == texts and max(map(len, text_blocks)) <= 1024
    assert pools.mock_calls == [
        call.default.release_unused(),
        call.system.release_unused(),
    ]


def test_ranks_follow_code_point_order_across_partitions(spark):
    names = ["", "B", "a", *(f"s{i}" for i in range(200)), "é", "\uffff", "😀"]
    names_df = spark.createDataFrame(
        [(name,) for name in [None, *names, *names]], "name string"
    )
    assert dict(rank_distinct_values(names_df).collect()) == {
        name: rank for rank, name in enumerate([*sorted(names), None])
    }
