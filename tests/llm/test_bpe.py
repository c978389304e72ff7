import hashlib
import os
import random
import struct
import time
import tracemalloc

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from signalyard.llm import bpe, queries, tokens
from signalyard.llm.bpe import (
    BacktrackingTokenizer,
    BacktrackingEncoder,
    bpe_decode,
    bpe_encode,
)
from signalyard.llm.tokens import (
    SPLIT_PATTERN,
    TiktokenEncoder,
    pack_token_ids,
    read_ranks,
)
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, read_stored_rows
from tests.support.compare import assert_rows_equal

TEXT_FRAGMENTS = [
    *"ab  \n\t'stl.=-07é\u00a0\u2003\u0085日本の😀\x00\x1c",
    "the",
    "ing",
    "aaaa",
    "====",
    "<|endoftext|>",
]
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.mark.parametrize("encoder", [BacktrackingEncoder, TiktokenEncoder])
@pytest.mark.parametrize(
    "file", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_ids_match_reference_when_word_cache_overflows(monkeypatch, encoder, file):
    monkeypatch.setattr(tokens, "_MEMO_WORDS", 200)
    rng = random.Random(1)
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], file))
    reference = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    tokenizer = encoder(ranks)
    for _ in range(3):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40)))
            for _ in range(500)
        ]
        assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
            map(reference.encode_ordinary, texts)
        )
    assert tokenizer.encode(pa.array([None, ""])).to_pylist() == [[], []]


def test_cached_words_are_not_reencoded_at_line_breaks(ranks, merging, monkeypatch):
    tokenizer = TiktokenEncoder(ranks)
    cache_misses = []
    encode_words = tokenizer.encode_words
    monkeypatch.setattr(
        tokenizer,
        "encode_words",
        lambda words: cache_misses.extend(words) or encode_words(words),
    )
    text = "".join(
        f" last{end}\nfirst{start}" for end in range(20) for start in range(20)
    )
    for _ in range(2):
        assert tokenizer.encode(pa.array([text])).to_pylist() == [
            merging.encode_ordinary(text)
        ]
    assert len(cache_misses) == 40


def test_word_cache_handles_slot_collisions(ranks, merging):
    tokenizer = TiktokenEncoder(ranks)
    text = "".join(f" the-same{i:03d}the-same" for i in range(50))
    for _ in range(2):
        assert tokenizer.encode(pa.array([text])).to_pylist() == [
            merging.encode_ordinary(text)
        ]


def test_caching_a_word_does_not_copy_the_cache(ranks):
    tokenizer = TiktokenEncoder(ranks)
    tokenizer.encode(pa.array(["".join(f" word{i}" for i in range(50_000))]))
    bytes_before = pa.default_memory_pool().total_bytes_allocated()
    tokenizer.encode(pa.array([" another"]))
    assert pa.default_memory_pool().total_bytes_allocated() - bytes_before < 200_000


def test_token_pair_cache_uses_bounded_memory(ranks):
    tokenizer = BacktrackingTokenizer(ranks)
    rng = random.Random(1)
    tracemalloc.start()
    try:
        for _ in range(2000):
            tokenizer.encode("".join(rng.choices("etaoinshrdlu", k=20)))
        assert tracemalloc.get_traced_memory()[0] < 100_000
    finally:
        tracemalloc.stop()


def test_token_pair_cache_handles_slot_collisions(monkeypatch, ranks, merging):
    monkeypatch.setattr(bpe, "_MEMO_PAIRS", 7)
    tokenizer = BacktrackingTokenizer(ranks)
    rng = random.Random(1)
    pieces = [
        "!" * 11,
        *("".join(rng.choices("etaoinshrdlu", k=20)) for _ in range(300)),
    ]
    assert list(map(tokenizer.encode, pieces)) == list(
        map(merging.encode_ordinary, pieces)
    )


def test_earlier_merge_takes_precedence_over_longest_match():
    tokenizer = BacktrackingTokenizer(
        BYTE_RANKS | {b"bc": 256, b"ab": 257, b"aa": 258, b"xyz": 259}
    )
    assert tokenizer.encode("abc") == [97, 256]
    assert tokenizer.encode("aaa") == [258, 97]
    # No merge produces this token, so it is used only when it matches an entire piece.
    assert (tokenizer.encode("xyz"), tokenizer.encode("xyzz")) == (
        [259],
        [120, 121, 122, 122],
    )


def test_encodes_long_piece_in_linear_time(ranks, merging):
    tokenizer = BacktrackingTokenizer(ranks)
    for piece in ("a" * 20_001, "=" * 5001, "abracadabra" * 2000):
        start = time.process_time()
        ids = tokenizer.encode(piece)
        assert time.process_time() - start < 3
        assert ids == merging.encode_ordinary(piece)


@pytest.mark.parametrize("encoder", [BacktrackingEncoder, TiktokenEncoder])
def test_encodes_a_million_consecutive_spaces(ranks, encoder):
    ids = encoder(ranks).encode(pa.array([" " * 1_100_000 + " x", "a b"])).to_pylist()
    assert ids == [
        [ranks[b" "]] * 1_100_000 + [ranks[b" x"]],
        [ranks[b"a"], ranks[b" b"]],
    ]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256"):
        BacktrackingEncoder({b"a": 0})


def test_edge_case_rows_round_trip(spark, ranks, merging):
    texts = [*EDGE_CASE_TEXTS, "same", "same", "a long text, " * 100_000]
    docs = spark.createDataFrame(
        [(None, text, "clash") for text in texts], f"{DOCS_SCHEMA}, ids string"
    )
    actual = docs.withColumn("ids", bpe_encode(spark, "text", ranks)).select(
        "ids", bpe_decode(spark, "ids", ranks)
    )
    assert_rows_equal(
        actual,
        [
            (merging.encode_ordinary(text or ""), (text or "").encode())
            for text in texts
        ],
    )
    assert docs.limit(0).select(bpe_encode(spark, "text", ranks)).collect() == []


def test_handles_null_ids_and_invalid_utf8(spark, ranks):
    ids_df = spark.createDataFrame([(None,), ([64, None, 65],)], "ids array<int>")
    assert_rows_equal(
        ids_df.select(bpe_decode(spark, "ids", ranks), pack_token_ids("ids", 2)),
        [(b"", b""), (b"ab", b"@\0A\0")],
    )
    malformed_text = F.lit(b"a\xffb").cast("string")  # intentionally invalid UTF-8
    decoded = bpe_decode(spark, bpe_encode(spark, malformed_text, ranks), ranks)
    assert spark.range(1).select(decoded).first()[0] == "a\ufffdb".encode()


def test_bpe_round_trip(spark, corpus_dir, merging):
    def build_expected_row(doc_id, text):
        ids = merging.encode_ordinary(text or "")
        payloads = struct.pack(f"<{len(ids)}I", *ids), (text or "").encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    expected = [
        build_expected_row(*row)
        for row in read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, corpus_dir), expected)
