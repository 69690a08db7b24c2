"""Tests for tokenization, tiered sequence packing, and load balancing of training steps."""

import os
import random
from collections import Counter, defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelgrove.llm import queries
from reelgrove.llm.packing import PackingSettings, pack_documents
from reelgrove.llm.tiers import Piece, TieredPool
from reelgrove.llm.tokens import DEFAULT_TOKENIZER, TextEncoder
from tests.llm.corpora import docs_from_texts, generate_text, docs_from_rows


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path(DEFAULT_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def group_contiguous_pieces(
    pieces: list, key_col: str, offset_col: str
) -> dict[int, list]:
    """Group pieces by ``key_col`` and assert each group is contiguous from 0 in ``offset_col``."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        groups[piece[key_col]].append(piece)
    for group in groups.values():
        ends = list(accumulate(piece.length for piece in group))
        assert [piece[offset_col] for piece in group] == [0, *ends[:-1]]
    return groups


def unpack_rows(pieces: list) -> Counter:
    """Reassemble packed pieces into a Counter of ``(doc_id, *token_ids)`` rows."""
    for sequence in group_contiguous_pieces(pieces, "sequence_id", "offset").values():
        assert sum(piece.length for piece in sequence) <= sequence[0].tier
    rows = group_contiguous_pieces(pieces, "row_no", "start").values()
    reassembled = (
        (row[0].doc_id, b"".join(piece.ids for piece in row)) for row in rows
    )
    return Counter(
        (doc_id, *np.frombuffer(ids, "<u4").tolist()) for doc_id, ids in reassembled
    )


def test_query_packs_every_token_exactly_once(
    spark, supplied_dir, supplied_texts, ids_of
):
    pieces = queries.packed_sequences(spark, supplied_dir).collect()
    by_document = group_contiguous_pieces(pieces, "doc_id", "start")
    assert by_document.keys() == supplied_texts.keys()
    for doc_id, doc_pieces in by_document.items():
        ids = np.array(ids_of(supplied_texts[doc_id]), "<u4")
        assert (
            {piece.doc_tokens for piece in doc_pieces}
            == {len(ids)}
            == {sum(p.length for p in doc_pieces)}
        )
        assert all(
            p.ids_crc32 == crc32(ids[p.start : p.start + p.length]) for p in doc_pieces
        )

    sequences = group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    padding = [
        sequence[0].tier - sum(piece.length for piece in sequence)
        for sequence in sequences
    ]
    assert min(padding) == 0 and sum(padding) < 0.003 * sum(
        piece.length for piece in pieces
    )

    token_counts = Counter()
    costs = defaultdict(Counter)
    last_step = max(piece.step for piece in pieces if piece.tier == 1024)
    for piece in (
        piece for piece in pieces if piece.tier == 1024 and piece.step < last_step
    ):
        token_counts[piece.step, piece.worker] += piece.length
        costs[piece.step][piece.worker] += piece.length**2
    assert len(token_counts) == 8 * last_step
    assert 7 * 1024 < min(token_counts.values()) <= max(token_counts.values()) == 8192
    assert all(
        max(step.values()) < 1.02 * min(step.values()) for step in costs.values()
    )


def test_long_windows_are_filled_from_shorter_tiers():
    pool = TieredPool([4, 8, 16])
    for doc_index, length in enumerate([27, 3, 5, 7, 6, 2, 2]):
        pool.add(doc_index, length)
    assert list(pool.windows()) == [
        (16, [Piece(16, 0, 0)]),
        (16, [Piece(11, 0, 16), Piece(5, 2, 0)]),
        (8, [Piece(7, 3, 0), Piece(1, 5, 0)]),
        (8, [Piece(6, 4, 0), Piece(2, 6, 0)]),
        (4, [Piece(3, 1, 0), Piece(1, 5, 1)]),
    ]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(5)
    fragments = [
        *" \n\t\r\x0b\x1c\x85\xa0\u2003\ufeff'.7²ßİ书😀\u0301\0",
        "'s",
        "'LL",
        "the",
        "  ",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(1000)]
    texts += [
        "",
        "a <|endoftext|> b",
        "".join(map(chr, range(0x800))),
        " " * 1_100_000 + "x",
    ]
    encoder = TextEncoder.from_file(tokenizer_path(name))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    for text in texts:
        assert (
            encoder.encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_packing_with_small_pools_and_shards_is_partition_invariant(
    spark, ids_of, nothing_fits
):
    texts = [generate_text(n, 3 * n) for n in range(60)]
    docs = docs_from_texts(spark, texts)
    encoder = TextEncoder.from_file()
    settings = PackingSettings(tiers=(16, 64), shard_bytes=10_000, pool_tokens=300)
    pieces = sorted(pack_documents(docs, encoder, settings).collect())
    assert unpack_rows(pieces) == Counter(
        (doc_id, *ids_of(text)) for doc_id, text in enumerate(texts)
    )
    assert (
        sorted(pack_documents(docs.repartition(3), encoder, settings).collect())
        == pieces
    )


def test_hot_key_is_distributed_across_shards(spark):
    docs = docs_from_rows(spark, [(1, generate_text(1, 20), "web")] * 400)
    pieces = pack_documents(
        docs, TextEncoder.from_file(), PackingSettings(shard_bytes=5_000)
    ).collect()
    rows_per_shard = Counter(
        row_no >> 32 for row_no in {piece.row_no for piece in pieces}
    )
    assert rows_per_shard.total() == 400 and max(rows_per_shard.values()) < 150


def test_edge_case_tables(awkward, ids_of):
    pieces = pack_documents(awkward.docs, TextEncoder.from_file()).collect()
    assert unpack_rows(pieces) == Counter(
        (doc_id, *ids_of(text)) for doc_id, text, _ in awkward.rows
    )
