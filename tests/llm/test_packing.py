"""Tests for packing against sequential best-fit decreasing, and for lossless token round trips."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfcast.llm import queries, tokenization
from shelfcast.llm.blocks import TextBlock
from shelfcast.llm.packing import assemble_sequences, best_fit_decreasing, pack_pieces
from shelfcast.llm.tokenization import ID_TYPE, CachingEncoder, tokenize_into_pieces
from tests.llm.texts import TextGenerator, make_documents_df, read_rows
from tests.support import assert_same_rows


def pack_sequentially(lengths: list[int], capacity: int) -> list[int]:
    sequence_sizes = []
    for length in sorted(lengths, reverse=True):
        candidate_sizes = [size for size in sequence_sizes if size + length <= capacity]
        if candidate_sizes:
            sequence_sizes[sequence_sizes.index(max(candidate_sizes))] += length
        else:
            sequence_sizes.append(length)
    return sorted(sequence_sizes)


def test_bulk_placement_matches_sequential_packing():
    rng = random.Random(15)
    for _ in range(300):
        capacity = rng.choice([1, 7, 16, 50])
        lengths = rng.choices(
            rng.choices(range(1, capacity + 1), k=6), k=rng.randint(0, 80)
        )
        sequence_sizes = Counter()
        for placement in best_fit_decreasing(Counter(lengths), capacity):
            for piece_index in range(placement.end_rank - placement.first_rank):
                sequence_index, slot = divmod(piece_index, placement.each)
                sequence_id = placement.first_sequence + sequence_index
                assert (
                    sequence_sizes[sequence_id]
                    == placement.first_offset + slot * placement.length
                )
                sequence_sizes[sequence_id] += placement.length
        assert sorted(sequence_sizes) == list(range(len(sequence_sizes)))
        assert sorted(sequence_sizes.values()) == pack_sequentially(lengths, capacity)


def test_packing_plan_size_is_bounded_for_large_piece_counts():
    rng = random.Random(16)
    counts = {length: rng.randrange(10**9) for length in range(1, 2049)}
    assert len(list(best_fit_decreasing(counts, 2048))) < 20_000


@pytest.mark.usefixtures("tokenizers_present")
@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenization, "_REMEMBERED_BYTES", 30_000)
    rng = random.Random(17)
    tokenizer_path = queries.get_tokenizer_path(name)
    fragments = [
        *" " * 8,
        *"\n\n\t\r\x00\x1c\x85\xa0 　'.1aé大😀",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    encoder = CachingEncoder(Path(tokenizer_path).read_text())
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for _ in range(30):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(60)
        ]
        ids, offsets = encoder.encode(TextBlock.of(pa.array(texts)))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


@pytest.mark.usefixtures("tokenizers_present")
def test_layout_contains_every_token_once_without_gaps(spark, data_dir):
    tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    expected = []
    for doc_id, text in read_rows(data_dir):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], ID_TYPE
        )
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (doc_id, piece_index, start, end - start, zlib.crc32(ids[start:end]))
            )
    layout = (
        queries.best_fit_packing(spark, data_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert_same_rows([row[:5] for row in layout], expected)
    sequence_sizes = defaultdict(int)
    for row in layout:
        assert row.offset == sequence_sizes[row.sequence_id]
        sequence_sizes[row.sequence_id] += row.length
    assert sorted(sequence_sizes.values()) == pack_sequentially(
        [row.length for row in layout], 2048
    )


@pytest.mark.usefixtures("tokenizers_present", "as_if_large")
def test_assembled_sequences_decode_to_original_documents(spark):
    generator = TextGenerator(18)
    tokenizer_path = queries.get_tokenizer_path(queries.PACKING_TOKENIZER)
    texts = [generator.prose(generator.randint(0, 9)) for _ in range(60)] + [
        "same length"
    ] * 40
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, enumerate(texts)), tokenizer_path, 64, 50256
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    decoded = {}
    for sequence in assemble_sequences(pack_pieces(pieces_df, 64)).collect():
        pieces = np.split(np.frombuffer(sequence.ids, ID_TYPE), sequence.offsets[1:])
        decoded |= zip(
            sequence.doc_ids,
            tokenizer.decode_batch([piece.tolist() for piece in pieces]),
        )
    assert decoded == dict(enumerate(texts))
    with pytest.raises(ValueError, match="no length from 1 to 2"):
        pack_pieces(pieces_df, 2)
