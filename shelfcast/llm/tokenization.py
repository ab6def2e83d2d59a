"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
import os
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm.arrays import counts_to_offsets, ranges
from shelfcast.llm.blocks import (
    BLOCK_BYTES,
    Columns,
    TextBlock,
    map_blocks,
    release_memory,
)

ID_TYPE = np.dtype("<u4")

# A worker clears its cache of words and token ids once it exceeds this size.
_REMEMBERED_BYTES = 64 << 20
_WORDS_PER_STRING = 512
_STRINGS_PER_CALL = 64

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def _encodes_word_by_word(definition: dict) -> bool:
    """Check for a plain byte-level tokenizer whose tokens never cross a word boundary."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            token["content"].isascii()
            and token["content"].split() == [token["content"]]
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition["added_tokens"]
        )
    )


def _word_breaks(data: bytes) -> np.ndarray:
    """Return a mask of the spaces and line feeds that directly follow a non-whitespace character.

    Only printable ASCII and U+00C0 to U+07FF are recognized, which is cheap and sufficient.
    """
    values = np.frombuffer(bytes(2) + data + bytes(1), np.uint8)
    lead_byte = values[:-2]
    prev_byte = values[1:-1]
    current_byte = values[2:]
    after_non_whitespace = (prev_byte - 0x21 <= 0x7E - 0x21) | (
        lead_byte - 0xC3 <= 0xDF - 0xC3
    )
    return after_non_whitespace & ((current_byte == 0x20) | (current_byte == 0x0A))


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word when this does not change the output."""

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = _encodes_word_by_word(json.loads(definition))
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.remembered = pa.table(
            dict.fromkeys(("word", "ids"), pa.array([], pa.large_binary()))
        )

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
        if not self.by_word:
            return self._encode_whole(block)
        is_boundary = _word_breaks(block.data)
        is_boundary[block.offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = TextBlock(block.data, word_offsets).to_arrow().dictionary_encode()
        ids = TextBlock.of(self._look_up(words.dictionary).take(words.indices))
        offsets = (
            ids.offsets[np.searchsorted(word_offsets, block.offsets)]
            // ID_TYPE.itemsize
        )
        return np.frombuffer(ids.data, ID_TYPE), offsets

    def _encode_whole(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array(encoding.ids, ID_TYPE)
            for texts in batched(map(bytes.decode, block), _STRINGS_PER_CALL)
            for encoding in self.tokenizer.encode_batch_fast(
                list(texts), add_special_tokens=False
            )
        ]
        return np.concatenate([np.empty(0, ID_TYPE), *encoded]), counts_to_offsets(
            list(map(len, encoded))
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, caching any misses. ``words`` must be distinct."""
        if self.remembered.nbytes > _REMEMBERED_BYTES:
            self.remembered = self.remembered.schema.empty_table()
        word_indices = pc.index_in(self.remembered["word"], words)
        hit_indices = word_indices.drop_null()
        cached_ids = self.remembered["ids"].filter(word_indices.is_valid())
        miss_indices = np.delete(np.arange(len(words)), hit_indices.to_numpy())
        new_words = words.take(miss_indices)
        new_ids = self._encode_words(TextBlock.of(new_words)).to_arrow()
        new_entries = pa.table({"word": new_words, "ids": new_ids})
        self.remembered = pa.concat_tables([self.remembered, new_entries])
        input_order = np.argsort(np.concatenate([hit_indices.to_numpy(), miss_indices]))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(input_order)

    def _encode_words(self, block: TextBlock) -> TextBlock:
        """Encode concatenated words to reduce tokenizer calls, then split ids by byte offset."""
        is_string_boundary = ~_word_breaks(block.data)[block.offsets]
        is_string_boundary[::_WORDS_PER_STRING] = True
        ids, _ = self._encode_whole(
            TextBlock(block.data, block.offsets[is_string_boundary])
        )
        offsets = np.searchsorted(
            counts_to_offsets(self.token_bytes[ids]), block.offsets
        )
        return TextBlock(ids.tobytes(), offsets * ID_TYPE.itemsize)


def _tokenize_and_split(
    shared: Broadcast, end_id: int, capacity: int, rows: pa.RecordBatch
) -> Columns:
    # Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
    worker_state = shared.value
    if "encoder" not in worker_state:
        worker_state["encoder"] = CachingEncoder(worker_state["definition"])
    # The tokenizer stays resident, so release memory freed by earlier blocks to limit peak usage.
    release_memory()
    ids, offsets = worker_state["encoder"].encode(TextBlock.of(rows["text"]))
    ids = np.insert(ids, offsets[1:], end_id)
    lengths = np.diff(offsets) + 1

    piece_counts = -(-lengths // capacity)
    row_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_indices = ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        lengths[row_indices]
        - (piece_counts[row_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    return {
        "doc_id": rows["doc_id"].take(row_indices),
        "piece": piece_indices,
        "start": starts,
        "length": ends - starts,
        "ids": TextBlock(
            ids.tobytes(), counts_to_offsets(ends - starts) * ID_TYPE.itemsize
        ).to_arrow(),
    }


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Return one row per piece: ``doc_id``, the ``piece`` index, ``start``, ``length`` and ``ids``.

    Each document is encoded using a ``tokenizers`` JSON file, without adding special tokens, and
    ``end_id`` is appended. Documents longer than ``capacity`` are split: the first piece holds the
    remainder and all others are full. ``ids`` holds little-endian unsigned 32-bit integers.

    Null or empty text yields only ``end_id``. Rows are processed independently, so null ids and
    duplicate rows are preserved. Other columns are ignored, and empty input produces empty output.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    text = F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    tokenize_batch = partial(_tokenize_and_split, tokenizer_broadcast, end_id, capacity)
    return map_blocks(
        documents.select("doc_id", text),
        tokenize_batch,
        _PIECES_SCHEMA,
        4 * BLOCK_BYTES,
    )
