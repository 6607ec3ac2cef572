"""Tokenize documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from roadgauge.llm.batches import flatten_bytes, slice_batches

PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)

_TOKEN_ID_DTYPE = np.dtype("<u4")
_MAX_CACHE_BYTES = 24 << 20
# Byte-level vocabularies map bytes that are unprintable in Latin-1 to code points from U+0100 up.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_BYTE_TO_CODEPOINT = [
    256 + _UNPRINTABLE_BYTES.index(b) if b in _UNPRINTABLE_BYTES else b
    for b in range(256)
]


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, piece_tokens: int, end_id: int = 0
) -> DataFrame:
    """Return one row per piece with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each text is encoded without adding special tokens, then ``end_id`` is appended. Only documents
    longer than ``piece_tokens`` are split, and only the first piece may be shorter than that.
    ``start`` is the piece's token offset in the document. ``ids`` is packed little-endian uint32.

    Null text is treated as empty and produces only the end id; long texts are never truncated. Rows
    with null or duplicate ids are treated as separate documents. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, _splits_at_words(tokenizer_json))
    )
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(nvl(text, '')) AS text"
    )
    return texts.mapInArrow(
        partial(_tokenize_batches, tokenizer_broadcast, piece_tokens, end_id),
        from_arrow_schema(PIECE_SCHEMA),
    )


def _splits_at_words(tokenizer_json: str) -> bool:
    """Return whether tokens are guaranteed not to cross a ``_find_word_boundaries`` boundary."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            t["lstrip"] or t["rstrip"] or set(t["content"]) & set(" .,!\n")
            for t in added_tokens
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the adjacent byte pairs that a byte-level tokenizer always splits."""
    is_letter = ((data | 32) - np.uint8(ord("a"))) < 26
    is_space = data == ord(" ")
    is_punct = (data == ord(".")) | (data == ord(",")) | (data == ord("!"))
    is_newline = data == ord("\n")
    boundaries = (
        is_letter[:-1] & is_punct[1:]
        | (is_letter | is_punct)[:-1] & (is_space | is_newline)[1:]
    )
    boundaries[:-1] |= is_space[1:-1] & is_letter[2:]
    return boundaries


class _CachingEncoder:
    """Caches token ids per distinct word, which is several times faster than encoding full texts."""

    def __init__(self, tokenizer_json: str, splits_at_words: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._splits_at_words = splits_at_words
        self._known = pa.schema(
            {"chunk": pa.large_string(), "ids": pa.binary()}
        ).empty_table()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text."""
        data, offsets = flatten_bytes(texts)
        boundaries = np.zeros(len(data) + 1, bool)
        if self._splits_at_words:
            boundaries[1:-1] = _find_word_boundaries(data)
        boundaries[offsets] = True
        chunk_offsets = np.flatnonzero(boundaries)
        chunks = pa.LargeStringArray.from_buffers(
            len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
        ).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        return [
            ids[start:end].tobytes()
            for start, end in pairwise(
                id_offsets[np.searchsorted(chunk_offsets, offsets)]
            )
        ]

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of distinct chunks, tokenizing and caching any misses.

        The cache is an Arrow table, which uses a quarter of the memory of a dict.
        """
        if self._known.nbytes > _MAX_CACHE_BYTES:
            self._known = self._known.schema.empty_table()
        chunk_indices = pc.index_in(self._known["chunk"], chunks)
        hit_indices = chunk_indices.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(chunk_indices.is_valid())
        miss_indices = np.delete(np.arange(len(chunks)), hit_indices)
        new_chunks = chunks.take(miss_indices)
        new_ids = pa.array(
            map(self._tokenize, new_chunks.to_numpy(zero_copy_only=False)), pa.binary()
        )
        if len(new_chunks):
            self._known = pa.concat_tables(
                [self._known, pa.table({"chunk": new_chunks, "ids": new_ids})]
            )
        order = np.argsort(np.concatenate([hit_indices, miss_indices]))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(order)

    def _tokenize(self, chunk: str) -> bytes:
        """Tokenize a chunk. Plain words skip pre-tokenization and go directly to the model."""
        if self._splits_at_words and chunk.removeprefix(" ").isalpha():
            byte_level_text = (
                chunk.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
            )
            ids = [token.id for token in self._model.tokenize(byte_level_text)]
        else:
            ids = self._tokenizer.encode(chunk, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)


def _tokenize_batches(
    tokenizer: Broadcast,
    piece_tokens: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = _CachingEncoder(*tokenizer.value)
    end_id_bytes = np.array(end_id, _TOKEN_ID_DTYPE).tobytes()
    for batch in slice_batches(batches):
        pieces = []
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            ids += end_id_bytes
            num_tokens = len(ids) // _TOKEN_ID_DTYPE.itemsize
            piece_offsets = [
                0,
                *range(
                    (num_tokens - 1) % piece_tokens + 1, num_tokens + 1, piece_tokens
                ),
            ]
            for piece_index, (start, end) in enumerate(pairwise(piece_offsets)):
                pieces.append(
                    (
                        doc_id,
                        piece_index,
                        start,
                        end - start,
                        ids[
                            start
                            * _TOKEN_ID_DTYPE.itemsize : end
                            * _TOKEN_ID_DTYPE.itemsize
                        ],
                    )
                )
        yield pa.record_batch(list(zip(*pieces)), schema=PIECE_SCHEMA)
    del encoder
    pa.default_memory_pool().release_unused()
