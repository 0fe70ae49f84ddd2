"""Byte-level BPE encoding and decoding of whole texts, with a vocabulary of merge ranks."""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import regex
from pyspark.sql import DataFrame

from meterhouse.errors import ConfigurationError
from meterhouse.llm.frames import column, sanitize_text
from meterhouse.llm.tasks import add_computed_columns

# The pre-tokenisation pattern the public rank files were trained with. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

_BIT_MASKS = [1 << bit for bit in range(256)]
_CACHED_PRETOKENS = 690_000
_MAX_CACHED_PRETOKEN_LENGTH = 40
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def encode_texts(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    text_col: str = "text",
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Add each text's ``token_ids`` and ``n_tokens``, in one pass without a shuffle.

    The ids are an array or, with ``packed``, a buffer of little-endian unsigned 32-bit integers that training
    data loaders can memory-map. ``round_trip`` also adds ``decoded``, the bytes that the ids decode to.

    Null or empty text produces no ids, and special tokens are encoded as plain text. Merges of equal rank
    are applied leftmost first. Runtime is near-linear in pre-token length, even for very long pre-tokens.
    All rows are preserved, including duplicates, and empty input gives empty output. Output columns
    overwrite existing columns of the same name.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(texts: list[str]) -> list[tuple]:
        rows = []
        for text in texts:
            encoded = broadcast_tokenizer.value.encode(text)
            ids = np.frombuffer(encoded, "<i4")
            row = (encoded if packed else ids, len(ids))
            rows.append(
                (*row, broadcast_tokenizer.value.decode(ids)) if round_trip else row
            )
        return rows

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    return add_computed_columns(
        docs,
        sanitize_text(text_col),
        encode_batch,
        f"{schema}, decoded binary" if round_trip else schema,
    )


def decode_tokens(
    rows: DataFrame, tokenizer: Tokenizer, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids, in array or packed form, and add the bytes as ``decoded``.

    A null list decodes to empty bytes. Null and out-of-vocabulary ids decode to U+FFFD.
    """
    broadcast_tokenizer = rows.sparkSession.sparkContext.broadcast(tokenizer)

    def to_id_array(ids: bytes | list | None) -> np.ndarray:
        if isinstance(ids, bytes):
            return np.frombuffer(ids, "<i4")
        return np.array(
            [-1 if token_id is None else token_id for token_id in ids or []], np.int64
        )

    def decode_batch(batch: list) -> list[tuple]:
        return [(broadcast_tokenizer.value.decode(to_id_array(ids)),) for ids in batch]

    return add_computed_columns(rows, column(ids_col), decode_batch, "decoded binary")


class Tokenizer:
    """A byte-level BPE tokenizer. Each token's rank is both its id and its merge priority."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ConfigurationError(
                "a byte-level vocabulary must hold all 256 single bytes"
            )
        self._pattern = regex.compile(pattern)
        self._encoded = _PretokenCache(ranks)
        self._tokens = np.full(max(ranks.values()) + 2, _REPLACEMENT_BYTES, object)
        for token, rank in ranks.items():
            self._tokens[rank] = token

    @classmethod
    def from_file(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Load a file with one base64 token and rank per line. Defaults to the multilingual file in ``$TOKENIZER_DIR``."""
        if path is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise ConfigurationError(
                    "pass the path of a rank file, or set TOKENIZER_DIR"
                )
            path = os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, text: str) -> bytes:
        """Encode text as token ids packed into little-endian 32-bit integers."""
        return b"".join(
            map(
                self._encoded.__getitem__, self._pattern.findall(text, concurrent=False)
            )
        )

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes."""
        unknown_id = len(self._tokens) - 1
        return b"".join(
            self._tokens[
                np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
            ].tolist()
        )


class RankQueue:
    """A priority queue of merge positions, with one bucket per rank indexed by a two-level bitmap.

    Each set bit in a 256-bit word marks a non-empty bucket, and each set bit in the summary marks a
    non-zero word. Finding the lowest queued rank therefore takes one find-first-set per level.
    """

    def __init__(self, num_ranks: int) -> None:
        self._buckets: list[list[int]] = [[] for _ in range(num_ranks)]
        self._words = [0] * ((num_ranks >> 8) + 1)
        self._summary = 0

    def push(self, rank: int, position: int) -> None:
        """Enqueue ``position`` with priority ``rank``."""
        heappush(self._buckets[rank], position)
        self._words[rank >> 8] |= _BIT_MASKS[rank & 255]
        self._summary |= 1 << (rank >> 8)

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop and yield the smallest ``(rank, position)`` until empty, including entries pushed during iteration."""
        buckets, words = self._buckets, self._words
        while summary := self._summary:
            word_bit = summary & -summary
            word_index = word_bit.bit_length() - 1
            word = words[word_index]
            bucket_bit = word & -word
            rank = (word_index << 8) + bucket_bit.bit_length() - 1
            position = heappop(buckets[rank])
            if not buckets[rank]:
                words[word_index] = word ^ bucket_bit
                if word == bucket_bit:
                    self._summary = summary ^ word_bit
            yield rank, position


class _PretokenCache(dict):
    """A bounded cache from pre-tokens to packed token ids, computed on a cache miss."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self._ranks = ranks
        self._queue = RankQueue(max(ranks.values()) + 1)

    def __missing__(self, pretoken: str) -> bytes:
        content = pretoken.encode()
        ids = [self._ranks[content]] if content in self._ranks else self._merge(content)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(pretoken) <= _MAX_CACHED_PRETOKEN_LENGTH:
            if len(self) >= _CACHED_PRETOKENS:
                # Evict the newest entries, since frequent pre-tokens tend to be cached early.
                for _ in range(_CACHED_PRETOKENS // 4):
                    self.popitem()
            self[pretoken] = packed
        return packed

    def _merge(self, content: bytes) -> list[int]:
        """Apply BPE merges using a doubly linked list of tokens, each indexed by its starting byte offset."""
        ranks = self._ranks
        queue = self._queue
        size = len(content)
        next_offset = list(range(1, size + 1))
        prev_offset = list(range(-1, size))
        pair_rank = [
            *(ranks.get(content[left : left + 2]) for left in range(size - 1)),
            None,
        ]

        def update_pair(left: int) -> None:
            right = next_offset[left]
            rank = pair_rank[left] = (
                ranks.get(content[left : next_offset[right]]) if right < size else None
            )
            if rank is not None:
                queue.push(rank, left)

        for left, rank in enumerate(pair_rank):
            if rank is not None:
                queue.push(rank, left)
        for rank, left in queue.drain():
            if pair_rank[left] != rank:
                continue  # Stale entry: one of the two tokens was merged after this pair was queued.
            right = next_offset[left]
            pair_rank[right] = None
            next_offset[left] = next_offset[right]
            prev_offset[next_offset[right]] = left
            update_pair(left)
            if left:
                update_pair(prev_offset[left])

        ids, position = [], 0
        while position < size:
            ids.append(ranks[content[position : next_offset[position]]])
            position = next_offset[position]
        return ids
