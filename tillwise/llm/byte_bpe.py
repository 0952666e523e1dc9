"""Byte-level BPE encoding and decoding with a pretrained rank table.

A regex pre-tokenizes each text into pieces. Pieces that are already in the vocabulary are resolved
with a batched minimal perfect hash lookup. The rest are merged pairwise, lowest rank first, using a
heap over a linked list of bytes, which takes O(n log n) time in the length of the piece.

Encoding and decoding are column functions: they need no shuffle and leave other columns unchanged.
Null and empty texts encode to an empty array, and null or empty id arrays decode to empty bytes.
There are no special tokens. Rows are encoded independently and without truncation, and an empty
DataFrame produces an empty result.
"""

import base64
import os
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from tillwise.llm.batches import (
    make_arrow_udf,
    flatten_with_offsets,
    lengths_to_offsets,
)
from tillwise.llm.columns import encode_utf8
from tillwise.llm.perfect_hash import PerfectHash

# The split pattern that the public 50k rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Letters and digits added after Unicode 16, as hexadecimal code points. tiktoken treats them as
# symbols, so we must too, even if the regex package supports a newer Unicode version.
_NEWER_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
_NEWER_UNICODE_CLASS = "[{}]".format(
    "".join(regex.sub(r"\w+", r"\\x{\g<0>}", _NEWER_UNICODE_RANGES).split())
)

# Limits on the per-task cache of merge results: number of entries, and piece length in bytes.
_MAX_CACHED_PIECES = 400_000
_MAX_CACHED_PIECE_LENGTH = 32


class Vocabulary:
    """Token ranks and their split pattern, with the batch kernels that run on executors."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary must rank each of the 256 single bytes"
            )
        self.ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._table = PerfectHash(list(ranks))
        self._rank_in_slot = [ranks[token] for token in self._table.keys]

    @classmethod
    def load(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a file of "<base64 token> <rank>" lines, by default from ``$TOKENIZER_DIR``."""
        rank_file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        lines = filter(None, map(bytes.split, rank_file.read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode_batch(
        self, texts: list[bytes], cache: dict[bytes, tuple]
    ) -> pa.ListArray:
        """Encode a batch of texts to token ids, looking up each distinct piece only once."""
        text_pieces = [pa.array(pieces, pa.string()) for pieces in self._split(texts)]
        pieces = (
            pa.chunked_array(text_pieces, pa.string())
            .combine_chunks()
            .dictionary_encode()
        )
        unique_pieces = (
            pieces.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        )
        encoded = [
            (self._rank_in_slot[slot],) if slot >= 0 else self._merged(piece, cache)
            for piece, slot in zip(
                unique_pieces, self._table.slots(unique_pieces).tolist()
            )
        ]
        ids_by_piece = pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, encoded))),
            np.fromiter(chain.from_iterable(encoded), np.int32),
        )
        ids, piece_offsets = flatten_with_offsets(ids_by_piece.take(pieces.indices))
        return pa.ListArray.from_arrays(
            piece_offsets[lengths_to_offsets(list(map(len, text_pieces)))], ids
        )

    def tokens_by_id(self) -> pa.Array:
        """Return the token bytes indexed by id, with null for unassigned ids."""
        tokens = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary()
        )

    def _split(self, texts: list[bytes]) -> Iterator[list[str]]:
        decoded = [text.decode(errors="replace") for text in texts]
        masked = pc.replace_substring_regex(
            pa.array(decoded, pa.string()), _NEWER_UNICODE_CLASS, "\ufffd"
        )
        for text, masked_text in zip(decoded, masked.to_pylist()):
            if masked_text == text:
                yield self._pattern.findall(text)
            else:
                yield [
                    text[slice(*match.span())]
                    for match in self._pattern.finditer(masked_text)
                ]

    def _merged(self, piece: bytes, cache: dict[bytes, tuple]) -> tuple[int, ...]:
        ids = cache.get(piece)
        if ids is None:
            ids = merge_bytes(piece, self.ranks)
            if (
                len(cache) < _MAX_CACHED_PIECES
                and len(piece) <= _MAX_CACHED_PIECE_LENGTH
            ):
                cache[piece] = ids
        return ids


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode each text to an ``array<int>`` of token ids, without truncation."""

    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache: dict[bytes, tuple] = {}
        for texts in batches:
            yield vocabulary.encode_batch(texts.to_pylist(), cache)

    return make_arrow_udf(encode_texts, "array<int>")(encode_utf8(text))


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode each array of token ids to bytes, or to null if it contains a null or unknown id."""
    tokens = vocabulary.tokens_by_id()

    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (_decode_ids(id_lists, tokens) for id_lists in batches)

    return make_arrow_udf(decode_ids, "binary")(ids)


def pack_and_decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Return a struct of the ids ``packed`` as little-endian uint32 and their ``decoded`` bytes.

    When applied directly to the output of ``encode``, both UDFs share a single Python worker.
    """
    tokens = vocabulary.tokens_by_id()

    def pack_and_decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            fields = [_pack_ids(id_lists), _decode_ids(id_lists, tokens)]
            yield pa.StructArray.from_arrays(fields, ["packed", "decoded"])

    return make_arrow_udf(
        pack_and_decode_ids, "struct<packed: binary, decoded: binary>"
    )(ids)


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> tuple[int, ...]:
    """Encode ``piece`` by applying BPE merges, lowest rank first and leftmost first on ties.

    The segment starting at ``i`` ends at ``next_pos[i]``, which is 0 once it has been merged into
    the previous segment. The heap uses lazy deletion: an entry is skipped as stale if its two
    segments no longer cover the recorded span.
    """
    size, get_rank = len(piece), ranks.get
    next_pos = [*range(1, size + 1), 0]
    prev_pos = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_pos[start]
        if not middle or next_pos[middle] != end:
            continue
        next_pos[start], next_pos[middle], prev_pos[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_pos[start] : end])) is not None:
            heappush(heap, (rank, prev_pos[start], end))
        if end < size and (rank := get_rank(piece[start : next_pos[end]])) is not None:
            heappush(heap, (rank, start, next_pos[end]))
    return tuple([ranks[piece[start:end]] for start, end in enumerate(next_pos) if end])


def _decode_ids(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    values, offsets = flatten_with_offsets(id_lists)
    in_range = (values >= 0) & (values < len(tokens))
    token_bytes = tokens.take(
        pa.array(np.where(in_range, values, 0).astype(np.int32), mask=~in_range)
    )
    return pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")


def _pack_ids(id_lists: pa.Array) -> pa.Array:
    values, offsets = flatten_with_offsets(id_lists)
    packed = values.astype("<u4")
    return pa.array(
        [packed[start:end].tobytes() for start, end in zip(offsets, offsets[1:])],
        pa.binary(),
    )
