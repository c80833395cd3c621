"""Byte-level byte-pair encoding (BPE) as a finite-state transducer, and streaming decoding.

BPE repeatedly merges the adjacent pair with the lowest rank, which appears to require the whole word. However, a
token sequence is the encoding of its bytes if and only if every adjacent pair re-encodes to the same two tokens.
This defines a nondeterministic automaton that guesses token boundaries and validates each adjacent pair. Its subset
construction is a deterministic transducer: it reads one byte at a time and emits a token as soon as all active
candidates agree on it, which for a fixed vocabulary happens within a bounded lookahead. The full transducer would be
far too large, so states are built lazily on first use.

Token ids are stored in a binary column of little-endian unsigned 32-bit integers, the layout that training jobs
memory-map. Encoding and decoding are narrow transformations: there is no shuffle, and tasks only need the vocabulary.
"""

import base64
import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.arrays import build_binary_array, get_text_buffers, iter_text_slices

# Pre-tokenization pattern. Tokens never span two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_BYTES = 4
MAX_TRANSITIONS = 500_000
REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()

_SLICE_BYTES = 2 << 20
_WORDS_PER_BATCH = 4096
# UTF-8 lead bytes of all characters that may be whitespace.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
# Maps each UTF-8 lead byte to its continuation byte count and the valid range of the first continuation byte.
_UTF8_LEAD_BYTES = {
    **dict.fromkeys(range(0xC2, 0xE0), (1, 0x80, 0xBF)),
    **dict.fromkeys(range(0xE1, 0xF0), (2, 0x80, 0xBF)),
    **dict.fromkeys(range(0xF1, 0xF4), (3, 0x80, 0xBF)),
    0xE0: (2, 0xA0, 0xBF),
    0xED: (2, 0x80, 0x9F),
    0xF0: (3, 0x90, 0xBF),
    0xF4: (3, 0x80, 0x8F),
}


def token_round_trip(
    spark: SparkSession, sf_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and SHA-256 digests of the ids and decoded text."""
    ranks = read_ranks(
        ranks_file
        or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    )
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    tokenized = docs.select(
        "doc_id", encode_and_decode(F.col("text"), ranks).alias("coded")
    )
    return tokenized.select(
        "doc_id",
        (F.octet_length("coded.ids") / ID_BYTES).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded token and its rank per line. The rank is also the token id."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(text: Column, ranks: dict[bytes, int]) -> Column:
    """Encode each full text as packed token ids, without special tokens. Null or empty text produces no ids.

    Rows are encoded independently. `ranks` must contain a token for every single-byte value.
    """
    vocabulary = SparkSession.active().sparkContext.broadcast({"ranks": ranks})

    @F.arrow_udf("binary")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(batches, vocabulary.value)

    # Mark the UDF nondeterministic so the optimizer does not inline it into every expression that uses its result.
    return encode_texts.asNondeterministic()(F.make_valid_utf8(text.cast("string")))


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """Decode packed token ids to text. Null becomes an empty string; unknown ids and invalid UTF-8 become U+FFFD."""

    @F.arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_slice = _make_decoder(ranks)
        return (
            decode_slice(chunk)
            for batch in batches
            for chunk in iter_text_slices(batch, _SLICE_BYTES)
        )

    return decode_ids(ids)


def encode_and_decode(text: Column, ranks: dict[bytes, int]) -> Column:
    """Round-trip text to verify a vocabulary, returning a struct of the token `ids` and the `decoded` text.

    Equivalent to chaining `encode` and `decode`, but avoids a second Python worker per task.
    """
    vocabulary = SparkSession.active().sparkContext.broadcast({"ranks": ranks})

    @F.arrow_udf("struct<ids: binary, decoded: string>")
    def round_trip_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_slice = _make_decoder(vocabulary.value["ranks"])
        for ids in _encode_batches(batches, vocabulary.value):
            yield pa.StructArray.from_arrays(
                [ids, decode_slice(ids)], ["ids", "decoded"]
            )

    return round_trip_texts.asNondeterministic()(F.make_valid_utf8(text.cast("string")))


def _encode_batches(
    batches: Iterator[pa.Array], vocabulary: dict
) -> Iterator[pa.Array]:
    # Python workers reuse broadcast values across tasks, so caching the transducer here preserves its built states.
    if "transducer" not in vocabulary:
        vocabulary["transducer"] = Transducer(vocabulary["ranks"])
    run = vocabulary["transducer"].run
    split = regex.compile(SPLIT_PATTERN).findall

    def encode_words(words: Sequence[str]) -> pa.Array:
        return pa.array(
            [
                b"".join([run(piece.encode()) for piece in split(word)])
                for word in words
            ],
            pa.binary(),
        )

    for texts in batches:
        yield from encode_by_word(texts, encode_words)


def _make_decoder(ranks: dict[bytes, int]) -> Callable[[pa.Array], pa.Array]:
    tokens = [REPLACEMENT] * (max(ranks.values()) + 2)
    stream = Utf8Stream()
    for token, rank in ranks.items():
        tokens[rank] = token
    is_fragment = np.array(
        [stream.feed(token) + stream.finish() != token for token in tokens]
    )

    def decode_slice(ids: pa.Array) -> pa.Array:
        data, offsets = get_text_buffers(ids)
        token_ids = np.minimum(data.view("<u4"), len(tokens) - 1)
        offsets = offsets // ID_BYTES
        # A token that is valid UTF-8 on its own decodes to itself and leaves the decoder in its initial state, so
        # only runs of fragment tokens need to go through the state machine.
        fragment_mask = np.append(is_fragment[token_ids], False)
        positions = np.flatnonzero(fragment_mask)
        fragment_mask[offsets] = False
        decoded_fragments = [
            stream.feed(tokens[token_id]) + (b"" if run_continues else stream.finish())
            for token_id, run_continues in zip(
                token_ids[positions].tolist(), fragment_mask[positions + 1].tolist()
            )
        ]
        token_ids[positions] = len(tokens) + np.arange(len(positions))
        pieces = pa.array(tokens + decoded_fragments, pa.binary()).take(token_ids)
        return pc.binary_join(
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pieces), b""
        ).cast(pa.string())

    return decode_slice


def encode_by_word(
    texts: pa.Array, encode_words: Callable[[Sequence[str]], pa.Array]
) -> Iterator[pa.Array]:
    """Yield the packed ids of each text, one slice at a time. Each distinct word is passed to `encode_words` once.

    Text is split into words before every space followed by a non-whitespace character, which is always the start of
    a `SPLIT_PATTERN` match.
    """
    starts_word = ~np.isin(np.arange(256), _WHITESPACE_LEAD_BYTES)
    slices = []
    for chunk in iter_text_slices(texts, _SLICE_BYTES):
        data, offsets = get_text_buffers(chunk)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & starts_word[data[1:]]
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        slices.append(
            (
                build_binary_array(data, bounds).dictionary_encode(),
                np.searchsorted(bounds, offsets).astype(np.int32),
            )
        )

    merged = pa.concat_arrays(
        [words.dictionary for words, _ in slices]
    ).dictionary_encode()
    distinct_words = merged.dictionary.view(pa.large_string())
    word_indices = merged.indices
    batch_starts = range(0, len(distinct_words) or 1, _WORDS_PER_BATCH)
    ids = pa.concat_arrays(
        [
            encode_words(distinct_words[i : i + _WORDS_PER_BATCH].to_pylist())
            for i in batch_starts
        ]
    )
    for words, row_offsets in slices:
        yield pc.binary_join(
            pa.ListArray.from_arrays(
                row_offsets, ids.take(word_indices.take(words.indices))
            ),
            b"",
        )
        word_indices = word_indices[len(words.dictionary) :]


class Transducer:
    """A lazily determinized BPE transducer for one vocabulary.

    A state represents the bytes read but not yet emitted. It stores their encoding if the input ends there, and the
    active candidates: completed tokens followed by a prefix of a longer token. When the cache reaches
    `max_transitions`, it is cleared and rebuilt on demand, which bounds memory without affecting results.
    """

    def __init__(self, ranks: dict[bytes, int], max_transitions: int = MAX_TRANSITIONS):
        self._ranks = ranks
        self._max_transitions = max_transitions
        self._ids = {
            token: rank.to_bytes(ID_BYTES, "little") for token, rank in ranks.items()
        }
        self._tokens = {packed: token for token, packed in self._ids.items()} | {
            b"": b""
        }
        self._extensible = {
            token[:size] for token in ranks for size in range(1, len(token))
        }
        # A state id is its index times 256, so adding an input byte gives the transition key.
        self._states = [(b"",)]
        self._numbers = {b"": 0}
        self._transitions = {}
        self._neighbours = {}

    def run(self, piece: bytes) -> bytes:
        """Encode one match of the split pattern as packed token ids."""
        transitions = self._transitions
        state = 0
        output = []
        for byte in piece:
            state, emitted = transitions.get(state | byte) or self._add_transition(
                state, byte
            )
            output.append(emitted)
        output.append(self._states[state >> 8][0])
        return b"".join(output)

    def _add_transition(self, state: int, byte: int) -> tuple[int, bytes]:
        final_ids, *candidates = self._states[state >> 8]
        input_byte, active = bytes([byte]), []
        for completed_ids, prefix in [
            *zip(candidates[::2], candidates[1::2]),
            (final_ids, b""),
        ]:
            prefix += input_byte
            if prefix in self._extensible:
                active.append((completed_ids, prefix))
            if prefix in self._ids and self._may_follow(
                completed_ids[-ID_BYTES:], self._ids[prefix]
            ):
                final_ids = completed_ids + self._ids[prefix]

        common_len = len(final_ids)
        for completed_ids, _ in active:
            while final_ids[:common_len] != completed_ids[:common_len]:
                common_len -= ID_BYTES
        emitted = final_ids[:common_len]
        final_ids = final_ids[common_len:]

        is_cache_full = len(self._transitions) >= self._max_transitions
        if is_cache_full:
            for cache in (self._numbers, self._transitions, self._neighbours):
                cache.clear()
            del self._states[1:]
        if final_ids not in self._numbers:
            self._numbers[final_ids] = len(self._states) << 8
            self._states.append(
                (
                    final_ids,
                    *(
                        part
                        for ids, prefix in active
                        for part in (ids[common_len:], prefix)
                    ),
                )
            )
        transition = self._numbers[final_ids], emitted
        if not is_cache_full:
            self._transitions[state | byte] = transition
        return transition

    def _may_follow(self, left: bytes, right: bytes) -> bool:
        """Check whether a pair of packed token ids re-encodes to itself. `left` is empty at a confirmed boundary."""
        is_valid = self._neighbours.get(left + right)
        if is_valid is None:
            first = self._tokens[left]
            second = self._tokens[right]
            is_valid = merge_bytes(first + second, self._ranks) == (
                [first, second] if first else [second]
            )
            self._neighbours[left + right] = is_valid
        return is_valid


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Apply standard BPE: merge the lowest-ranked adjacent pair, leftmost first, until no pair forms a token."""
    no_rank = float("inf")
    parts = [piece[i : i + 1] for i in range(len(piece))]
    pair_ranks = [ranks.get(piece[i : i + 2], no_rank) for i in range(len(piece) - 1)]
    while (min_rank := min(pair_ranks, default=no_rank)) != no_rank:
        i = pair_ranks.index(min_rank)
        parts[i] += parts.pop(i + 1)
        del pair_ranks[i]
        if i:
            pair_ranks[i - 1] = ranks.get(parts[i - 1] + parts[i], no_rank)
        if i < len(pair_ranks):
            pair_ranks[i] = ranks.get(parts[i] + parts[i + 1], no_rank)
    return parts


class Utf8Stream:
    """An incremental UTF-8 state machine that buffers trailing bytes when a token ends mid-character."""

    def __init__(self):
        self._held = bytearray()
        self._missing = 0
        self._low = 0
        self._high = 0

    def feed(self, token: bytes) -> bytes:
        """Return the characters completed by this token. Each maximal ill-formed sequence becomes one U+FFFD."""
        output = bytearray()
        for byte in token:
            if self._missing and self._low <= byte <= self._high:
                self._missing, self._low, self._high = self._missing - 1, 0x80, 0xBF
            else:
                output += self.finish()
                if byte in _UTF8_LEAD_BYTES:
                    self._missing, self._low, self._high = _UTF8_LEAD_BYTES[byte]
                elif byte >= 0x80:
                    output += REPLACEMENT
                    continue
            self._held.append(byte)
            if not self._missing:
                output += self._held
                self._held.clear()
        return bytes(output)

    def finish(self) -> bytes:
        """End the stream and reset the state for reuse. Return U+FFFD if the last character is incomplete."""
        was_incomplete, self._missing = self._missing > 0, 0
        self._held.clear()
        return REPLACEMENT if was_incomplete else b""
