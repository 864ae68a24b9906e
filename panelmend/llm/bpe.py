"""Byte-level BPE encoding and decoding, run as DuckDB queries inside each Spark task.

Encoding keeps one row per token of each distinct word. A recursive query joins adjacent tokens
to the merge table and merges each word's leftmost lowest-rank pair until no merge applies.
Decoding joins ids to their bytes and concatenates them in order. Neither needs a shuffle.
"""

import base64
import hashlib
import os
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession

from panelmend.llm.batches import (
    binary_array,
    to_byte_buffer,
    enumerate_runs,
    list_array,
    list_offsets,
    map_column,
    sizes_to_offsets,
    split_by_size,
)

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern used to build the rank files. Each matched word is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The rank file is broadcast to every executor, so its size is capped.
MAX_RANK_FILE_BYTES = 32 << 20

# Batch size in bytes of text. The distinct words in a batch are encoded together.
ENCODED_AT_ONCE = 6 << 20

_ASCII_SPACE = b" \t\n\v\f\r"
_IS_SPACE = np.isin(np.arange(256), list(_ASCII_SPACE))
# UTF-8 lead bytes of all whitespace characters.
_MAY_START_SPACE = np.isin(np.arange(256), list(_ASCII_SPACE + b"\xc2\xe1\xe2\xe3"))

_ID = np.dtype(np.int32)
_ROWS_AT_ONCE = 300_000

# Size limit, in bytes, of the per-process cache of encoded chunks.
_RECENT_BYTES = 64 << 20
_RECENT_PARTS = 64
_RECENT_SCHEMA = pa.schema({"chunk": pa.binary(), "ids": pa.binary()})

# The query runs one iteration per merge, so long words are encoded in overlapping windows.
_STRIDE = 64
_WINDOW = 2 * _STRIDE

_MERGE_TABLE = """
CREATE TABLE merges AS
SELECT head.id AS head, tail.id AS tail, whole.id AS rank
FROM (SELECT id, digits, unnest(range(2, length(digits), 2)) AS cut FROM vocabulary) whole
JOIN vocabulary head ON head.digits = whole.digits[:cut]
JOIN vocabulary tail ON tail.digits = whole.digits[cut + 1:]
"""

# ``pair`` packs the merge rank above the left token's 21-bit start and stop offsets, so its minimum
# per word is the leftmost lowest-rank pair. A merge drops the left token and extends the right one.
_CONTRACT_TO_FIXPOINT = """
WITH RECURSIVE tokens(word, start, stop, id, next_id, pair, finished) AS (
    SELECT word, start, start + 1, id, next_id,
           (rank::BIGINT << 42) + (start::BIGINT << 21) + start + 1, false
    FROM letters LEFT JOIN merges ON head = id AND tail = next_id
    UNION ALL (
        WITH best AS (
            SELECT word, (min(pair) >> 42)::INT AS merged,
                   (min(pair) >> 21 & 2097151)::INT AS opening, (min(pair) & 2097151)::INT AS cut
            FROM tokens WHERE NOT finished GROUP BY word
        ), contracted AS (
            SELECT word, if(start = cut, opening, start) AS new_start, stop,
                   if(start = cut, merged, id) AS new_id,
                   if(stop = opening, merged, next_id) AS new_next_id,
                   start = cut OR stop = opening AS changed, pair, merged IS NULL AS at_fixpoint
            FROM tokens JOIN best USING (word)
            WHERE stop IS DISTINCT FROM cut
        )
        SELECT word, new_start, stop, new_id, new_next_id,
               if(changed, (rank::BIGINT << 42) + (new_start::BIGINT << 21) + stop, pair),
               at_fixpoint
        FROM contracted LEFT JOIN merges ON head = if(changed, new_id, NULL) AND tail = new_next_id
    )
)
SELECT word, id FROM tokens WHERE finished ORDER BY word, start
"""

_JOIN_IN_ORDER = """
SELECT line, count(*) AS n_known, unhex(string_agg(digits, '' ORDER BY place)) AS content
FROM encoded JOIN vocabulary USING (id)
GROUP BY line
"""


@dataclass(frozen=True)
class Vocabulary:
    """Contents of a rank file. Each line has a base64 token and its rank, which is also its id."""

    sha256: str
    content: bytes = field(compare=False, repr=False)

    @classmethod
    def load(cls, path: str | os.PathLike | None = None) -> "Vocabulary":
        """Load the rank file at ``path``, defaulting to ``DEFAULT_RANK_FILE`` in TOKENIZER_DIR.

        The file only needs to exist on the driver.
        """
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "name a rank file, or set TOKENIZER_DIR to the folder that holds it"
            )
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
        if file.stat().st_size > MAX_RANK_FILE_BYTES:
            raise ValueError(f"{file} has more than {MAX_RANK_FILE_BYTES} bytes")
        content = file.read_bytes()
        vocabulary = cls(hashlib.sha256(content).hexdigest(), content)
        ranks = vocabulary.ranks()
        if (
            sum(len(token) == 1 for token in ranks) != 256
            or max(ranks.values()) >= 1 << 21
        ):
            raise ValueError(
                f"{file} must have a token for each byte, and ranks below 2**21"
            )
        return vocabulary

    def ranks(self) -> dict[bytes, int]:
        """Return the mapping from token to id."""
        fields = self.content.split()
        return dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode the full text as token ids, without special tokens.

    Null or empty text gives an empty array. Rows are encoded independently, so duplicate rows and
    other columns have no effect. Runtime is linear in the text length, even for a single word.
    """
    broadcast_vocab = SparkSession.active().sparkContext.broadcast(vocabulary)

    def kernel(texts: pa.Array) -> pa.Array:
        return codec_for(broadcast_vocab.value).encode(texts)

    return map_column(kernel, "array<int>", text, slice_size=ENCODED_AT_ONCE)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. A null or empty array gives empty bytes.

    The result is null for any row containing a null or out-of-vocabulary id.
    """
    broadcast_vocab = SparkSession.active().sparkContext.broadcast(vocabulary)

    def kernel(id_lists: pa.Array) -> pa.Array:
        return codec_for(broadcast_vocab.value).decode(id_lists)

    return map_column(kernel, "binary", ids, slice_size=_ROWS_AT_ONCE)


def round_trip(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode and decode in a single worker, returning a struct of ``ids`` and ``decoded`` bytes."""
    broadcast_vocab = SparkSession.active().sparkContext.broadcast(vocabulary)

    def kernel(texts: pa.Array) -> pa.Array:
        codec = codec_for(broadcast_vocab.value)
        ids = codec.encode(texts)
        decoded = [
            codec.decode(ids[rows]) for rows in split_by_size(ids, _ROWS_AT_ONCE)
        ]
        return pa.StructArray.from_arrays(
            [ids, pa.concat_arrays(decoded)], ["ids", "decoded"]
        )

    return map_column(
        kernel, "ids array<int>, decoded binary", text, slice_size=ENCODED_AT_ONCE
    )


class Codec:
    """BPE encoder and decoder for one vocabulary, backed by an in-process DuckDB database."""

    def __init__(self, vocabulary: Vocabulary):
        ranks = vocabulary.ranks()
        ids = np.fromiter(ranks.values(), _ID)
        self._tokens = pa.array(list(ranks), pa.binary())
        self._packed_ids = binary_array(ids, np.arange(len(ids) + 1) * _ID.itemsize)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], _ID)
        self._lengths = np.bincount(ids, list(map(len, ranks))).astype(np.int64)
        self._words_of = regex.compile(SPLIT_PATTERN).findall
        self._recent = _RECENT_SCHEMA.empty_table()
        self._db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._db.execute("SET enable_progress_bar = false")
        tokens = pa.table({"id": ids, "digits": [token.hex() for token in ranks]})
        self._db.from_arrow(tokens).create("vocabulary")
        self._db.execute(_MERGE_TABLE)
        # DuckDB cannot estimate the cardinality of a recursive step, so disable join reordering.
        self._db.execute("SET disabled_optimizers = 'join_order,build_side_probe_side'")

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        data, offsets = to_byte_buffer(texts)
        chunk_offsets = _chunk_offsets(data, offsets)
        chunks = binary_array(data, chunk_offsets).dictionary_encode()
        ids = self._recall_or_encode(chunks.dictionary).take(chunks.indices)
        packed, bounds = to_byte_buffer(
            _concat_parts(ids, np.searchsorted(chunk_offsets, offsets))
        )
        return list_array(packed.view(_ID), bounds // _ID.itemsize)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        sizes = np.diff(list_offsets(id_lists))
        row_ids, positions = (
            indices.astype(np.int32) for indices in enumerate_runs(sizes)
        )
        encoded = pa.table(
            {"line": row_ids, "place": positions, "id": id_lists.flatten()}
        )
        self._db.register("encoded", encoded)
        decoded = [None if size else b"" for size in sizes]
        for row, n_known, content in self._db.execute(_JOIN_IN_ORDER).fetchall():
            decoded[row] = content if n_known == sizes[row] else None
        return pa.array(decoded, pa.binary())

    def _recall_or_encode(self, chunks: pa.Array) -> pa.Array:
        """Return the packed ids of distinct chunks, encoding only the cache misses."""
        indices = pc.index_in(self._recent["chunk"], chunks)
        hits = self._recent.filter(indices.is_valid())
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.flatnonzero(
            np.bincount(hit_indices, minlength=len(chunks)) == 0
        )
        new_chunks = chunks.take(miss_indices)
        new_entries = pa.table(
            [new_chunks, self._encode_chunks(new_chunks)], schema=_RECENT_SCHEMA
        )
        retained_entries = self._recent if self._recent.nbytes < _RECENT_BYTES else hits
        self._recent = pa.concat_tables([retained_entries, new_entries])
        if self._recent["chunk"].num_chunks > _RECENT_PARTS:
            self._recent = self._recent.combine_chunks()
        order = np.argsort(np.concatenate([hit_indices, miss_indices]))
        return pa.concat_tables([hits, new_entries])["ids"].combine_chunks().take(order)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        texts = chunks.to_numpy(zero_copy_only=False)
        chunk_words = [
            self._words_of(chunk.decode(errors="replace")) for chunk in texts
        ]
        words = pa.array(
            chain.from_iterable(chunk_words), pa.string()
        ).dictionary_encode()
        ids = self._encode_words(words.dictionary.cast(pa.binary())).take(words.indices)
        return _concat_parts(
            ids, sizes_to_offsets(np.fromiter(map(len, chunk_words), np.int64))
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the packed ids of each word, skipping merges for words in the vocabulary."""
        vocab_ids = self._packed_ids.take(pc.index_in(words, self._tokens))
        is_long = pc.greater(pc.binary_length(words), _WINDOW)
        short_words = pc.if_else(pc.or_(is_long, vocab_ids.is_valid()), b"", words)
        long_words = words.filter(is_long).to_pylist()
        windows = self._contract_each(
            {w[i : i + _WINDOW] for w in long_words for i in _stride_offsets(w)}
        )
        spliced = pa.array(
            [self._splice(word, windows) for word in long_words], pa.binary()
        )
        return pc.coalesce(
            vocab_ids,
            pc.replace_with_mask(self._contract(short_words), is_long, spliced),
        )

    def _contract_each(self, words: set[bytes]) -> dict[bytes, bytes]:
        ids = self._contract(pa.array(list(words), pa.binary()))
        return dict(zip(words, ids.to_pylist(), strict=True))

    def _contract(self, words: pa.Array) -> pa.Array:
        slices = split_by_size(words, _ROWS_AT_ONCE)
        return pa.concat_arrays(
            [self._contract_together(words[rows]) for rows in slices]
        )

    def _contract_together(self, words: pa.Array) -> pa.Array:
        """Apply BPE merges to all words in one recursive query and return their packed ids."""
        data, offsets = to_byte_buffer(words)
        if len(data) == 0:
            return words
        word, start = (
            indices.astype(np.int32) for indices in enumerate_runs(np.diff(offsets))
        )
        ids = self._byte_ids[data]
        next_ids = pa.array(np.roll(ids, -1), mask=np.roll(start, -1) == 0)
        byte_rows = pa.table(
            {"word": word, "start": start, "id": ids, "next_id": next_ids}
        )
        tokens = (
            self._db.register("letters", byte_rows)
            .execute(_CONTRACT_TO_FIXPOINT)
            .fetchnumpy()
        )
        sizes = np.bincount(tokens["word"], minlength=len(words)) * _ID.itemsize
        return binary_array(np.asarray(tokens["id"], _ID), sizes_to_offsets(sizes))

    def _splice(self, word: bytes, windows: dict[bytes, bytes]) -> bytes:
        """Stitch a word's overlapping encoded ``windows`` together at shared tokens.

        The result is exact: a token sequence is the BPE encoding of its bytes if that holds for
        every adjacent pair, and each adjacent pair here comes from a single window's encoding.
        If two windows share no token, the later one is re-encoded from progressively earlier tokens.
        """

        def encode_window(start: int, stop: int) -> list[tuple[int, int]]:
            window = word[start:stop]
            if window not in windows:
                windows.update(self._contract_each({window}))
            ids = np.frombuffer(windows[window], _ID)
            starts = start + np.cumsum(self._lengths[ids]) - self._lengths[ids]
            return list(zip(starts.tolist(), ids.tolist(), strict=True))

        tokens: list[tuple[int, int]] = []
        for start in _stride_offsets(word):
            stop, lookback = start + _WINDOW, 1
            while start > 0:
                new_tokens = encode_window(start, stop)
                tail_start = max(0, len(tokens) - max(lookback, _STRIDE))
                if overlap := set(new_tokens).intersection(tokens[tail_start:]):
                    anchor = min(overlap)
                    tokens[tokens.index(anchor, tail_start) :] = new_tokens[
                        new_tokens.index(anchor) :
                    ]
                    break
                lookback = min(2 * lookback, len(tokens))
                start = tokens[-lookback][0]
            else:
                tokens = encode_window(0, stop)
        return np.array([token for _, token in tokens], _ID).tobytes()


@lru_cache(maxsize=1)
def codec_for(vocabulary: Vocabulary) -> Codec:
    """Return the codec for ``vocabulary``, cached per process and reused across tasks."""
    return Codec(vocabulary)


def _chunk_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return chunk boundaries at which ``SPLIT_PATTERN`` is guaranteed to start a word.

    A chunk starts at the last character of a whitespace run, or right after a run of letters.
    Chunks repeat much like words, so the regex only needs to run on the distinct ones.
    """
    starts = np.zeros(len(data) + 1, bool)
    starts[offsets] = True
    candidates = np.flatnonzero(data[:-1] <= ord(" "))
    starts[
        candidates[
            _IS_SPACE[data[candidates]]
            & ~_MAY_START_SPACE[data[candidates + 1]]
            & ~starts[candidates + 1]
        ]
    ] = True
    is_letter = (data | 0x20) - ord("a") < 26
    starts[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return np.flatnonzero(starts)


def _stride_offsets(word: bytes) -> range:
    return range(0, len(word) - _STRIDE, _STRIDE)


def _concat_parts(parts: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the ``parts`` between each pair of consecutive ``bounds``."""
    data, offsets = to_byte_buffer(parts)
    return binary_array(data, offsets[bounds])
