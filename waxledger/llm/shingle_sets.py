"""Build each document's word shingle set, ordered by exact document frequency in the corpus.

Only shingles that also occur in another document can be in an intersection, so only those are kept.
The others just count towards the set size. The document text itself is never shuffled:

1. Each task splits its documents into blocks and sends each distinct shingle of a block once, with
   its count, to the shingle's hash bucket. A hot shingle therefore costs one entry per block.
2. Each bucket sums the counts and returns to each block those of its shingles that are shared.
3. Each block joins the results with its manifest (the ``roster`` column), which lists its documents
   and repeated shingles.

A shingle is represented by a token, a hash of 56 to 64 bits that widens as the corpus grows. The
bucket id encodes the top bits, so only the low six bytes are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from waxledger.llm.batches import TEXT_BYTES_PER_CHUNK, EncodedWords, chunk_slices
from waxledger.operators.frames import total

_TEXT_BYTES_PER_BUCKET = 8 << 20
_MIN_BUCKET_BITS = 8
_SHUFFLED_HASH_BYTES = 6
_MAX_DOCS_PER_BLOCK = 1 << 15
_BLOCKS_PER_TASK = 1 << 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LONG_LIST_TYPE = pa.list_(pa.int64())
_BLOCK_MANIFEST_TYPE = pa.struct(
    {
        "ids": _LONG_LIST_TYPE,
        "sizes": _LONG_LIST_TYPE,
        "tokens": pa.binary(),
        "docs": pa.binary(),
    }
)
_MESSAGE_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "block": pa.int64(),
        "tokens": pa.binary(),
        "docs": pa.binary(),
        "counts": pa.binary(),
        "roster": _BLOCK_MANIFEST_TYPE,
    }
)
_SHINGLE_SET_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "size": pa.int64(),
        "tokens": _LONG_LIST_TYPE,
        "class_ends": _LONG_LIST_TYPE,
        "twin": pa.binary(),
    }
)


def shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction, class_limits: Sequence[int]
) -> DataFrame:
    """Return ``(id, size, tokens, class_ends, twin)`` for each ``(id, text)`` row.

    ``tokens`` holds the shared shingles, rarest first. ``class_ends`` gives, for each limit in
    ``class_limits``, how many of them occur in at most that many documents. Documents with the same
    ``twin`` fingerprint meet ``threshold`` with each other and are equally similar to every other
    document. All three are null for a document with too few shared shingles to meet ``threshold``.
    """
    (text_bytes,) = docs.agg(total(octet_length("text"))).first()
    bucket_bits = max(
        (text_bytes // _TEXT_BYTES_PER_BUCKET).bit_length(), _MIN_BUCKET_BITS
    )
    counter = _ShingleFrequencyCounter(
        width, bucket_bits, threshold, tuple(class_limits)
    )
    message_schema = from_arrow_schema(_MESSAGE_SCHEMA)
    return (
        # Sort so that a retried task produces the same blocks.
        docs.sortWithinPartitions("id", "text")
        .mapInArrow(counter.ask, message_schema)
        .groupBy("bucket")
        .applyInArrow(lambda requests: counter.answer(requests), message_schema)
        .groupBy("block")
        .applyInArrow(
            lambda responses: counter.assemble(responses),
            from_arrow_schema(_SHINGLE_SET_SCHEMA),
        )
    )


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each ``width``-word shingle and the index of the text it comes from.

    A text shorter than ``width`` words is hashed as a single shingle.
    """
    words = EncodedWords.of(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[words.codes]
    text_indices = words.owners
    words_left = words.offsets[1:][text_indices] - np.arange(len(hashes))
    padded = np.append(hashes, np.zeros(width, np.uint64))
    state = np.zeros_like(hashes)
    for step in range(width):
        state ^= padded[step : step + len(hashes)] * (words_left > step)
        state *= _HASH_MULTIPLIER
        state ^= state >> 29
    is_start = (words_left >= width) | (words_left == words.counts[text_indices])
    return state[is_start], text_indices[is_start]


@dataclass(frozen=True)
class _ShingleFrequencyCounter:
    width: int
    bucket_bits: int
    threshold: Fraction
    class_limits: tuple[int, ...]

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ids = count(TaskContext.get().partitionId() * _BLOCKS_PER_TASK)
        min_doc_bytes = TEXT_BYTES_PER_CHUNK // _MAX_DOCS_PER_BLOCK
        for batch in batches:
            weights = pc.max_element_wise(
                pc.binary_length(batch["text"]), min_doc_bytes
            )
            for chunk_slice in chunk_slices(weights, TEXT_BYTES_PER_CHUNK):
                yield from self._questions(batch[chunk_slice], next(block_ids))

    def answer(self, messages: pa.Table) -> pa.Table:
        manifests, blocks, tokens, docs, counts = self._unpack(messages)
        _, inverse = np.unique(tokens, return_inverse=True)
        totals = np.minimum(np.bincount(inverse, counts), np.iinfo(np.uint32).max)[
            inverse
        ]
        is_shared = totals > 1
        responses = self._pack(
            blocks[is_shared], tokens[is_shared], docs[is_shared], totals[is_shared]
        )
        return pa.concat_tables([pa.table(responses), manifests.cast(_MESSAGE_SCHEMA)])

    def assemble(self, messages: pa.Table) -> pa.Table:
        manifests, _, tokens, docs, counts = self._unpack(messages)
        (manifest,) = manifests["roster"].to_pylist()
        repeated_tokens = np.frombuffer(manifest["tokens"], np.uint64)
        token_order = np.argsort(tokens)
        counts = np.append(
            counts,
            counts[token_order[np.searchsorted(tokens[token_order], repeated_tokens)]],
        )
        tokens = np.append(tokens, repeated_tokens).view(np.int64)
        docs = np.append(docs, np.frombuffer(manifest["docs"], np.uint16))

        order = np.lexsort((tokens, counts, docs))
        doc_ends = np.cumsum(np.bincount(docs, minlength=len(manifest["ids"])))
        rows = [
            self._set(doc_id, size, tokens[indices], counts[indices])
            for doc_id, size, indices in zip(
                manifest["ids"], manifest["sizes"], np.split(order, doc_ends)
            )
        ]
        return pa.Table.from_pylist(rows, _SHINGLE_SET_SCHEMA)

    def _questions(
        self, block: pa.RecordBatch, block_id: int
    ) -> Iterator[pa.RecordBatch]:
        tokens, docs = shingle_hashes(block["text"], self.width)
        tokens = self._token(self._bucket(tokens), tokens)
        order = np.argsort(tokens, kind="stable")
        tokens = tokens[order]
        docs = docs[order].astype(np.uint16)
        is_new_pair = _run_start_mask(tokens) | _run_start_mask(docs)
        tokens = tokens[is_new_pair]
        docs = docs[is_new_pair]

        is_first = _run_start_mask(tokens)
        counts = np.diff(np.flatnonzero(is_first), append=len(tokens))
        yield self._pack(
            np.full(len(counts), block_id), tokens[is_first], docs[is_first], counts
        )
        manifest = {
            "ids": block["id"].to_pylist(),
            "sizes": np.bincount(docs, minlength=len(block)),
            "tokens": tokens[~is_first].tobytes(),
            "docs": docs[~is_first].tobytes(),
        }
        manifest_bucket = self._bucket(xxh3_64_intdigest(block_id.to_bytes(8)))
        message = {"bucket": manifest_bucket, "block": block_id, "roster": manifest}
        yield pa.RecordBatch.from_pylist([message], _MESSAGE_SCHEMA)

    def _set(
        self, doc_id: int | None, size: int, tokens: np.ndarray, counts: np.ndarray
    ) -> dict:
        num_shared = len(tokens)
        if doc_id is None or not num_shared or num_shared < self.threshold * size:
            return {"id": doc_id, "size": size}
        meets_threshold = num_shared >= self.threshold * (2 * size - num_shared)
        fingerprint_input = np.append(
            tokens, [size] if meets_threshold else [size, doc_id]
        )
        return {
            "id": doc_id,
            "size": size,
            "tokens": tokens,
            "class_ends": np.searchsorted(counts, self.class_limits, "right"),
            "twin": xxh3_128_digest(fingerprint_input.tobytes()),
        }

    def _bucket(self, tokens):
        return tokens >> (64 - self.bucket_bits)

    def _token(self, buckets: np.ndarray, low_bytes: np.ndarray) -> np.ndarray:
        return buckets << (64 - self.bucket_bits) | low_bytes & (
            (1 << 8 * _SHUFFLED_HASH_BYTES) - 1
        )

    def _pack(
        self,
        blocks: np.ndarray,
        tokens: np.ndarray,
        docs: np.ndarray,
        counts: np.ndarray,
    ) -> pa.RecordBatch:
        """Pack each run of entries with the same block and bucket into one message."""
        buckets = self._bucket(tokens).astype(np.int64)
        starts = np.flatnonzero(_run_start_mask(blocks) | _run_start_mask(buckets))
        offsets = np.append(starts, len(tokens))

        def encode_column(values: np.ndarray, byte_width: int) -> pa.Array:
            data = (
                values.astype("<u8")
                .view(np.uint8)
                .reshape(-1, 8)[:, :byte_width]
                .tobytes()
            )
            buffers = [
                None,
                pa.py_buffer((offsets * byte_width).astype(np.int32)),
                pa.py_buffer(data),
            ]
            return pa.Array.from_buffers(pa.binary(), len(starts), buffers)

        columns = (
            encode_column(tokens, _SHUFFLED_HASH_BYTES),
            encode_column(docs, 2),
            encode_column(counts, 4),
        )
        null_manifests = pa.nulls(len(starts), _BLOCK_MANIFEST_TYPE)
        return pa.record_batch(
            [buckets[starts], blocks[starts], *columns, null_manifests], _MESSAGE_SCHEMA
        )

    def _unpack(self, messages: pa.Table) -> tuple[pa.Table, *tuple[np.ndarray, ...]]:
        """Return the manifest messages, and the block, token, doc and count of every entry."""
        has_manifest = messages["roster"].is_valid()
        packed = messages.filter(pc.invert(has_manifest))
        lengths = pc.binary_length(packed["tokens"]).to_numpy() // _SHUFFLED_HASH_BYTES

        def decode_column(name: str, byte_width: int) -> np.ndarray:
            data = np.frombuffer(b"".join(packed[name].to_numpy()), np.uint8).reshape(
                -1, byte_width
            )
            return np.pad(data, [(0, 0), (0, 8 - byte_width)]).ravel().view("<u8")

        buckets, blocks = (
            packed[key].to_numpy().repeat(lengths) for key in ("bucket", "block")
        )
        tokens = self._token(
            buckets.astype(np.uint64), decode_column("tokens", _SHUFFLED_HASH_BYTES)
        )
        docs = decode_column("docs", 2).view(np.int64)
        counts = decode_column("counts", 4).view(np.int64)
        return messages.filter(has_manifest), blocks, tokens, docs, counts


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True for the first value and wherever the value changes."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask
