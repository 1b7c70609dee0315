"""An inverted index over all word windows in a corpus, used to find those shared by documents.

A *posting* records that a document (its owner) contains a window with a given hash. There is about
one posting per word, too many to shuffle as individual rows, so they are packed into arrays:

1. Each task splits its documents into batches (*parcels*) and partitions each parcel's distinct
   hashes into *buckets*. Counts are pre-aggregated per parcel, so common windows cause no hot keys.
2. The counts are summed within each bucket. Only hashes with multiple postings are kept.
3. The results are regrouped by parcel and merged with that parcel's remaining postings.

Bucket and parcel sizes depend on the text's size in bytes, not on its contents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from roadtally.llm.arrays import find_equal_runs, mix64, counts_to_offsets
from roadtally.llm.batches import (
    Columns,
    arrow_schema,
    record_batch,
    slice_by_size,
    to_valid_utf8,
)
from roadtally.session import materialise

# Bytes of text per bucket; parcels are half this size. A task needs about 20 times this in memory.
BUCKET_SETTING = "spark.roadtally.postingBucketBytes"
_LEAST_BUCKET_BYTES = 2**23
_MOST_BUCKET_BYTES = 2**26

# Target bytes of text per packet (one shuffled row of postings), to amortise per-row overhead.
_TEXT_BYTES_PER_PACKET = 400

_PACKET_SCHEMA = "bucket long, parcel long, postings binary, notes binary"


class Postings(NamedTuple):
    """The index entries for one parcel. Equal hashes must have equal bucketing keys (`routes`)."""

    hashes: np.ndarray
    owners: np.ndarray
    routes: np.ndarray


class SharedPostings(NamedTuple):
    """Postings that share a hash, each with the length and minimum owner of its posting list."""

    hashes: np.ndarray
    owners: np.ndarray
    lengths: np.ndarray
    heads: np.ndarray


def find_shared_postings(
    documents: DataFrame,
    build_postings: Callable[[pa.RecordBatch], tuple[Postings, Columns]],
    build_result: Callable[[SharedPostings, pa.Table], Columns],
    ddl: str,
) -> DataFrame:
    """Index all documents, apply `build_result` to each parcel's shared postings and materialise.

    `build_postings` receives a parcel's `doc_id`, `text`, `text_hash` and `serial` (a unique,
    consecutive row ID). It returns the postings and any metadata that `build_result` needs.
    """
    conf = documents.sparkSession.conf
    text_bytes = documents.select(F.sum(octet_length("text"))).first()[0] or 0
    bucket_bytes = int(conf.get(BUCKET_SETTING, str(default_bucket_bytes(text_bytes))))
    n_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    n_buckets = n_partitions * (text_bytes // (bucket_bytes * n_partitions) + 1)
    packet_schema = arrow_schema(_PACKET_SCHEMA)
    result_schema = arrow_schema(ddl)

    def emit_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parcel in rebatch_by_size(batches, bucket_bytes // 2):
            parcel_id = parcel["serial"][0].as_py()
            yield record_batch(
                _build_packets(parcel_id, *build_postings(parcel), n_buckets),
                packet_schema,
            )

    def finalise_parcel(packets: pa.Table) -> pa.Table:
        return pa.table(
            record_batch(build_result(*_merge_packets(packets)), result_schema)
        )

    # Sort so that a retried task builds the same parcels regardless of input row order.
    packets = (
        documents.select(
            col("doc_id").cast("long"), to_valid_utf8("text").alias("text")
        )
        .withColumn("text_hash", xxhash64("text"))
        .sortWithinPartitions("doc_id", "text_hash")
        .withColumn("serial", monotonically_increasing_id())
        .mapInArrow(emit_packets, _PACKET_SCHEMA)
    )
    # Buckets are equally sized, so round-robin assignment balances better than hash partitioning.
    shared_packets = (
        packets.withColumn("task", pmod("bucket", n_partitions).cast("int"))
        .repartitionById(n_partitions, "task")
        .groupBy("task", "bucket")
        .applyInArrow(_filter_shared_postings, _PACKET_SCHEMA)
    )
    return materialise(
        shared_packets.groupBy("parcel").applyInArrow(finalise_parcel, ddl)
    )


def default_bucket_bytes(text_bytes: int) -> int:
    """Return the bucket size for a corpus, between 8 and 64 MiB. It does not affect results.

    Each parcel sends a packet to every bucket. To keep packets at their target size, parcel and
    bucket sizes must both scale with the square root of the corpus size.
    """
    target_bytes = math.isqrt(2 * _TEXT_BYTES_PER_PACKET * text_bytes)
    return min(max(target_bytes, _LEAST_BUCKET_BYTES), _MOST_BUCKET_BYTES)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the rows in order, in batches of about `target_bytes`, whatever Spark's batch size."""
    buffer = []
    buffered_bytes = 0
    slice_bytes = max(target_bytes // 8, 1)
    for batch in batches:
        for row_slice in slice_by_size(batch["text"], slice_bytes):
            buffer.append(batch[row_slice])
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes > target_bytes - slice_bytes:
                yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
                buffer, buffered_bytes = [], 0
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _build_packets(
    parcel_id: int, postings: Postings, metadata: Columns, n_buckets: int
) -> Columns:
    """Build one row per bucket with each hash's first posting, plus a final row with the rest."""
    order = np.argsort(postings.hashes)
    hashes = postings.hashes[order]
    owners = postings.owners[order]
    starts, lengths = find_equal_runs(hashes)
    min_owners = np.minimum.reduceat(owners, starts)
    is_remaining = owners != np.repeat(min_owners, lengths)
    bucket_ids = (postings.routes[order[starts]] % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    owner_order = np.argsort(min_owners, kind="stable")
    bucket_order = owner_order[np.argsort(bucket_ids[owner_order], kind="stable")]
    bucket_starts, sizes = find_equal_runs(bucket_ids[bucket_order])
    payloads = _compress_columns(
        [hashes[starts[bucket_order]], min_owners[bucket_order], lengths[bucket_order]],
        counts_to_offsets(sizes),
    )
    remaining_payload = _compress_columns(
        [hashes[is_remaining], owners[is_remaining]], [0, is_remaining.sum()]
    )
    # The remaining postings get a negative bucket ID so that they bypass the count aggregation.
    (passthrough_bucket,) = -1 - (mix64(np.array([parcel_id], np.uint64)) >> 1).astype(
        np.int64
    )
    return {
        "bucket": np.append(
            bucket_ids[bucket_order[bucket_starts]].astype(np.int64), passthrough_bucket
        ),
        "parcel": np.full(len(payloads) + 1, parcel_id),
        "postings": payloads + remaining_payload,
        "notes": [None] * len(payloads) + [_serialise_table(pa.table(metadata))],
    }


def _filter_shared_postings(packets: pa.Table) -> pa.Table:
    """Keep a bucket's postings that share a hash. A parcel's remaining postings pass through."""
    packets = packets.drop_columns("task")
    if packets["notes"][0].is_valid:
        return packets
    (hashes, owners, lengths), offsets = _decompress_columns(packets["postings"], 3)
    order = np.argsort(hashes)
    starts, parcel_counts = find_equal_runs(hashes[order])
    totals = np.add.reduceat(lengths[order], starts)
    min_owners = np.minimum.reduceat(owners[order], starts)
    list_ids = np.empty(len(hashes), np.int32)
    list_ids[order] = np.repeat(np.arange(len(starts), dtype=np.int32), parcel_counts)
    shared = np.flatnonzero((totals > 1)[list_ids])
    shared_list_ids = list_ids[shared]
    offsets = np.searchsorted(shared, offsets)
    payloads = _compress_columns(
        [
            hashes[shared],
            owners[shared],
            totals[shared_list_ids],
            min_owners[shared_list_ids],
        ],
        offsets,
    )
    shared_packets = packets.drop_columns("postings").append_column(
        "postings", [payloads]
    )
    return shared_packets.filter(np.diff(offsets) > 0)


def _merge_packets(packets: pa.Table) -> tuple[SharedPostings, pa.Table]:
    """Merge a parcel's packets and return all its shared postings and its metadata."""
    postings = packets["postings"]
    metadata = packets["notes"]
    (hashes, owners, lengths, min_owners), _ = _decompress_columns(
        postings.filter(metadata.is_null()), 4
    )
    (remaining_hashes, remaining_owners), _ = _decompress_columns(
        postings.filter(metadata.is_valid()), 2
    )
    order = np.argsort(hashes)
    indices = np.append(order, order[np.searchsorted(hashes[order], remaining_hashes)])
    all_owners = np.append(owners[order], remaining_owners)
    shared = SharedPostings(
        hashes[indices], all_owners, lengths[indices], min_owners[indices]
    )
    return shared, pa.ipc.open_stream(metadata.drop_null()[0].as_buffer()).read_all()


def _compress_columns(
    columns: Sequence[np.ndarray], offsets: Sequence[int]
) -> list[bytes]:
    """Compress 64-bit columns per offset range, byte-shuffled so that small values compress well."""
    compressor = zstandard.ZstdCompressor(level=1)
    byte_planes = [column.view(np.uint8).reshape(-1, 8).T for column in columns]
    return [
        compressor.compress(
            b"".join(column[:, start:end].tobytes() for column in byte_planes)
        )
        for start, end in pairwise(offsets)
    ]


def _decompress_columns(
    payloads: pa.ChunkedArray, n_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress `_compress_columns` frames into concatenated columns and per-frame offsets."""
    frames = payloads.to_pylist()
    decompressor = zstandard.ZstdDecompressor()
    offsets = counts_to_offsets(
        [zstandard.frame_content_size(frame) // 8 // n_columns for frame in frames]
    )
    columns = np.empty((n_columns, offsets[-1], 8), np.uint8)
    for frame, (start, end) in zip(frames, pairwise(offsets)):
        byte_planes = np.frombuffer(decompressor.decompress(frame), np.uint8)
        columns[:, start:end] = byte_planes.reshape(n_columns, 8, -1).transpose(0, 2, 1)
    return columns.view(np.int64)[:, :, 0], offsets


def _serialise_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()
