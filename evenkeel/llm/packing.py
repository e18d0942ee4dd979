"""Pack documents into training sequences, splitting only those longer than one sequence.

``chunk_documents`` tokenizes, ``pack_chunks`` assigns each chunk a position, and ``assemble_sequences``
concatenates the token ids. Packing is global, but only a length histogram is collected to the driver:
Spark ranks the chunks of each length, and the rank maps each chunk to its position in the plan.
"""

import itertools
import os
from collections import Counter
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.documents import hash_if_null_id, null_to_empty, unpack_struct
from evenkeel.llm.packing_plan import PackingLayout, plan_layouts
from evenkeel.llm.ranks import with_running_totals, seeded_fraction
from evenkeel.llm.tokens import WordwiseEncoder
from evenkeel.operators.reuse import checkpoint

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = "place_length long, first_rank long, end_rank long, each long, first_sequence long, first_offset long"
_TEXT_BYTES_AT_ONCE = 8 << 20


def chunk_documents(
    docs: DataFrame, capacity: int, end_id: int, tokenizer_file: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32) for each chunk.

    Each document is tokenized and terminated with ``end_id``. Only documents longer than ``capacity``
    are split; every chunk but the first is then full. The tokenizer file is read on the driver, by
    default from the ``TOKENIZER_DIR`` directory.

    Null or empty text yields only ``end_id``, and invalid UTF-8 is replaced with U+FFFD. Rows with null
    or duplicate ids are chunked independently. Other columns are ignored; empty input yields no chunks.
    """
    path = (
        Path(tokenizer_file)
        if tokenizer_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    definition = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(null_to_empty("text")).alias("text"),
    )
    return texts.mapInArrow(
        partial(_tokenize_and_chunk, definition, capacity, end_id), _CHUNK_SCHEMA
    )


def pack_chunks(chunks: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``chunks``, which must have ``doc_id``, ``piece`` and ``length``.

    Sequence ids are consecutive from 0. The seed determines the order of equal-length chunks.
    Duplicate chunks each get a position. Other columns pass through, but existing ``sequence_id`` and
    ``offset`` columns are overwritten. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    sort_key = seeded_fraction(seed, "doc_id", "piece", hash_if_null_id(chunks)).alias(
        "draw"
    )
    checkpointed = checkpoint(
        chunks.select("doc_id", "piece", "length", sort_key, F.struct("*").alias("row"))
    )
    counts = dict(
        checkpointed.groupBy(
            F.when(F.col("length").between(1, capacity), F.col("length"))
        )
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(f"{counts[None]} pieces are not 1 to {capacity} tokens long")
    placements = chunks.sparkSession.createDataFrame(
        list(_iter_placements(plan_layouts(counts, capacity))), _PLACEMENT_SCHEMA
    )

    ranked = with_running_totals(checkpointed, ["length"], "draw", ["doc_id", "piece"])
    join_condition = F.expr(
        "length = place_length AND before >= first_rank AND before < end_rank"
    )
    assigned = ranked.join(F.broadcast(placements), join_condition).selectExpr(
        "row",
        "first_sequence + (before - first_rank) div each AS sequence_id",
        "first_offset + (before - first_rank) % each * length AS offset",
    )
    return unpack_struct(assigned, "row", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its concatenated ``ids`` and its chunks' ordered ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _iter_placements(layouts: list[PackingLayout]) -> Iterator[tuple[int, ...]]:
    """Yield a row per distinct length in each layout, mapping a range of chunk ranks to their positions."""
    next_rank: Counter = Counter()
    first_sequence = 0
    for lengths, num_sequences in layouts:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * num_sequences, per_sequence, first_sequence, offset
            next_rank[length] += per_sequence * num_sequences
            offset += per_sequence * length
        first_sequence += num_sequences


def _tokenize_and_chunk(
    definition: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in batches:
        encoder = encoder or WordwiseEncoder(definition.value)
        sizes = pc.binary_length(batch["text"]).to_numpy()
        _, starts = np.unique(
            np.cumsum(sizes) // _TEXT_BYTES_AT_ONCE, return_index=True
        )
        for start, stop in itertools.pairwise([*starts, len(sizes)]):
            ids, offsets = encoder.encode(batch["text"][start:stop])
            yield _chunk_token_ids(
                batch["doc_id"][start:stop],
                np.insert(ids, offsets[1:], end_id),
                np.diff(offsets) + 1,
                capacity,
            )


def _chunk_token_ids(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_ids)), chunk_counts)
    chunk_idx = np.arange(len(doc_idx)) - np.searchsorted(doc_idx, doc_idx)
    stop = doc_lengths[doc_idx] - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
    start = np.maximum(stop - capacity, 0)
    byte_offsets = np.append(0, np.cumsum(stop - start)) * ids.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": start,
            "length": stop - start,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(doc_idx), buffers).cast(
                pa.binary()
            ),
        }
    )
