"""SentencePiece encoding and decoding, with a sharded lookup table of distinct chunks for encoding.

SentencePiece replaces whitespace with a marker. If no piece has a marker after another character,
text can be split at the markers into chunks that are segmented independently. Each distinct chunk
in the corpus is then segmented only once, and its token ids are joined back to every occurrence:

1. Each block of texts is dictionary-encoded into its distinct chunks and one code per position.
2. The chunks are hash-partitioned across shards, so a frequent word is shuffled once per block.
3. Each shard segments its distinct chunks and returns their ids to the requesting blocks.

Using more than `MAX_SHARDS` shards would fragment a block's chunks into tiny packets. A corpus over
32 GB therefore gets one lookup table per 32 GB, each holding the distinct chunks of its own blocks.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor
from xxhash import xxh3_64_intdigest

from probelake.llm.arrays import (
    Batches,
    encode_by_frequency,
    group_positions,
    to_list_array,
    sizes_to_offsets,
    rebatch_by_text_size,
)
from probelake.llm.exchange import (
    PACKET_SCHEMA,
    PartitionPackets,
    Packet,
    packets_to_batch,
)
from probelake.llm.frames import select_texts
from probelake.llm.packets import pack, pack_texts, texts_from_arrays
from probelake.llm.vocabularies import read_vocabulary

MARKER = "▁"
MIN_SHARDS, MAX_SHARDS = 48, 1024
ID_TYPE = np.dtype("<u4")

_ENCODED = {"doc_id": pa.int64(), "n_tokens": pa.int64(), "ids": pa.binary()}

# Each lookup table shard receives about a sixth of this many bytes of text in requests.
_TEXT_BYTES_PER_SHARD = 32 << 20

# Row indices of the BOS and EOS ids, which precede the chunks in a block's local lookup table.
_BOUNDARIES = (0, 1)

_VALIDATION_TEXT = "Two  words,\n a\tcafé ﬁne   12 ▁x "


def encode(
    documents: DataFrame,
    model_file: str,
    with_decoded: bool = False,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return `(doc_id, n_tokens, ids)` per row, matching SentencePiece's encoding of the full text.

    `ids` holds little-endian uint32 values that a training data loader can memory-map. They start
    with the model's BOS id and end with its EOS id; a null or empty text has only those.
    `with_decoded` adds the decoded text as a `decoded` column, computed in the same task.

    Duplicate rows and null ids are preserved. Empty input returns no rows, and other columns are
    ignored. Raises `ValueError` if the model's pieces can span whitespace.
    """
    model = read_vocabulary(model_file)
    _check_chunks_are_independent(SentencePieceProcessor(model_proto=model))
    schema = pa.schema(_ENCODED | ({"decoded": pa.string()} if with_decoded else {}))
    text_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    total_shards = max(MIN_SHARDS, math.ceil(text_bytes / _TEXT_BYTES_PER_SHARD))
    tables = math.ceil(total_shards / MAX_SHARDS)
    shards = min(total_shards, MAX_SHARDS)

    def segment_shard(packets: pa.Table) -> pa.Table:
        return pa.table(
            packets_to_batch(
                _segment_requested_chunks(model, PartitionPackets(packets))
            )
        )

    def assemble_block(block_packets: pa.Table, responses: pa.Table) -> pa.Table:
        inbox = PartitionPackets(pa.concat_tables([block_packets, responses]))
        if inbox.part < tables * shards:
            return schema.empty_table()
        tokenizer = SentencePieceProcessor(model_proto=model)
        columns = _assemble(tokenizer, inbox)
        if with_decoded:
            columns["decoded"] = _decode(tokenizer, columns["ids"])
        return pa.table(columns, schema)

    # Sorting keeps blocks deterministic across task retries. Both steps below reuse this shuffle
    # and skip each other's packets, so texts are split once and codes are shuffled once.
    packets = (
        select_texts(documents)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            partial(_split_blocks, model, tables, shards, block_bytes), PACKET_SCHEMA
        )
        .groupBy("recipient")
    )
    responses = packets.applyInArrow(segment_shard, PACKET_SCHEMA).groupBy("recipient")
    return packets.cogroup(responses).applyInArrow(
        assemble_block, from_arrow_schema(schema)
    )


def decode(ids: Column, model_file: str) -> Column:
    """Decode token ids in the binary format of `encode`; null decodes to an empty string."""
    model = read_vocabulary(model_file)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(partial(_decode, SentencePieceProcessor(model_proto=model)), batches)

    return decoded(ids)


def _decode(pieces: SentencePieceProcessor, encoded: pa.Array) -> pa.Array:
    ids = (
        np.frombuffer(packed_ids.as_py() or b"", ID_TYPE).tolist()
        for packed_ids in encoded
    )
    return pa.array(map(pieces.decode, ids), pa.string())


def _check_chunks_are_independent(pieces: SentencePieceProcessor) -> None:
    vocabulary = pieces.id_to_piece(list(range(pieces.vocab_size())))
    chunks, _ = _split_chunks(pieces, pa.array([_VALIDATION_TEXT]))
    if any(MARKER in token.lstrip(MARKER) for token in vocabulary) or _segment(
        pieces, chunks
    ).flatten().to_pylist() != pieces.encode(_VALIDATION_TEXT):
        raise ValueError("this model does not segment each marked word on its own")


def _split_chunks(
    pieces: SentencePieceProcessor, texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Return all chunks, with markers replaced by spaces, and the chunk count per text."""
    normalized = [
        pieces.normalize(text.as_py()).replace(MARKER, " ").encode() for text in texts
    ]
    text_offsets = sizes_to_offsets([len(text) for text in normalized])
    content = b"".join(normalized)
    is_space = np.frombuffer(content, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    buffers = map(pa.py_buffer, (chunk_offsets, content))
    chunks = pa.LargeStringArray.from_buffers(len(chunk_offsets) - 1, *buffers)
    return chunks, np.diff(np.searchsorted(chunk_offsets, text_offsets))


def _segment(pieces: SentencePieceProcessor, chunks: pa.Array) -> pa.ListArray:
    # SentencePiece restores the leading marker stripped below, except for an empty string.
    bare_marker = [pieces.piece_to_id(MARKER)]
    words = pc.utf8_slice_codeunits(chunks, 1).to_pylist()
    segmented = (ids or bare_marker for ids in pieces.encode(words, num_threads=1))
    return pa.array(segmented, pa.list_(pa.int32()))


def _split_blocks(
    model: bytes, tables: int, shards: int, block_bytes: int, batches: Batches
) -> Batches:
    tokenizer = SentencePieceProcessor(model_proto=model)
    partition_id = TaskContext.get().partitionId()
    first_shard = partition_id % tables * shards
    first_block = tables * shards + (partition_id << 24)
    for block_id, rows in enumerate(
        rebatch_by_text_size(batches, block_bytes), first_block
    ):
        chunks, lengths = _split_chunks(tokenizer, rows["text"])
        codes, dictionary = encode_by_frequency(chunks)
        chunk_bytes = dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        shard_ids = np.fromiter(map(xxh3_64_intdigest, chunk_bytes), np.uint64) % shards
        doc_ids = rows["doc_id"].fill_null(0).to_numpy()
        id_is_null = rows["doc_id"].is_null().to_numpy(zero_copy_only=False)
        payload = pack(doc_ids, id_is_null, lengths, codes, shard_ids)
        requests = (
            Packet(
                "chunks",
                first_shard + shard,
                block_id,
                pack_texts(dictionary.take(indices)),
            )
            for shard, indices in group_positions(shard_ids)
        )
        yield packets_to_batch(
            [Packet("codes", block_id, block_id, payload), *requests]
        )


def _segment_requested_chunks(
    model: bytes, inbox: PartitionPackets
) -> Iterator[Packet]:
    requests = {
        block_id: texts_from_arrays(*arrays)
        for block_id, arrays in inbox.each("chunks")
    }
    if not requests:
        return
    encoded = pa.chunked_array(list(requests.values())).dictionary_encode()
    lookup = _segment(
        SentencePieceProcessor(model_proto=model), encoded.chunk(0).dictionary
    )
    for block_id, block_chunks in zip(requests, encoded.chunks, strict=True):
        ids = lookup.take(block_chunks.indices)
        payload = pack(ids.value_lengths().to_numpy(), ids.flatten().to_numpy())
        yield Packet("ids", block_id, inbox.part, payload)


def _assemble(
    pieces: SentencePieceProcessor, inbox: PartitionPackets
) -> dict[str, pa.Array]:
    doc_ids, id_is_null, lengths, codes, shard_ids = inbox.joined("codes")
    special_ids = [
        [id_] if id_ >= 0 else [] for id_ in (pieces.bos_id(), pieces.eos_id())
    ]
    responses = (
        to_list_array(ids.astype(ID_TYPE), sizes)
        for _, (sizes, ids) in inbox.each("ids")
    )
    lookup = pa.concat_arrays(
        [pa.array(special_ids, pa.list_(pa.uint32())), *responses]
    )

    # Responses are ordered by shard, then by the order in which the chunks were requested.
    chunk_to_row = len(_BOUNDARIES) + np.argsort(np.argsort(shard_ids, kind="stable"))
    doc_bounds = np.repeat(sizes_to_offsets(lengths), 2)[1:-1]
    tokens = lookup.take(
        np.insert(chunk_to_row[codes], doc_bounds, np.tile(_BOUNDARIES, len(lengths)))
    )
    offsets = tokens.offsets.to_numpy()[sizes_to_offsets(lengths + len(_BOUNDARIES))]
    buffers = [
        None,
        pa.py_buffer(offsets * ID_TYPE.itemsize),
        tokens.values.buffers()[1],
    ]
    return {
        "doc_id": pa.array(doc_ids, mask=id_is_null.astype(bool)),
        "n_tokens": pa.array(np.diff(offsets), pa.int64()),
        "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
    }
