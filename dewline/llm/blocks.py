"""Count n-grams across the corpus and join the counts back to the texts that contain them.

One row per n-gram would make the shuffle many times larger than the corpus and turn frequent n-grams into hot keys.
Instead, texts are stored in blocks of half a million words. Each block pre-aggregates its n-grams and sends the counts
to the shard that owns that hash range, and the shard replies with totals in the same order. Requests and replies are
shuffled as one packed array per block and shard, at about six bytes per n-gram. Nothing is pruned, and the number of
shards scales with the corpus to keep the shard size constant.

If every block queried every shard, the number of requests would grow quadratically with the corpus, each request would
shrink to a single n-gram, and the shard of a common word would receive requests from all blocks. Above :data:`FAN_OUT`
shards, blocks therefore query *relays*, each covering a span of shards. A relay merges its senders' requests, forwards
them as if it were a block, and routes the replies back.
"""

import math
import struct
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id
from pyspark.sql.types import ArrayType, StructType

from dewline.llm.tables import materialize_and_clean_shuffle, limit_arrow_batch_size
from dewline.llm.words import HashedTokens, mix_bits, split_words, text_slices
from dewline.scratch import materialize

BLOCK_WORDS = 1 << 19
# Maximum number of requests per block or relay. One relay layer supports up to FAN_OUT ** 2 shards.
FAN_OUT = 1 << 13

_SHARD_BLOCKS = 2
_HEADER = "<IB"
_BLOCKS = "part long, n_texts long, n_words long, lengths binary, vocabulary binary, words binary"
_REQUESTS = "shard int, block long, part long, keys binary, counts binary"
_RELAYS = f"{_REQUESTS}, senders array<long>, slots array<binary>"

# Returns the sorted distinct keys and their counts for the sender at a given row of a batch.
_KeyCounter = Callable[[pa.RecordBatch, int], tuple[np.ndarray, np.ndarray]]


class Shard:
    """Aggregates the requests from all blocks for one key range."""

    def __init__(self, requests: pa.Table):
        request_keys = [_unpack_deltas(keys) for keys in requests["keys"].to_pylist()]
        self._sizes = np.array([len(keys) for keys in request_keys])
        self._parts = requests["part"].to_numpy()
        self._counts = np.concatenate(
            [_unpack(counts) for counts in requests["counts"].to_pylist()]
        )
        self.keys, self._slots = np.unique(
            np.concatenate(request_keys), return_inverse=True
        )

    def totals(self, parts: Collection[int] = (0,)) -> np.ndarray:
        """Return the total count of each key in :attr:`keys` across the blocks in ``parts``."""
        in_parts = np.repeat(np.isin(self._parts, parts), self._sizes)
        return np.bincount(self._slots, self._counts * in_parts).astype(np.int64)

    def slots(self) -> list[np.ndarray]:
        """Return the indices of each request's keys in :attr:`keys`."""
        return np.split(self._slots, np.cumsum(self._sizes)[:-1])

    def replies(self, totals: np.ndarray, parts: Collection[int] = (0,)) -> pa.Array:
        """Return the packed ``totals`` for each request's keys, or null if its block is not in ``parts``."""
        requests = zip(self.slots(), self._parts, strict=True)
        return pa.array(
            [
                _pack(totals[slots]) if part in parts else None
                for slots, part in requests
            ],
            pa.binary(),
        )


class BlockWithReplies(NamedTuple):
    """The ``labels`` and ``words`` of a block's texts, with the block's ``replies`` sorted by shard."""

    labels: pa.Array
    part: int
    words: HashedTokens
    replies: pa.Table

    def look_up(self, keys: np.ndarray, topic: int = 0) -> np.ndarray:
        """Return each key's reply value for ``topic``. ``keys`` must be exactly the keys that were requested."""
        replies = (
            self.replies["reply"]
            .filter(pc.equal(self.replies["topic"], topic))
            .to_pylist()
        )
        values = np.concatenate([_unpack(reply) for reply in replies] or [keys])
        return values.view(np.int64)[np.unique(keys, return_inverse=True)[1]]


def build_word_blocks(
    docs: DataFrame, label: Column, part: Column, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Tokenize each ASCII-lowercased ``text`` and store its words and ``label`` in blocks.

    Only texts with the same ``part`` share a block. The result is materialized so that a retried task sees the same
    assignment of texts to blocks.
    """
    limit_arrow_batch_size(docs.sparkSession)
    rows = docs.select(label.alias("label"), part.cast("long").alias("part"), "text")
    schema = (
        StructType.fromDDL(_BLOCKS)
        .add("labels", ArrayType(rows.schema["label"].dataType))
        .toNullable()
    )
    blocks = rows.mapInArrow(partial(_fill_blocks, block_words=block_words), schema)
    return materialize(blocks.withColumn("block", monotonically_increasing_id()))


def count_keys(
    blocks: DataFrame,
    keys_of: Callable[[HashedTokens], np.ndarray],
    answer: Callable[[Shard], dict[str, pa.Array]],
    columns: str,
    n_keys: int,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Shuffle the hashes that ``keys_of`` extracts (``n_keys`` in total) to their shards and materialize the replies.

    ``answer`` returns the reply ``columns``, with one row per request to the shard. Binary columns come from
    :meth:`Shard.replies`. All other columns are counters, which are only meaningful when summed over all replies.
    """
    shards = max(1, math.ceil(n_keys / (_SHARD_BLOCKS * block_words)))
    n_partitions = max(
        shards, int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    schema = f"block long, shard int, {columns}"

    def count_block_keys(
        batch: pa.RecordBatch, row: int
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(keys_of(_decode_words(batch, row)), return_counts=True)

    def build_replies(requests: pa.Table) -> pa.Table:
        return pa.table(
            {
                "block": requests["block"],
                "shard": requests["shard"],
                **answer(Shard(requests)),
            }
        )

    def route_requests(
        senders: DataFrame, counted: _KeyCounter, span: int, *remaining_spans: int
    ) -> DataFrame:
        requests = senders.mapInArrow(
            partial(_build_requests, counted=counted, shards=shards, span=span),
            _REQUESTS,
        )
        # Partition by id to avoid skew: hash partitioning would give some tasks no shards and others five.
        requests = requests.repartitionById(n_partitions, "shard")
        if not remaining_spans:
            return materialize_and_clean_shuffle(
                requests.groupBy("shard").applyInArrow(build_replies, schema)
            )
        relays = materialize_and_clean_shuffle(
            requests.groupBy("shard", "part").applyInArrow(_merge_requests, _RELAYS)
        )
        replies = route_requests(
            relays.drop("senders", "slots"), _decode_relay_keys, *remaining_spans
        ).groupBy("block")
        return materialize_and_clean_shuffle(
            relays.drop("keys", "counts")
            .groupBy("block")
            .cogroup(replies)
            .applyInArrow(_split_replies, schema)
        )

    return route_requests(blocks.drop("labels"), count_block_keys, *_spans(shards))


def map_blocks_with_replies(
    blocks: DataFrame,
    topics: Sequence[DataFrame],
    func: Callable[[BlockWithReplies], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each block, cogrouped with its ``reply`` from every shard in each of the ``topics``."""
    tagged = (
        df.select("block", "shard", "reply", lit(topic).alias("topic"))
        for topic, df in enumerate(topics)
    )
    replies = reduce(DataFrame.union, tagged)

    def process_block(block: pa.Table, block_replies: pa.Table) -> pa.Table:
        labels = block["labels"][0].values
        part = block["part"][0].as_py()
        return func(
            BlockWithReplies(
                labels, part, _decode_words(block, 0), block_replies.sort_by("shard")
            )
        )

    return (
        blocks.groupBy("block")
        .cogroup(replies.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def _fill_blocks(
    batches: Iterator[pa.RecordBatch], block_words: int
) -> Iterator[pa.RecordBatch]:
    buffers = defaultdict(list)
    buffer_sizes = defaultdict(int)
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    ):
        for part in pc.unique(rows["part"]).to_pylist():
            part_rows = rows.filter(pc.equal(rows["part"], part))
            words = split_words(pc.ascii_lower(part_rows["text"]))
            buffers[part].append((part_rows["label"], *words))
            buffer_sizes[part] += len(words.hashes) + len(part_rows)
            if buffer_sizes[part] >= block_words:
                buffer_sizes[part] = 0
                yield _block(part, buffers.pop(part))
    for part, chunks in buffers.items():
        yield _block(part, chunks)


def _block(
    part: int, chunks: list[tuple[pa.Array, np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    labels, hashes, lengths = zip(*chunks, strict=True)
    labels = pa.concat_arrays(labels)
    word_ids, vocabulary = pd.factorize(np.concatenate(hashes))
    return pa.record_batch(
        {
            "part": [part],
            "n_texts": [len(labels)],
            "n_words": [len(word_ids)],
            "lengths": [_pack(np.concatenate(lengths))],
            "vocabulary": [_pack(vocabulary)],
            "words": [_pack(word_ids)],
            "labels": pa.ListArray.from_arrays([0, len(labels)], labels),
        }
    )


def _decode_words(blocks: pa.RecordBatch | pa.Table, row: int) -> HashedTokens:
    vocabulary, word_ids, lengths = (
        _unpack(blocks[name][row].as_py())
        for name in ("vocabulary", "words", "lengths")
    )
    return HashedTokens(vocabulary[word_ids.view(np.int64)], lengths.view(np.int64))


def _spans(shards: int) -> list[int]:
    """Return the number of shards a receiver covers at each hop, using the fewest hops that reach all ``shards``."""
    hops = max(1, math.ceil(math.log2(shards) / math.log2(FAN_OUT)))
    fan_out = math.ceil(shards ** (1 / hops))
    return [fan_out**remaining_hops for remaining_hops in reversed(range(hops))]


def _build_requests(
    batches: Iterator[pa.RecordBatch], counted: _KeyCounter, shards: int, span: int
) -> Iterator[pa.RecordBatch]:
    """Build one request per sender and span of shards. A per-sender salt selects one of the ``span`` receivers."""
    for batch in batches:
        salts = mix_bits(batch["block"].to_numpy().view(np.uint64) + span) % span
        for row, salt in enumerate(salts):
            keys, counts = counted(batch, row)
            span_ids, starts = np.unique(
                ((keys >> 32) * shards >> 32) // span, return_index=True
            )
            if len(span_ids):
                yield pa.record_batch(
                    {
                        "shard": (span_ids * span + salt).astype(np.int32),
                        "block": pa.repeat(batch["block"][row], len(span_ids)),
                        "part": pa.repeat(batch["part"][row], len(span_ids)),
                        "keys": [
                            _pack_deltas(span_keys)
                            for span_keys in np.split(keys, starts[1:])
                        ],
                        "counts": [
                            _pack(span_counts)
                            for span_counts in np.split(counts, starts[1:])
                        ],
                    }
                )


def _merge_requests(requests: pa.Table) -> pa.Table:
    """Merge the ``requests`` for one part and receiver into a single request, recording each sender's key indices."""
    merged = Shard(requests)
    shard = requests["shard"][0].as_py()
    part = requests["part"][0].as_py()
    return pa.table(
        {
            "shard": requests["shard"][:1],
            "block": [part << 32 | shard],
            "part": [part],
            "keys": [_pack_deltas(merged.keys)],
            "counts": [_pack(merged.totals([part]))],
            "senders": [requests["block"].to_pylist()],
            "slots": [[_pack_deltas(sender_slots) for sender_slots in merged.slots()]],
        }
    )


def _decode_relay_keys(
    relays: pa.RecordBatch, row: int
) -> tuple[np.ndarray, np.ndarray]:
    return _unpack_deltas(relays["keys"][row].as_py()), _unpack(
        relays["counts"][row].as_py()
    )


def _split_replies(relay: pa.Table, replies: pa.Table) -> pa.Table:
    """Split a relay's ``replies`` into one reply per sender. Counter totals are assigned to the first sender."""
    slots = [_unpack_deltas(packed) for packed in relay["slots"][0].as_py()]
    result = {
        "block": relay["senders"][0].values,
        "shard": pa.repeat(relay["shard"][0], len(slots)),
    }
    replies = replies.sort_by("shard").drop_columns(list(result))
    for name, column in zip(replies.column_names, replies.columns, strict=True):
        if pa.types.is_integer(column.type):
            result[name] = pa.array(
                [pc.sum(column).as_py(), *[0] * (len(slots) - 1)], column.type
            )
        elif column.null_count:
            result[name] = pa.nulls(len(slots), column.type)
        else:
            values = np.concatenate([_unpack(packed) for packed in column.to_pylist()])
            result[name] = pa.array(
                [_pack(values[sender_slots]) for sender_slots in slots], column.type
            )
    return pa.table(result)


def _pack_deltas(values: np.ndarray) -> bytes:
    return _pack(np.diff(values, prepend=values.dtype.type(0)))


def _unpack_deltas(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack(packed))


def _pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers, splitting them into byte planes so that small values compress well."""
    width = (int(values.max(initial=0)).bit_length() + 7) // 8
    planes = np.ascontiguousarray(
        values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    )
    return struct.pack(_HEADER, len(values), width) + pa.compress(
        planes.tobytes(), "zstd", asbytes=True
    )


def _unpack(packed: bytes) -> np.ndarray:
    count, width = struct.unpack_from(_HEADER, packed)
    planes = pa.decompress(
        packed[struct.calcsize(_HEADER) :], count * width, "zstd", asbytes=True
    )
    values = np.zeros((count, 8), np.uint8)
    for byte_index, plane in enumerate(
        np.frombuffer(planes, np.uint8).reshape(width, count)
    ):
        values[:, byte_index] = plane
    return values.view("<u8").ravel()
