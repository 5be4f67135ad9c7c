"""Read and write binary shards of token ids, pre-shuffled into training order.

Documents are tokenized, terminated with a separator and concatenated; the stream is split into fixed-length sequences.
A keyed Feistel permutation assigns each sequence a slot, and each slot range is stored as one headerless file of
little-endian unsigned integers. A trainer reads the files sequentially and can resume at any slot with one seek.
"""

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mealspark.distributed.python_tasks import map_batches
from mealspark.distributed.workspace import materialize, scratch_scope
from mealspark.llm import text_arrays
from mealspark.llm.bpe import Tokenizer
from mealspark.llm.feistel import FeistelPermutation
from mealspark.sources import folders

MANIFEST_FILE = "manifest.json"
_READ_BYTES = 4 * 2**20
_TEXT_BYTES_PER_RUN = 4 * 2**20
# Each token run is megabytes in size, so Parquet pages and row groups must be flushed after only a few rows.
_RUN_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 * 2**20),
}


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read the shards, stored as the folder's manifest."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    token_type: str
    separator_id: int
    key: str

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.token_type).itemsize

    @property
    def order(self) -> FeistelPermutation:
        """The permutation that maps a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.n_sequences, self.key)


def shard_name(shard_id: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard_id:06d}.bin"


def _store_runs(
    docs: DataFrame, tokenizer: Tokenizer, token_type: str, separator_id: int
) -> DataFrame:
    """Encode each partition into runs of packed tokens, each with its byte ``position`` in the partition's stream.

    The runs are materialized so that the sequence count and contents come from the same rows even if tasks are retried.
    """
    codec = tokenizer.codec

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position = 0
        for batch in batches:
            for block in text_arrays.iter_block_slices(
                batch["text"], _TEXT_BYTES_PER_RUN
            ):
                ids = codec.value.encode(batch["text"][block])
                run = np.insert(
                    ids.values.to_numpy().astype(token_type),
                    ids.offsets.to_numpy()[1:],
                    separator_id,
                )
                yield pa.record_batch(
                    {
                        "position": [position],
                        "n_bytes": [run.nbytes],
                        "tokens": [run.tobytes()],
                    }
                )
                position += run.nbytes

    texts = docs.select(text_arrays.sanitize_text("text").alias("text"))
    runs = map_batches(
        texts,
        encode_partition,
        StructType.fromDDL("position long, n_bytes long, tokens binary"),
    )
    return materialize(
        runs.withColumn("part", F.spark_partition_id()),
        "token-runs",
        _RUN_WRITE_OPTIONS,
    )


def _split_runs_by_slot(
    runs: DataFrame,
    partition_offsets: dict[int, int],
    layout: ShardLayout,
    shards: range,
) -> DataFrame:
    """Split runs at sequence boundaries. Return the chunks in ``shards`` with their ``slot`` and stream ``position``."""
    stride = layout.stride
    total_bytes = layout.n_tokens * np.dtype(layout.token_type).itemsize
    padding = np.full(
        -layout.n_tokens % layout.sequence_length,
        layout.separator_id,
        layout.token_type,
    ).tobytes()

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = partition_offsets[run["part"]] + run["position"]
            tokens = run["tokens"] + (
                padding if start + run["n_bytes"] == total_bytes else b""
            )
            sequence_ids = np.arange(
                start // stride, (start + len(tokens) - 1) // stride + 1
            )
            slots = layout.order.forward(sequence_ids)
            shard_ids = slots // layout.sequences_per_shard
            in_range = (shard_ids >= shards.start) & (shard_ids < shards.stop)
            offsets = sequence_ids[in_range] * stride - start
            chunks = pa.array(
                [
                    tokens[max(offset, 0) : offset + stride]
                    for offset in offsets.tolist()
                ],
                pa.binary(),
            )
            columns = [
                shard_ids[in_range],
                slots[in_range],
                start + offsets.clip(min=0),
                chunks,
            ]
            yield pa.record_batch(columns, ["shard", "slot", "position", "tokens"])

    return map_batches(
        runs,
        split_runs,
        StructType.fromDDL("shard long, slot long, position long, tokens binary"),
    )


def _write_ranges(
    pieces: DataFrame, folder_uri: str, layout: ShardLayout, shards: range
) -> int:
    """Write one file per slot range and return the number of bytes written.

    The slots are a permutation, so the range partitions are balanced without sampling. Each file is written to a
    temporary path and renamed when complete, and a retried task writes identical bytes.
    """

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        file_system, folder = folders.resolve_filesystem(folder_uri)
        file_system.create_dir(folder)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.unfinished"
        with file_system.open_output_stream(temp_path) as file:
            n_bytes = sum(
                file.write(text_arrays.joined_bytes(batch["tokens"])[0])
                for batch in chain([first], batches)
            )
        file_system.move(temp_path, f"{folder}/{shard_name(first['shard'][0].as_py())}")
        yield pa.record_batch({"n_bytes": [n_bytes]})

    partitioned = pieces.repartitionById(
        len(shards), (F.col("shard") - shards.start).cast("int")
    )
    sizes_rdd = map_batches(
        partitioned.sortWithinPartitions("slot", "position"),
        write_shard,
        StructType.fromDDL("n_bytes long"),
    ).rdd
    bytes_written = sum(row.n_bytes for row in sizes_rdd.collect())
    sizes_rdd.cleanShuffleDependencies(blocking=True)
    return bytes_written


def write_token_shards(
    docs: DataFrame,
    tokenizer: Tokenizer,
    folder: str,
    key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    separator_token: str = "<|endoftext|>",
    n_waves: int = 3,
) -> ShardLayout:
    """Tokenize the ``text`` column and write it to a new folder of shards, in a shuffle order seeded by ``key``.

    Documents are packed in input order; sort the input to get identical output regardless of its file layout.
    Each token is shuffled once. Shards are written in ``n_waves`` passes, so executor disks hold only one pass's
    shuffle data at a time. The manifest is written last as a commit marker: a folder without one is incomplete and can
    be rewritten, whereas a folder with one raises ``FileExistsError``.

    A null or empty text adds only the separator, duplicate rows are kept, long texts span multiple sequences, and the
    last sequence is padded with separators. Empty input produces a manifest and no shards. Other columns are ignored.
    """
    spark = docs.sparkSession
    if min(sequence_length, sequences_per_shard, n_waves) < 1:
        raise ValueError(
            "sequence_length, sequences_per_shard and n_waves must be positive"
        )
    if folders.exists(spark, f"{folder}/{MANIFEST_FILE}"):
        raise FileExistsError(f"{folder} already holds finished shards")
    token_type = "<u2" if tokenizer.n_ids <= 2**16 else "<u4"
    separator_id = tokenizer.added_ids[separator_token]
    with scratch_scope(spark):
        runs = _store_runs(docs, tokenizer, token_type, separator_id)
        # Only one byte count per input partition is collected to the driver.
        partition_sizes = dict(
            sorted(runs.groupBy("part").agg(F.sum("n_bytes")).collect())
        )
        *offsets, total_bytes = text_arrays.lengths_to_offsets(
            list(partition_sizes.values())
        ).tolist()
        n_tokens = total_bytes // np.dtype(token_type).itemsize
        layout = ShardLayout(
            n_tokens,
            sequence_length,
            sequences_per_shard,
            token_type,
            separator_id,
            key,
        )
        bytes_written = 0
        for start, stop in pairwise(
            sorted({layout.n_shards * wave // n_waves for wave in range(n_waves + 1)})
        ):
            chunks = _split_runs_by_slot(
                runs, dict(zip(partition_sizes, offsets)), layout, range(start, stop)
            )
            bytes_written += _write_ranges(
                chunks, folders.qualify_path(spark, folder), layout, range(start, stop)
            )
    if bytes_written != layout.n_sequences * layout.stride:
        raise OSError(
            f"{bytes_written:,} bytes were written for {layout.n_sequences:,} sequences"
        )
    folders.write_bytes(
        spark,
        f"{folder}/{MANIFEST_FILE}",
        json.dumps(asdict(layout), indent=2).encode(),
    )
    return layout


def read_layout(spark: SparkSession, folder: str) -> ShardLayout:
    """Read the manifest of a completed shard folder."""
    manifest = folders.read_bytes(spark, f"{folder}/{MANIFEST_FILE}")
    if manifest is None:
        raise FileNotFoundError(f"{folder} holds no finished shards")
    return ShardLayout(**json.loads(manifest))


def read_slots(
    folder_uri: str, layout: ShardLayout, start: int, stop: int
) -> Iterator[np.ndarray]:
    """Yield the sequences in slots ``[start, stop)`` as matrices of a few megabytes. Trainers can call this directly."""
    file_system, folder = folders.resolve_filesystem(folder_uri)
    stop = min(stop, layout.n_sequences)
    while start < stop:
        shard_id, row_offset = divmod(start, layout.sequences_per_shard)
        n_rows = min(
            stop - start,
            layout.sequences_per_shard - row_offset,
            max(1, _READ_BYTES // layout.stride),
        )
        with file_system.open_input_file(f"{folder}/{shard_name(shard_id)}") as file:
            content = file.read_at(n_rows * layout.stride, row_offset * layout.stride)
        yield np.frombuffer(content, layout.token_type).reshape(
            n_rows, layout.sequence_length
        )
        start += n_rows


def read_token_shards(
    spark: SparkSession, folder: str, first_slot: int = 0
) -> DataFrame:
    """Read sequences (``slot``, ``sequence_no``, ``token_ids``) starting at ``first_slot``, with one task per shard."""
    layout = read_layout(spark, folder)
    folder_uri = folders.qualify_path(spark, folder)
    schema = StructType.fromDDL("slot long, sequence_no long, token_ids array<int>")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id in chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            start = max(first_slot, shard_id * layout.sequences_per_shard)
            for sequences in read_slots(
                folder_uri, layout, start, (shard_id + 1) * layout.sequences_per_shard
            ):
                slots = start + np.arange(len(sequences))
                offsets = np.arange(len(sequences) + 1) * layout.sequence_length
                token_ids = text_arrays.as_lists(
                    offsets, sequences.ravel().astype(np.int32)
                )
                yield pa.record_batch(
                    [slots, layout.order.inverse(slots), token_ids], schema.names
                )
                start += len(sequences)

    shard_ids = spark.range(0, layout.n_shards, numPartitions=max(1, layout.n_shards))
    return map_batches(shard_ids, read_shards, schema)
