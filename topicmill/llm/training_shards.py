"""Write token sequences in training order as fixed-stride binary shards.

Documents are concatenated into one token stream and split into fixed-length sequences. A keyed permutation
assigns each sequence a slot without a sort or a lookup table, and each shard stores a range of slots.
A trainer reads the shards sequentially and can resume from any slot with a single seek.
"""

import hashlib
import itertools
import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, xxhash64

from topicmill.functions.batches import locate
from topicmill.llm.arrays import (
    SLICE_BYTES,
    lengths_to_offsets,
    strings_to_buffer,
    mix64,
    concat_ranges,
    iter_equal_runs,
    buffer_to_strings,
)
from topicmill.llm.execution import (
    map_batches,
    shuffle_cleanup,
    share,
    get_shuffle_partitions,
    materialize_at,
    iter_text_slices,
)
from topicmill.llm.tokenizer import CompiledTokenizer
from topicmill.operators.relational import create_local_df
from topicmill.runtime import new_shared_path
from topicmill.sources.filesystem import FileSystem
from topicmill.sources.task_files import TaskFolder, draft_folder

# The plan describes the job writing to a directory; the manifest marks its output as complete.
PLAN, MANIFEST = "plan.json", "manifest.json"


def _shard_file_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed permutation of the integers from 0 to ``size - 1``.

    The Feistel network's domain is ``size`` rounded up to a power of four. Out-of-range values are permuted
    again until they are in range (cycle-walking), which takes fewer than four iterations on average.
    """

    size: int
    key: str

    def forward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._subkeys())

    def inverse(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._subkeys()[::-1])

    def _subkeys(self) -> np.ndarray:
        return np.frombuffer(hashlib.sha512(self.key.encode()).digest(), "<u8")

    def _walk(self, values: np.ndarray, subkeys: np.ndarray) -> np.ndarray:
        result = np.asarray(values).astype(np.uint64)
        active = np.arange(len(values))
        if (result >= self.size).any():
            raise ValueError(f"values must lie from 0 to {self.size - 1}")
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        while len(active):
            left = result[active] >> half_bits
            right = result[active] & mask
            for subkey in subkeys:
                left, right = right, left ^ (mix64(right ^ subkey) & mask)
            result[active] = right << half_bits | left
            active = active[result[active] >= self.size]
        return result.astype(np.int64)


@dataclass(frozen=True)
class Shards:
    """A shard directory. Ids are unsigned little-endian; the stream's last sequence is padded with ``end_id``."""

    uri: str
    key: str
    tokens: int
    sequence_length: int
    sequences_per_shard: int
    id_bytes: int
    end_id: int

    @classmethod
    def open(cls, uri: str) -> "Shards":
        """Open a completed shard directory by URI or absolute local path. Does not require a Spark session."""
        with TaskFolder(uri).open(MANIFEST) as manifest:
            return cls(**json.loads(manifest.read()) | {"uri": uri})

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def count(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * self.id_bytes

    @property
    def order(self) -> FeistelPermutation:
        """The permutation that maps a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.sequences, self.key)

    def read(
        self, start: int = 0, stop: int | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Read slots in order from ``start``, yielding batches of (first slot, array with one row of ids per slot)."""
        stop = self.sequences if stop is None else min(stop, self.sequences)
        while start < stop:
            shard, offset = divmod(start, self.sequences_per_shard)
            end = min(stop, start - offset + self.sequences_per_shard)
            with TaskFolder(self.uri).open(_shard_file_name(shard)) as file:
                file.seek(offset * self.stride)
                while n_rows := min(end - start, max(SLICE_BYTES // self.stride, 1)):
                    ids = np.frombuffer(
                        file.read(n_rows * self.stride), f"<u{self.id_bytes}"
                    )
                    yield start, ids.reshape(n_rows, self.sequence_length)
                    start += n_rows

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Load shards as ``slot``, ``shard``, ``byte_offset``, ``sequence_id``, unpadded ``n_tokens`` and ``ids``."""

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for first_slot in (
                slot for batch in batches for slot in batch["id"].to_pylist()
            ):
                for start, ids in self.read(
                    first_slot, first_slot + self.sequences_per_shard
                ):
                    slot = start + np.arange(len(ids))
                    (shard, offset), sequence_id = divmod(
                        slot, self.sequences_per_shard
                    ), self.order.inverse(slot)
                    n_tokens = np.minimum(
                        self.tokens - sequence_id * self.sequence_length,
                        self.sequence_length,
                    )
                    payload = buffer_to_strings(
                        ids, self.stride * np.arange(len(ids) + 1)
                    )
                    yield slot, shard, offset * self.stride, sequence_id, n_tokens, payload

        first_slots_df = spark.range(
            0, self.sequences, self.sequences_per_shard, max(self.count, 1)
        )
        schema = "slot bigint, shard bigint, byte_offset bigint, sequence_id bigint, n_tokens bigint, ids binary"
        return map_batches(first_slots_df, read_shards, schema)

    def fill(
        self, stream_df: DataFrame, shard_ids: np.ndarray, staging: TaskFolder
    ) -> None:
        """Write the shards in ``shard_ids`` (ascending) from ``start`` and ``ids`` rows covering the whole stream."""
        n_partitions = min(
            len(shard_ids), get_shuffle_partitions(stream_df.sparkSession)
        )
        fragments_df = map_batches(
            stream_df,
            lambda batches: (
                self._fragments(batch, shard_ids, n_partitions) for batch in batches
            ),
            "task int, place bigint, ids binary",
        )
        sorted_df = fragments_df.repartitionById(
            n_partitions, "task"
        ).sortWithinPartitions("place")
        with shuffle_cleanup(stream_df.sparkSession):
            written = map_batches(
                sorted_df,
                lambda batches: self._write_files(batches, staging),
                "shard bigint",
            ).count()
        if written != len(shard_ids):
            raise OSError(
                f"wrote {written} shards to {self.uri} instead of {len(shard_ids)}"
            )

    def _fragments(
        self, batch: pa.RecordBatch, shard_ids: np.ndarray, n_partitions: int
    ) -> tuple:
        """Split documents at sequence boundaries and return each fragment's partition, output offset and ids."""
        data, offsets = strings_to_buffer(batch["ids"])
        starts = batch["start"].to_numpy()
        seq_len = self.sequence_length
        counts = (
            (starts + np.diff(offsets) // self.id_bytes - 1) // seq_len
            - starts // seq_len
            + 1
        )
        rows = np.repeat(np.arange(len(batch)), counts)
        sequence_ids = concat_ranges(starts // seq_len, counts)
        positions = np.maximum(sequence_ids * seq_len, starts[rows])
        slots = self.order.forward(sequence_ids)
        ids = buffer_to_strings(
            data,
            np.append(
                offsets[rows] + (positions - starts[rows]) * self.id_bytes, len(data)
            ),
        )
        mask, indices = locate(shard_ids, slots // self.sequences_per_shard)
        # Slots are dense, so they can be range-partitioned evenly without sampling.
        return (
            indices * n_partitions // len(shard_ids),
            (slots * seq_len + positions % seq_len)[mask],
            ids.filter(mask),
        )

    def _write_files(
        self, batches: Iterator[pa.RecordBatch], staging: TaskFolder
    ) -> Iterator[tuple]:
        """Write shard files, publishing each only once it is complete. Task retries write identical bytes."""
        ids_per_shard = self.sequences_per_shard * self.sequence_length
        parts = (
            batch[run]
            for batch in batches
            for run in iter_equal_runs(batch["place"].to_numpy() // ids_per_shard)
        )
        for shard, group in itertools.groupby(
            parts, key=lambda part: part["place"][0].as_py() // ids_per_shard
        ):
            size = (
                min(
                    self.sequences - shard * self.sequences_per_shard,
                    self.sequences_per_shard,
                )
                * self.stride
            )
            with TaskFolder(self.uri).publishing(
                _shard_file_name(shard), staging
            ) as file:
                if (
                    written := sum(
                        file.write(strings_to_buffer(part["ids"])[0]) for part in group
                    )
                ) != size:
                    raise OSError(
                        f"shard {shard} of {self.uri} has {written} bytes instead of {size}"
                    )
            yield ([shard],)


def _tokenize_documents(
    docs: DataFrame, tokenizer: CompiledTokenizer, end_id: int, id_bytes: int
) -> DataFrame:
    """Return each document's token ``ids``, partition id (``task``) and offset within that partition (``start``)."""
    shared_tokenizer = share(docs.sparkSession, tokenizer)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        base_offset = 0
        for batch in iter_text_slices(batches):
            ids, counts = shared_tokenizer.value.encode(batch["text"], end_id)
            payload = buffer_to_strings(
                ids.astype(f"<u{id_bytes}"),
                id_bytes * (offsets := lengths_to_offsets(counts)),
            )
            yield batch["task"], batch["doc_id"], base_offset + offsets[
                :-1
            ], counts, payload
            base_offset += len(ids)

    sorted_df = docs.orderBy("doc_id", xxhash64("text")).withColumn(
        "task", spark_partition_id()
    )
    return map_batches(
        sorted_df,
        encode_partition,
        "task int, doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _with_global_offsets(tokens_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the documents with ``start`` as a global stream offset, and the total token count."""
    totals = dict(sorted(tokens_df.groupBy("task").sum("n_tokens").collect()))
    partition_offsets = zip(totals, itertools.accumulate(totals.values(), initial=0))
    offsets_df = broadcast(
        create_local_df(
            tokens_df.sparkSession, partition_offsets, "task int, before bigint"
        )
    )
    stream_df = tokens_df.join(offsets_df, "task").selectExpr(
        "doc_id", "before + start AS start", "n_tokens", "ids"
    )
    return stream_df, sum(totals.values())


def _is_table_complete(spark: SparkSession, path: str, expected_rows: int) -> bool:
    """Check that the table exists with the expected row count, as scratch space may be fully or partly cleared."""
    return (
        FileSystem(spark).exists(path)
        and spark.read.schema("task int").parquet(path).count() == expected_rows
    )


def _write_missing_shards(
    shards: Shards, stream_df: DataFrame, output_dir: str, waves: int
) -> None:
    """Write the ``documents`` table and the shards, skipping any that already exist in ``output_dir``."""
    spark = stream_df.sparkSession
    fs = FileSystem(stream_df.sparkSession)
    existing = set(fs.names(output_dir))
    missing = np.flatnonzero(
        [_shard_file_name(shard) not in existing for shard in range(shards.count)]
    )
    padding = shards.end_id.to_bytes(shards.id_bytes, "little") * (
        -shards.tokens % shards.sequence_length
    )
    padding_df = create_local_df(
        spark, [(shards.tokens, padding)] if padding else [], "start bigint, ids binary"
    )
    if "documents" not in existing:
        with fs.publishing_folder(f"{output_dir}/documents") as staging_path:
            stream_df.drop("ids").write.parquet(staging_path)
    with draft_folder(spark, output_dir) as staging:
        for shard_ids in filter(len, np.array_split(missing, waves)):
            shards.fill(
                stream_df.select("start", "ids").union(padding_df), shard_ids, staging
            )


def write_shards(
    docs: DataFrame,
    output_dir: str,
    tokenizer: CompiledTokenizer,
    key: str,
    sequence_length: int,
    end_id: int,
    sequences_per_shard: int = 16_384,
    waves: int = 3,
) -> Shards:
    """Tokenize all documents, append ``end_id`` to each, and write sequences permuted by ``key`` to a new directory.

    The stream is sorted by ``doc_id``, then by text hash, so the output is independent of partitioning. Null
    and empty texts encode to just ``end_id``, and long texts span as many sequences as needed. Duplicate
    rows are all written, other columns are ignored, and empty input produces no shards. The ``documents``
    Parquet table in ``output_dir`` records each document's position in the stream. The manifest is written
    last and marks the output as complete. A directory that tasks can't access is rejected before any job runs.

    Shards are written in ``waves`` batches, so shuffle files hold only that fraction of the ids at a time.
    Rerunning an interrupted call writes only the missing shards, reusing the token ids left in the shared
    directory or retokenizing if they are gone. Resuming with different documents or settings is rejected.
    """
    if min(sequence_length, sequences_per_shard, waves) < 1:
        raise ValueError(
            "sequence_length, sequences_per_shard and waves must be at least 1"
        )
    spark = docs.sparkSession
    fs = FileSystem(docs.sparkSession)
    uri = TaskFolder.of(spark, output_dir).uri
    existing = fs.names(output_dir)
    if existing and (PLAN not in existing or MANIFEST in existing):
        raise FileExistsError(f"{output_dir} already holds files")

    docs = docs.select("doc_id", col("text").cast("string"))
    n_rows, checksum = docs.agg(
        F.count("*"), F.sum(xxhash64("doc_id", "text").cast("decimal(38)"))
    ).first()
    fingerprint = [
        n_rows,
        str(checksum),
        tokenizer.digest,
        key,
        sequence_length,
        sequences_per_shard,
        end_id,
    ]
    plan = (
        json.loads(fs.read_text(f"{output_dir}/{PLAN}"))
        if existing
        else {"job": fingerprint}
    )
    if plan["job"] != fingerprint:
        raise ValueError(
            f"{output_dir} holds unfinished shards of other documents or settings"
        )

    id_bytes = 2 if max(tokenizer.vocabulary_size - 1, end_id) < 1 << 16 else 4
    cleanup_scratch = fs.make_folder(scratch_dir := new_shared_path(spark, "tokens"))
    if not existing or not _is_table_complete(spark, plan["ids"], n_rows):
        plan["ids"] = f"{scratch_dir}/ids"
        materialize_at(
            _tokenize_documents(docs, tokenizer, end_id, id_bytes), plan["ids"]
        )
    if not existing:
        fs.publish_text(f"{output_dir}/{PLAN}", json.dumps(plan))

    stream_df, n_tokens = _with_global_offsets(spark.read.parquet(plan["ids"]))
    shards = Shards(
        uri, key, n_tokens, sequence_length, sequences_per_shard, id_bytes, end_id
    )
    _write_missing_shards(shards, stream_df, output_dir, waves)
    fs.publish_text(f"{output_dir}/{MANIFEST}", json.dumps(asdict(shards), indent=2))
    cleanup_scratch()
    return shards
