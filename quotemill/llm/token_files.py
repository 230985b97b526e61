"""Read and write compact binary files of token ids for training.

Ids are replaced by their frequency rank in the corpus, most frequent first, so that most take a
single byte in the variable-length ``varbyte`` encoding. An output directory contains:

* ``ranks.bin``: the id for each rank, as 32-bit integers;
* ``tokens-<task>-<n>.bin``: documents in ascending order, within and across files. The eight
  ``MAGIC`` bytes and a 64-bit document count are followed by one ``INDEX_ENTRY`` per document,
  all control bytes and all data bytes;
* ``manifest``: a Parquet table of the files and their starting token offsets. It is written last,
  so its presence marks the directory as complete.

All integers are little-endian. Tasks write and read the files through PyArrow, so the directory
must be on a file system that it supports: a shared mount, HDFS, S3, GCS or Azure.
"""

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    xxhash64,
)

from quotemill.llm.arrays import (
    slice_by_bytes,
    lengths_to_offsets,
    pack_binary_column,
    iter_weighted_slices,
    unpack_binary_column,
)
from quotemill.llm.spreading import salt_skewed_rows
from quotemill.llm.tables import compute_partition_count, stored_meanwhile
from quotemill.llm.tokenizer import ID_TYPE
from quotemill.llm.varbyte import count_control_bytes, decode_rows, encode_rows
from quotemill.sources.files import get_file_system, hadoop_path

MAGIC = b"QMTOKEN1"
INDEX_ENTRY = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4"), ("data_bytes", "<u4")]
)
TOKENS_PER_FILE = 32 * 1024**2

_TOKENS_PER_BATCH = 1024**2
_SORT_KEY_DTYPE = np.dtype([("has_id", "?"), ("doc_id", "i8"), ("spread", "i8")])
_ENCODED_SCHEMA = (
    "task int, doc_id long, spread long, n_tokens long, control binary, data binary"
)
_FILE_SCHEMA = "file string, n_documents long, n_tokens long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    tokens_df: DataFrame, directory: str, file_tokens: int = TOKENS_PER_FILE
) -> None:
    """Write ``doc_id`` and ``ids`` from ``with_token_ids`` to a directory that must not exist yet.

    A file is closed once it reaches ``file_tokens`` ids; documents are never split across files.
    All rows are written, including duplicates. Rows with a null ``doc_id`` sort first. Rows that
    share a ``doc_id`` are ordered by a hash, so that any number of them can be split across tasks.
    Null ``ids`` are treated as empty, other columns are ignored, and empty input produces an empty
    manifest. Task retries are idempotent: they rewrite the same files.
    """
    spark = tokens_df.sparkSession
    if get_file_system(spark, directory).exists(hadoop_path(spark, directory)):
        raise FileExistsError(directory)
    uri = _resolve_uri(spark, directory)
    prepared_df = tokens_df.select(
        col("doc_id").cast("long"),
        "ids",
        xxhash64("doc_id", "ids").alias("spread"),
        (octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
    )
    with stored_meanwhile(prepared_df) as staged_df:
        ranked_ids = _rank_ids_by_frequency(staged_df)
        _publish(uri, "ranks.bin", [ranked_ids])
        staged_df, total_tokens = salt_skewed_rows(
            staged_df, col("n_tokens"), file_tokens
        )
        staged_df = staged_df.select("doc_id", "ids", _sort_key_column().alias("order"))
        bounds = _compute_range_bounds(
            staged_df, compute_partition_count(spark, total_tokens, file_tokens)
        )
        files_df = (
            staged_df.mapInArrow(
                lambda batches: _encode_batches(batches, ranked_ids, bounds),
                _ENCODED_SCHEMA,
            )
            .repartitionById(len(bounds) + 1, "task")
            .sortWithinPartitions("doc_id", "spread", "control", "data")
            .mapInArrow(
                lambda batches: _write_files(batches, uri, file_tokens), _FILE_SCHEMA
            )
        )
        # The unpartitioned window is safe because there is only one row per file.
        running_total = F.sum("n_tokens").over(Window.orderBy("file"))
        files_df.withColumn("start", running_total - col("n_tokens")).write.parquet(
            f"{directory}/manifest"
        )


def read_token_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` per document; ``start`` is its global token offset."""
    uri = _resolve_uri(spark, directory)

    def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranked_ids = _read_file_bytes(uri, "ranks.bin").view(ID_TYPE)
        for batch in batches:
            for entry in batch.to_pylist():
                yield from decode_file(
                    _read_file_bytes(uri, entry["file"]), ranked_ids, entry["start"]
                )

    manifest = spark.read.parquet(f"{directory}/manifest")
    n_partitions = compute_partition_count(spark, manifest.count(), per_partition=1)
    return manifest.repartition(n_partitions).mapInArrow(
        read_documents, _DOCUMENT_SCHEMA
    )


def decode_file(
    content: np.ndarray, ranked_ids: np.ndarray, start: int = 0
) -> Iterator[pa.RecordBatch]:
    """Yield batches of documents from the bytes of one token file, which may be memory-mapped."""
    if content[: len(MAGIC)].tobytes() != MAGIC:
        raise ValueError("Not a token file.")
    index_start = len(MAGIC) + 8
    n_documents = int.from_bytes(content[len(MAGIC) : index_start].tobytes(), "little")
    control_start = index_start + n_documents * INDEX_ENTRY.itemsize
    index = content[index_start:control_start].view(INDEX_ENTRY)
    counts = index["n_tokens"].astype(np.int64)
    starts = start + lengths_to_offsets(counts)
    control_offsets = control_start + lengths_to_offsets(count_control_bytes(counts))
    data_offsets = control_offsets[-1] + lengths_to_offsets(
        index["data_bytes"].astype(np.int64)
    )
    if data_offsets[-1] != len(content):
        raise ValueError(
            "The token file doesn't have the length that its index states."
        )

    for rows in iter_weighted_slices(counts, _TOKENS_PER_BATCH):
        control = content[control_offsets[rows.start] : control_offsets[rows.stop]]
        data = content[data_offsets[rows.start] : data_offsets[rows.stop]]
        ids = ranked_ids.take(decode_rows(control, data, counts[rows]))
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    index["doc_id"][rows].copy(), mask=~index["has_id"][rows]
                ),
                "start": starts[rows],
                "n_tokens": counts[rows],
                "ids": pack_binary_column(ids, lengths_to_offsets(counts[rows])),
            }
        )


def _rank_ids_by_frequency(tokens_df: DataFrame) -> np.ndarray:
    """Collect distinct ids, bounded by the vocabulary size, by descending count and then by id."""

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids in slice_by_bytes(
            (batch["ids"] for batch in batches), 16 * _TOKENS_PER_BATCH
        ):
            counts = np.bincount(unpack_binary_column(ids, ID_TYPE)[0])
            used_ids = np.flatnonzero(counts)
            yield pa.record_batch({"id": used_ids, "count": counts[used_ids]})

    partial_counts = tokens_df.select("ids").mapInArrow(
        count_ids, "id long, count long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    totals = totals.sort_by([("count", "descending"), ("id", "ascending")])
    return totals["id"].to_numpy().astype(ID_TYPE)


def _sort_key_column() -> Column:
    """Build a ``_SORT_KEY_DTYPE`` struct. No field is null, so NumPy sorts it as Spark does."""
    doc_id = col("doc_id")
    return struct(
        doc_id.isNotNull().alias("has_id"),
        coalesce(doc_id, lit(0)).alias("doc_id"),
        "spread",
    )


def _sort_keys_to_numpy(keys: pa.StructArray | pa.ChunkedArray) -> np.ndarray:
    return np.rec.fromarrays(
        [np.asarray(field) for field in keys.flatten()], _SORT_KEY_DTYPE
    )


def _compute_range_bounds(tokens_df: DataFrame, n_partitions: int) -> np.ndarray:
    """Return the minimum sort key of every range partition except the first.

    Bounds are computed up front because sampling the encoded rows would encode them twice.
    """
    partitioned_df = tokens_df.select("order").repartitionByRange(n_partitions, "order")
    min_keys = partitioned_df.groupBy(spark_partition_id()).agg(
        F.min("order").alias("first")
    )
    return np.sort(_sort_keys_to_numpy(min_keys.toArrow()["first"]))[1:]


def _encode_batches(
    batches: Iterator[pa.RecordBatch], ranked_ids: np.ndarray, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Encode documents before sorting, which reduces the shuffle to a third of the bytes."""
    id_to_rank = np.zeros(ranked_ids.max(initial=0) + 1, ID_TYPE)
    id_to_rank[ranked_ids] = np.arange(len(ranked_ids))
    for batch in batches:
        partition_ids = np.searchsorted(
            bounds, _sort_keys_to_numpy(batch["order"]), "right"
        ).astype(np.int32)
        row_hashes = batch["order"].field("spread")
        ids, offsets = unpack_binary_column(batch["ids"], ID_TYPE)
        counts = np.diff(offsets)
        for rows in iter_weighted_slices(counts, _TOKENS_PER_BATCH):
            ranks = id_to_rank.take(ids[offsets[rows.start] : offsets[rows.stop]])
            control, data = encode_rows(ranks, counts[rows])
            yield pa.record_batch(
                [
                    partition_ids[rows],
                    batch["doc_id"][rows],
                    row_hashes[rows],
                    counts[rows],
                    control,
                    data,
                ],
                names=["task", "doc_id", "spread", "n_tokens", "control", "data"],
            )


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str, file_tokens: int
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    for file_number, docs in enumerate(_split_batches_by_file(batches, file_tokens)):
        data, data_offsets = unpack_binary_column(docs["data"])
        index = np.empty(len(docs), INDEX_ENTRY)
        index["doc_id"] = docs["doc_id"].fill_null(0).to_numpy()
        index["has_id"] = docs["doc_id"].is_valid().to_numpy()
        index["n_tokens"] = docs["n_tokens"].to_numpy()
        index["data_bytes"] = np.diff(data_offsets)
        header = MAGIC + len(docs).to_bytes(8, "little")
        name = f"tokens-{partition_id:08d}-{file_number:06d}.bin"
        _publish(
            uri,
            name,
            [header, index.tobytes(), unpack_binary_column(docs["control"])[0], data],
        )
        n_tokens = int(index["n_tokens"].sum())
        yield pa.record_batch(
            {"file": [name], "n_documents": [len(docs)], "n_tokens": [n_tokens]}
        )


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch], file_tokens: int
) -> Iterator[pa.Table]:
    """Yield one table per output file. File boundaries are independent of the input batching."""
    buffered, remaining_tokens = [], file_tokens
    for batch in batches:
        while len(batch):
            cumulative_tokens = np.cumsum(batch["n_tokens"].to_numpy())
            n_rows = min(
                int(np.searchsorted(cumulative_tokens, remaining_tokens)) + 1,
                len(batch),
            )
            buffered.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_tokens = remaining_tokens - cumulative_tokens[n_rows - 1]
            if remaining_tokens <= 0:
                yield pa.Table.from_batches(buffered)
                buffered, remaining_tokens = [], file_tokens
    if buffered:
        yield pa.Table.from_batches(buffered)


def _resolve_uri(spark: SparkSession, directory: str) -> str:
    """Return the URI as Spark qualifies it, so that a bare path resolves the same on every node."""
    path = get_file_system(spark, directory).makeQualified(
        hadoop_path(spark, directory)
    )
    return path.toUri().toASCIIString()


def _publish(uri: str, name: str, parts: Iterable[bytes | np.ndarray]) -> None:
    """Write to a hidden temporary file and rename it, so a lost executor exposes no partial file."""
    fs, directory = FileSystem.from_uri(uri)
    fs.create_dir(directory)
    temp_path = f"{directory}/_pending-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as output:
        for part in parts:
            output.write(part)
    fs.move(temp_path, f"{directory}/{name}")


def _read_file_bytes(uri: str, name: str) -> np.ndarray:
    fs, directory = FileSystem.from_uri(uri)
    with fs.open_input_file(f"{directory}/{name}") as source:
        return np.frombuffer(source.read(), np.uint8)
