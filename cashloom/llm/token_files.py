"""Read and write token ids as flat binary files that a trainer can memory-map.

A folder contains three little-endian files per shard and a Parquet manifest of the shards:

    shards/<name>.tokens    token ids of all documents: uint16 if the vocabulary fits, else uint32
    shards/<name>.offsets   uint64: the start offset of each document, then the final end offset
    shards/<name>.ids       int64: the ``doc_id`` of each document
    manifest/               shard, id_type, n_documents, n_tokens, document_base, token_base

The bases are prefix sums over the preceding shards, so base plus offset is a global corpus offset.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cashloom.llm.arrays import (
    to_binary_column,
    iter_batch_slices,
    rebatch_by_text_size,
)
from cashloom.llm.tokenizer import ID_TYPE, TEXT_BYTES_PER_BATCH, Vocabulary
from cashloom.llm.workers import ship_package_to_executors
from cashloom.operators.frames import repartition_for_fanout
from cashloom.sources import files

TOKENS_PER_SHARD = 1 << 26
TOKENS_PER_BATCH = 1 << 20
NULL_ID = np.iinfo(np.int64).min


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> DataFrame:
    """Tokenize documents into a new ``folder`` in ``doc_id`` order and return the manifest.

    Each task streams one range partition into its own shards, rolling over to a new shard soon
    after reaching ``tokens_per_shard``. Every task attempt uses unique file names, and the manifest
    is written last and lists only successful attempts. A lost executor can therefore leave orphan
    files but cannot corrupt the output. ``folder`` must be on a shared file system Arrow supports.

    Null or empty text is encoded as just the end id, and documents are never truncated or split.
    Rows with a duplicate ``doc_id`` are all written, ordered by text; null ids sort first. Other
    columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    manifest_path = files.join(folder, "manifest")
    if files.exists(spark, manifest_path):
        raise FileExistsError(f"{folder} already holds token files")
    write_partition = partial(
        _write_shards,
        folder=files.to_qualified_uri(spark, folder),
        vocabulary=vocabulary,
        id_type="<u2" if vocabulary.largest_id() < 1 << 16 else "<u4",
        tokens_per_shard=tokens_per_shard,
    )
    shards = (
        ship_package_to_executors(
            docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text")
        )
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            write_partition,
            "shard string, id_type string, n_documents long, n_tokens long",
        )
    )
    manifest = shards.selectExpr(
        "*",
        "sum(n_documents) OVER (ORDER BY shard) - n_documents AS document_base",
        "sum(n_tokens) OVER (ORDER BY shard) - n_tokens AS token_base",
    )
    return files.write_parquet(manifest, manifest_path)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (corpus offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian uint32 values, regardless of their width on disk.
    """
    manifest = spark.read.parquet(files.join(folder, "manifest"))
    return ship_package_to_executors(
        repartition_for_fanout(manifest, ["shard"])
    ).mapInArrow(
        partial(_read_shards, folder=files.to_qualified_uri(spark, folder)),
        "doc_id long, start long, n_tokens long, ids binary",
    )


class TokenShard:
    """Random access to one shard's documents. Does not require Spark, so data loaders can use it.

    Files on a local or mounted file system are memory-mapped. Remote files are read in full.
    """

    def __init__(self, folder: str, shard: str, id_type: str):
        file_system, path = _resolve_shard_folder(folder)

        def load_array(suffix: str, dtype: str) -> np.ndarray:
            with file_system.open_input_file(f"{path}/{shard}.{suffix}") as source:
                return np.frombuffer(source.read_buffer(), dtype)

        self.tokens = load_array("tokens", id_type)
        self.offsets = load_array("offsets", "<u8")
        self.doc_ids = load_array("ids", "<i8")
        if len(self.offsets) != len(self) + 1 or self.offsets[-1] != len(self.tokens):
            raise ValueError(f"The files of shard {shard} do not fit together")

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, index: int) -> np.ndarray:
        index = range(len(self))[index]
        return self.tokens[self.offsets[index] : self.offsets[index + 1]]


def _resolve_shard_folder(folder: str) -> tuple[FileSystem, str]:
    file_system, path = FileSystem.from_uri(files.join(folder, "shards"))
    if isinstance(file_system, LocalFileSystem):
        file_system = LocalFileSystem(use_mmap=True)
    return file_system, path


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    vocabulary: Vocabulary,
    id_type: str,
    tokens_per_shard: int,
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_shard_folder(folder)
    file_system.create_dir(path)
    pending_batches = rebatch_by_text_size(batches, TEXT_BYTES_PER_BATCH)
    for shard_index, first_batch in enumerate(pending_batches):
        shard = f"{TaskContext.get().partitionId():08d}-{shard_index:06d}-{uuid.uuid4().hex[:12]}"
        n_documents = n_tokens = 0
        with (
            file_system.open_output_stream(f"{path}/{shard}.tokens") as token_file,
            file_system.open_output_stream(f"{path}/{shard}.offsets") as offset_file,
            file_system.open_output_stream(f"{path}/{shard}.ids") as id_file,
        ):
            offset_file.write(np.zeros(1, "<u8"))
            for batch in chain([first_batch], pending_batches):
                ids, offsets = vocabulary.encode(batch["text"])
                token_file.write(ids.astype(id_type))
                offset_file.write((n_tokens + offsets[1:]).astype("<u8"))
                id_file.write(
                    batch["doc_id"].fill_null(NULL_ID).to_numpy().astype("<i8")
                )
                n_documents += len(batch)
                n_tokens += len(ids)
                if n_tokens >= tokens_per_shard:
                    break
        yield pa.RecordBatch.from_pylist(
            [
                dict(
                    shard=shard,
                    id_type=id_type,
                    n_documents=n_documents,
                    n_tokens=n_tokens,
                )
            ]
        )


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for manifest_row in chain.from_iterable(batch.to_pylist() for batch in batches):
        shard = TokenShard(folder, manifest_row["shard"], manifest_row["id_type"])
        all_offsets = shard.offsets.astype(np.int64)
        for rows in iter_batch_slices(np.diff(all_offsets), TOKENS_PER_BATCH):
            offsets = all_offsets[rows.start : rows.stop + 1]
            doc_ids = shard.doc_ids[rows]
            ids = shard.tokens[offsets[0] : offsets[-1]].astype(ID_TYPE)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, mask=doc_ids == NULL_ID),
                    "start": manifest_row["token_base"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_column(ids, offsets - offsets[0]).cast(
                        pa.binary()
                    ),
                }
            )
