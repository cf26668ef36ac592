"""Store a tokenized corpus as flat binary files that a training job can memory-map.

The corpus is range-partitioned into shards by ``doc_id``. Each shard has three files, all little-endian:

    <name>.tokens    concatenated token ids of its documents: uint16 if the vocabulary fits, otherwise uint32
    <name>.offsets   uint64 start offset of each document in ``.tokens``, in tokens, followed by the total token count
    <name>.docs      int64 document ids

The Parquet table ``manifest`` lists the shards. Its ``token_base`` and ``document_base`` are prefix sums over the
preceding shards, which convert shard-local offsets to global offsets. Each task attempt writes under a unique name,
and only shards listed in the manifest are read, so lost executors and speculative tasks can't corrupt a corpus.
"""

import math
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelindex.folders import Folder
from reelindex.llm.arrays import to_binary_array, to_list_array
from reelindex.llm.corpus import select_id_and_text, store
from reelindex.llm.encoding import Encoder
from reelindex.llm.tasks import slices_by_size, text_batches, to_batch
from reelindex.llm.texts import Texts

SHARD_TEXT_BYTES = 48 * 2**20
_ENCODE_BYTES = 2 * 2**20
_READ_TOKENS = 2**20
_SHARD_SCHEMA = "shard int, name string, dtype string, n_documents long, n_tokens long"


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow filesystem and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)


def _map_file(uri: str, dtype: str) -> np.ndarray:
    """Load a file as an array, memory-mapping local files and downloading remote ones."""
    filesystem, path = _resolve_filesystem(uri)
    with (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    ) as file:
        return np.frombuffer(file.read_buffer(), dtype)


@dataclass(frozen=True)
class Shard:
    """The arrays of one shard. Documents with a null id come last and have no entry in ``doc_ids``."""

    tokens: np.ndarray
    offsets: np.ndarray
    doc_ids: np.ndarray

    @classmethod
    def open(cls, folder_uri: str, name: str, dtype: str) -> "Shard":
        """Open a shard listed in the manifest. No Spark session is required."""
        file_dtypes = {"tokens": dtype, "offsets": "<u8", "docs": "<i8"}
        return cls(
            *(
                _map_file(f"{folder_uri}/{name}.{ext}", file_dtype)
                for ext, file_dtype in file_dtypes.items()
            )
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.tokens[self.offsets[:-1][index] : self.offsets[1:][index]]


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    encoder: Encoder,
    end_id: int,
    dtype: str,
) -> list:
    """Stream sorted documents into a new shard and return its manifest row."""
    shard_id = TaskContext.get().partitionId()
    name, (filesystem, folder) = (
        f"shard-{shard_id:07d}-{uuid.uuid4().hex}",
        _resolve_filesystem(uri),
    )
    n_documents = n_tokens = 0
    with (
        filesystem.open_output_stream(f"{folder}/{name}.tokens") as tokens_file,
        filesystem.open_output_stream(f"{folder}/{name}.offsets") as offsets_file,
        filesystem.open_output_stream(f"{folder}/{name}.docs") as docs_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in batches:
            token_ids, offsets = encoder.encode(Texts.of(batch["text"]))
            tokens_file.write(np.insert(token_ids, offsets[1:], end_id).astype(dtype))
            offsets_file.write(
                (n_tokens + offsets + np.arange(len(offsets)))[1:].astype("<u8")
            )
            docs_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_documents, n_tokens = n_documents + len(batch), n_tokens + len(
                token_ids
            ) + len(batch)
    return [shard_id, name, dtype, n_documents, n_tokens]


def _sorted_shards(documents: DataFrame, shard_text_bytes: int) -> DataFrame:
    """Return (doc_id, text, is_document) with one sorted partition per shard, none much above twice the mean size.

    Spark balances range partitions by row count. To split runs of long documents by byte size instead, each document
    gets one null-text padding row per multiple of the average document size. This at most doubles the row count.
    """
    text_bytes = F.zeroifnull(F.octet_length("text"))
    n_rows, total_bytes = documents.agg(
        F.count("*"), F.zeroifnull(F.sum(text_bytes))
    ).first()
    n_shards = max(
        documents.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / shard_text_bytes),
    )
    weights = F.explode(
        F.sequence(F.lit(0), F.floor(text_bytes * (n_rows / max(total_bytes, 1))))
    )
    # Use the source partition id as a tiebreaker so a long run of duplicate rows can be split across shards.
    keyed = documents.withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    is_document = F.col("weight") == 0
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash"]
    padded = keyed.withColumn("weight", weights).withColumn(
        "text", F.when(is_document, F.col("text"))
    )
    sorted_df = padded.repartitionByRange(
        n_shards, *sort_keys, "origin"
    ).sortWithinPartitions(*sort_keys)
    return sorted_df.select("doc_id", "text", is_document.alias("is_document"))


class TokenFiles:
    """Reader and writer for the tokenized corpus at ``path``, which must be accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self.uri = self._folder.uri

    def write(
        self,
        documents: DataFrame,
        tokenizer_path: str,
        end_id: int,
        shard_text_bytes: int = SHARD_TEXT_BYTES,
    ) -> "TokenFiles":
        """Tokenize each text in full, append ``end_id``, and write the documents in ascending id order.

        A null or empty text yields only ``end_id``. Rows with duplicate ids are all written, ordered by text hash,
        and rows with a null id come last. Empty input produces an empty manifest. Raises ``FileExistsError`` if the
        folder already contains a corpus. The tokenizer file only needs to exist on the driver.
        Extra columns are ignored regardless of their names.
        """
        if self._folder.exists("manifest"):
            raise FileExistsError(f"{self.uri} already holds a tokenized corpus")
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        uri = self.uri
        dtype = "<u2" if max(Encoder(tokenizer_json).max_id, end_id) < 2**16 else "<u4"
        schema = to_arrow_schema(StructType.fromDDL(_SHARD_SCHEMA))

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            batches = text_batches(
                (batch.filter(batch["is_document"]) for batch in batches), _ENCODE_BYTES
            )
            if (first_batch := next(batches, None)) is not None:
                row = _write_shard(
                    chain([first_batch], batches),
                    uri,
                    Encoder(tokenizer_json),
                    end_id,
                    dtype,
                )
                yield to_batch([[value] for value in row], schema)

        self._folder.make("")
        sorted_df = _sorted_shards(select_id_and_text(documents), shard_text_bytes)
        manifest = store(sorted_df.mapInArrow(write_partition, _SHARD_SCHEMA))

        # This window holds one row per shard, not per document.
        preceding = (
            Window.partitionBy("dtype")
            .orderBy("shard")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        bases = {
            f"{unit}_base": F.zeroifnull(F.sum(f"n_{unit}s").over(preceding))
            for unit in ("document", "token")
        }
        manifest.withColumns(bases).write.parquet(f"{uri}/manifest")
        return self

    def manifest(self) -> DataFrame:
        """Return one row per shard: shard, name, dtype, n_documents, n_tokens, document_base and token_base."""
        return self._spark.read.parquet(f"{self.uri}/manifest")

    def read(self, packed: bool = False) -> DataFrame:
        """Read the shards into one row per document: doc_id, start (global token offset), n_tokens and ``ids``.

        ``ids`` is an array, or a binary column of little-endian uint32 values if ``packed`` is set.
        """
        output_ddl = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<long>'}"
        schema = to_arrow_schema(StructType.fromDDL(output_ddl))
        uri = self.uri

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
                shard = Shard.open(uri, entry["name"], entry["dtype"])
                offsets = shard.offsets.astype(np.int64)
                null_ids = pa.nulls(len(shard) - len(shard.doc_ids), pa.int64())
                doc_ids = pa.concat_arrays([pa.array(shard.doc_ids), null_ids])
                for chunk in slices_by_size(np.diff(offsets), _READ_TOKENS):
                    bounds = offsets[chunk.start : chunk.stop + 1]
                    ids = shard.tokens[bounds[0] : bounds[-1]].astype("<u4")
                    rel_offsets = bounds - bounds[0]
                    ids = (
                        to_binary_array(ids.view(np.uint8), 4 * rel_offsets)
                        if packed
                        else to_list_array(ids, rel_offsets)
                    )
                    yield to_batch(
                        [
                            doc_ids[chunk],
                            entry["token_base"] + bounds[:-1],
                            np.diff(bounds),
                            ids,
                        ],
                        schema,
                    )

        manifest = self.manifest()
        return manifest.repartition(max(1, manifest.count())).mapInArrow(
            read_shards, output_ddl
        )
