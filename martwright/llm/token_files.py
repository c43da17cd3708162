"""Store token ids as fixed-length sequences in Arrow IPC files that data loaders can memory-map.

A folder contains `shards/*.arrow` and the Parquet table `manifest`, which defines their order. Each
row of a shard is one sequence:

- `input_ids`: a fixed-size list of 16-bit ids, or 32-bit ids for a large vocabulary
- `attention_mask`: a fixed-size list of booleans, false for the padding in a shard's last sequence
- `doc_ids`, `doc_lengths`: the documents that start in the sequence, and their total token counts

All batches except a shard's last have the same row count, so a sequence can be located from its
index and read zero-copy. Each task attempt writes its own file, and readers use only files in the
manifest, so a lost executor can't expose a partially written shard.
"""

from collections.abc import Iterable, Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, zeroifnull

from martwright.files import Folder
from martwright.llm.arrays import (
    list_array,
    lengths_to_offsets,
    iter_rows,
    iter_text_chunks,
)
from martwright.llm.corpus import read_table, get_texts_by_id
from martwright.llm.tokenizing import BroadcastTokenizer, load_word_bpe
from martwright.session import overridden, get_shuffle_partitions
from martwright.staging import SHUFFLE_CLEANUP_SETTINGS, resolve_output_dir

END_ID = 2
SHARD_DOCUMENTS = 200_000
MANIFEST_SCHEMA = "file string, first_doc_id long, n_tokens long, n_sequences long"

# A batch of documents: (doc_ids, concatenated token ids, token count per document).
EncodedBatch = tuple[np.ndarray, np.ndarray, np.ndarray]


def _build_sequence_batch(
    token_ids: np.ndarray, documents: np.ndarray, sequence_length: int
) -> pa.RecordBatch:
    """Pack `token_ids` into padded sequences. `documents` holds doc_id, start and length arrays."""
    num_sequences = -(-len(token_ids) // sequence_length)
    padded = np.pad(token_ids, (0, num_sequences * sequence_length - len(token_ids)))
    doc_ids, starts, lengths = documents
    docs_per_sequence = np.bincount(starts // sequence_length, minlength=num_sequences)
    mask = np.arange(len(padded)) < len(token_ids)
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(
                pa.array(padded), sequence_length
            ),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                pa.array(mask), sequence_length
            ),
            "doc_ids": list_array(doc_ids, docs_per_sequence),
            "doc_lengths": list_array(lengths, docs_per_sequence),
        }
    )


def _iter_sequence_batches(
    encoded_batches: Iterable[EncodedBatch],
    id_type: type,
    sequence_length: int,
    batch_sequences: int,
) -> Iterator[pa.RecordBatch]:
    tokens_per_batch = sequence_length * batch_sequences
    buffer = np.empty(0, id_type)
    documents = np.empty((3, 0), np.int64)
    for doc_ids, token_ids, lengths in encoded_batches:
        starts = len(buffer) + lengths_to_offsets(lengths)[:-1]
        documents = np.hstack([documents, [doc_ids, starts, lengths]])
        buffer = np.concatenate([buffer, token_ids.astype(id_type)])
        while len(buffer) >= tokens_per_batch:
            num_started = np.searchsorted(documents[1], tokens_per_batch)
            yield _build_sequence_batch(
                buffer[:tokens_per_batch], documents[:, :num_started], sequence_length
            )
            buffer = buffer[tokens_per_batch:]
            documents = documents[:, num_started:] - [[0], [tokens_per_batch], [0]]
    if len(buffer):
        yield _build_sequence_batch(buffer, documents, sequence_length)


def _write_shard(uri: str, batches: Iterator[pa.RecordBatch]) -> dict:
    """Write a non-empty shard and return its manifest entry."""
    first_batch = next(batches)
    entry = {
        "first_doc_id": first_batch["doc_ids"].values[0].as_py(),
        "n_tokens": 0,
        "n_sequences": 0,
    }
    filesystem, path = fs.FileSystem.from_uri(uri)
    with filesystem.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            entry["n_tokens"] += batch["attention_mask"].values.true_count
            entry["n_sequences"] += batch.num_rows
    return entry


def write_token_files(
    docs: DataFrame,
    tokenizer: BroadcastTokenizer,
    folder: str,
    end_id: int = END_ID,
    sequence_length: int = 2048,
    batch_sequences: int = 256,
    shard_documents: int = SHARD_DOCUMENTS,
) -> DataFrame:
    """Write the token ids of all documents in ascending doc_id order and return the manifest.

    The manifest has one row per shard: file, first_doc_id, n_tokens, n_sequences, and the global
    offsets first_token and first_sequence. `folder` must not already contain a manifest, and must
    be on a file system accessible to both Spark and Arrow. One shard is written per shuffle
    partition, or more if the average shard would exceed `shard_documents` documents.

    Null or empty text produces only `end_id`, and long text spans as many sequences as needed. Null
    and duplicate ids are handled as in `deduplicate_by_id`, other columns are ignored, and empty
    input produces an empty manifest.
    """
    spark = docs.sparkSession
    shards_folder = Folder(spark, f"{folder}/shards")
    shards_folder.create()
    shards_uri = shards_folder.uri()
    id_type = (
        np.uint16 if max(tokenizer.vocabulary_size - 1, end_id) < 1 << 16 else np.uint32
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = (
            (chunk["doc_id"].to_numpy(), *tokenizer.encode(chunk["text"], end_id))
            for chunk in iter_text_chunks(batches)
        )
        sequence_batches = _iter_sequence_batches(
            encoded_batches, id_type, sequence_length, batch_sequences
        )
        for first_batch in sequence_batches:
            file_name = f"{uuid4().hex}.arrow"
            entry = _write_shard(
                f"{shards_uri}/{file_name}", chain([first_batch], sequence_batches)
            )
            yield pa.RecordBatch.from_pylist([{"file": file_name} | entry])

    num_shards = max(get_shuffle_partitions(spark), -(-docs.count() // shard_documents))
    partitioned_df = get_texts_by_id(docs).repartitionByRange(num_shards, "doc_id")
    preceding_shards = Window.orderBy("first_doc_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    manifest_df = (
        partitioned_df.sortWithinPartitions("doc_id")
        .mapInArrow(write_partition, MANIFEST_SCHEMA)
        .withColumn("first_token", zeroifnull(F.sum("n_tokens").over(preceding_shards)))
        .withColumn(
            "first_sequence", zeroifnull(F.sum("n_sequences").over(preceding_shards))
        )
    )
    with overridden(spark, SHUFFLE_CLEANUP_SETTINGS):
        manifest_df.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


class TokenShard:
    """Context manager for reading a single shard. Local files are memory-mapped."""

    def __init__(self, uri: str):
        filesystem, path = fs.FileSystem.from_uri(uri)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        self._source = (
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        )
        self._reader = pa.ipc.open_file(self._source)
        self._batch_sequences = self._reader.get_batch(0).num_rows

    def __enter__(self) -> "TokenShard":
        return self

    def __exit__(self, *exc_info) -> None:
        self.close()

    def close(self) -> None:
        self._source.close()

    def __len__(self) -> int:
        full_batches = self._reader.num_record_batches - 1
        return (
            full_batches * self._batch_sequences
            + self._reader.get_batch(full_batches).num_rows
        )

    def sequence(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask at index `number`, as views of the file."""
        batch_index, row = divmod(number, self._batch_sequences)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self) -> Iterator[EncodedBatch]:
        """Yield the shard's documents in order, grouped by the record batch in which they end."""
        buffer = np.empty(0, "<u4")
        documents = np.empty((2, 0), np.int64)
        for batch_index in range(self._reader.num_record_batches):
            batch = self._reader.get_batch(batch_index)
            token_ids = batch["input_ids"].values.filter(batch["attention_mask"].values)
            new_documents = [
                batch[name].values.to_numpy() for name in ("doc_ids", "doc_lengths")
            ]
            buffer = np.concatenate([buffer, token_ids])
            documents = np.hstack([documents, new_documents])
            ends = np.cumsum(documents[1])
            if num_complete := np.searchsorted(ends, len(buffer), "right"):
                yield documents[0, :num_complete], buffer[
                    : ends[num_complete - 1]
                ], documents[1, :num_complete]
                buffer = buffer[ends[num_complete - 1] :]
                documents = documents[:, num_complete:]


class TokenSequences:
    """Random access to all sequences in the folder at `uri`, for data loaders without Spark.

    Use as a context manager. Open shards are kept in an LRU cache of size `most_open`.
    """

    def __init__(self, uri: str, most_open: int = 64):
        filesystem, path = fs.FileSystem.from_uri(uri)
        manifest = pq.read_table(f"{path}/manifest", filesystem=filesystem).sort_by(
            "first_sequence"
        )
        self._uris = [f"{uri}/shards/{file}" for file in manifest["file"].to_pylist()]
        self._firsts = lengths_to_offsets(manifest["n_sequences"].to_numpy())
        self._most_open = most_open
        self._open: dict[int, TokenShard] = {}

    def __enter__(self) -> "TokenSequences":
        return self

    def __exit__(self, *exc_info) -> None:
        while self._open:
            self._open.popitem()[1].close()

    def __len__(self) -> int:
        return int(self._firsts[-1])

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and mask, as views that stay valid after its shard closes."""
        number = range(len(self))[number]
        shard_index = int(np.searchsorted(self._firsts, number, "right")) - 1
        shard = (
            self._open.pop(shard_index)
            if shard_index in self._open
            else TokenShard(self._uris[shard_index])
        )
        while self._open and len(self._open) >= self._most_open:
            self._open.pop(next(iter(self._open))).close()
        self._open[shard_index] = shard
        return shard.sequence(number - int(self._firsts[shard_index]))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return doc_id, start (global token offset), n_tokens and ids for each stored document.

    `ids` is a binary column of little-endian unsigned 32-bit integers. All columns exclude padding.
    """
    shards_uri = Folder(spark, f"{folder}/shards").uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in iter_rows(batches):
            token_offset = entry["first_token"]
            with TokenShard(f"{shards_uri}/{entry['file']}") as shard:
                for doc_ids, token_ids, lengths in shard.documents():
                    starts = lengths_to_offsets(lengths)[:-1]
                    packed = [
                        doc_tokens.tobytes()
                        for doc_tokens in np.split(token_ids, starts[1:])
                    ]
                    columns = [
                        doc_ids,
                        token_offset + starts,
                        lengths,
                        pa.array(packed, pa.binary()),
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", "ids"]
                    )
                    token_offset += len(token_ids)

    manifest_df = spark.read.parquet(f"{folder}/manifest").select("file", "first_token")
    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def token_file_round_trip(
    spark: SparkSession,
    corpus_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, length and checksum."""
    folder = resolve_output_dir(spark, output_dir)
    docs = read_table(spark, corpus_dir, "documents")
    write_token_files(docs, load_word_bpe(spark, tokenizer_dir), folder)
    tokens_df = read_token_files(spark, folder)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
