"""Store a tokenized corpus in Arrow files that support zero-copy, memory-mapped reads during training.

Documents are concatenated in ascending id order, each followed by an end-of-sequence (EOS) token, and packed
into fixed-length sequences. Each file is an Arrow stream of fixed-size batches with an Arrow IPC file
footer for random access. Each row is one sequence:

- `input_ids` and `attention_mask` are fixed-size lists. Only the last sequence in a file is padded.
- `doc_ids` and `doc_ends` list the documents that end in the sequence and their exclusive end offsets.

Documents never span files. The `_manifest` table lists the files in order and is written last, so a
directory without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64
from tokenizers import Tokenizer

from hearthlake.llm.columns import named, sanitize_text
from hearthlake.llm.shared_files import (
    AtomicFileWriter,
    resolve_new_output_path,
    open_file,
)
from hearthlake.llm.tasks import map_batches, slices
from hearthlake.llm.word_encoder import WordEncoder
from hearthlake.session import get_shuffle_partitions
from hearthlake.storage import files

MANIFEST_SCHEMA = "file string, n_documents long, n_sequences long, n_tokens long, first_token long, first_sequence long"
# Larger than the default chunk size because every chunk triggers an update of the encoder's word cache.
_ENCODED_BYTES = 2 << 20


@dataclass(frozen=True)
class SequenceFormat:
    """Sequence packing settings: EOS token id, sequence length, padding token id and sequences per batch."""

    end_id: int
    length: int = 2048
    pad_id: int = 0
    batch_sequences: int = 256


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    layout: SequenceFormat,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents using a `tokenizers` JSON file, write them to a new directory and return the manifest.

    Runs one range shuffle and writes one file per partition. Token ids are stored in 16 bits when they fit.
    Null or empty text produces only the EOS token. Document ids are integers; nulls sort last, ties are
    broken by a hash of the text, and duplicate rows are preserved. Other columns are ignored.
    """
    spark = docs_df.sparkSession
    folder = resolve_new_output_path(spark, folder)
    definition = Path(tokenizer_path).read_text("utf-8")
    max_token_id = max(
        *Tokenizer.from_str(definition).get_vocab().values(),
        layout.end_id,
        layout.pad_id,
    )
    id_type = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
    texts_df = docs_df.select(
        named(id_col).cast("long").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )
    sorted_df = texts_df.orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
    write_fn = partial(
        _write_file, folder, spark.sparkContext.broadcast(definition), id_type, layout
    )
    file_stats_df = map_batches(
        sorted_df,
        write_fn,
        "file string, n_documents long, n_sequences long, n_tokens long",
    )
    # An unpartitioned window is safe here because there is only one row per file.
    cumulative_window = Window.orderBy("file")
    count_cols = {"first_token": col("n_tokens"), "first_sequence": col("n_sequences")}
    offset_cols = {
        name: F.sum(count).over(cumulative_window) - count
        for name, count in count_cols.items()
    }
    file_stats_df.withColumns(offset_cols).write.parquet(f"{folder}/_manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: one row per file, with its counts and the global indices of its first token and sequence."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/_manifest/part-*")


def read_token_documents(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read token files as one row per document: doc_id, start, n_tokens, ids_crc32 and optionally token_ids.

    `start` is the document's global token offset, excluding padding. The checksum covers the token ids,
    including EOS, encoded as little-endian unsigned 32-bit integers.
    """
    files_df = (
        read_manifest(spark, folder)
        .select("file", "first_token")
        .repartition(get_shuffle_partitions(spark))
    )
    schema = (
        "doc_id long, start long, n_tokens long, ids_crc32 long"
        + ", token_ids array<int>" * with_ids
    )
    return map_batches(
        files_df,
        partial(_read_files, files.qualify_path(spark, folder), with_ids),
        schema,
    )


class TokenFile:
    """Random-access reader for the sequences in one file, for use in a training data loader."""

    def __init__(self, path: str) -> None:
        self._reader = pa.ipc.open_file(open_file(path))
        self._batch_sequences = self._reader.get_batch(0).num_rows
        last_batch_index = self._reader.num_record_batches - 1
        self._length = (
            last_batch_index * self._batch_sequences
            + self._reader.get_batch(last_batch_index).num_rows
        )

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and bit-packed attention mask as views of the memory-mapped file."""
        batch_index, row_index = divmod(
            range(self._length)[number], self._batch_sequences
        )
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )


@lru_cache(maxsize=1)
def _get_encoder(folder: str, definition: str, id_type: np.dtype) -> WordEncoder:
    """Return an encoder cached per worker and output directory, so a job's tasks share its word cache."""
    return WordEncoder(definition, id_type)


def _write_file(
    folder: str,
    definition: Broadcast,
    id_type: np.dtype,
    layout: SequenceFormat,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sequence_batches = _pack_sequences(
        batches, _get_encoder(folder, definition.value, id_type), id_type, layout
    )
    first_batch = next(sequence_batches, None)
    if first_batch is None:
        return
    stats = {"n_documents": 0, "n_sequences": 0, "n_tokens": 0}
    output_file = AtomicFileWriter(folder)
    with pa.ipc.new_file(output_file.stream, first_batch.schema) as writer:
        for batch in chain([first_batch], sequence_batches):
            writer.write_batch(batch)
            stats["n_documents"] += len(batch["doc_ids"].values)
            stats["n_sequences"] += batch.num_rows
            stats["n_tokens"] += batch["attention_mask"].values.true_count
    file_name = f"part-{TaskContext.get().partitionId():08d}.arrow"
    output_file.publish(file_name)
    yield pa.RecordBatch.from_pylist([{"file": file_name, **stats}])


def _pack_sequences(
    batches: Iterator[pa.RecordBatch],
    encoder: WordEncoder,
    id_type: np.dtype,
    layout: SequenceFormat,
) -> Iterator[pa.RecordBatch]:
    """Tokenize (doc_id, text) rows and pack them into batches of sequences. The last batch may be partial."""
    batch_tokens = layout.length * layout.batch_sequences
    token_ids = np.empty(0, id_type)
    doc_ids = pa.array([], pa.int64())
    doc_ends = np.empty(0, np.int64)
    for batch in batches:
        for chunk in slices(batch["text"], _ENCODED_BYTES):
            encoded, offsets = encoder.encode(batch["text"][chunk])
            doc_ends = np.concatenate(
                [doc_ends, len(token_ids) + offsets[1:] + np.arange(1, len(offsets))]
            )
            token_ids = np.concatenate(
                [token_ids, np.insert(encoded, offsets[1:], layout.end_id)]
            )
            doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"][chunk]])
            while len(token_ids) >= batch_tokens:
                n_docs = np.searchsorted(doc_ends, batch_tokens, "right")
                yield _build_sequence_batch(
                    token_ids[:batch_tokens],
                    doc_ids[:n_docs],
                    doc_ends[:n_docs],
                    layout,
                )
                token_ids = token_ids[batch_tokens:]
                doc_ids = doc_ids[n_docs:]
                doc_ends = doc_ends[n_docs:] - batch_tokens
    if len(token_ids):
        yield _build_sequence_batch(token_ids, doc_ids, doc_ends, layout)


def _build_sequence_batch(
    token_ids: np.ndarray,
    doc_ids: pa.Array,
    doc_ends: np.ndarray,
    layout: SequenceFormat,
) -> pa.RecordBatch:
    padding = (0, -len(token_ids) % layout.length)
    padded = np.pad(token_ids, padding, constant_values=layout.pad_id)
    mask = np.pad(np.ones(len(token_ids), bool), padding)
    list_offsets = np.searchsorted(
        doc_ends, np.arange(0, len(padded) + 1, layout.length), "right"
    ).astype(np.int32)
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, layout.length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, layout.length),
            "doc_ids": pa.ListArray.from_arrays(list_offsets, doc_ids),
            "doc_ends": pa.ListArray.from_arrays(
                list_offsets, ((doc_ends - 1) % layout.length + 1).astype(np.int32)
            ),
        }
    )


def _read_files(
    folder: str, with_ids: bool, listed: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in listed):
        with open_file(f"{folder}/{entry['file']}") as source:
            reader = pa.ipc.open_file(source)
            global_offset, remainder = entry["first_token"], np.empty(0, "<i4")
            for batch in map(reader.get_batch, range(reader.num_record_batches)):
                row_starts = (
                    batch["doc_ends"].value_parent_indices().to_numpy()
                    * batch["input_ids"].type.list_size
                )
                offsets = np.append(
                    0, len(remainder) + row_starts + batch["doc_ends"].values.to_numpy()
                )
                unpadded = batch["input_ids"].values.filter(
                    batch["attention_mask"].values
                )
                token_ids = np.concatenate(
                    [remainder, unpadded.to_numpy()], dtype="<i4", casting="unsafe"
                )
                *documents, remainder = np.split(token_ids, offsets[1:])
                columns = {
                    "doc_id": batch["doc_ids"].values,
                    "start": global_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids_crc32": np.fromiter(map(crc32, documents), np.int64),
                }
                if with_ids:
                    columns["token_ids"] = pa.ListArray.from_arrays(
                        offsets.astype(np.int32), token_ids[: offsets[-1]]
                    )
                global_offset += offsets[-1]
                yield pa.record_batch(columns)
