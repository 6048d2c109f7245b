"""Token ids of a corpus as Arrow files of equal-length sequences.

The corpus is one stream of ids in ascending doc_id order, each document closed
by an end id.  It is cut into sequences of ``SEQUENCE`` ids, stored as a
fixed-size list column in Arrow's file format together with a mask that is false
on the padding behind a file's last id.  All sequences have the same length and
the files are not compressed, so a reader maps a file into memory and finds any
sequence, or any document, by arithmetic alone.

Spark range-partitions the documents by doc_id, and every task writes one file.
File names are never used twice: a task that runs again writes a new file, and
the index names only the files of tasks that ended well.
"""

from __future__ import annotations

import os
import uuid
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelfit.llm.tables import Steps, texts_of
from reelfit.llm.text_arrays import row_blocks
from reelfit.llm.word_encoder import worker_encoder
from reelfit.sources.tables import read_table

SEQUENCE = 2048
# Sequences in one record batch.
BATCH_SEQUENCES = 256
END_ID = 2
ENCODE_BYTES = 8 << 20
TOKENIZER = "byte_bpe_50k.json"


class SequenceWriter:
    """Writes a stream of ids to one Arrow file."""

    def __init__(self, path: str, dtype: np.dtype, sequence: int):
        self.sequence, self.dtype = sequence, dtype
        store, path = fs.FileSystem.from_uri(path)
        store.create_dir(os.path.dirname(path), recursive=True)
        self.sink = store.open_output_stream(path)
        self.schema = pa.schema(
            [("ids", pa.list_(pa.from_numpy_dtype(dtype), sequence)), ("mask", pa.list_(pa.bool_(), sequence))]
        )
        self.file = ipc.new_file(self.sink, self.schema)
        self.rest = np.zeros(0, dtype)

    def write(self, ids: np.ndarray, last: bool = False) -> None:
        ids = np.concatenate([self.rest, ids.astype(self.dtype)])
        size = self.sequence * BATCH_SEQUENCES
        whole = len(ids) if last else len(ids) // size * size
        for first in range(0, whole, size):
            part = ids[first : min(first + size, whole)]
            padded = np.zeros(-(-len(part) // self.sequence) * self.sequence, self.dtype)
            padded[: len(part)] = part
            mask = np.arange(len(padded)) < len(part)
            columns = [
                pa.FixedSizeListArray.from_arrays(pa.array(x), type=t)
                for x, t in zip((padded, mask), self.schema.types)
            ]
            self.file.write_batch(pa.record_batch(columns, schema=self.schema))
        self.rest = ids[whole:]

    def close(self) -> None:
        self.write(np.zeros(0, self.dtype), last=True)
        self.file.close()
        self.sink.close()


class SequenceReader:
    """Random access to the ids of one file; local files are mapped, not read."""

    def __init__(self, path: str):
        store, path = fs.FileSystem.from_uri(path)
        local = isinstance(store, fs.LocalFileSystem)
        self.file = ipc.open_file(pa.memory_map(path) if local else store.open_input_file(path))
        self.sequence = self.file.schema.field("ids").type.list_size
        self.batch = (-1, None)  # the last one read: neighbouring documents share it

    def ids(self, start: int, count: int) -> np.ndarray:
        """The ids from ``start`` on, counted from the file's first id."""
        size = self.sequence * BATCH_SEQUENCES
        parts = [np.zeros(0, np.uint16)]
        while count > 0:
            batch, first = divmod(start, size)
            if self.batch[0] != batch:
                self.batch = (batch, self.file.get_batch(batch).column("ids").flatten().to_numpy())
            parts.append(self.batch[1][first : first + count])
            start, count = start + len(parts[-1]), count - len(parts[-1])
        return parts[1] if len(parts) == 2 else np.concatenate(parts)


def write_token_files(
    docs: DataFrame, tokenizer_json: str, folder: str, end_id: int = END_ID, sequence: int = SEQUENCE
) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into token files below ``folder``; return their index.

    The index has one row per document: doc_id, file, first (place of its first
    id in the file) and n_tokens with the end id.  A null or empty text gives
    just the end id; rows without a doc_id have no place in the order and are
    left out; a repeated doc_id is written once per row.  Other columns are not
    read.  The index is lazy: write it once and use the written table.
    """

    def write(batches):
        encoder = writer = None
        place, path = 0, f"{folder}/{uuid.uuid4().hex}.arrow"
        for batch in batches:
            if encoder is None:
                encoder = worker_encoder(tokenizer_json)
                largest = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
                dtype = np.dtype(np.uint16 if largest <= 1 << 16 else np.uint32)
                writer = SequenceWriter(path, dtype, sequence)
            for first, last, texts in row_blocks(batch["text"], ENCODE_BYTES):
                ids, counts = encoder.encode(texts)
                writer.write(np.insert(ids, np.cumsum(counts), end_id))
                counts = counts + 1
                places = place + np.cumsum(counts) - counts
                place += int(counts.sum())
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"][first:last],
                        "file": pa.array([path] * len(counts), pa.string()),
                        "first": places,
                        "n_tokens": counts,
                    }
                )
        if writer:
            writer.close()

    ordered = texts_of(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(write, "doc_id bigint, file string, first bigint, n_tokens bigint")


def read_token_files(index: DataFrame) -> DataFrame:
    """Read every document of a written index back from the files.

    Returns doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (of the ids as little-endian unsigned 32-bit integers).
    """

    def read(batches):
        path = reader = None
        for batch in batches:
            sums = []
            for file, first, count in zip(*(batch[c].to_pylist() for c in ("file", "first", "n_tokens"))):
                if file != path:
                    path, reader = file, SequenceReader(file)
                sums.append(zlib.crc32(reader.ids(first, count).astype("<u4")))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sums, pa.int64())], names=[*batch.schema.names, "ids_crc32"]
            )

    before = Window.orderBy("from_doc").rowsBetween(Window.unboundedPreceding, -1)
    files = (  # one row per file
        index.groupBy("file")
        .agg(F.min("doc_id").alias("from_doc"), F.sum("n_tokens").alias("tokens"))
        .select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    )
    found = index.mapInArrow(
        read, "doc_id bigint, file string, first bigint, n_tokens bigint, ids_crc32 bigint"
    )
    return found.join(files, "file").select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_file_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``documents`` as token files and return what they hold, per document."""
    tokenizer = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER).read_text()
    steps = Steps(spark, "token-files")
    index = write_token_files(read_table(spark, data_dir, "documents"), tokenizer, f"{steps.folder}/files")
    return read_token_files(steps.write(index, "index"))
