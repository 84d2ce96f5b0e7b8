"""Token files: independent Zstandard frames with a trailing seek table.

A token file holds the ids of whole documents, as little-endian unsigned 32-bit
integers, in Zstandard frames that decompress independently.  After the data
frames comes one more frame, the directory (one record per document), and then
the seek table of the public "Zstandard seekable format": a skippable frame that
lists the compressed size, the decompressed size and a checksum (low 32 bits of
XXH64 of the decompressed bytes) of every frame.  A reader fetches the table and
the directory and then only the frames of the documents it wants; any plain
Zstandard tool can still decompress the file.

:func:`write_tokens` writes a table of documents as such files in ascending
id order, and :func:`read_tokens` reads them back as a DataFrame.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recordflow.llm.columns import batch_of
from recordflow.llm.units import UnitEncoder

# Numbers of the seekable format.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC, HAS_CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
# One record of the directory.
DOCUMENT = np.dtype([("doc_id", "<i8"), ("null_id", "u1"), ("n_tokens", "<u8")])
FRAME_BYTES = 1 << 20
LONGEST_FRAME = 1 << 28
# Encoded words that a worker keeps in memory, at about 200 bytes each.
REMEMBERED_WORDS = 1_200_000


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder or file given as a path or URI."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


class TokenFileWriter:
    """Writes documents one after another; :meth:`close` adds directory and seek table."""

    def __init__(self, out, level: int = 3):
        self.out, self.compressor = out, zstandard.ZstdCompressor(level=level)
        self.table: list[bytes] = []
        self.documents: list[tuple[int, bool, int]] = []
        self.pending = bytearray()

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.documents.append((doc_id or 0, doc_id is None, len(ids) // 4))
        self.pending += ids
        if len(self.pending) >= FRAME_BYTES:
            self._flush()

    def _frame(self, content: bytes) -> None:
        packed = self.compressor.compress(content)
        self.out.write(packed)
        self.table.append(struct.pack("<III", len(packed), len(content),
                                      xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))

    def _flush(self) -> None:
        for at in range(0, len(self.pending), LONGEST_FRAME):
            self._frame(bytes(self.pending[at:at + LONGEST_FRAME]))
        self.pending.clear()

    def close(self) -> None:
        self._flush()
        self._frame(np.array(self.documents, DOCUMENT).tobytes())
        table = b"".join(self.table) + struct.pack("<IBI", len(self.table), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.out.close()


class TokenFile:
    """Random access to the documents of one token file."""

    def __init__(self, uri: str):
        store, path = open_store(uri)
        self.file, self.decompressor = store.open_input_file(path), zstandard.ZstdDecompressor()
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{uri} has no seek table")
        entries = np.frombuffer(self.file.read_at(12 * count, size - 9 - 12 * count), "<u4").reshape(-1, 3)
        self.packed, self.unpacked, self.checksums = entries.astype(np.int64).T
        self.packed_at = np.cumsum(self.packed) - self.packed
        self.unpacked_at = np.cumsum(self.unpacked) - self.unpacked
        self.documents = np.frombuffer(self.frame(count - 1), DOCUMENT)
        self.ends = np.cumsum(self.documents["n_tokens"].astype(np.int64)) * 4
        self._last: tuple[int, bytes] = (-1, b"")

    def frame(self, number: int) -> bytes:
        """The content of one frame, checked against its checksum."""
        packed = self.file.read_at(int(self.packed[number]), int(self.packed_at[number]))
        content = self.decompressor.decompress(packed, max_output_size=int(self.unpacked[number]))
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != self.checksums[number]:
            raise ValueError(f"frame {number} is damaged")
        return content

    def ids(self, position: int) -> bytes:
        """The ids of the document at a position; decompresses only its frames."""
        end = int(self.ends[position])
        start, parts = end - 4 * int(self.documents["n_tokens"][position]), []
        number = int(np.searchsorted(self.unpacked_at, start, "right")) - 1
        while start < end:
            if self._last[0] != number:
                self._last = (number, self.frame(number))
            at = int(self.unpacked_at[number])
            parts.append(self._last[1][start - at:end - at])
            start, number = start + len(parts[-1]), number + 1
        return b"".join(parts)


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str, remembered: int) -> UnitEncoder:
    """The encoder of a worker process, kept between its tasks."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text

    def encode_words(words: list[str]) -> list[bytes] | None:
        made = tokenizer.encode(" " + " ".join(words), add_special_tokens=False)
        at = made.word_ids
        if not at or at[-1] + 1 != len(words):  # the tokenizer splits some words, or joins them
            return None
        ids, ends = np.array(made.ids, "<u4").tobytes(), (4 * np.searchsorted(at, range(len(words) + 1))).tolist()
        return [ids[start:end] for start, end in pairwise(ends)]

    return UnitEncoder(lambda text: tokenizer.encode(text, add_special_tokens=False).ids, remembered, encode_words)


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                 remembered: int = REMEMBERED_WORDS) -> list[dict]:
    """Write the token ids of ``docs`` (``doc_id``, ``text``) as token files in ``folder``.

    Every text is encoded with the byte-level tokenizer in ``tokenizer_file``
    and followed by ``end_id``; a null or empty text gives ``end_id`` alone.
    Files and the documents in them are in ascending ``doc_id`` order, null ids
    first; rows with equal ids are ordered by a hash of their text.  Other
    columns are ignored.  Returns one record per file, in order: ``path``,
    ``first`` (ids in the files before it), ``n_docs`` and ``n_tokens``.

    ``remembered`` bounds the encoded words that each worker keeps in memory: more words
    take less time and more memory.

    ``folder`` must be shared by all executors.  A file appears under its name
    only when it is complete, and a task that runs again writes the same bytes.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, encode = TaskContext.get(), _encoder(tokenizer_json, remembered)
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        path, end = f"{root}/part-{task.partitionId():06d}.tokens.zst", struct.pack("<I", end_id)
        partial = f"{path}.{task.taskAttemptId()}"
        writer = TokenFileWriter(store.open_output_stream(partial))
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                writer.add(doc_id, encode(text) + end)
        writer.close()
        store.move(partial, path)
        yield batch_of(files, [[task.partitionId()], [os.path.basename(path)], [len(writer.documents)],
                               [sum(n for *_, n in writer.documents)]])

    files = {"part": "bigint", "name": "string", "n_docs": "bigint", "n_tokens": "bigint"}
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    written = (docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
               .mapInArrow(write, ", ".join(f"{n} {t}" for n, t in files.items())).collect())
    manifest, first = [], 0
    for row in sorted(written, key=lambda r: r.part):
        manifest.append({"path": f"{folder}/{row.name}", "first": first,
                         "n_docs": row.n_docs, "n_tokens": row.n_tokens})
        first += row.n_tokens
    return manifest


def read_tokens(spark, manifest: list[dict], new: dict[str, str],
                compute: Callable[[bytes], tuple]) -> DataFrame:
    """Read token files as (``doc_id``, ``start``, ``n_tokens``, and the columns ``new``).

    ``start`` is the number of ids in all documents before the row's, over all
    files.  ``compute`` gives the values of ``new`` (name: Spark type) from the
    ids of a document; for the ids themselves pass ``{"ids": "binary"}`` and
    ``lambda ids: (ids,)``.  An empty manifest gives an empty table.
    """
    columns = {"doc_id": "bigint", "start": "bigint", "n_tokens": "bigint", **new}

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = TokenFile(path)
                for at in range(0, len(file.documents), 5_000):
                    docs = file.documents[at:at + 5_000]
                    made = [compute(file.ids(at + i)) for i in range(len(docs))]
                    yield batch_of(columns, [
                        pa.array(docs["doc_id"].copy(), mask=docs["null_id"] == 1),
                        first + file.ends[at:at + len(docs)] // 4 - docs["n_tokens"].astype(np.int64),
                        docs["n_tokens"].astype(np.int64), *zip(*made, strict=True)])

    files = spark.createDataFrame([(f["path"], f["first"]) for f in manifest if f["n_docs"]],
                                  "path string, first bigint")
    return files.mapInArrow(read, ", ".join(f"{n} {t}" for n, t in columns.items()))


def crc32_of(ids: bytes) -> tuple[int]:
    """The unsigned CRC-32 of the ids of a document."""
    return (zlib.crc32(ids),)
