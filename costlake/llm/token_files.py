"""Token ids in seekable zstandard files.

A file holds the 32-bit little-endian ids of consecutive documents as independent zstandard frames. A frame
ends with a document; a document longer than a frame has frames of its own. Two skippable frames
follow. The first lists doc_id and number of ids of each document. The second is the seek table of the zstandard
seekable format: for each frame its compressed size, its size and the low 32 bits of the XXH64 of its
content. So a reader finds a document from the end of the file and decompresses only its frames.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlake.llm.pieces import byte_characters, default_vocabulary
from costlake.llm.tables import read, stored
from costlake.llm.words import text_slices
from costlake.session import new_path

INDEX_MAGIC, SEEK_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
#: Bytes of ids in a frame, about.
FRAME_BYTES = 1 << 18
#: Different pieces of text whose ids a task remembers.
MEMORY = 1_000_000
#: Documents have a doc_id or none; this value stands for none in a file.
NO_ID = -(1 << 63)


class TokenFileWriter:
    """Writes one file, document by document."""

    def __init__(self, sink):
        self.sink, self.frames, self.documents = sink, [], []
        self.open: list[bytes] = []
        self.open_bytes = 0
        self.packer = zstandard.ZstdCompressor(level=3)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.documents.append((NO_ID if doc_id is None else doc_id, len(ids) // 4))
        if self.open_bytes and self.open_bytes + len(ids) > FRAME_BYTES:
            self._close_frame()
        for at in range(0, len(ids), FRAME_BYTES):
            self.open.append(ids[at:at + FRAME_BYTES])
            self.open_bytes += len(self.open[-1])
            if self.open_bytes >= FRAME_BYTES:
                self._close_frame()

    def _close_frame(self) -> None:
        content = b"".join(self.open)
        packed = self.packer.compress(content)
        self.sink.write(packed)
        self.frames.append((len(packed), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
        self.open, self.open_bytes = [], 0

    def close(self) -> None:
        if self.open_bytes:
            self._close_frame()
        index = np.array(self.documents, "<i8").tobytes()
        self.sink.write(struct.pack("<II", INDEX_MAGIC, len(index)) + index)
        table = b"".join(struct.pack("<III", *f) for f in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0x80, FOOTER_MAGIC)
        self.sink.write(struct.pack("<II", SEEK_MAGIC, len(table)) + table)


class TokenFileReader:
    """Reads documents of one file by their place in it. ``source`` is an open file that can seek."""

    def __init__(self, source):
        self.source = source
        source.seek(0, os.SEEK_END)
        size = source.tell()
        source.seek(size - 9)
        count, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != FOOTER_MAGIC:
            raise ValueError("not a token file")
        source.seek(size - 9 - 12 * count)
        table = np.frombuffer(source.read(12 * count), "<u4").reshape(-1, 3).astype(np.int64)
        self.packed_at = np.concatenate(([0], np.cumsum(table[:, 0])))
        self.content_at = np.concatenate(([0], np.cumsum(table[:, 1])))
        self.sums = table[:, 2]
        source.seek(int(self.packed_at[-1]))
        _, length = struct.unpack("<II", source.read(8))
        index = np.frombuffer(source.read(length), "<i8").reshape(-1, 2)
        self.doc_ids, self.lengths = index[:, 0], index[:, 1]
        self.ids_at = np.concatenate(([0], np.cumsum(self.lengths)))
        self.kept = (-1, b"")

    def _frame(self, k: int) -> bytes:
        if self.kept[0] != k:
            self.source.seek(int(self.packed_at[k]))
            content = zstandard.ZstdDecompressor().decompress(
                self.source.read(int(self.packed_at[k + 1] - self.packed_at[k])))
            if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != self.sums[k]:
                raise ValueError(f"frame {k} is damaged")
            self.kept = (k, content)
        return self.kept[1]

    def ids(self, place: int) -> np.ndarray:
        """Ids of the document at ``place``."""
        start, end = int(self.ids_at[place]) * 4, int(self.ids_at[place + 1]) * 4
        parts, k = [], int(np.searchsorted(self.content_at, start, "right")) - 1
        while start < end:
            upto = min(end, int(self.content_at[k + 1]))
            parts.append(self._frame(k)[start - int(self.content_at[k]):upto - int(self.content_at[k])])
            start, k = upto, k + 1
        return np.frombuffer(b"".join(parts), "<u4")


class Encoder:
    """Ids of whole texts from a byte-level tokenizer.

    Such a tokenizer splits a text at certain places, whatever stands around them, and encodes the pieces
    apart. So texts are cut there, and the ids of each different piece are worked out once. Texts that hold one of the
    tokenizer's added tokens, which it looks for before it splits, are encoded whole.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values() if t.content]
        self.characters = {b: c for c, b in byte_characters().items()}
        self.known: dict[bytes, bytes] = {}

    def _learn(self, piece: bytes) -> bytes:
        text = piece.decode()
        if any(token in piece for token in self.added):  # a whole text, too long to remember
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if text.removeprefix(" ").isalpha():  # one run of letters goes to the model as it is
            ids = [t.id for t in self.tokenizer.model.tokenize("".join(map(self.characters.__getitem__, piece)))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self.known[piece] = found = np.array(ids, "<u4").tobytes()
        return found

    def _holders(self, data: bytes, bounds: np.ndarray) -> set[int]:
        """The texts in ``data`` that hold an added token."""
        found = set()
        for token in self.added:
            at = data.find(token)
            while at >= 0:
                text = int(np.searchsorted(bounds, at, "right")) - 1
                found.add(text)
                # On to the next text, or to the next place where this one was found across two texts.
                at = data.find(token, int(bounds[text + 1]) if at + len(token) <= bounds[text + 1] else at + 1)
        return found

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of every text of an Arrow column; a null text has none."""
        for _, data, bounds in text_slices(column, 1 << 22):
            if len(self.known) > MEMORY:
                self.known.clear()
            if not len(data):
                yield from (np.zeros(0, "<u4") for _ in bounds[1:])
                continue
            cut = _piece_starts(data)
            for i in self._holders(data.tobytes(), bounds):
                cut[bounds[i]:bounds[i + 1]] = False
            cut[bounds] = True
            cuts = np.flatnonzero(cut)
            pieces = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
            coded = pc.dictionary_encode(pieces)
            names = coded.dictionary.to_pylist()
            unique = [found or self._learn(name) for name, found in zip(names, map(self.known.get, names))]
            codes = coded.indices.to_numpy()
            lengths = np.fromiter(map(len, unique), np.int64, len(unique)) // 4
            begin = np.cumsum(lengths) - lengths
            own = lengths[codes]
            upto = np.concatenate(([0], np.cumsum(own)))
            at = np.repeat(begin[codes] - upto[:-1], own)
            at += np.arange(upto[-1])
            ids = np.frombuffer(b"".join(unique), "<u4")[at]
            places = upto[np.searchsorted(cuts, bounds)]
            yield from (ids[i:j] for i, j in zip(places[:-1].tolist(), places[1:].tolist()))


#: Bytes that are surely no white space, surely letters, and marks that are neither letters, digits nor white space.
SOLID, LETTER, MARK = (np.array([test(chr(b)) and b < 127 for b in range(256)]) for test in (
    lambda c: c > " ", str.isalpha, lambda c: c > " " and not c.isalnum()))


def _piece_starts(data: np.ndarray) -> np.ndarray:
    """Whether the tokenizer splits before each byte, where that is plain from the bytes beside it (with one
    more place for the end): before a single space or line break between two characters, after such
    a line break, and between a letter and a mark. Beside ASCII, this knows the Latin letters that begin with 0xC3."""
    latin = data == 0xC3
    after_latin = np.zeros(len(data), bool)
    after_latin[1:] = latin[:-1]
    solid, letter = SOLID[data], LETTER[data] | after_latin & (data != 0x97) & (data != 0xB7)
    cut = np.zeros(len(data) + 1, bool)
    alone = (solid | after_latin)[:-2] & (solid | latin)[2:]
    line = alone & (data[1:-1] == 10)
    cut[1:-2] = alone & (data[1:-1] == 32) | line
    cut[2:-1] |= line
    cut[1:-1] |= letter[:-1] & MARK[data[1:]]
    return cut


_encoders: dict[str, Encoder] = {}


def _encoder(tokenizer: str) -> Encoder:
    """This process's encoder for a tokenizer; tasks that follow each other share its memory."""
    if tokenizer not in _encoders:
        _encoders.clear()
        _encoders[tokenizer] = Encoder(tokenizer)
    return _encoders[tokenizer]


def _open(path: str, write: bool):
    """A file at a path or URI on any storage that pyarrow reaches."""
    place, name = pafs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (
        pafs.LocalFileSystem(), path)
    if not write:
        return place.open_input_file(name)
    place.create_dir(os.path.dirname(name), recursive=True)
    return place.open_output_stream(name, compression=None)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write the ids of every row of ``docs`` (doc_id, text) below ``path`` in ascending order of doc_id.

    ``tokenizer`` is a byte-level tokenizer file for the tokenizers library that the driver can read; each
    document ends with ``end_id``, and a null or empty text has only that. Rows with equal doc_id are
    ordered by their text's hash; a null doc_id comes first. Returns the written files: file, part (their
    order), n_docs and n_tokens. A task that runs again writes a new file; only files in this table count.
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        writer, sink = None, None
        part, attempt = TaskContext.get().partitionId(), TaskContext.get().taskAttemptId()
        name = f"{path}/tokens-{part:06d}-{attempt}.zst"
        for batch in batches:
            if writer is None and len(batch):
                encoder, sink = _encoder(model.value), _open(name, True)
                writer = TokenFileWriter(sink)
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]) if len(batch) else ()):
                writer.add(doc_id, ids.tobytes() + end)
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pylist([{
                "file": name, "part": part, "n_docs": len(writer.documents),
                "n_tokens": sum(n for _, n in writer.documents)}])

    order = ["doc_id", F.xxhash64("text")]
    return stored(docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
                  .mapInArrow(write, "file string, part long, n_docs long, n_tokens long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the written ``files``: doc_id, start (ids of all documents before it), n_tokens
    (with the end id), ids_crc32 (of its ids' bytes) and file."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                with _open(name, False) as source:
                    reader = TokenFileReader(source)
                    n = len(reader.lengths)
                    sums = [zlib.crc32(reader.ids(k).tobytes()) for k in range(n)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(reader.doc_ids, mask=reader.doc_ids == NO_ID), pa.array(reader.ids_at[:-1] + start),
                         pa.array(reader.lengths), pa.array(sums, pa.int64()), pa.array([name] * n, pa.string())],
                        ["doc_id", "start", "n_tokens", "ids_crc32", "file"])

    # The rows are few and small, the files behind them are not: without a number, one task would read them all.
    return placed.select("file", "start").repartition(max(files.count(), 1), "file").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids_crc32 long, file string")


def token_documents(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """All documents written as token files and read back; the tokenizer defaults to one in TOKENIZER_DIR."""
    files = write_token_files(read(spark, folder, "documents"), new_path(spark, "tokens"),
                              tokenizer or default_vocabulary(), end_id)
    return read_token_files(files).drop("file")
