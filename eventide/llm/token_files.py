"""Binary files of token ids: the Spark data source ``token_files``.

``write_tokens`` encodes texts and writes their ids in ascending order of the documents,
``read_tokens`` reads them back, one row per document. A file holds whole documents: blocks
of packed ids (see :mod:`eventide.llm.packed_ids`), the index of the blocks, the ids and
first tokens of the documents, and a fixed-size end that says where these begin.

Tasks write files under names of their own, and only the list of files written when all
tasks have succeeded makes them part of the result. A task that fails or runs twice
therefore adds nothing. The folder may lie in any store that Arrow opens by its address.
"""

from __future__ import annotations

import json
import os
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader,
                                    InputPartition, WriterCommitMessage)

from eventide.llm import packed_ids
from eventide.llm.byte_pairs import SPLIT_PATTERN
from eventide.llm.common import list_array, prepare_workers

TOKENIZER_FILE = "byte_bpe_50k.json"
COLUMNS = "doc_id bigint, start bigint, ids array<int>"
FILE_LIST = "files.json"
MAGIC = b"TOKENS01"
#: Numbers of blocks, documents and ids, and the place of the block index.
END = struct.Struct("<QQQQ8s")
#: Ids handed over at a time when reading.
BATCH_IDS = 1 << 20
#: Words that a worker remembers at most.
MOST_KNOWN = 1_000_000
#: Stands for a document without an id; sorts first, as null does.
NO_ID = np.iinfo(np.int64).min

#: First bytes of characters that are never white space.
BEGINS_WORD = np.zeros(256, bool)
BEGINS_WORD[[*range(0x21, 0x7F), *range(0xC3, 0xE0), *range(0xE4, 0xF5)]] = True


def default_tokenizer_path() -> str:
    """The English tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def cut_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of some texts, each with the space before it, and where each text's words end.

    A byte-level tokenizer puts a space and the visible character after it into one piece
    that begins with the space, so texts can be cut there without changing their tokens.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    cuts = np.flatnonzero((data[:-1] == 0x20) & BEGINS_WORD[data[1:]])
    edge = np.zeros(len(data) + 1, bool)
    edge[cuts] = edge[offsets - offsets[0]] = True
    bounds = np.flatnonzero(edge).astype(np.int32)
    words = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data))
    return words, np.searchsorted(bounds, offsets[1:] - offsets[0])


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, all others for letters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in visible]
    return {b: chr(0x100 + n) for n, b in enumerate(others)}


class Encoder:
    """A tokenizer's merges in one Python worker, applied to a word when it is first met."""

    def __init__(self, tokenizer: str, end_id: int) -> None:
        # A task has one core, and a forked worker must not start threads of the library.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.letters = byte_letters()
        self.end = np.int32(end_id).tobytes()
        self.known: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> None:
        """Cut new words by the split pattern and merge the pieces that are new as well."""
        if len(self.known) > MOST_KNOWN:
            self.known = {}
        known, merged, letters = self.known, self.tokenizer.model.tokenize, self.letters
        for word in words:
            pieces = [word] if word.removeprefix(" ").isalpha() else self.pattern.findall(word)
            for piece in pieces:
                if piece not in known:
                    if piece.isascii() and piece.isprintable():
                        spelled = piece.replace(" ", letters[0x20])
                    else:
                        spelled = piece.encode().decode("latin-1").translate(letters)
                    known[piece] = array("i", [t.id for t in merged(spelled)]).tobytes()
            if len(pieces) > 1:
                known[word] = b"".join([known[p] for p in pieces])

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, with the end id after them."""
        words, ends = cut_words(texts)
        coded = words.dictionary_encode()
        different = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self.known.get, different))
        if None in packed:
            self.learn([w for w, ids in zip(different, packed) if ids is None])
            packed = [self.known[w] if ids is None else ids for w, ids in zip(different, packed)]
        # The end id is one more word, put after the last one of each text.
        packed.append(self.end)
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        ids = list_array(pa.array(np.frombuffer(b"".join(packed), np.int32)), sizes)
        order = np.insert(coded.indices.to_numpy(), ends, len(packed) - 1)
        stops = np.cumsum(sizes[order])[ends + np.arange(len(ends))]
        return list_array(ids.take(pa.array(order)).flatten(), np.diff(stops, prepend=0))


#: The encoder of this Python worker, by the key of the shared tokenizer.
_encoders: dict[str, Encoder] = {}


def encode(spark: SparkSession, text: Column, tokenizer_path: str, end_id: int) -> Column:
    """Token ids of a text and the end id; special tokens in a text are ordinary text."""
    prepare_workers(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        sent = spark.sparkContext.broadcast(file.read())
    key = uuid.uuid4().hex

    def ids(texts: pa.Array) -> pa.Array:
        if key not in _encoders:
            _encoders[key] = Encoder(sent.value, end_id)
        return _encoders[key].encode(texts)

    return F.arrow_udf(ids, "array<int>")(F.coalesce(text, F.lit("")))


@dataclass
class WrittenFiles(WriterCommitMessage):
    """Name, first document, and numbers of documents and ids of the files of one task."""

    files: list[tuple[str, int, int, int]]


class TokenWriter(DataSourceArrowWriter):
    #: A file is closed when it holds this many ids.
    file_ids = 1 << 23

    def __init__(self, path: str) -> None:
        self.path, self.file_ids = path, self.file_ids

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder, recursive=True)
        files, docs, ids, held = [], [], [], 0

        def close_file() -> None:
            name = f"{uuid.uuid4().hex}.tokens"
            with store.open_output_stream(f"{folder}/{name}") as out:
                keys = np.concatenate([k for k, _ in docs])
                sizes = np.concatenate([s for _, s in docs])
                packed, index = packed_ids.pack(np.concatenate(ids))
                for part in (packed, index.tobytes(), keys.astype("<i8").tobytes(),
                             np.cumsum(sizes, dtype="<i8").tobytes(),
                             END.pack(len(index), len(keys), held, len(packed), MAGIC)):
                    out.write(part)
            files.append((name, int(keys[0]), len(keys), held))

        for batch in iterator:
            lists = batch.column("ids")
            docs.append((batch.column("doc_id").fill_null(NO_ID).to_numpy(),
                         lists.value_lengths().fill_null(0).to_numpy()))
            ids.append(lists.flatten().to_numpy())
            held += len(ids[-1])
            if held >= self.file_ids:
                close_file()
                docs, ids, held = [], [], 0
        if docs:
            close_file()
        return WrittenFiles(files)

    def commit(self, messages: list[WrittenFiles]) -> None:
        files = sorted((f for m in messages if m for f in m.files), key=lambda f: f[1])
        starts = np.cumsum([0] + [f[3] for f in files]).tolist()
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/{FILE_LIST}") as out:
            out.write(json.dumps([[f[0], start] for f, start in zip(files, starts)]).encode())

    def abort(self, messages: list[WrittenFiles]) -> None:
        store, folder = fs.FileSystem.from_uri(self.path)
        for name, *_ in (f for m in messages if m for f in m.files):
            store.delete_file(f"{folder}/{name}")


@dataclass
class TokenFile(InputPartition):
    """A file and the number of ids in the files before it."""

    name: str
    start: int


class TokenReader(DataSourceReader):
    def __init__(self, path: str) -> None:
        self.path = path

    def partitions(self) -> list[TokenFile]:
        store, folder = fs.FileSystem.from_uri(self.path)
        with store.open_input_stream(f"{folder}/{FILE_LIST}") as file:
            return [TokenFile(*f) for f in json.loads(file.read())] or [TokenFile("", 0)]

    def read(self, partition: TokenFile) -> Iterator[pa.RecordBatch]:
        if not partition.name:
            return
        store, folder = fs.FileSystem.from_uri(self.path)
        with store.open_input_file(f"{folder}/{partition.name}") as file:
            file.seek(file.size() - END.size)
            blocks, count, _, index_at, magic = END.unpack(file.read(END.size))
            if magic != MAGIC:
                raise ValueError(f"{partition.name} is not a file of token ids")
            file.seek(index_at)
            index = np.frombuffer(file.read(blocks * packed_ids.INDEX.itemsize), packed_ids.INDEX)
            keys = np.frombuffer(file.read(8 * count), "<i8")
            stops = np.frombuffer(file.read(8 * count), "<i8")
            begin = 0
            while begin < count:
                first = int(stops[begin - 1]) if begin else 0
                end = max(begin + 1, int(np.searchsorted(stops, first + BATCH_IDS, "right")))
                last = int(stops[end - 1])
                ids = self.ids_between(file, index, index_at, first, last)
                starts = np.concatenate([[first], stops[begin:end - 1]]) + partition.start
                some = keys[begin:end]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(some, mask=some == NO_ID), pa.array(starts, pa.int64()),
                     list_array(pa.array(ids.astype(np.int32)), np.diff(stops[begin:end], prepend=first))],
                    ["doc_id", "start", "ids"])
                begin = end

    @staticmethod
    def ids_between(file: pa.NativeFile, index: np.ndarray, index_at: int, first: int, last: int
                    ) -> np.ndarray:
        """The ids from place ``first`` to ``last`` of a file, from the blocks that hold them."""
        if first == last:
            return np.zeros(0, np.uint32)
        low, high = first // packed_ids.BLOCK, -(-last // packed_ids.BLOCK)
        begin = int(index["start"][low])
        file.seek(begin)
        packed = file.read((int(index["start"][high]) if high < len(index) else index_at) - begin)
        skipped = low * packed_ids.BLOCK
        return packed_ids.unpack(packed, index[low:high], last - skipped)[first - skipped:]


class TokenFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "token_files"

    def schema(self) -> str:
        return COLUMNS

    def reader(self, schema) -> TokenReader:
        return TokenReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> TokenWriter:
        return TokenWriter(self.options["path"])


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2) -> None:
    """Write the token ids of ``docs`` (``doc_id``, ``text``) to the new folder ``path``.

    Null and empty texts have the end id only. Rows with equal ids all stay, side by side in
    any order; rows without an id come first. An empty table gives an empty list of files.
    """
    spark = docs.sparkSession
    spark.dataSource.register(TokenFiles)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ids = encode(spark, F.col("text"), tokenizer_path, end_id)
    (ordered.select(F.col("doc_id").cast("bigint").alias("doc_id"), ids.alias("ids"))
     .write.format("token_files").mode("append").save(path))


def checksum(ids: Column) -> Column:
    """The CRC-32 of token ids as little-endian unsigned 32-bit numbers."""
    def sums(lists: pa.Array) -> pa.Array:
        stops = np.cumsum([0, *lists.value_lengths().fill_null(0).to_numpy()]) * 4
        packed = memoryview(lists.flatten().to_numpy().astype("<i4")).cast("B")
        return pa.array([zlib.crc32(packed[a:b]) for a, b in zip(stops[:-1].tolist(), stops[1:].tolist())],
                        pa.int64())

    return F.arrow_udf(sums, "bigint")(ids)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder of token files: id, number of ids before them, and their ids."""
    prepare_workers(spark)
    spark.dataSource.register(TokenFiles)
    return spark.read.format("token_files").load(path)
