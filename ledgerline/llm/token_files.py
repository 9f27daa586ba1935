"""Write the token ids of texts to files in which every token can be read alone.

Ids are cut into chunks of eight bits. The first level of a file holds the
lowest chunk of every id, the next one the following chunk of those ids that
need it, and so on. A bitmap on each level marks the ids that continue, and a
directory of running bit counts tells where on the next level they do. So the
place of any token follows from a few counts, and no block is decoded on the
way to it. Frequent ids are small and take one or two chunks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm import arrays

FILE_TOKENS = 4 << 20  # a file is closed at this many tokens; a longer text has a file of its own
KNOWN_BYTES = 256 << 20  # memory for words whose ids a worker process remembers
BROADCAST_FILES = 500_000  # starts of so many files, about 20 MB, are sent to all tasks
RANK_BITS = 512  # bits for each entry of a rank directory
_SPACE = re.compile(rb"\s")
#: Letters of ASCII and Latin-1, then ASCII punctuation but the apostrophe.
_LETTERS_FIRST = re.compile(rb"((?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])*)([!-&(-/:-@\[-`{-~]*)")
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
#: The characters by which a byte-level vocabulary spells the other bytes.
_SPELLING = {byte: 0x100 + i for i, byte in enumerate(sorted({*range(0x100)}.difference(_PRINTED)))}


def _padded(values: np.ndarray) -> bytes:
    """The bytes of an array, up to a multiple of eight."""
    data = values.tobytes()
    return data + bytes(-len(data) % 8)


def encode_file(ids: np.ndarray, ends: np.ndarray, names: np.ndarray, unnamed: int) -> bytes:
    """The content of a file.

    ``ends`` says where each document ends in ``ids``, ``names`` has the id of
    each; the first ``unnamed`` documents have none.
    """
    levels, rest = [], ids.astype(np.uint32)
    while not levels or len(rest):
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        ranks = np.concatenate([[0], np.cumsum(np.add.reduceat(more, np.arange(0, len(more), RANK_BITS), dtype=np.uint32))]) if len(more) else np.zeros(1)
        levels.append((rest.astype(np.uint8), bits, ranks.astype(np.uint32)))
        rest = rest[more] >> np.uint32(8)
    header = np.array([len(ends), unnamed, len(levels), *(len(chunks) for chunks, _, _ in levels)], np.int64)
    return b"".join(map(_padded, [header, ends.astype(np.int64), names.astype(np.int64), *(part for level in levels for part in level)]))


class TokenFile:
    """Tokens by their place in the content of one file."""

    def __init__(self, data: bytes) -> None:
        self._data, self._at = data, 0
        documents, self.unnamed, levels = map(int, self._next(np.int64, 3, pad=False))
        sizes = self._next(np.int64, levels)
        self.ends, self.names = self._next(np.int64, documents), self._next(np.int64, documents)
        self._levels = [(self._next(np.uint8, n), self._next(np.uint8, -(-n // 8)), self._next(np.uint32, -(-n // RANK_BITS) + 1)) for n in map(int, sizes)]

    def _next(self, kind: type, count: int, pad: bool = True) -> np.ndarray:
        found = np.frombuffer(self._data, kind, count, self._at)
        self._at += found.nbytes + (-found.nbytes % 8 if pad else 0)
        return found

    def __len__(self) -> int:
        return len(self._levels[0][0])

    def read(self, start: int, end: int) -> np.ndarray:
        """The ids of the tokens from ``start`` to ``end``."""
        ids = np.zeros(end - start, np.uint32)
        active = slice(None)  # the ids that reach the present level
        for depth, (chunks, bits, ranks) in enumerate(self._levels):
            ids[active] |= chunks[start:end].astype(np.uint32) << np.uint32(8 * depth)
            first = start // RANK_BITS * RANK_BITS
            more = np.unpackbits(bits[first // 8:-(-end // 8)], count=end - first, bitorder="little").astype(bool)
            start, more = int(ranks[first // RANK_BITS]) + int(np.count_nonzero(more[:start - first])), more[start - first:]
            active = np.flatnonzero(more) if depth == 0 else active[more]
            end = start + len(active)
            if not len(active):
                break
        return ids

    def __getitem__(self, place: int) -> int:
        return int(self.read(place, place + 1)[0])


def _pieces(text: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """A long text in parts that end at white space, so that memory stays bounded."""
    at = 0
    while len(text) - at > size and (space := _SPACE.search(text, at + size)):
        yield text[at:space.start()]
        at = space.end()
    yield text[at:]


class WordIds(dict):
    """The token ids of words, four bytes for each, remembered by their spelling.

    As the value of a broadcast it lives as long as a worker process, so tasks
    that follow each other need not encode their common words again.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._json, self._tokenizer = tokenizer_json, None
        self._held = 0

    def __reduce__(self):
        return WordIds, (self._json,)

    def __missing__(self, word: bytes) -> bytes:
        """Letters and the punctuation after them are encoded apart, as the tokenizer parts them.

        Each of them is in a form that the tokenizer's model takes as it is; other words need all its steps.
        """
        match = _LETTERS_FIRST.fullmatch(word)
        if not match:
            found = np.array(self._tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        elif all(match.groups()):
            found = self[match[1]] + self[match[2]]
        elif (lower := word.lower() if word.isascii() else word.decode().lower().encode()) != word:
            found = self[lower]
        else:
            tokens = self._model.tokenize(word.decode("latin-1").translate(_SPELLING))
            found = b"".join([token.id.to_bytes(4, "little") for token in tokens])
        self[word] = found
        self._held += len(word) + len(found) + 200
        return found

    def encode(self, text: bytes) -> bytes:
        """The ids of a text."""
        if self._tokenizer is None:
            import os

            from tokenizers import Tokenizer

            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
            self._tokenizer = Tokenizer.from_str(self._json)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
            self._model = self._tokenizer.model
        ids = []
        for piece in _pieces(text):
            if self._held > KNOWN_BYTES:
                self.clear()
                self._held = 0
            ids.append(b"".join(map(self.__getitem__, piece.split())))
        return b"".join(ids)


def _writer(word_ids, end_id: int | None):
    """A function for mapInArrow: documents (id, text) in order as contents of files."""
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def write(batches):
        encode = word_ids.value.encode
        names, ids, size, slot = [], [], 0, 0

        def close() -> pa.RecordBatch:
            ends = np.cumsum([len(x) // 4 for x in ids])
            data = encode_file(np.frombuffer(b"".join(ids), "<u4"), ends, np.array([x or 0 for x in names], np.int64), names.count(None))
            return pa.RecordBatch.from_arrays([pa.array([slot], pa.int32()), pa.array([ends[-1]], pa.int64()), pa.array([data], pa.binary())],
                                              ["slot", "tokens", "data"])

        for batch in batches:
            for name, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                names.append(name)
                ids.append(encode(text.as_py() or b"") + end)
                size += len(ids[-1]) // 4
                if size >= FILE_TOKENS:
                    yield close()
                    names, ids, size, slot = [], [], 0, slot + 1
        if names:
            yield close()

    return write


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the token ids of all texts below ``folder``, in ascending order of ids.

    ``tokenizer_file`` is the JSON file of a byte-level tokenizer that ignores white space and
    case and parts letters from punctuation. No special tokens are added but ``end_id``, which ends each document if given.
    A null text counts as empty. Document ids are whole numbers; rows without one
    come first, and rows with equal ids follow each other in a fixed order.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        word_ids = docs.sparkSession.sparkContext.broadcast(WordIds(file.read()))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"), F.crc32(F.col(text_col).cast("binary")).alias("tie"))
    in_order = texts.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "text")
    files = in_order.mapInArrow(_writer(word_ids, end_id), "slot int, tokens long, data binary")
    # The text writer stores the bytes of a string as they are.
    (files.select(F.spark_partition_id().alias("part"), "slot", "tokens", F.col("data").cast("string"))
     .write.partitionBy("part", "slot", "tokens").text(folder))


def _documents(batches):
    """For mapInArrow: each document of the files (part, slot, content) with its ids."""
    for batch in batches:
        for part, slot, data in zip(*(batch.column(c) for c in ("part", "slot", "content"))):
            file = TokenFile(data.as_py())
            starts = np.concatenate([[0], file.ends[:-1]])
            for at in range(0, len(starts), 1000):
                own = slice(at, at + 1000)
                ids = [file.read(a, b) for a, b in zip(starts[own].tolist(), file.ends[own].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * len(ids), pa.int32()), pa.array([slot.as_py()] * len(ids), pa.int32()),
                     pa.array(file.names[own], mask=np.arange(at, at + len(ids)) < file.unnamed), pa.array(starts[own]), arrays.as_binary(ids)],
                    ["part", "slot", "doc_id", "start", "ids"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, ids) for each document below ``folder``.

    ``start`` counts the tokens of all documents before it; ``ids`` has the
    document's ids as little-endian integers of four bytes.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    place = [F.regexp_extract("path", rf"/{name}=(\d+)/", 1).cast(kind).alias(name) for name, kind in (("part", "int"), ("slot", "int"), ("tokens", "long"))]
    # One row for each file, from its name alone.
    before = Window.orderBy("part", "slot").rowsBetween(Window.unboundedPreceding, -1)
    firsts = files.select(*place).select("part", "slot", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first"))
    if files.select("path").count() <= BROADCAST_FILES:
        firsts = F.broadcast(firsts)
    found = files.select(*place[:2], "content").mapInArrow(_documents, "part int, slot int, doc_id long, start long, ids binary")
    return found.join(firsts, ["part", "slot"]).select("doc_id", (F.col("first") + F.col("start")).alias("start"), "ids")
