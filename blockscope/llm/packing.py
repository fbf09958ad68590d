"""Packing of tokenized documents into training sequences by the sum-of-squares rule.

Each document goes where the squared numbers of open sequences per remaining gap become smallest
in sum. That keeps gaps of all sizes in stock, so that later documents find one that fits exactly.
"""

from __future__ import annotations

import json
import os
import re
import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockscope.llm.staging import staged

# Executors may not have this package installed, so its functions travel with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEQUENCE_LENGTH = 2_048
END_OF_DOCUMENT = b"\0\0\0\0"
#: How byte-level BPE cuts a text before it merges.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Spaces with white space on both sides. Byte-level BPE never merges across the start of a space and
#: a word, so texts are encoded word by word unless they hold such a run, which it cuts elsewhere.
SPACE_RUN = re.compile(r"\s \s")
#: Encoded words that a worker remembers, at about 150 bytes each.
REMEMBERED = 300_000
#: Pieces of documents that one task packs; the open sequences it ends with are its only waste.
PIECES_PER_TASK = 60_000

PIECE = T.StructType([
    T.StructField("piece", T.IntegerType()),
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("ids_crc32", T.LongType()),
])


def _byte_ranks(tokenizer_json: str) -> dict[bytes, int]:
    """The vocabulary of a byte-level BPE file by bytes; ids are in the order of the merges.

    The file writes printable bytes as themselves and all others as the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + k): byte for k, byte in enumerate(others)}
    content = json.loads(tokenizer_json)
    special = {token["content"] for token in content["added_tokens"]}
    return {bytes(map(byte_of.__getitem__, token)): rank for token, rank in content["model"]["vocab"].items() if token not in special}


class _Encoded(dict):
    """Token ids of words with a space before them, as little-endian 32-bit numbers, encoded when first asked for."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.encoding = tiktoken.Encoding("bytes", pat_str=PIECES, mergeable_ranks=_byte_ranks(tokenizer_json), special_tokens={})
        self.added = {token["content"]: token["id"].to_bytes(4, "little") for token in json.loads(tokenizer_json)["added_tokens"]}
        self.between = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")

    def encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self.encode(f" {word}")
        if len(word) <= 64:
            self[word] = ids
        return ids

    def ordinary(self, text: str) -> bytes:
        if SPACE_RUN.search(text):
            return self.encode(text)
        first, *words = text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, words))

    def document(self, text: str) -> bytes:
        """The ids of a text. Added tokens stand for themselves; what lies between them is encoded apart."""
        if not any(token in text for token in self.added):
            return self.ordinary(text)
        return b"".join(self.added[part] if part in self.added else self.ordinary(part) for part in self.between.split(text) if part)


def _cut(ids: bytes, length: int) -> list[dict]:
    """A document's pieces: all of full length but the first, which takes what is left over."""
    total = len(ids) // 4
    first = total % length or length
    bounds = [0, *range(first, total + 1, length)]
    return [
        {"piece": k, "start": start, "length": end - start, "ids_crc32": zlib.crc32(ids[4 * start : 4 * end])}
        for k, (start, end) in enumerate(zip(bounds, bounds[1:]))
    ]


def token_pieces(text: Column, tokenizer_json: str, length: int = SEQUENCE_LENGTH) -> Column:
    """Array of (piece, start, length, ids_crc32) of a text's token ids and the closing id 0.

    Null texts count as empty. Only documents of more than ``length`` ids are cut. A string that names
    an added token, such as an end-of-text mark, becomes that token.
    """

    @F.arrow_udf(returnType=T.ArrayType(PIECE))
    def pieces(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoded = _Encoded(tokenizer_json)
        kind = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
        for texts in columns:
            yield pa.array([_cut(encoded.document(text.as_py() or "") + END_OF_DOCUMENT, length) for text in texts], pa.list_(kind))

    return pieces(text)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, taken in the given order.

    ``open_by_gap[g]`` counts sequences with room for g more. Putting a length into a gap g moves
    one sequence from g to g - length; the change of the sum of squares is computed for all gaps
    and for a new sequence at once. Among equals the tightest gap wins.
    """
    open_by_gap = np.zeros(capacity + 1, dtype=np.int64)
    stacks: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequences, offsets, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for k, length in enumerate(lengths.tolist()):
        after = open_by_gap[: capacity - length + 1]
        change = 2 * after - 2 * open_by_gap[length:] + 2
        change[0] -= 2 * after[0] + 1
        change[open_by_gap[length:] == 0] = np.iinfo(np.int64).max
        change[-1] = 2 * after[-1] + 1 if length < capacity else 0
        gap = int(change.argmin()) + length
        if gap == capacity:
            sequence, used = used, used + 1
        else:
            sequence = stacks[gap].pop()
            open_by_gap[gap] -= 1
        sequences[k], offsets[k] = sequence, capacity - gap
        if gap > length:
            stacks[gap - length].append(sequence)
            open_by_gap[gap - length] += 1
    return sequences, offsets


def _orders(lengths: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Orders worth trying: longest first, and mixed until short pieces fill the gaps that arose."""
    fillers = lengths <= capacity // 10
    return [np.argsort(-lengths, kind="stable"), np.lexsort((np.where(fillers, -lengths, 0), fillers))]


def _pack(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Packs a task's pieces in each order and keeps the result with the fewest sequences."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches).sort_by([("ids_crc32", "ascending"), ("doc_id", "ascending"), ("piece", "ascending")])
    lengths = table["length"].to_numpy()
    tried = [(order, *place(lengths[order], capacity)) for order in _orders(lengths, capacity)]
    order, sequences, offsets = min(tried, key=lambda result: result[1].max())
    numbered = pa.array(sequences + (table["task"][0].as_py() << 32))
    table = table.take(pa.array(order)).drop(["task"])
    yield from table.append_column("sequence_id", numbered).append_column("offset", pa.array(offsets)).to_batches()


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Places all documents in sequences of at most ``length`` token ids.

    One row per piece of a document: doc_id, piece (from 0), start (ids of the document before it),
    length, ids_crc32 (of its ids as little-endian 32-bit numbers), sequence_id and offset (its
    place there). Sequences are filled from offset 0 without gaps. Null texts are empty documents of
    one closing id. Repeated rows are packed as often as they occur, null ids are kept.

    ``tokenizer`` is the path of a byte-level BPE file; by default ``byte_bpe_50k.json`` in the folder
    that ``TOKENIZER_DIR`` names. The driver reads it, so executors need no copy.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    pieces = staged(docs.select("doc_id", F.explode(token_pieces(F.col("text"), tokenizer_json, length)).alias("of")).select("doc_id", "of.*"))
    tasks = max(1, round(pieces.count() / PIECES_PER_TASK))
    dealt = pieces.repartition(tasks, F.xxhash64("doc_id", "piece", "ids_crc32")).withColumn("task", F.spark_partition_id().cast("long"))
    kinds = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return dealt.mapInArrow(lambda batches: _pack(batches, length), kinds)
