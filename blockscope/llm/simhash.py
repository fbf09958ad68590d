"""Near-duplicate documents by SimHash fingerprints.

Fingerprints of 64 bits that differ in at most three bits share at least five of their eight
bytes. An inverted index over byte positions finds them: of any five positions, three lie in the
same half, so each fingerprint is posted under the eight ways to take three bytes of one half.
Fingerprints under one posting are compared by the number of positional bytes they share, and
those reaching five are verified bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockscope.llm.components import connected_components
from blockscope.llm.staging import staged

HASH_SEED = 42
MAX_DISTANCE = 3
MIN_SHARED_BYTES = 8 - MAX_DISTANCE
#: Shingles hashed at a time, so that memory does not follow the longest text.
CHUNK = 100_000
#: Fingerprints of one posting that are compared in one call; larger postings are split into blocks.
BLOCK = 2_048


def _fingerprint(text: str | None, shingle: int) -> int:
    words = (text or "").encode("utf-8", "replace").lower().split()
    total = max(len(words) - shingle + 1, 1 if words else 0)
    ones = np.zeros(64, dtype=np.int64)
    for first in range(0, total, CHUNK):
        part = words[first : min(first + CHUNK, total) + shingle - 1]
        grams = zip(*(part[k:] for k in range(shingle))) if len(words) >= shingle else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(gram), HASH_SEED) for gram in grams], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The SimHash of a text as a signed 64-bit number; 0 for a null text or one without words.

    Words are parted by ASCII white space, A-Z is lower-cased, and a text with fewer words than
    ``shingle`` is one shingle. A bit is set if more than half of the shingle hashes have it.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array((_fingerprint(text.as_py(), shingle) for text in texts), pa.int64())

    return simhash(text)


def _gathered(members: np.ndarray) -> list[tuple[int, int]]:
    """Every member linked to others, with the first member from which links reach it."""
    found = []
    left = np.unique(members)
    while len(left) > 1:
        root, left, reached = int(left[0]), left[1:], [left[0]]
        while reached and len(left):
            differing = left ^ reached.pop()
            shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = shared >= MIN_SHARED_BYTES
            near[near] = np.bitwise_count(differing[near].view(np.uint64)) <= MAX_DISTANCE
            found += [(root, int(other)) for other in left[near]]
            reached += list(left[near])
            left = left[~near]
    return found


LINKS = T.ArrayType(T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())]))


@F.arrow_udf(returnType=LINKS)
def _links(postings: pa.Array) -> pa.Array:
    links = (_gathered(posting.values.to_numpy(zero_copy_only=False)) for posting in postings)
    kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
    return pa.array([[{"a": a, "b": b} for a, b in found] for found in links], kind)


def fingerprint_links(prints: DataFrame, column: str = "print") -> DataFrame:
    """Links (a, b) that connect exactly the distinct fingerprints within three bits of each other.

    Not every near pair gets a row: what is connected inside a posting gets one link per member.
    A posting with many fingerprints is split into blocks, and each pair of blocks is compared by
    a task of its own, so memory is bounded and no pair is left out.
    """
    masks = [sum(0xFF << (8 * byte) for byte in chosen) for half in (range(4), range(4, 8)) for chosen in combinations(half, 3)]
    keys = F.array(*(F.struct(F.lit(k).alias("slot"), F.col(column).bitwiseAND(F.lit(mask - (mask >> 63 << 64))).alias("bytes")) for k, mask in enumerate(masks)))
    postings = prints.select(column, F.explode(keys).alias("key")).select(column, "key.*")
    sizes = postings.groupBy("slot", "bytes").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK)
    cells = (
        postings.join(sizes, ["slot", "bytes"])
        .withColumn("block", F.pmod(F.xxhash64(column), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .groupBy("slot", "bytes", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .agg(F.collect_list(column).alias("members"))
        .where(F.size("members") > 1)
    )
    return cells.select(F.explode(_links("members")).alias("link")).select("link.*")


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents whose fingerprints differ in at most three bits are linked; ``component_id`` is the
    smallest doc_id reachable over links. Null and blank texts have fingerprint zero and are linked
    like any other. A null doc_id gets the component of its fingerprint, and null if no document
    there has an id. Repeated rows give repeated rows; other columns are not read.

    Copies collapse to one fingerprint before any comparison, so the size of a group of copies
    does not matter.
    """
    prints = staged(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("print")))
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct), "a", "b")
    rooted = (
        distinct.join(roots, F.col("print") == F.col("node"), "left")
        .select("print", "first_id", F.coalesce("root", "print").alias("root"))
    )
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = rooted.join(lowest, "root").select("print", "component_id")
    return prints.join(components, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` without the documents that a near duplicate with a smaller doc_id represents.

    Documents without an id stay. Rows repeated under one id are one document and share its fate.
    """
    surplus = near_duplicates(docs, shingle).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)
