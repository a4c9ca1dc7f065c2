"""Near-duplicate texts by SimHash, compared as vertical bit planes.

Two texts are near copies when their 64-bit fingerprints differ in at most
``radius`` bits.  Fingerprints are first dealt into buckets that every such
pair must share: the 64 bits are cut into ``radius + 2`` blocks, so two of the
blocks are equal in any pair within the radius, and there is one bucket for each
choice of two blocks and their value.  Within a bucket, fingerprints are stored
as 64 bit planes of 64 lanes to a word; one comparison updates the distances of
a whole word with carry-save counters, and words whose lanes all exceed the
radius are left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.components import connected_components
from logweave.session import checkpoint_dir
from logweave.sources.tables import read_table

SHINGLE_WORDS = 3
RADIUS = 2
BITS = 64

# Fingerprints of one bucket compared by one row of work; a larger bucket is
# dealt into parts, and each pair of parts becomes a row of its own.
PART_SIZE = 4096

# Words (64 distances each) updated by one pass over the bit planes.
_WORDS_AT_ONCE = 1 << 14
_ALL = np.uint64(0xFFFF_FFFF_FFFF_FFFF)

_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of UTF-8 text: a bit is set if it is set in over half the shingle hashes.

    ``bytes.lower`` and ``bytes.split`` treat ASCII letters and ASCII white
    space only, whatever the language.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return _hash(b" ".join(words))
    shingles = zip(*(words[i:] for i in range(shingle_words)), strict=False)
    hashes = np.fromiter(map(_hash, map(b" ".join, shingles)), "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """``(id, bits)`` for every row; ``bits`` is the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            found = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words)
                     for t in texts]
            bits = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), bits], ["id", "bits"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, bits long")


def lanes_within(
    planes: np.ndarray, valid: np.ndarray, words: np.ndarray, queries: np.ndarray, radius: int
) -> np.ndarray:
    """For each k, a mask of the lanes of word ``words[k]`` within ``radius`` of ``queries[k]``.

    ``planes[p, w]`` holds bit p of the 64 fingerprints of word w.
    """
    near = np.zeros(len(words), np.uint64)
    left = np.arange(len(words))
    over = ~valid[words]
    counters = [np.zeros(len(words), np.uint64) for _ in range(radius.bit_length())]
    for p in range(BITS):
        carry = planes[p][words] ^ (np.uint64(0) - ((queries >> np.uint64(p)) & np.uint64(1)))
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        over |= carry
        if p % 8 == 7:
            above, equal = over.copy(), ~over
            for i in reversed(range(len(counters))):
                if radius >> i & 1:
                    equal &= counters[i]
                else:
                    above |= equal & counters[i]
                    equal &= ~counters[i]
            keep = above != _ALL
            if p == BITS - 1:
                near[left] = ~above
            elif not keep.all():
                left, words, queries, over = left[keep], words[keep], queries[keep], over[keep]
                counters = [c[keep] for c in counters]
                if not len(left):
                    break
    return near


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of ``a[k]`` and ``b[k]``; a label is the group's smallest lane."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := labels[labels], labels):
            labels = up


def bucket_links(bits: np.ndarray, sizes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, bucket by bucket, all fingerprints within ``radius`` of each other.

    ``bits`` lists the fingerprints of all buckets, ``sizes`` their number in
    each.  The links are a spanning forest: as few as connect the same groups.
    """
    word_counts = -(-sizes // 64)
    first_word = np.cumsum(word_counts) - word_counts
    bucket = np.repeat(np.arange(len(sizes)), sizes)
    lane = first_word[bucket] * 64 + np.arange(len(bits)) - (np.cumsum(sizes) - sizes)[bucket]
    by_lane = np.zeros(int(word_counts.sum()) * 64, np.uint64)
    by_lane[lane] = bits
    filled = np.zeros(len(by_lane), np.uint8)
    filled[lane] = 1
    valid = np.packbits(filled, bitorder="little").view("<u8")
    columns = np.unpackbits(by_lane.view(np.uint8), bitorder="little").reshape(-1, BITS).T
    planes = np.ascontiguousarray(np.packbits(columns, axis=1, bitorder="little")).view("<u8")

    labels = np.arange(len(by_lane))
    # Each fingerprint meets the words of its bucket up to its own.
    spans = lane // 64 - first_word[bucket] + 1
    ends = np.cumsum(spans)
    at = 0
    while at < len(lane):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + _WORDS_AT_ONCE)))
        n = spans[at:to]
        query = np.repeat(np.arange(at, to), n)
        words = first_word[bucket[query]] + np.arange(len(query)) - np.repeat(np.cumsum(n) - n, n)
        near = lanes_within(planes, valid, words, bits[query], radius)
        hit = near.nonzero()[0]
        k, bit = np.unpackbits(near[hit].view(np.uint8), bitorder="little").reshape(-1, 64).nonzero()
        labels = _join(labels, lane[query[hit[k]]], words[hit[k]] * 64 + bit)
        at = to
    linked = (labels != np.arange(len(labels))).nonzero()[0]
    return by_lane[linked], by_lane[labels[linked]]


def _links(buckets: DataFrame, radius: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            # A few buckets at a time, so that memory follows the part size.
            for at in range(0, len(lists), 1024):
                some = lists.slice(at, 1024)
                a, b = bucket_links(
                    some.flatten().to_numpy(zero_copy_only=False).view(np.uint64),
                    some.value_lengths().to_numpy().astype(np.int64), radius)
                if len(a):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return buckets.mapInArrow(run, "a long, b long")


def close_links(distinct: DataFrame, radius: int = RADIUS, part_size: int = PART_SIZE) -> DataFrame:
    """Links ``(a, b)`` connecting all values of column ``bits`` within ``radius`` bits.

    ``distinct`` must not repeat a value.  Buckets of more than ``part_size``
    values are compared part by part, each pair of parts in a task of its own.
    """
    edges = [BITS * i // (radius + 2) for i in range(radius + 3)]
    blocks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:], strict=False)]
    masks = [int(np.uint64(x | y).astype(np.int64)) for x, y in combinations(blocks, 2)]
    keyed = distinct.select("bits", F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("bits").bitwiseAND(F.lit(m)).alias("value"))
        for i, m in enumerate(masks)
    ])).alias("key")).select("bits", "key.*")
    counts = keyed.groupBy("choice", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / part_size)
    dealt = (
        keyed.join(counts, ["choice", "value"])
        .withColumn("part", F.pmod(F.xxhash64("bits"), parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .groupBy("choice", "value", F.least("part", "other"), F.greatest("part", "other"))
        .agg(F.collect_list("bits").alias("all"))
    )
    return _links(dealt.select("all"), radius).distinct()


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS,
) -> DataFrame:
    """``(id, bits, component)`` for every row of ``docs``.

    ``component`` is the smallest id reachable over links of at most
    ``radius`` differing bits, the row's own included.  Null texts count as
    empty; texts without words have fingerprint zero and link like any other.
    Repeated rows each keep their row.  Null ids are never the smallest unless
    a whole group has no other, whose component is then null.
    """
    checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    distinct = marked.groupBy("bits").agg(F.min("id").alias("least")).checkpoint()
    roots = connected_components(close_links(distinct.select("bits"), radius), "a", "b")
    rooted = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "least", F.coalesce("root", "bits").alias("root")).checkpoint()
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component")).checkpoint()
    named = rooted.join(smallest, "root").select("bits", "component").checkpoint()
    return marked.join(named, "bits").select("id", "bits", "component")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near copies, that of the smallest id.

    Rows are told apart by id and text, so of two texts under one id only the near
    copy goes.  Rows without an id are all kept.
    """
    key = F.struct(F.isnull(id_col).alias("no_id"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"))
    groups = near_duplicate_groups(docs.select(key.alias("key"), F.col(text_col).alias("text")), "key", "text")
    dropped = groups.where(F.col("id") != F.col("component")).select("id.id", "id.digest").distinct()
    same = (docs[id_col] == dropped["id"]) & (F.xxhash64(docs[text_col]) == dropped["digest"])
    return docs.join(dropped, same, "left_anti")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
