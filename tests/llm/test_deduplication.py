"""Exact and near copies, against direct comparison of all pairs."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import functions as F

from logweave.llm import exact_dedup, simhash
from logweave.llm.components import connected_components
from logweave.session import scratch_path
from tests.llm.conftest import documents


def plain_fingerprint(text, shingle=3):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", text)
    if not words:
        return 0
    grams = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups_by_all_pairs(bits, radius):
    """For each fingerprint, the first index that links reach."""
    root = list(range(len(bits)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    values = np.array(bits, np.uint64)
    for i in range(len(bits)):
        for j in np.nonzero(np.bitwise_count(values ^ values[i]) <= radius)[0]:
            a, b = sorted((find(i), find(int(j))))
            root[b] = a
    return [find(i) for i in range(len(bits))]


def test_near_duplicate_groups_equal_all_pairs(spark, corpus):
    docs = pd.read_parquet(f"{corpus}/documents.parquet").sort_values("doc_id")
    bits = [plain_fingerprint(t) for t in docs.text]
    ids = docs.doc_id.tolist()
    groups = groups_by_all_pairs(bits, 2)
    want = sorted((i, f"{b:016x}", ids[g]) for i, b, g in zip(ids, bits, groups, strict=True))
    assert sorted(map(tuple, simhash.near_duplicates_job(spark, corpus).collect())) == want


def test_close_fingerprints_in_one_large_bucket(spark):
    # Fingerprints around a few centres, so that buckets exceed the part size.
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 4).astype(np.uint64)
    flips = np.uint64(1) << rng.integers(0, 24, (600, 3)).astype(np.uint64)
    bits = np.unique(rng.choice(centres, 600) ^ np.bitwise_xor.reduce(flips, axis=1))
    rows = spark.createDataFrame([(int(b),) for b in bits.view(np.int64)], "bits long")
    for radius in (1, 2, 3):
        links = simhash.close_links(rows, radius, part_size=70)
        found = {r.node: r.root for r in connected_components(links, "a", "b").collect()}
        got = pd.Series([found.get(int(b), int(b)) for b in bits.view(np.int64)])
        want = pd.Series(groups_by_all_pairs(bits.tolist(), radius))
        # The same partition, whatever the groups are called.
        assert len(set(zip(got, want, strict=True))) == got.nunique() == want.nunique()


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, n) for n in range(101, 150)]
    links += [(200, 201), (201, 202), (202, 200), (300, 300), (None, 1)]
    found = dict(map(tuple, connected_components(
        spark.createDataFrame(links, "a long, b long"), "a", "b").collect()))
    assert found == {**{i: 1 for i in range(2, 61)}, **{n: 100 for n in range(101, 150)}, 201: 200, 202: 200}


def test_near_duplicates_of_odd_rows(spark, odd_rows):
    docs = documents(spark, odd_rows)
    found = simhash.near_duplicate_groups(docs).collect()
    assert len(found) == len(odd_rows)
    without_words = {r.id for r in found if r.bits == 0}
    assert without_words == {3, 4, 5, None}
    assert {r.component for r in found if r.bits == 0} == {3}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(None) == 2 and ids.count(1) == 2 and not {2, 4, 5} & set(ids)
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_a_repeated_id_loses_its_near_copy_only(spark):
    rows = [(1, "one two three four"), (5, "another text of its own"), (5, "One two three four"), (None, "one two three four"),
            (6, None), (5, ""), (5, "another text of its own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select(
        "doc_id", "text", *[F.lit(0).alias(c) for c in ("id", "digest", "key", "component")])
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id or 0, r.text) for r in kept.collect()), key=str) == sorted([
        (1, "one two three four"), (5, "another text of its own"), (5, "another text of its own"),
        (0, "one two three four"), (5, "")], key=str)


def test_exact_duplicates_equal_hash_groups(spark, corpus):
    docs = pd.read_parquet(f"{corpus}/documents.parquet")
    digests = [hashlib.sha256(re.sub("[A-Z]", lambda m: m[0].lower(), t or "").encode()).hexdigest()
               for t in docs.text]
    groups = pd.DataFrame({"id": docs.doc_id, "digest": digests}).groupby("digest").id
    last, size = groups.max(), groups.size()
    want = sorted((i, last[d], size[d], i == last[d], d) for i, d in zip(docs.doc_id, digests, strict=True))
    assert sorted(map(tuple, exact_dedup.exact_duplicates_job(spark, corpus).collect())) == want


def test_exact_duplicates_of_odd_rows(spark, odd_rows):
    docs = documents(spark, odd_rows)
    marked = exact_dedup.mark_duplicates(docs, exact_dedup.temporary_index(spark)).collect()
    assert len(marked) == len(odd_rows)
    assert {(r.id, r.keep_id, r.group_size) for r in marked if r.id in (1, 2, 3, 4)} == {
        (1, 2, 3), (2, 2, 3), (3, 4, 3), (4, 4, 3)}
    kept = exact_dedup.drop_duplicates(docs, exact_dedup.temporary_index(spark))
    assert kept.columns == docs.columns
    # Texts that differ in the case of letters other than A to Z are different.
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 4, 5, 6, 7, 8]
    assert exact_dedup.drop_duplicates(docs.limit(0), exact_dedup.temporary_index(spark)).count() == 0


def test_index_remembers_earlier_batches(spark):
    path = scratch_path(spark, "digests-test")
    first = documents(spark, [(1, "a b", "en", "s"), (2, "c", "en", "s"), (2, "c", "en", "s")])
    later = documents(spark, [(9, "A B", "en", "s"), (10, "d", "en", "s")])
    index = exact_dedup.DigestIndex(spark, "digests_test", path, buckets=4)
    assert sorted(r.doc_id for r in exact_dedup.drop_duplicates(first, index).collect()) == [1, 2]
    again = exact_dedup.DigestIndex(spark, "digests_test", path, buckets=4)
    marked = {r.id: (r.keep_id, r.kept) for r in exact_dedup.mark_duplicates(later, again).collect()}
    assert marked == {9: (1, False), 10: (10, True)}
    assert again.rows().count() == 3


def test_a_retried_batch_keeps_its_documents(spark):
    index = exact_dedup.DigestIndex(spark, "digests_retry", scratch_path(spark, "digests-retry"), buckets=4)
    docs = documents(spark, [(1, "a b", "en", "s"), (2, "A b", "en", "s"), (3, "c", "en", "s")])
    # The index was written, the documents were not.
    exact_dedup.drop_duplicates(docs.where("doc_id < 3"), index, batch="monday")
    for _ in range(2):
        kept = exact_dedup.drop_duplicates(docs, index, batch="monday")
        assert sorted(r.doc_id for r in kept.collect()) == [2, 3]
    assert exact_dedup.drop_duplicates(docs, index, batch="tuesday").count() == 0
    assert index.rows().count() == 2
