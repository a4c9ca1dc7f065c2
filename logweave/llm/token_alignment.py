"""Which tokens of two tokenizers cover the same text.

Cutting a text wherever a token of both tokenizers ends gives groups: the same
bytes, once as tokens of A and once as tokens of B.  They carry scores or
embeddings from one vocabulary to the other.

A fragment holds the groups of one range of a text's bytes: an open head up to
the first shared token end, closed groups, and an open tail.  Joining the
fragments of neighbouring ranges closes the group between them, in whatever order
they are joined.  So very long texts are cut into ranges that different tasks
tokenize, and their fragments are joined as a tree.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.session import checkpoint_dir, scratch_path
from logweave.sources.tables import read_table

# Texts of more bytes are cut into ranges of this size.
RANGE_BYTES = 1 << 16
# Fragments joined by one step of the tree.
FAN = 16
# Id pairs whose counts may be broadcast (about 64 bytes each); more are joined by shuffling.
BROADCAST_PAIRS = 500_000
# Bytes of texts whose words are held at a time.
_BYTES_AT_ONCE = 1 << 18

# Both tokenizers end a token before a single space between visible characters.
_CUT = re.compile(r" (?<=\S )(?=\S)")

# How byte-level BPE cuts a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CONTROL_TOKENS = {"<|endoftext|>"}


class Tokens(NamedTuple):
    """A tokenizer: ``encode`` gives the ids of each text, ``parts`` the bytes of each id."""

    encode: Callable[[list[str]], list[list[int]]]
    parts: list[bytes]


def byte_level_tokens(file: bytes) -> Tokens:
    """A byte-level BPE tokenizer, from its JSON file."""
    # Byte-level vocabularies write a byte as its Latin-1 character if that is
    # visible, and number the others from 256 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    byte_of = {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}
    vocabulary = {i: bytes(byte_of[c] for c in token) for token, i in json.loads(file)["model"]["vocab"].items()
                  if token not in CONTROL_TOKENS}
    # Ids follow the order of merges, so they serve as ranks.
    encoding = tiktoken.Encoding("byte-level", pat_str=PATTERN, special_tokens={},
                                 mergeable_ranks={token: i for i, token in vocabulary.items()})
    return Tokens(lambda texts: [*map(encoding.encode_ordinary, texts)],
                  [vocabulary.get(i, b"") for i in range(max(vocabulary) + 1)])


def piece_tokens(file: bytes) -> Tokens:
    """A piece tokenizer, which puts a space before each text, from its model file."""
    model = sentencepiece.SentencePieceProcessor(model_proto=file)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return Tokens(lambda texts: model.encode(texts, num_threads=1), [
        bytes([int(p[3:-1], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode()
        for p in pieces])


class Fragment(NamedTuple):
    """Groups of a byte range as text, each ``a1,a2|b1`` with the ids of A and B.

    ``groups`` is None where the range has no shared token end; all its tokens
    are in ``head`` then.  A range's tokens are those that end in it.
    """

    head: str = "|"
    groups: tuple[str, ...] | None = None
    tail: str = "|"


def join_open(left: str, right: str) -> str:
    """One group of the tokens of two neighbouring open ones."""
    (a, b), (c, d) = left.split("|"), right.split("|")
    return f"{a}{',' if a and c else ''}{c}|{b}{',' if b and d else ''}{d}"


def join(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges; associative, with ``Fragment()`` as identity."""
    if left.groups is None:
        return Fragment(join_open(left.head, right.head), right.groups, right.tail)
    between = join_open(left.tail, right.head)
    if right.groups is None:
        return Fragment(left.head, left.groups, between)
    return Fragment(left.head, (*left.groups, between, *right.groups), right.tail)


def closed_groups(fragment: Fragment) -> list[str]:
    """The groups of a whole text."""
    return [] if fragment.groups is None else [fragment.head, *fragment.groups]


class Groups(NamedTuple):
    """The groups of a text: ids of A and B, the number of each one's group, and all as text."""

    a: np.ndarray
    b: np.ndarray
    of_a: np.ndarray
    of_b: np.ndarray
    text: str


def read_groups(groups: list[str]) -> Groups:
    """The groups of a text from their written form."""
    sides = [[*side] for side in zip(*(g.split("|") for g in groups), strict=True)]
    ids = [np.array(",".join(side).split(","), np.int64) for side in sides]
    numbers = [np.repeat(np.arange(len(side)), [ids.count(",") + 1 for ids in side]) for side in sides]
    return Groups(*ids, *numbers, ";".join(groups))


def group_links(
    a: np.ndarray, b: np.ndarray, of_a: np.ndarray, of_b: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each group's linked id pairs: the group, the pair with A's id in the upper 32 bits, and how
    many token pairs it links there.  They are in the order of the groups."""
    # Equal ids of a group are counted first, so that runs of one token stay small.
    (a, times_a), (b, times_b) = (np.unique(of << 32 | ids, return_counts=True) for of, ids in ((of_a, a), (of_b, b)))
    first, end = (np.searchsorted(b >> 32, a >> 32, side) for side in ("left", "right"))
    partners = end - first
    left = np.repeat(np.arange(len(a)), partners)
    right = np.arange(len(left)) + np.repeat(first - np.cumsum(partners) + partners, partners)
    return a[left] >> 32, a[left] << 32 | b[right] & 0xFFFFFFFF, times_a[left] * times_b[right]


def add_up(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and the sum of the times of each."""
    keys, at = np.unique(keys, return_inverse=True)
    sums = np.zeros(len(keys), np.int64)
    np.add.at(sums, at, times)
    return keys, sums


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists in one array, and how many each list has."""
    return np.fromiter(chain.from_iterable(lists), np.int64), np.array([*map(len, lists)], np.int64)


def bounds(sizes: np.ndarray) -> np.ndarray:
    """Where parts of these sizes begin, and where the last ends."""
    return np.append(0, np.cumsum(sizes))


def sums_between(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The sum of the values from each position to the next."""
    return np.diff(bounds(values)[at])


class WordGroups(NamedTuple):
    """The groups of some words.

    ``given_back`` says whether the bytes of A's and B's tokens are those of the word,
    which has no tokens otherwise.  ``sizes`` are the numbers of tokens of A, of B, and
    of groups; ``text`` has a ``;`` after each group.  ``links`` lists each word's linked
    id pairs, by their position in ``pairs``, and how many token pairs each links.
    """

    given_back: np.ndarray
    sizes: tuple[np.ndarray, ...]
    text: pa.StringArray
    pairs: np.ndarray
    links: pa.ListArray


class Aligner:
    """The groups of texts; none where the bytes of A's or B's tokens differ from the text's."""

    def __init__(self, byte_level_file: bytes, piece_file: bytes):
        self.tokenizers = byte_level_tokens(byte_level_file), piece_tokens(piece_file)
        self.parts = [pa.array(t.parts, pa.binary()) for t in self.tokenizers]
        self.sizes = [np.array([*map(len, t.parts)]) for t in self.tokenizers]
        # Each id as text with what follows it: another id of its group, or the end of its side.
        self.written = pa.array([f"{i}{after}" for t, end in zip(self.tokenizers, "|;", strict=True)
                                 for i in range(len(t.parts)) for after in (",", end)])

    def tokens(self, text: str) -> tuple[list[np.ndarray], list[np.ndarray]] | None:
        """The ids of A and B for a space and ``text``, and the bytes where they end."""
        own = f" {text}"
        ids = [t.encode([some])[0] for t, some in zip(self.tokenizers, (own, text), strict=True)]
        if any(b"".join(map(t.parts.__getitem__, some)) != own.encode()
               for t, some in zip(self.tokenizers, ids, strict=True)):
            return None
        ids = [np.array(some, np.int64) for some in ids]
        return ids, [np.cumsum(size[some]) for size, some in zip(self.sizes, ids, strict=True)]

    def write(self, a: np.ndarray, b: np.ndarray, of_a: np.ndarray, of_b: np.ndarray) -> pa.StringArray:
        """The tokens of closed groups as text, in the order of the groups."""
        last = [np.append(of[1:] != of[:-1], True)[: len(of)] for of in (of_a, of_b)]
        codes = np.concatenate([2 * a + last[0], 2 * (b + len(self.sizes[0])) + last[1]])
        return self.written.take(pa.array(codes[np.argsort(np.concatenate([2 * of_a, 2 * of_b + 1]), kind="stable")]))

    def word_groups(self, words: list[str]) -> WordGroups:
        """The groups of each word; no group reaches into the next, as both tokenizers end a token between them."""
        own = [f" {word}" for word in words]
        (a, n_a), (b, n_b) = (flat(t.encode(some)) for t, some in zip(self.tokenizers, (own, words), strict=True))
        same = np.logical_and(*(
            pc.equal(pc.binary_join(pa.ListArray.from_arrays(bounds(n), parts.take(pa.array(ids))), b""),
                     pa.array(own, pa.binary())).to_numpy(zero_copy_only=False)
            for parts, ids, n in ((self.parts[0], a, n_a), (self.parts[1], b, n_b))))
        a, b, n_a, n_b = a[np.repeat(same, n_a)], b[np.repeat(same, n_b)], n_a * same, n_b * same
        ends = [np.cumsum(size[some]) for size, some in zip(self.sizes, (a, b), strict=True)]
        shared = np.intersect1d(*ends, assume_unique=True)
        of_a, of_b = (np.searchsorted(shared, e) for e in ends)
        # The groups up to the end of each word.
        groups = np.append(0, of_b + 1)[np.cumsum(n_b)]
        text = pc.binary_join(pa.ListArray.from_arrays(bounds(n_a + n_b), self.write(a, b, of_a, of_b)), "")
        of, linked, times = group_links(a, b, of_a, of_b)
        pairs, at = np.unique(linked, return_inverse=True)
        links = pa.StructArray.from_arrays([pa.array(at), pa.array(times)], ["at", "times"])
        return WordGroups(same, (n_a, n_b, np.diff(groups, prepend=0)), text, pairs,
                          pa.ListArray.from_arrays(np.append(0, np.searchsorted(of, groups)), links))

    def columns(self, texts: list[str | None]) -> list[pa.Array]:
        """The groups of whole texts as Arrow columns, with their links.

        Most words come again and again, so each is tokenized once, and a text's groups
        are put together from those of its words.
        """
        words = [_CUT.split(text) if text else [] for text in texts]
        n = np.array([*map(len, words)], np.int64)
        numbers = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(words)))}
        at = np.fromiter(map(numbers.__getitem__, chain.from_iterable(words)), np.int64)
        found = self.word_groups([*numbers])
        whole = sums_between(~found.given_back[at], bounds(n)) == 0
        at, n = at[np.repeat(whole, n)], n * whole
        text = pc.binary_join(pa.ListArray.from_arrays(bounds(n), found.text.take(pa.array(at))), "")
        links = found.links.take(pa.array(at))
        row = np.repeat(np.repeat(np.arange(len(n)), n), links.value_lengths().to_numpy())
        linked, times = (c.to_numpy() for c in links.flatten().flatten())
        keys, times = add_up(row * len(found.pairs) + linked, times)
        return [*(pa.array(sums_between(size[at], bounds(n))) for size in found.sizes), pc.ascii_rtrim(text, ";"),
                _pairs(np.searchsorted(keys, np.arange(len(n) + 1) * len(found.pairs)),
                       found.pairs[keys % len(found.pairs)], times)]

    def fragment(self, words: str, skip: int = 0, over: int = 0) -> Fragment | None:
        """The fragment of a range that starts ``skip`` bytes into a space and ``words`` and ends
        ``over`` bytes before their end."""
        found = self.tokens(words)
        if found is None:
            return None
        inside = [(e > skip) & (e <= e[-1] - over) for e in found[1]]
        ids, ends = ([some[i] for some, i in zip(side, inside, strict=True)] for side in found)
        shared = np.intersect1d(*ends, assume_unique=True)
        of = [np.searchsorted(shared, e) for e in ends]

        def only(number: int) -> str:
            return "|".join(",".join(map(str, i[o == number].tolist())) for i, o in zip(ids, of, strict=True))

        if not len(shared):
            return Fragment(only(0))
        closed = [(o > 0) & (o < len(shared)) for o in of]
        between = "".join(self.write(*(
            some[c] for side in (ids, of) for some, c in zip(side, closed, strict=True))).to_pylist())[:-1]
        return Fragment(only(0), tuple(between.split(";")) if between else (), only(len(shared)))


def byte_ranges(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """Cut a space and ``text`` every ``size`` bytes: ``(words, skip, over)`` as in :meth:`range_fragment`.

    Each range brings the whole words that it touches.  A cut is left out where
    its word reaches back over the cut before, so no word is in more than two ranges.
    """
    words = _CUT.split(text)
    ends = np.cumsum([len(word.encode()) + 1 for word in words])
    low = first = 0
    for high in range(size, int(ends[-1]), size):
        last = int(np.searchsorted(ends, high, "left"))
        if last == first and low:
            continue
        yield " ".join(words[first : last + 1]), low - int(ends[first - 1] if first else 0), int(ends[last]) - high
        low, first = high, int(np.searchsorted(ends, high, "right"))
    yield " ".join(words[first:]), low - int(ends[first - 1] if first else 0), 0


_ALIGNED = "n_a long, n_b long, n_groups long, groups string, pairs array<struct<pair:long,times:long>>"


def _pairs(offsets: np.ndarray, pairs: np.ndarray, times: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(pairs), pa.array(times)], ["pair", "times"]))


def _columns(texts: Iterable[Groups | None]) -> list[pa.Array]:
    """The groups of texts as Arrow columns, with their links."""
    sizes, written, offsets, links = [], [], [0], []
    for found in texts:
        sizes.append((len(found.a), len(found.b), int(found.of_a[-1]) + 1) if found else (0, 0, 0))
        written.append(found.text if found else "")
        if found:
            links.append(add_up(*group_links(*found[:4])[1:]))
        offsets.append(offsets[-1] + (len(links[-1][0]) if found else 0))
    pairs, times = (np.concatenate(some) for some in zip(*links, strict=True)) if links else (np.zeros(0, np.int64),) * 2
    numbers = np.array(sizes, np.int64).reshape(-1, 3).T
    return [*map(pa.array, numbers), pa.array(written, pa.string()), _pairs(offsets, pairs, times)]


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``_BYTES_AT_ONCE`` of texts each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy())
    firsts = np.flatnonzero(np.diff(ends // _BYTES_AT_ONCE, prepend=-1))
    for first, end in pairwise([*firsts.tolist(), len(batch)]):
        yield batch.slice(first, end - first)


def _short_texts(rows: DataFrame, files: tuple[bytes, bytes]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*files)
        for some in chain.from_iterable(map(_slices, batches)):
            columns = aligner.columns(some.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([some.column("row"), some.column("id"), *columns], names)

    names = ["row", "id", "n_a", "n_b", "n_groups", "groups", "pairs"]
    return rows.mapInArrow(run, f"row long, id {rows.schema['id'].dataType.simpleString()}, {_ALIGNED}")


_FRAGMENT = pa.struct([("head", pa.string()), ("groups", pa.list_(pa.string())), ("tail", pa.string())])


def _long_texts(rows: DataFrame, files: tuple[bytes, bytes], range_bytes: int) -> DataFrame:
    key = f"row long, id {rows.schema['id'].dataType.simpleString()}, part long"
    fragment = "fragment struct<head:string,groups:array<string>,tail:string>"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                parts = [*byte_ranges(batch.column("text")[i].as_py(), range_bytes)]
                own = [pa.repeat(batch.column(c)[i], len(parts)) for c in ("row", "id")]
                yield pa.RecordBatch.from_arrays(
                    [*own, pa.array(range(len(parts)), pa.int64()), *map(pa.array, zip(*parts, strict=True))],
                    ["row", "id", "part", "words", "skip", "over"])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*files)
        for batch in batches:
            found = [aligner.fragment(words, skip, over) for words, skip, over in zip(
                *(batch.column(c).to_pylist() for c in ("words", "skip", "over")), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([f and f._asdict() for f in found], _FRAGMENT)],
                ["row", "id", "part", "fragment"])

    def join_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for parts in batch.column("parts").to_pylist():
                parts = [p["fragment"] for p in parts]
                joined = None if None in parts else reduce(
                    join, (Fragment(p["head"], None if p["groups"] is None else tuple(p["groups"]), p["tail"]) for p in parts))
                found.append(joined and joined._asdict())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, _FRAGMENT)],
                                             ["row", "id", "part", "fragment"])

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = _columns(f and read_groups([f["head"], *f["groups"]]) for f in batch.column("fragment").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns],
                                             ["row", "id", "n_a", "n_b", "n_groups", "groups", "pairs"])

    parts = rows.mapInArrow(cut, f"{key}, words string, skip long, over long").repartition("row", "part")
    fragments = parts.mapInArrow(align, f"{key}, {fragment}").checkpoint()
    last = fragments.agg(F.max("part")).first()[0] or 0
    while last:
        last //= FAN
        fragments = (
            fragments.groupBy("row", "id", F.floor(F.col("part") / FAN).alias("part"))
            .agg(F.sort_array(F.collect_list(F.struct(F.col("part").alias("at"), "fragment"))).alias("parts"))
            .mapInArrow(join_all, f"{key}, {fragment}")
        )
    return fragments.mapInArrow(close, f"row long, id {rows.schema['id'].dataType.simpleString()}, {_ALIGNED}")


def align_tokens(
    docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text",
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """The token groups of every row's text: ``(row, id, n_a, n_b, n_groups, groups, pairs)``.

    A is a byte-level BPE tokenizer and encodes a space and the text, B is a piece
    tokenizer, which adds that space itself; neither adds special tokens, and
    control strings inside texts are plain text.  ``groups`` lists the groups as
    ``a1,a2|b1;a3|b2,b3``; ``pairs`` has each linked id pair (A's id in the upper
    32 bits) and how many token pairs it links.  ``row`` numbers the rows, as ids
    may be null or repeat.  Texts that are null or empty, or that a tokenizer
    doesn't give back byte by byte, have no tokens.  The tokenizer files are read
    here and sent to the tasks.
    """
    files = tuple(open(path, "rb").read() for path in (byte_level_file, piece_file))
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.col(text_col).cast("string").alias("text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    return _short_texts(rows.where(size < range_bytes), files).unionByName(
        _long_texts(rows.where(size >= range_bytes), files, range_bytes))


def link_scores(aligned: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """How common each row's links are: ``(row, n_links, n_best, count_sum)`` for rows with tokens.

    A pair's count is the number of rows that link it.  ``n_best`` counts the links
    whose pair is the most common one of its A id, ``count_sum`` adds up all counts.
    ``aligned`` is read twice, so it should be a written table.
    """
    links = aligned.select("row", F.explode("pairs").alias("link")).select("row", "link.*")
    counts = links.groupBy("pair").agg(F.count(F.lit(1)).alias("count")).withColumn("a", F.shiftright("pair", 32))
    best = counts.groupBy("a").agg(F.max("count").alias("best"))
    counts = counts.join(best, "a").select("pair", "count", (F.col("count") == F.col("best")).alias("best")).checkpoint()
    few = counts.count() <= broadcast_pairs
    return links.join(F.broadcast(counts) if few else counts, "pair").groupBy("row").agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))


def token_alignment_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document the numbers of tokens, groups and links, and a digest of its groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_table(spark, tables_dir, "documents"),
                           os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    path = scratch_path(spark, "token-alignment")
    aligned.withColumn("groups_sha256", digest).drop("groups").write.option("compression", "zstd").parquet(path)
    aligned = spark.read.parquet(path)
    scored = aligned.drop("pairs").join(link_scores(aligned), "row", "left")
    return scored.select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum")], "groups_sha256")
