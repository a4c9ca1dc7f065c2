"""Finding benchmark items inside training documents.

The benchmark's items form an inverted index with BM25 weights.  Every passage of
every document is a query; block-max WAND returns all items whose score reaches
their threshold and skips the others by upper bounds.  The threshold is the
lowest score that a passage holding enough of the item can have, so none is
missed.  Items found are then compared word by word, question and answer apart.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Share of the question's words, and of the answer's, that must be found.
PART_OVERLAP = 0.5
# Share of an item's words that each of the two has at least, if need be with words
# of the other: a passage that holds enough of the item then has half of both,
# wherever words are missing.
PART_WORDS = 0.4
K1, B = 1.2, 0.75

# Items of one index: a larger benchmark is searched index by index, so that
# neither the driver nor a task ever holds more.
ITEMS_PER_INDEX = 20_000
# Each group of items of similar length is cut into about this many blocks, of
# which the largest weight of each word is kept.
BLOCKS = 16
PASSAGES_AT_ONCE = 256

_WORD = re.compile(r"[^\W_]+")
_SENTENCE_END = re.compile(r"[.?!。？！]\s+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def split_item(text: str) -> tuple[list[str], int]:
    """The words of an item, and where its answer starts.

    The answer is the last sentence, with those before it while it is under
    five words; an item that leaves no such question is one part, from 0.
    """
    words = words_of(text)
    for sentence_end in reversed(list(_SENTENCE_END.finditer(text))):
        answer = len(words) - len(words_of(text[sentence_end.end():]))
        if len(words) - answer >= SHINGLE_WORDS:
            return words, answer if answer >= SHINGLE_WORDS else 0
    return words, 0


def shingles(words: Sequence[str]) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + SHINGLE_WORDS]) for i in range(max(1, len(words) - SHINGLE_WORDS + 1))]


@dataclass
class _Postings:
    """The items that hold a word, in order, with the word's weight in each."""

    items: list[int] = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    most: float = 0.0

    def add(self, item: int, weight: float) -> None:
        self.items.append(item)
        self.weights.append(weight)
        self.most = max(self.most, weight)


class _Known:
    """The words of a text that some item has: number, place and place of the one before."""

    def __init__(self, numbers: np.ndarray, unknown: int):
        self.length = len(numbers)
        self.places = (numbers != unknown).nonzero()[0]
        self.words = numbers[self.places]
        order = np.argsort(self.words, kind="stable")
        again = self.words[order[1:]] == self.words[order[:-1]]
        self.before = np.full(len(order), -1)
        self.before[order[1:][again]] = self.places[order[:-1][again]]


class _Group:
    """Items of similar length, searched with passages that fit them."""

    def __init__(self, items: list[tuple], numbers: dict[str, int], idf: dict[str, float], mean: float):
        self.items = items
        longest = max(len(words) for _, words, _ in items)
        self.step, self.length = longest, 2 * longest + longest // 4 + 1
        self.block = -(-len(items) // BLOCKS)
        self.block_most = np.zeros((len(numbers), -(-len(items) // self.block)), np.float32)
        self.postings: dict[int, _Postings] = {}
        self.least: list[float] = []
        for i, (_, words, _) in enumerate(items):
            scale = K1 * (1 - B + B * len(words) / mean)
            weights = {numbers[w]: idf[w] * n * (K1 + 1) / (n + scale) for w, n in Counter(words).items()}
            for word, weight in weights.items():
                self.postings.setdefault(word, _Postings()).add(i, weight)
                self.block_most[word, i // self.block] = max(self.block_most[word, i // self.block], weight)
            # Each absent word costs a shingle at least: the heaviest that can be absent are taken off.
            absent = int((1 - SIMILARITY) * len(shingles(words)) + 1e-9)
            lost = sum(sorted(weights.values(), reverse=True)[:absent])
            self.least.append((sum(weights.values()) - lost) * (1 - 1e-5))
        self.lowest = min(self.least)
        self.block_least = np.array([min(self.least[i : i + self.block])
                                     for i in range(0, len(items), self.block)])

    def passages(self, known: _Known) -> Iterator[tuple[int, int, list[int]]]:
        """Start, end and distinct words of the passages that could reach a threshold.

        The largest weights of a passage's words in some block must add up to
        the block's lowest threshold.
        """
        count = max(1, -(-(known.length - self.length) // self.step) + 1)
        for first in range(0, count, PASSAGES_AT_ONCE):
            starts = np.arange(first, min(count, first + PASSAGES_AT_ONCE)) * self.step
            low, high = np.searchsorted(known.places, (starts, starts + self.length))
            sizes = high - low
            ends = np.cumsum(sizes)
            at = np.arange(ends[-1]) + np.repeat(low - ends + sizes, sizes)
            # A word counts once in a passage.
            new = known.before[at] < np.repeat(starts, sizes)
            sizes = np.diff(np.concatenate([[0], np.cumsum(new)])[np.concatenate([[0], ends])])
            words = known.words[at[new]]
            ends = np.cumsum(sizes)
            some = sizes.nonzero()[0]
            if not len(some):
                continue
            most = np.add.reduceat(self.block_most[words], (ends - sizes)[some], axis=0)
            for k in some[(most >= self.block_least).any(axis=1)].tolist():
                start = int(starts[k])
                yield (start, min(start + self.length, known.length),
                       words[ends[k] - sizes[k] : ends[k]].tolist())

    def search(self, words: list[int]) -> Iterator[tuple[int, float]]:
        """All items that reach their threshold, with their scores, by block-max WAND."""
        cursors = [[p.items[0], 0, p, self.block_most[w]] for w in words if (p := self.postings.get(w))]
        while cursors:
            cursors.sort(key=lambda c: c[0])
            bound, pivot = 0.0, -1
            for k, (_, _, p, _) in enumerate(cursors):
                bound += p.most
                if bound >= self.lowest:
                    pivot = k
                    break
            if pivot < 0:
                return
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            block = item // self.block
            if sum(most[block] for *_, most in cursors[: pivot + 1]) < self.block_least[block]:
                # No item of this block can do before another list joins in.
                target = (block + 1) * self.block
                if pivot + 1 < len(cursors):
                    target = min(target, cursors[pivot + 1][0])
                moved = cursors[: pivot + 1]
            else:
                here = [c for c in cursors[: pivot + 1] if c[0] == item]
                if len(here) == pivot + 1:
                    score = sum(p.weights[at] for _, at, p, _ in here)
                    if score >= self.least[item]:
                        yield item, score
                    target, moved = item + 1, here
                else:
                    target, moved = item, [c for c in cursors[:pivot] if c[0] < item]
            for c in moved:
                c[1] = bisect_left(c[2].items, target, c[1])
                c[0] = c[2].items[c[1]] if c[1] < len(c[2].items) else -1
            cursors = [c for c in cursors if c[0] >= 0]


class ItemIndex:
    """Benchmark items, ready to be searched for in documents."""

    def __init__(self, items: list[tuple], idf: dict[str, float], mean: float):
        """``items`` lists (id, words, start of the answer); ``mean`` is the mean item length."""
        self.numbers = {w: i for i, w in enumerate(idf)}
        by_length: dict[int, list[tuple]] = {}
        for item in sorted(items, key=lambda x: len(x[1])):
            # Within a group, lengths differ by a factor of two at most.
            by_length.setdefault(int(np.log(len(item[1])) / np.log(2)), []).append(item)
        self.groups = [_Group(g, self.numbers, idf, mean) for g in by_length.values()]

    def find(self, text: str | None) -> dict:
        """``{item: (score, similarity, question overlap, answer overlap)}`` of the items in ``text``."""
        words = words_of(text)
        found: dict = {}
        if not words:
            return found
        get, none = self.numbers.get, len(self.numbers)
        numbers = np.fromiter(map(get, words, repeat(none)), np.int64, len(words))
        known = _Known(numbers, none)
        for group in self.groups:
            for start, end, known_words in group.passages(known):
                held: dict[int, set] = {}
                for i, score in group.search(known_words):
                    item, item_words, answer = group.items[i]
                    if overlap := _overlap(item_words, answer, words[start:end], held):
                        found[item] = max(found.get(item, ()), (score, *overlap))
        return found


def _overlap(item: list[str], answer: int, passage: list[str], held: dict[int, set]) -> tuple | None:
    """Shares of the item's shingles, question words and answer words in ``passage``, if enough.

    ``held`` keeps the passage's shingles by length, for its other items.
    """
    size = min(SHINGLE_WORDS, len(item))
    if size not in held:
        held[size] = {tuple(passage[i : i + size]) for i in range(len(passage) - size + 1)}
    hits = np.array([s in held[size] for s in shingles(item)])
    if hits.mean() < SIMILARITY:
        return None
    if answer:
        least = ceil(PART_WORDS * len(item))
        answer = min(max(answer, least), len(item) - least)
    words = set(passage)
    there = np.array([w in words for w in item])
    parts = float(there[: answer or None].mean()), float(there[answer:].mean())
    return (float(hits.mean()), *parts) if min(parts) >= PART_OVERLAP else None


def build_indexes(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> list[ItemIndex]:
    """Indexes of at most about ``ITEMS_PER_INDEX`` items, together holding every item with words.

    Word frequencies are counted over all items.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = [split_item(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([w for w, _ in split], pa.list_(pa.string())),
                pa.array([a for _, a in split], pa.int32())], ["id", "words", "answer"])

    rows = items.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    split = rows.mapInArrow(
        run, f"id {rows.schema['id'].dataType.simpleString()}, words array<string>, answer int"
    ).where(F.size("words") > 0)
    total, mean = split.agg(F.count(F.lit(1)), F.avg(F.size("words"))).first()
    held = split.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count()
    indexes = []
    parts = -(-total // ITEMS_PER_INDEX)
    for part in range(parts):
        some = split.where(F.pmod(F.xxhash64("words"), F.lit(parts)) == part)
        its = some.select(F.explode("words").alias("word")).distinct()
        idf = {r[0]: float(np.log1p((total - r[1] + 0.5) / (r[1] + 0.5)))
               for r in its.join(held, "word").collect()}
        indexes.append(ItemIndex([(r.id, r.words, r.answer) for r in some.collect()], idf, mean))
    return indexes


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item that it holds.

    Columns: ``id``, ``item_id``, the best passage's BM25 ``score``, and the
    shares of the item's 5-word shingles (``similarity``), question and answer
    found there.  An item counts as held from a similarity of 0.8 with both
    parts present; one of a single sentence is question and answer at once.
    Items under five words must occur as they are.  Null and empty texts hold
    nothing; repeated documents each have their rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    item_type = items.schema["item_id"].dataType.simpleString()
    schema = (f"id {rows.schema['id'].dataType.simpleString()}, item_id {item_type}, score double, "
              "similarity double, question_overlap double, answer_overlap double")
    result = docs.sparkSession.createDataFrame([], schema)
    names = result.columns

    def finder(index: ItemIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(id_.as_py(), item, *values)
                         for id_, text in zip(batch.column(0), batch.column(1), strict=True)
                         for item, values in index.find(text.as_py()).items()]
                if found:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, f, strict=True)) for f in found])
        return run

    for index in build_indexes(items):
        result = result.union(rows.mapInArrow(finder(index), schema))
    return result


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no item, all columns unchanged."""
    at = docs.columns.index(text_col)

    def cleaner(index: ItemIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not index.find(t.as_py()) for t in batch.column(at)], pa.bool_()))
        return run

    schema = docs.schema
    for index in build_indexes(items):
        docs = docs.mapInArrow(cleaner(index), schema)
    return docs


def decontamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    found = find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")
