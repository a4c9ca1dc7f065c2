"""Benchmark items in documents, mixing to target weights, and the whole pipeline."""

from __future__ import annotations

import pandas as pd
import pytest

import corpus_pipeline
from logweave.llm import decontamination, mixing
from tests.llm.conftest import documents


def test_items_found_equal_direct_search(spark, corpus):
    docs = pd.read_parquet(f"{corpus}/documents.parquet")
    items = pd.read_parquet(f"{corpus}/benchmark.parquet")
    wanted = {i: decontamination.shingles(decontamination.words_of(t)) for i, t in zip(items.item_id, items.text, strict=True)}
    want = set()
    for doc_id, text in zip(docs.doc_id, docs.text, strict=True):
        held = set(decontamination.shingles(decontamination.words_of(text)))
        want |= {(doc_id, i) for i, s in wanted.items() if sum(x in held for x in s) >= 0.8 * len(s)}
    found = decontamination.decontamination_job(spark, corpus).collect()
    assert want and sorted((r.doc_id, r.item_id) for r in found) == sorted(want)


def test_altered_items_and_odd_rows(spark, odd_rows, monkeypatch):
    item = "Which river flows through the old town of the capital and under nine bridges? The long green river does."
    changed = item.replace("old", "OLD").replace("Which", "What")
    rows = [*odd_rows, (20, "Before. " * 300 + item + " After." * 300, "en", "a"), (21, changed, "en", "a"),
            (22, item.partition("?")[0] + "? Nobody knows.", "en", "a"),
            (23, "The river flows through town under the bridges of the old capital.", "en", "a")]
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "Quite another short question?"), (1, item)],
                                  "item_id long, text string")
    docs = documents(spark, rows)
    for most in (20_000, 1):  # one index, then one for about every item
        monkeypatch.setattr(decontamination, "ITEMS_PER_INDEX", most)
        found = decontamination.find_items(docs, items)
        assert {(r.id, r.item_id) for r in found.collect()} == {(20, 1), (21, 1)}
        kept = decontamination.drop_contaminated(docs, items)
        assert kept.columns == docs.columns and kept.count() == len(rows) - 2
    assert decontamination.find_items(docs, items.limit(0)).count() == 0
    assert decontamination.find_items(docs.limit(0), items).count() == 0


def test_an_answer_is_more_than_a_closing_word(spark):
    question = "Name the river that flows through the old town of the capital, past the mill and under nine bridges."
    item = f"{question} It is the long green one. Correct."
    words, answer = decontamination.split_item(item)
    assert words[answer:] == ["it", "is", "the", "long", "green", "one", "correct"]
    assert decontamination.split_item("One. Two.") == (["one", "two"], 0)
    docs = documents(spark, [(1, item.replace("Correct", "Right"), "en", "a"), (2, question, "en", "a")])
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [r.id for r in decontamination.find_items(docs, items).collect()] == [1]


def test_items_cut_short_are_found(spark):
    question = "Name the river that flows through the old town of the capital, past the mill and under nine bridges."
    items = [f"{question} It is the green one.", f"Where is it? {question}", f"Which river is it then? {question}"]
    words = [decontamination.words_of(item) for item in items]
    # As many words as a similarity of 0.8 allows are missing at one end.
    cuts = [(len(w) - decontamination.SHINGLE_WORDS + 1) // 5 for w in words]
    texts = [" ".join(part) for w, n in zip(words, cuts, strict=True) for part in (w[:-n], w[n:])]
    docs = documents(spark, [(i, f"Before. {text} after.", "en", "a") for i, text in enumerate(texts)])
    found = decontamination.find_items(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(i, i // 2) for i in range(len(texts))} <= {(r.id, r.item_id) for r in found.collect()}


def targets_by_filling(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Give each open source its weight's share until none is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, full = share * sum(sizes.values()), {}
    while True:
        open_sources = [s for s in names if s not in full]
        total = sum(weight[s] for s in open_sources)
        given = {s: left * weight[s] / total for s in open_sources}
        over = [s for s in open_sources if given[s] > most * sizes[s]]
        if not over:
            return full | given
        for s in over:
            full[s] = most * sizes[s]
            left -= full[s]


def test_targets_and_taken_words(spark, corpus):
    found = mixing.mixing_job(spark, corpus).toPandas()
    docs = pd.read_parquet(f"{corpus}/documents.parquet")
    both = found.merge(docs[["doc_id", "source", "text"]], on="doc_id")
    assert (both["size"] == both.text.str.split().str.len()).all()
    sizes = both.groupby("source")["size"].sum().to_dict()
    for source, target in targets_by_filling(sizes).items():
        rows = both[both.source == source]
        assert rows.target.unique() == pytest.approx([target])
        # Whole documents are taken: the rest is less than the largest.
        assert abs(rows.taken.sum() - target) <= rows["size"].max()
    assert (both.taken <= 2 * both["size"]).all() and (both.taken % both["size"] == 0).all()
    again = mixing.mixing_job(spark, corpus).toPandas()
    assert found.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()


def test_mixing_odd_rows(spark, odd_rows):
    docs = documents(spark, odd_rows)
    copies = mixing.sample_copies(docs)
    assert copies.count() == len(odd_rows)
    assert copies.where("copies < 0 or copies > 2 or copies is null").count() == 0
    assert mixing.mix(docs).columns == docs.columns
    assert mixing.mix(docs.limit(0)).count() == 0
    none = documents(spark, [(1, None, "en", "a"), (2, "", "en", None)])
    assert {r.target for r in mixing.sample_copies(none).collect()} == {0.0}


def test_pipeline_keeps_clean_documents(spark, corpus):
    mixed = corpus_pipeline.run(spark, corpus)
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    assert mixed.columns == docs.columns
    leaked = {r.doc_id for r in decontamination.decontamination_job(spark, corpus).collect()}
    ids = {r.doc_id for r in mixed.select("doc_id").distinct().collect()}
    assert leaked and not ids & leaked
    assert len(ids) > 0.5 * docs.count()
