"""Token groups and link counts, against tokenizing and comparing whole texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import reduce

import pandas as pd
import pytest
import sentencepiece
from tokenizers import Tokenizer

from logweave.llm import token_alignment
from logweave.llm.token_alignment import Aligner, Fragment, byte_ranges, closed_groups, join
from tests.llm.conftest import documents

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def whole_text_groups():
    """A function giving the groups of a text, tokenized in one go: ``[(A ids, B ids), ...]``."""
    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    hidden = [n for n in range(256) if not (33 <= n < 127 or 161 <= n < 173 or 174 <= n)]
    byte_of = {c: hidden.index(c) + 256 if c in hidden else c for c in range(256)}
    byte_of = {chr(v): k for k, v in byte_of.items()}

    def groups(text):
        tokens = a.encode(" " + text, add_special_tokens=False)
        ids_a, ids = tokens.ids, b.encode(text)
        pieces = [b.id_to_piece(i) for i in ids]
        parts_a = [bytes(byte_of[c] for c in t) for t in tokens.tokens]
        parts_b = [bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode()
                   for p in pieces]
        if not text or not b"".join(parts_a) == b"".join(parts_b) == f" {text}".encode():
            return []
        found, ends, i, j = [([], [])], [0, 0], 0, 0
        while i < len(parts_a) or j < len(parts_b):
            if ends[0] <= ends[1] and i < len(parts_a):
                ends[0] += len(parts_a[i])
                found[-1][0].append(ids_a[i])
                i += 1
            else:
                ends[1] += len(parts_b[j])
                found[-1][1].append(ids[j])
                j += 1
            if ends[0] == ends[1]:
                found.append(([], []))
        return found[:-1]

    return groups


def as_text(groups):
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


def random_texts(n, seed=3):
    draw = random.Random(seed)
    signs = [" ", " ", "\n", "\t", "　", "ab", "the", "ing", "'s", "1", "2026", ".", "-", "漢", "字", "é", "́", "😀",
             "</s>", "<|endoftext|>", "<0x0A>", "\x00", "▁"]
    return ["".join(draw.choice(signs) for _ in range(draw.randint(1, 60))) for _ in range(n)]


def test_ranges_of_any_size_join_to_the_groups_of_the_whole_text():
    aligner = Aligner(*(open(path, "rb").read() for path in FILES))
    plain = whole_text_groups()
    for n, text in enumerate(random_texts(400)):
        parts = [aligner.fragment(words, skip, over)
                 for words, skip, over in byte_ranges(text, 1 + n % 37)]
        want = as_text(plain(text))
        if None in parts:
            assert want == ""
            continue
        assert ";".join(closed_groups(reduce(join, parts))) == want
        # Joined from the right, and as a tree.
        assert reduce(lambda right, left: join(left, right), reversed(parts), Fragment()) == reduce(join, parts)
        while len(parts) > 1:
            parts = [reduce(join, parts[i : i + 3]) for i in range(0, len(parts), 3)]
        assert ";".join(closed_groups(parts[0])) == want


def test_each_word_is_tokenized_once():
    aligner = Aligner(*(open(path, "rb").read() for path in FILES))
    taken = []
    aligner.tokenizers = tuple(
        t._replace(encode=lambda words, encode=t.encode: taken.extend(words) or encode(words)) for t in aligner.tokenizers)
    # The texts that are given back only in part have no tokens, but share words with others.
    texts = ["the cat saw the cat", None, "the cat ▁ saw", "", "saw  the cat\n", "▁", "the cat saw the cat"]
    plain = whole_text_groups()
    n_a, n_b, n_groups, groups, pairs = (c.to_pylist() for c in aligner.columns(texts))
    want = [plain(t or "") for t in texts]
    assert groups == [as_text(g) for g in want]
    assert [*zip(n_a, n_b, n_groups, strict=True)] == [
        (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g)) for g in want]
    assert [{p["pair"]: p["times"] for p in found} for found in pairs] == [
        Counter(x << 32 | y for a, b in g for x in a for y in b) for g in want]
    assert len(taken) == len(set(taken)) == 2 * len({"the", "cat", "saw", "▁", "saw  the", "cat\n"})


@pytest.mark.parametrize("range_bytes,broadcast_pairs", [(1 << 16, 500_000), (300, 0)])
def test_documents_equal_whole_text_comparison(spark, corpus, tmp_path, monkeypatch, range_bytes, broadcast_pairs):
    texts = pd.read_parquet(f"{corpus}/documents.parquet")[["doc_id", "text"]].head(300)
    more = [None, "", " ", "x", "a▁b", "word " * 40_000, *random_texts(50)]
    texts = pd.concat([texts, pd.DataFrame({"doc_id": range(-len(more), 0), "text": more})])
    monkeypatch.setattr(token_alignment.align_tokens, "__defaults__", ("doc_id", "text", range_bytes))
    monkeypatch.setattr(token_alignment.link_scores, "__defaults__", (broadcast_pairs,))
    texts.to_parquet(tmp_path / "documents.parquet")
    plain = whole_text_groups()
    groups = {i: plain(t or "") for i, t in zip(texts.doc_id, texts.text, strict=True)}
    links = {i: Counter((a, b) for x, y in g for a in x for b in y) for i, g in groups.items()}
    counts = Counter(pair for found in links.values() for pair in found)
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    want = {i: (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), links[i].total(),
                sum(n for p, n in links[i].items() if counts[p] == best[p[0]]),
                sum(n * counts[p] for p, n in links[i].items()),
                hashlib.sha256(as_text(g).encode()).hexdigest() if g else "") for i, g in groups.items()}
    found = token_alignment.token_alignment_job(spark, f"file://{tmp_path}", FOLDER).collect()
    assert len(found) == len(want)
    assert {r.doc_id: tuple(r)[1:] for r in found} == want


def test_odd_rows(spark, odd_rows):
    docs = documents(spark, odd_rows)
    found = token_alignment.align_tokens(docs, *FILES, range_bytes=1000).collect()
    assert len(found) == len(odd_rows) and len({r.row for r in found}) == len(odd_rows)
    assert all((r.n_groups == 0) == (r.groups == "") for r in found)
    assert [r.n_groups for r in found if r.id == 3] == [0]
    assert token_alignment.align_tokens(docs.limit(0), *FILES).count() == 0
