"""Personal data, secrets and licence notices, against plain regular expressions.

All addresses, numbers and credentials below are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest

from logweave.llm import licenses, personal_data, secrets_scan
from logweave.llm.automaton import compile_patterns
from tests.llm.conftest import documents


def plain_personal_data(text):
    found = [("email", *m.span()) for m in re.finditer(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(n) <= 255 for n in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(d) for d in re.sub("[^0-9]", "", m[0])]
        total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        if 12 <= len(digits) <= 19 and total % 10 == 0:
            found.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return sorted(found)


def plain_secrets(text):
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [("assign", *m.span()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


PERSONAL_PARTS = ["a", "b.", "@", "x-", "1", "22", "4111111111111111", "+", ".", "-", " ", "(", "é",
                  "99", "256", "0", "co.uk", "_", "%", "3.4", "\n", "@@", "0" * 5000]
SECRET_PARTS = ["password", "PassWd", "token", "secret", "api_key", "apikey", "=", ":", " ", "'", '"',
                "AKIA", "ABCDEFGHIJ1234567", "abcdef0123", "0123456789ab", "x", "é", "/+", "-_", "\n"]


@pytest.mark.parametrize(("scanner", "plain", "parts"), [
    (personal_data.scanner, plain_personal_data, PERSONAL_PARTS),
    (secrets_scan.scanner, plain_secrets, SECRET_PARTS),
])
def test_scanner_equals_regular_expressions(scanner, plain, parts):
    find, rng = scanner(), random.Random(8)
    kinds = {"email", "ip", "card", "phone", "assign", "access", "hex"}
    for _ in range(20_000):
        text = "".join(rng.choices(parts[:22], k=rng.randint(0, 14)))
        assert sorted(s for s in find(text) if s[0] in kinds) == plain(text), text


def test_long_digit_runs_are_read():
    assert personal_data.scanner()("0" * 6000 + ".1.2.3") == [("ip", 0, 6006)]


def test_further_kinds():
    find = personal_data.scanner()
    text = "IBAN: GB82 WEST 1234 5698 7654 32, account no 123456789, ftp://ann:pw1@host.example/"
    assert {(k, text[a:b]) for k, a, b in find(text)} >= {
        ("iban", "GB82 WEST 1234 5698 7654 32"), ("account", "123456789"), ("login", "ann:pw1")}
    key = "x -----BEGIN RSA PRIVATE KEY----- ghp_" + "a1B2" * 10
    assert [k for k, *_ in secrets_scan.scanner()(key)] == ["private_key", "github"]


def test_automaton_matches_like_re():
    rng = random.Random(1)
    for pattern in (r"a(b|cd)*e?", r"[a-c]{2,4}d", r"(ab|a)(c|bcd)+", r"x?a{3}", r"\x61[^-]?".replace("[^-]?", "")):
        automaton = compile_patterns([(pattern, False)])
        for _ in range(300):
            text = "".join(rng.choices("abcdex", k=rng.randint(0, 8)))
            ends = [n for n in range(len(text) + 1) if re.fullmatch(pattern, text[:n])]
            assert automaton.longest(text.encode(), 0, len(text)) == max(ends, default=-1)


@pytest.mark.parametrize("find", [personal_data.find_personal_data, secrets_scan.find_secrets])
def test_scans_of_odd_rows(spark, odd_rows, find):
    assert find(documents(spark, odd_rows)).count() == len(odd_rows)
    assert find(documents(spark, [])).count() == 0


def test_summaries_count_and_place_spans(spark, corpus):
    import hashlib

    import pandas as pd

    docs = pd.read_parquet(f"{corpus}/documents.parquet").set_index("doc_id").text
    order = ["email", "ip", "card", "phone"]
    for r in personal_data.personal_data_job(spark, corpus).collect():
        spans = sorted(plain_personal_data(docs[r.doc_id]), key=lambda s: (s[1], order.index(s[0])))
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert r.n_email == sum(k == "email" for k, *_ in spans)


def test_license_notices(spark):
    rows = [
        (1, "Some words.\nReleased under the MIT License.\nMore words.", "en", "a"),
        (2, "This software is licensed under the Apache License, Version 2.0", "en", "a"),
        (3, "She renewed her driving licence before the long trip to the coast.", "en", "a"),
        (4, None, None, None), (5, "", "en", "a"),
        (6, "Plain text about nothing in particular.", "en", "a"),
    ]
    found = licenses.find_licenses(documents(spark, rows)).collect()
    assert sorted((r.id, r.paragraph, r.family) for r in found) == [(1, 1, "MIT"), (2, 0, "Apache")]
    assert licenses.find_licenses(documents(spark, [])).count() == 0


def test_short_and_reserved_notices(spark):
    """Notices, made up for the test, that have no word like "licence"."""
    notices = {"All rights reserved.": "Reserved", "CC BY-SA 4.0": "CC-BY-SA", "Distributed under GPL v3": "GPL"}
    ordinary = ["Mit.", "All of the seats were taken.", ""]
    rows = [(i, text, "en", "a") for i, text in enumerate([*notices, *ordinary])]
    found = licenses.find_licenses(documents(spark, rows)).collect()
    assert {r.text: r.family for r in found} == notices


def test_notices_of_other_licences_are_unknown(spark):
    """Notices made up for the test, next to ordinary sentences with their words."""
    notices = ["Licensed under the Open Software License 3.0.", "Released under the zlib license.",
               "Use of this software is governed by the Example Software License Agreement."]
    ordinary = ["The pub lost its licence in March.", "The dog license must be renewed every year."]
    rows = [(i, text, "en", "a") for i, text in enumerate([*notices, *ordinary])]
    found = licenses.find_licenses(documents(spark, rows)).collect()
    assert {r.text: r.family for r in found} == dict.fromkeys(notices, "unknown")


def test_level_has_the_fewest_errors():
    assert licenses.best_level([0.9, 0.7, 0.1], [0.3, 0.2], []) == pytest.approx(0.5)
