"""Personal data in texts: mail addresses, network addresses, cards, phones and accounts.

One Aho-Corasick pass finds anchors (at-signs, digits, plus signs, schemes and
words that announce an account).  Around each anchor a small parser expands the
value to its full extent and checks it.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import chain

import ahocorasick
from pyspark.sql import DataFrame, SparkSession

from logweave.llm.spans import Span, find_spans, summarize
from logweave.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "account", "login")

# Words that announce a bank account.
ACCOUNT_CUES = ("iban", "account", "acct", "konto", "compte", "cuenta")
SCHEMES = ("http://", "https://", "ftp://")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGITS = frozenset("0123456789")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_FOUR_NUMBERS = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[ :#.]{0,4}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
_ACCOUNT = re.compile(r"(?: (?:no|number|nr|num))?[ :#.]{1,4}([0-9]{6,17})(?![A-Za-z0-9])", re.I)
_USER_INFO = re.compile(r"([^\s/@:]+:[^\s/@]+)@")


def luhn_valid(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_byte(digits: str) -> bool:
    value = digits.lstrip("0")
    return len(value) < 4 and int(value or 0) <= 255


def iban_valid(value: str) -> bool:
    compact = value.replace(" ", "")
    return 15 <= len(compact) <= 34 and int(
        "".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def scanner() -> Callable[[str], list[Span]]:
    """The function that lists the personal data of one text.

    Within a kind, values are found from left to right without overlap; a
    value that fails its check is dropped with all its characters.
    """
    anchors = ahocorasick.Automaton()
    for c in ("@", "+", *_DIGITS):
        anchors.add_word(c, "digit" if c in _DIGITS else c)
    for cue in chain.from_iterable((c, c.capitalize(), c.upper()) for c in ACCOUNT_CUES):
        anchors.add_word(cue, "account")
    for scheme in SCHEMES:
        anchors.add_word(scheme, "scheme")
    anchors.make_automaton()

    def find(text: str) -> list[Span]:
        spans: list[Span] = []
        free = dict.fromkeys(KINDS, 0)  # where the next value of a kind may start

        def add(kind: str, start: int, end: int, valid: bool = True) -> None:
            free[kind] = end
            if valid:
                spans.append((kind, start, end))

        for at, anchor in anchors.iter(text):
            if anchor == "digit":
                # Values start at the first digit of a run, or where the last one ended.
                inside = at > 0 and text[at - 1] in _DIGITS
                if at >= free["ip"] and not (inside and at > free["ip"]) and (
                        m := _FOUR_NUMBERS.match(text, at)):
                    add("ip", at, m.end(), all(_is_byte(n) for n in m.groups()))
                if at >= free["card"] and (m := _DIGIT_GROUPS.match(text, at)):
                    digits = m[0].replace(" ", "").replace("-", "")
                    add("card", at, m.end(), 12 <= len(digits) <= 19 and luhn_valid(digits))
            elif anchor == "@":
                start = at
                while start > free["email"] and text[start - 1] in _LOCAL:
                    start -= 1
                if start < at and (m := _DOMAIN.match(text, at + 1)):
                    add("email", start, m.end())
            elif anchor == "+":
                if at >= free["phone"] and (m := _PHONE.match(text, at)):
                    add("phone", at, m.end(), 9 <= sum(c in _DIGITS for c in m[0]) <= 15)
            elif anchor == "account":
                if (m := _IBAN.match(text, at + 1)) and m.start(1) >= free["iban"] and iban_valid(m[1]):
                    add("iban", *m.span(1))
                elif (m := _ACCOUNT.match(text, at + 1)) and m.start(1) >= free["account"]:
                    add("account", *m.span(1))
            elif (m := _USER_INFO.match(text, at + 1)) and m.start(1) >= free["login"]:
                add("login", *m.span(1))
        return spans

    return find


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, spans)`` for every row, with kind, place and value of all personal data in its text.

    Kinds are those of ``KINDS``: mail addresses, IPv4 addresses, payment card
    numbers, international phone numbers, and behind a word or scheme that
    announces them, IBANs, account numbers and logins in web addresses.
    Null and empty texts have no spans.
    """
    return find_spans(docs, scanner, KINDS, id_col, text_col)


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind, a digest and all spans."""
    return summarize(find_personal_data(read_table(spark, tables_dir, "documents")), BASE_KINDS)
