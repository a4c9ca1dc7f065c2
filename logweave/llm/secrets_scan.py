"""Secrets in texts: passwords, access keys and tokens, by one automaton for all rules.

The rules' patterns are compiled into a single transition array that reads each
byte once.  Where it reports a rule, small automata of that rule alone find the
match's start and end.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from logweave.llm.automaton import compile_patterns
from logweave.llm.spans import Span, find_spans, summarize
from logweave.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A secret is ``head`` followed by ``value``; values under ``least`` bytes are dropped.

    A pattern must not match inside the head of another of its matches.
    """

    kind: str
    head: str
    value: str
    least: int = 1
    ignore_case: bool = False


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
         "[A-Za-z0-9+/_.=-]+", 6, ignore_case=True),
    Rule("access", "", "AKIA[A-Z0-9]+", 20),
    Rule("hex", "", "[0-9a-f]{24,}", 24),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", "-----BEGIN ([A-Z]+ )*", "PRIVATE KEY-----"),
    Rule("github", "", "gh[opsu]_[A-Za-z0-9]+", 40),
    Rule("slack", "", "xox[abprs]-[A-Za-z0-9-]+", 15),
)


class Scanner:
    """Finds the matches of ``rules``; within a rule, from left to right without overlap."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        whole = [(r.head + r.value, r.ignore_case) for r in rules]
        self.rules = rules
        self.all = compile_patterns(whole, anywhere=True)
        self.forwards = [compile_patterns([p]) for p in whole]
        self.backwards = [compile_patterns([p], backwards=True) for p in whole]
        self.heads = [compile_patterns([(r.head, r.ignore_case)]) for r in rules]

    def __call__(self, text: str) -> list[Span]:
        data = text.encode("utf-8", "replace")
        found: list[Span] = []
        free = [0] * len(self.rules)  # where the next match of a rule may start
        state, moves, first_final = self.all.start, self.all.moves, self.all.first_final
        for at, symbol in enumerate(data.translate(self.all.symbols)):
            state = moves[state + symbol]
            if state >= first_final:
                for i in self.all.accepts[state // self.all.width]:
                    if at >= free[i]:
                        self._match(i, data, at + 1, free, found)
        return found if len(data) == len(text) else _in_code_points(found, data)

    def _match(self, i: int, data: bytes, end: int, free: list[int], found: list[Span]) -> None:
        """Add the match of rule ``i`` that can end at ``end``, if one starts where it may."""
        length = self.backwards[i].longest(data, end, free[i])
        if length < 1:
            return
        rule, start = self.rules[i], end - length
        free[i] = stop = start + self.forwards[i].longest(data, start, len(data))
        if stop - start - self.heads[i].longest(data, start, stop) >= rule.least:
            found.append((rule.kind, start, stop))


def _in_code_points(spans: list[Span], data: bytes) -> list[Span]:
    """Byte positions as code point positions, counting each stretch of ``data`` once."""
    places, at, chars = {}, 0, 0
    for place in sorted({p for _, *ends in spans for p in ends}):
        chars += len(data[at:place].decode())
        places[place], at = chars, place
    return [(kind, places[start], places[end]) for kind, start, end in spans]


def scanner() -> Callable[[str], list[Span]]:
    return Scanner()


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, spans)`` for every row, with kind, place and value of all secrets in its text.

    Null and empty texts have no spans.
    """
    return find_spans(docs, scanner, [r.kind for r in RULES], id_col, text_col)


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts per kind, a digest and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    return summarize(found, [r.kind for r in BASE_RULES])
