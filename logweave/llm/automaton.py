"""Regular expressions compiled to one deterministic byte automaton.

Patterns become a non-deterministic automaton, subset construction makes it
deterministic, and states that no input can tell apart are merged.  The result
is a flat array of transitions, read once per byte whatever the number of rules.

Patterns may use literals, escapes, ``[...]`` classes, groups, ``|`` and the
repeats ``? * + {m} {m,} {m,n}``, over ASCII.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

# Bytes prepared at a time when following a single match.
_PIECE = 256

_CONTROLS = {"n": 10, "t": 9, "r": 13}


class _Parser:
    """A pattern as nested tuples: (``set``, bytes), (``all``, parts), (``any``, parts), (``repeat``, ...)."""

    def __init__(self, pattern: str, ignore_case: bool):
        self.rest, self.ignore_case = list(reversed(pattern)), ignore_case

    def peek(self) -> str:
        return self.rest[-1] if self.rest else ""

    def choice(self) -> tuple:
        options = [self.sequence()]
        while self.peek() == "|":
            self.rest.pop()
            options.append(self.sequence())
        return ("any", options)

    def sequence(self) -> tuple:
        parts = []
        while self.peek() not in ("", "|", ")"):
            part = self.single()
            while self.peek() and self.peek() in "?*+{":
                part = ("repeat", part, *self.bounds())
            parts.append(part)
        return ("all", parts)

    def bounds(self) -> tuple[int, int | None]:
        sign = self.rest.pop()
        if sign != "{":
            return {"?": (0, 1), "*": (0, None), "+": (1, None)}[sign]
        text = ""
        while (c := self.rest.pop()) != "}":
            text += c
        low, comma, high = text.partition(",")
        return int(low), int(high) if high else None if comma else int(low)

    def single(self) -> tuple:
        c = self.rest.pop()
        if c == "(":
            inner = self.choice()
            self.rest.pop()
            return inner
        if c == "[":
            return ("set", self.members())
        return ("set", self.cased({self.escaped() if c == "\\" else ord(c)}))

    def escaped(self) -> int:
        c = self.rest.pop()
        return int(self.rest.pop() + self.rest.pop(), 16) if c == "x" else _CONTROLS.get(c, ord(c))

    def members(self) -> frozenset[int]:
        found: set[int] = set()
        while (c := self.rest.pop()) != "]":
            low = high = self.escaped() if c == "\\" else ord(c)
            if self.peek() == "-" and self.rest[-2] != "]":
                self.rest.pop()
                high = self.escaped() if (c := self.rest.pop()) == "\\" else ord(c)
            found.update(range(low, high + 1))
        return self.cased(found)

    def cased(self, members: set[int]) -> frozenset[int]:
        if self.ignore_case:
            members = members | {ord(f(chr(b))) for b in members for f in (str.lower, str.upper)}
        return frozenset(members)


class _Graph:
    """A non-deterministic automaton: per state its free moves and its moves over a set of bytes."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.over: list[list[tuple[frozenset[int], int]]] = []

    def state(self) -> int:
        self.free.append([])
        self.over.append([])
        return len(self.free) - 1

    def add(self, node: tuple, start: int, backwards: bool) -> int:
        """Append ``node`` behind ``start``; returns its end state."""
        kind = node[0]
        if kind == "set":
            end = self.state()
            self.over[start].append((node[1], end))
            return end
        if kind == "all":
            for part in reversed(node[1]) if backwards else node[1]:
                start = self.add(part, start, backwards)
            return start
        if kind == "any":
            end = self.state()
            for part in node[1]:
                first = self.state()
                self.free[start].append(first)
                self.free[self.add(part, first, backwards)].append(end)
            return end
        _, part, low, high = node
        for _ in range(low):
            start = self.add(part, start, backwards)
        end = self.state()
        self.free[start].append(end)
        if high is None:
            first = self.state()
            self.free[start].append(first)
            last = self.add(part, first, backwards)
            self.free[last] += [first, end]
        for _ in range((high or 0) - low):
            start = self.add(part, start, backwards)
            self.free[start].append(end)
        return end

    def closure(self, states: set[int]) -> frozenset[int]:
        found, stack = set(states), list(states)
        while stack:
            new = set(self.free[stack.pop()]) - found
            found |= new
            stack += new
        return frozenset(found)


@dataclass(frozen=True)
class Automaton:
    """``moves[state + symbol]`` is the next state; ``symbols`` maps bytes to symbols.

    States are multiples of ``width``.  Those from ``first_final`` on accept,
    and ``accepts[state // width]`` lists the patterns they accept.  State 0
    is the start; ``dead`` is the state that nothing leaves, or -1.
    """

    symbols: bytes
    width: int
    moves: list[int]
    start: int
    first_final: int
    accepts: list[tuple[int, ...]]
    dead: int

    def longest(self, data: bytes, start: int, stop: int) -> int:
        """Length of the longest match from ``start`` towards ``stop``, or -1.

        With ``stop`` below ``start`` the bytes before ``start`` are read backwards.
        """
        state, moves, symbols = self.start, self.moves, self.symbols
        last = 0 if state >= self.first_final else -1
        read = 0
        while read < abs(stop - start):
            if stop > start:
                piece = data[start + read : min(stop, start + read + _PIECE)]
            else:
                piece = data[max(stop, start - read - _PIECE) : start - read][::-1]
            for symbol in piece.translate(symbols):
                state = moves[state + symbol]
                read += 1
                if state >= self.first_final:
                    last = read
                elif state == self.dead:
                    return last
        return last


def compile_patterns(patterns: Sequence[tuple[str, bool]], anywhere: bool = False,
                     backwards: bool = False) -> Automaton:
    """One automaton for all ``patterns``, each with whether case is ignored.

    With ``anywhere`` matches may start at any byte; with ``backwards`` the
    automaton reads its input from the end of a match to its start.
    """
    graph = _Graph()
    starts, ends = set(), {}
    for i, (pattern, ignore_case) in enumerate(patterns):
        starts.add(first := graph.state())
        ends[graph.add(_Parser(pattern, ignore_case).choice(), first, backwards)] = i

    # Bytes that no pattern tells apart share a symbol.
    sets = list({members for moves in graph.over for members, _ in moves})
    kinds: dict[tuple[bool, ...], int] = {}
    symbols = bytes(kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256))
    sample = [symbols.index(i) for i in range(len(kinds))]

    # Subset construction: a state is the set of graph states reached together.
    start = graph.closure(starts)
    numbers, order, table = {start: 0}, [start], []
    for states in order:
        row = []
        for byte in sample:
            reached = {to for s in states for members, to in graph.over[s] if byte in members}
            after = graph.closure(reached | (starts if anywhere else set()))
            if after not in numbers:
                numbers[after] = len(order)
                order.append(after)
            row.append(numbers[after])
        table.append(row)
    accepts = [tuple(sorted(ends[s] for s in states if s in ends)) for states in order]

    # Minimisation: split groups of states until all in a group move alike.
    groups, count = accepts, 0
    while True:
        seen: dict[tuple, int] = {}
        groups = [seen.setdefault((groups[i], *(groups[t] for t in row)), len(seen))
                  for i, row in enumerate(table)]
        if len(seen) == count:
            break
        count = len(seen)

    # Accepting states come last, so that one comparison finds them.
    members = {g: i for i, g in reversed(list(enumerate(groups)))}
    ranked = sorted(members, key=lambda g: (bool(accepts[members[g]]), g))
    place = {g: i * len(sample) for i, g in enumerate(ranked)}
    rows = [[place[groups[t]] for t in table[members[g]]] for g in ranked]
    dead = [place[g] for g, row in zip(ranked, rows, strict=True)
            if set(row) == {place[g]} and not accepts[members[g]]]
    return Automaton(
        symbols, len(sample), [t for row in rows for t in row], place[groups[0]],
        len(sample) * sum(not accepts[members[g]] for g in ranked),
        [accepts[members[g]] for g in ranked], dead[0] if dead else -1)
