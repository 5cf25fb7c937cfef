"""Secret scans: all rules compiled into one automaton that reads each byte once.

A rule is a pattern for what leads to a secret and one for the secret itself. Patterns are parsed
into a nondeterministic automaton; subset construction makes one deterministic automaton per rule
that restarts itself after a match; these run side by side as one automaton, which is minimised into
arrays of transitions. A byte on which every state returns to the start, such as a line end, cuts texts
into lanes that are scanned abreast. Each match end that the scan reports is followed back by the
reversed rule to where the match begins.

Patterns know literals, ``[...]``, ``(a|b)``, ``?``, ``*``, ``+`` and ``{n,}`` over ASCII. A match must be able to go on
until it ends: once a rule has matched, every further byte either keeps it matched or ends it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_blocks import blocks, offsets


class Rule(NamedTuple):
    kind: str
    lead: str
    secret: str
    least: int  # characters of the secret
    any_case: bool = False  # of the letters in ``lead``


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", r"[A-Za-z0-9+/_.=\-]+", 6, True),
    Rule("access", "", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", "", r"[0-9a-f]{8,}", 24),
    Rule("github", "", r"gh[opsu]_[A-Za-z0-9]+", 40),
    Rule("slack", "", r"xox[abprs]-[A-Za-z0-9\-]+", 24),
    Rule("private_key", r"-----BEGIN\x20([A-Z]+\x20)*PRIVATE\x20KEY", r"-+", 5),
)


STATE_BITS = 24
STATES = (1 << STATE_BITS) - 1
FEW_LANES = 100


class _Nfa:
    """Thompson's construction. ``step[s]`` lists (set of bytes, next state), ``free[s]`` moves without a byte."""

    def __init__(self, pattern: str, any_case: bool = False, backwards: bool = False):
        self.step: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []
        self.text, self.at, self.any_case, self.backwards = pattern, 0, any_case, backwards
        self.start, self.end = self._either()

    def _state(self) -> int:
        self.step.append([])
        self.free.append([])
        return len(self.step) - 1

    def _either(self) -> tuple[int, int]:
        a, b = self._state(), self._state()
        while True:
            s, e = self._sequence()
            self.free[a].append(s)
            self.free[e].append(b)
            if self.text[self.at:self.at + 1] != "|":
                return a, b
            self.at += 1

    def _sequence(self) -> tuple[int, int]:
        a = b = self._state()
        while self.at < len(self.text) and self.text[self.at] not in "|)":
            s, e = self._repeated()
            if self.backwards:
                self.free[e].append(a)
                a = s
            else:
                self.free[b].append(s)
                b = e
        return a, b

    def _repeated(self) -> tuple[int, int]:
        begin = self.at
        s, e = self._atom()
        if count := re.compile(r"\{(\d+),\}").match(self.text, self.at):  # the atom again and again, the last with a plus
            for _ in range(int(count[1]) - 1):
                self.at = begin
                s2, e2 = self._atom()
                self.free[e].append(s2)
                last, e = s2, e2
            self.free[e].append(last if int(count[1]) > 1 else s)
            self.at = count.end()
            return s, e
        sign = self.text[self.at:self.at + 1]
        if sign and sign in "?*+":
            self.at += 1
            a, b = self._state(), self._state()
            self.free[a].append(s)
            self.free[e].append(b)
            if sign in "?*":
                self.free[a].append(b)
            if sign in "*+":
                self.free[e].append(s)
            return a, b
        return s, e

    def _atom(self) -> tuple[int, int]:
        if self.text[self.at] == "(":
            self.at += 1
            found = self._either()
            self.at += 1
            return found
        found = re.compile(r"\[(?:\\.|[^\]\\])+\]|\\x[0-9a-fA-F]{2}|\\.|.", re.S).match(self.text, self.at)
        self.at = found.end()
        flags = re.I | re.A if self.any_case else re.A
        chars = frozenset(b for b in range(128) if re.fullmatch(found[0], chr(b), flags))
        a, b = self._state(), self._state()
        self.step[a].append((chars, b))
        return a, b

    def closure(self, states: set[int]) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in found:
                    found.add(s)
                    todo.append(s)
        return frozenset(found)

    def read(self, states: frozenset[int], byte: int) -> frozenset[int]:
        return self.closure({t for s in states for chars, t in self.step[s] if byte in chars})


def _anchored(pattern: str, any_case: bool = False, backwards: bool = False) -> tuple[list[list[int]], list[bool]]:
    """Subset construction: transitions by state and byte (-1: none), and whether a state accepts."""
    nfa = _Nfa(pattern, any_case, backwards)
    names, table, accepts = {nfa.closure({nfa.start}): 0}, [], []
    for states in (todo := [nfa.closure({nfa.start})]):
        accepts.append(nfa.end in states)
        row = []
        for byte in range(256):
            after = nfa.read(states, byte)
            if after and after not in names:
                names[after] = len(names)
                todo.append(after)
            row.append(names[after] if after else -1)
        table.append(row)
    return table, accepts


def _searching(rule: Rule) -> tuple[list[list[int]], list[list[bool]]]:
    """The automaton that finds a rule anywhere, restarting at once after each match.

    Until something matches, all begun matches are followed; then only the matched one, to its end.
    Returns transitions, and for each state and byte whether a match ends before that byte.
    """
    both = _Nfa(rule.lead + rule.secret, rule.any_case)
    begin = both.closure({both.start})
    names, table, ends = {begin: 0}, [], []
    for states in (todo := [begin]):
        row, over = [], []
        matched = both.end in states
        for byte in range(256):
            after = both.read(states, byte)
            done = matched and not after
            if matched and after and both.end not in after:
                raise ValueError(f"{rule.kind}: a match can neither go on nor end")
            if not matched or done:
                after = both.read(begin, byte) | (after if not done else frozenset())
            if both.end in after and not (matched and not done):  # forget what began later
                after = _matched_only(both, after)
            elif both.end not in after:
                after = after | begin
            if after not in names:
                names[after] = len(names)
                todo.append(after)
            row.append(names[after])
            over.append(done)
        table.append(row)
        ends.append(over)
    return table, ends


def _matched_only(nfa: _Nfa, states: frozenset[int]) -> frozenset[int]:
    """The states from which, after one more byte at most, the match still holds."""
    kept = {s for s in states if s == nfa.end or any(nfa.end in nfa.closure({t}) for _, t in nfa.step[s])}
    return frozenset(kept)


def _minimised(table: np.ndarray, output: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merges states that no text tells apart, by refining a partition until it is stable."""
    block = np.unique(output, axis=0, return_inverse=True)[1].ravel()
    while True:
        finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == block.max():
            break
        block = finer
    order = np.full(block.max() + 1, -1)
    seen = 0
    for b in block:  # the start stays state 0
        if order[b] < 0:
            order[b], seen = seen, seen + 1
    block = order[block]
    first = np.unique(block, return_index=True)[1]
    return block[table[first]], output[first]


class Scanner:
    """All rules as one minimal automaton over classes of bytes."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        single = [tuple(map(np.array, _searching(r))) for r in rules]
        _, first, self.byte_class = np.unique(np.vstack([x for pair in single for x in pair]), axis=1, return_index=True, return_inverse=True)
        self.byte_class = self.byte_class.ravel()
        self.classes = len(first)  # bytes that no rule tells apart
        steps = [t[:, first].tolist() for t, _ in single]
        ends = [(e[:, first] << k).tolist() for k, (_, e) in enumerate(single)]
        states, table, output = {(0,) * len(rules): 0}, [], []
        for state in (todo := [(0,) * len(rules)]):
            row = []
            for after in zip(*[t[s] for t, s in zip(steps, state)]):
                if after not in states:
                    states[after] = len(states)
                    todo.append(after)
                row.append(states[after])
            table.append(row)
            output.append([sum(x) for x in zip(*[e[s] for e, s in zip(ends, state)])])
        table, output = _minimised(np.array(table), np.array(output))
        # where a move ends matches, their rules stand above the bits of the next state
        self.moves = (table * self.classes + (output << STATE_BITS)).ravel()
        self.moves_list = self.moves.tolist()
        self.resets = (table == 0).all(axis=0)[self.byte_class]
        self.back = [_anchored(r.lead + r.secret, r.any_case, backwards=True) for r in rules]
        self.lead = [_anchored(r.lead, r.any_case) for r in rules]

    def match_ends(self, raw: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int]]:
        """(position, rule) of each match end, for all texts at once; a lane begins after each reset byte."""
        if not len(raw):
            return
        starts = np.zeros(len(raw) + 1, bool)
        starts[at[:-1]] = True
        starts[1:] |= self.resets[raw]
        starts = np.flatnonzero(starts[:-1])
        lengths = np.diff(np.append(starts, len(raw)))
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        codes = self.byte_class[raw]
        state = np.zeros(len(starts), np.int32)
        found = []
        for step, active in enumerate(np.searchsorted(-lengths, -np.arange(lengths[0]), "left").tolist()):
            if active < FEW_LANES:
                break
            after = self.moves[state[:active] + codes[starts[:active] + step]]
            if after.max() > STATES:
                found += [(int(starts[i]) + step, int(after[i]) >> STATE_BITS) for i in np.flatnonzero(after > STATES)]
                after &= STATES
            state[:active] = after
        else:
            step, active = 0, 0
        moves = self.moves_list
        for i in range(active):  # few long lanes go faster one by one
            s, p = int(state[i]), int(starts[i]) + step
            for code in codes[p:starts[i] + lengths[i]].tolist():
                s = moves[s + code]
                if s > STATES:
                    found.append((p, s >> STATE_BITS))
                    s &= STATES
                p += 1
            state[i] = s
        after = self.moves[state + self.byte_class[10]]  # a lane's end ends its matches
        found += [(int(starts[i] + lengths[i]), int(after[i]) >> STATE_BITS) for i in np.flatnonzero(after > STATES)]
        for place, kinds in found:
            for k in range(len(self.rules)):
                if kinds >> k & 1:
                    yield place, k

    def spans(self, raw: np.ndarray, at: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(text, start, end, rule) in bytes, by rule and place; too short secrets are left out."""
        out, last = [], {}
        for end, k in sorted(set(self.match_ends(raw, at)), key=lambda x: (x[1], x[0])):
            text = int(np.searchsorted(at, end - 1, "right")) - 1
            floor = max(int(at[text]), last.get(k, 0))
            last[k] = end
            table, accepts = self.back[k]
            state, p, start = 0, end, end
            while p > floor and (state := table[state][raw[p - 1]]) >= 0:
                p -= 1
                if accepts[state]:
                    start = p
            table, accepts = self.lead[k]
            state, p, secret = 0, start, start
            while p < end and (state := table[state][raw[p]]) >= 0:
                p += 1
                if accepts[state]:
                    secret = p
            if end - secret >= self.rules[k].least:
                out.append((text, start, end, k))
        return out


@lru_cache(4)
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    """One scanner per worker process and set of rules."""
    return Scanner(rules)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Finds secrets in every text.

    Takes doc_id and text; other columns are ignored. Returns one row per input row: doc_id and ``secrets``, an array of
    (start, kind, end) in code points with an exclusive end, by start and then in the order of the rules.
    Matches of a rule are leftmost and don't overlap. A null or empty text has none.
    """
    schema = "doc_id long, secrets array<struct<start: long, kind: string, end: long>>"

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = scanner(rules)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))
        for block in blocks(batches):
            raw, at = offsets(block.column("text"))
            found: list[list] = [[] for _ in range(block.num_rows)]
            for text, start, end, k in scan.spans(raw, at):
                found[text].append((start, k, end))
            for i, spans in enumerate(found):
                if spans:
                    points = np.cumsum((raw[at[i]:at[i + 1]] & 0xC0) != 0x80)  # code points up to each byte
                    place = lambda p: int(points[p - at[i] - 1]) if p > at[i] else 0
                    found[i] = [{"start": place(s), "kind": rules[k].kind, "end": place(e)} for s, k, e in sorted(spans)]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(found, kind)], ["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(work, schema)
