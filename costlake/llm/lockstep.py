"""Regular expressions compiled into one minimal automaton, and its runs over many places at once."""

from __future__ import annotations

from re import _constants as op
from re import _parser

import numpy as np

ANY = frozenset(range(256))


def _byte_set(items, fold: bool) -> frozenset[int]:
    found: set[int] = set()
    negate = False
    for kind, value in items:
        if kind is op.NEGATE:
            negate = True
        elif kind is op.LITERAL:
            found.add(value)
        elif kind is op.RANGE:
            found.update(range(value[0], value[1] + 1))
        else:
            raise ValueError(f"a rule may not use {kind}")
    if fold:
        found |= {b ^ 32 for b in found if chr(b).isascii() and chr(b).isalpha()}
    if max(found, default=0) > 127:
        raise ValueError("rules are ASCII")
    return ANY - found if negate else frozenset(found)


class _Network:
    """States with free moves and moves on byte sets."""

    def __init__(self):
        self.free: list[set[int]] = []
        self.moves: list[list[tuple[frozenset[int], int]]] = []

    def state(self) -> int:
        self.free.append(set())
        self.moves.append([])
        return len(self.free) - 1

    def add(self, parsed, at: int, fold: bool) -> int:
        """Continue from state ``at`` with a parsed expression; the state behind it."""
        for kind, value in parsed:
            if kind in (op.LITERAL, op.IN, op.ANY):
                after = self.state()
                items = [(kind, value)] if kind is op.LITERAL else [(op.NEGATE, None)] if kind is op.ANY else value
                self.moves[at].append((_byte_set(items, fold), after))
                at = after
            elif kind is op.SUBPATTERN:
                at = self.add(value[3], at, fold)
            elif kind is op.BRANCH:
                after = self.state()
                for choice in value[1]:
                    self.free[self.add(choice, at, fold)].add(after)
                at = after
            elif kind is op.MAX_REPEAT:
                least, most, body = value
                for _ in range(least):
                    at = self.add(body, at, fold)
                if most is op.MAXREPEAT:
                    loop = self.state()
                    self.free[at].add(loop)
                    self.free[self.add(body, loop, fold)].add(loop)
                    at = loop
                else:
                    after = self.state()
                    for _ in range(most - least):
                        self.free[at].add(after)
                        at = self.add(body, at, fold)
                    self.free[at].add(after)
                    at = after
            else:
                raise ValueError(f"a rule may not use {kind}")
        return at

    def closed(self, states) -> frozenset[int]:
        found, open_ = set(states), list(states)
        while open_:
            for s in self.free[open_.pop()] - found:
                found.add(s)
                open_.append(s)
        return frozenset(found)


class Automaton:
    """One deterministic automaton for several rules: after each byte, ``accepts`` of its state has bit k
    when a match of rule k ends there, wherever it began.

    Rules are pairs of a Python expression (literals, classes, groups, choices, greedy repeats) and whether
    letters match in either case.
    """

    def __init__(self, rules: list[tuple[str, bool]]):
        net = _Network()
        start = net.state()
        ends = []
        for text, fold in rules:
            first = net.state()
            net.free[start].add(first)
            ends.append(net.add(_parser.parse(text), first, fold))
        begin = net.closed([start])
        numbers, rows, accepts, todo = {begin: 0}, [], [], [begin]
        while todo:
            states = todo.pop(0)
            accepts.append(sum(1 << k for k, end in enumerate(ends) if end in states))
            row: list[set[int]] = [set() for _ in range(256)]
            for s in states:
                for chars, after in net.moves[s]:
                    for b in chars:
                        row[b].add(after)
            known: dict[frozenset[int], int] = {}
            line = []
            for targets in map(frozenset, row):
                if targets not in known:
                    after = net.closed(targets) | begin
                    if after not in numbers:
                        numbers[after] = len(numbers)
                        todo.append(after)
                    known[targets] = numbers[after]
                line.append(known[targets])
            rows.append(line)
        self.moves, self.accepts = _minimal(np.array(rows), np.array(accepts))

    def hits(self, data: np.ndarray, lanes: int = 4096, lead: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """Ends of matches in ``data``: positions of their last bytes, ascending, and the rules' bits.

        The bytes are cut into lanes that all advance together. A lane starts ``lead`` bytes early to find its
        state; where it still differs from the state its predecessor ends in, it runs again from that one.
        """
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        length = max(-(-len(data) // lanes), 4 * lead)
        count = -(-len(data) // length)
        table = np.zeros(count * length, np.uint8)
        table[:len(data)] = data
        columns = np.ascontiguousarray(table.reshape(count, length).T)
        state = np.zeros(count, np.int32)
        for t in range(length - lead, length):
            state[1:] = self.flat[(state[1:] << 8) | columns[t, :-1]]
        assumed, ends = state.copy(), np.zeros(count, np.int32)
        found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        run = np.arange(count)
        while len(run):
            state = assumed[run]
            steps, places, bits = [], [], []
            part = columns if len(run) == count else np.ascontiguousarray(columns[:, run])
            for t in range(length):
                state = self.flat[(state << 8) | part[t]]
                if state.max() >= self.first_accept:
                    at = np.flatnonzero(state >= self.first_accept)
                    steps.append(np.full(len(at), t))
                    places.append(run[at])
                    bits.append(self.accepts[state[at]])
            ends[run] = state
            if steps:
                lane, where, bit = np.concatenate(places), np.concatenate(steps), np.concatenate(bits)
                order = np.lexsort((where, lane))
                lane, where, bit = lane[order], where[order], bit[order]
                cuts = np.flatnonzero(np.diff(lane)) + 1
                groups = dict(zip(lane[np.concatenate(([0], cuts))].tolist(), zip(np.split(where, cuts), np.split(bit, cuts))))
            else:
                groups = {}
            for k in run.tolist():
                found[k] = groups.get(k)
            right = np.concatenate(([0], ends[:-1]))
            run = np.flatnonzero(assumed != right)
            assumed = right.astype(np.int32)
        kept = [(k * length + v[0], v[1]) for k, v in sorted(found.items()) if v is not None]
        if not kept:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        places, bits = np.concatenate([k[0] for k in kept]), np.concatenate([k[1] for k in kept])
        inside = places < len(data)
        return places[inside], bits[inside]

    @property
    def flat(self) -> np.ndarray:
        return self.moves.ravel()

    @property
    def first_accept(self) -> int:
        return int(np.argmax(self.accepts > 0)) if self.accepts.any() else len(self.accepts)


def _minimal(moves: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that no continuation tells apart. The start stays 0; accepting states come last."""
    _, block = np.unique(accepts, return_inverse=True)
    while True:
        _, finer = np.unique(np.column_stack([block, block[moves]]), axis=0, return_inverse=True)
        finer = finer.ravel()
        if finer.max() == block.max():
            break
        block = finer
    _, example = np.unique(block, return_index=True)
    order = np.lexsort((example, accepts[example] > 0))
    number = np.empty(len(order), np.int32)
    number[order] = np.arange(len(order))
    example = example[order]
    return number[block[moves[example]]].astype(np.int32), accepts[example]
