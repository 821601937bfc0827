"""One deterministic automaton for many search patterns over bytes.

The patterns' syntax trees become one nondeterministic automaton.  Subset
construction makes it deterministic, partition refinement merges states that
behave alike, and the result is a flat transition array indexed by state and
byte class: a scan costs one look-up for each byte however many patterns
there are.
"""

from __future__ import annotations

from re import _parser  # the syntax trees of Python's own patterns

import numpy as np

_FOLD = 2  # re.IGNORECASE


class _Net:
    """A nondeterministic automaton: silent moves and moves on byte sets."""

    def __init__(self):
        self.silent: list[list[int]] = []
        self.moves: list[list[tuple[int, int]]] = []  # (set as a 256-bit number, next state)

    def state(self) -> int:
        self.silent.append([])
        self.moves.append([])
        return len(self.silent) - 1

    def add(self, tree, at: int, fold: bool = False) -> int:
        """Add a syntax tree from state ``at``; returns its last state."""
        for op, value in tree:
            kind = str(op)
            if kind in ("LITERAL", "IN"):
                end = self.state()
                self.moves[at].append((_byte_set([(op, value)] if kind == "LITERAL" else value, fold), end))
                at = end
            elif kind == "SUBPATTERN":
                at = self.add(value[3], at, fold or bool(value[1] & _FOLD))
            elif kind == "BRANCH":
                end = self.state()
                for branch in value[1]:
                    self.silent[self.add(branch, at, fold)].append(end)
                at = end
            elif kind == "MAX_REPEAT":
                low, high, body = value
                for _ in range(low):
                    at = self.add(body, at, fold)
                end = self.state()
                self.silent[at].append(end)
                if str(high) == "MAXREPEAT":
                    self.silent[self.add(body, end, fold)].append(end)
                else:
                    for _ in range(high - low):
                        at = self.add(body, at, fold)
                        self.silent[at].append(end)
                at = end
            else:
                raise ValueError(f"patterns may not hold {kind}")
        return at

    def reach(self, states) -> frozenset[int]:
        found, open_ = set(states), list(states)
        while open_:
            for s in self.silent[open_.pop()]:
                if s not in found:
                    found.add(s)
                    open_.append(s)
        return frozenset(found)

    def turned(self) -> _Net:
        """The same automaton read backwards."""
        back = _Net()
        for _ in self.silent:
            back.state()
        for s, (quiet, moves) in enumerate(zip(self.silent, self.moves, strict=True)):
            for t in quiet:
                back.silent[t].append(s)
            for bytes_, t in moves:
                back.moves[t].append((bytes_, s))
        return back


def _byte_set(items, fold: bool) -> int:
    found, negated = 0, False
    for op, value in items:
        kind = str(op)
        if kind == "NEGATE":
            negated = True
        elif kind == "LITERAL":
            found |= 1 << value
        elif kind == "RANGE":
            found |= (1 << value[1] + 1) - (1 << value[0])
        else:
            raise ValueError(f"byte sets may not hold {kind}")
    if fold:
        for lower in range(97, 123):
            pair = 1 << lower | 1 << lower - 32
            found |= pair if found & pair else 0
    return (1 << 256) - 1 & ~found if negated else found


class Scanner:
    """A deterministic automaton as arrays.

    ``next[state + byte_class]`` is the next state; states from ``accepting``
    on end a match, of the patterns in ``ends[state]`` (a bit for each).
    State 0 is where a scan starts.  ``dead`` can't lead to a match any more.
    """

    def __init__(self, net: _Net, starts: list[int], finals: list[int], search: bool):
        sets = {b for moves in net.moves for b, _ in moves}
        signature = {}
        classes = bytes(signature.setdefault(tuple(b >> byte & 1 for b in sets), len(signature))
                        for byte in range(256))
        samples = [classes.index(c) for c in range(len(signature))]

        def number_of(states) -> int:  # a set of states as the bits of a number
            return sum(1 << s for s in states)

        moves = [[(c, number_of(net.reach([t]))) for b, t in own for c, byte in enumerate(samples) if b >> byte & 1]
                 for own in net.moves]
        first = number_of(net.reach(starts))
        number, table, todo = {first: 0}, [], [first]
        for states in todo:
            row = [first if search else 0] * len(samples)
            while states:
                low = states & -states
                for c, new in moves[low.bit_length() - 1]:
                    row[c] |= new
                states ^= low
            for new in row:
                if new not in number:
                    number[new] = len(number)
                    todo.append(new)
            table.append([number[new] for new in row])
        table = np.array(table)
        ends = np.array([sum(1 << k for k, f in enumerate(finals) if states >> f & 1) for states in todo])

        part = np.unique(ends, return_inverse=True)[1]
        while True:  # split parts until all states of one move to the same parts
            new = np.unique(np.column_stack([part, part[table]]), axis=0, return_inverse=True)[1].ravel()
            if new.max() == part.max():
                break
            part = new
        kept = np.unique(part, return_index=True)[1]
        order = sorted(range(len(kept)), key=lambda p: (p != part[0], ends[kept[p]] > 0))
        place = np.empty(len(kept), int)
        place[order] = np.arange(len(kept))
        rows = kept[order]
        width = len(samples)
        self.classes, self.n_states = classes, len(kept)
        self.next = (place[part[table[rows]]] * width).ravel().tolist()
        self.ends = {i * width: int(e) for i, e in enumerate(ends[rows]) if e}
        self.accepting = min(self.ends)
        self.dead = next((i * width for i in range(len(rows)) if i * width not in self.ends
                          and set(self.next[i * width:(i + 1) * width]) == {i * width}), -1)


def compile_search(patterns: list[bytes]) -> tuple[Scanner, list[Scanner]]:
    """One scanner that finds where matches of any pattern end, and for each
    pattern one that reads backwards from an end to its start."""
    net, starts, finals, back = _Net(), [], [], []
    for pattern in patterns:
        tree = _parser.parse(pattern)
        starts.append(net.state())
        finals.append(net.add(tree, starts[-1]))
        own = _Net()
        last = own.add(tree, own.state())
        back.append(Scanner(own.turned(), [last], [0], search=False))
    return Scanner(net, starts, finals, search=True), back


def match_ends(scanner: Scanner, data: bytes) -> list[tuple[int, int]]:
    """(end, patterns) for every byte of ``data`` that ends a match."""
    step, accepting = scanner.next, scanner.accepting
    state, found = 0, []
    for at, byte in enumerate(data.translate(scanner.classes), 1):
        state = step[state + byte]
        if state >= accepting:
            found.append((at, scanner.ends[state]))
    return found


def match_start(back: Scanner, data: bytes, end: int, stop: int) -> int | None:
    """The leftmost start, not before ``stop``, of a match that ends at ``end``."""
    state, found = 0, None
    for at in range(end - 1, stop - 1, -1):
        state = back.next[state + back.classes[data[at]]]
        if state == back.dead:
            break
        if state >= back.accepting:
            found = at
    return found
