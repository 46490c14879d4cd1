"""The cheapest edits that put the turns of a conversation in order, and of equal ones the first in the alphabet.

A conversation may begin with a system turn and then alternates between user and assistant, ending
with the assistant; it may also be empty. A turn is written as a letter that tells the initial of
its role and its fault, see ``turn_code``. An edit list is written as a string of ``K`` (keep), ``R`` (change the role),
``D`` (delete) and ``I`` (insert an empty turn).

The search goes over the turns once and holds the best edits for each state that the repaired turns can be
in. Edit lists that begin alike share their beginning as linked nodes. A node knows its ancestors at
distances 1, 2, 4, ..., so two lists are compared at the first edit in which they differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from os.path import commonprefix

#: Initials of the roles that have a place in a conversation; any other role comes after them.
INITIALS = "sua"
#: Faults of a turn that matter for its repair.
FINE, TRUNCATED, MUST_GO = range(3)

#: States of the repaired turns: nothing yet, after the system, a user and an assistant turn.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_FINAL = (_NOTHING, _ASSISTANT)
#: The state that a turn of user or assistant leads to, whichever may follow.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
#: The state after keeping a turn with the initial s, u or a.
_KEPT = {(_NOTHING, 0): _SYSTEM, (_NOTHING, 1): _USER, (_SYSTEM, 1): _USER, (_USER, 2): _ASSISTANT, (_ASSISTANT, 1): _USER}

#: Turns after which edits that all states share are written out.
_SETTLE = 1024
_BASE, _PRIME = 1_000_003, (1 << 61) - 1


@dataclass(frozen=True)
class Costs:
    """What edits cost; ``truncated`` is added for each truncated turn that stays."""

    keep: int = 0
    change_role: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(self.keep, self.change_role, self.delete, self.truncated) < 0 or self.insert < 1:
            raise ValueError("costs must not be negative, and an insertion must cost something")


class _Edit:
    """The last edit of a list, linked to those before it."""

    __slots__ = ("letter", "ups", "depth", "sum")

    def __init__(self, before: _Edit | None, letter: str):
        self.letter, self.ups = letter, []
        self.depth = self.sum = 0
        if before is not None:
            self.depth, self.sum = before.depth + 1, _sum(before, letter)
            up, k = before, 0
            while True:
                self.ups.append(up)
                if k >= len(up.ups):
                    break
                up, k = up.ups[k], k + 1

    def text(self) -> str:
        letters, node = [], self
        while node.ups:
            letters.append(node.letter)
            node = node.ups[0]
        return "".join(reversed(letters))


def _sum(before: _Edit, letter: str) -> int:
    """A rolling hash of an edit list."""
    return (before.sum * _BASE + ord(letter)) % _PRIME


def _shortened(node: _Edit, edits: int) -> _Edit:
    """The list without its last ``edits``."""
    while edits > 0:
        step = edits.bit_length() - 1
        node, edits = node.ups[step], edits - (1 << step)
    return node


def _earlier(a: _Edit, b: _Edit) -> bool:
    """Whether the list ``a`` comes before ``b`` in the alphabet. Equal lists are the same node."""
    x, y = _shortened(a, a.depth - b.depth), _shortened(b, b.depth - a.depth)
    if x is y:
        return a.depth < b.depth
    # Go up as far as the lists still differ; just above, they are the same node.
    for k in range(len(x.ups) - 1, -1, -1):
        if k < len(x.ups) and x.ups[k] is not y.ups[k]:
            x, y = x.ups[k], y.ups[k]
    return x.letter < y.letter


class _Step:
    """The best edits up to one turn, for each state."""

    def __init__(self):
        self.best: dict[int, tuple[int, _Edit]] = {}
        self.known: dict[int, list[_Edit]] = {}

    def node(self, before: _Edit, letter: str) -> _Edit:
        """The node of a list. Lists with equal hashes are compared, so that equal ones share a node.

        Equal lists deal with the same number of turns, so only those of this step are looked up.
        """
        alike = self.known.setdefault(_sum(before, letter), [])
        for node in alike:
            if node.letter == letter and node.ups[0] is before:
                return node
        alike.append(node := _Edit(before, letter))
        return node

    def offer(self, state: int, cost: int, before: _Edit, letter: str) -> bool:
        held = self.best.get(state)
        if held and held[0] < cost:
            return False
        node = self.node(before, letter)
        if held and held[0] == cost and (held[1] is node or not _earlier(node, held[1])):
            return False
        self.best[state] = cost, node
        return True

    def insert(self, costs: Costs) -> None:
        """Insert turns after the last one, as long as that makes a state cheaper."""
        waiting = list(self.best)
        while waiting:
            state = waiting.pop()
            cost, node = self.best[state]
            if self.offer(_NEXT[state], cost + costs.insert, node, "I"):
                waiting.append(_NEXT[state])


def turn_code(initial: int, fault: int) -> str:
    """The letter of a turn: ``initial`` is a place in ``INITIALS``, or 3 for any other."""
    return chr(ord("a") + 3 * initial + fault)


#: Codes of system turns.
_SYSTEM_CODES = {turn_code(0, fault) for fault in (FINE, TRUNCATED, MUST_GO)}


def _settled(best: dict[int, tuple[int, _Edit]]) -> tuple[str, dict[int, tuple[int, _Edit]]]:
    """The edits that all states begin with, and the states without them."""
    texts = {state: node.text() for state, (_, node) in best.items()}
    shared, root = commonprefix(list(texts.values())), _Edit(None, "")
    # Lists that go on alike keep sharing their nodes.
    nodes: dict[tuple[int, str], _Edit] = {}
    rest = {}
    for state, text in texts.items():
        node = root
        for letter in text[len(shared) :]:
            if (id(node), letter) not in nodes:
                nodes[id(node), letter] = _Edit(node, letter)
            node = nodes[id(node), letter]
        rest[state] = best[state][0], node
    return shared, rest


def cheapest_edits(codes: str, costs: Costs = Costs()) -> tuple[int, str]:
    """The least cost of repairing turns with these codes, and the edits."""
    # Edits between any two states: a state that costs more than this above another is never needed.
    slack = 2 * costs.insert + costs.delete
    step, written, wait = _Step(), [], _SETTLE
    step.best[_NOTHING] = 0, _Edit(None, "")
    step.insert(costs)
    for i, code in enumerate(codes):
        initial, fault = divmod(ord(code) - ord("a"), 3)
        least = min(cost for cost, _ in step.best.values())
        before, step = step.best, _Step()
        for state, (cost, node) in before.items():
            if cost > least + slack:
                continue
            step.offer(state, cost + costs.delete, node, "D")
            if fault != MUST_GO:
                cost += costs.truncated * (fault == TRUNCATED)
                if (kept := _KEPT.get((state, initial))) is not None:
                    step.offer(kept, cost + costs.keep, node, "K")
                step.offer(_NEXT[state], cost + costs.change_role, node, "R")
        step.insert(costs)
        wait -= 1
        if not wait:
            shared, step.best = _settled(step.best)
            written.append(shared)
            # Where little is shared yet, looking again soon would cost more than it frees.
            wait = max(_SETTLE, 2 * max(node.depth for _, node in step.best.values()))
    ends = [step.best[state] for state in _FINAL if state in step.best]
    cost, node = min(ends, key=lambda end: end[0])
    for other, list_ in ends:
        if other == cost and list_ is not node and _earlier(list_, node):
            node = list_
    return cost, "".join(written) + node.text()


@lru_cache(maxsize=1 << 14)
def short_edits(codes: str) -> tuple[int, str]:
    """``cheapest_edits`` for short conversations, many of which are alike."""
    return cheapest_edits(codes)


def out_of_order(codes: str) -> int:
    """The number of turns that may not follow the one before: only su, ua and au are right."""
    initials = [(ord(code) - ord("a")) // 3 for code in codes]
    return sum(pair not in ((0, 1), (1, 2), (2, 1)) for pair in zip(initials, initials[1:]))


def kept_turns(codes: str, audit: str) -> Iterator[tuple[int | None, str, str | None]]:
    """The turns after the edits: the old place, the edit and the new role, each null where there is none."""
    place, role = 0, "user"
    for edit in audit:
        at, place = (None, place) if edit == "I" else (place, place + 1)
        if edit == "D":
            continue
        if edit == "K" and codes[at] in _SYSTEM_CODES:
            yield at, edit, None
            continue
        yield at, edit, None if edit == "K" else role
        role = "assistant" if role == "user" else "user"
