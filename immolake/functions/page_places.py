"""Where the texts of a page stand, named in every way that may hold for other pages too.

A place starts at the nearest element with a class and lists the tags from
there down to the text, some with their position among their siblings, and
optionally the heading above it: ``.box > div[2] > span`` or
``.box > div > p under "Equipment"``.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

from immolake.functions.html import Node, parse

UNSEEN = frozenset(("head", "script", "style", "template"))
HEADINGS = frozenset(("h2", "h3", "h4", "h5", "h6"))
# Texts more than this many elements below a class have no place of their own.
DEPTH = 6


def _names(node: Node, position: dict[int, int], heading: dict[int, str]) -> list[str]:
    steps: list[Node] = []
    while node.parent is not None and not node.classes():
        steps.append(node)
        if len(steps) > DEPTH:
            return []
        node = node.parent
    above = next((heading[id(s.parent)] for s in steps if id(s.parent) in heading), None)
    steps.reverse()
    places = []
    for count in range(min(len(steps), 2) + 1):
        for numbered in combinations(range(len(steps)), count):
            path = "".join(f" > {s.tag}[{position[id(s)]}]" if i in numbered else f" > {s.tag}" for i, s in enumerate(steps))
            places += [path] if above is None else [path, f'{path} under "{above}"']
    return [f".{c}{p}" for c in node.classes() or [""] for p in places]


def placed_texts(html: str) -> list[tuple[str, int, list[str]]]:
    """Each visible text in page order, with a number that texts of one parent element share, and its places."""
    root = parse(html)
    position: dict[int, int] = {}
    heading: dict[int, str] = {}
    found, stack = [], [root]
    while stack:
        node = stack.pop()
        children = [c for c in node.elements() if c.tag not in UNSEEN]
        for i, child in enumerate(node.elements(), 1):
            position[id(child)] = i
            if child.tag in HEADINGS:
                heading.setdefault(id(node), "".join(child.texts()).strip())
        texts = [t for t in node.direct_texts() if t.strip()]
        if texts:
            names = _names(node, position, heading)
            found += [(t, id(node.parent), names) for t in texts]
        stack += reversed(children)
    return found


def texts_by_place(texts: list[tuple[str, int, list[str]]]) -> dict[str, list[str]]:
    places = defaultdict(list)
    for text, _, names in texts:
        for name in names:
            places[name].append(text)
    return places


def agreement(found: list[str], known: list[str], single: bool) -> float:
    """How well the texts of a place fit a known value, from 0 to 1; -1 where there should be none."""
    if not known:
        return -1.0
    if single:
        return float(found[0] == known[0])
    common = sum((Counter(found) & Counter(known)).values())
    return 2 * common / (len(found) + len(known))
