"""An adaptive radix tree over byte strings.

A node's children are found by their next byte. Its layout follows their number: up to 16 lie in a short sorted list, up to 48
behind an index of all bytes, more in a full table. Bytes that all keys below a node share are held once, in the node.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator


class Short:
    """Up to 16 children beside their sorted bytes."""

    __slots__ = ("bytes", "nodes")

    def __init__(self) -> None:
        self.bytes, self.nodes = bytearray(), []

    def get(self, byte: int) -> Node | None:
        at = self.bytes.find(byte)
        return self.nodes[at] if at >= 0 else None

    def put(self, byte: int, node: Node) -> Short | Indexed:
        at = bisect_left(self.bytes, byte)
        if at < len(self.bytes) and self.bytes[at] == byte:
            self.nodes[at] = node
        elif len(self.nodes) == 16:
            return Indexed(zip(self.bytes, self.nodes)).put(byte, node)
        else:
            self.bytes.insert(at, byte)
            self.nodes.insert(at, node)
        return self

    def __iter__(self) -> Iterator[Node]:
        return iter(self.nodes)


class Indexed:
    """Up to 48 children; a table of all bytes holds their places, counted from 1."""

    __slots__ = ("places", "nodes")

    def __init__(self, children: Iterable[tuple[int, Node]]) -> None:
        self.places, self.nodes = bytearray(256), []
        for byte, node in children:
            self.put(byte, node)

    def get(self, byte: int) -> Node | None:
        place = self.places[byte]
        return self.nodes[place - 1] if place else None

    def put(self, byte: int, node: Node) -> Indexed | Full:
        place = self.places[byte]
        if place:
            self.nodes[place - 1] = node
        elif len(self.nodes) == 48:
            full = Full()
            for b, p in enumerate(self.places):
                if p:
                    full.put(b, self.nodes[p - 1])
            return full.put(byte, node)
        else:
            self.nodes.append(node)
            self.places[byte] = len(self.nodes)
        return self

    def __iter__(self) -> Iterator[Node]:
        return (self.nodes[place - 1] for place in self.places if place)


class Full:
    """A child for every byte."""

    __slots__ = ("nodes",)

    def __init__(self) -> None:
        self.nodes: list[Node | None] = [None] * 256

    def get(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> Full:
        self.nodes[byte] = node
        return self

    def __iter__(self) -> Iterator[Node]:
        return (node for node in self.nodes if node is not None)


class Node:
    """``shared``: bytes from the parent to here; ``sample``: number of a key below; ``own``: of the key that ends here."""

    __slots__ = ("shared", "sample", "own", "children")

    def __init__(self, shared: bytes, sample: int, own: int | None) -> None:
        self.shared, self.sample, self.own = shared, sample, own
        self.children: Short | Indexed | Full = Short()


def _same(a: bytes, b: bytes) -> int:
    """Length of the common beginning."""
    least = min(len(a), len(b))
    if a[:least] == b[:least]:
        return least
    low, high = 0, least
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
    return low


def tree(keys: Iterable[bytes]) -> Node:
    """The root of the tree of ``keys``, which are numbered from 0 and all different."""
    root = Node(b"", 0, None)
    for number, key in enumerate(keys):
        node, at = root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                node.children = node.children.put(key[at], Node(key[at:], number, number))
                break
            same = _same(child.shared, key[at : at + len(child.shared)])
            if same < len(child.shared):
                upper = Node(child.shared[:same], child.sample, None)
                child.shared = child.shared[same:]
                upper.children = upper.children.put(child.shared[0], child)
                node.children = node.children.put(key[at], upper)
                child = upper
            node, at = child, at + same
        else:
            node.own = number
    return root
