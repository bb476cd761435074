"""A Patricia trie: a path-compressed radix tree over byte strings."""

from collections.abc import Callable, Iterator

# Estimated memory overhead of a node and its value, excluding the key bytes.
_NODE_BYTES = 640


class _Node:
    __slots__ = ("label", "children", "value")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, _Node] = {}
        self.value = None


class PatriciaTrie[Value]:
    """Maps byte strings to values. ``size`` is the estimated memory usage in bytes."""

    def __init__(self, value_factory: Callable[[], Value]):
        self._new_value = value_factory
        self._root = _Node(b"")
        self.size = 0

    def insert(self, key: bytes) -> Value:
        """Return the value for ``key``, creating it if the key is absent."""
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = _Node(key[depth:])
                self.size += len(child.label) + _NODE_BYTES
            elif not key.startswith(child.label, depth):
                child = self._split(
                    child, _common_prefix_length(child.label, key[depth:])
                )
            node.children[key[depth]] = child
            node, depth = child, depth + len(child.label)
        if node.value is None:
            node.value = self._new_value()
        return node.value

    def spill(self, keep: int | None = None) -> Iterator[tuple[bytes, Value]]:
        """Remove and yield entries one subtree at a time, except keys whose first byte is ``keep``."""
        for first_byte in sorted(self._root.children.keys() - {keep}):
            stack = [(b"", self._root.children.pop(first_byte))]
            while stack:
                prefix, node = stack.pop()
                key = prefix + node.label
                self.size -= len(node.label) + _NODE_BYTES
                stack.extend((key, child) for child in node.children.values())
                if node.value is not None:
                    yield key, node.value

    def _split(self, node: _Node, prefix_length: int) -> _Node:
        parent = _Node(node.label[:prefix_length])
        node.label = node.label[prefix_length:]
        parent.children[node.label[0]] = node
        self.size += _NODE_BYTES
        return parent


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (diff_bits.bit_length() + 7) // 8
