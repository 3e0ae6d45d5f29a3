"""Merkle tree blocks: aligned subtrees with digests stored in van Emde Boas layout (Prokop, 1999).

Each subtree is split at half its height. The top half is stored first, followed by the bottom subtrees, all laid out
recursively. The layout is cache-oblivious: a leaf-to-root path touches few cache lines or pages, whatever their
size. No pointers are stored, because a node's offset is computed from its depth and index.
"""

from binascii import hexlify
from dataclasses import dataclass
from hashlib import sha256

import numpy as np

DIGEST_DTYPE = np.dtype("V32")
HEX_DIGITS = 64


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Return the array offsets of the given nodes at ``depth`` in a complete binary tree with ``levels`` levels."""
    offset = np.zeros_like(index)
    while levels > 1:
        top_levels = levels // 2
        if depth < top_levels:
            levels = top_levels
            continue
        levels = levels - top_levels
        depth = depth - top_levels
        subtree, index = np.divmod(index, 1 << depth)
        offset += (1 << top_levels) - 1 + subtree * ((1 << levels) - 1)
    return offset


@dataclass(frozen=True)
class Block:
    """A subtree with ``width`` leaves and ``height`` internal levels. Slots right of the last leaf are zero-filled."""

    nodes: np.ndarray
    height: int
    width: int

    @classmethod
    def build(cls, leaves: np.ndarray, height: int) -> "Block":
        """Build a block bottom-up. Each parent is the SHA-256 of its hex-encoded children, even if it has only one."""
        block = cls(np.zeros((2 << height) - 1, DIGEST_DTYPE), height, len(leaves))
        block.nodes[block._slots(0)] = leaves
        for level in range(height):
            children_hex = hexlify(block.nodes[block._slots(level)].tobytes())
            pairs = (
                children_hex[i : i + 2 * HEX_DIGITS]
                for i in range(0, len(children_hex), 2 * HEX_DIGITS)
            )
            block.nodes[block._slots(level + 1)] = [
                sha256(pair).digest() for pair in pairs
            ]
        return block

    @property
    def root(self) -> bytes:
        return self.nodes[0].tobytes()

    def at(self, level: int, index: np.ndarray) -> np.ndarray:
        """Return the digests at the given indices on ``level``. Leaves are on level 0."""
        return self.nodes[address(self.height + 1, self.height - level, index)]

    def siblings(
        self, leaf_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return, per leaf and level, the sibling's digest, whether it exists and whether it is the left child."""
        levels = np.arange(self.height)
        sibling_indices = (leaf_indices[:, None] >> levels) ^ 1
        digests = np.empty(sibling_indices.shape, DIGEST_DTYPE)
        for level in range(self.height):
            digests[:, level] = self.at(level, sibling_indices[:, level])
        return digests, sibling_indices << levels < self.width, sibling_indices % 2 == 0

    def _slots(self, level: int) -> np.ndarray:
        return address(
            self.height + 1,
            self.height - level,
            np.arange(((self.width - 1) >> level) + 1),
        )
