"""An append-only Merkle tree that builds each leaf's witness (inclusion proof) incrementally."""

from __future__ import annotations

from dataclasses import dataclass, field
from hashlib import sha256

# One step per level, from leaf to root, holding the concatenated digests of the ``left`` and ``right`` siblings.
Witness = list[dict[str, str]]


@dataclass
class _Subtree:
    """A complete subtree whose parent is not yet hashed. The witnesses of all its leaves share the same ``step``."""

    digest: str
    witnesses: list[Witness]
    step: dict[str, str] = field(default_factory=dict)


class MerkleFrontier:
    """The right edge of a Merkle tree with ``height`` levels and up to ``arity`` children per node.

    Only the incomplete sibling group of each level is stored. When a subtree is added, its left siblings are recorded
    in the witnesses of its leaves. Each right sibling is appended to those witnesses once it is complete.
    """

    def __init__(self, arity: int, height: int):
        self._arity = arity
        self._runs: list[list[_Subtree]] = [[] for _ in range(height)]
        self._root: str | None = None

    def append(self, digest: str) -> Witness:
        """Add a leaf, or the root of an aligned block of leaves. The returned witness is complete after ``root`` is called."""
        if self._root is not None:
            raise ValueError("The tree is complete.")
        witness: Witness = []
        self._enter(0, _Subtree(digest, [witness]))
        return witness

    def root(self) -> str | None:
        """Hash any incomplete sibling groups and return the root digest, or None if the tree is empty."""
        for level in range(len(self._runs)):
            if self._runs[level]:
                self._close(level)
        return self._root

    def _enter(self, level: int, subtree: _Subtree) -> None:
        if level == len(self._runs):
            self._root = subtree.digest
            return
        siblings = self._runs[level]
        subtree.step.update(
            left="".join(sibling.digest for sibling in siblings), right=""
        )
        for witness in subtree.witnesses:
            witness.append(subtree.step)
        for sibling in siblings:
            sibling.step["right"] += subtree.digest
        siblings.append(subtree)
        if len(siblings) == self._arity:
            self._close(level)

    def _close(self, level: int) -> None:
        children, self._runs[level] = self._runs[level], []
        digest = sha256(
            "".join(child.digest for child in children).encode()
        ).hexdigest()
        self._enter(
            level + 1,
            _Subtree(
                digest, [witness for child in children for witness in child.witnesses]
            ),
        )
