"""The second phase of a commit: move a run's staged output (drafts) to the fixed paths that external tools read.

The moves are recorded in the run's manifest. A move is pending as long as its draft exists, so an interrupted
install can be resumed by a later run, and completing it is idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import TypedDict
from uuid import uuid4

from tillhouse.files import HadoopFileSystem

DRAFTS, SUPERSEDED = "drafts", "superseded"


class InstallSpec(TypedDict):
    """``draft`` replaces the target, or only matching partitions if ``merge`` is set. No draft clears the target."""

    draft: str | None
    merge: bool


def get_pending_moves(
    files: HadoopFileSystem, root: str, target: str, spec: InstallSpec
) -> list[tuple[str | None, str]]:
    """Return the pending moves as (draft, target) path pairs, both relative to ``root``."""
    draft = spec["draft"]
    if spec["merge"]:
        return [
            (f"{draft}/{name}", f"{target}/{name}")
            for name in files.names_in(f"{root}/{draft}")
            if "=" in name
        ]
    return [(draft, target)] if files.exists(f"{root}/{draft or target}") else []


def complete_installs(
    files: HadoopFileSystem,
    root: str,
    installs: Mapping[str, InstallSpec],
    run_number: int,
) -> None:
    """Apply all pending moves, archiving each target's previous contents under ``superseded``."""
    archive_dir = f"{root}/{SUPERSEDED}/{run_number:08d}-{uuid4().hex}"
    for install_path, spec in installs.items():
        for draft, target in get_pending_moves(files, root, install_path, spec):
            if files.exists(f"{root}/{target}"):
                files.move(f"{root}/{target}", f"{archive_dir}/{target}")
            if draft:
                files.move(f"{root}/{draft}", f"{root}/{target}")
