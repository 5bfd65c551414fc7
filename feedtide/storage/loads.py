"""Versioned storage for loads, with compaction to bound the number of active versions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import quote

from feedtide.storage.folders import Folder, Version, VersionStore

_SNAPSHOT = "snapshot"
_COMPACTED_FROM_PREFIX = "folded-from-"
_RETIRED_MARKER = "_retired"

WriteFn = Callable[[str], None]


@dataclass(frozen=True)
class CompactingLoadStore:
    """Stores loads as a base version plus at most ``fold_after`` deltas. ``fold`` compacts several versions into one.

    Compaction is size-tiered, so each row is rewritten a logarithmic number of times. Superseded versions stay in
    place for readers until the next compaction, then move to the ``_retired`` subdirectory. Files in ``_retired``
    may be deleted, but its directories must be kept because they record which loads have been added.
    """

    folder: Folder
    fold: Callable[[Sequence[Version]], WriteFn]
    fold_after: int = 16

    def live(self) -> list[Version]:
        """Return the active versions, oldest first. Together they contain all current data."""
        return _get_active_versions(self._versions.all())

    def replace(self, write_fn: WriteFn) -> None:
        """Replace all previous loads with a snapshot written by ``write_fn``."""
        self._supersede(_SNAPSHOT, write_fn, self._versions.all())

    def add(self, load_id: str, write_fn: WriteFn) -> bool:
        """Add a load atomically. Returns False without calling ``write_fn`` if it was already added."""
        label = f"load-{encode_load_id(load_id)}"
        versions = self._versions.all()
        if (
            any(version.label == label for version in versions)
            or (self.folder / _RETIRED_MARKER / label).exists()
        ):
            return False
        versions.append(self._versions.add(label, write_fn, versions))
        base, *deltas = _get_active_versions(versions)
        if len(deltas) < self.fold_after:
            return True
        sizes = [self._at(version).size() for version in deltas]
        if sum(sizes) >= self._at(base).size():
            self._supersede(_SNAPSHOT, self.fold([base, *deltas]), versions)
        elif len(deltas) > self.fold_after:
            start = len(deltas) - 2
            while start and sizes[start - 1] <= sum(sizes[start:]):
                start -= 1
            self._supersede(
                f"{_COMPACTED_FROM_PREFIX}{deltas[start].number}",
                self.fold(deltas[start:]),
                versions,
            )
        return True

    def _supersede(
        self, label: str, write_fn: WriteFn, versions: Sequence[Version]
    ) -> None:
        self._versions.add(label, write_fn, versions)
        for version in sorted(set(versions) - set(_get_active_versions(versions))):
            self._at(version).move_to(
                self.folder / _RETIRED_MARKER / version.label / str(version.number)
            )

    def _at(self, version: Version) -> Folder:
        return Folder(self.folder.spark, version.path)

    @property
    def _versions(self) -> VersionStore:
        return VersionStore(self.folder)


def encode_load_id(load_id: str) -> str:
    return quote(load_id, safe="")


def _get_active_versions(versions: Sequence[Version]) -> list[Version]:
    active: list[Version] = []
    for version in versions:
        if version.label == _SNAPSHOT:
            active = []
        elif version.label.startswith(_COMPACTED_FROM_PREFIX):
            active = [
                earlier
                for earlier in active
                if earlier.number
                < int(version.label.removeprefix(_COMPACTED_FROM_PREFIX))
            ]
        active.append(version)
    return active
