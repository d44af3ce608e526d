"""Atomic commits of data files together with the writer's progress metadata.

    <table>/<generation>/base/
    <table>/<generation>/changes/version=<n>/

Spark cannot overwrite files that the same job reads, and an overwrite that fails halfway loses the table. Each
write therefore goes to a draft folder and is committed with a single rename. Interrupted jobs are safe to rerun.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from tillhouse.sources.files import Folder

type Marks = Mapping[str, int | str]

_PROGRESS_FILE = "_progress.json"


@dataclass(frozen=True)
class Progress:
    """Commit metadata for a table. `marks` holds the offsets consumed from its inputs."""

    generation: int = 0
    base_version: int = 0
    version: int = 0
    marks: Marks = field(default_factory=dict)

    def folder(self, version: int) -> str:
        return f"{self.generation}/{'base' if version == self.base_version else f'changes/version={version}'}"

    def with_new_base(self, version: int, offsets: Marks) -> "Progress":
        return Progress(self.generation + 1, version, version, offsets)

    def with_changes(self, offsets: Marks) -> "Progress":
        return Progress(
            self.generation,
            self.base_version,
            self.version + 1,
            {**self.marks, **offsets},
        )


class Publisher:
    """Commits new versions to a table's folder. Supports one writer at a time."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._last_seen = Progress()
        # For each generation this publisher started, its last commit before any other writer committed.
        self._written_alone: dict[int, Progress] = {}

    @contextmanager
    def draft(self) -> Iterator[Folder]:
        """Yield a temporary output folder. Any uncommitted files are deleted on exit."""
        name = f"_drafts/{uuid.uuid4().hex}"
        try:
            yield self._folder.subfolder(name)
        finally:
            self._folder.discard(name)

    def publish(self, draft: Folder, progress: Progress) -> None:
        draft.create_json(_PROGRESS_FILE, asdict(progress))
        draft.move("", f"{self._folder.path}/{progress.folder(progress.version)}")
        last_commit = self._written_alone.get(progress.generation)
        if progress.version == (
            last_commit.version + 1 if last_commit else max(progress.base_version, 1)
        ):
            self._written_alone[progress.generation] = progress

    def release_superseded(self) -> list[str]:
        """Delete old generations written only by this publisher, and return stale paths left by other writers."""
        current = self.latest().generation
        for generation, last_commit in list(self._written_alone.items()):
            if generation < current and not self._folder.exists(
                last_commit.folder(last_commit.version + 1)
            ):
                self._folder.discard(str(generation))
                del self._written_alone[generation]
        superseded = sorted(
            int(name)
            for name in self._folder.names()
            if name.isdecimal() and int(name) < current
        )
        drafts = [
            f"_drafts/{name}" for name in self._folder.subfolder("_drafts").names()
        ]
        return [f"{self._folder.path}/{name}" for name in (*superseded, *drafts)]

    def latest(self) -> Progress:
        progress = self._last_seen
        newer = (
            int(name)
            for name in self._folder.names()
            if name.isdecimal() and int(name) > progress.generation
        )
        if generation := max(
            (number for number in newer if self._folder.exists(f"{number}/base")),
            default=0,
        ):
            progress = self.progress_in(f"{generation}/base")
        version = progress.version
        while self._folder.exists(progress.folder(version + 1)):
            version += 1
        if version > progress.version:
            progress = self.progress_in(progress.folder(version))
        self._last_seen = progress
        return progress

    def size(self, generation: int) -> int:
        return self._folder.size(str(generation))

    def progress_in(self, folder: str) -> Progress:
        return Progress(**self._folder.read_json(f"{folder}/{_PROGRESS_FILE}"))
