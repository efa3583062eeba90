"""File access from inside tasks, through Arrow's file systems."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs, memory_map

from gaugeboard.session import runs_in_tasks

_LINE_END = re.compile(rb"\n|\r(?=[^\n])")
_SEARCH_BYTES = 1 << 14
_BUFFER_BYTES = 1 << 18


@runs_in_tasks
class TaskFiles:
    """The files below a folder, by their relative names."""

    def __init__(self, uri: str):
        scheme, _, rest = uri.partition(":")
        if scheme == "file":
            self.system = fs.LocalFileSystem()
            self.root = rest
        else:
            self.system, self.root = fs.FileSystem.from_uri(
                f"s3:{rest}" if scheme == "s3a" else uri
            )

    def entries(self, folder: str) -> tuple[list[str], dict[str, int]]:
        """Return a folder's subfolders, and its files with their sizes. The root is the empty name."""
        listing = self.system.get_file_info(
            fs.FileSelector(f"{self.root}/{folder}".rstrip("/"))
        )
        named = {entry.path.removeprefix(f"{self.root}/"): entry for entry in listing}
        subfolders = [
            name for name, entry in named.items() if entry.type == fs.FileType.Directory
        ]
        return subfolders, {
            name: entry.size for name, entry in named.items() if entry.is_file
        }

    def read_lines(self, name: str, size: int, start: int, end: int) -> bytes:
        """Return the whole lines that begin within a byte range, so that neighbouring ranges share none."""
        with self.open(name) as file:
            first = _find_next_line_start(file, size, start)
            last = _find_next_line_start(file, size, end)
            data = file.read_at(last - first, first)
        if len(data) < last - first:
            raise OSError(f"{name} became shorter while it was read")
        return data

    def open(self, name: str, mapped: bool = False) -> NativeFile:
        """Open a file for random access. With ``mapped``, one on a mounted file system is mapped into memory."""
        path = f"{self.root}/{name}"
        if mapped and isinstance(self.system, fs.LocalFileSystem):
            return memory_map(path)
        return self.system.open_input_file(path)

    @contextmanager
    def create(self, name: str) -> Iterator[NativeFile]:
        """Write a file beside the folder and move it in when complete, so a lost task leaves no half of one."""
        draft = f"{self.root}.drafts/{uuid.uuid4().hex}"
        target = f"{self.root}/{name}"
        for path in (draft, target):
            self.system.create_dir(posixpath.dirname(path))
        with self.system.open_output_stream(
            draft, compression=None, buffer_size=_BUFFER_BYTES
        ) as file:
            yield file
        self.system.move(draft, target)

    def write(self, name: str, pieces: Iterable[str]) -> None:
        """Create a UTF-8 text file."""
        with self.create(name) as file:
            for piece in pieces:
                file.write(piece.encode())


def _find_next_line_start(file: NativeFile, size: int, offset: int) -> int:
    if offset == 0 or offset >= size:
        return min(offset, size)
    for position in range(offset - 1, size, _SEARCH_BYTES):
        # The extra byte shows whether a final CR is followed by an LF.
        if line_end := _LINE_END.search(file.read_at(_SEARCH_BYTES + 1, position)):
            return min(position + line_end.end(), size)
    return size
