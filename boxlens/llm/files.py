"""Binary files in shared storage, written and read in parts by tasks."""

from __future__ import annotations

import uuid

from pyarrow import fs


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that ``uri`` names, and the path in it; plain paths are local."""
    scheme, colon, path = uri.partition(":")
    if not colon:
        return fs.LocalFileSystem(), uri
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(uri)


class Ranges:
    """Reads byte ranges, keeping the last file open."""

    def __init__(self, folder: str):
        self._files, self._folder = filesystem(folder)
        self._name, self._open = None, None

    def read(self, name: str, offset: int, length: int) -> bytes:
        if name != self._name:
            self.close()
            self._name, self._open = name, self._files.open_input_file(f"{self._folder}/{name}")
        return self._open.read_at(length, offset)

    def close(self) -> None:
        if self._open:
            self._open.close()
            self._name = self._open = None


def write_whole(folder: str, name: str, blocks) -> int:
    """Write ``blocks`` of bytes as one file that appears only when complete; return its size."""
    files, path = filesystem(folder)
    files.create_dir(path, recursive=True)
    part, size = f"{path}/.{name}-{uuid.uuid4().hex}", 0
    with files.open_output_stream(part) as out:
        for block in blocks:
            out.write(block)
            size += len(block)
    files.move(part, f"{path}/{name}")
    return size
