"""Small files that tasks write for themselves, on any file system that Arrow reaches.

A file appears under its name only when it is complete: it is written beside it and then moved.
"""

from __future__ import annotations

import sys
import uuid

from pyarrow import fs
from pyspark import cloudpickle

# Python code of this module runs inside tasks; ship it by value so workers need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FileStore:
    """Files below a folder, named by relative paths."""

    def __init__(self, root: str) -> None:
        # Hadoop's local paths, file:/x or file:///x, may hold characters that a URI may not.
        self.root = ("/" + root.removeprefix("file:").lstrip("/") if root.startswith("file:") else root).rstrip("/")

    def _at(self, name: str) -> tuple[fs.FileSystem, str]:
        system, path = fs.FileSystem.from_uri(self.root)
        return system, f"{path}/{name}"

    def read(self, name: str) -> bytes | None:
        """The file's content, or None if there is no such file."""
        system, path = self._at(name)
        if system.get_file_info(path).type != fs.FileType.File:
            return None
        with system.open_input_stream(path) as source:
            return source.read()

    def write(self, name: str, content: bytes) -> None:
        """Create or replace the file; readers see the old content or all of the new."""
        system, path = self._at(name)
        folder, _, last = path.rpartition("/")
        system.create_dir(folder, recursive=True)
        # Readers of the folder skip names with a leading underscore.
        unfinished = f"{folder}/_{uuid.uuid4().hex}-{last}"
        with system.open_output_stream(unfinished) as sink:
            sink.write(content)
        system.move(unfinished, path)

    def remove(self, name: str) -> None:
        """Delete a file that this run has written."""
        system, path = self._at(name)
        system.delete_file(path)
