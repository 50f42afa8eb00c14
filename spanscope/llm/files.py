"""Files that tasks write and read in the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile
from pyarrow.fs import FileSystem


def split_uri(path: str) -> tuple[FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return FileSystem.from_uri(path)


@contextmanager
def committed(path: str) -> Iterator[NativeFile]:
    """Write a file under a temporary name and give it its own name once it is complete.

    A task that is repeated or runs twice at once puts the same content in the
    same place; one that dies leaves nothing under the final name.
    """
    system, target = split_uri(path)
    system.create_dir(target.rpartition("/")[0], recursive=True)
    temporary = f"{target}.{uuid.uuid4().hex}.tmp"
    with system.open_output_stream(temporary, compression=None) as out:
        yield out
    system.move(temporary, target)
