"""Files read and written inside tasks, on any file system that pyarrow knows."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path there."""
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), path
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri({"s3a": "s3", "s3n": "s3"}.get(scheme, scheme) + ":" + rest)


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """A stream whose file appears under ``path`` only when complete.

    Until then it has a name that Spark's readers skip, so a repeated task
    replaces its own file and a lost one leaves nothing that is read.
    """
    system, at = file_system(path)
    folder, name = os.path.split(at)
    hidden = f"{folder}/_{uuid.uuid4().hex}-{name}"
    system.create_dir(folder, recursive=True)
    with system.open_output_stream(hidden) as stream:
        yield stream
    system.move(hidden, at)
