"""Binary files that tasks write into and read from the shared folder."""

from __future__ import annotations

import uuid

from pyarrow import fs


def _located(path: str) -> tuple[fs.FileSystem, str]:
    # Spark gives local folders as file:/x, which pyarrow only knows as file:///x.
    return fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and path[6] != "/" else path)


def create(folder: str, suffix: str) -> tuple[str, object]:
    """A new file of a name of its own in ``folder``, and a stream to write it.

    A task that runs twice writes two files. Readers go by the names in a
    table that Spark commits, so they see those of one run only.
    """
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, local = _located(path)
    system.create_dir(local.rpartition("/")[0], recursive=True)
    return path, system.open_output_stream(local, compression=None)


def open_file(path: str):
    """A file for reading at any position."""
    system, local = _located(path)
    return system.open_input_file(local)
