"""Binary I/O on shared storage from within tasks, for formats that Spark cannot read or write natively."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path for a fully qualified Spark URI, which is not percent-encoded."""
    scheme, rest = location.split(":", 1)
    return fs.FileSystem.from_uri(
        f"{re.sub('^s3a$', 's3', scheme)}:{quote(rest, safe='/:@')}"
    )


def open_random_access(location: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(location)
    return file_system.open_input_file(path)


@contextmanager
def create_atomically(location: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename it on success, so failed or retried tasks never publish a partial file."""
    file_system, path = _resolve_filesystem(location)
    parent_dir, name = path.rsplit("/", 1)
    temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)
