"""Task-side file I/O on shared storage, for formats that Spark has no writer for.

Files are published atomically, under a name that ends in a content hash. A retried task therefore
cannot corrupt the output of another attempt. A manifest table that Spark commits afterwards lists
the files that belong to the result.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from xxhash import xxh64


def publish(
    directory_uri: str, stem: str, suffix: str, content: Iterable[bytes]
) -> str:
    """Write `content` to a content-addressed file in `directory_uri` and return the file name."""
    filesystem, path = _resolve_filesystem(directory_uri)
    filesystem.create_dir(path)
    temp_path = f"{path}/.{uuid4().hex}"
    checksum = xxh64()
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        for chunk in content:
            stream.write(chunk)
            checksum.update(chunk)
    filename = f"{stem}-{checksum.hexdigest()}{suffix}"
    filesystem.move(temp_path, f"{path}/{filename}")
    return filename


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for sequential or random-access reading."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Hadoop uses the s3a URI scheme for S3, while Arrow expects s3.
    return FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))
