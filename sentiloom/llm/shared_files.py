"""Files in the folder that all executors share, opened within tasks."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyarrow import fs


def shared_files(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder named by path or URI, and the folder's path there."""
    scheme = urlsplit(folder).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
