"""File-system access for code that runs inside Spark tasks (pyarrow).

Spark names files by URI (``file:/data/x.parquet``, ``hdfs://nn/x``,
``s3a://bucket/x``); pyarrow wants a file system and a path.  Only
tasks use these helpers, to read Parquet footers and to write
GeoParquet files; the driver never opens data files.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyarrow import fs as pafs

# Hadoop scheme names that pyarrow knows under another name.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


def resolve(uri: str) -> tuple[pafs.FileSystem, str]:
    """The pyarrow file system and in-system path of a Spark file URI."""
    parsed = urlparse(uri)
    scheme = parsed.scheme
    if scheme in ("", "file"):
        return pafs.LocalFileSystem(), parsed.path if scheme else uri
    scheme = _SCHEME_ALIASES.get(scheme, scheme)
    rest = uri.split(":", 1)[1]
    return pafs.FileSystem.from_uri(f"{scheme}:{rest}")


def as_uri(path: str) -> str:
    """A path as Spark prints it: local paths become ``file:`` URIs."""
    if "://" in path or path.startswith("file:"):
        return path
    return "file:" + path
