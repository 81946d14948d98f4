"""Binary files in the folder that all executors share, opened from inside tasks."""

from __future__ import annotations

from pyarrow import fs


def located(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path for a URI or an absolute path, as Spark writes them."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def make_folder(path: str) -> None:
    system, plain = located(path)
    system.create_dir(plain, recursive=True)
