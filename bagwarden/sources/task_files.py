"""Executor-side file access for file names that Spark's built-in file sources can't handle.

Those sources skip names that start with ``_`` or ``.``, expand ``*`` as a glob and fail on ``:``, and their
writers generate their own file names. Arrow's file systems treat every name literally.
"""

import codecs
import os
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs

from bagwarden.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_BYTES = 4 << 20

# Maximum lengths in bytes of Linux paths, HDFS paths and object storage keys.
_MAX_PATH_BYTES = {"local": 4095, "hdfs": 8000}
_MAX_KEY_BYTES = 1024


class TaskFolder:
    """File operations relative to a fully qualified root URI that is accessible to all executors."""

    def __init__(self, uri: str) -> None:
        self._is_mounted = uri.startswith("file:")
        if self._is_mounted:
            self._fs = fs.LocalFileSystem()
            self._root = "/" + uri.removeprefix("file:").lstrip("/")
        else:
            self._fs, self._root = fs.FileSystem.from_uri(
                uri.replace("s3a://", "s3://", 1)
            )

    @property
    def path_room(self) -> int:
        """The maximum relative path length, in bytes, that the file system allows under this root."""
        if self._fs.type_name in _MAX_PATH_BYTES:
            return _MAX_PATH_BYTES[self._fs.type_name] - len(f"{self._root}/".encode())
        return _MAX_KEY_BYTES - len(f"{self._root}/".partition("/")[2].encode())

    def create(self, path: str) -> pa.NativeFile:
        """Open a file for writing, creating parent directories as needed."""
        return self._fs.open_output_stream(self._with_parents(path), compression=None)

    def move(self, path: str, target: str) -> None:
        """Rename a file, overwriting ``target`` if it exists."""
        self._fs.move(f"{self._root}/{path}", self._with_parents(target))

    def info(self, path: str) -> fs.FileInfo:
        """Return a file's metadata, including its size and modification time."""
        return self._fs.get_file_info(f"{self._root}/{path}")

    def chunks(self, path: str, start: int = 0) -> Iterator[bytes]:
        """Yield a file's bytes from offset ``start``, in chunks of up to ``CHUNK_BYTES``."""
        with self._fs.open_input_file(f"{self._root}/{path}") as file:
            size = file.size()
            for offset in range(start, size, CHUNK_BYTES):
                yield file.read_at(min(CHUNK_BYTES, size - offset), offset)

    def lines(self, path: str) -> Iterator[list[bytes]]:
        """Yield batches of lines, split as Spark's text reader would. Compression is inferred from the file name."""
        with self._fs.open_input_stream(f"{self._root}/{path}") as file:
            buffer = file.read(CHUNK_BYTES).removeprefix(codecs.BOM_UTF8)
            while chunk := file.read(CHUNK_BYTES):
                end = buffer.rfind(b"\n") + 1
                yield buffer[:end].splitlines()
                buffer = buffer[end:] + chunk
            yield buffer.splitlines()

    def entries(self, directory: str) -> Iterator[str]:
        """Yield the paths in ``directory``, which must be ``""`` or end in a slash. Subdirectories end in a slash."""
        if self._is_mounted:
            # Unlike Arrow's listing, scandir is lazy and includes broken symlinks. Directory symlinks are followed
            # only at the top level, where they can't form a cycle; deeper ones are listed as files and fail on read.
            with os.scandir(f"{self._root}/{directory}") as dir_entries:
                for entry in dir_entries:
                    yield directory + entry.name + (
                        "/" if entry.is_dir(follow_symlinks=not directory) else ""
                    )
        else:
            for info in self._fs.get_file_info(
                fs.FileSelector(f"{self._root}/{directory}")
            ):
                yield directory + info.base_name + ("" if info.is_file else "/")

    def _with_parents(self, path: str) -> str:
        full_path = f"{self._root}/{path}"
        self._fs.create_dir(full_path.rpartition("/")[0])
        return full_path
