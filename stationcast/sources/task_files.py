"""Binary files that tasks write and read themselves, on any store that PyArrow can reach.

A task gives every file a new name and reports it in its output. Only files that a successful task
reported are ever listed, so a lost or speculative attempt can leave unused files but no wrong ones.
Import these functions by name: they then travel with a task, without this module's own imports.
"""

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark import TaskContext

from stationcast.tasks import register_module_by_value

register_module_by_value(__name__)

# Hadoop's names for stores that PyArrow knows by another.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def new_file_name(suffix: str) -> str:
    """A name that no other attempt of any task will use."""
    return f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"


def create_file(path: str) -> pa.NativeFile:
    """Open a new file for writing from start to end, making its folder as needed."""
    system, location = _resolve(path)
    system.create_dir(location.rpartition("/")[0])
    return system.open_output_stream(location, compression=None, buffer_size=2**20)


def open_random_access(path: str) -> pa.NativeFile:
    """Open a file for ``read_at(length, offset)``."""
    system, location = _resolve(path)
    return system.open_input_file(location)


def list_folder_entries(folder: str) -> Iterator[tuple[str, int | None]]:
    """The name and size of everything directly in a folder. A folder has no size."""
    system, location = _resolve(folder)
    return (
        (entry.base_name, entry.size)
        for entry in system.get_file_info(FileSelector(location))
    )


def _resolve(path: str) -> tuple[FileSystem, str]:
    if path.startswith("/"):
        return LocalFileSystem(), path
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )
