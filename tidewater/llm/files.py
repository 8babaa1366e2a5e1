"""Files that tasks write below the cluster's shared folder.

A task writes under a name of its own attempt and returns that name, so
the rows that Spark keeps name exactly the files of successful tasks; a
lost or repeated task leaves a file that nobody reads.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext

BATCH_ROWS = 4096


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a URI or a plain path."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def attempt_file(folder: str, suffix: str) -> tuple[fs.FileSystem, str]:
    """A new file name for this task attempt; makes the folder."""
    store, root = file_system(folder)
    store.create_dir(root, recursive=True)
    task = TaskContext.get()
    return store, f"{root}/part-{task.partitionId():05d}-{task.taskAttemptId()}{suffix}"


def batches(rows: Iterable[tuple], schema: pa.Schema, size: int = BATCH_ROWS) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), schema, strict=True)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)
