"""Executor-side file operations for outputs whose file names are derived from the data.

Spark's writers choose their own file names and cannot append to a file, so these functions use
PyArrow file systems instead. Each is idempotent and processes a bounded amount of data at a time.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import cache
from itertools import chain, groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext

Batches = Iterator[pa.RecordBatch]

# A chunk is a run of consecutive lines of one output file, stored as a byte range of a spool file.
CHUNK_SCHEMA = pa.schema(
    [
        ("file_name", pa.string()),
        ("stored_name", pa.string()),
        ("first_sequence", pa.int64()),
        ("lines", pa.int64()),
        ("spool_folder", pa.string()),
        ("spool", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("old_bytes", pa.int64()),
    ]
)
FILE_STATS_SCHEMA = pa.schema(
    [
        ("file_name", pa.string()),
        ("line_count", pa.int64()),
        ("byte_count", pa.int64()),
        ("content_sha256", pa.string()),
    ]
)

_BLOCK_BYTES = 8 * 1024 * 1024


def is_mounted(qualified_path: str) -> bool:
    """Return whether a Hadoop path is on a mounted file system, which allows random-access writes."""
    return qualified_path.startswith("file:")


class StorageFolder:
    """A directory on shared storage, identified by a fully qualified Hadoop path."""

    def __init__(self, qualified_path: str) -> None:
        scheme, path = qualified_path.split(":", 1)
        self.is_mounted = is_mounted(qualified_path)
        if self.is_mounted:
            self._files = fs.LocalFileSystem()
            self._path = path
        else:
            uri = f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
            self._files, self._path = fs.FileSystem.from_uri(uri)

    def create(self, name: str) -> pa.NativeFile:
        """Open a new file for writing, creating the directory if needed."""
        self._files.create_dir(self._path)
        return self._files.open_output_stream(f"{self._path}/{name}", compression=None)

    def size(self, name: str) -> int:
        """Return the file size in bytes, or 0 if the file does not exist."""
        return self._files.get_file_info(f"{self._path}/{name}").size or 0

    def blocks(self, name: str, offset: int, length: int) -> Iterator[bytes]:
        """Yield a byte range of a file, one block at a time."""
        if length == 0:
            return
        with self._files.open_input_file(f"{self._path}/{name}") as file:
            end = offset + length
            if file.size() < end:
                raise OSError(
                    f"{self._path}/{name} is shorter than the {end} bytes expected"
                )
            for start in range(offset, end, _BLOCK_BYTES):
                yield file.read_at(min(_BLOCK_BYTES, end - start), start)

    def publish(self, name: str, blocks: Iterable[bytes]) -> None:
        """Write to a hidden temporary file and rename it to ``name`` once it is complete."""
        temp_name = f".unfinished-{uuid.uuid4().hex}"
        try:
            with self.create(temp_name) as file:
                file.writelines(blocks)
            self.reveal(temp_name, name)
        except OSError:
            with suppress(OSError):
                self._files.delete_file(f"{self._path}/{temp_name}")
            raise

    def reveal(self, temp_name: str, name: str) -> None:
        """Rename a temporary file to ``name``, or delete it if ``name`` has identical content."""
        size = self.size(temp_name)
        block_pairs = zip(self.blocks(temp_name, 0, size), self.blocks(name, 0, size))
        if (
            size
            and size == self.size(name)
            and all(new == existing for new, existing in block_pairs)
        ):
            self._files.delete_file(f"{self._path}/{temp_name}")
        else:
            self.move(temp_name, self, name)

    def extend(
        self, name: str, old_bytes: int, new_bytes: int, blocks: Iterable[bytes]
    ) -> None:
        """Append ``new_bytes`` bytes after the first ``old_bytes`` bytes of a file.

        An existing file is rewritten in full only if the file system does not support appends.
        """
        self.require_size(name, old_bytes, old_bytes + new_bytes)
        if old_bytes and self.is_mounted:
            self.write_at(name, old_bytes, blocks)
        elif old_bytes and (file := self._opened_for_appending(name)):
            with file:
                file.writelines(_skip_bytes(self.size(name) - old_bytes, blocks))
        else:
            self.publish(name, chain(self.blocks(name, 0, old_bytes), blocks))

    def _opened_for_appending(self, name: str) -> pa.NativeFile | None:
        try:
            return self._files.open_append_stream(
                f"{self._path}/{name}", compression=None
            )
        except NotImplementedError:
            return None

    def require_size(self, name: str, min_bytes: int, max_bytes: int) -> None:
        """Raise if the file size is outside the range expected before, during or after an append."""
        if not min_bytes <= self.size(name) <= max_bytes:
            raise OSError(f"{self._path}/{name} was changed by another writer")

    def write_at(self, name: str, position: int, blocks: Iterable[bytes]) -> None:
        """Write at a fixed offset in a file on a mounted file system. Retries are idempotent."""
        with open(
            os.open(f"{self._path}/{name}", os.O_WRONLY | os.O_CREAT, 0o666), "wb"
        ) as file:
            file.seek(position)
            file.writelines(blocks)

    def move(self, name: str, folder: StorageFolder, new_name: str) -> None:
        """Move a non-empty file within its file system. Does nothing if it was already moved."""
        if self.size(name):
            self._files.move(f"{self._path}/{name}", f"{folder._path}/{new_name}")


def _skip_bytes(count: int, blocks: Iterable[bytes]) -> Iterator[bytes]:
    for block in blocks:
        yield block[count:]
        count = max(0, count - len(block))


def spool_lines(batches: Batches, spool_path: str, append_to: str | None) -> Batches:
    """Write a task's sorted lines to one spool file and yield the metadata of its chunks.

    When appending, each chunk also records the current size of its destination file.
    """
    spool_name = uuid.uuid4().hex
    target_folder = StorageFolder(append_to) if append_to else None
    with StorageFolder(spool_path).create(spool_name) as file:
        for batch in batches:
            lines = batch["text"].to_numpy(zero_copy_only=False)
            bounds = [0, *pc.run_end_encode(batch["file_name"]).run_ends.to_pylist()]
            chunks = (
                batch.drop_columns("text")
                .take(pa.array(bounds[:-1], pa.int64()))
                .to_pylist()
            )
            for chunk, (start, end) in zip(chunks, pairwise(bounds), strict=True):
                chunk.update(
                    lines=end - start,
                    spool_folder=spool_path,
                    spool=spool_name,
                    offset=file.tell(),
                    length=file.write(b"".join(lines[start:end])),
                    old_bytes=(
                        target_folder.size(chunk["stored_name"])
                        if target_folder
                        else None
                    ),
                )
            yield pa.RecordBatch.from_pylist(chunks, CHUNK_SCHEMA)


def write_parts(batches: Batches, folder_path: str) -> Batches:
    """Write a task's sorted ``text`` values to one part file per ``subfolder``. Yields no rows."""

    def iter_subfolder_blocks() -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            lines = batch["text"].to_numpy(zero_copy_only=False)
            subfolders = pc.run_end_encode(batch["subfolder"])
            bounds = pairwise([0, *subfolders.run_ends.to_pylist()])
            for subfolder, (start, end) in zip(
                subfolders.values.to_pylist(), bounds, strict=True
            ):
                yield subfolder, b"".join(lines[start:end])

    part_name = f"part-{TaskContext.get().partitionId():05d}.txt"
    for subfolder, blocks in groupby(iter_subfolder_blocks(), itemgetter(0)):
        StorageFolder(f"{folder_path}/{subfolder}").publish(
            part_name, map(itemgetter(1), blocks)
        )
    yield from ()


def join_pieces(batches: Batches, folder_path: str) -> Batches:
    """Create or append to each file by concatenating its pre-sorted chunks. Yields no rows."""
    folder = StorageFolder(folder_path)
    file_key = itemgetter("stored_name", "old_bytes", "new_bytes")
    for (name, old_bytes, new_bytes), chunks in groupby(_pieces(batches), file_key):
        blocks = chain.from_iterable(chunk["blocks"] for chunk in chunks)
        if old_bytes is None:
            folder.publish(name, blocks)
        else:
            folder.extend(name, old_bytes, new_bytes, blocks)
    yield from ()


def place_pieces(batches: Batches, folder_path: str) -> Batches:
    """Write each chunk at its ``position`` in the temporary file ``target``. Yields no rows."""
    folder = StorageFolder(folder_path)
    for chunk in _pieces(batches):
        old_bytes = chunk["old_bytes"]
        if old_bytes is not None:
            folder.require_size(
                chunk["stored_name"], old_bytes, old_bytes + chunk["new_bytes"]
            )
        folder.write_at(chunk["target"], chunk["position"], chunk["blocks"])
    yield from ()


def reveal_files(batches: Batches, folder_path: str) -> Batches:
    """Commit each completed ``target`` file by renaming it to ``stored_name``. Yields no rows."""
    folder = StorageFolder(folder_path)
    for batch in batches:
        for row in batch.to_pylist():
            folder.reveal(row["target"], row["stored_name"])
    yield from ()


def move_files(batches: Batches, folder_path: str, destination: str) -> Batches:
    """Move each existing ``stored_name`` file to the ``destination`` directory. Yields no rows."""
    source_folder = StorageFolder(folder_path)
    target_folder = StorageFolder(destination)
    for batch in batches:
        for name in batch["stored_name"].to_pylist():
            source_folder.move(name, target_folder, name)
    yield from ()


def _pieces(batches: Batches) -> Iterator[dict]:
    """Yield each chunk with a ``blocks`` iterator that lazily reads its bytes."""
    open_folder = cache(StorageFolder)
    for batch in batches:
        for chunk in batch.to_pylist():
            spool_folder = open_folder(chunk["spool_folder"])
            blocks = spool_folder.blocks(
                chunk["spool"], chunk["offset"], chunk["length"]
            )
            yield {**chunk, "blocks": blocks}


def measure_files(batches: Batches, folder_path: str) -> Batches:
    """Scan each listed file and yield its record count, byte count and SHA-256 checksum."""
    folder = StorageFolder(folder_path)
    for batch in batches:
        file_stats = [
            {
                "file_name": row["file_name"],
                **_compute_file_stats(folder, row["stored_name"]),
            }
            for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(file_stats, FILE_STATS_SCHEMA)


def _compute_file_stats(folder: StorageFolder, name: str) -> dict[str, int | str]:
    size, digest, record_count, quote_count = folder.size(name), hashlib.sha256(), 0, 0
    for block in folder.blocks(name, 0, size):
        digest.update(block)
        segments = block.split(b'"')
        record_count += sum(
            unquoted.count(b"\n") for unquoted in segments[quote_count % 2 :: 2]
        )
        quote_count += len(segments) - 1
    return {
        "line_count": record_count,
        "byte_count": size,
        "content_sha256": digest.hexdigest(),
    }


def read_ranges(batches: Batches, folder_path: str) -> Batches:
    """Add a ``text`` column with the ``length`` bytes at ``position`` in file ``stored_name``."""
    folder = StorageFolder(folder_path)
    for batch in batches:
        for index, row in enumerate(batch.to_pylist()):
            text = b"".join(
                folder.blocks(row["stored_name"], row["position"], row["length"])
            )
            yield batch.slice(index, 1).append_column(
                "text", pa.array([text], pa.binary())
            )
