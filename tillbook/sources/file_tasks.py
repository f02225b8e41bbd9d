"""File writing helpers that run inside Spark tasks. All of them stream data in constant memory.

This module is shipped to the executors with the tasks, so it imports nothing else from the package.
"""

import hashlib
import os
import shutil
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from functools import partial
from itertools import pairwise
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

MAX_WRITE_ATTEMPTS = 3

_COPY_BUFFER_BYTES = 8 * 1024 * 1024
_SPOOL_BYTES = 32 * 1024 * 1024
_SPOOL_CODEC = "zstd"
_INITIAL_BACKOFF_SECONDS = 0.2

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class FileTree:
    """Access to the files under a root URI, on any file system that Arrow supports."""

    def __init__(self, root: str):
        scheme, _, location = root.partition(":")
        if scheme == "file":
            self._files = fs.LocalFileSystem()
            self._root = "/" + location.lstrip("/")
        else:
            uri = urlsplit(root)._replace(scheme=_ARROW_SCHEMES.get(scheme, scheme))
            self._files, self._root = fs.FileSystem.from_uri(uri.geturl())
        self._has_folders = self._files.type_name in ("local", "hdfs")

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's non-hidden entries, or an empty list if it doesn't exist."""
        entries = self._files.get_file_info(
            fs.FileSelector(f"{self._root}/{folder}", allow_not_found=True)
        )
        return sorted(
            entry.base_name
            for entry in entries
            if not entry.base_name.startswith((".", "_"))
        )

    def open(self, path: str) -> pa.NativeFile:
        return self._files.open_input_file(f"{self._root}/{path}")

    def read(self, path: str, offset: int, length: int) -> Iterator[bytes]:
        with self.open(path) as source:
            if source.size() < offset + length:
                raise OSError(f"{path} is shorter than expected")
            for start in range(offset, offset + length, _COPY_BUFFER_BYTES):
                yield source.read_at(
                    min(_COPY_BUFFER_BYTES, offset + length - start), start
                )

    @contextmanager
    def create(self, path: str) -> Iterator[pa.NativeFile]:
        """Open an output stream to a temporary file that is moved to ``path`` on success."""
        with self._draft(path) as temp_path, self._files.open_output_stream(
            temp_path, compression=None
        ) as stream:
            yield stream

    def copy_from(self, source_tree: "FileTree", source: str, path: str) -> None:
        """Copy a file, using a native copy within the same file system so that no data passes through the task.

        On a mounted volume the copy is a hard link where possible, which takes no extra space. This is safe because
        files are always replaced, never modified in place, so updating one path doesn't affect the other.
        """
        if self._files.type_name == source_tree._files.type_name == "local":
            with suppress(OSError):
                return self._link(f"{source_tree._root}/{source}", path)
        if self._files.equals(source_tree._files):
            with self._draft(path) as temp_path:
                self._files.copy_file(f"{source_tree._root}/{source}", temp_path)
        else:
            with source_tree.open(source) as source_file, self.create(path) as stream:
                shutil.copyfileobj(source_file, stream, _COPY_BUFFER_BYTES)

    def _link(self, source_path: str, path: str) -> None:
        with self._draft(path) as temp_path:
            os.link(source_path, temp_path)
        # Renaming a hard link onto another link to the same file, as a retried task does, leaves both in place.
        with suppress(FileNotFoundError):
            os.unlink(temp_path)

    @contextmanager
    def _draft(self, path: str) -> Iterator[str]:
        target = f"{self._root}/{path}"
        folder = target.rpartition("/")[0]
        temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
        if self._has_folders:
            self._files.create_dir(folder)
        try:
            yield temp_path
            self._files.move(temp_path, target)
        except BaseException:
            with suppress(FileNotFoundError):
                self._files.delete_file(temp_path)
            raise


def spool_lines(
    batches: Iterator[pa.RecordBatch], spool_dir: str
) -> Iterator[pa.RecordBatch]:
    """Write a task's ``line`` values to one spool file and yield the byte ranges for each ``file_key``.

    Each range is compressed independently: ``length`` is its raw size and ``packed_length`` its compressed size.
    """
    spool_name = uuid.uuid4().hex
    offset = 0
    codec = pa.Codec(_SPOOL_CODEC)
    with FileTree(spool_dir).create(spool_name) as spool:
        for unsorted in _coalesce_batches(batches):
            # Arrow's sort is stable, so each file's lines stay in order.
            batch = unsorted.sort_by("file_key")
            lines = batch["line"].cast(pa.large_binary())
            line_offsets = np.frombuffer(
                lines.buffers()[1], np.int64, len(lines) + 1, 8 * lines.offset
            )
            data = lines.buffers()[2]

            runs = pc.run_end_encode(batch["file_key"])
            run_bounds = np.concatenate([[0], runs.run_ends.to_numpy()])
            sizes = [
                spool.write(codec.compress(data[start:end]))
                for start, end in pairwise(line_offsets[run_bounds])
            ]
            spool_offsets = offset + np.cumsum([0, *sizes])
            offset = spool_offsets[-1]
            yield pa.record_batch(
                {
                    "file_key": runs.values,
                    "part": batch["part"].take(run_bounds[:-1]),
                    "offset": spool_offsets[:-1],
                    "length": np.diff(line_offsets[run_bounds]),
                    "packed_length": sizes,
                    "source": pa.repeat(spool_name, len(runs.values)),
                    "lines": np.diff(run_bounds),
                }
            )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches, so that even the largest file consists of few byte ranges."""
    buffered, size = [], 0
    for batch in batches:
        buffered.append(batch)
        size += batch.nbytes
        if size >= _SPOOL_BYTES:
            yield pa.concat_batches(buffered)
            buffered, size = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def assemble_files(
    batches: Iterator[pa.RecordBatch], source_dir: str, target_dir: str
) -> Iterator[pa.RecordBatch]:
    """Write each row's content to its ``target``, and record the result in the ``written`` column."""
    source_tree = FileTree(source_dir)
    target_tree = FileTree(target_dir)
    codec = pa.Codec(_SPOOL_CODEC)

    def write(
        target: str, file_bytes: bytes, pieces: list[dict] | None, copy_of: str | None
    ) -> dict:
        if copy_of:
            target_tree.copy_from(source_tree, copy_of, target)
            return {"error": None}
        digest = hashlib.sha256(file_bytes)
        with target_tree.create(target) as stream:
            size = stream.write(file_bytes)
            for piece in pieces or []:
                compressed = b"".join(
                    source_tree.read(
                        piece["source"], piece["offset"], piece["packed_length"]
                    )
                )
                block = codec.decompress(compressed, piece["length"])
                digest.update(block)
                size += stream.write(block)
        return {"size_bytes": size, "checksum": digest.hexdigest()}

    result_type = pa.struct(
        {"size_bytes": pa.int64(), "checksum": pa.string(), "error": pa.string()}
    )
    for batch in batches:
        file_specs = batch.select(["target", "file_bytes", "pieces", "copy_of"])
        results = [
            spec["target"] and _with_retries(partial(write, **spec))
            for spec in file_specs.to_pylist()
        ]
        yield batch.drop_columns(file_specs.column_names).append_column(
            "written", pa.array(results, result_type)
        )


def _with_retries(write: Callable[[], dict]) -> dict:
    for attempt in range(MAX_WRITE_ATTEMPTS):
        time.sleep(attempt * _INITIAL_BACKOFF_SECONDS)
        try:
            return write()
        except (OSError, pa.ArrowInvalid) as error:
            last_error = str(error)
    return {"error": last_error}
