"""Executor-side file I/O using `pyarrow.fs`.

This module imports nothing from the package and is pickled by value with each task, so the library
does not need to be installed on executors.
"""

import hashlib
import io
import os
import posixpath
import sys
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
REQUESTS_IN_FLIGHT = 8

Batches = Iterator[pa.RecordBatch]

# Hadoop URI schemes that map to pyarrow's `s3` scheme.
_S3_SCHEMES = ("s3a", "s3n")


class Split(NamedTuple):
    """A line-aligned chunk of the object `key`, starting at byte `offset`."""

    key: str
    offset: int
    data: bytes


class ObjectStore:
    """Access to the files under a root path or URI, addressed by relative key."""

    def __init__(self, root: str):
        scheme, colon, rest = root.partition(":")
        if scheme == "file" and colon:
            self.files = fs.LocalFileSystem()
            base = "/" + rest.lstrip("/")
        elif colon and "/" not in scheme:
            uri = f"s3:{rest}" if scheme in _S3_SCHEMES else root
            self.files, base = fs.FileSystem.from_uri(uri)
        else:
            self.files, base = fs.LocalFileSystem(), root
        self.base = base.rstrip("/") + "/"
        self._made_folders: set[str] = set()

    @staticmethod
    def is_safe(key: str) -> bool:
        """Return whether `key` is a normalized relative path that stays within the root."""
        return "\0" not in key and not {"", ".", ".."} & set(key.split("/"))

    def path(self, key: str) -> str:
        """Return the full path of `key`."""
        if not self.is_safe(key):
            raise ValueError(f"the key {key!r} does not name a file under {self.base}")
        return self.base + key

    def key(self, entry: fs.FileInfo) -> str:
        """Return the key of a listed entry."""
        return entry.path[len(self.base) :]

    def starting_with(self, prefix: str) -> Iterable[fs.FileInfo]:
        """List the files and folders whose key starts with `prefix`, non-recursively.

        Local and mounted folders are listed lazily. Other stores must list the entire folder.
        """
        folder, _, name_prefix = (self.base + prefix).rpartition("/")
        if isinstance(self.files, fs.LocalFileSystem) and os.path.isdir(folder):
            return self._scan_mounted(folder, name_prefix)
        try:
            entries = self.files.get_file_info(
                fs.FileSelector(folder, allow_not_found=True)
            )
        except NotADirectoryError:
            return []
        if (
            not entries
            and self.files.get_file_info(self.base).type != fs.FileType.Directory
        ):
            raise FileNotFoundError(f"there is no archive at {self.base}")
        return [entry for entry in entries if self.key(entry).startswith(prefix)]

    def named(self, key: str) -> list[fs.FileInfo]:
        """Return a list containing the metadata for `key`, or an empty list for an unsafe key."""
        return [self.files.get_file_info(self.path(key))] if self.is_safe(key) else []

    def read_range(
        self, key: str, start: int, end: int | None, split_bytes: int
    ) -> Iterator[Split]:
        """Read the lines that begin in `[start, end)`, or up to EOF if `end` is None, as splits.

        The first split is read eagerly and the rest lazily. Split size stays bounded regardless of
        how much the object has grown.
        """
        end = (
            (self.files.get_file_info(self.path(key)).size or 0) if end is None else end
        )
        offsets = range(start, max(end, start + 1), split_bytes)
        splits = (
            self.read_split(key, offset, max(offset, min(offset + split_bytes, end)))
            for offset in offsets
        )
        return chain([next(splits)], splits)

    def read_split(self, key: str, start: int, end: int) -> Split:
        """Read the complete lines that begin in the byte range `[start, end)`."""
        with self.files.open_input_file(self.path(key)) as file:
            offset = max(start - 1, 0)
            file.seek(min(offset, file.size()))
            data = file.read(end - offset)
            if start:
                partial_line, _, data = data.partition(b"\n")
                offset += len(partial_line) + 1
            chunks = [data]
            while chunks[-1] and not chunks[-1].endswith(b"\n"):
                rest, line_feed, _ = file.read(BLOCK_BYTES).partition(b"\n")
                chunks.append(rest + line_feed)
        return Split(key, offset, b"".join(chunks))

    def read_blocks(self, key: str) -> Iterator[bytes]:
        """Yield a file's contents one block at a time."""
        with self.files.open_input_stream(self.path(key), compression=None) as file:
            while block := file.read(BLOCK_BYTES):
                yield block

    def write_draft(
        self, folder_key: str, blocks: Iterable[bytes]
    ) -> tuple[str, int, str]:
        """Write a uniquely named temporary file and return its key, size and MD5."""
        key = f"{folder_key}/{uuid.uuid4().hex}"
        with self.files.open_output_stream(
            self._prepared(key), compression=None
        ) as file:
            return key, *compute_size_and_md5(blocks, copy_to=file)

    def publish(self, temp_key: str, key: str) -> None:
        """Move a finished temporary file to its final key, so readers never see a partial write."""
        self.files.move(self.path(temp_key), self._prepared(key))

    def _scan_mounted(self, folder: str, name_prefix: str) -> Iterator[fs.FileInfo]:
        with os.scandir(folder) as children:
            paths = (
                child.path for child in children if child.name.startswith(name_prefix)
            )
            entries = map(self.files.get_file_info, paths)
            yield from (
                entry for entry in entries if entry.type != fs.FileType.NotFound
            )

    def _prepared(self, key: str) -> str:
        path = self.path(key)
        folder = posixpath.dirname(path)
        if folder not in self._made_folders:
            self.files.create_dir(folder)
            self._made_folders.add(folder)
        return path


def run_concurrent_requests(request_fn: Callable, batches: Batches) -> Iterator:
    """Yield `request_fn(**row)` for each row, using bounded concurrency to hide storage latency."""
    with ThreadPoolExecutor(REQUESTS_IN_FLIGHT) as pool:
        futures = deque()
        for batch in batches:
            for row in batch.to_pylist():
                futures.append(pool.submit(request_fn, **row))
                if len(futures) == REQUESTS_IN_FLIGHT:
                    yield futures.popleft().result()
        yield from (future.result() for future in futures)


def line_batches(splits: Iterable[Split]) -> Batches:
    """Yield Arrow batches of lines numbered by byte offset, replacing invalid UTF-8 with U+FFFD."""
    keys, offsets, lines, batch_bytes = [], [], [], 0
    for key, offset, data in splits:
        for line in io.BytesIO(data):
            keys.append(key)
            offsets.append(offset)
            lines.append(line.removesuffix(b"\n").decode(errors="replace"))
            offset += len(line)
            batch_bytes += len(key) + len(line)
            if batch_bytes >= BATCH_BYTES:
                yield pa.record_batch(
                    {"object_key": keys, "line_no": offsets, "line_text": lines}
                )
                keys, offsets, lines, batch_bytes = [], [], [], 0
    if keys:
        yield pa.record_batch(
            {"object_key": keys, "line_no": offsets, "line_text": lines}
        )


def compute_size_and_md5(
    blocks: Iterable[bytes], copy_to: pa.NativeFile | None = None
) -> tuple[int, str]:
    """Return the size and MD5 hex digest of `blocks`, optionally writing them to `copy_to`."""
    size = 0
    digest = hashlib.md5(usedforsecurity=False)
    for block in blocks:
        size += len(block)
        digest.update(block)
        if copy_to is not None:
            copy_to.write(block)
    return size, digest.hexdigest()
