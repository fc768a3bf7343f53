"""A streaming source that follows growing text files in a folder.

Offsets are ``{file name: bytes seen}`` and live in the query checkpoint, so
a restarted query resumes each file where it stopped. Spark's driver only lists
files and their sizes; executors read the new byte ranges.

A line belongs to the micro-batch whose byte range contains its ending
``\\n``. A reader therefore starts at the line that crosses its range start
(looking back for the previous newline) and stops at the last newline in its
range. A half-written last line is held back until its newline arrives, and
no line is emitted twice. A file that shrinks fails the query.

With a byte budget, a batch takes at most so many new bytes and leaves the rest
to the next ones. Spark asks for the end of the next batch without saying where the
last one ended, so the reader notes what it has planned in a small file beside the
query's checkpoint. A stop between the plan and its batch makes the next batch
longer by one budget; nothing is skipped.
"""

from __future__ import annotations

import fnmatch
import json
import os
from collections.abc import Iterator

from pyspark.sql.datasource import (DataSource, DataSourceStreamReader, InputPartition)
from pyspark.sql.types import LongType, StringType, StructField, StructType

TAIL_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("byte_offset", LongType()),
    StructField("line", StringType()),
    StructField("value", StringType()),
    StructField("next_offset", LongType()),
])

#: New bytes of one file are split into ranges of this size, read in parallel.
RANGE_BYTES = 64 << 20
_LOOK_BACK = 1 << 16


class FileRange(InputPartition):
    """One byte range ``[start, end)`` of one file, read by one task."""

    def __init__(self, folder: str, name: str, start: int, end: int):
        self.folder, self.name, self.start, self.end = folder, name, start, end


def _line_start(fh, pos: int) -> int:
    """Offset just after the last newline before ``pos`` (0 if none)."""
    while pos > 0:
        lo = max(0, pos - _LOOK_BACK)
        fh.seek(lo)
        buf = fh.read(pos - lo)
        nl = buf.rfind(b"\n")
        if nl >= 0:
            return lo + nl + 1
        pos = lo
    return 0


def read_range(folder: str, name: str, start: int, end: int,
               skip_empty: bool = True) -> Iterator[tuple[str, int, str, str, int]]:
    """Lines of ``folder/name`` whose newline lies in ``[start, end)``."""
    with open(os.path.join(folder, name), "rb") as fh:
        first = _line_start(fh, start)
        fh.seek(first)
        data = fh.read(end - first)
    pos = 0
    while True:
        nl = data.find(b"\n", pos)
        if nl < 0:
            break
        raw = data[pos:nl]
        if raw.endswith(b"\r"):
            raw = raw[:-1]
        if raw or not skip_empty:
            line = raw.decode("utf-8", errors="replace")
            yield name, first + pos, line, f"{name}: {line}", first + nl + 1
        pos = nl + 1


def within_budget(read: dict[str, int], sizes: dict[str, int], budget: int) -> dict[str, int]:
    """How far to read each file so that at most ``budget`` new bytes are read.

    Every file with new bytes gets an even share; what one doesn't need goes to those with more.
    """
    new = {name: size - read.get(name, 0) for name, size in sizes.items()}
    ends = dict(read)
    for left, name in zip(range(len(new), 0, -1), sorted(new, key=lambda n: (new[n], n)), strict=True):
        share = min(new[name], -(-budget // left)) if new[name] > 0 else new[name]
        ends[name] = read.get(name, 0) + share
        budget -= max(share, 0)
    return ends


class TailFilesReader(DataSourceStreamReader):
    """Offsets are file sizes; partitions are the new byte ranges of each file."""

    def __init__(self, options: dict[str, str]):
        self.folder = options["path"]
        self.pattern = options.get("pattern", "*")
        self.max_bytes = int(options.get("max_bytes_per_batch", 0))
        self.plan_file = options.get("plan_file", "")
        if self.max_bytes and not self.plan_file:
            raise ValueError("a byte budget needs a plan_file")
        self.planned: dict[str, int] = {}
        if self.max_bytes and os.path.exists(self.plan_file):
            with open(self.plan_file, encoding="utf-8") as fh:
                self.planned = json.load(fh)

    def _sizes(self) -> dict[str, int]:
        out = {}
        for entry in os.scandir(self.folder):
            if entry.is_file() and fnmatch.fnmatch(entry.name, self.pattern) \
                    and not entry.name.startswith("."):
                out[entry.name] = entry.stat().st_size
        return out

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        sizes = self._sizes()
        if self.max_bytes:
            self.planned = within_budget(self.planned, sizes, self.max_bytes)
            with open(f"{self.plan_file}.new", "w", encoding="utf-8") as fh:
                json.dump(self.planned, fh)
            os.replace(f"{self.plan_file}.new", self.plan_file)
            return self.planned
        return sizes

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        parts: list[InputPartition] = []
        for name in sorted(end):
            lo, hi = int(start.get(name, 0)), int(end[name])
            if hi < lo:
                raise RuntimeError(f"{name} shrank from {lo} to {hi} bytes; files must only grow")
            for a in range(lo, hi, RANGE_BYTES):
                parts.append(FileRange(self.folder, name, a, min(hi, a + RANGE_BYTES)))
        return parts

    def read(self, partition: FileRange) -> Iterator[tuple]:
        yield from read_range(partition.folder, partition.name, partition.start, partition.end)

    def commit(self, end: dict) -> None:
        pass


class TailFilesSource(DataSource):
    """``spark.readStream.format("tail_files").option("path", folder).load()``."""

    @classmethod
    def name(cls) -> str:
        return "tail_files"

    def schema(self) -> StructType:
        return TAIL_SCHEMA

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return TailFilesReader(self.options)


def stream_tailed_files(spark, folder: str, pattern: str = "*", max_bytes_per_batch: int = 0,
                        plan_file: str = ""):
    """Stream the completed, non-empty lines of the files in ``folder``.

    ``max_bytes_per_batch`` bounds the new bytes of a batch. It needs a ``plan_file`` that belongs to
    the query's checkpoint, and a trigger that runs batch after batch (``jobs.run_available``):
    ``availableNow`` asks for one end only and would leave the rest.
    """
    spark.dataSource.register(TailFilesSource)
    return spark.readStream.format("tail_files").option("path", folder).option("pattern", pattern) \
        .option("max_bytes_per_batch", max_bytes_per_batch).option("plan_file", plan_file).load()
