"""Row callbacks and key-value hash upserts, run on the executors."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row


def callback_sink(df: DataFrame, handle: Callable[[Row], None]) -> None:
    """Pass every row to ``handle`` on the executors (batch frames)."""
    def consume(rows: Iterable[Row]) -> None:
        for r in rows:
            handle(r)
    df.foreachPartition(consume)


class FileHash:
    """A key-value hash kept as JSON files in a folder, one file per writer.

    A stand-in client with the ``hset`` call of a remote hash store; each
    task writes its own file, and ``read`` merges them, the last write of a
    field winning in (batch, task) order.
    """

    def __init__(self, folder: str, writer_id: str):
        os.makedirs(folder, exist_ok=True)
        self.path = os.path.join(folder, f"{writer_id}.json")
        self.fields: dict[str, str] = {}

    def hset(self, name: str, field: str, value: str) -> None:
        self.fields[f"{name}\x00{field}"] = value

    def close(self) -> None:
        with open(self.path, "w", encoding="utf-8") as fh:
            json.dump(self.fields, fh)

    @staticmethod
    def read(folder: str, name: str) -> dict[str, str]:
        merged: dict[str, str] = {}
        for fname in sorted(os.listdir(folder), key=lambda f: tuple(int(x) for x in f[:-5].split("-"))):
            with open(os.path.join(folder, fname), encoding="utf-8") as fh:
                for k, v in json.load(fh).items():
                    hash_name, field = k.split("\x00", 1)
                    if hash_name == name:
                        merged[field] = v
        return merged


def hash_upsert(name: str, client_factory: Callable[[int, int], object],
                field: str = "field", value: str = "value") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing (field, value) rows into hash ``name``.

    Values are absolute totals, so replaying a batch rewrites the same values.
    ``client_factory(batch_id, partition_id)`` builds a client on the executor.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        def write_partition(index: int, rows: Iterable[Row]):
            client = client_factory(batch_id, index)
            for r in rows:
                client.hset(name, r[field], r[value])
            client.close()
            return iter(())
        batch.select(field, value).rdd.mapPartitionsWithIndex(write_partition).count()
    return write_batch
