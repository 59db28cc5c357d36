"""Finding keys that occur more than once among billions, with little to shuffle.

Tasks send their keys as packed arrays to buckets of the key space.  A key that a
task holds many times goes out once, so no bucket grows with one frequent key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Entries a task gathers before it sends them.
ENTRIES = 1 << 21
#: A bucket for each shuffle partition, times this, evens out their sizes.
BUCKETS_PER_PARTITION = 4

#: What is known of an entry: its key was met before, it only travels on.
MET, PASSING = 1, 2
_FIELDS = {"keys": np.uint64, "owners": np.int64, "places": np.int32, "states": np.uint8, "answers": np.uint64}

Entries = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def bucket_count(spark: SparkSession) -> int:
    """Buckets into which keys are dealt."""
    return BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def _messages(keys: np.ndarray, owners: np.ndarray, places: np.ndarray, asks: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """One row a bucket.  Of a key held several times, the first asks and the later ones only travel on."""
    order = np.lexsort((~asks, keys))
    keys, owners, places, asks = keys[order], owners[order], places[order], asks[order]
    new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    alone = new & np.append(new[1:], True)[: len(keys)]
    state = (np.where(alone, 0, MET) + np.where(new, 0, PASSING)).astype(np.uint8)
    to = (keys % np.uint64(buckets)).astype(np.int64)
    # Later entries are known to be repeated, so any bucket will do.
    to = np.where(new, to, np.arange(len(keys)) % buckets)

    def parts(chosen: np.ndarray) -> list[np.ndarray]:
        order = chosen[np.argsort(to[chosen], kind="stable")]
        return np.split(order, np.searchsorted(to[order], np.arange(1, buckets)))

    asking, silent = parts(np.flatnonzero(asks)), parts(np.flatnonzero(new & ~asks))
    held = [i for i in range(buckets) if len(asking[i]) or len(silent[i])]
    column = lambda values, parts: pa.array([values[parts[i]].tobytes() for i in held], pa.binary())
    columns = [*(column(values, asking) for values in (keys, owners, places, state)), column(keys, silent)]
    yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), *columns], names=["bucket", *_FIELDS])


def repeated(df: DataFrame, entries: Callable[[pa.RecordBatch], Iterator[Entries]]) -> DataFrame:
    """(key, owner, place, first) of every asking entry whose key has another entry anywhere.

    ``entries`` turns a batch of ``df`` into arrays of keys (uint64), owners (int64),
    places (int32) and whether each asks (bool) or only answers others.  ``first``
    is true for at most one entry of a key, and for one if all its entries ask.
    """
    buckets = bucket_count(df.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in entries(batch):
                held.append(part)
                size += len(part[0])
                if size >= ENTRIES:
                    yield from _messages(*map(np.concatenate, zip(*held, strict=True)), buckets)
                    held, size = [], 0
        if size:
            yield from _messages(*map(np.concatenate, zip(*held, strict=True)), buckets)

    def meet(table: pa.Table) -> pa.Table:
        *columns, answers = [np.frombuffer(b"".join(table[name].to_pylist()), dtype=kind) for name, kind in _FIELDS.items()]
        passing = columns[3] & PASSING > 0
        asked = [column[~passing] for column in columns]
        order = np.argsort(asked[0], kind="stable")
        keys, owners, places, state = (column[order] for column in asked)
        new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
        alone = new & np.append(new[1:], True)[: len(keys)]
        keep = ~alone | (state & MET > 0) | np.isin(keys, answers)
        joined = lambda i, column: np.append(columns[i][passing], column[keep])
        first = np.append(np.zeros(passing.sum(), dtype=bool), new[keep])
        return pa.table({"key": joined(0, keys).view(np.int64), "owner": joined(1, owners), "place": joined(2, places), "first": first})

    sent = df.mapInArrow(send, "bucket int, " + ", ".join(f"{name} binary" for name in _FIELDS))
    return sent.groupBy("bucket").applyInArrow(meet, "key long, owner long, place int, first boolean")
