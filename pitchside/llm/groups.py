"""Reading whole groups from a sorted stream of Arrow batches inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no group is cut: each table holds the groups
    that have ended, and only the last group read waits for the next batch."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if keys[0] == keys[-1] and (not waiting or waiting[-1].column(key)[-1].as_py() == keys[0]):
            waiting.append(batch)
            continue
        cut = int(np.searchsorted(keys, keys[-1]))
        yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
        waiting = [batch.slice(cut)]
    if waiting:
        yield pa.Table.from_batches(waiting)
