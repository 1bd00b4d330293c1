"""Units of work inside a task whose rows arrive sorted."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each ``unit`` together, from batches that are sorted by it."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table]).combine_chunks()
        unit = held["unit"].to_numpy()
        cuts = np.flatnonzero(np.diff(unit)) + 1
        for a, b in zip([0, *cuts[:-1]], cuts, strict=False):
            yield held.slice(a, b - a)
        held = held.slice(cuts[-1]) if len(cuts) else held
    if held is not None and len(held):
        yield held
