"""Small parts of the clip batches that Spark hands to Python functions.

A batch is bounded by the bytes that go in.  What comes out of a clip can be many times as large (samples at a higher rate, matrices over its
frames), so functions over clips hand their results back after every few of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

#: Clips whose results are held at once.
PART_CLIPS = 16


def in_parts(batches: Iterator[pd.Series | tuple[pd.Series, ...]], size: int = PART_CLIPS) -> Iterator[tuple[pd.Series, ...]]:
    """The columns of every batch, at most ``size`` rows at a time."""
    for batch in batches:
        columns = batch if isinstance(batch, tuple) else (batch,)
        for at in range(0, len(columns[0]), size):
            yield tuple(column.iloc[at : at + size] for column in columns)
