"""Long texts passed to Python functions a piece at a time, so that what is made of them needs little memory."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20


def in_pieces(batches: Iterator[pa.Array], size: int = PIECE_BYTES) -> Iterator[list[str | None]]:
    """The texts of all batches in order, in lists of at most ``size`` bytes or of a single longer text."""
    for batch in batches:
        start = held = 0
        for i, length in enumerate(pc.fill_null(pc.binary_length(batch), 0).to_pylist()):
            if i > start and held + length > size:
                yield batch.slice(start, i - start).to_pylist()
                start, held = i, 0
            held += length
        if len(batch):
            yield batch.slice(start).to_pylist()
