"""Words, shingle codes and Arrow helpers shared by the text operators.

A word is a maximal run of characters other than space and ``\\t\\n\\v\\f\\r``;
that is what ``bytes.split()`` yields on UTF-8 text.  Texts travel as UTF-8
bytes, so a null text is ``None`` and simply has no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)


def slices(batches: Iterable[pa.RecordBatch], rows: int = 512, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into short ones of about ``size`` bytes, so that a task's memory stays small."""
    for batch in batches:
        step = max(1, min(rows, batch.num_rows * size // max(1, batch.nbytes)))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes | None]:
    """The texts of a batch as UTF-8 bytes."""
    return batch.column(column).cast(pa.binary()).to_pylist()


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit codes so that every bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_codes(words: list[bytes]) -> np.ndarray:
    """One 64-bit code per word, the same on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """The code of each run of ``width`` consecutive words; none when there are fewer."""
    n = len(codes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for j in range(width):
        out = out * _STEP + codes[j:j + n]
    return mix(out)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, by doubling spans."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def groups_by_key(batches: Iterable[pa.RecordBatch], key: list[str]) -> Iterator[tuple[tuple, list[dict]]]:
    """Rows of each key from batches already sorted by it; a key may span batches."""
    current, rows = None, []
    for batch in slices(batches):
        names = batch.schema.names
        columns = [batch.column(name).to_pylist() for name in names]
        where = [names.index(name) for name in key]
        for row in zip(*columns):
            this = tuple(row[i] for i in where)
            if this != current:
                if rows:
                    yield current, rows
                current, rows = this, []
            rows.append(dict(zip(names, row)))
    if rows:
        yield current, rows
