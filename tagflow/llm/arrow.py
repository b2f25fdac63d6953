"""Columns computed from whole texts in Arrow batches, and vectorised word
hashing over an Arrow text buffer."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Texts are handled in runs of rows of about this many bytes, so a task's
# memory follows its longest text, not the number of rows in a batch.
RUN_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C55
_MASK = (1 << 64) - 1


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the offset where each begins
    (one more than there are texts). Null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[0] == at[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def runs_of_rows(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """The batch cut into slices of about RUN_BYTES of text, at least a row each."""
    _, at = text_buffer(batch.column(column))
    begin = 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(at, at[begin] + RUN_BYTES, "right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end


def with_text_columns(
    df: DataFrame,
    text_col: str,
    fields: T.StructType,
    open_task: Callable[[], Callable[[pa.Array], list[pa.Array]]],
    keep: list[str] | None = None,
) -> DataFrame:
    """`df` with the columns `fields` computed from the text column.

    `open_task` is called once per task and returns a function from an array of
    texts to one array per field. Columns in `keep` (all when None) stay; one
    whose name clashes with a new field is replaced by it.
    """
    kept = [c for c in (df.columns if keep is None else keep) if c not in fields.names]
    source = df.select(*[df[f"`{c}`"] for c in kept], df[f"`{text_col}`"].alias("__text"))
    schema = T.StructType([source.schema[i] for i in range(len(kept))] + list(fields))
    arrow = to_arrow_schema(T.StructType(list(fields)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = open_task()
        for batch in batches:
            for part in runs_of_rows(batch, len(kept)):
                made = compute(part.column(len(kept)))
                made = [a if a.type == f.type else a.cast(f.type) for a, f in zip(made, arrow, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *made], names=schema.names)

    return source.mapInArrow(run, schema)


def fold_table(separators: bytes, lower: bool = True) -> np.ndarray:
    """Byte map for `word_hashes`: separators become 0, other bytes stay, A-Z
    in lower case when asked for. Bytes of non-ASCII characters are never
    separators."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """The first n powers of the multiplier and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def word_hashes(data: np.ndarray, at: np.ndarray, fold: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, in order, and for each text the number of
    its first word (one more than there are texts).

    A word is a run of bytes that `fold` does not map to 0; it ends with its
    text. Equal folded words have equal hashes."""
    folded = fold[data]
    inside = folded != 0
    breaks = np.zeros(len(data) + 1, bool)
    breaks[at] = True
    begins = np.flatnonzero(inside & (breaks[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (breaks[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    hashes = np.empty(len(begins), np.uint64)
    k = 0
    while k < len(begins):
        # Some words at a time, so 8-byte values per text byte stay few.
        to = max(k + 1, int(np.searchsorted(ends, begins[k] + RUN_BYTES, "right")))
        low, high = begins[k], ends[to - 1]
        power, inverse = _power_tables(int(high - low))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(folded[low:high] * power[: high - low], out=sums[1:])
        b = begins[k:to] - low
        hashes[k:to] = (sums[ends[k:to] - low] - sums[b]) * inverse[b]
        k = to
    return mix(hashes), np.searchsorted(begins, at).astype(np.int64)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of `size` consecutive values, also across texts."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for j in range(size):
        out = out * np.uint64(_MULTIPLIER) + words[j : j + n]
    return mix(out)
