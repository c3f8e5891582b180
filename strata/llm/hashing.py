"""Vectorised hashing of text: words, word shingles and byte windows of many texts at once.

Texts are handled as UTF-8 bytes. A string's hash is a polynomial over random byte values modulo
2**64, read off running sums, so the hash of any span costs two lookups however long it is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

_RANDOM = np.random.default_rng(20240229)
BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
#: The white space that separates words: blank, tab, line feed, vertical tab, form feed, return.
SPACES = b" \t\n\x0b\x0c\r"
IS_SPACE = np.isin(np.arange(256), list(SPACES))


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of a hash over all 64."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which `spans` reads hashes; one longer than data."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUE[data] * powers(BASE, len(data)), out=out[1:])
    return out


def spans(running: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end), equal for equal bytes wherever they stand."""
    return mix((running[end] - running[start]) * powers(BASE_INVERSE, len(running))[start])


def chunks(ids: pd.Series, texts: pd.Series,
           size: int = 2_000_000) -> Iterator[tuple[list, list[bytes]]]:
    """Rows as (ids, UTF-8 texts) in groups of about `size` bytes; null texts are empty."""
    some, held, n = [], [], 0
    for i, t in zip(ids, texts):
        data = t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b""
        some.append(i)
        held.append(data)
        n += len(data)
        if n >= size:
            yield some, held
            some, held, n = [], [], 0
    if some:
        yield some, held


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """For each text its sorted distinct hashes of `words` consecutive words, A-Z lower-cased.

    A text with fewer words has the whole sequence as its only one, a text without words none.
    """
    data = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
    edge = np.cumsum([0] + [len(t) + 1 for t in texts])
    space = IS_SPACE[data]
    change = np.flatnonzero(np.diff(space, prepend=True))
    start, end = change[::2], change[1::2]
    word = spans(sums(data), start, end)
    first = np.searchsorted(start, edge)
    weight = powers(BASE, words)
    n = max(0, len(word) - words + 1)
    hashes = np.zeros(n, np.uint64)
    for k in range(words):
        hashes += word[k:k + n] * weight[k]
    hashes = mix(hashes)
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= words:
            out.append(np.unique(hashes[a:b - words + 1]))
        elif b > a:
            out.append(mix(np.array([np.sum(word[a:b] * weight[:b - a]) + np.uint64(b - a)],
                                    np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def pack(number: np.ndarray, buckets: int, **columns: np.ndarray) -> Iterable[dict]:
    """Entries as one row for each bucket (number modulo buckets), columns' values as bytes."""
    bucket = (number % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    held = {name: values[order] for name, values in columns.items()}
    for b in np.flatnonzero(np.diff(edges)):
        yield {"bucket": int(b)} | {k: v[edges[b]:edges[b + 1]].tobytes()
                                    for k, v in held.items()}


def unpack(frames: Iterable[pd.DataFrame], **types: str) -> dict[str, np.ndarray]:
    """The entries of packed rows, column by column."""
    parts: dict[str, list[bytes]] = {name: [] for name in types}
    for frame in frames:
        for name in types:
            parts[name].extend(frame[name])
    return {name: np.frombuffer(b"".join(parts[name]), kind) for name, kind in types.items()}
