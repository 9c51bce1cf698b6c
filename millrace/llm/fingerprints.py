"""Similarity digests of texts from their statistically improbable features.

A feature is a window of 16 bytes.  Windows are ranked by how far their entropy lies
from that of ordinary text; a window that is the rarest of enough neighbouring runs is
selected.  Selected features go into a chain of Bloom filters of 2048 bits, each with
up to 160 features, and two digests are compared by the overlap of their filters beyond
what chance gives.  Selection depends on a few dozen bytes around a window only, so an
edit changes the digest near the edit and nowhere else.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from millrace.llm.words import mix

WINDOW = 16            # bytes in a feature
RUN = 32               # neighbouring windows that compete, a power of two
VOTES = 8              # runs a window must win to be selected
TYPICAL_BITS = 3.15    # entropy of an ordinary window of prose
LEAST_BITS = 1.2       # below it windows are padding or rules, common to many texts
FILTER_BITS = 2048
FILTER_FEATURES = 160
BLOCK = 1 << 20        # bytes taken at a time, to bound memory on very long texts

_SCALE = 1 << 16
_COUNTS = np.arange(WINDOW + 1)
_CLOGC = np.round(_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * _SCALE).astype(np.int64)
_STEP = np.diff(_CLOGC)
_TYPICAL = round((np.log2(WINDOW) - TYPICAL_BITS) * WINDOW * _SCALE)
_MOST = round((np.log2(WINDOW) - LEAST_BITS) * WINDOW * _SCALE)
_WEIGHTS = mix(np.arange(1, WINDOW + 1, dtype=np.uint64)) | np.uint64(1)


def _rarity(data: np.ndarray) -> np.ndarray:
    """Distance of each window's entropy from the typical one, as an integer; 0 for padding."""
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, WINDOW):
        same = (data[lag:] == data[:-lag]).view(np.uint8)
        before[lag:] += same
        after[:-lag] += same
    # The sum of c * log(c) over a window's byte counts c, updated as bytes enter and leave.
    total = np.cumsum(_STEP[before])
    total[WINDOW:] -= np.cumsum(_STEP[after[:-WINDOW]])
    total = total[WINDOW - 1:]
    return np.where(total > _MOST, 0, np.abs(total - _TYPICAL))


def _features(data: np.ndarray) -> np.ndarray:
    """64-bit hashes of the selected windows, in text order."""
    if len(data) < WINDOW:
        data = np.concatenate([data, np.zeros(WINDOW - len(data), np.uint8)])
    rarity = _rarity(data)
    n = len(rarity)
    best = rarity << 20 | (BLOCK - 1 - np.arange(n))  # the leftmost wins a tie
    span = 1
    while span < min(RUN, n):
        step = min(span, min(RUN, n) - span)
        best = np.maximum(best[:-step], best[step:])
        span += step
    votes = np.bincount(BLOCK - 1 - (best & (BLOCK - 1)), minlength=n)
    chosen = np.flatnonzero(votes >= min(VOTES, len(best)))
    if not len(chosen):
        chosen = np.array([np.argmax(votes)])
    windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[chosen]
    return mix((windows.astype(np.uint64) * _WEIGHTS).sum(axis=1, dtype=np.uint64))


def digest(text: str | None) -> str:
    """The digest of a text: its filters in Base64; empty for a null or empty text."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    if not len(data):
        return ""
    features = np.concatenate([_features(data[a:a + BLOCK - 1]) for a in range(0, len(data), BLOCK - 1)])
    features = features[np.sort(np.unique(features, return_index=True)[1])]
    filters = np.zeros((-(-len(features) // FILTER_FEATURES), FILTER_BITS), bool)
    row = np.arange(len(features)) // FILTER_FEATURES
    for part in range(5):
        filters[row, (features >> np.uint64(11 * part)) & np.uint64(FILTER_BITS - 1)] = True
    return base64.b64encode(np.packbits(filters)).decode()


def overlap(a: str | None, b: str | None) -> float:
    """Likeness of two digests, 0 to 1: each filter of the shorter chain against its best match.

    Equal digests have likeness 1, also those of empty texts; an empty text is unlike any other.
    """
    if (a or "") == (b or ""):
        return 1.0
    if not a or not b:
        return 0.0
    x, y = (np.unpackbits(np.frombuffer(base64.b64decode(s), np.uint8)).reshape(-1, FILTER_BITS).astype(np.float32)
            for s in sorted((a, b), key=lambda s: (len(s), s)))
    size_x, size_y = x.sum(1)[:, None], y.sum(1)[None, :]
    most = np.minimum(size_x, size_y)
    chance = size_x * size_y / FILTER_BITS
    chance = np.minimum(chance + 2 * np.sqrt(chance), most - 1)  # leaves out what chance often reaches
    best = np.clip((x @ y.T - chance) / (most - chance), 0, 1).max(axis=1)
    return float(np.average(best, weights=size_x[:, 0]))


@F.pandas_udf(StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    """Column form of ``digest``."""
    return text.map(digest, na_action=None)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Column form of ``overlap``."""
    return pd.Series([overlap(x, y) for x, y in zip(a, b, strict=True)], dtype=float)
