"""Hashed word terms of texts, shared by the trained scorers."""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np

TERM = re.compile(r"[^\W_]+")


def text_terms(text: str) -> set[str]:
    """The distinct lower-case words of the whole text."""
    return set(TERM.findall(text.lower()))


def hashed_terms(text: str, buckets: int) -> np.ndarray:
    """Distinct term numbers below ``buckets``, ascending."""
    return np.unique(np.fromiter((crc32(term.encode()) % buckets for term in text_terms(text)), np.int64))


def flat_rows(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All rows' entries one after the other, and where each row begins."""
    sizes = np.array([len(row) for row in rows], np.int64)
    return (np.concatenate(rows) if rows else np.empty(0, np.int64)), np.cumsum(sizes) - sizes


def row_sums(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each row; rows may be empty."""
    total = np.concatenate((np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0)))
    return total[np.append(begins[1:], len(values))] - total[begins] if len(begins) else total[:0]
