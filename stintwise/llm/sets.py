"""Jaccard verification of candidate pairs whose sets come as sorted 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def reaches(overlap, size_a, size_b, min_percent: int):
    """Whether sets of these sizes with this overlap have a Jaccard index of ``min_percent`` or more."""
    return 100 * overlap >= min_percent * (size_a + size_b - overlap)


def packed_set(found: np.ndarray, width: int) -> bytes:
    """The upper ``width`` bytes of each of the sorted hashes."""
    return found.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpacked(data: bytes, width: int) -> np.ndarray:
    if width == 8:
        return np.frombuffer(data, "<u8")
    whole = np.zeros((len(data) // width, 8), np.uint8)
    whole[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return whole.view(">u8")[:, 0].astype(np.uint64)


def verified(pairs: DataFrame, min_percent: int, width: int = 8) -> DataFrame:
    """The pairs whose sets ``set_a`` and ``set_b`` reach the threshold, without the sets.

    Sets hold 8 bytes for each hash, or come from :func:`packed_set` with fewer.
    """
    schema = pairs.drop("set_a", "set_b").schema
    columns = schema.names

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            for i, (x, y) in enumerate(zip(batch["set_a"], batch["set_b"])):
                x, y = _unpacked(x, width), _unpacked(y, width)
                both = np.sort(np.concatenate((x, y)), kind="stable")
                keep[i] = reaches(int((both[1:] == both[:-1]).sum()), len(x), len(y), min_percent)
            yield batch.loc[keep, columns]

    return pairs.mapInPandas(check, schema)
