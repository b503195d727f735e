"""Embedding near-dedup: an exact metric range join of all vectors by cosine.

On the unit sphere, cosine and distance order pairs alike, so the join looks for pairs within a
radius. A few pivots partition the vectors: each vector lives in the cell of its nearest pivot,
and by the triangle inequality it visits every later cell that may hold a vector within the
radius. Cells join independently. A cell is cut into chunks and each task compares two of them,
so a cell that holds most vectors is spread over many tasks of bounded size.

A task returns the number of links of each vector and one link to the smallest vector of its
local component, never the pairs, so a group of thousands of copies costs thousands of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.llm.components import connected_components
from stintwise.llm.tables import read_table, written
from stintwise.llm.vectors import matrix, usable

MIN_COSINE = 0.9
PIVOTS = 8
CHUNK_ROWS = 4096

_LINKED = "vec_id long, n_links long, linked_id long"


def _unit(rows: np.ndarray) -> np.ndarray:
    largest = np.abs(rows).max(1, initial=0.0)[:, None]
    rows = rows / np.where(largest > 0, largest, 1)
    norms = np.sqrt((rows * rows).sum(1))[:, None]
    return rows / np.where(norms > 0, norms, 1)


def _cells_of(units: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Row and cell of every stay; a vector's first cell is its home, later ones are visits."""
    distance = np.sqrt(np.maximum(0, (units**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * units @ pivots.T))
    home = distance.argmin(1)
    near = distance - distance.min(1)[:, None] <= 2 * radius + 1e-6
    return np.nonzero((near & (np.arange(len(pivots)) > home[:, None])) | (np.arange(len(pivots)) == home[:, None]))


def _local_roots(links: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest id of its component."""
    roots, left = ids.copy(), links.any(1)
    for first in np.argsort(ids, kind="stable"):
        if not left[first]:
            continue
        inside = np.zeros(len(ids), bool)
        front = np.array([first])
        while len(front):
            inside[front] = True
            front = np.flatnonzero(links[front].any(0) & ~inside)
        roots[inside], left[inside] = ids[first], False
    return roots


def _linked(group: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links between the cell's residents of one chunk and all stays of another."""
    residents, others = group[group["resident"]], group[~group["resident"]]
    if not len(residents) or not len(others):
        return pd.DataFrame({"vec_id": [], "n_links": [], "linked_id": []}, dtype=np.int64)
    units = matrix(group["unit"])
    a, b = units[group["resident"].to_numpy()], units[~group["resident"].to_numpy()]
    a_ids, b_ids = residents["vec_id"].to_numpy(), others["vec_id"].to_numpy()
    links = np.concatenate([a[i : i + 512] @ b.T >= min_cosine for i in range(0, len(a), 512)])
    links &= a_ids[:, None] != b_ids
    visits = ~others["at_home"].to_numpy()
    rows, cols = np.flatnonzero(links.any(1)), np.flatnonzero(links.any(0))
    ids = np.unique(np.concatenate((a_ids[rows], b_ids[cols])))
    square = np.zeros((len(ids), len(ids)), bool)
    own, other = np.searchsorted(ids, a_ids[rows]), np.searchsorted(ids, b_ids[cols])
    square[np.ix_(own, other)] |= links[np.ix_(rows, cols)]
    square |= square.T
    counts = np.zeros(len(ids), np.int64)
    np.add.at(counts, own, links[rows].sum(1))
    np.add.at(counts, other, links[:, cols].sum(0) * visits[cols])
    return pd.DataFrame({"vec_id": ids, "n_links": counts, "linked_id": _local_roots(square, ids)})


def near_duplicate_vectors(embeddings: DataFrame, min_cosine: float = MIN_COSINE, pivots: int = PIVOTS) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every vector.

    Two vectors link when the cosine of their double-precision components is at least
    ``min_cosine``. Vectors that are null, empty, zero or hold null or non-finite components link
    with nothing; a shorter vector is continued with zeros. ``component_id`` is the smallest id
    reachable by links and ``kept`` marks it. Rows that repeat an id count as one vector with
    the components of the first of them. A vector without an id is returned with no links and no
    component. Other columns are not read.
    """
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    valid = (
        rows.where(F.col("vec_id").isNotNull() & usable("embedding") & F.exists("embedding", lambda x: x != 0))
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    first = matrix(valid.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).toPandas()["embedding"])
    if not len(first):
        return rows.select(
            "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept")
        )
    centres, radius = _unit(first), float(np.sqrt(2 - 2 * min_cosine))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                units = _unit(matrix(batch["embedding"]))
                width = max(units.shape[1], centres.shape[1])
                padded = np.pad(units, ((0, 0), (0, width - units.shape[1])))
                row, cell = _cells_of(padded, np.pad(centres, ((0, 0), (0, width - centres.shape[1]))), radius)
                home = np.concatenate(([True], row[1:] != row[:-1]))
                yield pd.DataFrame(
                    {"vec_id": batch["vec_id"].to_numpy()[row], "cell": cell, "at_home": home, "unit": list(units[row])}
                )

    stays = written(valid.mapInPandas(place, "vec_id long, cell long, at_home boolean, unit array<double>"), "vector-cells")
    sizes = stays.groupBy("cell").agg(
        F.ceil(F.count_if("at_home") / CHUNK_ROWS).alias("home_chunks"), F.ceil(F.count("*") / CHUNK_ROWS).alias("chunks")
    )
    dealt = stays.join(F.broadcast(sizes), "cell")  # one row for each pivot
    hashed = F.xxhash64("vec_id")
    residents = dealt.where("at_home").select(
        "cell",
        F.pmod(hashed, "home_chunks").alias("home_chunk"),
        F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"),
        "vec_id", "at_home", "unit", F.lit(True).alias("resident"),
    )
    others = dealt.select(
        "cell",
        F.explode(F.sequence(F.lit(0), F.col("home_chunks") - 1)).alias("home_chunk"),
        F.pmod(hashed, "chunks").alias("chunk"),
        "vec_id", "at_home", "unit", F.lit(False).alias("resident"),
    )
    linked = written(
        residents.union(others)
        .groupBy("cell", "home_chunk", "chunk")
        .applyInPandas(lambda group: _linked(group, min_cosine), _LINKED),
        "vector-links",
    )
    counts = linked.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(linked.select("vec_id", "linked_id")).withColumnRenamed("id", "vec_id")
    out = rows.select("vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings by cosine."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
