"""The products with the highest inner products for each user, found exactly without scoring every pair.

Products are laid out so that neighbours point in similar directions, and cut into leaves of ``LEAF`` products.
A leaf's centre c and radius r bound what it can offer to a user u: no product in it scores more than
u·c + |u| r. A user first meets the most promising leaf, whose ``k``-th best score then rules out most others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlane.session import shared_dir

LEAF = 128
# Products in one row of the packed catalogue, and packed rows that are sent to every executor at most.
GROUP = 50_000
BROADCAST_GROUPS = 40


def _by_direction(v: np.ndarray) -> np.ndarray:
    """An order of the rows in which each run of ``LEAF`` rows lies close together: halves along the widest direction."""
    done, waiting = [], [np.arange(len(v))]
    while waiting:
        part = waiting.pop()
        if len(part) <= LEAF:
            done.append(part)
            continue
        x = v[part] - v[part].mean(0)
        along = x @ np.linalg.eigh(x.T @ x)[1][:, -1]
        half = -(-len(part) // (2 * LEAF)) * LEAF
        cut = part[np.argpartition(along, half - 1)]
        waiting += [cut[half:], cut[:half]]
    return np.concatenate(done)


def _packed_products(rows: pd.DataFrame) -> pd.DataFrame:
    v = np.stack(rows["features"].to_numpy()).astype(np.float32)
    order = _by_direction(v)
    return pd.DataFrame({"products": [rows["id"].to_numpy(np.int32)[order].tobytes()], "vectors": [v[order].tobytes()]})


def _packed_users(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        if len(rows):
            known = [np.asarray([] if x is None else x, np.int32) for x in rows["known"]]
            yield pd.DataFrame({
                "users": [rows["id"].to_numpy(np.int32).tobytes()],
                "user_vectors": [np.stack(rows["features"].to_numpy()).astype(np.float32).tobytes()],
                "n_known": [np.array([len(x) for x in known], np.int32).tobytes()],
                "known": [np.concatenate(known).tobytes()],
            })


def best_of_block(u: np.ndarray, v: np.ndarray, ids: np.ndarray, known: tuple[np.ndarray, np.ndarray], k: int):
    """(row of ``u``, product id, score) of each row's ``k`` best products; ``known`` (rows, ids) are left out."""
    starts = np.arange(0, len(v), LEAF)
    centres = np.add.reduceat(v, starts) / np.diff(np.append(starts, len(v)))[:, None]
    radii = np.maximum.reduceat(np.linalg.norm(v - np.repeat(centres, LEAF, 0)[: len(v)], axis=1), starts)
    size = np.linalg.norm(u, axis=1)[:, None]
    # a little more than the bound, for rounding
    bound = u @ centres.T + size * (radii + 1e-5 * (np.linalg.norm(centres, axis=1) + radii))

    by_id = np.argsort(ids)
    at = np.minimum(np.searchsorted(ids, known[1], sorter=by_id), len(ids) - 1)
    here = ids[by_id[at]] == known[1]
    known_row, known_at = known[0][here], by_id[at[here]]
    order = np.argsort(known_at, kind="stable")
    known_row, known_at = known_row[order], known_at[order]
    cuts = np.searchsorted(known_at, np.append(starts, len(v)))

    scores = np.full((len(u), k), -np.inf, np.float32)
    found = np.full((len(u), k), -1, np.int32)
    place = np.full(len(u), -1)

    def visit(leaf: int, rows: np.ndarray) -> None:
        first = starts[leaf]
        s = u[rows] @ v[first : first + LEAF].T
        place[rows] = np.arange(len(rows))
        out = slice(cuts[leaf], cuts[leaf + 1])
        r = place[known_row[out]]
        s[r[r >= 0], known_at[out][r >= 0] - first] = -np.inf
        place[rows] = -1
        least = scores[rows, -1]
        if s.shape[1] > k and np.isinf(least).any():
            least = np.maximum(least, np.partition(s, -k, axis=1)[:, -k])
        r, c = np.nonzero((s >= least[:, None]) & (s > -np.inf))
        if not len(r):
            return
        hit = np.unique(r)
        row = np.concatenate([r, np.repeat(hit, k)])
        score = np.concatenate([s[r, c], scores[rows[hit]].ravel()])
        product = np.concatenate([ids[first + c], found[rows[hit]].ravel()])
        order = np.lexsort((product, -score, row))
        row = row[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        keep = rank < k
        scores[rows[row[keep]], rank[keep]] = score[order][keep]
        found[rows[row[keep]], rank[keep]] = product[order][keep]

    promising = bound.argmax(1)
    for leaf in np.unique(promising):
        visit(leaf, np.flatnonzero(promising == leaf))
    bound[np.arange(len(u)), promising] = -np.inf
    # leaves that promise much to many come first, so that the others are ruled out sooner
    for leaf in np.argsort(-np.where(np.isinf(bound), 0, bound).mean(0)):
        rows = np.flatnonzero((bound[:, leaf] >= scores[:, -1]) & (bound[:, leaf] > -np.inf))
        if len(rows):
            visit(leaf, rows)
    r, c = np.nonzero(found >= 0)
    return r, found[r, c], scores[r, c]


def best_matches(users: DataFrame, products: DataFrame, known: DataFrame, k: int) -> DataFrame:
    """Per user the ``k`` products with the highest inner products, without the user's ``known`` ones.

    ``users`` and ``products`` hold (id, features), ``known`` distinct (user, product). Returns user, product,
    score and rank.
    """
    spark = users.sparkSession
    shared_dir(spark)
    group = F.pmod(F.xxhash64("id"), F.lit(-(-products.count() // GROUP) or 1)).alias("g")
    catalogue = products.groupBy(group).applyInPandas(_packed_products, "products binary, vectors binary").checkpoint()
    if catalogue.count() <= BROADCAST_GROUPS:
        catalogue = F.broadcast(catalogue)
    lists = known.groupBy(F.col("user").alias("id")).agg(F.collect_list("product").alias("known"))
    blocks = users.join(lists, "id", "left").select("id", "features", "known").mapInPandas(
        _packed_users, "users binary, user_vectors binary, n_known binary, known binary"
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for b in rows.itertuples():
                users, ids = np.frombuffer(b.users, np.int32), np.frombuffer(b.products, np.int32)
                u = np.frombuffer(b.user_vectors, np.float32).reshape(len(users), -1)
                v = np.frombuffer(b.vectors, np.float32).reshape(len(ids), -1)
                n = np.frombuffer(b.n_known, np.int32)
                row, product, score = best_of_block(u, v, ids, (np.repeat(np.arange(len(n)), n), np.frombuffer(b.known, np.int32)), k)
                yield pd.DataFrame({"user": users[row], "product": product, "score": score})

    # blocks are few and take long, so they are dealt out evenly
    blocks = blocks.repartition(4 * spark.sparkContext.defaultParallelism)
    best = blocks.crossJoin(catalogue).mapInPandas(search, "user int, product int, score float")
    w = Window.partitionBy("user").orderBy(F.desc("score"), "product")
    return best.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
