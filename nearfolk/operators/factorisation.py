"""Low-rank matrix factorisation of the prepared cells (alternating least squares).

Spark's ALS learns user and item factors from the cells.  It takes 32-bit ids,
so users and items are numbered first.  Users are then scored where their
factors lie, against all items in blocks of bounded size, and the items they
have rated are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearfolk.config import checkpoint
from nearfolk.operators.indexing import dense_index

DEFAULT_RANK = 10
#: Items scored at a time: their factors travel to every task.
ITEM_BLOCK = 100_000
#: Users scored at a time within a task.
USER_BLOCK = 128


def fit_als(cells: DataFrame, rank: int = DEFAULT_RANK, reg: float = 0.1, iterations: int = 10, seed: int = 7):
    """Fit ALS on ``(user_pos, item_pos, rating)`` cells with positions below 2**31."""
    als = ALS(
        rank=rank, maxIter=iterations, regParam=reg, userCol="user_pos", itemCol="item_pos", ratingCol="rating", seed=seed
    )
    return als.fit(cells.select(F.col("user_pos").cast("int"), F.col("item_pos").cast("int"), "rating"))


def _best_of_block(users: DataFrame, items: pa.Table, first: int, n: int) -> DataFrame:
    """Each user's ``n`` best unseen items among those of one block, whose positions begin at ``first``."""
    positions = items["id"].to_numpy()
    factors = np.stack(items["features"].to_pylist()).astype(np.float32)
    row_of = np.full(ITEM_BLOCK, -1)
    row_of[positions - first] = np.arange(len(positions))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), USER_BLOCK):
                batch = whole.slice(at, USER_BLOCK)
                scores = np.stack(batch["features"].to_pylist()).astype(np.float32) @ factors.T
                for row, seen in enumerate(batch["seen"].to_pylist()):
                    seen = np.array(seen, int) - first
                    seen = row_of[seen[(seen >= 0) & (seen < ITEM_BLOCK)]]
                    scores[row, seen[seen >= 0]] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :n]
                user = np.repeat(batch["id"].to_numpy(), best.shape[1])
                found = np.take_along_axis(scores, best, 1).ravel()
                real = np.isfinite(found)
                yield pa.record_batch(
                    {
                        "user_pos": user[real].astype(np.int64),
                        "item_pos": positions[best.ravel()][real].astype(np.int64),
                        "predicted": found[real].astype(float),
                    }
                )

    return users.mapInArrow(score, "user_pos long, item_pos long, predicted double")


def factorised_recommendations(cells: DataFrame, n: int = 5, rank: int = DEFAULT_RANK) -> DataFrame:
    """Top ``n`` items each user has not rated, by predicted rating.

    Output ``(user_id, rank, item_id, predicted)``; equal predictions go to the
    lower item id.
    """
    users = checkpoint(dense_index(cells, "user_id", "user_pos"))
    items = checkpoint(dense_index(cells, "item_id", "item_pos"))
    numbered = checkpoint(cells.join(users, "user_id").join(items, "item_id").select("user_pos", "item_pos", "rating"))
    if numbered.isEmpty():
        return cells.sparkSession.createDataFrame([], "user_id long, rank int, item_id long, predicted double")
    model = fit_als(numbered, rank)
    seen = numbered.groupBy(F.col("user_pos").cast("int").alias("id")).agg(F.collect_list("item_pos").alias("seen"))
    targets = checkpoint(model.userFactors.join(seen, "id"))
    blocks = []
    for first in range(0, items.count(), ITEM_BLOCK):
        block = model.itemFactors.where(F.col("id").between(first, first + ITEM_BLOCK - 1)).orderBy("id").toArrow()
        blocks.append(_best_of_block(targets, block, first, n))
    best = Window.partitionBy("user_pos").orderBy(F.desc("predicted"), F.col("item_pos"))
    top = reduce(DataFrame.unionAll, blocks).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return top.join(users, "user_pos").join(items, "item_pos").select("user_id", "rank", "item_id", "predicted")
