"""Which ads reach the same users."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ads are dealt into so many parts, and a task counts the pairs of one part only, so that most of its pairs are repeats.
PARTS = 32
#: Pairs that a task holds at a time.
HELD_PAIRS = 2_000_000
_LOW = 2**31


def _pairs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Each ``own`` ad with the larger ones of the same row's sorted ``ads``, as one number for both, some of them at a time."""
    place = lambda name: np.repeat(np.arange(batch.num_rows), np.diff(batch.column(name).offsets.to_numpy())) << 32
    values = lambda name: batch.column(name).flatten().to_numpy().astype(np.int64) + _LOW
    ads, own = values("ads"), values("own")
    last = np.cumsum(np.diff(batch.column("ads").offsets.to_numpy()))
    rows = place("own")
    first = np.searchsorted(place("ads") + ads, rows + own) + 1
    sizes = last[rows >> 32] - first
    upto = np.cumsum(sizes)
    start = 0
    while start < len(own):
        done = upto[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(upto, done + HELD_PAIRS, "right")))
        n = sizes[start:end]
        other = np.arange(n.sum()) + np.repeat(first[start:end] - (upto[start:end] - n - done), n)
        yield np.repeat(own[start:end].astype(np.uint64) << np.uint64(32), n) | ads[other].astype(np.uint64)
        start = end


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each two ads come in these rows; a pair can have several counts that add up."""

    def rows(pairs: np.ndarray, users: np.ndarray) -> pa.RecordBatch:
        ads = [((x & np.uint64(2**32 - 1)).astype(np.int64) - _LOW).astype(np.int32) for x in (pairs >> np.uint64(32), pairs)]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (*ads, users)], ["ad_id", "other", "users"])

    pairs, users = np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in batches:
        for some in _pairs(batch):
            more, n = np.unique(some, return_counts=True)
            pairs, users = np.concatenate([pairs, more]), np.concatenate([users, n])
            if len(pairs) > HELD_PAIRS:
                pairs, where = np.unique(pairs, return_inverse=True)
                users = np.bincount(where, users).astype(np.int64)
                if len(pairs) > HELD_PAIRS // 2:
                    yield rows(pairs, users)
                    pairs, users = pairs[:0], users[:0]
    yield rows(pairs, users)


def common_users(reached: DataFrame, tasks: int = PARTS) -> DataFrame:
    """For each two ads with users in common, the smaller as ``ad_id`` and the larger as ``other``, their number ``common_users``.

    Needs distinct ``user_id`` and ``ad_id``. A user's ads are sent as one list to each part that has some of them.
    """
    slices = -(-tasks // PARTS)
    lists = reached.groupBy("user_id").agg(F.sort_array(F.collect_list("ad_id")).alias("ads"))
    own = reached.groupBy("user_id", F.pmod(F.hash("ad_id"), F.lit(PARTS)).alias("part")).agg(F.collect_list("ad_id").alias("own"))
    task = (F.col("part") * slices + F.pmod(F.hash("user_id"), F.lit(slices))).cast("int")
    rows = own.join(lists, "user_id").where(F.size("ads") > 1).repartitionById(PARTS * slices, task).select("own", "ads")
    return rows.mapInArrow(_counted, "ad_id int, other int, users long").groupBy("ad_id", "other").agg(F.sum("users").alias("common_users"))


def related_ads(clicks: DataFrame, k: int = 10, tasks: int = PARTS) -> DataFrame:
    """For each ad the ``k`` ads whose users overlap most with its own: ``ad_id``, ``rank``, ``related_ad_id``, ``common_users``, ``similarity``.

    The similarity is the number of users of both ads by the number of users of either. Equal ones rank the smaller ad first; ads without a common
    user are not related. Clicks are reduced to distinct (user, ad) pairs first, and each two ads of a user meet once, not once for either order.
    The work grows with the square of the ads of one user, never with their clicks; about ``tasks`` tasks share it.
    """
    reached = clicks.select("user_id", "ad_id").distinct()
    users = reached.groupBy("ad_id").agg(F.count("*").alias("users"))
    common = common_users(reached, tasks)
    sized = common.join(users, "ad_id").join(users.select(F.col("ad_id").alias("other"), F.col("users").alias("other_users")), "other")
    pairs = sized.select("ad_id", "other", "common_users", (F.col("common_users") / (F.col("users") + F.col("other_users") - F.col("common_users"))).alias("similarity"))
    ways = F.explode(F.array(*(F.struct(F.col(a).alias("ad_id"), F.col(b).alias("related_ad_id")) for a, b in (("ad_id", "other"), ("other", "ad_id")))))
    both = pairs.select(ways.alias("way"), "common_users", "similarity").select("way.*", "common_users", "similarity")
    best = Window.partitionBy("ad_id").orderBy(F.desc("similarity"), "related_ad_id")
    return both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("ad_id", "rank", "related_ad_id", "common_users", "similarity")
