"""Search replies from the index as it stood when each request was made.

Every request has an index of its own, so matches are many times the postings and the requests. They are never written:
postings and requests are dealt into stretches of the log, and a task answers the requests of one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Requests answered by one task; those of a busy stretch are split.
REQUESTS_PER_TASK = 500


def _answer(window: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Answer requests from the postings of their stretch and the one before."""

    def answer(postings: pa.Table, asked: pa.Table) -> pa.Table:
        postings = postings.sort_by([("post_id", "ascending"), ("username", "ascending")])
        ids, users = postings["post_id"].to_numpy(), postings["username"].combine_chunks().dictionary_encode().indices.to_numpy()
        first = np.append(True, (ids[1:] != ids[:-1]) | (users[1:] != users[:-1]))[:len(ids)]
        post = np.cumsum(first) - 1
        names = postings["username"].filter(pa.array(first)).to_pylist()
        texts = np.array([f"{i}_{name}," for i, name in zip(ids[first].tolist(), names)], object)

        tags = pc.unique(postings["tag"])
        tag, place = pc.index_in(postings["tag"], value_set=tags).to_numpy(), postings["place"].to_numpy()
        order = np.lexsort((place, tag))
        post, place = post[order], place[order]
        ends = np.cumsum(np.bincount(tag, minlength=len(tags))).tolist()
        rows = dict(zip(tags.to_pylist(), zip([0, *ends], ends)))

        replies = []
        for terms, before in zip(asked["terms"].to_pylist(), asked["before"].to_pylist()):
            found = [np.empty(0, int)]
            for start, end in (rows[term] for term in terms or () if term in rows):
                low, high = start + np.searchsorted(place[start:end], [before - window, before], "right")
                found.append(post[low:high])
            replies.append("," + "".join(texts[np.unique(np.concatenate(found))]))
        return pa.table({"request_id": asked["request_id"], "reply": pa.array(replies, pa.string())})

    return answer


def replies_as_of(postings: DataFrame, requests: DataFrame, window: int, per_task: int = REQUESTS_PER_TASK) -> DataFrame:
    """request_id, reply: ``,id_user,id_user,`` for the posts with any of ``terms`` among the last ``window`` postings.

    ``postings`` (``tag``, ``post_id``, ``username``) have their ``place`` in the log, from 1 on; a request's ``place`` is that of the
    last posting before it. A stretch is ``window`` places long, so a request needs its own and the one before.
    """
    stretch = F.floor(F.col("place") / window)
    asked = requests.withColumn("stretch", stretch)
    parts = asked.groupBy("stretch").agg(F.ceil(F.count(F.lit(1)) / per_task).cast("int").alias("parts"))
    dealt = (asked.join(parts, "stretch").withColumn("part", F.pmod(F.xxhash64("request_id"), "parts").cast("int"))
             .select("stretch", "part", "request_id", "terms", F.col("place").alias("before")))
    needed = (postings.select("tag", "post_id", "username", "place", F.explode(F.array(stretch, stretch + 1)).alias("stretch"))
              .join(parts, "stretch").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts"))
    return (needed.groupBy("stretch", "part").cogroup(dealt.groupBy("stretch", "part"))
            .applyInArrow(_answer(window), "request_id long, reply string"))
