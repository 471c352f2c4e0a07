"""Choosing the dataset a run reads from a storage listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Suffixes of data files a run can read, matched case-sensitively.
DATA_SUFFIXES = (".parquet", ".csv", ".json")


def latest_dataset(listing: DataFrame, root: str = "raw/positions/", depth: int = 3,
                   preferred_name: str = "positions.parquet") -> DataFrame:
    """Newest non-empty data file per folder prefix of a listing.

    The prefix is the key up to and including its ``depth``-th slash, for keys
    under ``root``.  Candidates end in a data suffix and have a positive size.
    If a prefix has a candidate named ``preferred_name``, only those count.
    The winner has the latest ``last_modified``, ties going to the larger key.
    A single grouped ``max_by`` over (preferred, last_modified, key) does all
    of this in one shuffle of the candidate rows.
    """
    key = F.col("key")
    prefix = F.substring_index(key, "/", depth)
    is_candidate = F.lit(False)
    for s in DATA_SUFFIXES:
        is_candidate = is_candidate | key.endswith(s)
    name = F.substring_index(key, "/", -1)
    candidates = (listing
                  .filter(key.startswith(root) & is_candidate & (F.col("size") > 0)
                          & (F.size(F.split(key, "/")) > depth))
                  .select(F.concat(prefix, F.lit("/")).alias("prefix"), "key", "size", "last_modified",
                          (name == preferred_name).alias("_preferred")))
    best = candidates.groupBy("prefix").agg(
        F.max_by(F.struct("key", "size", "last_modified"),
                 F.struct("_preferred", "last_modified", "key")).alias("w"))
    return best.select("prefix", F.col("w.key").alias("key"), F.col("w.size").alias("size"),
                       F.col("w.last_modified").alias("last_modified"))
