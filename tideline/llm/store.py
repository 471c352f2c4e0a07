"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.session import stored

__all__ = ["in_blocks", "sorted_groups", "stored"]


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of batches whose rows come sorted by ``keys``, one table each, across batch borders."""
    rest: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not len(table):
            continue
        if rest and any(rest[-1][k][-1] != table[k][0] for k in keys):
            yield pa.concat_tables(rest)
            rest = []
        change = np.zeros(len(table) - 1, bool)
        for k in keys:
            values = table[k].to_numpy()
            change |= values[1:] != values[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist()]
        for start, end in zip(cuts, cuts[1:]):
            yield pa.concat_tables([*rest, table.slice(start, end - start)])
            rest = []
        rest.append(table.slice(cuts[-1]))
    if rest:
        yield pa.concat_tables(rest)


def in_blocks(rows: DataFrame, key: str, members: str, node: str, most: int) -> DataFrame:
    """Deal the rows of each ``key`` into blocks of at most about twice ``most`` rows in which all its pairs meet.

    A key with more rows (their number is column ``members``) is cut into slices by the hash of ``node``, and every
    two slices meet in a block of their own.  Adds ``block``, by which the rows come sorted, the row's ``slice``,
    and ``halves``, which is true where only rows of different slices are to be compared.
    """
    slices = F.ceil(F.col(members) / most).cast("int")
    cut = rows.withColumn("slices", slices).withColumn("slice", F.pmod(F.xxhash64(node, F.lit(7)), "slices").cast("int"))
    dealt = cut.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    block = F.xxhash64(key, F.least("slice", "with"), F.greatest("slice", "with"))
    # A slice's own block is dealt once; where two slices meet, only their cross pairs are new.
    return (dealt.withColumn("block", block).withColumn("halves", F.col("slice") != F.col("with")).drop("slices", "with")
            .repartition("block").sortWithinPartitions("block"))
