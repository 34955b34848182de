"""Equi-joins whose large side may hold a flood of null keys or one hot key.

Rows with a null key match nothing, yet hashed on their key they would all land in
one task. :func:`join_salting_nulls` joins on a struct of the keys and a salt: 0
for every row whose keys are all present (so matches are unchanged) and 1 to
``NULL_KEY_SALTS`` from a hash of the whole row for a left row with a null key,
which spreads those rows over all partitions. The salt depends only on the row, so
a retried task sends each row to the same partition as before.

The struct key also differs from any key the right side was grouped on, so the
right side always reaches the join through a shuffle of its own. That is the
shape in which adaptive execution splits a hot key's partition of the left side
into several tasks; a join fed directly by an aggregate is never split.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of salts that spread rows with a null join key over shuffle partitions.
NULL_KEY_SALTS = 1024


def _key(columns: Sequence[str], salt) -> F.Column:
    fields = [F.col(c).alias(f"k{i}") for i, c in enumerate(columns)]
    return F.struct(*fields, salt.cast("long").alias("salt"))


def join_salting_nulls(
    left: DataFrame, left_keys: Sequence[str], right: DataFrame, right_keys: Sequence[str], how: str
) -> DataFrame:
    """Join ``right`` to ``left`` where every ``left_keys`` equals its ``right_keys``.

    Same rows as ``left.join(right, cond, how)`` with plain equality; the key
    columns of both sides stay, plus the helper columns ``_left_key`` and
    ``_right_key``, which callers drop with their final projection.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in left_keys])
    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    salt = F.when(any_null, F.pmod(row_hash, F.lit(NULL_KEY_SALTS)) + 1).otherwise(F.lit(0))
    salted = left.withColumn("_left_key", _key(left_keys, salt))
    keyed = right.withColumn("_right_key", _key(right_keys, F.lit(0)))
    return salted.join(keyed, salted["_left_key"] == keyed["_right_key"], how)
