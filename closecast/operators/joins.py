"""Salted joins for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, lit, pmod, sequence

from closecast.schemas import SYMBOL

NUM_SALTS = 256


def salted_join_by_symbol(
    df: DataFrame, lookup_df: DataFrame, spread_by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per symbol, on a salted key.

    Each symbol's rows are distributed across ``NUM_SALTS`` join keys by a hash of ``spread_by``, and its lookup row is
    replicated for every salt. Spark still broadcasts the lookup table if it is small enough.
    """
    salted_df = df.withColumn("_salt", pmod(F.hash(*spread_by), lit(NUM_SALTS)))
    salted_lookup_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    )
    return salted_df.join(salted_lookup_df, [SYMBOL, "_salt"], how).drop("_salt")


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left join ``df`` to a lookup table that is too large to replicate ``NUM_SALTS`` times.

    ``lookup_df`` must have at most one row per key. Rows are salted as in :func:`salted_join_by_symbol`, but each
    lookup row is replicated only for the salts that occur for its key in ``df``.
    """
    salted_df = df.withColumn("_salt", pmod(F.hash(*spread_by), lit(NUM_SALTS)))
    salts_per_key = salted_df.groupBy(*keys).agg(collect_set("_salt").alias("_salt"))
    salted_lookup_df = lookup_df.join(salts_per_key, list(keys)).withColumn(
        "_salt", explode("_salt")
    )
    return salted_df.join(salted_lookup_df, [*keys, "_salt"], "left").drop("_salt")
