"""Join lookup tables onto large DataFrames, broadcasting or salting as needed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.names import column
from gatehouse.operators.skew import find_hot_keys
from gatehouse.runtime.scratch import stage_and_measure
from gatehouse.runtime.session import get_setting_bytes

_SALT = "__salt"


class Lookup:
    """A lookup table with at most one row per key, materialised and measured once for reuse across joins.

    If its size is within ``spark.sql.autoBroadcastJoinThreshold``, it is broadcast to avoid shuffling the
    large table. Otherwise both sides are shuffled, and hot keys are salted to spread them across tasks.
    """

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.table, self.row_count, size_bytes = stage_and_measure(lookup_df)
        self.fits_in_memory = size_bytes <= get_setting_bytes(
            lookup_df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
        )

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join the lookup table onto ``df``. The join keys must have the same names and types on both sides.

        The join is null-safe. ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.
        """
        if self.fits_in_memory:
            return _join(df, F.broadcast(self.table), self.keys, how)
        hot_keys = None if df.isStreaming else find_hot_keys(df, self.keys)
        if not hot_keys:
            return _join(df, self.table, self.keys, how)
        replicated_df = self.table.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), hot_keys.piece_count() - 1))
        )
        return _join(
            df.withColumn(_SALT, hot_keys.salt(df)),
            replicated_df,
            [*self.keys, _SALT],
            how,
        ).drop(_SALT)


def attach(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` onto ``df`` through a single-use :class:`Lookup`."""
    return Lookup(lookup_df, keys).attach(df, how)


def _join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"__key{position}" for position, key in enumerate(keys)}
    join_conditions = [
        column(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )
