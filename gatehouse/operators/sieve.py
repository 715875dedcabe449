"""Pre-filter rows by key with a broadcast Bloom filter, so that only candidate rows need a shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.operators.columns import union_tables
from gatehouse.operators.skew import hash_key
from gatehouse.runtime.scratch import stage

# Each key sets one bit in a bitmap of up to PAGES rows of WORDS_PER_PAGE words: at most 8 MB for any number of keys.
PAGES = 2**16
WORDS_PER_PAGE = 16

# A 40-bit hash is cheaper to shuffle than the full 64 bits, and collisions stay rare even with billions of keys.
FINGERPRINTS = 2**40
FINGERPRINT = "__fingerprint"

_PAGE, _WORDS = "__page", "__words"


@dataclass(frozen=True)
class Sieve:
    """A single-hash Bloom filter with no false negatives and about 1.5% false positives per million keys stored.

    Rows with the same key always get the same result. An exact operation on the matching rows therefore stays exact,
    and a saturated filter only affects performance.
    """

    keys: Sequence[str]
    pages: DataFrame

    @classmethod
    def of_fingerprints(cls, keys: Sequence[str], rows: DataFrame) -> "Sieve":
        """Build a filter from the :func:`fingerprint` column of ``rows``."""
        page_index, word_index, mask = _bit_position(F.col(FINGERPRINT))
        words = [
            F.bit_or(F.when(word_index == i, mask).otherwise(0))
            for i in range(WORDS_PER_PAGE)
        ]
        return cls(
            keys,
            rows.groupBy(page_index.alias(_PAGE)).agg(F.array(*words).alias(_WORDS)),
        )

    @classmethod
    def of_repeated(cls, keys: Sequence[str], *tables: DataFrame) -> "Sieve":
        """Build a filter of the duplicate keys in the union of ``tables``. Any non-matching row has a unique key."""
        counts = (
            union_tables([table.select(fingerprint(keys)) for table in tables])
            .groupBy(FINGERPRINT)
            .count()
        )
        return cls.of_fingerprints(keys, counts.filter(F.col("count") > 1))

    def staged(self) -> "Sieve":
        """Materialize the filter for reuse across actions."""
        return Sieve(self.keys, stage(self.pages))

    def caught(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._side(rows, True)

    def missed(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._side(rows, False)

    def _side(self, rows: DataFrame, keep_matches: bool) -> DataFrame:
        page_index, word_index, mask = _bit_position(fingerprint(self.keys))
        is_set = F.coalesce(F.get(_WORDS, word_index).bitwiseAND(mask), F.lit(0)) != 0
        joined_df = rows.join(
            F.broadcast(self.pages), page_index == F.col(_PAGE), "left"
        )
        return joined_df.filter(is_set if keep_matches else ~is_set).drop(_PAGE, _WORDS)


def fingerprint(keys: Sequence[str]) -> Column:
    """Return a truncated hash of the key columns."""
    return F.pmod(hash_key(keys), F.lit(FINGERPRINTS)).alias(FINGERPRINT)


def _bit_position(number: Column) -> tuple[Column, Column, Column]:
    """Return a fingerprint's page index, word index within the page, and bit mask."""
    word_index = F.shiftright(number, 6)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (number % 64).cast("int")
    )
    return (
        F.call_function("div", word_index, F.lit(WORDS_PER_PAGE)) % PAGES,
        (word_index % WORDS_PER_PAGE).cast("int"),
        mask,
    )
