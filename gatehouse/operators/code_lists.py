"""Validate values against code lists of any size."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.rules import is_in_code_list
from gatehouse.operators.lookup import Lookup
from gatehouse.policy import DEFAULT_POLICY, Policy

# Flag columns that :func:`join_code_lists` may add, keyed by field.
LISTED_FLAG_COLUMNS = {
    field: f"__{field}_listed" for field in DEFAULT_POLICY.code_lists
}

_CODE, _FOUND = "__code", "__found"


class StoredCodeList(Sequence[str]):
    """A code list backed by a lookup table. Values are collected to the driver only when a report iterates over them."""

    def __init__(self, values: DataFrame):
        self.lookup = Lookup(
            values.toDF(_CODE).dropna().distinct().withColumn(_FOUND, F.lit(True)),
            [_CODE],
        )

    def __len__(self) -> int:
        return self.lookup.row_count

    def __getitem__(self, index: int) -> str:
        return self._values[index]

    @cached_property
    def _values(self) -> list[str]:
        return sorted(code for code, _ in self.lookup.table.collect())


def join_code_lists(
    df: DataFrame, policy: Policy
) -> tuple[DataFrame, dict[str, Column]]:
    """Return ``df`` joined with the policy's stored code lists, and a code list membership condition per field."""
    conditions = {}
    for field, codes in policy.code_lists.items():
        if isinstance(codes, StoredCodeList):
            joined_df = codes.lookup.attach(df.withColumn(_CODE, F.upper(field)))
            df = joined_df.drop(_CODE).withColumnRenamed(
                _FOUND, LISTED_FLAG_COLUMNS[field]
            )
            conditions[field] = F.col(LISTED_FLAG_COLUMNS[field]).isNotNull()
        else:
            conditions[field] = is_in_code_list(field, policy)
    return df, conditions
