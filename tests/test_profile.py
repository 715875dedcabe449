import numpy as np
import pytest

from gatehouse.operators import quantiles
from gatehouse.operators.profile import profile
from gatehouse.runtime.actions import create_small_dataframe

PRICES = [-5.0, 0.0, 1.0, 1.0, 1.0, 2.5, 7.0, 7.0001, 40.0, 1e9]


@pytest.mark.parametrize("limit", [quantiles.DIRECT_ORDERING_LIMIT, 1])
def test_quartiles_match_numpy_with_and_without_bucketing(spark, monkeypatch, limit):
    monkeypatch.setattr(quantiles, "DIRECT_ORDERING_LIMIT", limit)
    df = create_small_dataframe(
        spark,
        [(price, str(price)) for price in (*PRICES, None)],
        "price double, written string",
    )
    for stats in profile(df, ["written"]).collect():
        assert [stats.q1, stats.median, stats.q3] == pytest.approx(
            np.quantile(PRICES, [0.25, 0.5, 0.75])
        )


def test_empty_table_has_zero_counts_and_null_quartiles(spark, tmp_path):
    empty_df = create_small_dataframe(spark, [], "price double")
    empty_df.write.parquet(str(tmp_path / "empty"))
    for df in (empty_df, spark.read.parquet(str(tmp_path / "empty"))):
        (stats,) = profile(df).collect()
        assert (stats.row_count, stats.null_count, stats.median) == (0, 0, None)
