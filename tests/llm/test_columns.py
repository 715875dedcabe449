import random

import pytest
from pyspark.sql import functions as F

from gatehouse.llm.columns import replace_spans
from gatehouse.runtime.actions import create_small_dataframe
from gatehouse.runtime.scratch import stage

SPAN_COUNTS = (0, 1, 14, 15, 16, 31, 32, 255, 288, 289, 20_000)


def reference_replace_spans(value, bounds, replacement):
    offsets = [0, *bounds, len(value)]
    return replacement.join(
        value[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )


@pytest.mark.parametrize(
    "data_type, convert", [("string", str), ("binary", str.encode)]
)
def test_replaces_any_number_of_spans(spark, data_type, convert):
    rng = random.Random(0)
    cases = [
        (convert(""), []),
        (convert("abcd"), [0, 4]),
        (convert("abcd"), [0, 1, 1, 2, 3, 4]),
    ]
    for count in SPAN_COUNTS:
        value = convert("".join(rng.choices("ab é😀", k=10 * count + 5)))
        cases.append((value, sorted(rng.sample(range(len(value) + 1), 2 * count))))
    rows = [
        (i, value, list(zip(bounds[::2], bounds[1::2])))
        for i, (value, bounds) in enumerate(cases)
    ]
    input_df = stage(
        create_small_dataframe(
            spark,
            rows,
            f"id long, value {data_type}, spans array<struct<start: int, end: int>>",
        )
    )

    result_df = input_df.select(
        "id", replace_spans(F.col("value"), F.col("spans"), "|").cast(data_type)
    )
    assert [value for _, value in sorted(result_df.collect())] == [
        reference_replace_spans(*case, convert("|")) for case in cases
    ]
