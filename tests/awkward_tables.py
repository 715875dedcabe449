"""Generate test tables with every kind of dirty data, skewed so that one business key has a third of the rows.

All data, including the deliberately corrupted text, is synthetic.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from gatehouse.schema import NUMERIC_COLUMNS, SALE_COLUMNS

CODE_LISTS = {
    "town": ["ALDER", "ASHBY", "BIRCH HILL", "NO SALES"],
    "flat_type": ["3 ROOM", "4 ROOM", "EXECUTIVE"],
    "flat_model": ["CLASSIC", "DUPLEX"],
}
NAN, INFINITY = float("nan"), float("inf")
LONG_NOTE = "SEE THE NOTE ON THIS STREET, " * 30

DIRTY_VALUES = {
    "month": [date(2011, 12, 1), date(2017, 1, 1), date(1999, 5, 1), date(213, 5, 1)],
    "town": [
        "alder",
        " ALDER",
        "ALDER\xa0",
        "ALDFR",
        "\xc4LDER",
        "ATLANTIS",
        "",
        "  ",
        "NA",
        "\xdfTADT",
    ],
    "flat_type": ["3 Room", "4-ROOM", "6 ROOM", "4 ROOM\t", "", "null"],
    "block": [
        "BLK 19",
        "19-2",
        "1234A",
        "ABC",
        "\N{FULLWIDTH DIGIT SEVEN}",
        "\U0001d7d9",
        " 7 ",
        "",
        " ",
        "na",
        "7b",
    ],
    "street_name": [
        *(
            "elm rd",
            " ELM RD\x1c",
            "ELM R",
            "ELMM RD",
            "ELN RD",
            "LEM RD",
            "ELM \U0001f3e0D",
            "Gro\xdfe Str",
            "E",
        ),
        *(
            'THE "OLD", ROAD',
            "BACK\\SLASH\\",
            "TWO\nLINES",
            "CR\r\nLF",
            "BARE\rCR",
            '"',
            "",
            " ",
            "None",
            " n/a",
        ),
        *(LONG_NOTE + "A", LONG_NOTE + "B", LONG_NOTE[:128] + LONG_NOTE[129:] + "A"),
    ],
    "storey_range": [
        "4 TO 6",
        "04-06",
        "04 to 06",
        "09 TO 01",
        " 04 TO 06",
        "04 TO 06\n",
        "04 TO 06\r",
        "004-6",
        "",
    ],
    "floor_area_sqm": [
        0.0,
        -0.0,
        -1.0,
        19.9,
        20.0,
        400.0,
        400.1,
        950.0,
        77.9,
        NAN,
        INFINITY,
    ],
    "flat_model": ["CLASSIC", "Classic ", "Castle", "Duplx", "N/A"],
    "lease_commence_date": [
        79.0,
        19790.0,
        1979.5,
        1900.0,
        1913.0,
        2018.0,
        -99.0,
        -98.5,
        9900.5,
        1e18,
        NAN,
        -INFINITY,
    ],
    "resale_price": [
        0.0,
        -0.0,
        -350.0,
        -0.5,
        7.0,
        10_000.0,
        10_000.01,
        299_999.9,
        3e6,
        4.5e8,
        NAN,
        INFINITY,
    ],
}
MALFORMED_NUMBERS = [
    "1,000",
    "$5",
    "12D",
    "NAN",
    "inf",
    "1e999",
    " 67 ",
    "2.3E+05",
    "+80.",
    ".5",
    "0x10",
    "#N/A",
    "",
    " ",
]
REMAINING_LEASE_VALUES = [
    "70",
    "61 years 04 months",
    " 63 years",
    "12345",
    "about 70",
    "0007",
    "NA",
    None,
]


def write(output_dir, seed=0, num_rows=4500):
    rng = random.Random(seed)
    tables = {
        "allowed_values": pa.Table.from_pylist(
            [
                {"field_name": field, "allowed_value": value}
                for field, values in CODE_LISTS.items()
                for value in values
            ]
        ),
        "resale_records": _generate_records(rng, num_rows),
        "csv_uploads": _generate_uploads(rng, num_rows // 100),
    }
    raw_rows = [
        _format_sale_as_text(rng, sale) for sale in _generate_sales(rng, num_rows)
    ]
    columns_with_lease = [*SALE_COLUMNS[:-1], "remaining_lease", SALE_COLUMNS[-1]]
    headers = {
        2000: SALE_COLUMNS,
        2012: SALE_COLUMNS[::-1],
        2015: columns_with_lease,
        2017: columns_with_lease,
    }
    for offset, (year, columns) in enumerate(headers.items()):
        tables[f"extract_{year}"] = pa.Table.from_pylist(
            raw_rows[offset::4], pa.schema((c, pa.string()) for c in columns)
        )
    for name, table in tables.items():
        pq.write_table(table, f"{output_dir}/{name}.parquet")


def _generate_valid_sale(rng):
    flat_type_index = rng.randrange(3)
    area = 65.0 + 35 * flat_type_index + rng.choice([0, 0, 3, 11.5])
    return {
        "month": date(rng.randint(2012, 2016), rng.randint(1, 12), 1),
        "town": rng.choice(CODE_LISTS["town"][:3]),
        "flat_type": CODE_LISTS["flat_type"][flat_type_index],
        "block": rng.choice(["2", "7", "10", "10A", "412B"]),
        "street_name": rng.choice(["ELM RD", "OAK AVE 1", "MILL LANE"]),
        "storey_range": rng.choice(["01 TO 03", "04 TO 06", "10 TO 12"]),
        "floor_area_sqm": area,
        "flat_model": rng.choice(["Classic", "Duplex"]),
        "lease_commence_date": rng.choice([1979.0, 1979.0, 1995.0, 2008.0]),
        "resale_price": round(area * rng.gauss(4000, 300), rng.choice([-3, -3, 2])),
    }


def _generate_sales(rng, count):
    hot_key_sale = _generate_valid_sale(rng)
    sales = []
    for i in range(count):
        if i % 3 == 0:
            sale = hot_key_sale | {
                "resale_price": rng.choice([300_000.0, 300_000.0, 299_000.0 + i])
            }
        else:
            sale = (
                dict(rng.choice(sales))
                if rng.random() < 0.2
                else _generate_valid_sale(rng)
            )
            for name in rng.sample(SALE_COLUMNS, rng.choice([0, 0, 1, 1, 2])):
                sale[name] = rng.choice([None, *DIRTY_VALUES[name]])
        sales.append(sale)
    return sales + [dict.fromkeys(SALE_COLUMNS)] * min(count, 2)


def _generate_received_at(rng, month):
    start = datetime.combine(
        max(month or date.min, date(2011, 11, 1)), datetime.min.time()
    )
    return start + timedelta(
        days=rng.choice([0, 10, 59, 60, 61, 700, 1600]),
        microseconds=rng.choice([0, 0, -1]),
    )


def _generate_records(rng, count):
    sales = _generate_sales(rng, count)
    ids = rng.sample(range(-count, 2**40), len(sales))
    rows = [
        {
            "record_id": n,
            "received_at": _generate_received_at(rng, sale["month"]),
            **sale,
        }
        for n, sale in zip(ids, sales)
    ]
    types = {"month": pa.date32()} | dict.fromkeys(NUMERIC_COLUMNS, pa.float64())
    sale_fields = [(name, types.get(name, pa.string())) for name in SALE_COLUMNS]
    metadata_fields = [("record_id", pa.int64()), ("received_at", pa.timestamp("us"))]
    return pa.Table.from_pylist(rows, pa.schema(metadata_fields + sale_fields))


def _format_sale_as_text(rng, sale):
    raw_row = {
        name: None if value is None else str(value) for name, value in sale.items()
    }
    if month := sale["month"]:
        raw_row["month"] = rng.choice(
            [month.isoformat()[:7], f"{month.year:04}-{month.month}"]
        )
    else:
        raw_row["month"] = rng.choice([None, "", "#N/A"])
    if rng.random() < 0.08:
        raw_row[rng.choice(NUMERIC_COLUMNS)] = rng.choice(MALFORMED_NUMBERS)
    return raw_row | {"remaining_lease": rng.choice(REMAINING_LEASE_VALUES)}


def _generate_uploads(rng, count):
    base_header = list(SALE_COLUMNS)
    headers = [
        base_header,
        base_header[::-1],
        [*base_header, "remaining_lease", "remarks"],
        [
            "Remarks",
            *base_header,
            "remarks",
            "agent.id",
            "a`b",
            "fail_reason",
            "record_id",
            "lease_end_year",
            "",
            "x,y",
        ],
        [*base_header, "town"],
        base_header[1:],
        [name.upper() for name in base_header],
    ]
    contents = [
        _generate_upload_content(rng, headers[i % len(headers)]) for i in range(count)
    ]
    if count:
        contents += [
            "",
            "\r\n\n",
            "\N{BYTE ORDER MARK}",
            ",".join(base_header),
            *contents[:3],
            *[contents[0]] * (count // 2),
        ]
    ids = rng.sample(range(10_000), len(contents))
    columns = {
        "file_id": pa.array(ids, pa.int64()),
        "file_name": pa.array(["sales.csv"] * len(contents), pa.string()),
        "received_at": pa.array(
            [_generate_received_at(rng, date(2015, 11, 1)) for _ in contents],
            pa.timestamp("us"),
        ),
        "content": pa.array(contents, pa.string()),
    }
    return pa.table(columns)


def _generate_upload_content(rng, header):
    lines = [header]
    for sale in _generate_sales(rng, 20):
        raw_row = _format_sale_as_text(rng, sale)
        if rng.random() < 0.01:
            raw_row["month"] = rng.choice(
                ["2013-13", "13-01", "2013-04-01", " 2013-04", "2013-04\n"]
            )
        fields = [
            raw_row.get(name, rng.choice(["", "ok", " OK", 'a "b",\nc'])) or ""
            for name in header
        ]
        lines.append(
            rng.choices([fields, fields[:3], [*fields, ""], []], [200, 4, 1, 4])[0]
        )
    line_end = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(lines)
    prefix = rng.choice(["", "", "\N{BYTE ORDER MARK}", line_end])
    return prefix + buffer.getvalue().removesuffix(rng.choice(["", line_end]))
