"""A small shop dataset of edge-case rows. All data is synthetic, including the corrupted text."""

import random
from datetime import datetime, timedelta

from tillwise.functions.frames import create_local_df
from tillwise.schema import FEATURES, FEED_TYPES, LEDGER_TYPES, REQUEST_TYPES, to_ddl

RESELLER_ID = 2**40
CUSTOMERS = [-7, 0, *range(1, 60)]
PRODUCTS = [
    *(f"{number:03d}" for number in range(45)),
    "007a",
    "007A",
    "７０７",
    "٣٣",
    "𝟗𝟗",
    "1 ",
]
EDGE_CASE_VALUES = {
    "invoice": [None, "", "C9", "c9", "A9", " C9"],
    "stock_code": [None, "", "SHIP", "²ND", " 001"],
    "description": [
        None,
        "",
        "N/A",
        "mug",
        "MUG ",
        'a "b", \\c\nd',
        "é",
        "e\u0301",
        "\uffee",
        "📦" * 3000,
    ],
    "quantity": [None, 0, -1, -500, 60_000],
    "invoice_date": [
        None,
        "",
        "2023-02-30 10:00:00",
        "2023-3-1 10:00:00",
        "2023-03-26 01:30:00",
        "soon",
    ],
    "price": [None, float("nan"), 0.0, -2.5, 0.004],
    "customer_id": [None, 9001],
    "country": [None, "veldmark", "Veldmark "],
}
HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
EXPORTS = {
    "plain.csv": [
        HEADER,
        "1,001,MUG,2,2023-03-01 10:00:00,1.5,17.0,Veldmark",
        "1,001,MUG,2,2023-03-01 10:00:00,1.50,17,Veldmark",
        'C2, 002,"9"" PLATE, IN\\OUT\nTRAY",-3,soon,"2","NA",""',
        "",
        "3,003",
        " ",
        "4,004,MUG,1,,1,1,Veldmark,",
        '5,005,"MUG" x,1,,1,1,Veldmark',
        '6,006,"MUG,1,,1,1,Veldmark',
        "7,007,MUG,1.5,,1,1,Veldmark",
        "8,008,MUG,1,,inf,1,Veldmark",
        "9,009,MUG,1,,1,9223372036854775808,Veldmark",
        "10,010,null,nan,NULL,NaN,9223372036854775807.0,N/A",
    ],
    "shuffled.csv": [
        '"Price",Till,Country,,Customer ID,InvoiceDate,Quantity,Description,StockCode,Invoice,Price,Till',
        "2.5,T1,Veldmark,x,5,2023-03-02 10:00:00,4,CUP,011,11,oops,T2",
    ],
    "misspelt.csv": [
        HEADER.replace("Customer ID", "CustomerID").replace("Country", "country"),
        "1,1,X,1,,1,1,V",
    ],
    "header only.csv": [HEADER],
    "blank header.csv": ["", "1,1,X,1,,1,1,V"],
}


def _generate_lines(rng, count, start_date):
    lines = []
    for _ in range(count):
        customer_id = RESELLER_ID if rng.random() < 1 / 3 else rng.choice(CUSTOMERS)
        day_offset = rng.randrange(0, 150, 7)
        line = {
            "invoice": f"{abs(customer_id) % 100}{day_offset}",
            "stock_code": rng.choice(PRODUCTS[: 12 + abs(customer_id) % 67]),
            "description": rng.choice(["MUG", "CUP"]),
            "quantity": rng.randint(1, 3),
            "invoice_date": str(
                start_date + timedelta(days=day_offset, hours=abs(customer_id) % 24)
            ),
            "price": rng.choice([0.25, 1.5, 12.0]),
            "customer_id": customer_id,
            "country": "Veldmark",
        }
        line |= {
            column: rng.choice(values)
            for column, values in EDGE_CASE_VALUES.items()
            if rng.random() < 0.08
        }
        lines += [tuple(line.values())] * rng.choice([1, 1, 1, 1, 2, 3])
    return lines


def write_edge_case_tables(spark, output_dir):
    """Write every table of the edge-case dataset to `output_dir` as Parquet."""
    rng = random.Random(5)
    cutoff_date = datetime(2023, 8, 1)
    ledger = _generate_lines(rng, 700, datetime(2023, 3, 1)) + [
        ("C1", "001", "MUG", -4, "2023-05-01 00:00:00", 1.5, 701, "Veldmark"),
        (None, "001", "MUG", 4, "2023-05-01 00:00:00", 1.5, 702, "Veldmark"),
        ("703", "001", "MUG", 4, None, 1.5, 703, "Veldmark"),
        ("704", "999", None, None, "2023-05-01 00:00:00", 1.5, 704, "Veldmark"),
        *[("705", "SHIP", None, 1, "2023-05-01 00:00:00", 1.5, 705, None)] * 400,
    ]
    new_lines = (
        _generate_lines(rng, 150, datetime(2023, 6, 1))
        + rng.sample(ledger, 30) * 2
        + [
            ("801", "002", "MUG", 2, "2023-08-02 00:00:00", 1.5, 701, "Veldmark"),
            ("802", "888", "NEW", 2, "2023-08-02 00:00:00", 1.5, 802, "Veldmark"),
        ]
    )
    feed = [
        (cutoff_date + timedelta(hours=rng.randrange(200)), *row) for row in new_lines
    ]
    segments = {
        customer_id: customer_id % 3 * 10 - 10 for customer_id in CUSTOMERS[:50]
    } | {RESELLER_ID: 2**33, 555: 0, 556: 77}
    scales = [
        (name, feature_no, 0.0, 90.0, feature_no % 2 == 1, 2.0, 3.0, cutoff_date)
        for feature_no, name in enumerate(FEATURES, 1)
    ]
    requester_ids = [None, 404, 555, 701, RESELLER_ID, RESELLER_ID, *CUSTOMERS[:20]]
    requests = [
        (i, customer_id, cutoff_date + timedelta(hours=i // 2 * 7))
        for i, customer_id in enumerate(requester_ids * 3)
    ]
    tables = {
        "invoice_lines": (ledger, to_ddl(LEDGER_TYPES)),
        "new_invoice_lines": (feed, to_ddl(FEED_TYPES)),
        "stored_segments": (segments.items(), "customer_id bigint, cluster_id bigint"),
        "recommendation_requests": (requests * 2, to_ddl(REQUEST_TYPES)),
        "export_records": (
            [("headless.csv", 1, "1,1,X,1,,1,1,V")]
            + [
                (name, record_no, text)
                for name, records in EXPORTS.items()
                for record_no, text in enumerate(records)
            ],
            "file_name string, record_no bigint, record_text string",
        ),
        "model_features": (
            reversed(scales),
            "feature string, feature_no bigint, lower_bound double, upper_bound double, use_log boolean, "
            "mean_value double, scale_value double, reference_date timestamp_ntz",
        ),
        "model_clusters": (
            [
                (10, "Twin", [0.0] * 8),
                (0, "Twin", [0.0] * 8),
                (-10, "Long-standing", [0.0] * 7 + [20.0]),
            ],
            "cluster_id bigint, persona string, centroid array<double>",
        ),
    }
    for name, (rows, schema) in tables.items():
        create_local_df(spark, rows, schema).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
