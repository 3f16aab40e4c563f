"""Tests for reading folders of CSV exports. All records are synthetic, including the corrupted ones."""

import csv
import io
import random

import pytest

from tests.odd_shop import HEADER
from tests.support import make_line, collect_sorted_rows, write_exports
from tillwise.errors import DirtyLedgerError, MissingColumnsError
from tillwise.functions.frames import create_local_df
from tillwise.plans.ingest import clean_folder, ingest_folder
from tillwise.sources.csv_records import read_records
from tillwise.sources.exports import parse_exports, read_ledger_csv


@pytest.fixture
def tiny_splits(spark):
    """Limit input splits to a few lines, so that records cross split boundaries."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def read_record_texts(spark, input_dir):
    return [text for _, _, text in collect_sorted_rows(read_records(spark, input_dir))]


def test_reassembles_records_across_split_boundaries(spark, tmp_path, tiny_splits):
    rng = random.Random(6)
    records = ['1,"' + "a long note\n" * 20 + '"']
    for _ in range(120):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(
            "".join(rng.choices('a,"\n\né', k=rng.randrange(5))) for _ in range(3)
        )
        records.append(buffer.getvalue().removesuffix("\r\n"))
    assert (
        read_record_texts(
            spark,
            write_exports(tmp_path, {"a.csv": records[:80], "b.csv": records[80:]}),
        )
        == records
    )


def test_unbalanced_quote_affects_only_its_own_line(spark, tmp_path, tiny_splits):
    records = [
        '1,"never closed',
        "2,plain",
        '3,"two\nlines"',
        '4,9" plate',
        '5,"open again',
        '6,"quoted, in full"',
        '7,frame 9"',
        '8,"open at the end',
        "9,plain",
    ]
    assert (
        read_record_texts(spark, write_exports(tmp_path, {"a.csv": records})) == records
    )


def test_ingest_accounts_for_every_file_and_record(spark, tmp_path):
    files = {
        "till 1+2 é.csv": [
            f"\ufeffTill,{HEADER}\r",
            'T1,1,007,"A\r\nB",2.0,2024-01-01 10:00:00,1e1,1.7e1,Veldmark\r',
        ],
        "faulty.csv": [
            HEADER,
            "",
            "2,1,X,6 pcs",
            '3,1,"X',
            "4,1,X,1,,1,1,V,more",
            "5,1,X,1,,1d",
            "6,1,X,1,,1,1e-1",
        ],
        "refused.csv": [
            "Invoice,StockCode,Description,Quantity,InvoiceDate,Customer ID",
            "7,1,X,1,,1",
        ],
        ".still-uploading": ["not yet an export"],
        "_north.csv": [HEADER, "8,1,X,1,,1,1,V"],
        "empty.csv": [],
    }
    store = ingest_folder(
        spark, write_exports(tmp_path / "in", files), f"{tmp_path}/out"
    )
    assert collect_sorted_rows(store.read("ledger")) == [
        (
            "till 1+2 é.csv",
            "1",
            "007",
            "A\r\nB",
            2,
            "2024-01-01 10:00:00",
            10.0,
            17,
            "Veldmark",
            {"Till": "T1"},
        )
    ]
    assert collect_sorted_rows(store.read("quarantine")) == [
        ("faulty.csv", 2, "2,1,X,6 pcs", "unreadable_quantity"),
        ("faulty.csv", 3, '3,1,"X', "broken_quoting"),
        ("faulty.csv", 4, "4,1,X,1,,1,1,V,more", "surplus_fields"),
        ("faulty.csv", 5, "5,1,X,1,,1d", "unreadable_price"),
        ("faulty.csv", 6, "6,1,X,1,,1,1e-1", "unreadable_customer_id"),
    ]
    assert collect_sorted_rows(store.read("refused_files")) == [
        (".still-uploading", None, None, "hidden_name"),
        ("_north.csv", None, None, "hidden_name"),
        ("empty.csv", None, None, "empty_file"),
        ("refused.csv", ["Price", "Country"], 1, "missing_columns"),
    ]


def test_same_named_files_in_different_folders_use_their_own_headers(spark, tmp_path):
    swapped_header = HEADER.replace("Invoice,StockCode", "StockCode,Invoice")
    write_exports(tmp_path / "east", {"jan.csv": [HEADER, "1,A"]})
    write_exports(
        tmp_path / "west", {"jan.csv": [swapped_header, "B,2"], "_feb.csv": [HEADER]}
    )
    write_exports(tmp_path / "west" / "old", {"dec.csv": [HEADER, "3,C"]})
    store = ingest_folder(spark, f"{tmp_path}/*st", f"{tmp_path}/out")
    loaded_rows = collect_sorted_rows(
        store.read("ledger"), "file_name", "invoice", "stock_code"
    )
    assert loaded_rows == [("east/jan.csv", "1", "A"), ("west/jan.csv", "2", "B")]
    rejected_files = collect_sorted_rows(
        store.read("refused_files"), "file_name", "reason"
    )
    assert rejected_files == [
        ("west/_feb.csv", "hidden_name"),
        ("west/old", "subfolder"),
    ]


def test_scientific_notation_parses_as_integer_only_when_exact(spark):
    expected_quantities = {
        "1e-30": None,
        "1.00000000000000000001e1": None,
        "1e19": None,
        "0e-30": 0,
        "250e-1": 25,
        "-.5e1": -5,
    }
    rows = [
        ("a.csv", 0, HEADER),
        *(("a.csv", 1, f"{text},1,X,{text}") for text in expected_quantities),
    ]
    parsed_df = parse_exports(
        create_local_df(
            spark, rows, "file_name string, record_no bigint, record_text string"
        )
    )
    assert (
        dict(
            collect_sorted_rows(
                parsed_df.filter("record_no = 1"), "invoice", "quantity"
            )
        )
        == expected_quantities
    )


def test_extra_columns_are_preserved_and_included_in_deduplication_key(spark, tmp_path):
    sale = "1,10001,MUG,1,1/2/2024 7:45,5.0,1,V"
    files = {
        "a.csv": [f"{HEADER},Till,Clerk", f"{sale},T1,Ann", f"{sale},T2,NA", sale],
        "b.csv": [f"Clerk,Till,{HEADER}", f"Ann,T1,{sale}", f",,{sale}"],
    }
    store = clean_folder(
        spark, write_exports(tmp_path / "in", files), f"{tmp_path}/out", "M/d/yyyy H:mm"
    )
    expected = [([], []), (["Clerk", "Till"], ["Ann", "T1"]), (["Till"], ["T2"])]
    assert (
        collect_sorted_rows(store.read("purchases"), "extra_names", "extra_values")
        == expected
    )


def test_read_ledger_csv_raises_instead_of_quarantining(spark, tmp_path):
    valid_records = [HEADER, "1001,10001,MUG,1,2024-01-01 12:00:00,5.00,1.0,Veldmark"]
    write_exports(
        tmp_path,
        {
            "sound.csv": valid_records,
            "faulty.csv": [*valid_records, "1,1,X,many"],
            "short.csv": [HEADER[:-8]],
        },
    )
    assert collect_sorted_rows(read_ledger_csv(spark, f"{tmp_path}/sound.csv")) == [
        make_line()
    ]
    with pytest.raises(DirtyLedgerError, match="line 3: unreadable_quantity"):
        read_ledger_csv(spark, f"{tmp_path}/faulty.csv")
    with pytest.raises(
        MissingColumnsError, match="short.csv lacks required columns: Country"
    ):
        read_ledger_csv(spark, str(tmp_path))
