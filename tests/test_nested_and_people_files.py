"""Nested records flattened, orders sent through nested JSON, and people files of
several layouts; all values made up."""

from __future__ import annotations

import uuid
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from tidewater.operators.nesting import flatten
from tidewater.plans.exchange import DOCUMENT, write_order_documents
from tidewater.plans.people_files import HEADER, merge_people_files
from tidewater.sources.files import read_json

ODD_TEXTS = [" padded ", 'say "hi"', "two\nlines", "dos\r\nline", "back\\slash", "\\n", "tab\there", "ÉTÉ 日本", "", "null", "{}", "a|b,c"]


def test_flatten_walks_the_schema(spark):
    schema = (
        "id int, buyer struct<name:string, `home.town`:struct<name:string>>, tags array<string>, "
        "lines array<struct<n:int, parts:array<int>>>, more map<string,int>"
    )
    rows = [
        (1, ("Ann", ("Ulm",)), ["x", "y"], [(7, [1, 2]), (8, None), (9, [])], {"k": 5}),
        (2, None, None, [], None),
    ]
    got = flatten(spark.createDataFrame(rows, schema))
    assert got.columns == ["id", "buyer_name", "buyer_home.town_name", "tags", "n", "parts", "key", "value"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [
            (1, "Ann", "Ulm", "x", 7, 1, "k", 5),
            (1, "Ann", "Ulm", "x", 7, 2, "k", 5),
            (1, "Ann", "Ulm", "y", 8, None, None, None),
            (1, "Ann", "Ulm", None, 9, None, None, None),
            (2, None, None, None, None, None, None, None),
        ],
        key=str,
    )


def test_orders_come_back_from_nested_documents(spark, tmp_path):
    schema = (
        "order_id string, customer_id string, product_id string, order_date date, ship_date date, quantity int, unit_price decimal(10,2), "
        "discount_pct double, total_amount decimal(10,2), payment_method string, order_status string"
    )
    rows = [
        (str(i), "7" if i else "007", "P1", date(2024, 2, 29), date(1, 1, 1), i, Decimal("99999999.99"), 0.1 + i, Decimal("0.10"), text, text)
        for i, text in enumerate(ODD_TEXTS)
    ]
    rows += [(str(i), "1", "P2", date(2024, 1, 1), date(2024, 1, 2), 1, Decimal("1.00"), 1e-7, Decimal("1.00"), "Visa", "x") for i in range(2500)]
    orders = spark.createDataFrame(rows + rows[:2], schema)
    customers = spark.createDataFrame([("7",), ("8",), ("8",)], "customer_id string")
    write_order_documents(orders, customers, f"{tmp_path}/documents")
    documents = read_json(spark, f"{tmp_path}/documents", DOCUMENT)
    assert documents.agg(F.max(F.size("orders"))).first()[0] == 1000
    back = flatten(documents).select(*orders.columns)
    idle = [r for r in back.where("order_id is null").collect()]
    assert [tuple(r) for r in idle] == [(None, "8", *[None] * 9)]
    back = back.where("order_id is not null")
    assert back.dtypes == orders.dtypes and back.exceptAll(orders).isEmpty() and orders.exceptAll(back).isEmpty()


def test_people_files_of_all_layouts(spark, tmp_path):
    def quoted(text):
        return '"' + text.replace('"', '""') + '"'

    def write(name, lines, encoding="utf-8"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode(encoding))

    want = []
    for i, text in enumerate(ODD_TEXTS):
        want += [(i, text or None, 30 + i, "Ulm"), (100 + i, "Ann", None, text or None)]
    write("north/a.csv", ["who,what,when,where", *[f"{i},{quoted(t)},{30 + i},Ulm" for i, t in enumerate(ODD_TEXTS)]])
    write("b.tsv", [f"{100 + i}\tAnn\t\t{quoted(t)}" for i, t in enumerate(ODD_TEXTS)])
    write("c.psv", ["5|Zoë|1|\"Köln|Süd\"", "5|Zoë|1|\"Köln|Süd\""], "iso-8859-1")
    want += 2 * [(5, "Zoë", 1, "Köln|Süd")]
    write("d.txt", [HEADER, "6, Bo ,2,", HEADER, "7,\"q\",,Œuvre", HEADER])
    want += [(6, " Bo ", 2, None), (7, '"q"', None, "Œuvre")]
    namespace = f"people_{uuid.uuid4().hex[:8]}"
    got = merge_people_files(spark, str(tmp_path), namespace)
    assert got.dtypes == [("person_id", "bigint"), ("name", "string"), ("age", "int"), ("city", "string")]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))

    (tmp_path / "late").mkdir()
    write("late/e.txt", ["8,New,3,Ulm"])  # shows after the list of files is read again
    again = merge_people_files(spark, str(tmp_path), namespace)
    assert again.count() == len(want) + 1
