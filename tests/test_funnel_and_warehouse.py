"""Session funnel against a walk through made-up views; warehouse tables after
repeated loads of made-up feeds."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

from tidewater.operators.joins import skew_safe_join
from tidewater.plans import visits, warehouse
from tidewater.sources.store import TableStore
from tidewater.workspace import input_tag

ORDER = {
    "order_id": "1", "customer_id": "7", "product_id": "P1", "order_date": "2024-01-02", "ship_date": "2024-01-03", "quantity": "2",
    "unit_price": "$5", "discount_pct": "0", "total_amount": "10.005", "payment_method": "Cash", "order_status": "Pending", "source_file": "orders_2024-01-02.csv",
}
CUSTOMER = {
    "customer_id": " 7", "first_name": "A", "last_name": "B", "email": "a@b.example", "phone": "612-555-1234", "signup_date": "2024-01-01", "country": "US",
    "state": "MN", "postal_code": "5", "is_active": "true", "loyalty_points": "1", "source_file": "customers_2024-01-01.csv",
}
PRODUCT = {
    "product_id": "P1", "product_name": "x", "category": "c", "brand": "b", "price": "1", "cost": "1", "stock_quantity": "1", "weight_kg": "1",
    "created_date": "2024-01-01", "is_active": "TRUE", "source_file": "products_2024-01-01.csv",
}


def test_funnel_equals_a_walk(spark, tmp_path):
    rng = random.Random(9)
    start = datetime(2024, 3, 1, 23, 0)
    rows, number = [], 0
    for user in range(-3, 30):
        at = start
        for _ in range(rng.randint(1, 40)):
            at += timedelta(minutes=rng.choice([0, 0, 1, 5, 30, 31, 200]))  # many equal times
            number += 1
            rows.append((rng.randint(0, 10**6) * 1000 + number, user, at, at, rng.choice(["/cart", "/checkout", "/home", "/Cart"]), rng.choice([None, None, 0.0, 5.0]), None))
    schema = "visit_id long, user_id long, ts timestamp, received_at timestamp, page string, amount double, device string"
    spark.createDataFrame(rows + rows[:50], schema).write.parquet(f"{tmp_path}/visits.parquet")

    want = defaultdict(lambda: [set(), 0, 0, 0, 0])
    views = defaultdict(list)
    for visit, user, ts, _, page, amount, _ in rows:
        views[user].append((ts, visit, page, amount))
    for user, mine in views.items():
        total = want["A" if user % 2 == 0 else "B"]
        total[0].add(user)
        last, step = None, 0
        for ts, _, page, amount in sorted(mine, key=lambda v: v[:2]):
            if last is None or ts - last > timedelta(minutes=30):
                total[1] += 1
                step = 0
            last = ts
            if step == 0 and page == "/cart" or step == 1 and page == "/checkout":
                step += 1
                total[1 + step] += 1
            if step == 2 and amount is not None:
                step = 3
                total[4] += 1
    got = {r.variant: list(r)[1:] for r in visits.ab_session_funnel(spark, str(tmp_path)).collect()}
    assert got == {v: [len(t[0]), *t[1:], t[4] / t[1]] for v, t in want.items()}
    assert all(t[4] > 3 for t in want.values())


def test_warehouse_tables(spark, tmp_path):
    orders = [
        ORDER,
        ORDER,
        ORDER | {"order_status": "Shipped", "source_file": "orders_2024-01-09.csv"},
        ORDER | {"order_status": None, "source_file": "orders_2024-02-09.csv"},  # not clean, so it doesn't count
        ORDER | {"order_id": "2", "customer_id": "8"},
        ORDER | {"order_id": "02", "product_id": "P9", "customer_id": "007"},
    ]
    for name, rows in {"raw_orders": orders, "raw_customers": [CUSTOMER, CUSTOMER | {"customer_id": "8", "email": "none"}], "raw_products": [PRODUCT]}.items():
        spark.createDataFrame(rows, ", ".join(f"{c} string" for c in rows[0])).write.parquet(f"{tmp_path}/{name}.parquet")
    store = TableStore(spark, f"warehouse_{input_tag(str(tmp_path))}")
    for _ in range(2):
        facts = {r.order_id: r for r in warehouse.sales_warehouse_load(spark, str(tmp_path)).collect()}
        assert {i: (r.customer_id, r.product_id, r.order_status) for i, r in facts.items()} == {
            "1": (7, "P1", "Shipped"), "2": (None, "P1", "Pending"), "02": (7, None, "Pending"),
        }
        assert {tuple(r) for r in store.read("broken_references").collect()} == {("2", "8", None), ("02", None, "P9")}
        assert {tuple(r) for r in store.read("load_report").collect()} == {("customers", 2, 1, 1), ("products", 1, 1, 1), ("orders", 6, 5, 3)}
        assert store.read("customers").count() == 1


def test_salted_left_join(spark):
    facts = spark.createDataFrame([("hot", i) for i in range(200)] + [("b", 1), ("c", 2), (None, 3)], "key string, n int")
    names = spark.createDataFrame([("hot", "H"), ("b", "B"), (None, "N")], "key string, name string")
    got = skew_safe_join(facts, names, "key", broadcast_rows=0, buckets=4, how="left").collect()
    assert sorted((r.n, r["name"]) for r in got if r.key != "hot") == [(1, "B"), (2, None), (3, None)]
    assert sorted(r.n for r in got if r["name"] == "H") == list(range(200))
