"""The registered SQL functions on rows built here, odd ones included."""

from __future__ import annotations

from decimal import Decimal

from tidewater.functions import sql_functions

# Posts made up for the test, with odd cases: accents, "##", empty and NULL text.
POSTS = [
    (1, "fresh #Café and #café, #x_1 #x_1"),
    (2, "no tags # here ## or #"),
    (3, ""),
    (4, None),
    (5, "#日本 ok#tail"),
]


def _posts(spark):
    return spark.createDataFrame(POSTS, "post_id bigint, text string")


def test_hashtag_count(spark):
    sql_functions.register(spark)
    got = dict(_posts(spark).selectExpr("post_id", "hashtag_count(text)").collect())
    assert got == {1: 4, 2: 0, 3: None, 4: None, 5: 2}


def test_hashtags_of_lateral(spark):
    sql_functions.register(spark)
    _posts(spark).createOrReplaceTempView("test_posts")
    rows = spark.sql(
        "SELECT p.post_id, h.hashtag FROM test_posts p, LATERAL hashtags_of(p.text) h"
    ).collect()
    assert sorted((r.post_id, r.hashtag) for r in rows) == sorted(
        [(1, "#Café"), (1, "#café"), (1, "#x_1"), (1, "#x_1"), (5, "#日本"), (5, "#tail")]
    )


def test_hashtags_of_literal(spark):
    sql_functions.register(spark)
    rows = spark.sql("SELECT hashtag FROM hashtags_of('#a #b #a')").collect()
    assert [r.hashtag for r in rows] == ["#a", "#b", "#a"]


def test_discounted_price_rounds_half_up(spark):
    sql_functions.register(spark)
    row = spark.sql(
        "SELECT discounted_price(54.05) a, discounted_price(0.05) b, discounted_price(NULL) c"
    ).first()
    assert (row.a, row.b, row.c) == (Decimal("48.65"), Decimal("0.05"), None)


def test_drop(spark):
    sql_functions.register(spark)
    sql_functions.drop(spark)
    names = {f.name for f in spark.catalog.listFunctions()}
    assert not names & set(sql_functions.FUNCTIONS)
    sql_functions.register(spark)
