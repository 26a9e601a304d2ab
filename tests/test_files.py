"""File readers and writers: exact round trips through CSV, JSON and text."""

from __future__ import annotations

import os
import tempfile

import pytest

from tidewater.sources import files
from tidewater.sources.tables import read_table


@pytest.fixture()
def folder(scratch):
    return tempfile.mkdtemp(prefix="files-", dir=scratch)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_csv_text_round_trip_keeps_quotes_commas_and_files(spark, small_dir, folder):
    raw = read_table(spark, small_dir, "raw_products").drop("source_file")
    files.write_csv(raw.repartition(3), f"{folder}/products")
    back = files.read_csv(spark, f"{folder}/products/*.csv")
    assert back.columns == raw.columns
    assert _rows(back.na.fill("")) == _rows(raw.na.fill(""))
    tagged = files.with_source_file(back).select("source_file").distinct().collect()
    assert len(tagged) == 3 and all(r.source_file.endswith(".csv") for r in tagged)


def test_csv_schema_turns_bad_cells_into_null_and_keeps_corrupt_text(spark, folder):
    path = f"{folder}/ratings.csv"
    # Made-up rows; the second is deliberately corrupted.
    with open(path, "w", encoding="utf-8") as out:
        out.write("user_id,movie_id,rating\n1,10,5\n2,x,4\n3,30,\n")
    df = files.read_csv(spark, path, schema="user_id BIGINT, movie_id BIGINT, rating INT", corrupt_column="_bad")
    rows = sorted(df.collect(), key=lambda r: r.user_id)
    assert [(r.user_id, r.movie_id, r.rating) for r in rows] == [(1, 10, 5), (2, None, 4), (3, 30, None)]
    assert rows[1]._bad == "2,x,4" and rows[0]._bad is None
    dropped = files.read_csv(spark, path, schema="user_id BIGINT, movie_id BIGINT, rating INT", mode="dropmalformed")
    assert sorted(r.user_id for r in dropped.collect()) == [1, 3]


def test_multi_character_separator_and_latin1(spark, folder):
    path = f"{folder}/titles.dat"
    with open(path, "wb") as out:
        # Made-up titles for the test; one uses a Latin-1 byte.
        out.write("1::Caf\xe9 Society::1995\n2::Plain::2001\n".encode("latin-1"))
    df = files.read_csv(
        spark, path, schema="movie_id BIGINT, title STRING, year INT", header=False, sep="::", encoding="ISO-8859-1"
    )
    assert _rows(df) == [(1, "Café Society", 1995), (2, "Plain", 2001)]


def test_json_lines_and_multiline_array(spark, folder):
    # Made-up records; the last line is deliberately not JSON.
    with open(f"{folder}/a.json", "w") as out:
        out.write('{"id": 1, "props": {"k": 3, "tags": ["x"]}}\n{"id": 2}\nnot json\n')
    df = files.read_json(spark, f"{folder}/a.json", schema="id BIGINT, props STRUCT<k: BIGINT>", corrupt_column="_bad")
    got = sorted(((r.id, r.props.k if r.props else None, r._bad) for r in df.collect()), key=str)
    assert got == sorted([(1, 3, None), (2, None, None), (None, None, "not json")], key=str)
    with open(f"{folder}/b.json", "w") as out:
        out.write('[{"id": 1, "s": {"a": "x"}},\n {"id": 2, "s": {"a": "y"}}]')
    nested = files.read_json(spark, f"{folder}/b.json", multi_line=True)
    assert sorted((r.id, r.s.a) for r in nested.collect()) == [(1, "x"), (2, "y")]


def test_lines_round_trip_and_header_drop(spark, small_dir, folder):
    logs = read_table(spark, small_dir, "app_log")
    files.write_lines(logs, f"{folder}/log", compression="gzip")
    back = files.read_lines(spark, f"{folder}/log")
    assert _rows(back) == _rows(logs)
    assert any(name.endswith(".gz") for name in os.listdir(f"{folder}/log"))
    with pytest.raises(Exception):
        files.write_lines(logs, f"{folder}/log")
    with_header = spark.createDataFrame([("a,b",), ("1,2",), ("a,b",)], "line string")
    assert _rows(files.drop_header_lines(with_header, "a,b")) == [("1,2",)]


def test_bad_mode_is_refused(spark, folder):
    with pytest.raises(ValueError):
        files.read_csv(spark, folder, mode="lenient")
