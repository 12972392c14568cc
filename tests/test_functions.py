"""Column expressions: field splitting, strict number parsing and split positions."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from sextant.functions.hashing import split_position
from sextant.functions.parse import parse_double, parse_int, parse_long
from sextant.functions.text import split_fields, tokens
from sextant.jobs import duck

TOKEN_CASES = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    (" ", []),
    ("   ", []),
    ("tab\there x", ["tab\there", "x"]),
    (None, None),
]


def test_tokens_follow_java_split(spark):
    df = spark.createDataFrame([(v,) for v, _ in TOKEN_CASES], "v string")
    got = [r[0] for r in df.select(tokens("v")).collect()]
    assert got == [t for _, t in TOKEN_CASES]


def test_comma_fields(spark):
    cases = [("a,b,,", ["a", "b"]), (",a", ["", "a"]), (",,,", []), ("", [""]),
             ("a,,b", ["a", "", "b"])]
    df = spark.createDataFrame([(v,) for v, _ in cases], "v string")
    got = [r[0] for r in df.select(split_fields("v", ",")).collect()]
    assert got == [t for _, t in cases]


def test_duck_split_agrees(spark):
    values = ["a b", "a  b", " a", "a b  ", "", " ", "x\ty  z "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    spark_out = [r[0] for r in df.select(tokens("v")).collect()]
    con = duckdb.connect()
    duck_out = [con.sql(f"SELECT {duck.split('v', ' ')} FROM (SELECT ? AS v)",
                        params=[v]).fetchall()[0][0] for v in values]
    assert spark_out == duck_out


@pytest.mark.parametrize("text,long_value,int_value", [
    ("5", 5, 5), ("+5", 5, 5), ("-0", 0, 0), ("007", 7, 7), (" 1", None, None),
    ("1.0", None, None), ("2147483648", 2147483648, None),
    ("9223372036854775808", None, None), ("x", None, None), ("", None, None),
    ("1e3", None, None), ("1\n", None, None), ("+", None, None),
])
def test_integers(spark, text, long_value, int_value):
    row = spark.createDataFrame([(text,)], "v string").select(
        parse_long(F.col("v")).alias("l"), parse_int(F.col("v")).alias("i")).first()
    assert (row["l"], row["i"]) == (long_value, int_value)


@pytest.mark.parametrize("text,value", [
    ("1.5", 1.5), ("-2", -2.0), ("+.5", 0.5), ("5.", 5.0), ("1e3", 1000.0),
    ("1e400", None), ("1e309", None), ("NaN", None), ("Infinity", None), ("-inf", None),
    (" 1", None), ("1 ", None), ("1d", None), ("0x10", None), ("?", None), ("", None),
])
def test_decimals(spark, text, value):
    row = spark.createDataFrame([(text,)], "v string").select(
        parse_double(F.col("v")).alias("d")).first()
    assert row["d"] == value


def test_split_position_matches_duckdb(spark):
    ids = [0, 1, 7, 123456789, 2**40]
    got = [r[0] for r in spark.createDataFrame([(i,) for i in ids], "id bigint")
           .select(split_position(F.col("id"), 11)).collect()]
    con = duckdb.connect()
    want = [con.sql(f"SELECT {duck.split_u('id')} FROM (SELECT ?::BIGINT AS id)",
                    params=[i]).fetchall()[0][0] for i in ids]
    assert got == want
    assert all(0 <= u < 1 for u in got)
