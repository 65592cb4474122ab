"""Text cleaning and unsafe-input scanning on made-up cells."""

import pytest

from badgeworks.operators import text


# Made-up cells: injection attempts and odd names, invented for the test.
CELLS = [("c1", "1' OR 1=1 OR 'a'='a"), ("c2", "<script>alert(1)</script>"), ("c3", "../../etc/passwd"),
         ("c4", "plain name"), ("c5", "x; DROP table users"), ("c6", "a & <b>")]


@pytest.fixture(scope="module")
def cells(spark):
    return spark.createDataFrame([("t", k, "col", v) for k, v in CELLS], "source string, row_key string, "
                                 "column_name string, text string")


def test_input_preset(cells):
    out = {r["row_key"]: r for r in text.scan_unsafe_text(cells).collect()}
    assert out["c1"]["sql_injection"] and out["c1"]["severity"] == "high"
    assert out["c2"]["script"] and out["c2"]["severity"] == "medium"
    assert out["c3"]["path_traversal"] and out["c3"]["severity"] == "medium"
    assert out["c4"]["valid"] and out["c4"]["severity"] == "low"
    assert out["c6"]["sanitized"] == "a &amp; &lt;b&gt;"


def test_validator_preset(cells):
    out = {r["row_key"]: r for r in text.scan_unsafe_text(cells, "validator").collect()}
    assert out["c5"]["sql_injection"]
    assert out["c4"]["valid"]


def test_clean_text(spark):
    # Made-up names with a BOM, a NUL, padding, kana and an over-long value.
    people = spark.createDataFrame([("P1", "﻿  Ana\x00 "), ("P2", None), ("P3", "カナ"), ("P4", "x" * 150)],
                                   "person_id string, name string")
    out = {r["person_id"]: r for r in text.clean_text(people).collect()}
    assert out["P1"]["clean_name"] == "Ana" and not out["P1"]["has_japanese"]
    assert out["P2"]["clean_name"] == ""
    assert out["P3"]["has_japanese"]
    assert out["P4"]["clean_name"] == "x" * 97 + "..."
