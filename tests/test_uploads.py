"""Upload decoding, screening, parsing and header matching on made-up uploads."""

import base64
import datetime as dt
import io
import json
import zipfile

import pytest

from badgeworks.operators import mapping
from badgeworks.sources import uploads as U


def url(data: bytes, mime: str = "text/csv") -> str:
    return f"data:{mime};base64," + base64.b64encode(data).decode()


def xlsx_bytes(rows: list[list[str]]) -> bytes:
    """A minimal workbook with inline-string cells (made up for the test)."""
    def cell(ref, v):
        return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
    body = "".join(f'<row r="{i + 1}">' + "".join(cell(chr(65 + j) + str(i + 1), v) for j, v in enumerate(r)) + "</row>"
                   for i, r in enumerate(rows))
    sheet = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
             + body + "</sheetData></worksheet>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/worksheets/sheet1.xml", sheet)
    return buf.getvalue()


CSV = "userid;device name;access result;datetime\nEMP1;lobby_L1_door;Access Granted;2024-01-15 09:00:00\n\n" \
      "EMP2;server_room_door;Denied\nEMP3;fire_escape;success;20240115 230000\n"
UPLOADS = [
    (1, "a.csv", url(CSV.encode())),
    (2, "b.json", url(json.dumps({"data": [{"Person ID": "EMP1", "Device name": "x", "Access result": "Granted",
                                            "Timestamp": "2024-01-15T09:00:00Z", "n": 3, "z": None}]}).encode(),
                      "application/json")),
    (3, "c.xlsx", url(xlsx_bytes([["user", "door", "result", "time"], ["EMP9", "gate_2", "fail", "x"]]),
                      "application/vnd.ms-excel")),
    (4, "d.csv", "text/csv;base64,QUJD"),
    (5, "e.csv", "data:text/csv;base64,invalid"),
    (6, "f.txt", url(b"a,b\n1,2\n")),
    (7, "../g.csv", url(b"a,b\n1,2\n")),
    (8, "h.csv", "data:text/csv;base64,"),
    # Made-up script markup inside a cell, to check the content screen.
    (9, "i.csv", url(b"a,b\n<SCRIPT>x</script>,2\n")),
    (10, "j.csv", url("id,name\n1,caf\xe9\n".encode("latin-1"))),
    (11, "k.csv", url("﻿Timestamp,Person ID\n2024-01-01 00:00:00,E1\n".encode())),
]


@pytest.fixture(scope="module")
def uploads(spark):
    return spark.createDataFrame([(i, f, u, dt.datetime(2024, 4, 1)) for i, f, u in UPLOADS],
                                 "upload_id bigint, filename string, data_url string, uploaded_at timestamp_ntz")


def test_decode(uploads):
    d = {r["upload_id"]: r for r in U.decode_uploads(uploads).collect()}
    assert d[1]["ok"] and bytes(d[1]["content"]) == CSV.encode()
    assert not d[4]["ok"] and d[4]["error"] and d[4]["content"] is None
    assert not d[5]["ok"] and not d[6]["ok"]
    assert d[8]["ok"] and bytes(d[8]["content"]) == b""


def test_screen(uploads):
    s = {r["upload_id"]: r["issues"] for r in U.screen_uploads(uploads).collect()}
    assert s[1] == [] and s[2] == [] and s[3] == []
    assert s[4] == ["undecodable"] and s[5] == ["undecodable"]
    assert s[6] == ["bad_extension"] and s[7] == ["path_in_name"]
    assert s[8] == ["empty"] and s[9] == ["script_content"]


def test_headers_and_rows(uploads):
    h = {}
    for r in U.upload_headers(uploads).collect():
        h.setdefault(r["upload_id"], []).append((r["ordinal"], r["header"], r["delimiter"], r["format"]))
    assert [x[1] for x in sorted(h[1])] == ["userid", "device name", "access result", "datetime"]
    assert h[1][0][2] == ";"
    assert [x[1] for x in sorted(h[2])] == ["Person ID", "Device name", "Access result", "Timestamp", "n", "z"]
    assert h[2][0][2] is None and h[3][0][3] == "xlsx"
    assert [x[1] for x in sorted(h[11])] == ["Timestamp", "Person ID"]
    assert set(h) == {1, 2, 3, 10, 11}
    rows = {(r["upload_id"], r["row_number"]): r["cells"] for r in U.upload_rows(uploads).collect()}
    assert rows[(1, 1)]["access result"] == "Access Granted"
    assert (1, 2) not in rows and rows[(1, 3)]["datetime"] == "20240115 230000"
    assert rows[(2, 1)]["n"] == "3" and rows[(2, 1)]["z"] is None
    assert rows[(3, 1)]["door"] == "gate_2"
    assert rows[(10, 1)]["name"] == "caf\xe9"
    q = U.quarantined_rows(uploads).collect()
    assert [(r["upload_id"], r["row_number"]) for r in q] == [(1, 2)]


def test_match_required_headers(uploads):
    m = {(r["upload_id"], r["field"]): (r["header"], r["pass"])
         for r in mapping.match_required_headers(U.upload_headers(uploads)).collect()}
    assert m[(1, "person_id")] == ("userid", 1)
    assert m[(1, "door_id")] == ("device name", 1)
    assert m[(1, "access_result")] == ("access result", 1)
    assert m[(1, "timestamp")] == ("datetime", 1)
    assert m[(11, "door_id")] == (None, None)


def test_combine_skips_incomplete(uploads):
    headers = U.upload_headers(uploads)
    matches = mapping.match_required_headers(headers)
    out = mapping.combine_sources(U.upload_rows(uploads), matches, headers.select("upload_id", "filename").distinct())
    got = {(r["upload_id"], r["row_number"]): r for r in out.collect()}
    assert {k[0] for k in got} == {1, 2, 3}
    assert got[(1, 3)]["person_id"] == "EMP3" and got[(1, 3)]["source_file"] == "a.csv"
    missing = {r["upload_id"]: r["missing"] for r in mapping.unmatched_uploads(matches).collect()}
    assert missing[11] == ["access_result", "door_id"]


def test_fingerprint_law(spark, uploads):
    twice = uploads.unionByName(uploads.where("upload_id = 1").selectExpr(
        "101L as upload_id", "filename", "data_url", "uploaded_at"))
    fp = {r["upload_id"]: r["fingerprint"] for r in mapping.fingerprint_sources(U.parse_uploads(twice)).collect()}
    assert fp[1] == fp[101]
    assert len({fp[k] for k in fp if k != 101}) == len(fp) - 1


def test_read_exports_from_files(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("Timestamp|Person ID\n2024-01-01 00:00:00|E1\n".encode())
    (tmp_path / "b.json").write_text(json.dumps([{"user": "E2", "door": "d1"}]))
    (tmp_path / "c.csv").write_bytes("id;name\n1;caf\xe9\n".encode("latin-1"))
    parsed = U.read_exports(spark, str(tmp_path)).collect()
    heads = {(r["filename"].rsplit("/", 1)[-1], r["ordinal"]): (r["header"], r["delimiter"])
             for r in parsed if r["kind"] == "header"}
    assert heads[("a.csv", 1)] == ("Person ID", "|")
    assert heads[("b.json", 0)] == ("user", None)
    rows = [r["cells"] for r in parsed if r["kind"] == "row" and r["filename"].endswith("c.csv")]
    assert rows == [{"id": "1", "name": "caf\xe9"}]
