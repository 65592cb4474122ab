"""Record scanning, committed tables, the parsed-upload store, confirmed mappings and load reports on made-up uploads."""

import csv
import datetime as dt
import io
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from badgeworks.operators import loads, mapping
from badgeworks.sources import records, saves
from badgeworks.sources import uploads as U
from tests.test_uploads import url

UPLOADS = "upload_id bigint, filename string, data_url string"
# Made up: a quoted note with delimiters, quotes and line ends, a stray CR, short and long records, blank lines.
EDITED = 'user,door,result,time,Notes\r\nE1,d1,Granted,2024-01-02 03:04:05,"a, ""b""\r\n\r\nc"\r\n\r\nE2,d1,Denied\r\n' \
         'E3,d\r2,Granted,2024-01-02 03:04:06,x\r\nE4,d2,Granted,bad,y,z\r\n,,fail,20240103 010203,\r\nTotal'


def frame(spark, *files: tuple):
    return spark.createDataFrame([(i, name, data if data is None or data.startswith("data:") else url(data.encode())) for i, name, data in files], UPLOADS)


def folder() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="saves-"), "table")


def test_records_equal_the_csv_module():
    rnd = random.Random(1)
    for _ in range(20_000):
        text = "".join(rnd.choice('ab",\n') for _ in range(rnd.randint(1, 14))).replace("\n", rnd.choice(["\n", "\r\n"]))
        found = [records.split(text[at:end], ",") for at, end, _, _ in records.scan(text, ",") if end > at]
        assert found == [r for r in csv.reader(io.StringIO(text, newline="")) if r], text


@pytest.mark.parametrize("most", [1, 7, 40, 10_000])
def test_a_file_in_parts_gives_the_records_of_the_whole(most):
    rnd = random.Random(most)
    note = lambda: '"' + "".join(rnd.choice(['""', "\n", ",", "é", "x" * 50]) for _ in range(rnd.randint(0, 9))) + '"'
    data = ("id,note\n" + "".join(f"{i},{note()}\n" + "\n" * (i % 5 == 0) for i in range(60))).encode()

    def read(size):
        out = []
        for encoding, delimiter, _, row, line, body in U.csv_parts(data, size):
            text = body.decode(encoding)
            for at, end, _, on in records.scan(text, delimiter, line):
                if end > at:
                    row += 1
                    out.append((row, on, text[at:end]))
        return out

    whole = read(1 << 30)
    assert read(most) == whole and [r[0] for r in whole] == list(range(1, 61))
    lines = data.decode().split("\n")
    assert all(lines[on - 1].startswith(text.split(",")[0] + ",") for _, on, text in whole)


def test_quarantined_records_keep_their_text_and_place(spark):
    parsed = U.parse_uploads(frame(spark, (1, "a.csv", EDITED)))
    found = {tuple(r)[2:] for r in U.quarantined_of(parsed).collect()}
    assert found == {(2, 6, "E2,d1,Denied", 3, 5), (4, 8, "E4,d2,Granted,bad,y,z", 6, 5), (6, 10, "Total", 1, 5)}
    rows = {r["row_number"]: r["cells"] for r in U.rows_of(parsed).collect()}
    assert rows[1]["Notes"] == 'a, "b"\r\n\r\nc' and rows[3]["door"] == "d\r2" and set(rows) == {1, 3, 5}


def test_odd_files(spark):
    files = [(1, "cr.csv", "a,b\r1,2\r3,4\r"), (2, "one.csv", 'note\n""\nx\n\n""\n'), (3, "none.csv", None), (4, "blank.csv", "\na,b\n1,2\n"), (5, "head.csv", "a,b")]
    uploads = frame(spark, *files)
    parsed = U.parse_uploads(uploads)
    heads = {(r["upload_id"], r["ordinal"]): r["header"] for r in U.headers_of(parsed).collect()}
    assert heads == {(1, 0): "a", (1, 1): "b\r1", (1, 2): "2\r3", (1, 3): "4\r", (2, 0): "note", (5, 0): "a", (5, 1): "b"}
    assert sorted((r["row_number"], r["cells"]["note"]) for r in U.rows_of(parsed).collect()) == [(1, ""), (2, "x"), (3, "")]
    null = U.decode_uploads(uploads.where("upload_id = 3")).first()
    assert not null["ok"] and null["error"] and null["content"] is None
    assert U.screen_uploads(uploads.where("upload_id = 3")).first()["issues"] == ["undecodable"]


def test_readers_see_whole_saves_only(spark):
    table, schema = folder(), "a long"
    assert saves.read(spark, table, schema).count() == 0
    for i in range(3):
        saves.append(spark.range(i, i + 2).select(F.col("id").alias("a")), table)
    # A save that was never committed, as a writer that stopped half-way leaves it.
    spark.range(99, 100).select(F.col("id").alias("a")).write.parquet(os.path.join(table, "rows", "99999999T000000-x"))
    assert sorted(r["a"] for r in saves.read(spark, table, schema).collect()) == [0, 1, 1, 2, 2, 3]
    before = saves.live_saves(spark, table)
    saves.merge(spark, table, schema)
    # Another merge that began with the same saves loses.
    saves.append(saves.read(spark, table, schema), table, replaces=tuple(before))
    assert len(saves.live_saves(spark, table)) == 1
    saves.append(spark.range(7, 8).select(F.col("id").alias("a")), table)
    assert sorted(r["a"] for r in saves.read(spark, table, schema).collect()) == [0, 1, 1, 2, 2, 3, 7]


def test_each_content_is_parsed_once(spark):
    store = folder()
    first = frame(spark, (1, "a.csv", EDITED), (2, "copy_of_a.csv", EDITED), (3, "b.csv", "user,door\nE1,d\n"))
    more = first.union(frame(spark, (4, "c.csv", EDITED), (5, "d.json", '[{"user": "E"}]')))

    def content(parsed):
        return sorted(map(str, parsed.select("upload_id", "kind", "ordinal", "header", "row_number", "line", F.to_json("cells")).collect()))

    assert content(U.parse_uploads(first, store)) == content(U.parse_uploads(first))
    assert len(saves.live_saves(spark, store)) == 1
    U.parse_uploads(first, store)
    assert len(saves.live_saves(spark, store)) == 1
    assert content(U.parse_uploads(more, store)) == content(U.parse_uploads(more))
    assert len(saves.live_saves(spark, store)) == 2
    assert saves.read(spark, store, U.CONTENT_SCHEMA).where("kind = 'file'").count() == 3
    # Two jobs that parsed the same content at the same time.
    saves.append(saves.read(spark, store, U.CONTENT_SCHEMA).withColumn("parse", F.lit("x")), store)
    assert content(U.parse_uploads(more, store)) == content(U.parse_uploads(more))


# Made-up confirmations: header names that no alias rule knows, two of them for the person, one listed twice.
HEADERS = ["wer", "wo", "was", "wann", "wer2"]
CONFIRMED = [("wo", "door_id"), ("wer2", "person_id"), ("wer", "person_id"), ("was", "access_result"), ("wann", "timestamp"), ("wer", "badge_id")]


def confirmation(fingerprint: str, day: int, mappings: list, doors: list, headers=HEADERS):
    devices = [(door, floor, None, True, None, None, None, None, None) for door, floor in doors]
    return fingerprint, dt.datetime(2024, 4, day), "x.csv", headers, mappings, len(headers), 2, True, devices


def applied(spark, uploads, history):
    parsed, learned = U.parse_uploads(uploads), mapping.latest_mappings(mapping.saved_mappings(spark, history))
    matches = mapping.lookup_mapping(mapping.header_sets(parsed), learned)
    found = mapping.apply_confirmed_mappings(U.rows_of(parsed), U.headers_of(parsed), matches, learned).collect()
    return {(r["upload_id"], r["row_number"]): r for r in found}


def test_saved_confirmations_change_the_next_run(spark):
    uploads = frame(spark, (1, "a.csv", "wer,wo,was,wann,wer2\nE1,d1,ok,t1,F1\nE2,d2,no,t2,F2\n"), (2, "b.csv", "user,door,result,time\nE3,d1,ok,t3\n"))
    history = folder()
    before = applied(spark, uploads, history)
    assert len(before) == 3 and {r["match"] for r in before.values()} == {"none"}
    assert before[2, 1]["person_id"] == "E3" and before[2, 1]["timestamp_text"] == "t3" and before[1, 1]["door_id"] is None
    mapping.save_mappings(spark.createDataFrame([confirmation("f1", 1, CONFIRMED, [("d1", 1), ("d1", 4)])], mapping.HISTORY_SCHEMA), history)
    after = applied(spark, uploads, history)
    one = after[1, 1]
    assert (one["match"], one["person_id"], one["door_id"], one["access_result"], one["timestamp_text"], one["badge_id"]) == ("similar", "E1", "d1", "ok", "t1", None)
    assert (one["floor_number"], one["is_entry"], after[1, 2]["floor_number"]) == (4, True, None)
    # Doors confirmed for one source say nothing about another one.
    assert after[2, 1]["match"] == "none" and after[2, 1]["floor_number"] is None
    mapping.save_mappings(spark.createDataFrame([confirmation("f1", 2, [("wer2", "person_id")], [])], mapping.HISTORY_SCHEMA), history)
    last = applied(spark, uploads, history)
    assert (last[1, 1]["person_id"], last[1, 1]["door_id"]) == ("F1", None) and len(last) == 3


def test_load_report_adds_up(spark):
    uploads = frame(spark, (1, "a.csv", EDITED), (2, "b.txt", EDITED), (3, "c.csv", "user,door\nE1,d\nx\n"), (4, "copy.csv", EDITED))
    parsed = U.parse_uploads(uploads)
    headers = U.headers_of(parsed)
    combined = mapping.combine_sources(U.rows_of(parsed), mapping.match_required_headers(headers), headers.select("upload_id", "filename").distinct())
    found = {r["upload_id"]: r for r in loads.upload_report(U.screen_uploads(uploads), combined, U.quarantined_of(parsed), headers).collect()}
    assert [(i, r["status"], r["rows"], r["quarantined"], r["unreadable"]) for i, r in sorted(found.items())] == [
        (1, "loaded", 3, 3, 0), (2, "rejected", 0, 0, 0), (3, "unmatched", 0, 1, 0), (4, "loaded", 3, 3, 0)]
    assert (found[1]["people"], found[1]["doors"], found[1]["last_time"]) == (2, 2, dt.datetime(2024, 1, 3, 1, 2, 3))
    traffic = {r["door_id"]: r for r in loads.uploaded_traffic(combined).collect()}
    assert set(traffic) == {"d1", "d\r2", None}
    everything = traffic[None]
    assert (everything["events"], everything["repeats"], everything["people"], everything["uploads"]) == (3, 3, 2, 2)
    assert everything["success_rate"] == pytest.approx(2 / 3) and traffic["d1"]["events"] == 1


def test_rejected_uploads_stay_apart_as_received(spark):
    uploads = frame(spark, (1, "a.csv", EDITED), (2, "b.txt", EDITED), (3, "c.csv", None), (4, "../d.csv", "data:text/csv;base64,"))
    found = {r["upload_id"]: r for r in U.rejected_uploads(uploads).collect()}
    assert {i: r["issues"] for i, r in found.items()} == {2: ["bad_extension"], 3: ["undecodable"], 4: ["path_in_name", "empty"]}
    assert found[2]["data_url"] == url(EDITED.encode()) and found[3]["data_url"] is None


def test_saves_that_stand_alone_are_never_merged(spark, monkeypatch):
    monkeypatch.setattr(saves, "MOST_SAVES", 1)
    models, log = folder(), folder()
    for i in range(3):
        saves.append(spark.range(i, i + 1), models, alone=True)
        saves.append(spark.range(i, i + 1), log)
    assert len(saves.live_saves(spark, models)) == 3 and saves.read_one(spark, models, "id long").collect() == [(2,)]
    assert len(saves.live_saves(spark, log)) == 1 and saves.read(spark, log, "id long").count() == 3
