"""Uploaded vendor exports: decode, screen and parse.

Uploads arrive as a table of data URLs (`data:<mime>;base64,<payload>`). Decoding and screening are column
expressions. Files with the same content are parsed once. Each is cut into parts between records, and the
parts are parsed side by side, so a long file does not hold up one task. With a `store`, parsed files
are kept there by the digest of their content, and later reports read them instead of parsing again.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from badgeworks.sources import records, saves, xlsx

# Accepted file extensions (lower-cased, after the last dot).
ALLOWED_EXTENSIONS = ["csv", "json", "xlsx", "xls"]
MAX_BYTES = 100 * 1024 * 1024
SCRIPT_MARKERS = ["<script", "javascript:"]
_B64 = r"^[A-Za-z0-9+/]*={0,2}\z"
_CHUNK = 5000
#: A part of a delimited file ends with the record that reaches this many bytes.
PART_BYTES = 4 << 20


def extension(filename: Column) -> Column:
    return F.when(filename.contains("."), F.lower(F.substring_index(filename, ".", -1)))


def _payload(url: Column) -> Column:
    return F.substring(url, F.instr(url, ",") + 1, 1 << 30)


def _b64_ok(url: Column) -> Column:
    p = _payload(url)
    return p.rlike(_B64) & (F.length(p) % 4 == 0)


def _starts_as_data(url: Column) -> Column:
    return F.coalesce(url.startswith("data:"), F.lit(False))


def decode_uploads(uploads: DataFrame) -> DataFrame:
    """Data URL → bytes, or an error at the first failed check (prefix, comma, extension, base64); a null URL has no prefix."""
    url, name = F.col("data_url"), F.col("filename")
    err = F.when(~_starts_as_data(url), "missing data: prefix") \
        .when(F.instr(url, ",") == 0, "missing comma") \
        .when(~F.coalesce(extension(name).isin(ALLOWED_EXTENSIONS), F.lit(False)), "extension not allowed") \
        .when(~_b64_ok(url), "invalid base64")
    return uploads.select("upload_id", "filename", err.isNull().alias("ok"), err.alias("error"),
                          F.when(err.isNull(), F.unbase64(_payload(url))).alias("content"))


def _screened(uploads: DataFrame) -> DataFrame:
    """Each upload as received, with its issues in a fixed order and its content if that can be decoded."""
    url, name = F.col("data_url"), F.col("filename")
    decodable = _starts_as_data(url) & (F.instr(url, ",") > 0) & _b64_ok(url)
    u = uploads.select("upload_id", "filename", "data_url", F.when(decodable, F.unbase64(_payload(url))).alias("content"))
    head = F.lower(F.decode(F.substring(F.col("content"), 1, 1024), "ISO-8859-1"))
    checks = [
        ("bad_extension", ~F.coalesce(extension(name).isin(ALLOWED_EXTENSIONS), F.lit(False))),
        ("path_in_name", name.contains("..") | name.contains("/") | name.contains("\\")),
        ("undecodable", F.col("content").isNull()),
        ("empty", F.length("content") == 0),
        ("too_large", F.length("content") > MAX_BYTES),
        ("script_content", F.greatest(*[head.contains(m) for m in SCRIPT_MARKERS])),
    ]
    issues = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in checks]), lambda x: x.isNotNull())
    return u.select("upload_id", "filename", "data_url", issues.alias("issues"), "content")


def screen_uploads(uploads: DataFrame) -> DataFrame:
    """Safety and format issues of each upload, and whether it may be processed."""
    return _screened(uploads).select("upload_id", "filename", "issues", (F.size("issues") == 0).alias("passed"))


def rejected_uploads(uploads: DataFrame) -> DataFrame:
    """Uploads that may not be processed, as received, with their issues."""
    return _screened(uploads).where(F.size("issues") > 0).select("upload_id", "filename", "data_url", "issues")


def _format(filename: Column) -> Column:
    return F.when(extension(filename) == "json", "json").when(extension(filename).isin("xlsx", "xls"), "xlsx").otherwise("csv")


def accepted_files(uploads: DataFrame) -> DataFrame:
    """Decoded content of the uploads that pass screening, with their format."""
    return _screened(uploads).where(F.size("issues") == 0).select("upload_id", "filename", _format(F.col("filename")).alias("format"), "content")


#: What a file holds, by `kind`: `file` (one row for each), `header`, `row` (cells) and `quarantine` (line, fields, expected).
PARSED_SCHEMA = "digest string, format string, delimiter string, kind string, ordinal int, header string, row_number long, " \
                "cells map<string,string>, line_number long, line string, fields int, expected int"
#: In a store, `parse` names the run that parsed the content.
CONTENT_SCHEMA = PARSED_SCHEMA + ", parse string"
PART_SCHEMA = "digest string, format string, encoding string, delimiter string, headers array<string>, part int, row long, line long, body binary"


def encoding_of(data: bytes) -> str:
    """Strict UTF-8, else Latin-1, which takes any bytes."""
    try:
        data.decode("utf-8")
        return "utf-8"
    except UnicodeDecodeError:
        return "latin-1"


def csv_parts(data: bytes, most: int = PART_BYTES) -> Iterator[tuple[str, str, list[str], int, int, bytes]]:
    """A delimited file cut between records: (encoding, delimiter, headers, records before, first line, bytes) of each part.

    The first record gives the headers. Blank lines are no records. A file that begins with a blank line has one part without headers.
    """
    encoding = encoding_of(data)
    data = data.removeprefix(b"\xef\xbb\xbf")
    first = data.split(b"\n", 1)[0].decode(encoding).removesuffix("\r")
    if not first.strip():
        yield encoding, ",", [], 0, 1, b""
        return
    delimiter = records.sniff_delimiter(first)
    # Each byte counts as one character here, so that places in the text are places in the file.
    text, headers, start, row, line, n = data.decode("latin-1"), None, 0, 0, 1, 0
    for at, end, after, on in records.scan(text, delimiter):
        if headers is None:
            headers, start, line = records.split(data[at:end].decode(encoding), delimiter), after, on + text.count("\n", at, after)
            continue
        if at - start >= most:
            yield encoding, delimiter, headers, row, line, data[start:at]
            start, row, line = at, n, on
        n += end > at
    yield encoding, delimiter, headers, row, line, data[start:]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("digest", pa.string()), ("format", pa.string()), ("encoding", pa.string()), ("delimiter", pa.string()),
                        ("headers", pa.list_(pa.string())), ("part", pa.int32()), ("row", pa.int64()), ("line", pa.int64()), ("body", pa.binary())])
    for batch in batches:
        for i in range(batch.num_rows):
            digest, fmt, data = (batch.column(c)[i].as_py() for c in ("digest", "format", "content"))
            parts = csv_parts(data) if fmt == "csv" else [(None, None, [], 0, 1, data)]
            for part, (encoding, delimiter, headers, row, line, body) in enumerate(parts):
                values = (digest, fmt, encoding, delimiter, headers, part, row, line, body)
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)


def _json_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, ensure_ascii=False)


def json_records(data: bytes) -> list[dict]:
    """The objects of a top-level array or of an object's `data` array, or the one object; none if it is not JSON."""
    try:
        doc = json.loads(data.removeprefix(b"\xef\xbb\xbf").decode(encoding_of(data)))
    except ValueError:
        return []
    if isinstance(doc, dict):
        doc = doc["data"] if isinstance(doc.get("data"), list) else [doc]
    return [r for r in doc if isinstance(r, dict)] if isinstance(doc, list) else []


def _content(part: dict) -> Iterator[dict]:
    """Headers and records of one part of a file, as rows of PARSED_SCHEMA without the columns that all have in common."""
    body, headers, rows = part["body"], part["headers"], None
    if part["format"] == "json":
        found = json_records(body)
        headers = list(found[0]) if found else []
        rows = ({str(k): _json_text(v) for k, v in r.items()} for r in found)
    elif part["format"] == "xlsx":
        sheet = xlsx.first_sheet_rows(body)
        headers = sheet[0] if sheet else []
        rows = (dict(zip(headers, r + [""] * (len(headers) - len(r)))) for r in sheet[1:])
    if not part["part"]:
        yield {"kind": "file"}
        yield from ({"kind": "header", "ordinal": i, "header": h} for i, h in enumerate(headers))
    if rows is not None:
        yield from ({"kind": "row", "row_number": n, "cells": list(cells.items())} for n, cells in enumerate(rows, 1))
        return
    if not headers:
        return
    text, number = body.decode(part["encoding"]), part["row"]
    for at, end, _, line in records.scan(text, part["delimiter"], part["line"]):
        if end > at:
            number += 1
            cells = records.split(text[at:end], part["delimiter"])
            if len(cells) == len(headers):
                yield {"kind": "row", "row_number": number, "line_number": line, "cells": list(dict(zip(headers, cells)).items())}
            else:
                yield {"kind": "quarantine", "row_number": number, "line_number": line, "line": text[at:end], "fields": len(cells), "expected": len(headers)}


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [("digest", pa.string()), ("format", pa.string()), ("delimiter", pa.string()), ("kind", pa.string()), ("ordinal", pa.int32()),
             ("header", pa.string()), ("row_number", pa.int64()), ("cells", pa.map_(pa.string(), pa.string())), ("line_number", pa.int64()),
             ("line", pa.string()), ("fields", pa.int32()), ("expected", pa.int32())]

    def table(common: dict, rows: list[dict]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([common[n]] * len(rows) if n in common else [r.get(n) for r in rows], t) for n, t in types], [n for n, _ in types])

    for batch in batches:
        for i in range(batch.num_rows):
            part = {n: batch.column(n)[i].as_py() for n in batch.schema.names}
            common, out = {n: part[n] for n in ("digest", "format", "delimiter")}, []
            for row in _content(part):
                out.append(row)
                if len(out) == _CHUNK:
                    yield table(common, out)
                    out = []
            if out:
                yield table(common, out)


def parse_contents(contents: DataFrame) -> DataFrame:
    """Headers and records of different files (digest, format, content), see PARSED_SCHEMA."""
    parts = contents.select("digest", "format", "content").mapInArrow(_cut, PART_SCHEMA)
    return parts.repartition("digest", "part").mapInArrow(_parse, PARSED_SCHEMA)


def parse_files(files: DataFrame, store: str | None = None) -> DataFrame:
    """Headers and records of files (upload_id, filename, format, content): upload_id, filename and CONTENT_SCHEMA.

    Files of equal content and format are parsed once. With `store`, the path of a table of parsed contents, only
    contents that it lacks are parsed; they are added to it.
    """
    spark = files.sparkSession
    named = files.withColumn("digest", F.concat_ws("-", "format", F.sha2("content", 256)))
    contents = named.groupBy("digest", "format").agg(F.first("content").alias("content"))
    if store is None:
        parsed = parse_contents(contents).withColumn("parse", F.lit(None).cast("string"))
    else:
        parsed = saves.read(spark, store, CONTENT_SCHEMA)
        fresh = contents.join(parsed.where("kind = 'file'").select("digest"), "digest", "left_anti")
        if not named.join(parsed.where("kind = 'file'"), "digest", "left_anti").isEmpty():
            saves.append(parse_contents(fresh).withColumn("parse", F.lit(saves.save_name())), store)
            parsed = saves.read(spark, store, CONTENT_SCHEMA)
        # Two jobs may have parsed the same content at the same time; the first one counts.
        chosen = parsed.where("kind = 'file'").groupBy("digest").agg(F.min("parse").alias("parse"))
        parsed = parsed.join(chosen, ["digest", "parse"], "left_semi")
    return named.select("upload_id", "filename", "digest").join(parsed, "digest")


def parse_uploads(uploads: DataFrame, store: str | None = None) -> DataFrame:
    """Headers and records of every accepted upload, see `parse_files`."""
    return parse_files(accepted_files(uploads), store)


def headers_of(parsed: DataFrame) -> DataFrame:
    """The header row of every parsed upload: one row per header with its ordinal."""
    return parsed.where("kind = 'header'").select("upload_id", "filename", "format", "delimiter", "ordinal", "header")


def rows_of(parsed: DataFrame) -> DataFrame:
    """Data records of every parsed upload as header → cell maps; quarantined ones left out."""
    return parsed.where("kind = 'row'").select("upload_id", "row_number", "format", "cells")


def quarantined_of(parsed: DataFrame) -> DataFrame:
    """Delimited records whose field count differs from the header's, with their text and place in the file."""
    return parsed.where("kind = 'quarantine'").select("upload_id", "filename", "row_number", "line_number", "line", "fields", "expected")


def upload_headers(uploads: DataFrame) -> DataFrame:
    return headers_of(parse_uploads(uploads))


def upload_rows(uploads: DataFrame) -> DataFrame:
    return rows_of(parse_uploads(uploads))


def quarantined_rows(uploads: DataFrame) -> DataFrame:
    return quarantined_of(parse_uploads(uploads))


def export_files(spark, paths: str | list[str]) -> DataFrame:
    """Vendor export files on storage (CSV, JSON or XLSX) as (upload_id, filename, format, content).

    Read with the `binaryFile` source, one row per file, so the same per-file
    parser serves a landing zone of thousands of exports.
    """
    raw = spark.read.format("binaryFile").load(paths)
    return raw.select(F.xxhash64("path").alias("upload_id"), F.col("path").alias("filename"), _format(F.col("path")).alias("format"), "content")


def read_exports(spark, paths: str | list[str], store: str | None = None) -> DataFrame:
    """Headers and records of export files on storage, see `parse_files`.

    CSV delimiters are detected per file from its header line; text is strict
    UTF-8, else Latin-1; JSON accepts an array, an object with `data`, or one record.
    """
    return parse_files(export_files(spark, paths), store)
