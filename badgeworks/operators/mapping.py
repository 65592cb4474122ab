"""Header mapping over a whole landing zone of uploads.

Headers are rows `(upload_id, ordinal, header)`, so the matching rules run as
joins against small, fixed rule tables (broadcast: their size is set by the
rule lists, not the data), and one job maps every upload at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from badgeworks.sources import saves

REQUIRED_FIELDS = ["person_id", "door_id", "access_result", "timestamp"]
# Aliases of the required fields, in priority order.
REQUIRED_ALIASES = {
    "person_id": ["person id", "userid", "user id", "user", "employee", "badge", "card", "person", "emp",
                  "employee_id", "badge_id", "card_id"],
    "door_id": ["device name", "devicename", "device_name", "door", "reader", "device", "access_point", "gate",
                "entry", "door_name", "reader_id", "access_device"],
    "access_result": ["access result", "accessresult", "access_result", "result", "status", "outcome", "decision",
                      "success", "granted", "denied", "access_status"],
    "timestamp": ["timestamp", "time", "datetime", "date", "when", "occurred", "event_time", "access_time",
                  "date_time", "event_date"],
}


def _table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return F.broadcast(spark.createDataFrame(rows, schema))


# Column names of a standard vendor export, and the canonical field each one maps to.
STANDARD_MAPPING = {"Timestamp": "timestamp", "Person ID": "person_id", "Token ID": "token_id",
                    "Device name": "door_id", "Access result": "access_result"}


def apply_mapping(df: DataFrame, manual: dict[str, str] | None = None, learned: dict[str, str] | None = None) \
        -> DataFrame:
    """Rename source columns to canonical fields: a manual mapping, else a learned one, else the standard one.

    A manual mapping naming a column the source lacks is an error; the other
    mappings apply to the columns present only.
    """
    if manual:
        missing = [c for c in manual if c not in df.columns]
        if missing:
            raise ValueError(f"mapping names columns the source lacks: {missing}")
        return df.withColumnsRenamed(manual)
    chosen = learned if learned else STANDARD_MAPPING
    return df.withColumnsRenamed({k: v for k, v in chosen.items() if k in df.columns})


#: One confirmation: a source layout, the field of each of its headers, and what is known of its doors.
HISTORY_SCHEMA = "fingerprint string, saved_at timestamp_ntz, filename string, headers array<string>, " \
                 "mappings array<struct<header:string,field:string>>, column_count int, row_count long, user_verified boolean, " \
                 "devices array<struct<door_id:string,floor_number:int,security_level:int,is_entry:boolean,is_exit:boolean," \
                 "is_elevator:boolean,is_stairwell:boolean,is_fire_escape:boolean,manually_edited:boolean>>"
DOOR_ATTRIBUTES = ["floor_number", "security_level", "is_entry", "is_exit", "is_elevator", "is_stairwell", "is_fire_escape"]
#: The fields that a mapping can name, and the columns that hold them.
MAPPED_FIELDS = {"timestamp": "timestamp_text", "person_id": "person_id", "door_id": "door_id", "access_result": "access_result",
                 "badge_id": "badge_id", "badge_status": "badge_status", "token_id": "token_id"}


def save_mappings(confirmed: DataFrame, history: str) -> None:
    """Add confirmed mappings, rows of HISTORY_SCHEMA, to the history table at `history`.

    Readers see the save once it is complete. Nothing is overwritten: the latest save of a layout is its
    current mapping, and the whole history trains the header model.
    """
    columns = [field.strip().split(" ")[0] for field in HISTORY_SCHEMA.split(", ")]
    saves.append(confirmed.select(*columns), history)


def saved_mappings(spark: SparkSession, history: str) -> DataFrame:
    """All confirmations in the history table at `history`."""
    return saves.read(spark, history, HISTORY_SCHEMA)


def chosen_headers(headers: DataFrame, matches: DataFrame, learned: DataFrame) -> DataFrame:
    """Which header of each upload supplies each field: rows (upload_id, headers), a map from field to header.

    `matches` are the rows of `lookup_mapping`, `learned` those of `latest_mappings`. Where a mapping was learnt, it alone
    decides: a header that it lists twice counts by its first entry, and of several headers of a field the first in the
    file is taken. Other uploads follow the alias rules for the required fields.
    """
    entries = learned.select("fingerprint", F.posexplode("mappings").alias("entry", "m")) \
        .groupBy("fingerprint", F.col("m.header").alias("header")).agg(F.min_by("m.field", "entry").alias("field"))
    known = headers.join(matches.where("match <> 'none'").select("upload_id", "fingerprint"), "upload_id") \
        .join(entries, ["fingerprint", "header"]).where("field IS NOT NULL").groupBy("upload_id", "field").agg(F.min_by("header", "ordinal").alias("header"))
    others = match_required_headers(headers).where("header IS NOT NULL").join(matches.where("match = 'none'"), "upload_id", "left_semi")
    return known.union(others.select("upload_id", "field", "header")).groupBy("upload_id") \
        .agg(F.map_from_entries(F.collect_list(F.struct("field", "header"))).alias("headers"))


def apply_confirmed_mappings(rows: DataFrame, headers: DataFrame, matches: DataFrame, learned: DataFrame) -> DataFrame:
    """Every data record with its cells under canonical names, and what the same source's confirmations say of its door.

    A field that no header supplies is null. Door attributes come from the learned mapping of the record's own upload,
    from the last entry that names the door exactly.
    """
    files = headers.select("upload_id", F.col("filename").alias("source_file")).distinct()
    sources = files.join(matches.select("upload_id", "match", "fingerprint"), "upload_id").join(chosen_headers(headers, matches, learned), "upload_id", "left")
    cells = {name: F.col("cells")[F.col("headers")[field]].alias(name) for field, name in MAPPED_FIELDS.items()}
    named = rows.join(sources, "upload_id").select("upload_id", "source_file", "row_number", "match", "fingerprint", *cells.values())
    doors = learned.select("fingerprint", F.posexplode("_devices").alias("entry", "d")).groupBy("fingerprint", F.col("d.door_id").alias("door_id")) \
        .agg(F.max_by("d", "entry").alias("d"))
    return named.join(doors, ["fingerprint", "door_id"], "left") \
        .select("upload_id", "source_file", "row_number", "match", *MAPPED_FIELDS.values(), *[F.col(f"d.{a}").alias(a) for a in DOOR_ATTRIBUTES])


def match_required_headers(headers: DataFrame) -> DataFrame:
    """For each upload and required field, the header that supplies it.

    Pass 1: the first alias equal to a lower-cased, trimmed header; pass 2:
    the first alias contained in, or containing, a header. Lowest ordinal
    among the hits of the winning alias. Unmatched fields give nulls.
    """
    spark = headers.sparkSession
    aliases = _table(spark, [(f, i, a) for f, al in REQUIRED_ALIASES.items() for i, a in enumerate(al)],
                     "field string, alias_rank int, alias string")
    h = headers.select("upload_id", "ordinal", "header", F.lower(F.trim("header")).alias("h")).where(F.col("h") != "")
    eq = h.join(aliases, h["h"] == aliases["alias"]).withColumn("pass", F.lit(1))
    sub = h.join(aliases, F.instr(h["h"], aliases["alias"]) > 0).unionByName(
        h.join(aliases, F.instr(aliases["alias"], h["h"]) > 0)).withColumn("pass", F.lit(2))
    hits = eq.unionByName(sub)
    best = hits.groupBy("upload_id", "field").agg(
        F.min(F.struct("pass", "alias_rank", "ordinal", "header")).alias("b"))
    uploads = headers.select("upload_id").distinct()
    fields = _table(spark, [(f,) for f in REQUIRED_FIELDS], "field string")
    grid = uploads.crossJoin(fields)  # four rows per upload
    out = grid.join(best, ["upload_id", "field"], "left")
    return out.select("upload_id", "field", F.col("b.header").alias("header"),
                      F.col("b.ordinal").cast("int").alias("ordinal"), F.col("b.pass").cast("int").alias("pass"))


def unmatched_uploads(matches: DataFrame) -> DataFrame:
    """Uploads lacking at least one required field, with the missing fields."""
    g = matches.groupBy("upload_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("header").isNull(), F.col("field")))).alias("missing"))
    return g.where(F.size("missing") > 0)


def skipped_uploads(files: DataFrame, headers: DataFrame) -> DataFrame:
    """Accepted files that `combine_sources` leaves out: the fields they lack, and their headers in order.

    A file without any readable header lacks every field.
    """
    order = F.array(*map(F.lit, REQUIRED_FIELDS))
    found = match_required_headers(headers).groupBy("upload_id").agg(F.collect_set(F.when(F.col("header").isNotNull(), F.col("field"))).alias("found"))
    shown = headers.groupBy("upload_id").agg(F.array_sort(F.collect_list(F.struct("ordinal", "header"))).alias("shown"))
    none = F.array().cast("array<string>")
    return files.join(found, "upload_id", "left").join(shown, "upload_id", "left") \
        .withColumn("missing_fields", F.array_except(order, F.coalesce("found", none))).where(F.size("missing_fields") > 0) \
        .select("upload_id", "filename", "missing_fields", F.coalesce(F.col("shown.header"), none).alias("headers"))


def combine_sources(rows: DataFrame, matches: DataFrame, files: DataFrame) -> DataFrame:
    """Map every fully matched upload to the four event fields and union them, tagged with the source."""
    ok = matches.groupBy("upload_id").agg(F.count("header").alias("_m")).where(F.col("_m") == len(REQUIRED_FIELDS))
    hdr = matches.join(ok.select("upload_id"), "upload_id", "left_semi") \
        .groupBy("upload_id").agg(F.map_from_entries(F.collect_list(F.struct("field", "header"))).alias("_hm"))
    r = rows.join(hdr, "upload_id").join(files.select("upload_id", F.col("filename").alias("source_file")),
                                         "upload_id")
    cell = {f: F.col("cells")[F.col("_hm")[f]] for f in REQUIRED_FIELDS}
    return r.select("upload_id", "source_file", "row_number", cell["timestamp"].alias("timestamp_text"),
                    cell["person_id"].alias("person_id"), cell["door_id"].alias("door_id"),
                    cell["access_result"].alias("access_result"),
                    F.current_timestamp().cast("timestamp_ntz").alias("processed_at"))


def header_sets(parsed: DataFrame) -> DataFrame:
    """Per upload with a header: filename, sorted headers, column count and data row count.

    One aggregation over the parsed uploads (headers and records together).
    """
    is_h = F.col("kind") == "header"
    h = parsed.groupBy("upload_id").agg(
        F.first("filename").alias("filename"),
        F.array_sort(F.collect_list(F.when(is_h, F.col("header")))).alias("headers"),
        F.count_if(is_h).cast("int").alias("column_count"),
        F.count_if(F.col("kind") == "row").alias("row_count"))
    return h.where(F.col("column_count") > 0)


def fingerprint(filename, headers, row_count, column_count):
    """SHA-256 of an unambiguous JSON encoding of the four layout inputs."""
    return F.sha2(F.to_json(F.struct(filename.alias("f"), headers.alias("h"), row_count.cast("bigint").alias("r"),
                                     column_count.cast("int").alias("c"))), 256)


def device_fingerprint(filename, devices, n: int = 5):
    """Short layout id for confirmed door mappings: 12 hex characters of the MD5 of the file stem
    and the first `n` device names."""
    stem = F.regexp_replace(filename, r"\.[^.]*$", "")
    return F.substring(F.md5(F.concat_ws("|", stem, F.array_join(F.slice(devices, 1, n), "|"))), 1, 12)


def fingerprint_sources(parsed: DataFrame) -> DataFrame:
    """A layout fingerprint per upload: equal exactly when filename, headers, rows and columns are equal."""
    s = header_sets(parsed)
    return s.select("upload_id", "filename", "column_count", F.col("row_count").cast("bigint"),
                    fingerprint(F.col("filename"), F.col("headers"), F.col("row_count"), F.col("column_count"))
                    .alias("fingerprint"))


def latest_mappings(history: DataFrame) -> DataFrame:
    """Current confirmed mapping per layout: the latest save (ties to the larger filename) and save count."""
    g = history.groupBy("fingerprint").agg(
        F.max_by(F.struct("saved_at", "filename", "headers", "mappings", "column_count", "row_count", "devices"),
                 F.struct("saved_at", "filename")).alias("r"), F.count(F.lit(1)).alias("saves"))
    return g.select("fingerprint", "r.saved_at", "r.filename", "r.headers", "r.mappings", "r.column_count",
                    "r.row_count", "saves", F.col("r.devices").alias("_devices"))


def mapping_stats(history: DataFrame) -> DataFrame:
    """Layouts, saves, confirmed devices over the latest saves, and the latest save time."""
    lat = latest_mappings(history).agg(F.coalesce(F.sum(F.coalesce(F.size("_devices"), F.lit(0))), F.lit(0))
                                       .cast("bigint").alias("devices"))
    t = history.agg(F.count_distinct("fingerprint").alias("mappings"), F.count(F.lit(1)).alias("saves"),
                    F.max("saved_at").alias("latest_saved_at"))
    return t.crossJoin(lat).select("mappings", "saves", "devices", "latest_saved_at")


def similar_sets(asked: DataFrame, known: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Pairs of header sets whose Jaccard similarity is at least `threshold`: asked, known (their digests) and jac.

    Each side has one row per distinct set, in a column of arrays, and its digest. Candidates come from an exact
    prefix-filtering join: headers are ranked by global rarity and two sets can reach the threshold only if they share
    one of the first |A| − ⌈t·|A|⌉ + 1 headers of each, so no all-pairs product is formed. They are then verified exactly.
    """
    at = asked.select(F.col("digest").alias("asked"), F.explode("headers").alias("t"), F.size("headers").alias("n"))
    kt = known.select(F.col("digest").alias("known"), F.explode("headers").alias("t"), F.size("headers").alias("n"))
    freq = at.select("t").unionByName(kt.select("t")).groupBy("t").agg(F.count(F.lit(1)).alias("freq"))

    def prefixed(tok: DataFrame, key: str) -> DataFrame:
        r = tok.join(freq, "t")
        w = Window.partitionBy(key).orderBy("freq", "t")  # headers of one set
        r = r.withColumn("rk", F.row_number().over(w))
        keep = F.col("n") - F.ceil(F.lit(threshold) * F.col("n")) + 1
        return r.where(F.col("rk") <= keep).select(key, "t")

    cand = prefixed(at, "asked").join(prefixed(kt, "known"), "t").select("asked", "known").distinct()
    inter = at.join(cand, "asked").join(kt.select("known", "t", F.col("n").alias("m")), ["known", "t"]) \
        .groupBy("asked", "known", "n", "m").agg(F.count(F.lit(1)).alias("i"))
    return inter.select("asked", "known", (F.col("i") / (F.col("n") + F.col("m") - F.col("i"))).alias("jac")).where(F.col("jac") >= threshold)


def lookup_mapping(sets: DataFrame, learned: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Exact layout match (confidence 1), else the most similar header set (Jaccard ≥ threshold), else none.

    Exports of one system repeat the same headers, so sets are compared once however many uploads and
    learned mappings have them; of the mappings with one set, the earliest stands for all.
    """
    names, earliest = F.array_sort(F.array_distinct("headers")), F.min(F.struct("saved_at", "fingerprint"))
    digest = F.sha2(F.to_json("headers"), 256)
    layout = ["filename", "digest", "column_count", "row_count"]
    u = sets.withColumn("headers", names).withColumn("digest", digest)
    e = learned.withColumn("headers", names).withColumn("digest", digest)

    exact = e.groupBy(*layout).agg(earliest.alias("exact"))
    known = e.groupBy("digest").agg(F.first("headers").alias("headers"), earliest.alias("first"))
    asked = u.groupBy("digest").agg(F.first("headers").alias("headers"))
    best = F.min_by(F.struct("first.fingerprint", "jac"), F.struct(-F.col("jac"), F.col("first")))
    similar = similar_sets(asked, known, threshold).join(known.select(F.col("digest").alias("known"), "first"), "known") \
        .groupBy(F.col("asked").alias("digest")).agg(best.alias("s"))
    out = u.select("upload_id", *layout).join(exact, layout, "left").join(similar, "digest", "left")
    found = F.col("exact").isNotNull()
    match = F.when(found, "exact").when(F.col("s").isNotNull(), "similar").otherwise("none")
    return out.select("upload_id", match.alias("match"), F.coalesce("exact.fingerprint", "s.fingerprint").alias("fingerprint"),
                      F.when(found, 1.0).otherwise(F.coalesce(F.col("s.jac"), F.lit(0.0))).cast("double").alias("confidence"))


def combined_suggestions(by_name: DataFrame, by_values: DataFrame) -> DataFrame:
    """Name suggestion, replaced by the value suggestion only when that is strictly more confident."""
    v = by_values.select("upload_id", "ordinal", F.col("field").alias("vf"), F.col("confidence").alias("vc"))
    j = by_name.join(v, ["upload_id", "ordinal"], "left")
    better = F.coalesce(F.col("vc") > F.col("confidence"), F.lit(False))
    return j.select("upload_id", "ordinal", "header", F.when(better, F.col("vf")).otherwise(F.col("field")).alias("field"),
                    F.when(better, F.col("vc")).otherwise(F.col("confidence")).alias("confidence"),
                    F.when(better, F.lit("values")).otherwise(F.lit("name")).alias("source"))


def suggestion_summary(suggestions: DataFrame, files: DataFrame) -> DataFrame:
    """Confidence band per column and, per source, mean confidence and columns at ≥ 0.6."""
    band = F.when(F.col("confidence") >= 0.7, "high").when(F.col("confidence") >= 0.4, "medium").otherwise("low")
    s = suggestions.withColumn("band", band)
    per = s.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("columns"), F.avg("confidence").alias("mean_confidence"),
        F.count_if(F.col("confidence") >= 0.6).alias("confident_columns"),
        F.count_if(F.col("band") == "high").alias("high"), F.count_if(F.col("band") == "medium").alias("medium"),
        F.count_if(F.col("band") == "low").alias("low"))
    return per.join(files.select("upload_id", F.col("filename").alias("source_file")), "upload_id")


def _tokens(col):
    return F.regexp_extract_all(F.lower(col), F.lit(r"(?U)[^\W_]+"), 0)


def train_header_model(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Multinomial naive Bayes (Laplace 1, priors from pair counts) over header tokens.

    Returns (classes, token_weights): per field the log prior and
    log(n_c + V); per (field, token) log(n_ct + 1) for tokens seen with it.
    """
    pairs = history.select(F.explode("mappings").alias("m")).select(F.col("m.header").alias("header"),
                                                                   F.col("m.field").alias("field")) \
        .where(F.col("field").isNotNull() & F.col("header").isNotNull())
    toks = pairs.select("field", F.explode(_tokens(F.col("header"))).alias("token"))
    ct = toks.groupBy("field", "token").agg(F.count(F.lit(1)).alias("n_ct"))
    vocab = ct.select("token").distinct().agg(F.count(F.lit(1)).alias("V"))
    nc = ct.groupBy("field").agg(F.sum("n_ct").alias("n_c"))
    prior = pairs.groupBy("field").agg(F.count(F.lit(1)).alias("docs"))
    total = prior.agg(F.sum("docs").alias("N"))
    classes = prior.join(nc, "field", "left").fillna(0, ["n_c"]).crossJoin(vocab).crossJoin(total).select(
        "field", F.log(F.col("docs") / F.col("N")).alias("log_prior"),
        F.log(F.col("n_c") + F.col("V")).alias("log_norm"))
    weights = ct.select("field", "token", F.log(F.col("n_ct") + 1).alias("log_count"))
    return classes, weights


def predict_headers(headers: DataFrame, classes: DataFrame, weights: DataFrame, min_probability: float = 0.7) \
        -> DataFrame:
    """Most probable field per header (ties to the smaller name) with its posterior; null below the threshold."""
    vocab = weights.select("token").distinct()
    toks = headers.select("upload_id", "ordinal", F.explode(_tokens(F.col("header"))).alias("token")) \
        .join(vocab, "token", "left_semi")
    known = toks.groupBy("upload_id", "ordinal").agg(F.count(F.lit(1)).alias("k"))
    tw = toks.join(weights, "token").groupBy("upload_id", "ordinal", "field").agg(F.sum("log_count").alias("lc"))
    grid = headers.select("upload_id", "ordinal", "header").crossJoin(F.broadcast(classes))  # one row per field
    s = grid.join(known, ["upload_id", "ordinal"], "left").join(tw, ["upload_id", "ordinal", "field"], "left") \
        .fillna(0, ["k"]).fillna(0.0, ["lc"])
    s = s.withColumn("ll", F.col("log_prior") + F.col("lc") - F.col("k") * F.col("log_norm"))
    w = Window.partitionBy("upload_id", "ordinal")  # the fields of one header
    s = s.withColumn("p", F.exp(F.col("ll") - F.max("ll").over(w)))
    s = s.withColumn("p", F.col("p") / F.sum("p").over(w))
    best = s.groupBy("upload_id", "ordinal", "header").agg(
        F.min_by(F.struct("field", "p"), F.struct(-F.col("p"), F.col("field"))).alias("b"))
    return best.select("upload_id", F.col("ordinal").cast("int"), "header",
                       F.when(F.col("b.p") >= min_probability, F.col("b.field")).alias("field"),
                       F.col("b.p").alias("probability"))

