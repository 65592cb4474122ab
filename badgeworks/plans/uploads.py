"""Jobs over the uploaded exports and the confirmed-mapping history."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from badgeworks.operators import doors, loads, mapping, suggestions
from badgeworks.session import checkpoint_dir, model_path, rejects_path, scratch_path
from badgeworks.sources import saves
from badgeworks.sources import uploads as U
from badgeworks.tables import load


#: The shared table of parsed uploads, in the checkpoint folder. A parser with other results needs another name.
PARSED_UPLOADS = "parsed-uploads-1"


def _uploads(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "uploads")


def _all_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Uploads as received, and those that somebody had edited by hand."""
    return _uploads(spark, root).unionByName(load(spark, root, "edited_uploads"))


def _parsed(spark: SparkSession, uploads: DataFrame) -> DataFrame:
    """Parsed content of the uploads, from the table that all upload reports share."""
    return U.parse_uploads(uploads, os.path.join(checkpoint_dir(spark), PARSED_UPLOADS))


def _confirmed(spark: SparkSession, root: str) -> DataFrame:
    """The confirmed mappings of the folder, saved to a history table and read back from it."""
    history = scratch_path(spark, "mapping-history")
    mapping.save_mappings(load(spark, root, "mapping_history"), history)
    return mapping.saved_mappings(spark, history)


def decode_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded data URLs decoded to bytes, or the reason they cannot be."""
    return U.decode_uploads(_uploads(spark, root))


def screen_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Safety and format issues of each upload; the rejected ones are also kept apart, with their issues."""
    uploads = _uploads(spark, root)
    saves.append(U.rejected_uploads(uploads), rejects_path(spark, "uploads"), alone=True)
    return U.screen_uploads(uploads)


def upload_headers(spark: SparkSession, root: str) -> DataFrame:
    """Header row of every accepted upload."""
    return U.headers_of(_parsed(spark, _uploads(spark, root)))


def upload_rows(spark: SparkSession, root: str) -> DataFrame:
    """Data records of every accepted upload."""
    return U.rows_of(_parsed(spark, _uploads(spark, root)))


def match_required_headers(spark: SparkSession, root: str) -> DataFrame:
    """Header supplying each required field of each accepted upload."""
    return mapping.match_required_headers(upload_headers(spark, root))


def combined(parsed: DataFrame) -> DataFrame:
    """The rows of all fully matched uploads under the names of the four event fields."""
    headers = U.headers_of(parsed)
    return mapping.combine_sources(U.rows_of(parsed), mapping.match_required_headers(headers), headers.select("upload_id", "filename").distinct())


def combine_sources(spark: SparkSession, root: str) -> DataFrame:
    """Fully matched uploads mapped to the four event fields and unioned."""
    return combined(_parsed(spark, _uploads(spark, root)))


def fingerprint_sources(spark: SparkSession, root: str) -> DataFrame:
    """Layout fingerprint of every upload with a header."""
    return mapping.fingerprint_sources(_parsed(spark, _uploads(spark, root)))


def lookup_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Learned mapping for every upload: exact, similar or none."""
    sets = mapping.header_sets(_parsed(spark, _uploads(spark, root)))
    return mapping.lookup_mapping(sets, mapping.latest_mappings(load(spark, root, "mapping_history")))


def latest_mappings(spark: SparkSession, root: str) -> DataFrame:
    """Current confirmed mapping per source layout."""
    return mapping.latest_mappings(_confirmed(spark, root)).drop("_devices")


def mapping_stats(spark: SparkSession, root: str) -> DataFrame:
    """Totals of the learned-mapping store."""
    return mapping.mapping_stats(load(spark, root, "mapping_history"))


def score_headers(spark: SparkSession, root: str) -> DataFrame:
    """Best field of every upload header by the words, and by the letters, of confirmed headers."""
    headers, history = upload_headers(spark, root), load(spark, root, "mapping_history")
    words, trigrams = (suggestions.score_headers(headers, history, parts).withColumn("preset", F.lit(parts))
                       for parts in suggestions.PARTS)
    return words.unionByName(trigrams)


def suggest_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Field of every upload header by its name."""
    return suggestions.suggest_by_name(upload_headers(spark, root), load(spark, root, "mapping_history"))


def suggest_by_values(spark: SparkSession, root: str) -> DataFrame:
    """Field of every upload column by its values."""
    parsed = _parsed(spark, _uploads(spark, root))
    return suggestions.suggest_by_values(U.rows_of(parsed), U.headers_of(parsed))


def suggestion_summary(spark: SparkSession, root: str) -> DataFrame:
    """Confidence bands of the combined suggestions per upload."""
    parsed = _parsed(spark, _uploads(spark, root))
    headers = U.headers_of(parsed)
    both = mapping.combined_suggestions(suggestions.suggest_by_name(headers, load(spark, root, "mapping_history")),
                                        suggestions.suggest_by_values(U.rows_of(parsed), headers))
    return mapping.suggestion_summary(both, headers.select("upload_id", "filename").distinct())


def header_model(spark: SparkSession, root: str) -> DataFrame:
    """Naive Bayes field prediction for every upload header, trained on the confirmed mappings; the model is saved."""
    found = []
    for name, part in zip(("header-fields", "header-tokens"), mapping.train_header_model(load(spark, root, "mapping_history"))):
        kept = model_path(spark, name)
        found.append(saves.read_one(spark, kept, part.schema, saves.append(part, kept, alone=True)))
    return mapping.predict_headers(upload_headers(spark, root), *found)


def classify_devices(spark: SparkSession, root: str) -> DataFrame:
    """Attributes of every device name in the uploaded columns that the header names or the values call doors."""
    parsed = _parsed(spark, _uploads(spark, root))
    rows, headers = U.rows_of(parsed), U.headers_of(parsed)
    found = mapping.combined_suggestions(suggestions.suggest_by_name(headers, load(spark, root, "mapping_history")),
                                         suggestions.suggest_by_values(rows, headers))
    cells = rows.select("upload_id", F.explode("cells").alias("header", "device"))
    return doors.classify_devices(cells.join(found.where("field = 'door_id'"), ["upload_id", "header"], "left_semi"))


def unmatched_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Accepted uploads that cannot be combined, with the required fields they lack."""
    up = _uploads(spark, root)
    return mapping.skipped_uploads(U.accepted_files(up).select("upload_id", "filename"), U.headers_of(_parsed(spark, up)))


def quarantined_rows(spark: SparkSession, root: str) -> DataFrame:
    """Delimited records whose field count differs from the header's, with their place in the file."""
    return U.quarantined_of(_parsed(spark, _all_uploads(spark, root)))


def apply_confirmed_mappings(spark: SparkSession, root: str) -> DataFrame:
    """Every uploaded record under canonical names, by the confirmed mapping of its source or else by alias rules."""
    parsed, learned = _parsed(spark, _uploads(spark, root)), mapping.latest_mappings(_confirmed(spark, root))
    matches = mapping.lookup_mapping(mapping.header_sets(parsed), learned)
    return mapping.apply_confirmed_mappings(U.rows_of(parsed), U.headers_of(parsed), matches, learned)


def upload_report(spark: SparkSession, root: str) -> DataFrame:
    """What became of each uploaded file, how much of it was loaded and how much left out."""
    uploads = _all_uploads(spark, root)
    parsed = _parsed(spark, uploads)
    return loads.upload_report(U.screen_uploads(uploads), combined(parsed), U.quarantined_of(parsed), U.headers_of(parsed))


def uploaded_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Traffic per door over all uploaded files, each swipe counted once however many files hold it."""
    return loads.uploaded_traffic(combined(_parsed(spark, _all_uploads(spark, root))))
