"""Allow or block URLs: by host and path rules, else by boosted trees on lexical features.

Features are lengths, depth, digit ratio, entropy, parameter counts and what is known of the host's
suffix. Everything runs as column expressions and Spark's own tree learner.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words in host names that mark gambling, adult, drug, spam and tracking sites.
UNWANTED_HOST_WORDS = ("casino", "bets", "poker", "adult", "porn", "pills", "pharma", "spam", "malware", "ads", "track", "banner")

FEATURES = ["url_length", "host_length", "path_length", "depth", "host_parts", "hyphens", "digit_ratio", "entropy",
            "host_entropy", "parameters", "longest_label", "suffix_rate", "suffix_rows"]
LABELLED_ROWS = 20_000


def with_parts(urls: DataFrame) -> DataFrame:
    """Add `host` and `path` of column `url`; both are empty if it is null or has no `://`."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise(F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    to_query = F.regexp_extract(rest, "^[^?#]*", 0)
    path = F.substring(to_query, F.length(host) + 1, F.length(to_query))
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return urls.withColumns({"host": F.coalesce(lower, F.lit("")), "path": F.coalesce(path, F.lit(""))})


def rule_for(rules: dict[str, str]) -> Column:
    """The longest rule, written `host/path`, that fits `host` (or a subdomain) and begins `path`."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, path = rule.partition("/")
        fits = ((F.col("host") == name) | F.endswith(F.col("host"), F.lit(f".{name}"))) & F.startswith(F.col("path"), F.lit(f"/{path}"))
        chosen = F.when(fits, F.lit(rule)).otherwise(chosen)
    return chosen


def _entropy(text: Column) -> Column:
    """Bits per character."""
    letters = F.split(text, "")
    size = F.greatest(F.length(text), F.lit(1))
    each = F.transform(F.array_distinct(letters), lambda c: F.size(F.filter(letters, lambda x: x == c)) / size)
    return F.aggregate(each, F.lit(0.0), lambda total, p: total - p * F.log2(p))


def with_features(urls: DataFrame) -> DataFrame:
    """Add the lexical features of `url`, `host` and `path`, but for those of the suffix."""
    url = F.coalesce(F.col("url"), F.lit(""))
    labels = F.split("host", r"\.")
    numbers = {
        "url_length": F.length(url), "host_length": F.length("host"), "path_length": F.length("path"),
        "depth": F.size(F.filter(F.split("path", "/"), lambda x: x != "")), "host_parts": F.size(labels),
        "hyphens": F.length("host") - F.length(F.replace(F.col("host"), F.lit("-"), F.lit(""))),
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(F.length(url), F.lit(1)),
        "entropy": _entropy(url), "host_entropy": _entropy(F.col("host")),
        "parameters": F.when(F.instr(url, "?") > 0, F.size(F.split(F.substring_index(url, "?", -1), "&"))).otherwise(0),
        "longest_label": F.array_max(F.transform(labels, lambda x: F.length(x)))}
    return urls.withColumns({k: v.cast("double") for k, v in numbers.items()}).withColumn("suffix", F.substring_index("host", ".", -2))


def label_by_words(urls: DataFrame, words: tuple[str, ...] = UNWANTED_HOST_WORDS) -> DataFrame:
    """Labelled URLs (host, path, url, label): 1 where a part of the host name is an unwanted word."""
    return urls.withColumn("label", F.arrays_overlap(F.split("host", r"[.-]"), F.array(*map(F.lit, words))).cast("double"))


def judge_urls(pages: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None) -> DataFrame:
    """Host, path, fitting rule and verdict (`allow` or `block`) of every page's URL.

    `rules` maps `host/path` to a verdict. Where none fits, boosted trees decide. They learn from
    `labelled` (url, label 0 or 1), by default the pages' own hosts, labelled by unwanted words, and
    are fitted on at most LABELLED_ROWS rows, as many of either label where there are enough; the
    suffix statistics come from all labelled rows. Without both labels, URLs without a rule are
    allowed. A null or relative URL has an empty host and path. Returns page_id, url, host, path, rule,
    verdict and score (the trees' probability of `block`); other columns are ignored.
    """
    parts = with_parts(pages.select(F.col("page_id").cast("long"), F.col("url").cast("string")))
    known = label_by_words(parts) if labelled is None else with_parts(labelled.select("url", F.col("label").cast("double")))
    hosts = known.where("host <> ''").withColumn("suffix", F.substring_index("host", ".", -2))
    totals = hosts.groupBy("suffix").agg(F.sum("label").alias("bad"), F.count("*").alias("n"))
    counts = {r["label"]: r["count"] for r in hosts.groupBy("label").count().collect()}
    ruled = parts.withColumn("rule", rule_for(rules))
    said = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        said = F.when(F.col("rule") == rule, verdict).otherwise(said)
    if len([n for n in counts.values() if n]) < 2:
        return ruled.select("page_id", "url", "host", "path", "rule", F.coalesce(said, F.lit("allow")).alias("verdict"), F.lit(0.0).alias("score"))
    base = counts[1.0] / sum(counts.values())

    def vectors(urls: DataFrame, own: Column) -> DataFrame:
        """Features with the suffix statistics of all labelled rows but the row itself."""
        joined = with_features(urls).join(totals, "suffix", "left").withColumn("rest", F.coalesce("n", F.lit(0)) - own.isNotNull().cast("int"))
        rate = (F.coalesce("bad", F.lit(0.0)) - F.coalesce(own, F.lit(0.0)) + 5 * base) / (F.col("rest") + 5)
        filled = joined.withColumn("suffix_rate", rate).withColumn("suffix_rows", F.log1p(F.col("rest").cast("double")))
        return VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep").transform(filled)

    draw = F.pmod(F.xxhash64("url"), F.lit(1 << 20)) / (1 << 20)
    wanted = F.when(F.col("label") == 1, LABELLED_ROWS / 2 / counts[1.0]).otherwise(LABELLED_ROWS / 2 / counts[0.0])
    sample = vectors(hosts.where(draw < wanted).drop("suffix"), F.col("label"))
    model = GBTClassifier(maxIter=12, maxDepth=4, seed=7, checkpointInterval=-1).fit(sample.select("features", "label"))
    scored = model.transform(vectors(ruled, F.lit(None).cast("double")))
    score = vector_to_array("probability")[1]
    return scored.select("page_id", "url", "host", "path", "rule",
                         F.coalesce(said, F.when(score >= 0.5, "block").otherwise("allow")).alias("verdict"), score.alias("score"))
