"""Allow or block URLs: host rules first, then boosted trees on lexical features.

The trees learn from the URLs that rules decide and judge those that none fits.
Everything runs on built-in functions and the JVM's boosted trees.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Host and path prefix, and the verdict for all URLs under them.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

#: Labelled URLs that the trees learn from, at most, and their number and depth.
SAMPLE, TREES, DEPTH = 20_000, 8, 4

FEATURES = ("length", "host_length", "depth", "digit_ratio", "entropy", "parameters", "labels", "hyphens",
            "suffix_share", "section_share")

_AUTHORITY = r"(?s)^.*?://([^/?#]*)"
_PATH = r"(?s)^.*?://[^/?#]*([^?#]*)"


def host_of(url: str) -> Column:
    """The host after the first ``://``, A-Z lower-cased; empty for null or no ``://``."""
    host = F.coalesce(F.regexp_extract(url, _AUTHORITY, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str) -> Column:
    """The path after the host, up to ``?`` or ``#``; empty for null or no ``://``."""
    return F.coalesce(F.regexp_extract(url, _PATH, 1), F.lit(""))


def rule_of(rules: dict[str, str]) -> Column:
    """The longest rule that fits the columns host and path, or null.

    A rule fits its host and all subdomains of it, when the path starts with its path.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (len(rule), rule)):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def entropy(text: Column) -> Column:
    """Shannon entropy of a text's characters, in bits; 0 for an empty one."""
    size = F.length(text)
    count = lambda char: size - F.length(F.replace(text, char, F.lit("")))
    share = lambda char: count(char) / size
    return F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda total, char: total - F.when(
        F.length(char) > 0, share(char) * F.log2(share(char))).otherwise(0.0))


def lexical_features(pages: DataFrame) -> DataFrame:
    """Add FEATURES to rows with url, host and path.

    The last two are shares of all rows: those whose path ends alike (in the same file
    suffix, a slash or neither) and those whose path starts with the same part. Hosts have
    no such feature: rules already judge by host, and labels from rules would only
    teach the trees which hosts have one.
    """
    url = F.coalesce("url", F.lit(""))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    size = F.greatest(F.length(url), F.lit(1))
    rows = pages.withColumns({
        "length": F.length(url), "host_length": F.length("host"),
        "depth": F.size(F.filter(F.split("path", "/"), lambda part: part != "")),
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / size,
        "entropy": entropy(url),
        "parameters": F.size(F.filter(F.split(query, "&"), lambda part: part != "")),
        "labels": F.size(F.split("host", r"\.")),
        "hyphens": F.length(F.regexp_replace("host", "[^-]", "")),
        "_suffix": F.regexp_extract("path", r"(/|\.[0-9A-Za-z]{1,8})$", 1),
        "_section": F.coalesce(F.get(F.split("path", "/"), F.lit(1)), F.lit("")),
    })
    total = pages.agg(F.count("*").alias("_total"))
    for key, share in (("_suffix", "suffix_share"), ("_section", "section_share")):
        counts = rows.groupBy(key).agg(F.count("*").alias("_n")).join(F.broadcast(total)).select(
            key, (F.col("_n") / F.col("_total")).alias(share))
        rows = rows.join(counts, key)
    return rows.withColumns({name: F.col(name).cast("double") for name in FEATURES}).drop("_suffix", "_section")


def train(labelled: DataFrame, sample: int = SAMPLE, trees: int = TREES, depth: int = DEPTH) -> GBTClassificationModel | None:
    """Boosted trees for rows with FEATURES and label (1: block), on at most ``sample`` rows.

    The sample holds the rows with the smallest URL hashes. None without both labels.
    """
    rows = _vectors(labelled.orderBy(F.xxhash64("url"), "url").limit(sample)).select("features", F.col("label").cast("double"))
    rows = rows.repartition(1).persist()
    try:
        if rows.agg(F.count_distinct("label")).first()[0] < 2:
            return None
        return GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=32, seed=7, checkpointInterval=-1).fit(rows)
    finally:
        rows.unpersist()


def _vectors(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None, labelled: DataFrame | None = None) -> DataFrame:
    """page_id, host, path, rule, verdict and block_score of every page's URL.

    verdict is that of the longest fitting rule; elsewhere the trees decide (block
    at a score of 0.5). They learn from ``labelled`` (url, label), or by default from
    the URLs that rules decide, and allow everything when these have one label only.
    Null URLs have an empty host and path. Repeated rows each give a row; other
    columns are ignored.
    """
    rules = RULES if rules is None else rules
    parsed = lambda rows: rows.withColumns({"host": host_of("url"), "path": path_of("url")})
    rows = lexical_features(parsed(pages.select("page_id", F.col("url").cast("string")))).withColumn("rule", rule_of(rules))
    blocked = F.lit(False)
    for rule, verdict in rules.items():
        if verdict == "block":
            blocked = blocked | (F.col("rule") == rule)
    if labelled is None:
        examples = rows.where(F.col("rule").isNotNull()).withColumn("label", blocked.cast("int"))
    else:
        examples = lexical_features(parsed(labelled.select(F.col("url").cast("string"), "label")))
    model = train(examples)
    if model is None:
        scored = rows.withColumn("block_score", F.lit(0.0))
    else:
        scored = (model.setPredictionCol("").setRawPredictionCol("").transform(_vectors(rows))
                  .withColumn("block_score", vector_to_array("probability")[1]))
    by_rule = F.when(F.col("rule").isNull(), None).when(blocked, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce(
        by_rule, F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")).alias("verdict"), "block_score")
