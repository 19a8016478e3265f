"""Allow or block URLs: rules first, gradient-boosted trees for the rest.

The trees see only how a URL is written: lengths, depth, digits, entropy,
parameters, and how often other URLs with the same host suffix, or the same
first folder below it, were blocked.  They learn from the URLs that the rules
decide.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexis.llm.common import Scratch
from lexis.session import broadcast_small
from lexis.sources.tables import table

#: (verdict, host and path): a rule fits its host and all subdomains, below its path.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))
#: Different labelled URLs that the trees learn from at most, taken by hash.  How often a suffix was blocked is counted on all.
MAX_EXAMPLES = 20_000
FEATURES = ("n_chars", "n_host", "n_path", "depth", "n_labels", "digits", "entropy", "n_params", "suffix_seen", "suffix_blocked", "folder_seen", "folder_blocked")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null or a text without "://"."""
    # (?s) lets a dot stand for line breaks too; the first "://" counts.
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), ascii_uppercase, ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Index of the longest rule that fits, or null."""
    found = []
    for i, (_, rule) in sorted(enumerate(rules), key=lambda r: -len(r[1][1])):
        own, slash, below = rule.partition("/")
        found.append(F.when(((host == own) | host.endswith(f".{own}")) & path.startswith(slash + below), F.lit(i)))
    return F.coalesce(*found, F.lit(None).cast("int"))


def with_places(urls: DataFrame) -> DataFrame:
    """Add ``suffix``, the last two labels of the host, and ``folder``, the suffix and the first folder of the path."""
    suffix = F.regexp_extract("host", r"[^.]+\.[^.]+$|[^.]*$", 0)
    return urls.withColumn("suffix", suffix).withColumn("folder", F.concat(suffix, F.regexp_extract("path", "^/[^/]*/", 0)))


def lexical(urls: DataFrame) -> DataFrame:
    """Add the features that depend on (url, host, path) alone, and the places that the URL belongs to."""
    url = F.coalesce("url", F.lit(""))
    query = F.regexp_extract("_u", r"\?([^#]*)", 1)

    def bits(c: Column) -> Column:
        share = F.lit(1) - F.length(F.replace(F.col("_u"), c, F.lit(""))) / F.length("_u")
        return F.when(c == "", 0.0).otherwise(-share * F.log2(share))

    return (with_places(urls).withColumn("_u", url)
            .withColumn("n_chars", F.length("_u")).withColumn("n_host", F.length("host")).withColumn("n_path", F.length("path"))
            .withColumn("depth", F.regexp_count("path", F.lit("/")))
            .withColumn("n_labels", F.regexp_count("host", F.lit("[^.]+")))
            .withColumn("digits", F.regexp_count("_u", F.lit("[0-9]")) / F.greatest(F.length("_u"), F.lit(1)))
            .withColumn("entropy", F.aggregate(F.array_distinct(F.split("_u", "")), F.lit(0.0), lambda s, c: s + bits(c)))
            .withColumn("n_params", F.regexp_count(query, F.lit("[^&]+"))).drop("_u"))


def judge_urls(scratch: Scratch, urls: DataFrame, rules: Sequence[tuple[str, str]] = RULES, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """Add host, path, rule and verdict to rows with ``url``; columns of these names are replaced.

    The rule's verdict holds where one fits.  Elsewhere the trees decide; if
    the rules decide no URL, or all of them alike, there is nothing to learn
    and the more frequent verdict (allow on a tie) holds.
    """
    host, path = split_url(F.col("url"))
    own = urls.drop("host", "path", "rule", "verdict")
    split = own.withColumn("host", host).withColumn("path", path)
    ruled = split.withColumn("_rule", rule_for(F.col("host"), F.col("path"), rules))
    blocked = F.coalesce(*(F.when(F.col("_rule") == i, F.lit(float(v == "block"))) for i, (v, _) in enumerate(rules)), F.lit(None).cast("double"))
    name = F.coalesce(*(F.when(F.col("_rule") == i, F.lit(r)) for i, (_, r) in enumerate(rules)), F.lit(None).cast("string"))
    ruled = ruled.withColumn("_blocked", blocked).withColumn("rule", name)

    labelled = ruled.where("_blocked is not null").select("url", "host", "path", "_blocked")
    seen = scratch.save(with_places(labelled).groupBy("suffix", "folder", "_blocked").count(), "places")
    counts = {r._blocked: r["n"] for r in seen.groupBy("_blocked").agg(F.sum("count").alias("n")).collect()}
    if len(counts) < 2:
        verdict = F.lit("block" if counts.get(1.0) else "allow")
        return ruled.withColumn("verdict", F.when(F.col("_blocked") == 1, "block").when(F.col("_blocked") == 0, "allow").otherwise(verdict)).drop("_rule", "_blocked")

    usual = counts[1.0] / sum(counts.values())
    places = {name: broadcast_small(scratch.save(seen.groupBy(name).agg(
        F.sum("count").alias("_n"), F.sum(F.col("_blocked") * F.col("count")).alias("_n_blocked")), name)) for name in ("suffix", "folder")}
    different = labelled.groupBy("url", "host", "path", "_blocked").agg(F.count("*").alias("_copies"))
    known = scratch.save(lexical(different.orderBy(F.xxhash64("url"), "url").limit(max_examples)), "examples")
    to_vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")

    def described(rows: DataFrame, copies: Column) -> DataFrame:
        """With what the other URLs of each place say; a place with few or none stays near the overall share."""
        for name, place in places.items():
            rows = rows.join(place, name, "left").fillna({"_n": 0, "_n_blocked": 0.0})
            others = F.col("_n") - copies
            blocked = F.col("_n_blocked") - F.when(copies > 0, copies * F.col("_blocked")).otherwise(0)
            rows = (rows.withColumn(f"{name}_seen", F.log1p(others)).withColumn(f"{name}_blocked", (blocked + 5 * usual) / (others + 5))
                    .drop("_n", "_n_blocked"))
        return to_vector.transform(rows)

    trees = GBTClassifier(labelCol="_blocked", maxIter=20, maxDepth=4, stepSize=0.2, seed=5).fit(described(known, F.col("_copies")))
    packed = ruled.select(F.struct(*own.columns).alias("_own"), "url", "host", "path", "rule", "_blocked")
    judged = trees.transform(described(lexical(packed), F.lit(0)))
    verdict = F.when(F.coalesce("_blocked", "prediction") == 1, "block").otherwise("allow")
    return judged.select("_own.*", "host", "path", "rule", verdict.alias("verdict"))


def page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(Scratch(spark, "urls"), pages).select("page_id", "host", "path", "rule", "verdict")
