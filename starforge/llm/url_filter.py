"""URL filter: listed rules first, then a character model that knows accepted and rejected URLs.

URLs that a rule accepts or rejects train two character models. Each predicts the next character
from up to three before it, and mixes in shorter contexts the more, the less it has seen of a long
one. A URL without a rule is judged by the difference of its log-likelihoods per character, against
a threshold calibrated on the URLs with a rule.

All steps are DataFrame operations. Probabilities are worked out once per distinct character
sequence and joined to the places where it stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import cut_lineage

ALLOW, BLOCK = "allow", "block"
# Rules as (verdict, host, path): each fits the host and its subdomains.
DEFAULT_RULES = [
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
]

SEQUENCE = 4          # characters: three of context and the one to predict
CONTEXT_WEIGHT = 4.0  # counts that a shorter context stands for
ALPHABET = 256
START, END = "\u0002", "\u0003"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path; both empty for a null URL or one without `://`."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as a struct (rule, verdict), or null. Ties go to the first one."""
    ordered = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
            for verdict, h, p in ordered]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def sequences(texts: DataFrame) -> DataFrame:
    """`texts` with a row for each character of `text`, and one for its end: the character behind
    the three before it."""
    padded = F.concat(F.lit(START * (SEQUENCE - 1)), F.col("text"), F.lit(END))
    return texts.withColumn("seq", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("text") + 1), lambda i: F.substring(padded, i, F.lit(SEQUENCE)))))


def sequence_scores(counts: DataFrame) -> DataFrame:
    """seq, gain: log-likelihood of the last character among accepted URLs less that among rejected
    ones. `counts` holds every distinct sequence with its accepted and rejected occurrences."""
    sums = lambda key: counts.groupBy(key.alias("key")).agg(F.sum("accepted").alias("a"), F.sum("rejected").alias("r"))
    out = counts.select("seq", F.lit(1 / ALPHABET).alias("pa"), F.lit(1 / ALPHABET).alias("pr"))
    total = counts.agg(F.sum("accepted").alias("ca"), F.sum("rejected").alias("cr"))
    for size in range(1, SEQUENCE + 1):
        tail = F.substring("seq", SEQUENCE - size + 1, size)
        out = out.join(sums(tail), tail == F.col("key")).drop("key")
        if size == 1:
            out = out.join(F.broadcast(total), how="cross")  # one row
        else:
            context = F.substring("seq", SEQUENCE - size + 1, size - 1)
            out = out.join(sums(context).toDF("key", "ca", "cr"), context == F.col("key")).drop("key")
        mixed = lambda n, p, c: (F.col(n) + CONTEXT_WEIGHT * F.col(p)) / (F.col(c) + CONTEXT_WEIGHT)
        out = out.select("seq", mixed("a", "pa", "ca").alias("pa"), mixed("r", "pr", "cr").alias("pr"))
    return out.select("seq", (F.log("pa") - F.log("pr")).alias("gain"))


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Add host, path, rule, verdict and score to `pages` (url and any other columns).

    The rule decides where there is one. Otherwise `score`, the mean log-likelihood difference per
    character, decides: at or above the threshold the URL is accepted. The threshold lies halfway
    between the median scores of accepted and of rejected URLs. Without URLs of both kinds to learn
    from, URLs without a rule are accepted. Equal URLs get equal verdicts; repeated rows stay. Existing
    columns of the new names are replaced.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.drop("score").withColumns({"host": host, "path": path})
    pages = pages.withColumn("_fit", matching_rule(F.col("host"), F.col("path"),
                                                   DEFAULT_RULES if rules is None else rules))
    # Rules look at host and path alone, the models at the whole URL; each distinct URL has one verdict.
    pages = pages.withColumn("_text", F.coalesce("url", F.lit("")))
    texts = cut_lineage(pages.groupBy(F.col("_text").alias("text")).agg(F.first("_fit.verdict").alias("known")))
    placed = sequences(texts)
    counts = cut_lineage(placed.groupBy("seq").agg(F.count_if(F.col("known") == ALLOW).alias("accepted"),
                                                   F.count_if(F.col("known") == BLOCK).alias("rejected")))
    scores = cut_lineage(placed.join(sequence_scores(counts), "seq").groupBy("text")
                         .agg(F.avg("gain").alias("score"), F.first("known").alias("known")))
    middle = lambda kind: F.percentile_approx(F.when(F.col("known") == kind, F.col("score")), 0.5)
    threshold = scores.agg(((middle(ALLOW) + middle(BLOCK)) / 2).alias("threshold")).first()[0]
    accepted = F.lit(True) if threshold is None else F.col("score") >= threshold
    return (pages.join(scores.select(F.col("text").alias("_text"), "score"), "_text", "left")
            .withColumns({"rule": F.col("_fit.rule"),
                          "verdict": F.coalesce("_fit.verdict", F.when(accepted, ALLOW).otherwise(BLOCK))})
            .drop("_fit", "_text"))


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "score")
