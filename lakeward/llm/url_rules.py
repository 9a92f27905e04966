"""Allow or block URLs by curated rules and by association rules mined from judged URLs.

A URL is a set of tokens: the labels of its host and the segments of its path. FP-growth finds token
combinations that go with a verdict; those with enough support and confidence become rules. An index
from one token of each rule to the rule finds the rules that may match a URL.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.session import cut_lineage, stored

LEAST_SUPPORT, LEAST_CONFIDENCE = 0.002, 0.9
LONGEST_RULE = 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"^(?s)(?:.*?)://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def tokens_of(host: Column, path: Column) -> Column:
    """Host labels and path segments; of a number only its first digit and its length are kept."""
    segments = F.filter(F.split(F.regexp_replace(path, r"\.\w+$", ""), "/"), lambda x: x != "")
    shape = lambda x: F.when(x.rlike("^[0-9]+$"), F.concat(F.left(x, F.lit(1)), F.repeat(F.lit("#"), F.length(x) - 1))).otherwise(x)
    labels = F.filter(F.split(host, r"\."), lambda x: x != "")
    return F.array_sort(F.array_distinct(F.concat(
        F.transform(labels, lambda x: F.concat(F.lit("host "), x)),
        F.transform(segments, lambda x: F.concat(F.lit("path "), shape(x))))))


def curated(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest of ``rules`` that fits, as a struct of rule and verdict; null if none does.

    A rule such as ``example.org/en/`` fits its host and all subdomains where the path starts like its own.
    """
    fits = []
    for rule, verdict in rules:
        own_host, slash, own_path = rule.partition("/")
        fit = ((host == own_host) | F.endswith(host, F.lit("." + own_host))) & F.startswith(path, F.lit(slash + own_path))
        fits.append(F.when(fit, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"),
                                         F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array_compact(F.array(*fits)))


def mine(judged: DataFrame, least_support: float = LEAST_SUPPORT, least_confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """Rules from ``judged`` (tokens, verdict): tokens, verdict, confidence.

    Rules that add tokens to a shorter rule with the same verdict and no less confidence are left out.
    """
    baskets = judged.select(F.concat("tokens", F.array(F.concat(F.lit("= "), "verdict"))).alias("items"))
    if baskets.isEmpty():
        return judged.sparkSession.createDataFrame([], "tokens array<string>, verdict string, confidence double")
    model = FPGrowth(itemsCol="items", minSupport=least_support, minConfidence=least_confidence).fit(baskets)
    found = cut_lineage(model.associationRules.where(F.startswith(F.col("consequent")[0], F.lit("= ")))
                        .where(F.size("antecedent") <= LONGEST_RULE)
                        .select(F.array_sort("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], 3, 99).alias("verdict"),
                                "confidence"))
    shorter = found.select(F.col("tokens").alias("less"), "verdict", F.col("confidence").alias("as_sure"))
    longer = found.where(F.size("tokens") > 1).withColumn("less", F.explode(F.expr(
        "flatten(transform(tokens, x -> array(array(x), array_remove(tokens, x))))")))
    spare = longer.join(shorter, ["less", "verdict"]).where("as_sure >= confidence").select("tokens", "verdict").distinct()
    return found.join(spare, ["tokens", "verdict"], "left_anti")


def best_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """For each distinct ``tokens`` of ``urls`` that some rule matches, the surest: tokens, verdict, confidence."""
    index = rules.select(F.element_at("tokens", -1).alias("token"), F.col("tokens").alias("needs"), "verdict", "confidence")
    return (urls.select("tokens").distinct().withColumn("token", F.explode("tokens")).join(index, "token")
            .where(F.size(F.array_except("needs", "tokens")) == 0)
            .groupBy("tokens").agg(F.max(F.struct("confidence", F.size("needs"), "verdict")).alias("best"))
            .select("tokens", "best.verdict", "best.confidence"))


def judge(pages: DataFrame, rules: list[tuple[str, str]], default: str = "allow") -> DataFrame:
    """Judge every row of ``pages`` (page_id, url): page_id, host, path, rule, verdict, confidence.

    Where a curated rule fits, its verdict holds, and these URLs are what further rules are mined from.
    The others get the verdict of the surest mined rule, or ``default``. A null url or one without
    ``://`` has an empty host and path. Rows that repeat are judged one by one; other columns are ignored.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    urls = (pages.select("page_id", host.alias("host"), path.alias("path"))
            .withColumn("fit", curated(F.col("host"), F.col("path"), rules))
            .select("page_id", "host", "path", "fit.rule", F.col("fit.verdict").alias("given"),
                    tokens_of(F.col("host"), F.col("path")).alias("tokens")))
    urls = stored(urls, "url-tokens")
    mined = mine(urls.where("given is not null").select("tokens", F.col("given").alias("verdict")))
    found = stored(best_rule(urls.where("given is null"), mined), "url-verdicts")
    return (urls.join(found, "tokens", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("given", "verdict", F.lit(default)).alias("verdict"),
                    F.when(F.col("given").isNull(), F.col("confidence")).alias("confidence")))
