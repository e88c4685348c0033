"""URL filters: rules first, and boosted trees on lexical features for the rest.

A rule allows or blocks a host with all its subdomains below a path; the
longest rule that fits decides. The trees learn from labelled URLs, by default
those that the rules decide, and judge URLs that no rule fits by how they are
written: lengths, depth, digits, entropy, parameters and how often the host's
suffix was blocked.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlog.session import materialise

ALLOW, BLOCK = "allow", "block"
# A suffix seen less often among the labelled URLs counts as unknown.
LEAST_SUFFIX_URLS = 10


@dataclass(frozen=True)
class Rule:
    """What to do with ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Trees with the suffix statistics of their features; without trees, ``usual`` is every verdict."""

    usual: str
    trees: Any = None
    suffixes: Mapping[str, float] | None = None


def url_host(url: Column) -> Column:
    """What lies between the first :// and the next /, ? or #, in lower case; '' without a ://."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to a ? or #; '' without a ://."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule], field: str = "name") -> Column:
    """The name, or another field, of the longest rule that fits; null if none does."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        under = (host == rule.host) | F.endswith(host, F.lit("." + rule.host))
        fits = F.when(under & F.startswith(path, F.lit(rule.path)), getattr(rule, field)).otherwise(fits)
    return fits


def _suffix(url: str) -> str:
    return url.partition("://")[2].partition("/")[0].partition("?")[0].partition("#")[0].lower().rpartition(".")[2]


def _entropy(text: str) -> float:
    return sum(n * math.log2(len(text) / n) for n in Counter(text).values()) / max(len(text), 1)


def _features(url: str, suffixes: Mapping[str, float], usual: float) -> list[float]:
    address, _, query = url.partition("#")[0].partition("?")
    host, _, path = address.partition("://")[2].partition("/")
    size = max(len(url), 1)
    return [
        len(url),
        len(host),
        len(path),
        path.count("/"),
        host.count("."),
        host.count("-"),
        sum(c.isdigit() for c in url) / size,
        sum(not c.isalnum() for c in url) / size,
        _entropy(url),
        _entropy(host),
        query.count("&") + bool(query),
        float(url.startswith("https:")),
        suffixes.get(_suffix(url), usual),
    ]


def lexical_features(url: Column, suffixes: Mapping[str, float]) -> Column:
    """The features of each URL as an array of doubles; null URLs count as empty."""
    usual = suffixes.get("", 0.5)

    @F.arrow_udf("array<double>")
    def features(urls: pa.Array) -> pa.Array:
        return pa.array([_features(u or "", suffixes, usual) for u in urls.to_pylist()], pa.list_(pa.float64()))

    return features(url)


def learn_urls(labelled: DataFrame, url: str = "url", verdict: str = "verdict", most_urls: int = 20_000, trees: int = 20, seed: int = 7) -> UrlModel:
    """Boosted trees from URLs labelled allow or block; rows without either label are left out.

    At most ``most_urls`` distinct URLs are learnt from, those of the smallest
    hashes. Every other one serves the suffix statistics and the rest the
    trees, so that no tree sees a statistic of its own label. Without any URL
    all are allowed, and with one label only that one is given.
    """
    chosen = (
        labelled.select(F.col(url).alias("url"), F.col(verdict).alias("verdict"))
        .filter(F.col("url").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy("url")
        .agg(F.max("verdict").alias("verdict"))
        .select("url", (F.col("verdict") == BLOCK).cast("double").alias("label"), F.xxhash64(F.lit(seed), "url").alias("draw"))
    )
    sample = materialise(chosen.orderBy("draw", "url").limit(most_urls))
    shares = {row["label"]: row["n"] for row in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(shares) < 2:
        return UrlModel(BLOCK if 1.0 in shares else ALLOW)
    usual = shares[1.0] / (shares[0.0] + shares[1.0])
    for_suffixes = F.col("draw") % 2 == 0
    suffix = F.substring_index(url_host(F.col("url")), ".", -1)
    counts = (
        sample.filter(for_suffixes)
        .groupBy(suffix.alias("suffix"))
        .agg(F.count("*").alias("n"), F.sum("label").alias("blocked"))
        .filter(F.col("n") >= LEAST_SUFFIX_URLS)
        .collect()  # at most a tenth of the sample
    )
    suffixes = {row["suffix"]: (row["blocked"] + usual) / (row["n"] + 1) for row in counts} | {"": usual}
    rows = sample.filter(~for_suffixes).select("label", array_to_vector(lexical_features(F.col("url"), suffixes)).alias("features"))
    booster = GBTClassifier(maxIter=trees, maxDepth=4, seed=seed)
    fitted = booster.fit(rows).setFeaturesCol("__features").setPredictionCol("__tree_verdict").setRawPredictionCol("").setProbabilityCol("")
    return UrlModel(BLOCK if usual > 0.5 else ALLOW, fitted, suffixes)


def judge_urls(urls: DataFrame, rules: Sequence[Rule], model: UrlModel, url: str = "url") -> DataFrame:
    """``urls`` with __host, __path, __rule and __verdict (allow or block).

    The longest fitting rule decides, else the model. Null and malformed URLs
    have an empty host and path, fit no rule and are judged by the model.
    """
    parts = urls.withColumn("__host", url_host(F.col(url))).withColumn("__path", url_path(F.col(url)))
    host, path = F.col("__host"), F.col("__path")
    judged = parts.withColumn("__rule", fitting_rule(host, path, rules))
    by_rule = fitting_rule(host, path, rules, "verdict")
    if model.trees is None:
        return judged.withColumn("__verdict", F.coalesce(by_rule, F.lit(model.usual)))
    scored = model.trees.transform(judged.withColumn("__features", array_to_vector(lexical_features(F.col(url), model.suffixes))))
    by_trees = F.when(F.col("__tree_verdict") == 1.0, BLOCK).otherwise(ALLOW)
    return scored.withColumn("__verdict", F.coalesce(by_rule, by_trees)).drop("__features", "__tree_verdict")


def rule_labels(urls: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """(url, verdict) of the URLs that a rule decides."""
    verdict = fitting_rule(url_host(F.col(url)), url_path(F.col(url)), rules, "verdict")
    return urls.select(F.col(url).alias("url"), verdict.alias("verdict")).filter(F.col("verdict").isNotNull())
