"""Text quality with evidence from the site: hierarchical empirical Bayes.

A text classifier judges each document by itself. Its probabilities are summed
per host and per path below it. Hosts are shrunk towards the share of good
text overall, and paths towards their host; how far depends on how much sites
really differ, which is estimated from the same sums. A document's own
evidence is left out of what its host and path say about it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.quality_rules import QualityModel, quality_measures
from ledgerline.session import stored

LEAST_STRENGTH, MOST_STRENGTH = 2.0, 1000.0
KEEP_PROBABILITY = 0.5


def _log_odds(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def prior_strength(sites: DataFrame, mean: float) -> float:
    """How many documents a site needs to outweigh its prior.

    ``sites`` has (documents, good). By moments of a beta-binomial: the less
    sites of some size differ beyond chance, the stronger the prior.
    """
    spread = sites.where("documents > 1").agg(
        F.sum(F.col("documents") * F.pow(F.col("good") / F.col("documents") - mean, 2)),
        F.sum("documents"), F.count("*")).first()
    chance = mean * (1 - mean)
    if not spread[1] or chance <= 0:
        return MOST_STRENGTH
    between = (spread[0] - spread[2] * chance) / spread[1]
    return min(MOST_STRENGTH, max(LEAST_STRENGTH, chance / max(between, 1e-9) - 1))


def site_quality(documents: DataFrame, model: QualityModel, host: Column,
                 path: Column) -> DataFrame:
    """doc_id, p_text, p_host, p_path, quality and kept for each document.

    ``quality`` adds the path's log-odds, relative to all text, to the
    document's own. NULL hosts and paths are sites of their own. NULL and empty
    texts have no evidence but their site's.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    scored = stored(documents.select(
        "doc_id", F.coalesce(host.cast("string"), F.lit("\0")).alias("host"),
        F.coalesce(path.cast("string"), F.lit("\0")).alias("path"),
        quality_measures(documents, model, text)["p_good"].alias("p_text")), "site-evidence")
    sums = (F.count("*").alias("documents"), F.sum("p_text").alias("good"))
    paths = stored(scored.groupBy("host", "path").agg(*sums), "site-paths")
    hosts = paths.groupBy("host").agg(F.sum("documents").alias("documents"),
                                      F.sum("good").alias("good"))
    total = hosts.agg(F.sum("documents"), F.sum("good")).first()
    mean = total[1] / total[0] if total[0] else 0.5
    host_prior, path_prior = prior_strength(hosts, mean), prior_strength(paths, mean)
    sites = paths.join(hosts.select("host", F.col("documents").alias("host_documents"),
                                    F.col("good").alias("host_good")), "host")
    p_host = ((F.col("host_good") - F.col("p_text") + host_prior * mean)
              / (F.col("host_documents") - 1 + host_prior))
    p_path = ((F.col("good") - F.col("p_text") + path_prior * F.col("p_host"))
              / (F.col("documents") - 1 + path_prior))
    quality = 1 / (1 + F.exp(-(_log_odds(F.col("p_text")) + _log_odds(F.col("p_path"))
                               - _log_odds(F.lit(mean)))))
    return (scored.join(sites, ["host", "path"])
            .withColumn("p_host", p_host).withColumn("p_path", p_path)
            .withColumn("quality", quality)
            .select("doc_id", "p_text", "p_host", "p_path", "quality",
                    (F.col("quality") >= KEEP_PROBABILITY).alias("kept")))
