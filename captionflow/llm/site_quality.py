"""Quality classifier for documents that also learns from the site they come from.

A logistic model of the words and symbols in a text gives the evidence of the document itself.
Averages of that evidence per host and per path describe the sites.  Sites with few documents say
little, so empirical Bayes shrinks them: a host towards all hosts, a path towards its host, by as much
as the spread between hosts and between paths suggests.  The site then moves a document's odds, up to a limit, so that a
good site cannot excuse a bad document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from captionflow.llm.staging import Workspace


@dataclass(frozen=True)
class Settings:
    """``most_labels`` bounds the labelled rows the model is fitted on, whatever the corpus size;
    ``site_limit`` is the most that a site can add to a document's log-odds."""

    most_labels: int = 10_000
    min_documents: int = 5
    site_limit: float = 0.5
    least_probability: float = 0.7


def terms(text: Column) -> Column:
    """Words in lower case, runs of symbols, and a mark for how varied the words are."""
    found = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"(\p{L}+|[^\s\p{L}\p{N}]+)"))
    varied = F.floor(10 * F.size(F.array_distinct(found)) / (F.size(found) + 1)).cast("string")
    return F.concat(found, F.array(F.concat(F.lit("varied 0."), varied)))


def fit(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()):
    """Fit the document model; ``labels`` has ``doc_id`` and ``good`` (1 or 0).

    Returns a function from a frame with ``text`` to the same frame with ``evidence``, the log-odds
    that the document is good.  Returns None if no model can be fitted: without labels of both kinds,
    or if no term occurs in enough labelled documents.
    """
    sample = labels.where("good is not null").orderBy(F.xxhash64("doc_id")).limit(settings.most_labels)
    work = Workspace(docs.sparkSession, "site-quality")
    known = work.save(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                      .select(terms(F.col("text")).alias("terms"), F.col("good").cast("double").alias("good")), "labelled")
    often = (known.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").count()
             .where(F.col("count") >= settings.min_documents))
    if known.select("good").distinct().count() < 2 or often.isEmpty():
        return None
    words = CountVectorizer(inputCol="terms", outputCol="_counts", minDF=settings.min_documents, vocabSize=1 << 16, binary=True).fit(known)
    model = LogisticRegression(featuresCol="_counts", labelCol="good", regParam=1e-3, maxIter=60,
                               predictionCol="_class", probabilityCol="_chance", rawPredictionCol="_raw").fit(words.transform(known))

    def score(rows: DataFrame) -> DataFrame:
        scored = model.transform(words.transform(rows.withColumn("terms", terms(F.col("text")))))
        return scored.withColumn("evidence", vector_to_array("_raw")[1]).drop("terms", "_counts", "_raw", "_chance", "_class")
    return score


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, mean: Column) -> DataFrame:
    """How many documents the prior is worth: the spread of group averages around ``mean``, less what
    chance alone explains, sets a beta distribution's weight."""
    chance = mean * (1 - mean)
    spread = F.avg((F.col("good") / F.col("n") - mean) ** 2 - chance / F.col("n"))
    return groups.agg((F.avg(chance) / F.greatest(spread, F.lit(1e-4))).alias("strength"))


def site_posteriors(scored: DataFrame) -> DataFrame:
    """Share of good documents per ``host`` and ``path``, shrunk level by level, with the overall share.

    Input: ``host``, ``path``, ``evidence``.  Sums are combined before the shuffle, so a host with a
    large part of all documents costs no more than others.
    """
    paths = (scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(1 / (1 + F.exp(-F.col("evidence")))).alias("good")))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    overall = hosts.agg((F.sum("good") / F.sum("n")).alias("overall"))
    hosts = hosts.crossJoin(F.broadcast(overall))  # one row
    hosts = (hosts.crossJoin(F.broadcast(_strength(hosts, F.col("overall"))))
             .select("host", "overall", ((F.col("good") + F.col("strength") * F.col("overall")) / (F.col("n") + F.col("strength"))).alias("host_share")))
    paths = paths.join(hosts, "host")
    return (paths.crossJoin(F.broadcast(_strength(paths, F.col("host_share"))))
            .select("host", "path", "overall", "host_share",
                    ((F.col("good") + F.col("strength") * F.col("host_share")) / (F.col("n") + F.col("strength"))).alias("path_share")))


def classify(docs: DataFrame, labels: DataFrame, host: Column, path: Column, settings: Settings = Settings()) -> DataFrame:
    """Judge documents (``doc_id``, ``text``): ``evidence``, ``host_share``, ``path_share``, the
    ``probability`` that each is good, and ``kept``.

    A null text counts as empty; null hosts and paths are sites of their own.  If the labels do not allow
    a model, nothing speaks against any document: the evidence is 0 and all documents are kept.
    """
    score = fit(docs, labels, settings)
    site = [F.coalesce(host.cast("string"), F.lit("")).alias("host"), F.coalesce(path.cast("string"), F.lit("")).alias("path")]
    work = Workspace(docs.sparkSession, "site-quality")
    rows = docs.select("doc_id", "text", *site)
    scored = work.save((score(rows) if score else rows.withColumn("evidence", F.lit(0.0))).drop("text"), "scored")
    shift = _logit(F.col("path_share")) - _logit(F.col("overall"))
    limited = F.greatest(F.lit(-settings.site_limit), F.least(F.lit(settings.site_limit), F.coalesce(F.nanvl(shift, F.lit(0.0)), F.lit(0.0))))
    return (scored.join(site_posteriors(scored), ["host", "path"])
            .withColumn("probability", 1 / (1 + F.exp(-(F.col("evidence") + limited))))
            .withColumn("kept", (F.col("probability") >= settings.least_probability) | F.lit(score is None))
            .select("doc_id", "host", "path", "evidence", "host_share", "path_share", "probability", "kept"))
