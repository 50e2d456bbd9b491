"""Document quality from the text itself and from the site it comes from.

A logistic classifier over the words and the shape of a text gives each one a first probability
of being good, its evidence. Grouped sums of these give every host, and every path on it, a
posterior quality by empirical Bayes: a path is drawn towards its host and a host towards the
overall mean, the more so the fewer documents it has and the less groups of one parent differ
from each other. The posterior of a document's path, without the document itself, then serves as
the prior for its own evidence.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeclean.llm.samples import stratified
from lakeclean.session import written

WORD_SLOTS = 1 << 18
# Weight of a parent whose groups do not differ, in documents.
MOST = 1e6
# Steps into which each measure of a text's shape is cut, per unit.
STEPS = {"length": 1, "upper": 20, "marks": 20, "bars": 20, "digits": 20, "word_length": 20, "line_length": 1}


def text_features(text: Column) -> dict[str, Column]:
    """Simple shares and lengths that tell running prose from menus, shouting and debris."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))

    def share(symbols: str) -> Column:
        return (F.length(text) - F.length(F.translate(text, symbols, ""))) / size

    lines = F.length(text) - F.length(F.translate(text, "\n", "")) + 1
    return {"length": F.log1p(F.length(text)), "upper": share("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), "marks": share("!#$%&*@^~<>{}[]\\"),
            "bars": share("|"), "digits": share("0123456789"), "word_length": F.least(1 / (share(" \n\t") + 0.01), F.lit(50.0)) / 10,
            "line_length": F.log1p(size / lines)}


def _vectors(rows: DataFrame, text: Column, keep: list[Column]) -> DataFrame:
    """``features`` of each text, hashed: the words that occur in it, and each measure of its shape in steps."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+")
    shape = [F.concat(F.lit(f"{name} "), F.round(value * STEPS[name]).cast("int").cast("string")) for name, value in text_features(text).items()]
    found = rows.select(*keep, F.concat(words, F.array(*shape)).alias("signs"))
    return HashingTF(inputCol="signs", outputCol="features", numFeatures=WORD_SLOTS, binary=True).transform(found)


def fit(documents: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", quality: str = "quality",
        sample_documents: int = 5000) -> LogisticRegressionModel | None:
    """Learn from up to ``sample_documents`` labelled texts of each kind; None if one kind has no text.

    Only the named columns are read, so others may have any name.
    """
    known = labels.select(F.col(doc_id).alias("_id"), F.col(quality).cast("double").alias("label")).where("_id is not null and label in (0, 1)")
    chosen = F.broadcast(stratified(known, "label", "_id", sample_documents))
    texts = documents.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(chosen, "_id")
    rows = written(_vectors(texts, F.col("_text"), [F.col("label")]).select("label", "features"), "quality-sample")
    shares = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if rows.select("label").distinct().count() < 2:
        return None
    weight = F.when(F.col("label") == 1, max(1.0, shares[1.0] / sample_documents)).otherwise(max(1.0, shares[0.0] / sample_documents))
    learner = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=0.001, maxIter=50, standardization=False)
    return learner.fit(rows.withColumn("weight", weight))


def _strength(groups: DataFrame, parents: list[str]) -> float:
    """How many documents the parent's mean weighs as much as, when a group is judged.

    This is the variance of documents within groups over the variance of true means among the groups
    of one parent, both estimated from the sums ``n``, ``good`` and ``squares`` of all groups. Groups that
    differ no more than chance explains get ``MOST``; where no group has two documents, or all
    documents are alike, nothing can be estimated and the result is 1.
    """
    own = groups.groupBy(*parents).agg(
        F.sum("n").alias("n"), F.sum("good").alias("good"), F.sum("squares").alias("squares"), F.count("*").alias("groups"),
        F.sum(F.col("good") ** 2 / F.col("n")).alias("explained"), F.sum(F.col("n").cast("double") ** 2).alias("sizes"))
    r = own.agg(F.sum("n").alias("n"), F.sum("groups").alias("groups"), F.count("*").alias("parents"),
                F.sum(F.col("squares") - F.col("explained")).alias("within"),
                F.sum(F.col("explained") - F.col("good") ** 2 / F.col("n")).alias("between"),
                F.sum(F.col("n") - F.col("sizes") / F.col("n")).alias("spread")).first()
    if not r["n"] or r["n"] == r["groups"] or r["within"] < 1e-9:
        return 1.0
    noise = r["within"] / (r["n"] - r["groups"])
    signal = r["between"] - noise * (r["groups"] - r["parents"])
    return min(MOST, noise * r["spread"] / signal) if signal > 0 else MOST


def evidence(documents: DataFrame, model: LogisticRegressionModel | None, keep: dict[str, str], text: str = "text") -> DataFrame:
    """Probability of good quality of each text by itself, as ``evidence``; 0.5 without a model.

    ``keep`` maps names of further result columns to columns of the input.
    """
    kept = F.struct(*(F.col(c).alias(n) for n, c in keep.items())).alias("kept")
    if model is None:
        return documents.select(kept).select("kept.*", F.lit(0.5).alias("evidence"))
    found = model.transform(_vectors(documents, F.col(text), [kept]))
    return found.select("kept.*", vector_to_array("probability")[1].alias("evidence"))


def score(documents: DataFrame, model: LogisticRegressionModel | None, text: str = "text", doc_id: str = "doc_id",
          host: str = "host", path: str = "path") -> DataFrame:
    """One row per input row: ``doc_id``, ``evidence``, ``host_quality``, ``path_quality``, ``score``, ``predicted``.

    All but the id are probabilities of good quality, ``predicted`` is 1 from 0.5 on. A NULL host
    or path is a group of its own kind: such documents fall back to the next level up. Without a
    model every text's evidence is 0.5.
    """
    return combine(evidence(documents, model, {"doc_id": doc_id, "host": host, "path": path}, text))


def combine(rows: DataFrame) -> DataFrame:
    """The result of ``score`` from rows with ``doc_id``, ``host``, ``path`` and ``evidence``.

    Where sites come from another table, join them to the evidence, so that no text is shuffled.
    """
    rows = written(rows.select("doc_id", "host", "path", "evidence"), "text-evidence")
    sums = [F.sum(c).alias(c) for c in ("n", "good", "squares")]
    paths = written(rows.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("evidence").alias("good"),
                                                     F.sum(F.col("evidence") ** 2).alias("squares")), "site-paths")
    hosts = paths.groupBy("host").agg(*sums)
    known = hosts.where("host is not null")
    total = known.agg(F.sum("good") / F.sum("n")).first()[0]
    mean = 0.5 if total is None else min(max(total, 1e-3), 1 - 1e-3)
    host_strength, path_strength = _strength(known, []), _strength(paths.where("path is not null"), ["host"])

    def posterior(n: str, good: str, mean: Column | float, strength: float) -> Column:
        """Posterior mean without the document itself."""
        others = F.greatest(F.col(n) - 1, F.lit(0))
        return (F.greatest(F.col(good) - F.col("evidence"), F.lit(0.0)) + mean * strength) / (others + strength)

    sites = (paths.join(hosts.withColumnsRenamed({"n": "host_n", "good": "host_good", "host": "_host"}), F.col("host").eqNullSafe(F.col("_host")))
             .select(F.col("host").alias("_host"), F.col("path").alias("_path"), "n", "good", "host_n", "host_good"))
    joined = rows.join(sites, F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path")))
    at_host = F.when(F.col("host").isNull(), F.lit(mean)).otherwise(posterior("host_n", "host_good", F.lit(mean), host_strength))
    at_path = F.when(F.col("path").isNull(), F.col("host_quality")).otherwise(posterior("n", "good", F.col("host_quality"), path_strength))

    def odds(p: Column) -> Column:
        p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
        return p / (1 - p)

    combined = odds(F.col("evidence")) * odds(F.col("path_quality")) / odds(F.lit(mean))
    return (joined.withColumn("host_quality", at_host).withColumn("path_quality", at_path)
            .withColumn("score", combined / (1 + combined))
            .select("doc_id", "evidence", "host_quality", "path_quality", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
