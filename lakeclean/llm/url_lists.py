"""Block and allow lists as they stood when a page was fetched.

List publishers add and remove domains over time. Each dated entry becomes a validity
interval that ends with the next entry of the same list and domain, and every capture is
judged by the entries active on the day it was fetched: a site listed later, or cleared
earlier, is not held against it. An entry for a domain also covers its subdomains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """Lower-case host of an absolute URL without port or user; NULL if there is none."""
    host = F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:\s]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Intervals [``valid_from``, ``valid_to``) in which a list holds a domain.

    ``entries`` has ``list``, ``domain``, ``dated`` (date) and ``listed`` (true: added, false:
    removed). Of several entries of one day, a removal counts. Entries without list, domain or
    date are ignored; ``valid_to`` is NULL for a domain still listed.
    """
    days = (entries.select("list", F.lower(F.trim("domain")).alias("domain"), "dated", F.coalesce("listed", F.lit(True)).alias("listed"))
            .where("list is not null and domain is not null and dated is not null")
            .groupBy("list", "domain", "dated").agg(F.min("listed").alias("listed")))
    following = Window.partitionBy("list", "domain").orderBy("dated")
    return (days.withColumn("valid_to", F.lead("dated").over(following)).where("listed")
            .select("list", "domain", F.col("dated").alias("valid_from"), "valid_to"))


def judge_captures(captures: DataFrame, entries: DataFrame, capture_id: str = "page_id", url: str = "url",
                   fetched: str = "fetched_on") -> DataFrame:
    """One row per capture: ``capture_id``, ``host``, ``fetched_on``, ``lists`` and ``listed``.

    ``lists`` names in order the lists that held the host or a parent domain on the day of the
    fetch. A capture without host or date is on no list. Lists are evaluated once per host and
    day, so a site with very many captures costs no more than others.
    """
    rows = captures.select(F.col(capture_id).alias("capture_id"), host_of(F.col(url)).alias("host"),
                           F.col(fetched).cast("date").alias("fetched_on"))
    visits = rows.where("host is not null and fetched_on is not null").select("host", "fetched_on").distinct()
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    active = (visits.select("host", "fetched_on", F.explode(parents).alias("domain"))
              .join(validity_intervals(entries), "domain")
              .where("valid_from <= fetched_on and (valid_to is null or fetched_on < valid_to)")
              .groupBy("host", "fetched_on").agg(F.array_sort(F.collect_set("list")).alias("lists")))
    return (rows.join(active, ["host", "fetched_on"], "left")
            .select("capture_id", "host", "fetched_on", F.coalesce("lists", F.array().cast("array<string>")).alias("lists"),
                    F.col("lists").isNotNull().alias("listed")))
