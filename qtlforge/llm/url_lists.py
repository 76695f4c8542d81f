"""Block lists applied as they stood when each page was fetched.

Lists change: domains are entered and taken off again.  The dated entries become intervals
in which a domain was listed, and every capture is joined with the intervals that hold its
fetch time, for its host and each domain above it.  Captures of one host at one time
are looked up once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def host_of(url: str | Column) -> Column:
    """The host of a URL in lower case, without a last dot; null if there is none."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^:/?#]+)", 1)
    return F.nullif(F.rtrim(F.lower(host), F.lit(".")), F.lit(""))


def listed_intervals(entries: DataFrame) -> DataFrame:
    """(domain, list, since, until) from dated entries (domain, list, at, listed).

    An entry holds until the next one of its domain and list; the last holds on (null).
    Of entries at one time, one that lists the domain wins.  Entries with a null are left out.
    """
    clean = entries.select(F.rtrim(F.lower("domain"), F.lit(".")).alias("domain"), "list", "at", "listed").dropna()
    each = clean.groupBy("domain", "list", "at").agg(F.max("listed").alias("listed"))
    after = F.lead("at").over(Window.partitionBy("domain", "list").orderBy("at"))
    return each.withColumn("until", after).where("listed").select("domain", "list", F.col("at").alias("since"), "until")


def judged_captures(captures: DataFrame, entries: DataFrame, url: str = "url", at: str = "fetched_at") -> DataFrame:
    """``captures`` with ``host``, ``lists`` (that held it when fetched, in order) and ``allowed``.

    Columns of these names in ``captures`` are replaced.  A capture without a host or
    time is on no list and is allowed.  Repeated rows come back as they are.
    """
    keep = captures.drop("host", "lists", "allowed")
    rows = keep.withColumn("host", host_of(F.col(url)))
    looked = rows.select("host", F.col(at).alias("__at")).dropna().distinct()
    parts = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.concat_ws(".", F.slice(parts, i, F.size(parts))))
    domains = looked.withColumn("domain", F.explode(above))
    met = domains.join(listed_intervals(entries), "domain").where("since <= __at and (until is null or __at < until)")
    lists = met.groupBy("host", "__at").agg(F.sort_array(F.collect_set("list")).alias("lists")).withColumnRenamed("host", "__host")
    out = rows.join(lists, (rows["host"] == lists["__host"]) & (rows[at] == lists["__at"]), "left").drop("__host", "__at")
    return out.withColumn("lists", F.coalesce("lists", F.array().cast("array<string>"))).withColumn("allowed", F.size("lists") == 0)
