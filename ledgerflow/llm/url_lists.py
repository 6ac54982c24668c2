"""Filter page captures by dated host lists, as the lists stood when a page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: str) -> Column:
    """Host of a URL column in lower case, without user, port or closing dot; '' if it has none."""
    authority = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#\\]*)", 1)
    return F.rtrim(F.regexp_replace(F.lower(authority), r"^.*@|:[0-9]*$", ""), F.lit("."))


def active_periods(entries: DataFrame) -> DataFrame:
    """Turn dated list entries into periods in which a domain has one verdict.

    ``entries`` has ``domain, listed_at, verdict`` (``block``, ``allow``, or ``none``
    to take the domain off the list). An entry holds from its time until the domain's
    next one. Of entries at the same time the greatest verdict in text order counts.
    Entries without a domain or a time are ignored.
    """
    dated = (
        entries.select(F.lower(F.btrim("domain", F.lit(" ."))).alias("domain"), "listed_at", "verdict")
        .filter("domain != '' and listed_at is not null")
        .groupBy("domain", "listed_at").agg(F.max("verdict").alias("verdict"))
    )
    until = F.lead("listed_at").over(Window.partitionBy("domain").orderBy("listed_at"))
    return dated.select("domain", F.col("listed_at").alias("since"), until.alias("until"), "verdict").filter(
        F.col("verdict").isin("block", "allow"))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge every capture by the list entries active when it was fetched.

    ``captures`` has ``page_id, url, fetched_at``. An entry covers its domain and all
    subdomains; of several active ones the longest domain decides. Returns ``page_id,
    host, fetched_at, domain`` (the deciding entry, else null), ``verdict`` and
    ``kept``. Captures without a host, a fetch time or an active entry are kept.
    Repeated captures are judged row by row; empty tables give an empty result or keep
    every capture.

    Distinct hosts, not captures, are matched with the list. Each host then carries its
    periods as one array, so captures take part in a single join on their host, which
    adaptive execution splits for very common hosts.
    """
    seen = captures.select("page_id", host_of("url").alias("host"), "fetched_at")
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda at: F.array_join(F.slice(labels, at, F.size(labels)), "."))
    covered = seen.filter("host != ''").select("host").distinct().select("host", F.explode(ends).alias("domain"))
    period = F.struct(F.length("domain").alias("length"), "domain", "since", "until", "verdict")
    timelines = (covered.join(active_periods(entries), "domain")
                 .groupBy("host").agg(F.collect_list(period).alias("periods")))

    def holds(period: Column) -> Column:
        return (period["since"] <= F.col("fetched_at")) & (
            period["until"].isNull() | (F.col("fetched_at") < period["until"]))

    deciding = F.array_max(F.filter("periods", holds))
    return (
        seen.join(timelines, "host", "left").withColumn("entry", deciding)
        .select("page_id", "host", "fetched_at", "entry.domain", "entry.verdict",
                (F.coalesce("entry.verdict", F.lit("allow")) != "block").alias("kept"))
    )
