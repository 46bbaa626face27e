"""Allow and block rules for web addresses, matched with a sort-merge range join.

A host is written in reverse (``www.example.net`` becomes ``net.example.www``)
and followed by ``#``, which neither part can hold, and the path, so that everything a rule covers starts with the
rule's key and forms one interval of the sorted keys.  Rules and pages are
sorted together; a sweep over the sorted rows carries the stack of nested rules
that began last, and a page drops from it what has already ended.  As a rule
holds for subdomains too, a page is looked up once for each parent of its host.

Pages are dealt to the sweeps by a hash of the whole row, never by host, so a
host with a third of all pages is spread over all tasks; each sweep gets all
rules.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Rules that apply to crawled pages by default: action, host and start of the path.
DEFAULT_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
# After "://": the host up to "/", "?", "#" or the end, then the path up to "?", "#" or the end.
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

# Ends the host in a key, so that a rule for "net" without a path does not cover "network".
HOST_END = "#"


def nested_rules(rules: DataFrame) -> DataFrame:
    """One row per rule key with the stack of rules whose interval holds it, itself included, outermost first.

    ``rules`` has action, host and path.  Of rules with one host and path, block wins.
    """
    keyed = (rules.select("action", F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"))
             .withColumn("key", F.concat(_reversed("host"), F.lit(HOST_END), "path"))
             .groupBy("key", F.concat("host", "path").alias("rule")).agg(F.max("action").alias("action")))
    outer = keyed.select(F.col("key").alias("start"), F.struct(F.length("key").alias("n"), "key", "rule", "action").alias("outer"))
    starts = keyed.select("key", F.explode(F.sequence(F.lit(0), F.length("key"))).alias("n"))
    starts = starts.withColumn("start", F.expr("left(key, n)"))
    return starts.join(outer, "start").groupBy("key").agg(F.sort_array(F.collect_list("outer")).alias("stack"))


def _reversed(host: str) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow", sweeps: int | None = None) -> DataFrame:
    """Give every page the verdict of the longest rule that fits its address.

    A rule fits its host and all subdomains if the path starts with the
    rule's.  Returns one row per input row: the id, ``host`` (A-Z in lower
    case), ``path``, ``rule`` (host and path of the rule, null if none fits)
    and ``verdict``.  An address that is null or has no ``://`` has an empty
    host and path and gets ``default``.  Repeated rows give repeated results;
    other columns are ignored.
    """
    spark = pages.sparkSession
    n = sweeps or int(spark.conf.get("spark.sql.shuffle.partitions"))
    url = F.coalesce(url_col, F.lit(""))
    parts = pages.select(
        F.col(id_col).alias("id"),
        F.translate(F.regexp_extract(url, URL_PARTS, 1), string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        F.regexp_extract(url, URL_PARTS, 2).alias("path"))
    labels = F.reverse(F.split("host", r"\."))
    lookups = (parts.withColumn("labels", labels)
               .withColumn("k", F.explode(F.sequence(F.lit(1), F.size("labels"))))
               .select("id", "host", "path", F.size("labels").alias("parents"),
                       F.concat(F.array_join(F.slice("labels", F.lit(1), F.col("k")), "."), F.lit(HOST_END), "path").alias("key"),
                       F.lit(1).alias("kind"), F.pmod(F.xxhash64("id", "host", "path", "k"), F.lit(n)).alias("sweep")))
    begins = nested_rules(rules).select("key", "stack", F.lit(0).alias("kind"),
                                        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias("sweep"))
    order = Window.partitionBy("sweep").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    swept = (lookups.unionByName(begins, allowMissingColumns=True)
             .withColumn("stack", F.last("stack", ignorenulls=True).over(order)).where("kind = 1"))
    fitting = F.filter("stack", lambda r: F.col("key").startswith(r["key"]))
    judged = (swept.withColumn("fit", F.try_element_at(fitting, F.lit(-1)))
              .groupBy("id", "host", "path")
              .agg(F.max(F.when(F.col("fit").isNotNull(),
                                F.struct(F.length("fit.rule").alias("length"), F.col("fit.rule"), F.col("fit.action")))).alias("best"),
                   (F.count(F.lit(1)) / F.first("parents")).cast("int").alias("copies")))
    return (judged.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.action", F.lit(default)).alias("verdict")))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the default rules for every crawled page."""
    rows = [F.struct(F.lit(a).alias("action"), F.lit(h).alias("host"), F.lit(p).alias("path")) for a, h, p in DEFAULT_RULES]
    rules = spark.range(1).select(F.inline(F.array(*rows)))
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), rules)
