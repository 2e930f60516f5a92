"""Allow and block rules for hosts and paths, looked up by hash.

A URL is expanded into every host suffix and path prefix that some rule could name. The expressions meet the rules on
the first 32 bits of their digests, and the full digests confirm each meeting. Of the rules that fit, the longest decides.
Only narrow rows travel, one shuffle regroups them by page, and a rule list too long for every task is spread over SALTS copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cartwheel.llm.storage import BROADCAST_ROWS, saved

RULES_SCHEMA = "host string, path string, verdict string"
#: The host ends at the first of / ? #, the path at the first of ? #.
URL_PARTS = r"\A(?s:.*?)://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Parts of a hot expression, such as a top-level domain's, when the rules are joined by a shuffle.
SALTS = 16


def url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, URL_PARTS, group), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    # A host holds no slash, so the text before the first one is always the host.
    return F.sha2(F.concat(host, F.lit("/"), path).cast("binary"), 256)


def _coded(rules: DataFrame) -> DataFrame:
    """One row for each place that rules name, with its digest; where they disagree, block wins."""
    host = F.translate("host", UPPER, LOWER)
    whole = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull() & F.col("verdict").isin("allow", "block"))
    return whole.select(host.alias("rule_host"), F.col("path").alias("rule_path"), "verdict").groupBy("rule_host", "rule_path").agg(
        F.max("verdict").alias("rule_verdict")).withColumn("digest", _digest(F.col("rule_host"), F.col("rule_path")))


def _expressions(coded: DataFrame) -> Column:
    """Digests of all places that a row's ``host`` and ``path`` lie in, as far as the rules reach.

    Rules reach to their longest host and to the lengths of their paths. Most paths end in a slash, so a prefix that doesn't
    is only looked up at the lengths of those that don't. A URL of any length thus gives few expressions.
    """
    length, is_open = F.length("rule_path"), ~F.col("rule_path").endswith("/")
    reach = coded.agg(F.max(F.size(F.split("rule_host", r"\."))), F.collect_set(F.when(~is_open, length)), F.collect_set(F.when(is_open, length))).first()
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(reach[0] or 1))),
                           lambda n: F.array_join(F.slice(labels, F.size(labels) - n + 1, n), "."))

    def cut(lengths: list[int]) -> Column:
        known = F.filter(F.array(*map(F.lit, sorted(lengths))).cast("array<int>"), lambda n: n <= F.length("path"))
        return F.transform(known, lambda n: F.substring(F.col("path"), F.lit(1), n))

    prefixes = F.array_union(F.filter(cut(reach[1]), lambda p: p.endswith("/")), cut(reach[2]))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: _digest(s, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """The verdict on each page's ``url``: ``page_id, host, path, rule, verdict``.

    ``rules (host, path, verdict)`` say ``allow`` or ``block``. A rule fits its host and all subdomains if the URL's path starts
    with the rule's. The longest fitting rule wins, then the one with the longer host, then block. Without one, ``rule`` is null
    and the verdict is ``otherwise``. A URL that is null or has no ``://`` has an empty host and path. Rules with a null or
    another verdict are ignored. Repeated pages stay repeated; other columns are ignored.
    """
    coded = saved(_coded(rules), "url_rules")
    small = coded.count() <= BROADCAST_ROWS
    salts = 1 if small else SALTS
    copies = (coded.withColumn("short", F.substring("digest", 1, 8))
              .withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long")))))
    url = F.col("url")
    counted = (pages.select("page_id", F.translate(url_part(url, 1), UPPER, LOWER).alias("host"), url_part(url, 2).alias("path"))
               .groupBy("page_id", "host", "path").agg(F.count(F.lit(1)).alias("rows")))
    keys = ["page_id", "host", "path", "rows"]
    wanted = (counted.select(*keys, F.explode_outer(_expressions(coded)).alias("wanted"))
              .withColumn("short", F.substring("wanted", 1, 8)).withColumn("salt", F.pmod(F.xxhash64("page_id", "path"), F.lit(salts))))
    met = wanted.join(F.broadcast(copies) if small else copies, ["short", "salt"], "left")
    size = F.length("rule_host") + F.length("rule_path")
    fit = F.when(F.col("wanted") == F.col("digest"), F.struct(
        size.alias("size"), F.length("rule_host").alias("host_size"), (F.col("rule_verdict") == "block").alias("blocks"),
        F.concat("rule_host", "rule_path").alias("rule"), F.col("rule_verdict").alias("verdict")))
    return (met.groupBy(*keys).agg(F.max(fit).alias("best"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")))
