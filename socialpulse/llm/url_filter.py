"""URL filtering by host and path rules that also reach the aliases of a page.

A page names its aliases in canonical links and refresh redirects.  Connected components
over those edges are pages known by several addresses.  An address without a rule of
its own takes the decision of its component, where an explicit allow outweighs a block.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse.llm.storage import read_table, written
from socialpulse.operators.graph import connected_components

#: Verdict and rule: a host with all its subdomains, then the start of the path.
RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)([^#]*)"


def host(url: Column) -> Column:
    """The host of a URL with A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path(url: Column) -> Column:
    """The path of a URL, up to its query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, as ``verdict, rule``; null if none."""
    fitting = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        domain, _, rest = rule.partition("/")
        inside = (F.col("host") == domain) | F.endswith("host", F.lit(f".{domain}"))
        found = F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))
        fitting.append(F.when(inside & F.startswith("path", F.lit(f"/{rest}")), found))
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<verdict:string,rule:string>")


def address(url: Column) -> Column:
    """What tells two pages apart: host, path and query; null without a host."""
    return F.when(host(url) != "", F.concat(host(url), F.regexp_extract(url, _URL, 2), F.regexp_extract(url, _URL, 3)))


def alias_links(pages: DataFrame) -> DataFrame:
    """``src, dst``: addresses of pages and of those they name as canonical or redirect to."""
    canonical = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
    refresh = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)"
    named = F.explode(F.array(F.regexp_extract("html", canonical, 1), F.regexp_extract("html", refresh, 1)))
    links = pages.where("html IS NOT NULL AND url IS NOT NULL").select("url", named.alias("target")).where("target != ''")
    scheme = F.regexp_extract("url", r"(?s)^(.*?)://", 1)
    folder = F.regexp_extract(path(F.col("url")), r"(?s)^(.*/)", 1)
    site = F.concat(scheme, F.lit("://"), host(F.col("url")))
    absolute = (
        F.when(F.col("target").contains("://"), F.col("target"))
        .when(F.startswith("target", F.lit("//")), F.concat(scheme, F.lit(":"), "target"))
        .when(F.startswith("target", F.lit("/")), F.concat(site, "target"))
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), F.col("target")))
    )
    ends = links.select(address(F.col("url")).alias("src"), address(absolute).alias("dst"))
    return ends.where("src IS NOT NULL AND dst IS NOT NULL").distinct()


def judge_pages(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page (``page_id, url, html``).

    The page's own rule decides; without one, the rules of its aliases, allow before
    block; without those it is allowed.  A null or malformed URL has an empty host and
    is allowed.  Repeated rows are judged each.
    """
    links = written(alias_links(pages), "page-aliases")
    ends = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    url = F.concat(F.lit("x://"), "node")
    ruled = (
        connected_components(ends, links)
        .withColumns({"host": host(url), "path": path(url)})
        .withColumn("found", matching_rule(rules))
    )
    # "allow" comes first in the alphabet, so the least verdict lets it outweigh a block.
    decided = ruled.groupBy("label").agg(F.min("found.verdict").alias("shared")).where("shared IS NOT NULL")
    aliases = ruled.join(decided, "label").select(F.col("node").alias("address"), "shared")
    judged = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), address(F.col("url")).alias("address"))
    judged = judged.withColumn("found", matching_rule(rules)).join(aliases, "address", "left")
    verdict = F.coalesce("found.verdict", "shared", F.lit("allow"))
    return judged.select("page_id", "host", "path", "found.rule", verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be used, with the rule that fits it."""
    return judge_pages(read_table(spark, root, "pages", "page_id long, url string, html string"))
