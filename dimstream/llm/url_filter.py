"""Allow and block decisions for URLs from a list of hosts and paths.

A listed entry such as ``example.com/en/`` fits its host, all subdomains and
every path that starts with its path.  A URL is therefore looked up under
each end of its host with each listed length of its path, and once more with
``*`` for the top-level domain, as in ``example.*``.  A blocked Bloom
filter of the list, small enough to be part of the query, drops the lookups
that can't succeed; an exact hash join decides on the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimstream.llm.bloom import possible

#: Decisions for the sites of the crawl, as (entry, verdict).
CRAWL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)

#: Sites whose pages are not wanted, under any top-level domain, unless a rule
#: allows them.
BLOCKED_SITES = (
    "ads-track.example.*",
    "adult-x.example.*",
    "casino-win.example.*",
    "cheap-pills.example.*",
    "free-bets.example.*",
    "spam-farm.example.*",
)


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end,
    with A-Z in lower case; empty without ``://`` and for null."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, blocked: DataFrame | None = None, url_col: str = "url") -> DataFrame:
    """The pages with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has columns ``entry`` (host and path, in canonical form; the
    host's last label may be ``*`` for any) and ``verdict``; the longest rule
    that fits decides.  Without one, a URL that
    an ``entry`` of ``blocked`` fits is blocked and any other allowed, with a
    null ``rule``.  Null URLs and those without ``://`` have no host and no
    path, so nothing fits them.  Of rules that repeat an entry, the last
    verdict in order counts; null entries are ignored.  Repeated pages are
    judged alike; columns of the four new names are replaced.
    """
    new = ("host", "path", "rule", "verdict")
    rules = rules.select("entry", "verdict", F.lit(True).alias("is_rule"))
    if blocked is not None:
        rules = rules.unionByName(blocked.select("entry", F.lit("block").alias("verdict"), F.lit(False).alias("is_rule")))
    best = F.max(F.struct("is_rule", "verdict")).alias("best")
    rules = rules.where("entry is not null").groupBy("entry").agg(best).select("entry", "best.*")
    # Entries have few different path lengths, at most the length of a URL.
    length = F.length("entry") - F.coalesce(F.nullif(F.instr("entry", "/"), F.lit(0)), F.length("entry") + 1) + 1
    entry_labels = F.size(F.split(F.substring_index("entry", "/", 1), r"\."))
    known = rules.groupBy(length.alias("length")).agg(F.max(entry_labels).alias("labels")).collect()
    if not known:
        return _with_verdicts(pages, url_col, new, None)

    urls = pages.select(url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path")).distinct()
    labels = F.split("host", r"\.")
    # No entry fits by an end of the host with more labels than any entry has.
    first = F.greatest(F.lit(1), F.size(labels) - max(r["labels"] for r in known) + 1)
    ends = F.transform(F.sequence(first, F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    any_domain = F.transform(ends, lambda end: F.regexp_replace(end, r"[^.]+$", "*"))
    lengths = F.filter(F.array(*[F.lit(r["length"]) for r in known]), lambda n: n <= F.length("path"))
    lookups = (
        urls.where("host <> ''")
        .select("host", "path", F.explode(F.concat(ends, any_domain)).alias("end"), lengths.alias("lengths"))
        .select("host", "path", "end", F.explode("lengths").alias("length"))
        .select("host", "path", F.concat("end", F.substring(F.col("path"), F.lit(1), F.col("length"))).alias("entry"))
    )
    lookups = possible(lookups, rules, "entry")
    rule = F.when(F.col("is_rule"), F.col("entry")).alias("rule")
    longest = F.max_by(F.struct(rule, "verdict"), F.struct("is_rule", F.length("entry"), "entry"))
    found = lookups.join(rules, "entry").groupBy("host", "path").agg(longest.alias("best"))
    return _with_verdicts(pages, url_col, new, found)


def _with_verdicts(pages: DataFrame, url_col: str, new: tuple, found: DataFrame | None) -> DataFrame:
    kept = [c for c in pages.columns if c not in new]
    url = F.col(f"`{url_col}`")
    judged = pages.select(*[F.col(f"`{c}`") for c in kept], url_host(url).alias("host"), url_path(url).alias("path"))
    if found is None:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    verdict = F.coalesce("best.verdict", F.lit("allow")).alias("verdict")
    judged = judged.join(found, ["host", "path"], "left")
    return judged.select(*[F.col(f"`{c}`") for c in kept], "host", "path", "best.rule", verdict)
