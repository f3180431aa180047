"""Judge web pages by rules for their url, and else by what their host is linked with.

Hosts of allowed pages are trusted and hosts of blocked pages are not. Trust
follows links (a trusted host links to good ones) and distrust follows them
backwards (who links to a bad host is suspect): two personalised PageRanks over
one table of host edges. A host is blocked if its distrust exceeds its trust.
Edges are the absolute links in the pages, and those between a host and the
domain above it, which one owner runs. Names under which anyone can register,
such as co.uk, and numeric addresses have no common owner and link nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import keep

DAMPING = 0.85
TOLERANCE = 1e-6  # share of all trust and distrust that may still be moving at the end
STEPS = 6  # between two looks at what is moving
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)href\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s<>]+)"""
# Names under a country's code that are open to the public; a caller can pass a full list instead.
PUBLIC_SUFFIX = r"^(ac|co|com|edu|gob|gouv|gov|net|or|org)\.[a-z]{2}$"
_ADDRESS = r"^[0-9.]+(:[0-9]*)?$|^\["
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule ``host/path`` that fits a url, or null.

    A rule fits its host and all subdomains if the path begins with the rule's.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        inside = (host == name) | host.endswith("." + name)
        fits.append(F.when(inside & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def host_edges(pages: DataFrame, public_suffix: str = PUBLIC_SUFFIX) -> DataFrame:
    """(src, dst, links) between different hosts, from ``pages`` (host, html).

    Hosts are not linked with a domain that matches ``public_suffix``.
    """
    linked = pages.select(
        F.col("host").alias("src"),
        F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)))).alias("dst"),
    ).withColumn("dst", F.translate("dst", _UPPER, _LOWER))
    links = linked.where("src != '' and src != dst").groupBy("src", "dst").agg(F.count("*").alias("links"))
    names = pages.select("host").where((F.col("host") != "") & ~F.col("host").rlike(_ADDRESS)).distinct()
    # Each host with the one above it, up to the domain of two labels.
    parts = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    chain = names.select(above.alias("up")).select(F.explode(F.arrays_zip(F.col("up").alias("low"), F.expr("slice(up, 2, size(up))").alias("high"))).alias("e"))
    owned = chain.select(F.col("e.low").alias("src"), F.col("e.high").alias("dst")).where(~F.col("dst").rlike(public_suffix)).distinct()
    both = owned.unionByName(owned.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).withColumn("links", F.lit(1).cast("long"))
    return links.unionByName(both).groupBy("src", "dst").agg(F.sum("links").alias("links"))


def propagate(edges: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """(host, trust, distrust) from ``edges`` (src, dst, links) and ``seeds`` (host, good, bad).

    Trust starts from the seeds by ``good`` and moves along the links, distrust
    by ``bad`` and moves against them; both are shares of all seeds together.
    Steps are repeated until what moves in one is below ``tolerance`` and no new
    host is reached.
    """
    total = max(seeds.agg(F.sum(F.col("good") + F.col("bad"))).first()[0] or 0, 1)
    start = keep(
        seeds.select(
            "host",
            (F.col("good") / total).alias("trust"),
            (F.col("bad") / total).alias("distrust"),
        ).where("trust > 0 or distrust > 0"),
        "host-seeds",
    )
    away = edges.groupBy("src").agg(F.sum("links").alias("total"))
    into = edges.groupBy("dst").agg(F.sum("links").alias("total"))
    forward = edges.join(away, "src").select(
        F.col("src").alias("at"), F.col("dst").alias("to"), (F.col("links") / F.col("total")).alias("good"), F.lit(0.0).alias("bad")
    )
    backward = edges.join(into, "dst").select(
        F.col("dst").alias("at"), F.col("src").alias("to"), F.lit(0.0).alias("good"), (F.col("links") / F.col("total")).alias("bad")
    )
    # A move from each host to itself, by which it holds what it has.
    hosts = edges.select(F.explode(F.array("src", "dst")).alias("at")).unionByName(start.select(F.col("host").alias("at"))).distinct()
    stay = hosts.select("at", F.col("at").alias("to"), F.lit(0.0).alias("good"), F.lit(0.0).alias("bad"), F.lit(1.0).alias("held"))
    linked = forward.unionByName(backward).groupBy("at", "to").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    moves = keep(linked.withColumn("held", F.lit(0.0)).unionByName(stay), "host-moves")
    own = [(F.col(c) * (1 - DAMPING)).alias(c) for c in ("trust", "distrust")]
    # Beside its ranks, each host has what the last step added to them: only that moves on.
    ranks = start.select("host", *own, *(c.alias(f"new_{n}") for c, n in zip(own, ("trust", "distrust"))))
    reached = 0
    while True:
        for _ in range(STEPS):
            good, bad = (F.col(f"new_{c}") * F.col(by) * DAMPING for c, by in (("trust", "good"), ("distrust", "bad")))
            ranks = (
                ranks.join(moves, F.col("host") == F.col("at"))
                .groupBy(F.col("to").alias("host"))
                .agg(
                    F.sum(F.col("trust") * F.col("held") + good).alias("trust"),
                    F.sum(F.col("distrust") * F.col("held") + bad).alias("distrust"),
                    F.sum(good).alias("new_trust"),
                    F.sum(bad).alias("new_distrust"),
                )
            )
        ranks = keep(ranks, "host-ranks")
        now = ranks.agg(
            F.count_if(F.col("trust") + F.col("distrust") > 0).alias("reached"),
            F.sum(F.col("new_trust") + F.col("new_distrust")).alias("moving"),
        ).first()
        if (now.moving or 0) < tolerance and now.reached == reached:
            return ranks.select("host", "trust", "distrust")
        reached = now.reached


def judge(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id``, host, path, rule, verdict, trust and distrust of each row of ``pages`` (page_id, url, html).

    ``rules`` maps ``host/path`` to allow or block; the longest that fits
    decides. Other pages follow their host: blocked if its distrust exceeds its
    trust. A host that neither reaches, and a url without a host, is allowed.
    """
    split = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "html")
    ruled = split.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    allowed = F.col("rule").isin([r for r, v in rules.items() if v == "allow"])
    seeds = (
        ruled.where("rule is not null and host != ''")
        .groupBy("host")
        .agg(F.count_if(allowed).alias("good"), F.count_if(~allowed).alias("bad"))
    )
    ranks = propagate(keep(host_edges(split.select("host", "html")), "host-edges"), seeds)
    found = ruled.drop("html").join(ranks, "host", "left")
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    own = F.when(distrust > trust, "block").otherwise("allow")
    verdict = F.when(F.col("rule").isNull(), own).when(allowed, "allow").otherwise("block")
    return found.select("page_id", "host", "path", "rule", verdict.alias("verdict"), trust.alias("trust"), distrust.alias("distrust"))
