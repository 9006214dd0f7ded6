"""URL verdicts from host and path rules, and from a tree of path templates.

Per host, paths form a tree of segments.  Segments that vary (numbers, long
identifiers, rare siblings) become wildcards, so many pages share a template.
A rare sibling whose labelled pages are clearly better or worse than its
parent's keeps its name.
A branch that does not differ from its parent in labelled pages is merged
into it.  A template is rejected when most of its labelled pages are bad,
after smoothing towards the share in the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immolake.llm.texts import stored

DEPTH = 4
#: A sibling below this share of its parent's pages is variable, unless its labelled pages stand out.
RARE = 0.01
#: Standard deviations between the shares of bad pages of a rare sibling that stands out and of its parent.
#: A parent can have thousands of siblings, and few of them should get this far by chance.
STANDS_OUT = 4
#: Labelled pages that the share of bad pages of the whole table stands for.
PRIOR = 10.0
REJECT = 0.5

_VARIABLE = r"[0-9]|^[^.]{25,}"


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL and for urls without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring({url}, instr({url}, '://') + 3)")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule ``host/path`` that fits the host or a parent domain and the start of the path, or NULL."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        name, _, start = rule.partition("/")
        found.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}"), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _levels(path: Column) -> list[Column]:
    """Segments by depth, empty below the path's end; digits and long identifiers are wildcards already."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    level = lambda i: F.coalesce(F.try_element_at(segments, F.lit(i + 1)), F.lit(""))
    return [F.when(level(i).rlike(_VARIABLE), F.lit("*")).otherwise(level(i)) for i in range(DEPTH)]


def _spread(share: Column, pages: Column) -> Column:
    """Standard deviation of the share of bad ones among so many labelled pages."""
    return F.sqrt(F.greatest(share * (1 - share), F.lit(0.01)) / pages)


def judge_pages(pages: DataFrame) -> DataFrame:
    """The template of each page and how it is judged.

    ``pages`` holds ``page_id``, ``host``, ``path`` and ``bad`` (1 or 0 for
    labelled pages, else NULL); other columns stay as they are.  Adds ``template``,
    ``bad_share`` (smoothed) and ``rejected``.  Segments deeper than
    ``DEPTH`` belong to the branch above them.  Pages without a host share
    one tree.  Without any labelled page nothing is rejected.
    """
    raw = [f"_raw{i}" for i in range(DEPTH)]
    kept = [f"_kept{i}" for i in range(DEPTH)]
    levels = _levels(F.coalesce("path", F.lit("")))
    rows = pages.withColumns({"_host": F.coalesce("host", F.lit("")), **dict(zip(raw, levels))})
    tree = rows.groupBy("_host", *raw).agg(
        F.count(F.lit(1)).alias("pages"), F.count("bad").alias("labelled"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")
    )

    # From the root down: a branch keeps its own share of bad pages only if it differs from its parent's by more than
    # chance.  Its children with few of its pages become one wildcard branch, unless their labels stand out.
    totals = tree.agg(F.sum("labelled").alias("_n"), F.sum("bad").alias("_b"))
    prior = F.when(F.col("_n") > 0, F.col("_b") / F.col("_n")).otherwise(0.0)
    tree = tree.crossJoin(totals.select(prior.alias("bad_share")))
    for i in range(DEPTH + 1):
        tree = stored(tree, "url-tree")
        above = ["_host", *kept[:i]]
        sums = [F.sum("pages").alias("_pages"), F.sum("labelled").alias("_n"), F.sum("bad").alias("_b")]
        branches = tree.groupBy(*above).agg(*sums, F.max("bad_share").alias("_above"))
        own = (F.col("_b") + PRIOR * F.col("_above")) / (F.col("_n") + PRIOR)
        differs = F.abs(own - F.col("_above")) > 2 * _spread(F.col("_above"), F.col("_n") + 1)
        branches = branches.select(*above, F.col("_pages").alias("_parent"), F.when(differs, own).otherwise(F.col("_above")).alias("bad_share"))
        if i == DEPTH:
            tree = tree.drop("bad_share").join(branches.drop("_parent"), above)
            break
        children = tree.groupBy(*above, raw[i]).agg(*sums).join(branches, above)
        apart = F.abs(F.col("_b") / F.col("_n") - F.col("bad_share")) > STANDS_OUT * _spread(F.col("bad_share"), F.col("_n"))
        common = (F.col("_pages") >= RARE * F.col("_parent")) | F.when(F.col("_n") >= PRIOR, apart).otherwise(False)
        children = children.select(*above, raw[i], "bad_share", F.when(common, F.col(raw[i])).otherwise("*").alias(kept[i]))
        tree = tree.drop("bad_share").join(children, [*above, raw[i]])

    template = F.concat(F.lit("/"), F.array_join(F.filter(F.array(*kept), lambda s: s != ""), "/"))
    return (
        rows.join(tree.select("_host", *raw, "bad_share", template.alias("template")), ["_host", *raw])
        .withColumn("rejected", F.col("bad_share") > REJECT)
        .drop("_host", *raw)
    )


def judge_urls(pages: DataFrame, block: list[str], allow: list[str]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the template of every page.

    ``pages`` holds ``page_id``, ``url`` and ``bad``.  The longest fitting
    rule decides; other pages are blocked when their template is rejected.
    """
    host, path = host_and_path()
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"), "bad")
    ruled = parsed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*block, *allow]))
    method = F.when(F.col("rejected"), "block").otherwise("allow")
    verdict = F.when(F.col("rule").isin(block), "block").when(F.col("rule").isNotNull(), "allow").otherwise(method)
    return judge_pages(ruled).select("page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "bad_share")
