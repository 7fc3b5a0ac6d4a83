"""URL filter: stated rules, and a tree of path templates for the rest.

The paths of each host form a tree.  A segment that holds a fair share of its
branch stays as it is; the others are variable and become one wildcard.
Templates with labelled URLs have a purity, the share that is blocked.  Sibling
templates whose purities do not differ by more than chance are merged, and a
template is rejected if its purity, smoothed towards a low prior, is high.

Paths are counted before each shuffle and the tree grows by one level at a time,
so a host may hold any share of the URLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelake.llm.storage import stored

#: Share of a branch's URLs that keeps a segment from being a wildcard.
FIXED_SHARE = 0.05
#: Segments below this depth are one wildcard.
DEEPEST = 6

Rule = tuple[str, str]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path; both are empty for a null URL or one without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(rules: list[Rule]) -> Column:
    """The longest rule (host and path) that fits ``host`` and ``path``, else null."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: len(r[0])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def template_tree(paths: DataFrame) -> DataFrame:
    """Add ``template`` to ``paths (host, path, n, ...)``, which holds each path of a host once."""
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    state = stored(paths.withColumn("_rest", segments).withColumn("template", F.lit("")), "url-tree")
    for _ in range(DEEPEST):
        if state.where(F.size("_rest") > 0).isEmpty():
            break
        state = state.withColumn("_next", F.coalesce(F.get("_rest", F.lit(0)), F.lit("")))
        branch = state.groupBy("host", "template", "_next").agg(F.sum("n").alias("_own"))
        total = state.groupBy("host", "template").agg(F.sum("n").alias("_all"))
        fixed = stored(
            branch.join(total, ["host", "template"]).where((F.col("_own") >= FIXED_SHARE * F.col("_all")) & (F.col("_own") > 1))
            .select("host", "template", "_next", F.lit(True).alias("_fixed")),
            "url-branches",
        )
        step = F.when(F.col("_next") == "", F.lit("")).when(F.col("_fixed"), F.concat(F.lit("/"), "_next")).otherwise(F.lit("/*"))
        state = stored(
            state.join(fixed, ["host", "template", "_next"], "left").select(
                *paths.columns, F.when(F.size("_rest") > 1, F.slice("_rest", 2, 1_000_000)).otherwise(F.array().cast("array<string>")).alias("_rest"),
                F.concat("template", step).alias("template"),
            ),
            "url-tree",
        )
    tail = F.when(F.size("_rest") > 0, F.lit("/**")).otherwise(F.lit(""))
    return state.withColumn("template", F.concat("template", tail)).drop("_rest")


def rejected_templates(templates: DataFrame, prior: float = 0.1, weight: float = 5.0, limit: float = 0.5) -> DataFrame:
    """``(host, template)`` of ``templates (host, template, labelled, blocked)`` to reject.

    Siblings (templates that differ in their last segment) are merged unless
    their purity is over two standard errors away from that of all siblings.
    """
    parent = F.regexp_replace("template", "/[^/]*$", "")
    own = templates.where("labelled > 0").withColumn("parent", parent)
    family = own.groupBy("host", "parent").agg(F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"))
    share = F.col("all_blocked") / F.col("all_labelled")
    error = F.sqrt(share * (1 - share) / F.col("labelled"))
    similar = F.abs(F.col("blocked") / F.col("labelled") - share) <= 2 * error
    n, bad = (F.when(similar, F.col(f"all_{c}")).otherwise(F.col(c)) for c in ("labelled", "blocked"))
    purity = (bad + prior * weight) / (n + weight)
    return own.join(family, ["host", "parent"]).where(purity >= limit).select("host", "template")


def judge_urls(
    pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url", labelled: DataFrame | None = None
) -> DataFrame:
    """One row per input row: ``page_id, host, path, rule, verdict, template``.

    ``rules`` pairs a host with a path prefix (``example.com/en/``) and a verdict,
    ``allow`` or ``block``; the longest that fits decides.  The templates of a host
    learn from URLs that rules decide and from ``labelled`` (``url_col`` and boolean
    ``blocked``, null ones are ignored); templates without labels are allowed.  Null and malformed URLs have an empty host and
    path and are allowed.  Repeated rows are judged one by one; other columns
    are ignored.  An empty table gives no rows.
    """
    host, path = split_url(F.col(url_col))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), host.alias("host"), path.alias("path"))
    rows = stored(rows.withColumn("rule", matching_rule(rules)), "url-rows")
    verdicts = F.create_map(*[F.lit(x) for rule in rules for x in rule]) if rules else F.create_map().cast("map<string,string>")
    decided = verdicts[F.col("rule")]
    seen = rows.select("host", "path", F.lit(1).alias("n"), F.col("rule").isNotNull().alias("known"), (decided == "block").alias("blocked"))
    if labelled is not None:
        # They take part in judging templates but not in forming them.
        own = labelled.select(host.alias("host"), path.alias("path"), F.lit(0).alias("n"), F.lit(True).alias("known"), "blocked")
        seen = seen.unionByName(own.where("host <> '' AND blocked IS NOT NULL"))
    paths = seen.groupBy("host", "path").agg(
        F.sum("n").alias("n"), F.count_if("known").alias("labelled"), F.count_if("blocked").alias("blocked")
    )
    tree = template_tree(paths)
    rejected = rejected_templates(tree.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")))
    judged = tree.select("host", "path", "template").join(rejected.withColumn("_bad", F.lit(True)), ["host", "template"], "left")
    verdict = F.coalesce(decided, F.when(F.col("_bad"), F.lit("block")).otherwise(F.lit("allow")))
    return rows.join(stored(judged, "url-verdicts"), ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "template"
    )
