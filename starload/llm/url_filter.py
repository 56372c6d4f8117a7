"""URL filter: an allow and block list, extended by a tree of path templates per host.

The list decides the urls it covers.  They also serve as labelled examples:
each host's paths form a tree of segments, in which segments that vary
(numbers, long ids, positions with many values) become wildcards and
branches whose labelled shares agree are merged.  A template is rejected if
its share of allowed examples, smoothed towards the share of the whole
table, is too low; templates without enough evidence are allowed.

Defined results: a NULL url or one without ``://`` has an empty host and
path, fits no rule and is allowed.  Repeated rows get equal verdicts.  Other
columns pass through, but ``host``, ``path``, ``rule`` and ``verdict`` are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.words import unused_name
from starload.session import shared_dir

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """A verdict on a host, its subdomains and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TemplateSettings:
    """``depth`` segments are told apart; the rest of a path counts as one."""

    depth: int = 3
    most_children: int = 20
    least_labelled: int = 5
    z_score: float = 2.0
    prior_weight: float = 10.0
    least_purity: float = 0.2


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    return F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); NULL if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def path_segments(path: Column, depth: int) -> Column:
    """The first ``depth`` segments and the rest, with long ids and numbers as wildcards; always ``depth`` + 1 items."""
    general = F.regexp_replace(F.regexp_replace(path, r"[0-9a-fA-F-]{16,}", "{id}"), r"[0-9]+", "{n}")
    parts = F.split(F.regexp_replace(general, "^/", ""), "/", depth + 1)
    return F.transform(F.sequence(F.lit(0), F.lit(depth)), lambda i: F.coalesce(F.get(parts, i), F.lit("")))


def _merged(leaves: DataFrame, level: int, settings: TemplateSettings) -> DataFrame:
    """``leaves`` with segment ``level`` a wildcard where it varies or where the labelled shares agree.

    Branches are compared with all their siblings together, so that the work
    grows with their number and not with its square.
    """
    above = ["host"] + [f"t{i}" for i in range(level)]
    branch = f"t{level}"
    nodes = leaves.groupBy(*above, branch).agg(F.sum("good").alias("g"), F.sum("bad").alias("b"))
    labelled, all_labelled = F.col("g") + F.col("b"), F.greatest(F.col("pg") + F.col("pb"), F.lit(1))
    known = labelled >= settings.least_labelled
    parents = nodes.groupBy(*above).agg(F.count("*").alias("children"), F.count(F.when(known, 1)).alias("known"),
                                        F.sum("g").alias("pg"), F.sum("b").alias("pb"))
    share, expected = F.col("b") / F.greatest(labelled, F.lit(1)), F.col("pb") / all_labelled
    spread = F.sqrt((expected * (1 - expected) + 1 / all_labelled) / F.greatest(labelled, F.lit(1)))
    alike = known & (F.col("known") > 1) & (F.abs(share - expected) <= settings.z_score * spread)
    general = (nodes.join(parents, above)
               .select(*above, branch, F.when((F.col("children") > settings.most_children) | alike, "*")
                       .otherwise(F.col(branch)).alias("general")))
    merged = leaves.join(general, [*above, branch]).withColumn(branch, F.col("general")).drop("general")
    return merged.checkpoint()  # each level reads the one before it three times


def template_purity(urls: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Per host and path shape (``host``, ``shape``): its template, the labelled counts and the smoothed purity.

    ``urls`` has host, shape (an array of ``depth`` + 1 segments) and
    labelled (true: allowed, false: blocked, NULL: unknown).  It is counted
    by shape first; everything after that works on the counts.
    """
    def count(wanted: Column) -> Column:
        return F.sum(F.when(wanted, 1).otherwise(0))

    shared_dir(urls.sparkSession)
    depth = settings.depth
    leaves = (urls.groupBy("host", "shape").agg(count(F.col("labelled")).alias("good"), count(~F.col("labelled")).alias("bad"))
              .select("*", *[F.get("shape", F.lit(i)).alias(f"t{i}") for i in range(depth + 1)]).checkpoint())
    for level in range(depth + 1):
        leaves = _merged(leaves, level, settings)
    template = ["host"] + [f"t{i}" for i in range(depth + 1)]
    whole = leaves.agg((F.sum("good") / F.greatest(F.sum("good") + F.sum("bad"), F.lit(1))).alias("prior"),
                       (F.sum("good") + F.sum("bad")).alias("n")).first()
    prior = float(whole["prior"]) if whole["n"] else 1.0
    pure = (leaves.groupBy(*template).agg(F.sum("good").alias("g"), F.sum("bad").alias("b"))
            .withColumn("labelled", F.col("g") + F.col("b"))
            .withColumn("purity", (F.col("g") + F.lit(prior * settings.prior_weight)) / (F.col("labelled") + settings.prior_weight)))
    return (leaves.drop("good", "bad").join(pure, template)
            .select("host", "shape", F.concat(F.lit("/"), F.array_join(F.array(*template[1:]), "/")).alias("template"),
                    "labelled", "purity"))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], settings: TemplateSettings = TemplateSettings(),
               url_col: str = "url") -> DataFrame:
    """``pages`` with host, path, rule, verdict, template and purity of each url."""
    hit, shape = unused_name(pages, "hit"), unused_name(pages, "shape")
    added = ["host", "path", "rule", "verdict", "template", "purity"]
    own = [c for c in pages.columns if c.lower() not in added or c == url_col]
    marked = (pages.select(*own, url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
              .withColumn(hit, matching_rule(F.col("host"), F.col("path"), rules))
              .withColumn(shape, path_segments(F.col("path"), settings.depth)))
    known = marked.select("host", F.col(shape).alias("shape"), (F.col(hit)["verdict"] == ALLOW).alias("labelled"))
    purity = template_purity(known, settings).withColumnRenamed("shape", shape)
    poor = (F.col("labelled") >= settings.least_labelled) & (F.col("purity") < settings.least_purity)
    judged = marked.join(purity, ["host", shape], "left")
    return judged.select(*own, "host", "path", F.col(hit)["rule"].alias("rule"),
                         F.coalesce(F.col(hit)["verdict"], F.when(poor, BLOCK), F.lit(ALLOW)).alias("verdict"),
                         "template", "purity")
