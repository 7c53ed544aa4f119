"""Judge urls by rules, and the rest by path templates learned per host.

The urls that rules decide are the labelled ones. Each host's paths form a tree of
segments. Level by level, segments that vary like ids become one branch, labelled
branches whose shares of blocked urls do not differ are merged, and so are the
branches without labels, apart from the others. What remains are the host's
templates. Each is judged once, by its own host's labels: it is rejected when its
smoothed share of blocked urls is high. Templates and hosts without labels are allowed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.llm.common import lower_ascii
from itemflow.workspace import materialize


@dataclass(frozen=True)
class Rule:
    """``host`` and its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Name of the longest rule that fits, or null."""
    ordered = sorted(rules, key=lambda r: (-len(r.name), r.name))
    return F.coalesce(
        *[F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.lit(r.name)) for r in ordered],
        F.lit(None).cast("string"),
    )


def _variable(segment: Column) -> Column:
    """Segments that are ids by their form: digits with or without a file ending, long hex, dates."""
    return segment.rlike(r"^[0-9][0-9._-]*(?:\.[A-Za-z]{2,5})?$|^[0-9a-fA-F-]{16,}$")


def learn_templates(urls: DataFrame, depth: int = 4, z_limit: float = 2.0, prior_weight: float = 20.0) -> DataFrame:
    """Give each url of ``urls`` (host, path, blocked: 1, 0 or null) its template and that template's blocked share.

    One row per distinct (host, path) with template and blocked_share. Segments
    that are ids by their form share the branch ``*``. A labelled branch stays
    apart if its share of blocked urls lies ``z_limit`` standard errors from that
    of its siblings' labelled urls; the other labelled ones are merged into
    ``#alike``. Branches without labels are merged into ``#unlabelled``, so that
    their siblings' labels don't decide for them. No path holds a ``#``. From level
    ``depth`` on, all that is left of a path is one branch. A template's share is
    smoothed towards its host's by ``prior_weight`` urls; it is 0 without labels.
    """
    counted = urls.groupBy("host", "path").agg(
        F.count("blocked").alias("labelled"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("blocked")
    )
    tree = counted.withColumn("segments", F.filter(F.split("path", "/"), lambda s: s != "")).withColumn("template", F.lit(""))
    for level in range(depth):
        here = F.slice("segments", level + 1, 1 if level < depth - 1 else 1 << 30)
        tree = tree.withColumn("branch", F.concat_ws("/", F.transform(here, lambda s: F.when(_variable(s), F.lit("*")).otherwise(s))))
        sums = [F.sum(c).alias(c) for c in ("labelled", "blocked")]
        branches = tree.groupBy("host", "template", "branch").agg(*sums)
        parents = branches.groupBy("host", "template").agg(*[F.sum(c).alias(f"all_{c}") for c in ("labelled", "blocked")])
        others = F.col("all_labelled") - F.col("labelled")
        share, rest = F.col("blocked") / F.col("labelled"), (F.col("all_blocked") - F.col("blocked")) / others
        pooled = F.col("all_blocked") / F.col("all_labelled")
        each = 1 / F.col("labelled") + 1 / others
        # Half a url less on either side: the normal approximation overrates differences between few urls.
        differs = F.abs(share - rest) - each / 2 > z_limit * F.sqrt(pooled * (1 - pooled) * each)
        step = (
            F.when(F.col("branch") == "", F.lit(""))
            .when(F.col("labelled") == 0, F.lit("/#unlabelled"))
            .when(F.when(others > 0, differs).otherwise(F.lit(True)), F.concat(F.lit("/"), "branch"))
            .otherwise(F.lit("/#alike"))
        )
        steps = branches.join(parents, ["host", "template"]).select("host", "template", "branch", step.alias("step"))
        # Written once per level: the next level reads the table twice.
        tree = materialize(tree.join(steps, ["host", "template", "branch"]).withColumn("template", F.concat("template", "step")).drop("step", "branch"), "url-tree")
    labels = [F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")]
    templates = tree.groupBy("host", "template").agg(*labels)
    hosts = templates.groupBy("host").agg((F.sum("blocked") / F.greatest(F.sum("labelled"), F.lit(1))).alias("usual"))
    smoothed = (F.col("blocked") + prior_weight * F.col("usual")) / (F.col("labelled") + prior_weight)
    judged = templates.join(hosts, "host").select("host", "template", F.when(F.col("labelled") > 0, smoothed).otherwise(F.lit(0.0)).alias("blocked_share"))
    return tree.join(judged, ["host", "template"]).select("host", "path", "template", "blocked_share")


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url", reject_share: float = 0.5, **options) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, template, blocked_share, template_verdict.

    The longest fitting rule decides; where none fits, the template's verdict does,
    which is the same for all its urls: block if its smoothed share of blocked urls
    is at least ``reject_share``.
    A null url, or one without ``://``, has an empty host and path and is judged
    like any other host. Repeated rows are each judged, and each counts in the
    shares. Without rules nothing is labelled and every url is allowed.
    """
    verdicts = {r.name: r.verdict for r in rules}
    rows = pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.coalesce(*[F.when(F.col("rule") == k, F.lit(v)) for k, v in verdicts.items()], F.lit(None).cast("string"))
    rows = rows.withColumn("ruled", by_rule)
    # As deep as the rules look, so that no level below them merges what they tell apart.
    options = {"depth": max([4, *(len(r.path.strip("/").split("/")) for r in rules)])} | options
    learned = learn_templates(rows.select("host", "path", (F.col("ruled") == "block").cast("int").alias("blocked")), **options)
    learned_verdict = F.when(F.col("blocked_share") >= reject_share, F.lit("block")).otherwise(F.lit("allow"))
    return rows.join(learned.withColumn("template_verdict", learned_verdict), ["host", "path"]).select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", "template_verdict").alias("verdict"), "template", "blocked_share", "template_verdict"
    )
