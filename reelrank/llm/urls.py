"""URL filtering by rules and learned path templates, using only built-in Spark functions.

Each host's paths form a prefix tree of segments, with numbers and ids replaced by placeholders.
At each level, rare segments and branches with a label distribution similar to their parent's are
merged into the wildcard ``*``, pooling their counts for deeper levels. A URL's template is its path
through the tree, and a template is blocked if its smoothed bad-label rate is high.
"""

import string
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.skew import join_skewed
from reelrank.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

# Matches ids of eight or more hex digits that contain both letters and numbers, including UUIDs.
_HEX_ID = (
    r"(?i)(?<![0-9a-z])(?=[0-9-]{0,36}+[a-f])(?=[a-f-]{0,36}+[0-9])"
    r"[0-9a-f]{8,}+(?:-[0-9a-f]{4,12}+){0,4}(?![0-9a-z])"
)
_PLACEHOLDERS = {_HEX_ID: "{id}", "[0-9]+": "{n}"}
_COUNT_COLUMNS = ("urls", "labelled", "bad")


class Rule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for generalising paths and blocking templates."""

    # A segment with fewer URLs under the same parent becomes a wildcard.
    min_urls: int = 3
    # A branch with at least this many labels is merged if its bad-label rate is within
    # ``deviations`` standard errors of its siblings' rate.
    min_labelled: int = 5
    deviations: float = 2.0
    # Maximum tree depth. The last level treats the rest of the path as one segment.
    levels: int = 6
    # Smoothing prior: ``prior_labels`` pseudo-counts per template, ``prior_share`` of them bad.
    prior_labels: float = 2.0
    prior_share: float = 0.25
    max_bad_share: float = 0.8


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return F.translate(
        _url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return _url_part(url, 2)


def matching_rule(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """Return the longest matching rule as (rule, verdict), or null. Block rules win ties."""
    cases = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    ):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {rule.verdict}")
        is_match = F.concat(F.lit("."), host).endswith(
            f".{rule.host}"
        ) & path.startswith(rule.path)
        name = F.lit(rule.host + rule.path).alias("rule")
        cases.append(
            F.when(is_match, F.struct(name, F.lit(rule.verdict).alias("verdict")))
        )
    return F.coalesce(*cases, F.lit(None).cast("struct<rule string, verdict string>"))


def classify_urls(
    pages: DataFrame,
    rules: Iterable[Rule] = (),
    is_bad: Column | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each row of ``pages`` (page_id, url) by rule, falling back to its path template.

    ``is_bad`` labels pages, with null for unknown; missing labels fall back to the rule verdict.
    Returns page_id, host, path, rule, verdict, template and bad_share. A URL that is null or
    lacks ``://`` has an empty host and path. A template without labels is allowed. Duplicate
    rows are counted and preserved in the output, and other columns are ignored.
    """
    url = F.col("url")
    parsed = pages.select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        F.lit(is_bad).cast("boolean").alias("label"),
    )
    with_rules = parsed.withColumn(
        "match", matching_rule(F.col("host"), F.col("path"), rules)
    ).select(
        "page_id",
        "path",
        "match.*",
        F.struct("host", _normalise_path(F.col("path")).alias("shape")).alias("key"),
        F.coalesce("label", F.col("match.verdict") == BLOCK).alias("label"),
    )
    with_rules = materialize(with_rules, "urls")
    template_verdict = F.when(
        F.col("bad_share") >= settings.max_bad_share, BLOCK
    ).otherwise(ALLOW)
    return join_skewed(
        with_rules, _build_path_templates(with_rules, settings), "key"
    ).select(
        "page_id",
        "key.host",
        "path",
        "rule",
        F.coalesce("verdict", template_verdict).alias("verdict"),
        "template",
        "bad_share",
    )


def _url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, group)


def _normalise_path(path: Column) -> Column:
    for pattern, placeholder in _PLACEHOLDERS.items():
        path = F.regexp_replace(path, pattern, placeholder)
    return path


def _build_path_templates(urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the template and its smoothed bad-label rate for each host and normalised path."""
    path_stats = urls.groupBy("key").agg(
        F.count("*").alias("urls"),
        F.count("label").alias("labelled"),
        F.count_if("label").alias("bad"),
    )
    path_stats = materialize(path_stats.withColumn("template", F.lit("")), "shapes")
    segments = F.split("key.shape", "/", settings.levels + 1)
    for level in range(1, path_stats.agg(F.max(F.size(segments))).first()[0] or 0):
        path_stats = materialize(
            _extend_templates(path_stats, F.get(segments, level), settings), "shapes"
        )

    leaves = path_stats.withColumn("leaf", F.struct("key.host", "template"))
    smoothed_bad = F.sum("bad") + settings.prior_labels * settings.prior_share
    bad_share = F.try_divide(
        smoothed_bad, F.sum("labelled") + settings.prior_labels
    ).alias("bad_share")
    scored = join_skewed(leaves, leaves.groupBy("leaf").agg(bad_share), "leaf")
    return scored.select("key", "template", "bad_share")


def _extend_templates(
    path_stats: DataFrame, segment: Column, settings: TreeSettings
) -> DataFrame:
    """Append the next path segment to each template, or a wildcard if its branch is merged."""
    parent = F.struct("key.host", "template").alias("parent")
    with_branch = path_stats.withColumn(
        "branch", F.struct(parent, segment.alias("segment"))
    )
    branches = (
        with_branch.where(segment.isNotNull())
        .groupBy("branch")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .withColumn("parent", F.col("branch.parent"))
    )
    parents = branches.groupBy("parent").agg(
        *(F.sum(n).alias(f"all_{n}") for n in _COUNT_COLUMNS)
    )
    should_merge = (F.col("urls") < settings.min_urls) | _is_similar_to_siblings(
        settings
    )
    merged = join_skewed(branches, parents, "parent").where(should_merge)
    wildcards = merged.select("branch", F.lit(WILDCARD).alias("wildcard"))
    template = F.concat_ws("/", "template", F.coalesce("wildcard", "branch.segment"))
    joined = join_skewed(with_branch, wildcards, "branch", "left")
    return joined.select("key", *_COUNT_COLUMNS, template.alias("template"))


def _is_similar_to_siblings(settings: TreeSettings) -> Column:
    """Compare a branch to its siblings with a two-proportion z-test, if both have enough labels."""
    n_branch = F.col("labelled")
    n_total = F.col("all_labelled")
    n_siblings = n_total - n_branch
    pooled_rate = F.try_divide("all_bad", n_total)
    variance = (
        pooled_rate * (1 - pooled_rate) * n_branch * F.try_divide(n_siblings, n_total)
    )
    is_similar = F.abs(
        F.col("bad") - n_branch * pooled_rate
    ) <= settings.deviations * F.sqrt(variance)
    return (F.least(n_branch, n_siblings) >= settings.min_labelled) & is_similar
