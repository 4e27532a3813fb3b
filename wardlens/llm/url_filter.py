"""Allow or block URLs using explicit rules and a tree of path templates learned for each host.

The tree is built one path segment at a time, as DataFrames covering all hosts, so no host's URLs have to be
collected in one place. Numbers and identifiers become placeholders. Sibling branches and their subtrees
merge into ``*`` unless a branch's labels differ significantly from the others.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    lit,
    percentile,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    translate,
    try_divide,
    when,
)

from wardlens.llm.batches import restore_columns, stash_columns, sanitize_text
from wardlens.operators.joins import skew_join
from wardlens.runtime.scratch import materialize

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_IDENTIFIER_PATTERN = (
    r"(?i)(?<![0-9a-z-])(?=[a-f-]*[0-9])(?=[0-9-]*[a-f])[0-9a-f-]{8,}+(?![a-z])"
)
_PAGE_SUFFIX_PATTERN = r"(?i)(?:\.(?:s?html?|php|aspx?|jsp)|/)\z"
_COUNT_COLUMNS = ("n_good", "n_labelled")
_NODE_KEYS = ("host", "template")


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and all its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches this host and path."""
        return concat(lit("."), host).endswith("." + self.host) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and scoring path templates.

    Attributes:
        min_purity: templates with a lower smoothed fraction of good pages are blocked.
        smoothing: the weight of the parent template's purity, as a pseudo-count of labelled pages.
        min_labelled: a branch with fewer labelled pages always merges with its siblings.
        min_deviation: a branch also merges if its fraction of good pages is fewer than this many standard
            errors from the sibling median.
        depth: the maximum tree depth, where the rest of a longer path becomes one segment. Unlimited by default.
    """

    min_purity: float = 0.5
    smoothing: float = 10.0
    min_labelled: int = 5
    min_deviation: float = 3.0
    depth: int | None = None


def extract_host(url: str | Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty if absent."""
    return translate(
        regexp_extract(sanitize_text(url), _HOST_AND_PATH_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def extract_path(url: str | Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``; empty for a null URL or one without ``://``."""
    return regexp_extract(sanitize_text(url), _HOST_AND_PATH_PATTERN, 2)


def _extract_path_shape(url: str) -> Column:
    """Normalize the path: strip a page extension or trailing slash, and mask identifiers and numbers."""
    stripped_path = regexp_replace(extract_path(url), _PAGE_SUFFIX_PATTERN, "")
    return regexp_replace(
        regexp_replace(stripped_path, _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
    )


def learn_templates(
    urls: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Learn the ``template`` and its ``purity`` for every ``host`` and path ``shape`` in ``urls`` (url, good).

    ``good`` is null for unlabelled pages; duplicate rows are all counted. Purity is smoothed hierarchically,
    from the corpus through the host and parent templates. It is 1 if there are no labels at all.
    """
    leaves = materialize(
        urls.groupBy(
            extract_host("url").alias("host"), _extract_path_shape("url").alias("shape")
        ).agg(count_if("good").alias("n_good"), count("good").alias("n_labelled"))
    )
    segments = split("shape", "/", -1 if settings.depth is None else settings.depth + 1)
    n_good, n_labelled, n_levels = leaves.agg(
        *map(F.sum, _COUNT_COLUMNS), F.max(size(segments))
    ).first()
    global_purity = ((n_good or 0) + settings.smoothing) / (
        (n_labelled or 0) + settings.smoothing
    )
    hosts = _sum_label_counts(leaves, "host").select(
        "host", _smoothed_purity(lit(global_purity), settings).alias("purity")
    )
    leaves = skew_join(leaves, materialize(hosts), "host").withColumns(
        {"template": lit(""), "rest": _tail(segments)}
    )
    unsplittable_leaves = []
    for _ in range(1, n_levels or 0):
        leaves = materialize(leaves)
        splittable_nodes = materialize(_find_splittable_nodes(leaves, settings))
        if splittable_nodes.isEmpty():
            break
        unsplittable_leaves.append(
            skew_join(leaves, splittable_nodes, _NODE_KEYS, "left_anti")
        )
        leaves = skew_join(leaves, splittable_nodes, _NODE_KEYS, "left_semi")
        leaves = _extend_templates(
            leaves.withColumns({"segment": get("rest", 0), "rest": _tail("rest")}),
            settings,
        )
    leaves = _merge_remaining_segments(
        reduce(DataFrame.unionByName, unsplittable_leaves, leaves)
    )
    return materialize(leaves.select("host", "shape", "template", "purity"))


def _tail(segments: str | Column) -> Column:
    return F.slice(segments, 2, size(segments))


def _find_splittable_nodes(leaves: DataFrame, settings: TreeSettings) -> DataFrame:
    """Find nodes that can still split: those with multiple leaves, enough labels, and both good and bad pages."""
    n_good, n_labelled = map(F.sum, _COUNT_COLUMNS)
    is_splittable = (
        (count("*") > 1)
        & (n_labelled >= settings.min_labelled)
        & (n_good > 0)
        & (n_good < n_labelled)
    )
    nodes = (
        leaves.filter("size(rest) > 0")
        .groupBy(*_NODE_KEYS)
        .agg(is_splittable.alias("contested"))
    )
    return nodes.filter("contested").select(*_NODE_KEYS)


def _merge_remaining_segments(leaves: DataFrame) -> DataFrame:
    """Extend the templates of unsplittable nodes with all remaining path segments (``rest``) at once.

    All siblings below these nodes merge: a level keeps its segment only if the leaves agree on it, and purity
    is unchanged.
    """
    leaves = materialize(leaves)
    segments = leaves.select(*_NODE_KEYS, posexplode("rest").alias("level", "segment"))
    step = when(F.min("segment") == F.max("segment"), F.min("segment")).otherwise("*")
    sorted_steps = array_sort(collect_list(struct("level", "step")))["step"]
    steps = (
        segments.groupBy(*_NODE_KEYS, "level")
        .agg(step.alias("step"))
        .groupBy(*_NODE_KEYS)
        .agg(sorted_steps.alias("steps"))
    )
    template = concat_ws("/", "template", F.slice("steps", 1, size("rest")))
    return skew_join(leaves, materialize(steps), _NODE_KEYS).withColumn(
        "template", template
    )


def _sum_label_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])


def _smoothed_purity(prior: Column, settings: TreeSettings) -> Column:
    return (col("n_good") + settings.smoothing * prior) / (
        col("n_labelled") + settings.smoothing
    )


def _extend_templates(leaves: DataFrame, settings: TreeSettings) -> DataFrame:
    """Append each leaf's ``segment`` or a wildcard to its template. Leaves with a null segment are unchanged."""
    node_keys = list(_NODE_KEYS)
    branches = materialize(
        _sum_label_counts(
            leaves.filter("segment is not null"), *node_keys, "purity", "segment"
        )
    )
    sibling_stats = branches.groupBy(node_keys).agg(
        count("*").alias("width"),
        F.sum("n_labelled").alias("all_labelled"),
        try_divide(F.sum("n_good"), F.sum("n_labelled")).alias("pooled"),
        # Round to two decimals so the weighted median needs only about 100 counters, regardless of fan-out.
        percentile(
            F.round(try_divide(*_COUNT_COLUMNS), 2), 0.5, col("n_labelled")
        ).alias("typical"),
    )
    keep_segment = (col("width") == 1) | _is_outlier_branch(settings)
    branches = skew_join(branches, materialize(sibling_stats), node_keys)
    branches = materialize(
        branches.withColumn("step", when(keep_segment, col("segment")).otherwise("*"))
    )
    # A branch with all of its parent's labels inherits the parent's purity to avoid double-counting them.
    parent_purity = col("purity")
    purity = when(expr("n_labelled = all_labelled"), parent_purity).otherwise(
        _smoothed_purity(parent_purity, settings)
    )
    merged = _sum_label_counts(
        branches, *node_keys, "step", "purity", "all_labelled"
    ).select(*node_keys, "step", purity.alias("refined"))
    steps = skew_join(branches, materialize(merged), [*node_keys, "step"]).select(
        *node_keys, "segment", "step", "refined"
    )
    return (
        skew_join(leaves, materialize(steps), [*node_keys, "segment"])
        .withColumns(
            {
                "template": concat_ws("/", "template", "step"),
                "purity": coalesce("refined", "purity"),
            }
        )
        .drop("segment", "step", "refined")
    )


def _is_outlier_branch(settings: TreeSettings) -> Column:
    """Z-test a branch's fraction of good pages against the sibling median; may be null if the z-score is undefined."""
    n_labelled = col("n_labelled")
    pooled_rate = col("pooled")
    std_error = sqrt(n_labelled * pooled_rate * (1 - pooled_rate))
    z_score = try_divide(F.abs(col("n_good") - n_labelled * col("typical")), std_error)
    return (n_labelled >= settings.min_labelled) & (z_score >= settings.min_deviation)


def classify_urls(
    pages: DataFrame,
    labelled_pages: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` (allow or block), ``template`` and ``purity`` for each ``url``.

    The longest matching rule applies, with ties broken by list order. If no rule matches, template purity sets
    the verdict. A null URL, or one without ``://``, gets an empty host and path and is classified as usual.

    Args:
        labelled_pages: pages of known quality, with ``url`` and boolean ``good``. They need not be in ``pages``.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(
            f"A rule's verdict is allow or block, not {', '.join(sorted(invalid_verdicts))}"
        )
    all_urls = pages.select("url").unionByName(
        labelled_pages.select("url", "good"), allowMissingColumns=True
    )
    df = stash_columns(
        pages,
        host=extract_host("url"),
        path=extract_path("url"),
        shape=_extract_path_shape("url"),
    )
    df = skew_join(df, learn_templates(all_urls, settings), ["host", "shape"])

    def build_decision(rule_name: str | None, verdict: Column) -> Column:
        return struct(
            lit(rule_name).cast("string").alias("rule"), verdict.alias("verdict")
        )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    decision = coalesce(
        *[
            when(
                rule.fits(df.host, df.path),
                build_decision(rule.name, lit(rule.verdict)),
            )
            for rule in sorted_rules
        ],
        build_decision(
            None, when(col("purity") < settings.min_purity, "block").otherwise("allow")
        ),
    )
    df = df.withColumn("ruling", decision).select("*", "ruling.*")
    return restore_columns(
        df, pages, "host", "path", "rule", "verdict", "template", "purity"
    )
