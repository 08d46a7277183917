"""Judges urls by listed rules, and all others by the path template they fall under on their host.

A host's paths form a tree, which is generalised from the root down. Numbers and long hexadecimal ids
become placeholders. Rare branches, and those whose share of junk is like their siblings', merge into ``*``.
Branches that stand out on the same side, but not from each other, merge into ``{worse}`` or ``{better}``.
The rest keep their names. The subtrees of merged branches are pooled. A template is blocked if its smoothed
share of junk is high. Only built-in functions are used.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    translate,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from reelgrid.llm.columns import let
from reelgrid.operators.skew import lookup_join
from reelgrid.runtime import materialize, shuffle_cleanup_scope

_COUNT_COLUMNS = ("pages", "labelled", "junk")


@dataclass(frozen=True)
class Rule:
    """Gives ``verdict`` to the urls of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is 'allow' or 'block', got {self.verdict!r}")


@dataclass(frozen=True)
class TemplateConfig:
    """How the tree is grown and judged.

    A named branch needs ``min_pages`` pages and a two-proportion z-score of ``min_z``. The tree is as deep
    as the paths; only if a ``max_depth`` is given are the segments below it one ``**``. A template's share of
    junk is pulled towards its host's, and that towards the share of all pages, with the weight of
    ``prior_pages`` pages. From ``block_purity`` it is blocked.
    """

    max_depth: int | None = None
    min_pages: int = 5
    min_z: float = 3.0
    prior_pages: float = 4.0
    block_purity: float = 0.7


def parse_host_and_path(url: Column) -> list[Column]:
    """``host``, with A to Z in lower case, and ``path``; both are empty for null or without ``://``."""
    host, path = (
        coalesce(regexp_extract(url, "://([^/?#]*)([^?#]*)", i), lit(""))
        for i in (1, 2)
    )
    return [
        translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
    ]


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """A struct ``rule, verdict``, or null. Of rules that are equally long, one that blocks wins."""
    host = col("host")
    found = when(lit(False), lit(None).cast("struct<rule: string, verdict: string>"))
    for rule in sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), rule.verdict, rule.host),
        reverse=True,
    ):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & col(
            "path"
        ).startswith(rule.path)
        named = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        found = found.when(fits, named)
    return found


def _path_pattern(max_depth: int | None) -> Column:
    """The path with placeholders for its ids and numbers, and ``**`` for what lies too deep."""
    plain = regexp_replace(
        "path",
        "(?<![0-9A-Za-z-])(?=[A-Fa-f-]*+[0-9])[0-9A-Fa-f-]{16,}+(?![A-Za-z])",
        "{id}",
    )
    shape = regexp_replace(plain, "[0-9]+", "{n}")
    if max_depth is None:
        return shape.alias("shape")
    segments = split(shape, "/", max_depth + 2)
    too_deep = when(size(segments) > max_depth + 1, "**")
    return concat_ws("/", F.slice(segments, 1, max_depth + 1), too_deep).alias("shape")


def _sum_counts(rows: DataFrame, keys: Sequence[str], prefix: str = "") -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS)
    )


def _compare_with_siblings(
    branches: DataFrame, peers: Sequence[str], settings: TemplateConfig
) -> DataFrame:
    """Adds whether each branch is ``alone`` among its peers, ``worse`` than the others, and ``differs`` from them."""
    own, junk, everyone, all_junk = map(
        col, ("labelled", "junk", "all_labelled", "all_junk")
    )
    gap = zeroifnull(
        try_divide(junk, own) - try_divide(all_junk - junk, everyone - own)
    )
    pooled = try_divide(all_junk, everyone)
    variance = (
        pooled
        * (1 - pooled)
        * try_divide(everyone, own.cast("double") * (everyone - own))
    )
    findings = {
        "alone": col("pages") == col("all_pages"),
        "worse": gap > 0,
        "differs": (gap != 0) & (gap * gap >= settings.min_z**2 * variance),
    }
    compared = lookup_join(
        branches, _sum_counts(branches, peers, "all_"), peers
    ).withColumns(findings)
    return compared.drop(*(f"all_{name}" for name in _COUNT_COLUMNS))


def _extend_templates(
    shapes: DataFrame, depth: int, settings: TemplateConfig
) -> DataFrame:
    """Extends the ``template`` of every shape that reaches ``depth`` by the name of its branch."""
    node = ["host", "template"]
    segment = col("segment")
    stays_apart = col("alone") | col("differs")
    shapes = shapes.withColumn("segment", get(split("shape", "/"), depth))
    branches = materialize(
        _sum_counts(shapes.filter(segment.isNotNull()), [*node, "segment"])
    )
    unusual = _compare_with_siblings(branches, node, settings).filter(
        (col("pages") >= settings.min_pages) & stays_apart
    )
    unusual = materialize(
        unusual.withColumn("side", when(col("worse"), "{worse}").otherwise("{better}"))
    )
    name = when(stays_apart, segment).otherwise(col("side")).alias("name")
    named = materialize(
        _compare_with_siblings(unusual, [*node, "side"], settings).select(
            *node, "segment", name
        )
    )
    step = when(segment.isNotNull(), coalesce("name", lit("*")))
    extended = lookup_join(shapes, named, [*node, "segment"], "left")
    return materialize(
        extended.withColumn("template", concat_ws("/", "template", step)).drop(
            "segment", "name"
        )
    )


def _grow_template_tree(shapes: DataFrame, settings: TemplateConfig) -> DataFrame:
    """Gives every shape its whole ``template``, descending while any template has branches to compare.

    After that no test is needed: a lone path with ``min_pages`` keeps its names, and rarer ones are all ``*``.
    """
    node = ["host", "template"]
    rest = col("rest")
    depth = 1
    findings = [
        (F.sum("pages") >= settings.min_pages).alias("large"),
        (F.min(rest) != F.max(rest)).alias("forks"),
    ]
    while True:
        below = shapes.withColumn("rest", get(split("shape", "/", depth + 1), depth))
        if settings.max_depth is not None and depth > settings.max_depth:
            tail = when(rest.isNotNull(), "**")
            break
        nodes = materialize(
            below.filter(rest.isNotNull()).groupBy(*node).agg(*findings)
        )
        if nodes.filter("large AND forks").isEmpty():
            below = lookup_join(below, nodes, node, "left")
            unnamed = array_join(transform(split(rest, "/"), lambda _: lit("*")), "/")
            tail = when(col("large"), rest).otherwise(unnamed)
            break
        shapes = _extend_templates(shapes, depth, settings)
        depth = depth + 1
    return materialize(
        below.withColumn("template", concat_ws("/", "template", tail)).select(
            *shapes.columns
        )
    )


def _score_path_patterns(urls: DataFrame, settings: TemplateConfig) -> DataFrame:
    """``host, shape, template, purity``. The tree is built on distinct shapes, not on pages."""
    counts = [
        count("*").alias("pages"),
        count("junk").alias("labelled"),
        count_if("junk").alias("junk"),
    ]
    shapes = materialize(
        urls.groupBy("host", "shape").agg(*counts).withColumn("template", lit(""))
    )
    overall = shapes.agg(try_divide(F.sum("junk"), F.sum("labelled"))).first()[0]
    shapes = _grow_template_tree(shapes, settings)

    def smoothed(prior: Column | float) -> Column:
        return (col("junk") + settings.prior_pages * prior) / (
            col("labelled") + settings.prior_pages
        )

    templates = _sum_counts(shapes, ["host", "template"])
    hosts = _sum_counts(shapes, ["host"]).select(
        "host", smoothed(overall or 0.0).alias("prior")
    )
    purity = smoothed(col("prior")).alias("purity")
    purities = materialize(
        lookup_join(templates, hosts, ["host"]).select("host", "template", purity)
    )
    return materialize(
        lookup_join(shapes.drop(*_COUNT_COLUMNS), purities, ["host", "template"])
    )


def filter_urls(
    pages: DataFrame,
    junk: Column,
    rules: Sequence[Rule] = (),
    settings: TemplateConfig | None = None,
) -> DataFrame:
    """``page_id, host, path, rule, verdict, template, purity`` for every row of ``page_id, url``.

    ``junk`` is a page's label: true, false, or null if it has none. The longest rule that fits gives the
    verdict, ``allow`` or ``block``; without one, ``rule`` is null and the template's ``purity`` decides.
    Null and malformed urls share the empty host and path. Repeated rows each count and each get an
    answer, ids may be null, and other columns are ignored. Without labels no template is blocked, and an
    empty table gives an empty result.
    """
    settings = settings or TemplateConfig()
    parsed = pages.select(
        "page_id", *parse_host_and_path(col("url")), junk.cast("boolean").alias("junk")
    )
    with shuffle_cleanup_scope(pages.sparkSession):
        urls = materialize(parsed.select("*", _path_pattern(settings.max_depth)))
        shapes = _score_path_patterns(urls, settings)
    listed = _longest_matching_rule(rules)
    learnt = when(col("purity") >= settings.block_purity, "block").otherwise("allow")
    return lookup_join(urls, shapes, ["host", "shape"]).select(
        "page_id",
        "host",
        "path",
        listed["rule"].alias("rule"),
        coalesce(listed["verdict"], learnt).alias("verdict"),
        "template",
        "purity",
    )


def looks_like_junk(html: Column, max_noise: float = 0.04) -> Column:
    """A weak label for pages that have no other: much of the visible text is symbols or exclamations.

    It is null for a page without visible text.
    """

    def noise(text: Column) -> Column:
        return try_divide(
            length(regexp_replace(text, "[^#*$%|!]+", "")), length(trim(text))
        )

    visible = regexp_replace(
        html, r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>|&#?\w+;", ""
    )
    return let(visible, noise) > max_noise
