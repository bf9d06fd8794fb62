"""Classify URLs with allow/block rules, falling back to host scores from the link graph.

Trust propagates forward from trusted hosts (Gyongyi et al., "Combating Web Spam with TrustRank", 2004). Distrust
propagates backward from blocked hosts to the hosts linking to them (Krishnan and Raj, "Web Spam Detection with
Anti-Trust Rank", 2006). Both are personalized PageRank, computed with joins and aggregations over host edges.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
)

from chronomart.operators.joins import lookup_join
from chronomart.operators.rows import union_tagged
from chronomart.sources.scratch import IterationState, materialize

ALLOW, BLOCK = "allow", "block"
SCORE_KIND_BY_VERDICT = {ALLOW: "trust", BLOCK: "distrust"}
SCORE_KINDS = list(SCORE_KIND_BY_VERDICT.values())

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
LINKED_HOST_PATTERN = (
    r"""(?i)<a(?=\s)[^<>]*?\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on `host` (lowercase) or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in SCORE_KIND_BY_VERDICT:
            raise ValueError(
                f"a rule's verdict must be {ALLOW} or {BLOCK}, not {self.verdict}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


class PropagationStats(NamedTuple):
    """Convergence statistics for one score kind after an iteration, summed over all hosts.

    `moving` is the weight of the longest walks so far, and `score` is the weight of all walks. `decay` is the
    factor by which each host's `moving` weight was predicted to shrink, and `surprise` is that prediction's L1 error.
    """

    moving: float
    score: float
    surprise: float
    decay: float

    def rest(self, damping: float) -> tuple[float, float]:
        """Estimate the weight of all longer walks, returning (error bound, estimate as a multiple of `moving`).

        The estimate is the geometric series in `decay`, or zero if that has a tighter bound. Both bounds hold on
        any graph, since each step scales the L1 distance between two weight vectors by at most `damping`.
        """
        max_tail_factor = damping / (1 - damping)
        series_estimate = self.surprise * max_tail_factor / (
            1 - self.decay
        ), self.decay / (1 - self.decay)
        return min(series_estimate, (self.moving * max_tail_factor, 0.0))

    def is_settled(self, damping: float, tolerance: float) -> bool:
        return self.rest(damping)[0] <= tolerance * self.score


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    margin: float = 0.25,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return one row per page: its id, `host`, `path`, `rule`, `verdict`, and its host's `trust` and `distrust`.

    The longest matching rule applies, with ties going to block rules. The rules also seed the scores: a host's
    initial trust and distrust are the fractions of its pages that they allow and block. An unmatched page is
    blocked if, after `compute_host_scores`, its host's distrust exceeds its trust by more than `margin`.

    A URL that is null or lacks '://' gets an empty host and path, is excluded from the graph and is allowed. Null
    HTML has no links. Null ids and duplicate rows are classified normally, and other columns are ignored.
    """
    linked_hosts = transform(
        regexp_extract_all(html_column, lit(LINKED_HOST_PATTERN)), _lower_ascii
    )
    url = coalesce(col(url_column), lit(""))
    parsed = pages.select(
        col(id_column).alias("id"),
        _lower_ascii(regexp_extract(url, HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, HOST_AND_PATH_PATTERN, 2).alias("path"),
        array_distinct(linked_hosts).alias("linked"),
    )
    with_rules = materialize(
        parsed.withColumn("fit", _longest_matching_rule(rules))
        .select("*", "fit.*")
        .drop("fit")
    )

    with_host = with_rules.filter(col("host") != "")
    seed_scores = (
        avg(col("verdict").eqNullSafe(rule_verdict).cast("int")).alias(kind)
        for rule_verdict, kind in SCORE_KIND_BY_VERDICT.items()
    )
    links = with_host.select("host", explode("linked").alias("target"))
    scores = compute_host_scores(
        links, with_host.groupBy("host").agg(*seed_scores), damping, tolerance
    )

    scored = lookup_join(with_rules, materialize(scores), ["host"]).fillna(
        0.0, ["trust", "distrust"]
    )
    graph_verdict = when(col("distrust") - col("trust") > margin, BLOCK).otherwise(
        ALLOW
    )
    verdict = coalesce("verdict", graph_verdict).alias("verdict")
    return scored.select(
        col("id").alias(id_column), "host", "path", "rule", verdict, "trust", "distrust"
    )


def compute_host_scores(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute `trust` and `distrust` for every `host` that either score propagates to.

    `links` holds edges from `host` to `target`; duplicates and self-loops are ignored. `seeds` holds each host's
    initial `trust` and `distrust`. Each score is a personalized PageRank in which dangling nodes teleport to the
    seeds, normalized to sum to the seed total. An isolated seed therefore roughly keeps its weight.

    Scores are summed over walks of increasing length until the contribution of longer walks is known to within
    `tolerance` of the total. This converges quickly on well-connected graphs, where walks mix and then only decay.
    Each iteration pre-aggregates by host before the shuffle, so a heavily linked host does not cause skew.
    """
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie between 0 and 1, and tolerance above 0")
    transitions = _build_transitions(links, damping)
    checkpoints = IterationState(links.sparkSession)
    initial_state = seeds.unpivot("host", SCORE_KINDS, "kind", "moving").filter(
        col("moving") > 0
    )
    initial_state = initial_state.withColumns(
        {"score": col("moving"), "before": lit(0.0)}
    )
    decay = dict.fromkeys(SCORE_KINDS, 0.0)
    state, seed_stats = _checkpoint_iteration(checkpoints, initial_state, decay)
    stats = seed_stats
    while not all(
        kind_stats.is_settled(damping, tolerance) for kind_stats in stats.values()
    ):
        prev_stats = stats
        state, stats = _checkpoint_iteration(
            checkpoints, _propagate_scores(state, transitions), decay
        )
        decay = {
            kind: min(stats[kind].moving / (prev_stats[kind].moving or 1), damping)
            for kind in SCORE_KINDS
        }

    def finalize_score(kind: str) -> Column:
        _, tail_factor = stats[kind].rest(damping)
        scale = seed_stats[kind].score / (
            stats[kind].score + tail_factor * stats[kind].moving or 1
        )
        return (
            _sum_for_kind(kind, col("score") + tail_factor * col("moving")) * scale
        ).alias(kind)

    return state.groupBy("host").agg(*map(finalize_score, SCORE_KINDS))


def _build_transitions(links: DataFrame, damping: float) -> DataFrame:
    """Compute the damped transition weight (`share`) from `host` to `target`, reversing the edges for distrust."""
    edges = (
        links.select("host", "target").filter(col("host") != col("target")).distinct()
    )
    edges_by_kind = union_tagged(
        "kind", {"trust": edges, "distrust": edges.toDF("target", "host")}
    )
    weights = edges_by_kind.groupBy("kind", "host").agg(
        (damping / count("*")).alias("share")
    )
    return materialize(lookup_join(edges_by_kind, weights, ["kind", "host"], "inner"))


def _propagate_scores(state: DataFrame, transitions: DataFrame) -> DataFrame:
    """Advance each host's `moving` weight and `score` by one step, saving the previous `moving` as `before`."""
    weight = col("moving") * col("share")
    contributions = lookup_join(
        transitions, state.filter(col("moving") > 0), ["kind", "host"], "inner"
    ).select(
        col("target").alias("host"),
        "kind",
        weight.alias("moving"),
        weight.alias("score"),
        lit(0.0).alias("before"),
    )
    combined = contributions.unionByName(
        state.withColumns({"before": col("moving"), "moving": lit(0.0)})
    )
    return combined.groupBy("host", "kind").agg(
        *(F.sum(name).alias(name) for name in ("moving", "score", "before"))
    )


def _checkpoint_iteration(
    checkpoints: IterationState, state: DataFrame, decay: Mapping[str, float]
) -> tuple[DataFrame, dict[str, PropagationStats]]:
    def build_metrics(kind: str) -> Column:
        prediction_error = F.abs(col("moving") - decay[kind] * col("before"))
        return array(
            *(
                _sum_for_kind(kind, value)
                for value in (col("moving"), col("score"), prediction_error)
            )
        )

    state, metrics = checkpoints.write(
        state, **{kind: build_metrics(kind) for kind in SCORE_KINDS}
    )
    return state, {
        kind: PropagationStats(*metrics[kind], decay[kind]) for kind in SCORE_KINDS
    }


def _sum_for_kind(kind: str, value: Column) -> Column:
    return coalesce(F.sum(when(col("kind") == kind, value)), lit(0.0))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = col("host"), col("path")
    matches = (
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    )
    return coalesce(*matches, lit(None).cast("struct<rule string, verdict string>"))


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
