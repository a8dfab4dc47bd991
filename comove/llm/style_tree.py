"""Extract the main text of web pages using site style trees (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree, where identical paths map to the same node. Content that repeats
across a site is noise, and repetition is measured with entropy:

- *Presentation importance* is the entropy of a node's child layouts.
- *Content importance* is one minus the mean entropy of its text blocks' distribution across pages. Link text
  counts as noise.

The two scores are combined bottom-up, and low-importance branches are pruned from every page. The merge is an
aggregation by node and feature, so even a host with a third of all pages does not cause skew.

A host's tree can grow with its page count, so it is partitioned for scoring. A node's *tier* indicates how rare it
is on its host, and a *piece* is a connected subtree within one tier. Joins between tiers propagate importance
upward and noise flags downward.

Entropy gives no signal for single-page hosts, and little for rotating ads or reader comments. Branches that the
markup identifies as boilerplate (``furniture``) are therefore also removed, as is all text outside the declared
article or, if there is none, outside the headline's branch. If a page has several articles, the headline
determines the main one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Set
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comove.llm.batches import Columns, map_groups, map_slices, decode_strings
from comove.llm.corpus import join_lookup, text_or_empty
from comove.llm.html_tree import Block, Element, Page
from comove.operators.reshape import union_all
from comove.workspace import materialize

# Frequency ratio between consecutive tiers. This limits each subtree to this many pages' worth of nodes.
TIER_RATIO = 200

_MIN_DOMINANT_CHARS = 400

_FEATURES_SCHEMA = (
    "site bigint, page bigint, fingerprint bigint, "
    "features array<struct<node: bigint, parent: bigint, depth: int, label: string, "
    "is_content: boolean, feature: bigint, weight: double, n_chars: bigint, link_chars: bigint, is_headline: boolean>>"
)
_SCORED_NODES_SCHEMA = (
    "site bigint, node bigint, parent bigint, label string, n_pages bigint, presentation double, content double, "
    "importance double, tier bigint, piece bigint, anchor bigint, "
    "branch_chars bigint, holds_content boolean, is_removed boolean"
)


@dataclass(frozen=True)
class StyleRules:
    """Settings for classifying a branch as noise.

    A branch is noise if its importance is below ``threshold`` and it contains neither an important headline nor
    important text of at least ``min_content_chars`` per page. ``attenuation`` is the fraction of its children's
    importance that a node with a single layout inherits. Every node found on at least two pages is scored,
    regardless of site size. A node found on only one page may be that page's article, so it can be classified as
    noise only by its markup.
    """

    threshold: float = 0.6
    attenuation: float = 0.9
    min_content_chars: int = 40


def extract_main_text(pages: DataFrame, rules: StyleRules = StyleRules()) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each input row, with one line per block in page order.

    Character references are decoded, and whitespace within a block is collapsed to one space. Null or empty HTML
    yields empty text, and malformed markup is parsed on a best-effort basis. Pages whose URL is null or has no host
    are filtered by markup alone. IDs are passed through, so they may be null or duplicated. Duplicate pages count
    once in the tree.
    """
    page_features = materialize(_described(pages), "page-features")
    noise_nodes = _classify_nodes(page_features, rules).where(
        "is_noise AND content IS NOT NULL"
    )

    # Tier 0 is small enough to join to every page of its site. Rarer noise is joined only to pages that contain it.
    site_noise = (
        noise_nodes.where("tier = 0")
        .groupBy("site")
        .agg(F.collect_list("node").alias("site_noise"))
    )
    content_nodes = (
        page_features.select("page", F.inline("features"))
        .where("is_content")
        .select("page", "node")
    )
    with_noise_tier = join_lookup(
        content_nodes,
        noise_nodes.where("tier > 0").select("node", "tier"),
        "node",
        ["page"],
        F.lit(32),
    )
    page_noise = (
        with_noise_tier.where("tier > 0")
        .groupBy("page")
        .agg(F.collect_set("node").alias("page_noise"))
    )

    enriched_pages = _with_site(pages)
    for key, lookup in (("site", site_noise), ("page", page_noise)):
        row_bytes = 32 + 8 * F.size(f"{key}_noise")
        enriched_pages = join_lookup(
            enriched_pages,
            materialize(lookup, f"{key}-noise"),
            key,
            ["page_id", "url"],
            row_bytes,
        )
    return map_slices(
        enriched_pages, _extract_text, "page_id bigint, url string, text string"
    )


def build_site_style_trees(
    pages: DataFrame, rules: StyleRules = StyleRules()
) -> DataFrame:
    """Return one row per repeated node of each ``site`` (host hash), with importance scores and ``is_noise``."""
    return _classify_nodes(_described(pages), rules).drop("tier")


def _described(pages: DataFrame) -> DataFrame:
    pages_with_host = (
        _with_site(pages).where(F.col("site") != 0).select("site", "page", "html")
    )
    return map_slices(pages_with_host, _extract_page_features, _FEATURES_SCHEMA)


def _classify_nodes(page_features: DataFrame, rules: StyleRules) -> DataFrame:
    distinct_pages = page_features.groupBy("site", "fingerprint").agg(F.min("features"))
    node_cols = ["site", "node", "parent", "depth", "label"]
    features = distinct_pages.select("site", F.inline("min(features)")).groupBy(
        *node_cols, "is_content", "feature"
    )
    features = features.agg(
        F.count("*").alias("n_pages"),
        *(F.sum(name).alias(name) for name in ("weight", "n_chars", "link_chars")),
        F.bool_or("is_headline").alias("is_headline"),
    )

    def build_feature_aggs(is_content: bool):
        """Return aggregates for this feature type: the page count and the weighted mean log of pages per feature."""
        weight = F.when(F.col("is_content") == is_content, F.col("weight"))
        return F.round(F.sum(weight)), F.sum(weight * F.ln("n_pages")) / F.sum(weight)

    # Use page count + 1 as the entropy log base to discount evidence from small samples.
    (n_pages, layout_log_freq), (n_text_pages, text_log_freq) = build_feature_aggs(
        False
    ), build_feature_aggs(True)
    non_link_ratio = 1 - F.try_divide(F.sum("link_chars"), F.sum("n_chars"))
    nodes = features.groupBy(*node_cols).agg(
        n_pages.cast("bigint").alias("n_pages"),
        F.count_if(~F.col("is_content")).alias("n_layouts"),
        F.round((F.ln(n_pages) - layout_log_freq) / F.log1p(n_pages), 9).alias(
            "presentation"
        ),
        F.round((1 - text_log_freq / F.log1p(n_text_pages)) * non_link_ratio, 9).alias(
            "content"
        ),
        F.sum("n_chars").alias("n_chars"),
        (
            F.bool_or("is_headline")
            | (F.sum("n_chars") >= rules.min_content_chars * n_text_pages)
        ).alias("is_substantial"),
    )
    nodes = materialize(nodes.where(F.col("n_pages") > 1), "site-nodes")

    site_page_counts = nodes.where(F.col("depth") == 0).select(
        "site", F.col("n_pages").alias("site_pages")
    )
    tier = F.floor(F.log(float(TIER_RATIO), F.col("site_pages") / F.col("n_pages")))
    tiered_nodes = join_lookup(
        nodes, site_page_counts, "site", ["node"], F.lit(32)
    ).withColumn("tier", tier)
    scored_nodes = _prune_top_down(
        _score_bottom_up(_split_subtrees_by_tier(tiered_nodes), rules)
    )
    is_noise = F.col("is_removed") | F.coalesce(
        F.col("content") < rules.threshold, F.lit(False)
    )
    metric_cols = ["n_pages", "presentation", "content", "importance", "tier"]
    return scored_nodes.select(
        "site", "node", "parent", "label", *metric_cols, is_noise.alias("is_noise")
    )


def _split_subtrees_by_tier(nodes: DataFrame) -> list[DataFrame]:
    """Split nodes by tier, most frequent first, adding their subtree root (``piece``) and its parent (``anchor``).

    A node never appears on more pages than its parent, so tiers never decrease with depth. Roots are found by
    pointer jumping: each join doubles the distance covered.
    """
    common_nodes = nodes.where("tier = 0").withColumns(
        {"piece": F.col("site"), "anchor": F.lit(None).cast("bigint")}
    )
    rare_nodes = nodes.where("tier > 0").withColumns(
        {"piece": F.col("node"), "anchor": F.col("parent")}
    )
    tier_heights = dict(
        rare_nodes.groupBy("tier").agg(F.max("depth") - F.min("depth")).collect()
    )
    is_same_tier = F.col("above.tier") == F.col("tier")
    pointer_updates = {
        name: F.when(is_same_tier, F.col("above")[name]).otherwise(F.col(name))
        for name in ("piece", "anchor")
    }
    for _ in range(max(tier_heights.values(), default=0).bit_length()):
        ancestors = rare_nodes.select(
            F.struct("tier", "piece", "anchor").alias("above"),
            F.col("node").alias("anchor"),
        )
        joined = join_lookup(rare_nodes, ancestors, "anchor", ["node"], F.lit(64))
        rare_nodes = materialize(
            joined.withColumns(pointer_updates).drop("above"), "site-pieces"
        )
    return [
        common_nodes,
        *(rare_nodes.where(F.col("tier") == tier) for tier in sorted(tier_heights)),
    ]


def _score_bottom_up(tiers: list[DataFrame], rules: StyleRules) -> list[DataFrame]:
    """Score tiers starting with the rarest, joining the totals of each node's child subtrees as ``below``."""
    subtree_totals = F.struct(
        F.sum("branch_chars").alias("chars"),
        F.sum(F.col("importance") * F.col("branch_chars")).alias("weighted"),
        F.bool_or("holds_content").alias("holds_content"),
    )
    scored_tiers = []
    for nodes in reversed(tiers):
        if scored_tiers:
            subtree_roots = (
                union_all(scored_tiers)
                .where("node = piece")
                .drop("node")
                .withColumnRenamed("anchor", "node")
            )
            nodes = nodes.join(
                subtree_roots.groupBy("node").agg(subtree_totals.alias("below")),
                "node",
                "left",
            )
        by_subtree = nodes.repartition("piece").sortWithinPartitions(
            "piece", "depth", "node"
        )
        scored_tiers.append(
            materialize(
                map_groups(
                    by_subtree,
                    "piece",
                    partial(_score_subtrees, rules=rules),
                    _SCORED_NODES_SCHEMA,
                ),
                "site-weights",
            )
        )
    return scored_tiers[::-1]


def _prune_top_down(tiers: list[DataFrame]) -> DataFrame:
    """Union all tiers, marking a subtree as removed when its anchor is removed."""
    result, *rare_tiers = tiers
    for nodes in rare_tiers:
        removed_anchors = result.where("is_removed").select(
            F.col("node").alias("anchor"), F.lit(True).alias("inherits")
        )
        joined = join_lookup(nodes, removed_anchors, "anchor", ["node"], F.lit(32))
        flagged = joined.withColumn(
            "is_removed", F.coalesce("inherits", "is_removed")
        ).drop("inherits")
        result = result.unionByName(materialize(flagged, "site-removals"))
    return result


def select_main_blocks(page: Page, noise_nodes: Set[int]) -> list[Block]:
    """Return the blocks of the page's article, excluding site noise and boilerplate identified by markup."""
    prose_blocks = [
        block
        for block in page.blocks
        if block.region or block.link_chars < 0.8 * len(block.text)
    ]
    wrapper = None if page.declares_region else _find_article_wrapper(prose_blocks)
    candidates = [block for block in prose_blocks if block.furniture in (None, wrapper)]
    blocks = [block for block in candidates if block.node not in noise_nodes]
    if all(block.is_headline for block in blocks) and (
        article_blocks := _find_dominant_blocks(candidates, "node")
    ):
        # Restore an article that was classified as noise because the site repeats it on most pages.
        blocks = [
            block
            for block in candidates
            if block.node == article_blocks[0].node or block.node not in noise_nodes
        ]

    blocks = _drop_side_articles(blocks)
    for region in ("article", "main"):
        if region_blocks := [block for block in blocks if block.region == region]:
            needs_headline = not any(block.is_headline for block in region_blocks)
            return [
                block
                for block in blocks
                if block.region == region or (needs_headline and block.is_headline)
            ]
    return _select_headline_branch(page, blocks)


def _drop_side_articles(blocks: list[Block]) -> list[Block]:
    """Drop secondary articles, such as teasers and reader comments, next to or nested in the main article.

    Keep the article with the headline, its siblings of the same kind, and any long article that makes up most of
    the text.
    """
    blocks_by_article = _group_blocks(
        [block for block in blocks if block.article], "article"
    )
    headline_keys = {
        (article.parent, article.kind)
        for article, group in blocks_by_article.items()
        if {block.is_headline for block in group} == {True, False}
    }
    if not headline_keys:
        return blocks
    char_threshold = max(_MIN_DOMINANT_CHARS, _count_chars(blocks) / 2)
    side_articles = {
        article
        for article, group in blocks_by_article.items()
        if (article.parent, article.kind) not in headline_keys
        and _count_chars(group) <= char_threshold
    }
    return [block for block in blocks if block.article not in side_articles]


def _select_headline_branch(page: Page, blocks: list[Block]) -> list[Block]:
    """Return the blocks of the smallest branch with the headline, most other text, and no same-kind sibling."""
    headline = next((block for block in blocks if block.is_headline), None)
    if headline is None:
        return blocks
    (root, *elements), char_counts = page.elements, Counter()
    for block in blocks:
        char_counts[block.node] += 0 if block.is_headline else len(block.text)
    for element in reversed(elements):
        char_counts[element.parent.node] += char_counts[element.node]

    branch = next(element for element in page.elements if element.node == headline.node)
    while branch.parent and (
        2 * char_counts[branch.node] <= char_counts[root.node] or branch.has_twin()
    ):
        branch = branch.parent
    branch_nodes = {branch.node}
    for element in elements:
        if element.parent.node in branch_nodes:
            branch_nodes.add(element.node)
    return [block for block in blocks if block.node in branch_nodes]


def _find_article_wrapper(blocks: list[Block]) -> Element | None:
    """Find a boilerplate element that actually contains the article, such as a form wrapping the whole page."""
    dominant_blocks = _find_dominant_blocks(blocks, "furniture")
    if dominant_blocks and (
        any(block.is_headline for block in dominant_blocks)
        or all(block.furniture for block in blocks)
    ):
        return dominant_blocks[0].furniture
    return None


def _find_dominant_blocks(blocks: list[Block], by: str) -> list[Block]:
    """Return the longest block group in a declared region, or else a long group with most of the text, if any."""
    groups = _group_blocks([block for block in blocks if block.region] or blocks, by)
    longest = max(groups.values(), key=_count_chars, default=[])
    is_in_region = any(block.region for block in longest)
    return (
        longest
        if is_in_region
        or _count_chars(longest) > max(_MIN_DOMINANT_CHARS, _count_chars(blocks) / 2)
        else []
    )


def _group_blocks(blocks: list[Block], by: str) -> dict[object, list[Block]]:
    groups = defaultdict(list)
    for block in blocks:
        groups[getattr(block, by)].append(block)
    return groups


def _count_chars(blocks: list[Block]) -> int:
    return sum(len(block.text) for block in blocks)


def _with_site(pages: DataFrame) -> DataFrame:
    url = F.col("url").cast("string")
    host = F.lower(
        F.regexp_extract(
            url,
            r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)",
            1,
        )
    )
    site = F.when(host != "", F.shiftrightunsigned(F.xxhash64(host), 1)).otherwise(0)
    page_id = F.col("page_id").cast("bigint").alias("page_id")
    pages_with_site = pages.select(
        page_id,
        url.alias("url"),
        site.alias("site"),
        text_or_empty("html").alias("html"),
    )
    return pages_with_site.withColumn("page", F.xxhash64("site", "html"))


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _extract_page_features(batch: pa.RecordBatch) -> Columns:
    fingerprints, features = [], []
    for site, html in zip(
        batch["site"].to_pylist(), decode_strings(batch["html"]), strict=True
    ):
        page = Page(html, site)
        fingerprints.append(
            _hash(
                "\n".join(block.text for block in select_main_blocks(page, frozenset()))
            )
        )
        features.append(list(_iter_element_features(page)))
    return {"fingerprint": fingerprints, "features": features}


def _iter_element_features(page: Page) -> Iterator[tuple]:
    """Yield each element's layout and its distinct text blocks, weighted by their share of the element's text."""
    for element in page.elements:
        node_fields = (
            element.node,
            element.parent and element.parent.node,
            element.depth,
            element.label,
        )
        yield *node_fields, False, _hash(" ".join(element.children)), 1.0, 0, 0, False
        blocks_by_text = {block.text: block for block in element.blocks}
        total_chars = sum(map(len, blocks_by_text))
        for text, block in blocks_by_text.items():
            yield *node_fields, True, _hash(text), len(text) / total_chars, len(
                text
            ), block.link_chars, block.is_headline


def _score_subtrees(batch: pa.RecordBatch, rules: StyleRules) -> Columns:
    """Aggregate importance bottom-up, then prune each subtree top-down. Parent rows must precede their children."""
    nodes = batch.to_pylist()
    char_counts, weighted_sums, nodes_with_content, importance = (
        Counter(),
        defaultdict(float),
        set(),
        {},
    )
    for row in reversed(nodes):
        node, content_score = row["node"], row["content"] or 0.0
        if subtree_totals := row.get("below"):
            char_counts[node] += subtree_totals["chars"]
            weighted_sums[node] += subtree_totals["weighted"]
            if subtree_totals["holds_content"]:
                nodes_with_content.add(node)
        is_leaf = node not in char_counts
        char_counts[node] += row["n_chars"]
        inherited_score = (weighted_sums[node] + content_score * row["n_chars"]) / max(
            char_counts[node], 1
        )
        presentation_weight = (
            0.0 if is_leaf else 1 - rules.attenuation ** row["n_layouts"]
        )
        importance[node] = (
            presentation_weight * row["presentation"]
            + (1 - presentation_weight) * inherited_score
        )
        char_counts[row["parent"]] += char_counts[node]
        weighted_sums[row["parent"]] += importance[node] * char_counts[node]
        if node in nodes_with_content or (
            content_score >= rules.threshold and row["is_substantial"]
        ):
            nodes_with_content |= {node, row["parent"]}

    removed_nodes = set()
    for row in nodes:
        node = row["node"]
        should_prune = (
            row["depth"]
            and importance[node] < rules.threshold
            and node not in nodes_with_content
        )
        if should_prune or row["parent"] in removed_nodes:
            removed_nodes.add(node)
    node_ids = batch["node"].to_pylist()
    return {
        "importance": [importance[node] for node in node_ids],
        "branch_chars": [char_counts[node] for node in node_ids],
        "holds_content": [node in nodes_with_content for node in node_ids],
        "is_removed": [node in removed_nodes for node in node_ids],
    }


def _extract_text(batch: pa.RecordBatch) -> Columns:
    site_noise = {}
    page_noise = batch["page_noise"].to_pylist()
    texts = []
    for row_idx, (site, html) in enumerate(
        zip(batch["site"].to_pylist(), decode_strings(batch["html"]), strict=True)
    ):
        if site not in site_noise:
            site_noise[site] = frozenset(batch["site_noise"][row_idx].as_py() or ())
        noise_nodes = (
            site_noise[site].union(page_noise[row_idx])
            if page_noise[row_idx]
            else site_noise[site]
        )
        texts.append(
            "\n".join(
                block.text
                for block in select_main_blocks(Page(html, site), noise_nodes)
            )
        )
    return {"text": texts}
