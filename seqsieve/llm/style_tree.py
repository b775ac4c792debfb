"""Main text extraction from web pages using site style trees (Yi, Liu and Li, 2003).

A host's pages are merged into one tree by aggregation, so a large host is never collected in one
place. For a node that appears in ``m`` distinct pages:

- its *presentation* importance is the base-``m`` entropy of its child layouts;
- its *content* importance is one minus the mean entropy of its texts across pages, weighted by
  length and discounted by link density. The base is ``m + 1``, so that a chance match between two
  pages is not treated as boilerplate.

A branch's importance combines its root's presentation with the importance of its contents.
Low-importance branches are pruned from each page. Entropy cannot detect adverts or comments that
differ on every page, or any boilerplate on a single-page host, so it is scaled by two priors: markup
hints, and whether the node is in the main branch, which holds the title and most of the information.

Null or empty HTML yields empty text. A page without a host is treated as its own site. Pages with
identical content count once in the tree, and every input row gets a result regardless of its id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    inline,
    lit,
    ln,
    lower,
    min_by,
    nullif,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from seqsieve.llm.page_trees import PAGE_SCHEMA, Role, read_pages
from seqsieve.llm.texts import map_texts
from seqsieve.operators.joins import Lookup
from seqsieve.runtime import checkpoint_columnar

HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]+)"
PRIORS = {
    Role.SIDE: 0.1,
    Role.BESIDE_ARTICLE: 0.25,
    Role.UNMARKED: 1.0,
    Role.ARTICLE: 1.0,
}
# Weight of the subtree under a node with one style; decays exponentially with the style count.
ATTENUATION = 0.9
MAIN_SHARE = 0.5


def extract_main_text(pages: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Extract the main text from ``page_id, url, html`` rows, returning ``page_id, url, text``.

    Blocks with importance of at least ``threshold`` are joined by blank lines in page order.
    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    """
    parsed = parse_pages(pages)
    layouts = parsed.select(_layout_key(), "site", "nodes").distinct()
    nodes = layouts.select("layout", "site", posexplode("nodes")).select("*", "col.*")
    # A node can only be missing from the style tree if its page was dropped as a duplicate.
    defaults = {"styles": 1, "presentation": 0.0, "content": 1.0, "mean_chars": 1.0}
    node = struct("pos", "parent", "role", "heading", *defaults)
    trees = (
        nodes.join(Lookup.of(style_trees(parsed)).rows, ["site", "path"], "left")
        .fillna(defaults)
        .groupBy("layout")
        .agg(sort_array(collect_list(node)).alias("tree"))
    )
    pruned = trees.mapInArrow(
        partial(_prune_trees, threshold=threshold),
        "layout bigint, keeps array<boolean>",
    )
    main_blocks = F.filter("blocks", lambda block: col("keeps")[block.node])
    return (
        parsed.select("page_id", "url", "blocks", _layout_key())
        .join(Lookup.of(pruned).rows, "layout")
        .select("page_id", "url", array_join(main_blocks["text"], "\n\n").alias("text"))
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page once into a columnar checkpoint, so trees can be scanned without the text."""
    parse = partial(
        read_pages, page_type=to_arrow_type(StructType.fromDDL(PAGE_SCHEMA))
    )
    page = map_texts(pages, parse, PAGE_SCHEMA, "html").alias("page")
    host = nullif(lower(regexp_extract("url", HOST_PATTERN, 1)), lit(""))
    site = coalesce(host, concat(lit("/"), col("page.digest"))).alias("site")
    parsed = pages.select("page_id", "url", page)
    return checkpoint_columnar(parsed.select("page_id", "url", site, "page.*"))


def style_trees(parsed: DataFrame) -> DataFrame:
    """Compute ``presentation`` and ``content`` importance for each ``site`` and node ``path``."""
    structure = struct("nodes", "features")
    distinct_pages = (
        parsed.groupBy("site", "digest")
        .agg(min_by(structure, xxhash64(structure)).alias("page"))
        .select("site", "page.nodes.path", inline("page.features"))
    )
    path = col("path")[col("node")].alias("path")
    features = distinct_pages.groupBy("site", path, "feature").agg(
        count("*").alias("pages"),
        *(F.sum(name).alias(name) for name in ("chars", "link_chars")),
    )
    is_style = col("chars") == 0
    pages = col("pages")
    chars = F.sum("chars")
    node_pages = F.sum(when(is_style, pages))
    style_entropy = (
        ln(node_pages) - F.sum(when(is_style, pages * ln(pages))) / node_pages
    )
    text_entropy = try_divide(F.sum(col("chars") * ln(pages)), chars) / ln(
        node_pages + 1
    )
    link_density = try_divide(F.sum("link_chars"), chars)
    return features.groupBy("site", "path").agg(
        node_pages.alias("pages"),
        count_if(is_style).alias("styles"),
        coalesce(try_divide(style_entropy, ln(node_pages)), lit(1.0)).alias(
            "presentation"
        ),
        zeroifnull((1 - text_entropy) * (1 - link_density)).alias("content"),
        (chars / node_pages).alias("mean_chars"),
    )


def _layout_key() -> Column:
    """Hash a page's site and nodes so that pruning runs once per distinct layout."""
    return xxhash64("site", "nodes").alias("layout")


def _prune_trees(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        masks = (_prune(tree.as_py(), threshold) for tree in batch["tree"])
        yield batch.select(["layout"]).append_column(
            "keeps", pa.array(masks, pa.list_(pa.bool_()))
        )


def _prune(nodes: list[dict], threshold: float) -> list[bool]:
    """Return a mask of the nodes whose own text is kept. Parents must precede their children."""
    indices = range(len(nodes))
    scores = [node["content"] * PRIORS[node["role"]] for node in nodes]
    chars = [node["mean_chars"] for node in nodes]
    in_article = [node["role"] == Role.ARTICLE for node in nodes]
    # Article text also repeats across near-duplicate pages, so scale its threshold by the body score.
    body = max(indices, key=lambda i: in_article[i] * scores[i] * chars[i])
    thresholds = [
        threshold * (scores[body] if is_article else 1) for is_article in in_article
    ]
    information = [scores[i] * chars[i] * (scores[i] >= thresholds[i]) for i in indices]
    best_node = information.index(max(information))
    for index, in_main_branch in enumerate(
        _main_branch_mask(nodes, information, best_node)
    ):
        scores[index] *= 1 if in_main_branch else PRIORS[Role.BESIDE_ARTICLE]

    # Never prune the path to the most informative node, however much boilerplate surrounds it.
    branch_scores = _branch_importance(nodes, scores)
    protected = set(_path_to_root(nodes, best_node))
    retained = []
    for i, node in enumerate(nodes):
        is_important = (
            i in protected or max(branch_scores[i], scores[i]) >= thresholds[i]
        )
        retained.append(is_important and (i == 0 or retained[node["parent"]]))
    return [retained[i] and scores[i] >= thresholds[i] for i in indices]


def _branch_importance(nodes: list[dict], scores: list[float]) -> list[float]:
    """Combine each node's presentation importance with that of its text and child branches."""
    chars = [node["mean_chars"] for node in nodes]
    information = [
        importance * size for importance, size in zip(scores, chars, strict=True)
    ]
    branch_scores = [0.0] * len(nodes)
    for i, node in reversed(list(enumerate(nodes))):
        subtree_score = information[i] / chars[i] if chars[i] else 0.0
        weight = ATTENUATION ** node["styles"]
        branch_scores[i] = (1 - weight) * node["presentation"] * PRIORS[
            node["role"]
        ] + weight * subtree_score
        if i:
            information[node["parent"]] += branch_scores[i] * chars[i]
            chars[node["parent"]] += chars[i]
    return branch_scores


def _main_branch_mask(
    nodes: list[dict], information: list[float], best_node: int
) -> list[bool]:
    """Return a mask of the smallest branch with the title, ``best_node`` and most of the information.

    The title is the first informative heading of the highest level. If there is no title, all
    nodes are included.
    """
    headings = [i for i, node in enumerate(nodes) if node["heading"] and information[i]]
    if not headings:
        return [True] * len(nodes)
    title = min(headings, key=lambda i: nodes[i]["heading"])
    best_path = set(_path_to_root(nodes, best_node))
    subtree_info = list(information)
    for i in range(len(nodes) - 1, 0, -1):
        subtree_info[nodes[i]["parent"]] += subtree_info[i]
    title_ancestors = _path_to_root(nodes, nodes[title]["parent"])
    root = next(
        i
        for i in title_ancestors
        if i in best_path and subtree_info[i] >= MAIN_SHARE * subtree_info[0]
    )
    mask = [root == 0]
    for i, node in enumerate(nodes[1:], start=1):
        mask.append(i == root or mask[node["parent"]])
    return mask


def _path_to_root(nodes: list[dict], index: int) -> Iterator[int]:
    while index >= 0:
        yield index
        index = nodes[index]["parent"]
