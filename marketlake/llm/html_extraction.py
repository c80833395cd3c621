"""Extract the main text of web pages by inducing a wrapper for each host.

Pages from the same host share a template. Their DOM trees are aligned by simple tree matching (Yang, 1991) and merged
into one tree, the *wrapper*, which stores text statistics for each node. Text that is identical on nearly all pages is
template text, and nodes whose text varies are slots. Menus, ads and comments vary too, so the article is located by
expanding from the slot with the most variable prose. Boilerplate markup lowers a slot's score and is removed around the
selected slot, but that slot's ancestors are never removed based on their labels.

Wrappers merge additively. Each task pre-aggregates its pages into one wrapper per host, followed by a two-stage salted
merge, so every page is counted and no task processes all pages of a large host. Each page is then aligned with its
host's wrapper. Nodes missing from the wrapper, and hosts with a single page, fall back to page-level statistics.
"""

import json
import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, reduce
from html import unescape
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.runtime import checkpoint_with_metrics

# Template text must appear on at least this share of its node's pages, this many pages, and half of the host's pages.
TEMPLATE_MIN_SHARE = 0.9
TEMPLATE_MIN_PAGES = 3
# A few articles can share a paragraph by chance, so constant text inside a slot requires more pages as evidence.
TEMPLATE_MIN_PAGES_IN_SLOT = 8

# Prose elements. Siblings with the same label collapse into one node, so articles of any length align.
_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption caption address summary option".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav aside header footer form dialog menu button select label".split()
)
_CONTAINER_TAGS = frozenset(
    "div section article main center details fieldset hgroup table thead tbody tr td th".split()
)
_BOX_TAGS = _CONTAINER_TAGS - {"td", "th", "tr", "hgroup"}
# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
    "option": {"option"},
}
# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer hidden masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply share sidebar signup social sponsor sponsored subscribe widget""".split()
)
# Words that only describe position or layout. Combined with any other word, as in `has-sidebar` or `market-share`, a
# boilerplate word is only a hint.
_LAYOUT_WORDS = frozenset(
    """area article articles bar block bottom box buttons container content entry form inline inner item items left
    links list main page post posts primary reader right section site slot top unit user wrap wrapper""".split()
)
_MARKED, _HINTED = "#furniture", "#hint"
# Score multipliers for prose inside boilerplate, possible boilerplate, and explicit main-content elements.
_CONTENT_PRIOR_ODDS = {_MARKED: 0.02, _HINTED: 0.5, "article": 10, "main": 10}
_INLINE_TAGS = frozenset("a span ins small em strong b i".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|template|iframe|svg(?![^>]*/>))(?=[\s>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
# Eight digits already exceed the Unicode range, and Python rejects integer strings with thousands of digits.
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Elements nested deeper than this are flattened into siblings.
_MAX_DEPTH = 64
# Long child lists are matched in chunks of this size to keep the cost linear.
_STRETCH = 32
# Merging may prune entries found on fewer than one in this many pages, which is far below the template threshold.
_RARITY = 64
_PRUNE_THRESHOLD_NODES = 2000
_HOSTS_PER_BATCH = 256
_NUM_SALTS = 16


class Node:
    """A block element of one page, or the aggregate of aligned elements from several pages.

    Attributes:
        label: The tag and the words of its class, id and role. Nodes match only if their labels are equal.
        mark: Whether the label flags the node as boilerplate or as possible boilerplate.
        chars, link_chars: Total and link character counts of the node's direct text, summed over its pages.
        text_count: The number of text blocks directly in the node, summed over its pages.
        texts: Maps the checksum of each direct text block to its page count and total character count.
        blocks: The position, checksum and content of each direct text block, for a single page.
    """

    def __init__(
        self,
        label: str,
        pages: int = 1,
        chars: int = 0,
        link_chars: int = 0,
        text_count: int = 0,
    ):
        self.label = label
        self.pages = pages
        self.chars = chars
        self.link_chars = link_chars
        self.tag, self.mark = label.partition(" ")[0], (
            label[label.rfind("#") :] if "#" in label else None
        )
        self.text_count = text_count
        self.texts: dict[int, tuple[int, int]] = {}
        self.blocks: list[tuple[int, int, str]] = []
        self.children: list[Node] = []

    def walk(self) -> list[Self]:
        """Return this node and its descendants in breadth-first order."""
        nodes = [self]
        for node in nodes:
            nodes.extend(node.children)
        return nodes

    def to_lists(self) -> list:
        """Serialize the tree to JSON-compatible nested lists, omitting `blocks`."""
        children = [child.to_lists() for child in self.children]
        counts = self.pages, self.chars, self.link_chars, self.text_count
        return [self.label, *counts, list(self.texts.items()), children]

    @classmethod
    def from_lists(cls, serialized: list) -> Self:
        """Deserialize a tree produced by `to_lists`."""
        node = cls(*serialized[:5])
        node.texts, node.children = dict(serialized[5]), [
            cls.from_lists(child) for child in serialized[6]
        ]
        return node


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main text of every page and its length in code points."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    texts = extract_main_text(pages, induce_wrappers(pages))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Learn a JSON `wrapper` and a `pages` count for each `host` with multiple rows in `pages` (`url`, `html`).

    Pages with no host or null HTML are skipped. The result can be persisted and reused for later crawls.
    """

    def preaggregate_pages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        wrappers = {}
        for host, html in _iter_host_rows(batches):
            page = parse_page(html)
            wrappers[host] = (
                merge_trees(wrappers[host], page) if host in wrappers else page
            )
            if len(wrappers) == _HOSTS_PER_BATCH:
                yield from _iter_wrapper_batches(iter(wrappers.items()))
                wrappers = {}
        yield from _iter_wrapper_batches(iter(wrappers.items()))

    def merge_by_host(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Node]]:
        for host, rows in groupby(_iter_host_rows(batches), itemgetter(0)):
            yield host, reduce(
                merge_trees,
                (Node.from_lists(json.loads(wrapper)) for _, wrapper in rows),
            )

    def merge_partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _iter_wrapper_batches(merge_by_host(batches))

    def merge_final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _iter_wrapper_batches(
            (host, _finalize_wrapper(tree))
            for host, tree in merge_by_host(batches)
            if tree.pages > 1
        )

    schema = "host string, wrapper string, pages bigint"
    return (
        pages.select(_extract_host().alias("host"), F.col("html").cast("string"))
        .filter(F.col("html").isNotNull() & (F.col("host") != ""))
        .withColumn("html", F.make_valid_utf8("html"))
        .mapInArrow(preaggregate_pages, schema)
        .repartition("host", F.pmod(F.xxhash64("wrapper"), _NUM_SALTS))
        .sortWithinPartitions("host", "wrapper")
        .mapInArrow(merge_partial, schema)
        .repartition("host")
        .sortWithinPartitions("host", "wrapper")
        .mapInArrow(merge_final, schema)
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Add or replace the `text` column of `pages` (`url`, `html`) with the article's text blocks, one per line.

    Character references are decoded and whitespace within a block is collapsed. Null or empty HTML and template-only
    pages produce an empty string. Malformed markup is parsed on a best-effort basis. A page without a usable URL
    is processed without a wrapper, and ties between slots go to the first. Page length and depth are unlimited,
    duplicate pages get the same text, and empty input produces empty output.
    """

    @F.arrow_udf("string")
    def extract(htmls: pa.Array, wrapper_jsons: pa.Array) -> pa.Array:
        load_wrapper = lru_cache(_HOSTS_PER_BATCH)(
            lambda serialized: (
                Node.from_lists(json.loads(serialized))
                if serialized
                else Node("body", 0)
            )
        )
        trees = (parse_page(html.as_py() or "") for html in htmls)
        return pa.array(
            (
                extract_article_text(tree, load_wrapper(serialized.as_py()))
                for tree, serialized in zip(trees, wrapper_jsons)
            ),
            pa.string(),
        )

    # Salt each host in proportion to its page count to limit join skew. Fewer than `num_buckets` hosts get several salts.
    wrappers, (total_pages,) = checkpoint_with_metrics(wrappers, pages=F.sum("pages"))
    num_buckets = _NUM_SALTS * int(
        pages.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    wrappers = wrappers.withColumn(
        "salts",
        F.ceil(
            F.col("pages")
            / max(math.ceil((total_pages or 0) / num_buckets), _NUM_SALTS)
        ),
    )
    large_hosts = F.broadcast(
        wrappers.filter(F.col("salts") > 1).select("host", "salts")
    )
    salted_pages = (
        pages.select(
            F.struct("*").alias("page"),
            _extract_host().alias("host"),
            F.hash("url", "html").alias("hash"),
        )
        .join(large_hosts, "host", "left")
        .select(
            "page", "host", F.pmod("hash", F.coalesce("salts", F.lit(1))).alias("salt")
        )
    )
    salted_wrappers = wrappers.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    text = extract(F.make_valid_utf8(F.col("page.html").cast("string")), "wrapper")
    joined = salted_pages.join(salted_wrappers, ["host", "salt"], "left")
    passthrough_columns = [name for name in pages.columns if name.lower() != "text"]
    return joined.select(
        *(F.col("page")[name].alias(name) for name in passthrough_columns),
        text.alias("text"),
    )


def parse_page(html: str) -> Node:
    """Parse HTML into a tree of block elements. Inline elements contribute only text, and none if they are boilerplate."""
    root = Node("body")
    open_elements, open_tags = [("body", root)], Counter()
    text_parts, link_chars, in_link, position, suppressed_tags = [], 0, False, 0, []

    def flush_block() -> None:
        nonlocal link_chars, position
        if text := " ".join("".join(text_parts).split()):
            node, checksum = open_elements[-1][1], zlib.crc32(text.encode())
            node.blocks.append((position := position + 1, checksum, text))
            node.text_count += 1
            node.texts[checksum] = 1, node.texts.get(checksum, (0, 0))[1] + len(text)
            node.chars, node.link_chars = node.chars + len(text), node.link_chars + min(
                link_chars, len(text)
            )
        text_parts.clear()
        link_chars = 0

    def close_element() -> str:
        tag, _ = open_elements.pop()
        open_tags[tag] -= 1
        return tag

    def open_element(tag: str, attributes: str) -> None:
        while open_elements[-1][0] == "p" or open_elements[-1][
            0
        ] in _IMPLIED_END_TAGS.get(tag, ()):
            close_element()
        # Unlike a page header, an article header contains the title and is not boilerplate.
        label = _build_node_label(
            (
                "hgroup"
                if tag == "header" and open_tags["article"] + open_tags["main"]
                else tag
            ),
            attributes,
        )
        node = open_elements[-1][1]
        parent = open_elements[min(len(open_elements), _MAX_DEPTH) - 1][1]
        if node is parent or node.mark != _MARKED:
            if tag not in _PROSE_TAGS or (parent, label) not in child_lookup:
                child_lookup[parent, label] = Node(label)
                parent.children.append(child_lookup[parent, label])
            node = child_lookup[parent, label]
        open_elements.append((tag, node))
        open_tags[tag] += 1

    parts, child_lookup = (
        _MARKUP.split(_LONG_REFERENCE.sub(r"&#\1", html)) + [None] * 4,
        {},
    )
    for text, is_end_tag, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text and not suppressed_tags:
            text_parts.append(unescape(text))
            link_chars += in_link * len(text_parts[-1])
        tag = (tag or "").lower()
        if tag in _INLINE_TAGS:
            if tag in suppressed_tags and is_end_tag:
                suppressed_tags.pop()
            elif (
                tag in suppressed_tags
                or not suppressed_tags
                and attributes
                and _build_node_label(tag, attributes).endswith(_MARKED)
            ):
                suppressed_tags.append(tag)
            if tag == "a":
                in_link = not is_end_tag and "href" in attributes.lower()
        elif tag in ("br", "hr"):
            flush_block()
        elif tag in _PROSE_TAGS or tag in _CONTAINER_TAGS or tag in _BOILERPLATE_TAGS:
            flush_block()
            suppressed_tags.clear()
            if is_end_tag:
                in_link = False
                while open_tags[tag] and close_element() != tag:
                    pass
            else:
                open_element(tag, attributes)
    flush_block()
    return root


def match_trees(left: Node, right: Node) -> tuple[int, tuple]:
    """Find the maximum-weight mapping that preserves parents and sibling order (simple tree matching).

    Returns the weight and, for each matched pair of children, their indexes and subtree mapping. A pair has
    weight 1, or 2 if it shares a text block, which keeps the template aligned around optional nodes.
    """
    total_weight = 1 + (not left.texts.keys().isdisjoint(right.texts.keys()))
    mapping = []
    if left.children and right.children:
        split_points = range(
            _STRETCH, min(len(left.children), len(right.children)) - _STRETCH, _STRETCH
        )
        for start, end in pairwise([0, *split_points, None]):
            weight, pairs = _match_children(
                left.children[start:end], right.children[start:end], start
            )
            total_weight += weight
            mapping += pairs
    return total_weight, tuple(mapping)


def merge_trees(wrapper: Node, other: Node) -> Node:
    """Merge a page or wrapper into `wrapper` in place, summing matched nodes and inserting unmatched ones in order."""
    _merge_aligned_nodes(wrapper, other, match_trees(wrapper, other)[1])
    if len(nodes := wrapper.walk()) > _PRUNE_THRESHOLD_NODES:
        for node in nodes:
            node.children = [
                child
                for child in node.children
                if child.pages * _RARITY >= wrapper.pages
            ]
    return wrapper


def extract_article_text(page: Node, wrapper: Node) -> str:
    """Extract a page's article text using its host's wrapper."""
    wrapper_nodes = {}
    queue = [(page, wrapper, match_trees(page, wrapper)[1])] if wrapper.pages else []
    for node, wrapper_node, mapping in queue:
        wrapper_nodes[node] = wrapper_node
        queue.extend(
            (node.children[i], wrapper_node.children[j], child_mapping)
            for i, j, child_mapping in mapping
        )

    # Average each node's character count over the host's pages, so short articles resolve to the same slot as long ones.
    # Template text keeps a small weight so the article is still found when all of a host's pages are duplicates.
    chars = {}
    link_chars = {}
    template_chars = {}
    variable_chars = {}
    for node in page.walk():
        stats = wrapper_nodes.get(node, node)
        chars[node], link_chars[node] = (
            stats.chars / stats.pages,
            stats.link_chars / stats.pages,
        )
        template_chars[node] = (
            sum(size for _, size in stats.texts.values()) / stats.pages
            if node in wrapper_nodes
            else 0
        )
        variable_chars[node] = chars[node] - 0.999 * max(
            template_chars[node], link_chars[node]
        )

    path = _path_to_main_slot(page, variable_chars)
    _remove_boilerplate(page, set(path), chars, link_chars)
    article = _find_article_root(path, _subtree_totals(page, variable_chars))
    # If the article itself barely varies, the pages are duplicates and its constant text is content, not template.
    nodes = article.walk()
    has_template = sum(map(template_chars.get, nodes)) <= 0.8 * sum(
        map(chars.get, nodes)
    )
    blocks = (
        (position, text)
        for node in nodes
        for position, checksum, text in node.blocks
        if not (
            has_template
            and node in wrapper_nodes
            and checksum in wrapper_nodes[node].texts
        )
    )
    return "\n".join(text for _, text in sorted(blocks))


def _match_children(
    left_nodes: list[Node], right_nodes: list[Node], offset: int
) -> tuple[int, tuple]:
    previous_row = [(0, ())] * (len(right_nodes) + 1)
    for i, left in enumerate(left_nodes, offset):
        current_row = [(0, ())]
        for j, right in enumerate(right_nodes):
            best = (
                previous_row[j + 1]
                if previous_row[j + 1][0] >= current_row[j][0]
                else current_row[j]
            )
            if left.label == right.label:
                weight, child_mapping = match_trees(left, right)
                if previous_row[j][0] + weight > best[0]:
                    best = previous_row[j][0] + weight, (
                        *previous_row[j][1],
                        (i, offset + j, child_mapping),
                    )
            current_row.append(best)
        previous_row = current_row
    return previous_row[-1]


def _path_to_main_slot(page: Node, variable_chars: dict[Node, float]) -> list[Node]:
    """Return the path from the root to the container with the most variable prose of its own, weighted by prior odds."""
    paths = {page: [page]}
    odds = {page: 1.0}
    scores = Counter({page: 0})
    for node in page.walk():
        slot = next(
            ancestor
            for ancestor in reversed(paths[node])
            if ancestor.tag not in _PROSE_TAGS
        )
        scores[slot] += odds[node] * variable_chars[node]
        for child in node.children:
            paths[child] = [*paths[node], child]
            odds[child] = (
                odds[node]
                * _CONTENT_PRIOR_ODDS.get(child.mark, 1)
                * _CONTENT_PRIOR_ODDS.get(child.tag, 1)
                * _may_contain_article(child)
            )
    return paths[max(scores, key=scores.get)]


def _may_contain_article(node: Node) -> bool:
    """Return whether the node could contain the article.

    Boilerplate qualifies only if it has article structure, e.g. because its end tag is missing or it is mislabeled.
    """
    if node.mark != _MARKED:
        return True
    subtree_tags = {descendant.tag for descendant in node.walk()}
    if node.tag in _BOILERPLATE_TAGS:
        return "main" in subtree_tags or {"article", "h1"} <= subtree_tags
    return (
        "main" in subtree_tags
        or "p" in subtree_tags
        and not subtree_tags.isdisjoint(("h1", "h2", "h3"))
    )


def _remove_boilerplate(
    page: Node, path: set[Node], chars: dict[Node, float], link_chars: dict[Node, float]
) -> None:
    """Drop boilerplate and link-dense containers not on `path`. A list of links after a paragraph counts as content."""
    chars, link_chars = dict(chars), dict(link_chars)
    for node in reversed(page.walk()):
        retained_children, follows_prose = [], False
        for child in node.children:
            is_container = (
                child.tag in _BOX_TAGS
                or child.tag in ("ul", "ol")
                and not follows_prose
            )
            is_menu = is_container and link_chars[child] > 0.6 * chars[child]
            is_boilerplate = (
                child.mark == _MARKED
                or child.mark == _HINTED
                and child.tag in ("div", "form", "ul")
            )
            if child in path or not (is_boilerplate or is_menu):
                retained_children.append(child)
                chars[node], link_chars[node] = (
                    chars[node] + chars[child],
                    link_chars[node] + link_chars[child],
                )
                follows_prose |= child.tag == "p"
        node.children = retained_children


def _find_article_root(path: list[Node], weights: dict[Node, float]) -> Node:
    """Descend `path` while the next node has most of the variable text and no sibling title or paragraphs."""
    for depth, (node, next_node) in enumerate(pairwise(path), 1):
        if node.tag == "article":
            return node
        if any(descendant.tag in ("article", "main") for descendant in path[depth:]):
            if (
                sum(child.label == next_node.label for child in node.children) == 1
                or next_node.tag != "article"
            ):
                continue
        siblings = [child for child in node.children if child is not next_node]
        direct_prose_weight = (
            weights[node]
            - weights[next_node]
            - sum(
                weights[sibling]
                for sibling in siblings
                if sibling.tag not in _PROSE_TAGS
            )
        )
        has_title = any(
            child.tag in ("h1", "hgroup") and weights[child] >= 1 for child in siblings
        )
        # Containers with the same label may be sections of one article, unless the slot itself contains the title.
        same_label_weight = sum(
            weights[child] for child in node.children if child.label == next_node.label
        )
        is_section = weights[next_node] <= 0.75 * same_label_weight
        max_sibling_weight = max((weights[child] for child in siblings), default=0)
        is_dominant = weights[next_node] > 3 * max_sibling_weight and any(
            descendant.tag == "h1" for descendant in next_node.walk()
        )
        spans_siblings = is_section or weights[next_node] <= weights[node] / 2
        if (
            has_title
            or direct_prose_weight > 0.1 * weights[node]
            or spans_siblings
            and not is_dominant
        ):
            return node
    return path[-1]


def _subtree_totals(page: Node, node_weights: dict[Node, float]) -> dict[Node, float]:
    totals = {}
    for node in reversed(page.walk()):
        totals[node] = node_weights[node] + sum(
            totals[child] for child in node.children
        )
    return totals


def _build_node_label(tag: str, attributes: str) -> str:
    word_sets = []
    for attribute, value in _ATTRIBUTE.findall(attributes):
        attribute = attribute.lower()
        if attribute in ("class", "id", "role"):
            word_sets += (
                {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
                for name in value.split()
            )
        elif (
            attribute == "hidden"
            or attribute == "style"
            and "display:none" in value.replace(" ", "").lower()
        ):
            word_sets.append({"hidden"})
    qualifier_sets = [
        words - _BOILERPLATE_WORDS
        for words in word_sets
        if not words.isdisjoint(_BOILERPLATE_WORDS)
    ]
    # Some frameworks wrap the whole page in a form, so a form is only a boilerplate hint.
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        and tag != "form"
        or any(qualifiers <= _LAYOUT_WORDS for qualifiers in qualifier_sets)
    )
    marks = (
        [_MARKED]
        if is_boilerplate
        else [_HINTED] if qualifier_sets or tag == "form" else []
    )
    return " ".join([tag, *sorted(set().union(*word_sets)), *marks])


def _merge_aligned_nodes(node: Node, other: Node, mapping: tuple) -> None:
    node.pages, node.chars = node.pages + other.pages, node.chars + other.chars
    node.link_chars, node.blocks = node.link_chars + other.link_chars, []
    node.text_count += other.text_count
    for checksum, (pages, chars) in other.texts.items():
        existing_pages, existing_chars = node.texts.get(checksum, (0, 0))
        node.texts[checksum] = existing_pages + pages, existing_chars + chars
    # Upper bound on the number of frequent texts, scaled by the node's text blocks per page.
    max_texts = _RARITY * math.ceil(node.text_count / node.pages)
    if len(node.texts) > 2 * max_texts:
        node.texts = dict(
            sorted(node.texts.items(), key=lambda item: -item[1][0])[:max_texts]
        )

    children, start, other_start = [], 0, 0
    for i, j, child_mapping in mapping:
        _merge_aligned_nodes(node.children[i], other.children[j], child_mapping)
        children += [
            *node.children[start:i],
            *other.children[other_start:j],
            node.children[i],
        ]
        start, other_start = i + 1, j + 1
    node.children = [*children, *node.children[start:], *other.children[other_start:]]


def _finalize_wrapper(wrapper: Node) -> Node:
    """Filter each node's `texts` down to those that qualify as template text."""
    for node in wrapper.walk():
        min_pages = max(
            TEMPLATE_MIN_PAGES, TEMPLATE_MIN_SHARE * node.pages, wrapper.pages / 2
        )
        constant_texts = {
            checksum: counts
            for checksum, counts in node.texts.items()
            if counts[0] >= min_pages
        }
        is_slot = (
            sum(chars for _, chars in constant_texts.values())
            < TEMPLATE_MIN_SHARE * node.chars
        )
        node.texts = (
            {}
            if is_slot and node.pages < TEMPLATE_MIN_PAGES_IN_SLOT
            else constant_texts
        )
    return wrapper


def _extract_host() -> Column:
    """Return the lowercase host of `url` without user info or port, or an empty string if there is none."""
    host = F.regexp_extract(
        F.col("url").cast("string"),
        r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)",
        1,
    )
    return F.coalesce(F.lower(host), F.lit(""))


def _iter_host_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
    pairs = chain.from_iterable(zip(*batch.columns[:2]) for batch in batches)
    return ((host.as_py(), content.as_py()) for host, content in pairs)


def _iter_wrapper_batches(
    wrappers: Iterator[tuple[str, Node]],
) -> Iterator[pa.RecordBatch]:
    encode = json.JSONEncoder(separators=(",", ":")).encode
    rows = (
        {"host": host, "wrapper": encode(tree.to_lists()), "pages": tree.pages}
        for host, tree in wrappers
    )
    while batch := list(islice(rows, _HOSTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch)
