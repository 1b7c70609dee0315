"""Main text extraction from web pages by removing site-wide boilerplate.

Subtrees are hashed and counted per host, and those on many of a host's pages form its template.
Frequency alone misses page-specific boilerplate, such as comments, and the templates of hosts with
few pages, so elements that the markup identifies as boilerplate are also removed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_distinct,
    inline,
    lower,
    octet_length,
    regexp_extract,
    size,
    struct,
)
from xxhash import xxh3_64_intdigest

from roadtally.llm.batches import (
    Columns,
    with_arrow_columns,
    map_arrow_batches,
    to_valid_utf8,
)
from roadtally.llm.html_blocks import BLOCK_TAGS, Page, Subtree
from roadtally.llm.page_layout import CONTAINER_TAGS, Selection, detect_layout
from roadtally.operators.skew import salted_join
from roadtally.session import materialise, unique_column_name

# Sentinel digest for counting each host's total pages. Real subtree digests are never negative.
_ANY_PAGE = -1

# Templates up to this size are broadcast. Larger ones use a salted join.
_BROADCAST_BYTES = 2**25


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying a block as part of its host's template.

    A block must appear on at least `min_pages` and `min_share` of the host's pages. Sites rotate
    ads and vary menus by section, so a whole container outside the main text only needs
    `variant_share`. Blocks inside a marked article need `article_pages` and `article_share`, because
    articles can legitimately share paragraphs. Pages with identical content are counted once.
    """

    min_pages: int = 3
    min_share: float = 0.5
    variant_share: float = 0.01
    article_pages: int = 10
    article_share: float = 0.9


class _BlockFrequency(NamedTuple):
    n_pages: int
    share: float


def site_templates(pages: DataFrame, rule: TemplateRule = TemplateRule()) -> DataFrame:
    """Find template blocks from `url` and `html`, returning `host`, `digest`, `n_pages` and `share`.

    Regardless of page count, the number of rows per host is at most its mean number of blocks per
    page divided by the lowest share threshold.
    """

    def extract_blocks(html: pa.Array, hosts: pa.Array) -> Columns:
        content_hashes, blocks_per_page = [], []
        for page in map(Page, html.to_pylist()):
            content_hashes.append(
                xxh3_64_intdigest(detect_layout(page).body.text().encode()) >> 1
            )
            blocks = {
                (s.digest, s.tag in CONTAINER_TAGS)
                for s in page.subtrees
                if s.tag in BLOCK_TAGS
            }
            blocks_per_page.append([(_ANY_PAGE, False), *blocks])
        return {"host": hosts, "content": content_hashes, "blocks": blocks_per_page}

    schema = "host string, content long, blocks array<struct<digest: long, is_container: boolean>>"
    counts = materialise(
        map_arrow_batches(
            pages.filter(_host() != ""),
            extract_blocks,
            schema,
            to_valid_utf8("html"),
            _host(),
        )
        .select("host", inline("blocks"), "content")
        .groupBy("host", "digest", "is_container")
        .agg(count_distinct("content").alias("n_pages"))
        .filter(col("n_pages") >= rule.min_pages)
    )
    host_totals = counts.filter(col("digest") == _ANY_PAGE).selectExpr(
        "host", "n_pages AS total"
    )
    is_variant = col("is_container") & (col("share") >= rule.variant_share)
    return (
        counts.filter(col("digest") != _ANY_PAGE)
        .join(host_totals, "host")
        .withColumn("share", col("n_pages") / col("total"))
        .filter((col("share") >= rule.min_share) | is_variant)
        .select("host", "digest", "n_pages", "share")
    )


def extract_main_text(
    pages: DataFrame,
    rule: TemplateRule = TemplateRule(),
    broadcast_bytes: int = _BROADCAST_BYTES,
) -> DataFrame:
    """Add `text`, the main text of `html`, and `n_template_blocks`, the number of blocks removed.

    If the markup identifies an article or main section, only its text is extracted. Character
    references are decoded, and whitespace and block boundaries collapse to a single space.

    All rows are returned. Null HTML yields an empty string, and malformed markup is parsed on a
    best-effort basis. Pages without a host in `url` have no template. Duplicate pages are counted
    once when detecting templates.
    """

    def extract_batch(
        html: pa.Array, hosts: pa.Array, templates: pa.ListArray
    ) -> Columns:
        results, template_cache = [], {}
        for page, host, blocks in zip(
            map(Page, html.to_pylist()), hosts.to_pylist(), templates
        ):
            if host not in template_cache:
                columns = (
                    [field.tolist() for field in blocks.values.flatten()]
                    if blocks.is_valid
                    else []
                )
                template_cache[host] = {
                    digest: _BlockFrequency(*freq) for digest, *freq in zip(*columns)
                }
            results.append(_extract_page_text(page, template_cache[host], rule))
        return dict(zip(("text", "n_template_blocks"), zip(*results)))

    blocks_col = unique_column_name()
    joined = _with_templates(
        pages, site_templates(pages, rule), blocks_col, broadcast_bytes
    )
    schema = "text string, n_template_blocks long"
    return with_arrow_columns(
        joined, extract_batch, schema, to_valid_utf8("html"), _host(), col(blocks_col)
    ).drop(blocks_col)


def _with_templates(
    pages: DataFrame, templates: DataFrame, output_col: str, broadcast_bytes: int
) -> DataFrame:
    """Add `output_col` with the template blocks of each page's host, or null if there are none."""
    host_col = unique_column_name()
    per_host = materialise(
        templates.groupBy(col("host").alias(host_col)).agg(
            collect_list(struct("digest", "n_pages", "share")).alias(output_col)
        )
    )
    (size_bytes,) = per_host.select(
        F.sum(octet_length(host_col) + 48 * (size(output_col) + 1))
    ).first()
    if (size_bytes or 0) <= broadcast_bytes:
        return pages.join(broadcast(per_host), _host() == col(host_col), "left").drop(
            host_col
        )
    keyed_pages = pages.select(_host().alias(host_col), struct("*").alias("page"))
    return salted_join(keyed_pages, per_host, [host_col], "left").select(
        "page.*", output_col
    )


def _host() -> Column:
    """Return the lowercase host of `url`, or an empty string if it has none."""
    return regexp_extract(
        lower(to_valid_utf8("url")), "^[^/]*//(?:[^/?#]*@)?([^/?#:]*)", 1
    )


def _extract_page_text(
    page: Page, template: Mapping[int, _BlockFrequency], rule: TemplateRule
) -> tuple[str, int]:
    """Return the page's main text and the number of template blocks removed."""
    body, is_marked = detect_layout(page)
    matches = [(s, template[s.digest]) for s in page.subtrees if s.digest in template]
    if is_marked:
        sitewide_blocks = [
            subtree
            for subtree, freq in matches
            if freq.n_pages >= rule.article_pages and freq.share >= rule.article_share
        ]
        body = _remove_recurring_blocks(body, sitewide_blocks)
    else:
        body = body.without([s for s, freq in matches if freq.share >= rule.min_share])
        body = _remove_recurring_blocks(
            body,
            _blocks_outside_main_container(
                body, [s for s, _ in matches if s.tag in CONTAINER_TAGS]
            ),
        )
    return body.text(), sum(not body.chars_in(subtree) for subtree, _ in matches)


def _blocks_outside_main_container(
    body: Selection, candidates: list[Subtree]
) -> list[Subtree]:
    """Return headline-free candidates disjoint from the smallest container with most of `body`."""
    main_container = body.mostly_in(
        s for s in body.page.subtrees if s.tag in CONTAINER_TAGS
    )
    start, end = (
        (main_container.first, main_container.end) if main_container else (0, 0)
    )
    return [
        s
        for s in candidates
        if not s.has_headline and (s.end <= start or s.first >= end)
    ]


def _remove_recurring_blocks(body: Selection, blocks: list[Subtree]) -> Selection:
    """Remove `blocks` unless they make up at least half of `body`, as in near-duplicate pages."""
    remaining = body.without([subtree for subtree in blocks if body.chars_in(subtree)])
    return remaining if 2 * remaining.chars > body.chars else body
