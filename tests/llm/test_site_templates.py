"""Test main text extraction on synthetic sites with known articles and on the sample pages."""

from __future__ import annotations

import html
import re
from collections import Counter

import pytest
from pyspark.sql.functions import create_map, lit, spark_partition_id

from roadtally.llm.html_blocks import Page
from roadtally.llm.queries import page_main_texts
from roadtally.llm.site_templates import extract_main_text, site_templates
from roadtally.operators.skew import SKEW_THRESHOLD_CONF
from tests.llm.corpus import collect_by_id, create_df, generate_text
from tests.settings import session_settings

SLOGAN = "<div><b>Daily Tide</b>: all the news</div>"


def pages(spark, rows):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    return create_df(spark, rows_with_ids, "page_id long, url string, html string")


def collect_main_texts(spark, rows, **options):
    text_by_id = collect_by_id(extract_main_text(pages(spark, rows), **options), "text")
    return [text_by_id[page_id] for page_id in range(len(rows))]


@pytest.mark.parametrize("broadcast_bytes", [2**25, 0])
def test_removes_per_host_boilerplate_without_markup_hints(spark, broadcast_bytes):
    articles = [generate_text(seed, 20) for seed in range(12)]
    urls = [
        "https://Tide.example/a",
        "http://tide.example:80?b",
        "//me@tide.example#c",
    ] * 4
    rows = [
        (url, f"{SLOGAN}<div><p>{article}</p><p id='p{n}'>Printed on\n kelp</p></div>")
        for n, (url, article) in enumerate(zip(urls, articles))
    ]
    rows.append(("https://other.example/", f"{SLOGAN}<p>quoted</p>"))
    expected = [*articles, "Daily Tide: all the news quoted"]
    assert collect_main_texts(spark, rows, broadcast_bytes=broadcast_bytes) == expected
    templates = site_templates(pages(spark, rows)).drop("digest").collect()
    assert templates == [("tide.example", 12, 1.0)] * 2


def test_duplicate_pages_and_shared_paragraphs_are_not_templates(spark):
    texts = [f"{generate_text(n, 20)}{' Shared.' * (n < 4)}" for n in range(10)] + [
        generate_text(99, 20)
    ] * 30
    rows = [
        ("http://a.example/", "<p>" + text.replace(" Shared", "<p>Shared"))
        for text in texts
    ]
    assert collect_main_texts(spark, rows) == texts


def test_article_block_is_template_only_if_small_and_on_nearly_all_pages(spark):
    def build_site_rows(host, bodies):
        return [(f"http://{host}/", f"<article>{body}</article>") for body in bodies]

    articles = [generate_text(seed, 20) for seed in range(12)]
    rows = build_site_rows(
        "always.example",
        (f"<p>{article}<div>Tell a friend</div>" for article in articles),
    )
    rows += build_site_rows(
        "often.example",
        (f"<p>{text}{'<p>Agency' * (n < 9)}" for n, text in enumerate(articles)),
    )
    rows += build_site_rows(
        "copies.example", (f"<p>{articles[0]}<p>{n}" for n in range(12))
    )
    expected = articles + [
        article + " Agency" * (n < 9) for n, article in enumerate(articles)
    ]
    assert collect_main_texts(spark, rows) == expected + [
        f"{articles[0]} {n}" for n in range(12)
    ]


def test_removes_rotating_ads_but_keeps_repeated_blocks_within_content(spark):
    shared_html = "<p>Agency report</p><div>Photo: archive</div>"
    articles = [
        (generate_text(seed, 40), generate_text(-seed - 1, 40)) for seed in range(60)
    ]
    rows = [
        (
            "http://a.example/",
            f"<div>Buy kelp {n % 10}</div><div><p>{start}{shared_html * (n % 5 == 0)}<p>{end}</div>"
            f"<ul><li>Section {n % 12}</ul>",
        )
        for n, (start, end) in enumerate(articles)
    ]
    expected = [
        f"{start}{' Agency report Photo: archive' * (n % 5 == 0)} {end}"
        for n, (start, end) in enumerate(articles)
    ]
    assert collect_main_texts(spark, rows) == expected


def test_repeated_article_with_rotating_ads_is_not_a_template_variant(spark):
    articles = [generate_text(seed, 40) for seed in range(36)] + [
        generate_text(99, 40)
    ] * 12
    rows = [
        ("http://a.example/", f"<div>Buy kelp {n % 6}</div><div><p>{article}</div>")
        for n, article in enumerate(articles)
    ]
    assert collect_main_texts(spark, rows) == articles


def test_skewed_host_is_split_across_partitions_without_broadcast(spark):
    articles = [generate_text(seed, 20) for seed in range(100)] + [
        generate_text(0, 20)
    ] * 200
    pages_df = pages(
        spark,
        [("http://hot.example/", f"{SLOGAN}<p>{article}") for article in articles],
    )
    pages_df = pages_df.withColumn("page", create_map(lit("mine"), lit(1)))
    settings = {
        SKEW_THRESHOLD_CONF: "10",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        result_df = extract_main_text(pages_df, broadcast_bytes=0)
        actual = sorted(result_df.withColumn("task", spark_partition_id()).collect())
    assert [(row.text, row.page) for row in actual] == [
        (article, {"mine": 1}) for article in articles
    ]
    assert max(Counter(row.task for row in actual).values()) < len(articles) / 2


MARKUP_CASES = {
    "<p>a&amp;b &lt;p&gt; &#233;&#xE9; &bogus; 1 < 2</p>": "a&b <p> éé &bogus; 1 < 2",
    "<h1>One</h1><p>t<b>w</b>o<br>three\n\t four<p><i>five</p>six": "One two three four five six",
    "<head><title>t</title><style>p{}</style><script>a='</p><p>x'</script><P>text": "text",
    "<!DOCTYPE html><!-- <p>no</p> --><p title='a > b'>yes<!-- cut off": "yes",
    "<header>Site</header><nav>Home</nav><p>text</p><aside>x</aside><footer>c": "text",
    "<div class='cookieBar'>ok?</div><div id=ad_1>buy</div><p class=download>text</p>": "text",
    "<p hidden>a</p><p style='display: none'>b</p><p class=overflow-hidden>text</p>": "text",
    "<ul><li><a href=a>Home</a><li><a href=b>News</a></ul><p>see <a href=c>it</a>": "see it",
    "<p>above<article><header><h1>Title</h1></header>text<form>Name</form></article>": "Title text",
    "<div>the story itself</div><article>tip</article>": "the story itself tip",
    "<main>text<div id=comments><article>first!</article></div></main>": "text",
    "<form><div class=with-sidebar><h1>Title</h1><p>a long text</div></form>": "Title a long text",
    "<ul><li class=ad>buy<li>text</ul><table><tr><td class=menu>m<td>cell</table>": "text cell",
    "<main><p>Sale</p><article><h1>Title</h1>text</article><article>Next</article>": "Title text",
    "<article class=comments-open><h1>Hi</h1></article><footer>a much longer footer": "Hi",
    "<div class=has-sidebar><p class=tag-cookies>text</div><aside>a longer sidebar": "text",
    "<p>Sale<div class=post><header><h1>Title</h1></header>a long text</div>": "Title a long text",
    "<div class=content><h1>Title</h1></div><div class=content>a long text": "Title a long text",
    "<h1>Title</h1><p>text<section><div><h3>2 comments</h3></div><p>first!<p>no": "Title text",
    "<h1>Style</h1><section><h2>Comments</h2>say why</section>": "Style Comments say why",
    "<div>one<div class=ad>buy</div>two</div>": "one two",
    "<div>" * 20_000 + "deep" + "</span>" * 20_000: "deep",
    "&#" + "7" * 5_000 + ";": "\N{REPLACEMENT CHARACTER}",
    "plain text": "plain text",
    "<a href='cut off": "",
    "": "",
    None: "",
}


def test_pages_without_host_use_markup_rules_only(spark):
    urls = [None, "", "not a url"] * len(MARKUP_CASES)
    assert collect_main_texts(spark, list(zip(urls, MARKUP_CASES))) == list(
        MARKUP_CASES.values()
    )


def test_long_page_is_not_truncated(spark):
    paragraphs = [generate_text(n % 50, 100) for n in range(4_000)]
    page = "<article><p>" + "<p>".join(paragraphs)
    assert collect_main_texts(spark, [("http://a.example/", page)]) == [
        " ".join(paragraphs)
    ]


def test_digest_depends_on_tags_and_words_but_not_attributes_or_whitespace():
    html_pages = [
        "<div><p>a b</div>",
        "<DIV id=x> <p>a\n b</p></div>",
        "<div><h2>a b",
        "<div><p>a c",
    ]
    baseline, equivalent, *others = (
        Page(page).subtrees[-1].digest for page in html_pages
    )
    assert baseline == equivalent and baseline not in others


def test_preserves_extra_columns_and_handles_empty_input(spark):
    conflicting_cols = {name: lit(0) for name in ("host", "digest", "content", "text")}
    result_df = extract_main_text(
        pages(spark, [("http://a.example/", "<p>x")]).withColumns(conflicting_cols)
    )
    assert result_df.drop("url", "html").collect() == [(0, 0, 0, 0, "x", 0)]
    assert extract_main_text(pages(spark, [])).collect() == []


def test_extracts_article_text_from_all_sample_pages(spark, sample_dir):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    html_by_id = collect_by_id(
        spark.read.parquet(f"{sample_dir}/pages.parquet"), "html"
    )
    expected = {page_id: extract_article(page) for page_id, page in html_by_id.items()}
    assert collect_by_id(page_main_texts(spark, sample_dir), "text") == expected
