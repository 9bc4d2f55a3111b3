"""Tests for main text extraction on synthetic sites, and for the suffix array against a naive sort."""

import html
import random
import re
from collections import Counter
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm.html_blocks import parse_pages, unpack_pages
from rollbook.llm.html_text import extract_main_text
from rollbook.llm.jobs import page_texts, read_table
from rollbook.llm.suffix_array import find_repeated_substrings, build_suffix_array
from tests.llm.support import create_df, generate_text, with_clashing_columns
from tests.support.results import collect_by_key, get_physical_plan, values

PAGE_SCHEMA = "page_id bigint, url string, html string"

# HTML and expected text for single-page hosts, where only the markup identifies the article.
SINGLE_PAGE_CASES = {
    "<p>a &amp; b&nbsp;&#233;&#x41; &lt;p&gt;\n\t c<p>H<b>i</b><br>there<br> <br>next": (
        "a & b éA <p> c\n\nHi there\n\nnext"
    ),
    "<title>t</title><style>p{}</style><script>x='</p><p>no'</script><!-- <p>no -->yes": "yes",
    "<header>no</header><nav>no</nav><p>yes</p><aside>no</aside><form>no</form><footer>no": "yes",
    '<div class="cookieNotice">no</div><div hidden>no</div><p class="thread">yes</p>': "yes",
    "<p>no</p><article><header><h1>T</h1></header><p>yes<article>no</article>": "T\n\nyes",
    '<article><p><a href="/">yes</a><div class="ad-slot">no</div><div id="comments"><p>no': "yes",
    '<ul><li><a href="/">Home</a><li><a href="/b">Up</a></ul><ul><li>one<li>two</ul>': "one\n\ntwo",
    "<form><nav>no</nav><h1>Title</h1><p>the whole page is one form</p></form>": (
        "Title\n\nthe whole page is one form"
    ),
    "<div><h1>Title</h1><p>the long story</p></div><div>ad</div>": "Title\n\nthe long story",
    "<table><tr><td>a<td>b</table></div></b><p>cut <a href=": "a\n\nb\n\ncut",
    '<div class="page-with-sidebar noAds"><p>yes</p><div class="sidebar">no</div></div>': "yes",
    "<div>" * 5000 + "deep": "deep",
    "<P TITLE='a>b'>1 < 2<!--> <A HREF=/x/>and</A><SVG/> 3<SCRIPT>a<b</Script >": "1 < 2 and 3",
    "<p>a<![foo bar]>b<p>c<![ x": "ab\n\nc",
    f"<p>a&#{'7' * 5000};b&#{'0' * 5000}233;": "a\ufffdbé",
    '<article><section id="related-work">a</section><h2 id="social-history">b<h2 id="cookies">c': (
        "a\n\nb\n\nc"
    ),
    '<h1>T</h1><div class="post tag-social"><p>story</div>': "T\n\nstory",
    "<header><h1>no</h1></header><main><header><h1>T</h1></header><p>story": "T\n\nstory",
    '<header class="entry-header"><h1>T</h1></header><p>story': "T\n\nstory",
    '<article>yes</article><article class="comment">no no</article><article class="ad">no': "yes",
    "<article>a long teaser</article><article><h1>T</h1>story</article>": "T\n\nstory",
    '<p>a <span class="advert">no <b>no</b></span>b</p><a class="ad"><div>no</div></a>': "a b",
    '<pre>x = 1 <span class="comment"># one</span></pre>': "x = 1 # one",
}


def generate_sentence(seed, length=25):
    return " ".join(generate_text(seed, length).split())


def article(article_id):
    return [generate_sentence(1000 * (article_id + 1) + i) for i in range(3)]


def build_non_semantic_page(paragraphs, site=0, advert=0):
    """Build a page of generic divs whose boilerplate is detectable only by repetition."""
    header, footer = (generate_sentence(-100 * site - i, 12) for i in (1, 2))
    body = [f"<p>{text}</p>" for text in paragraphs]
    body.insert(1, f'<div class="k">{generate_sentence(500 + advert, 10)}</div>')
    return f'<div>{header}</div><div>Home</div><div class="c">{"".join(body)}</div><div>{footer}</div>'


def collect_extracted_texts(spark, pages, **options):
    """Return the extracted text for each (host, html) pair, in input order."""
    rows = [(n, f"https://{host}/{n}", page) for n, (host, page) in enumerate(pages)]
    result_df = extract_main_text(create_df(spark, rows, PAGE_SCHEMA), **options)
    return [text for _, text in values(result_df, "page_id", "text")]


@pytest.mark.parametrize("alphabet", [1, 2, 20])
def test_suffix_array_and_repeated_substrings_match_brute_force(alphabet):
    rng = random.Random(alphabet)
    for size in (0, 1, 2, 17, 300):
        tokens = rng.choices(range(alphabet), k=size)
        expected_order = sorted(range(size), key=lambda start: tokens[start:])
        assert build_suffix_array(np.array(tokens, np.int32)).tolist() == expected_order

        ngrams = [tuple(tokens[start : start + 3]) for start in range(size - 2)]
        starts, substring_ids = find_repeated_substrings(np.array([*tokens, -1]), 3)
        repeated = sorted(
            ngram for ngram, count in Counter(ngrams).items() if count > 1
        )
        assert dict(zip(starts.tolist(), substring_ids.tolist())) == {
            pos: repeated.index(ngram)
            for pos, ngram in enumerate(ngrams)
            if ngram in repeated
        }


def test_single_page_hosts_are_extracted_using_markup_only(spark):
    pages = [(f"host{i}.example", page) for i, page in enumerate(SINGLE_PAGE_CASES)]
    assert collect_extracted_texts(spark, pages) == list(SINGLE_PAGE_CASES.values())


@pytest.mark.parametrize("shard_bytes", [4 << 20, 60_000])
@pytest.mark.usefixtures("as_on_a_cluster")
def test_removes_repeated_boilerplate_but_keeps_quoted_passage(spark, shard_bytes):
    quoted = generate_sentence(77, 60)
    articles = [article(n) + [quoted] * (n % 5 == 0) for n in range(300)]
    pages = [
        ("big.example", build_non_semantic_page(body, advert=n % 4))
        for n, body in enumerate(articles)
    ]
    pages += [
        (host, build_non_semantic_page(article(n), site=1))
        for n, host in enumerate(["a.b", "A.B:80"])
    ]
    expected = ["\n\n".join(body) for body in [*articles, article(0), article(1)]]
    assert collect_extracted_texts(spark, pages, shard_bytes=shard_bytes) == expected


def test_removes_advert_appearing_once_in_each_of_two_shards(spark):
    def get_advert_id(page_id):
        return 10 + page_id // 2 if page_id < 20 else page_id % 2

    pages = [
        ("big.example", build_non_semantic_page(article(n), advert=get_advert_id(n)))
        for n in range(300)
    ]
    expected = ["\n\n".join(article(n)) for n in range(300)]
    assert collect_extracted_texts(spark, pages, shard_bytes=60_000) == expected


@pytest.mark.parametrize("shard_bytes", [4 << 20, 10_000])
def test_removes_adverts_that_outnumber_pages_per_shard(spark, shard_bytes):
    # Each advert ends with a page-specific word, so the blocks only partially repeat.
    def build_page(page_id):
        advert = generate_sentence(500 + page_id % 40, 10)
        base_html = build_non_semantic_page(article(page_id), advert=page_id % 40)
        return base_html.replace(advert, f"{advert} offer{page_id}")

    pages = [("big.example", build_page(n)) for n in range(120)]
    expected = ["\n\n".join(article(n)) for n in range(120)]
    assert collect_extracted_texts(spark, pages, shard_bytes=shard_bytes) == expected


def test_duplicate_pages_across_shards_do_not_inflate_repeat_counts(spark):
    first, *rest = article(0)
    articles = (
        [[f"{first} edit{n}", *rest] for n in range(8)]
        + [article(1)] * 8
        + [article(2)]
    )
    pages = [("a.example", build_non_semantic_page(body)) for body in articles]
    assert collect_extracted_texts(spark, pages, shard_bytes=500) == [
        "\n\n".join(body) for body in articles
    ]


def test_removes_inline_notice_from_article_block(spark):
    def build_page(page_id, notice):
        first, second, third = article(page_id)
        return build_non_semantic_page(
            [first, f"{second} <span>{notice}</span>", third]
        )

    # The notice is the smaller part of its block on one host, and most of it on the other.
    notices = {
        "a.example": generate_sentence(7, 12),
        "b.example": generate_sentence(8, 100),
    }
    pages = [
        (host, build_page(n, notice))
        for host, notice in notices.items()
        for n in range(6)
    ]
    assert (
        collect_extracted_texts(spark, pages)
        == ["\n\n".join(article(n)) for n in range(6)] * 2
    )


def test_pages_are_parsed_and_shuffled_once(spark, data_dir):
    result_df = page_texts(spark, str(data_dir / "sf0.1"))
    result_df.collect()
    final_plan = get_physical_plan(result_df).partition("Initial Plan")[0]
    assert final_plan.count("parse_pages") == 1
    assert "ReusedExchange" in final_plan


def test_text_repeated_only_across_hosts_is_not_boilerplate(spark):
    pages = [
        (f"host{n}.example", build_non_semantic_page(article(n))) for n in range(5)
    ]
    assert all(
        generate_sentence(-1, 12) in text
        for text in collect_extracted_texts(spark, pages)
    )


def test_article_on_duplicate_pages_is_not_boilerplate(spark):
    first, *rest = article(0)
    duplicates = [article(0)] * 20 + [[f"{first} edit{n}", *rest] for n in range(20)]
    articles = [*duplicates, article(1), article(2), article(2)]
    pages = [("a.example", build_non_semantic_page(body)) for body in articles]
    assert collect_extracted_texts(spark, pages) == [
        "\n\n".join(body) for body in articles
    ]


def test_removes_sitewide_text_but_keeps_quote_on_two_pages_for_any_host_size(spark):
    boilerplate = generate_sentence(5, 15)
    quote = generate_sentence(6, 30)
    pages, expected = [], []
    for size in (3, 7, 8, 12, 100):
        for i in range(size):
            unique_text = article(i)[0]
            quoted = quote * (i < 2)
            page = f"<article><p>{unique_text}<blockquote>{quoted}</blockquote><p>{boilerplate}</article>"
            pages.append((f"host{size}.example", page))
            expected.append(f"{unique_text}\n\n{quoted}".strip())
    pages += [("pair.example", page.replace(boilerplate, "")) for _, page in pages[:2]]
    assert collect_extracted_texts(spark, pages) == expected + expected[:2]


def test_parser_tolerates_malformed_html():
    rng = random.Random(0)
    fragments = [
        *"<>/![]-&#;='\"? \x00é",
        "<![",
        "<!",
        "<!--",
        "&#x",
        "&#",
        "9" * 20,
        "CDATA[",
        "</",
    ]
    fragments += "p a br article script title svg doctype class=ad hidden h1 li".split()
    pages = [
        "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(20_000)
    ]
    parsed = unpack_pages(
        parse_pages(pa.array([f"<p>kept</p>{page}" for page in pages]))
    )
    assert all(blocks[0]["text"] == "kept" for blocks in parsed.to_pylist())


def without_template(pages, ngram_size):
    """Remove boilerplate from one host's pages, each a list of (slot, words), by naive counting."""

    def get_ngrams(page):
        stream = [
            (token, block, pos)
            for block, (slot, words) in enumerate(page)
            for pos, token in enumerate([f"<{slot}>", *words], -1)
        ]
        return [
            stream[start : start + ngram_size]
            for start in range(len(stream) - ngram_size + 1)
        ]

    def count_pages_per_ngram(page_subset):
        return Counter(
            t
            for page in page_subset
            for t in {next(zip(*ngram)) for ngram in get_ngrams(page)}
        )

    def get_max_counts(page, counts, within_block=False):
        max_counts = [[0] * len(words) for _, words in page]
        for ngram in get_ngrams(page):
            positions = [(block, pos) for _, block, pos in ngram if pos >= 0]
            for block, pos in (
                positions if len(positions) == ngram_size or not within_block else ()
            ):
                max_counts[block][pos] = max(
                    max_counts[block][pos], counts[next(zip(*ngram))]
                )
        return max_counts

    distinct_pages = list({repr(page): page for page in pages}.values())
    page_counts = count_pages_per_ngram(distinct_pages)
    content_pages = []
    repeat_excess = Counter()
    for page in distinct_pages:
        unique_counts = [
            sum(count < 2 for count in block)
            for block in get_max_counts(page, page_counts)
        ]
        if any(
            n_unique >= max(ngram_size, len(words) / 2)
            for n_unique, (_, words) in zip(unique_counts, page)
        ):
            content_pages.append(page)
            for n_unique, (slot, words) in zip(unique_counts, page):
                repeat_excess[slot] += len(words) / 4 - n_unique
    counts = count_pages_per_ngram(content_pages)
    threshold = max(0.75 * len(content_pages), 2)
    slot_counts = Counter(
        slot for page in content_pages for slot in {slot for slot, _ in page}
    )
    for page in pages:
        block_texts = []
        for (slot, words), repeats, block_repeats in zip(
            page, *(get_max_counts(page, counts, b) for b in (0, 1))
        ):
            min_count = (
                2
                if repeat_excess[slot] > 0
                and slot_counts[slot] >= 0.75 * len(content_pages)
                else threshold
            )
            keep_mask = [count < threshold for count in block_repeats]
            if sum(count >= min_count for count in repeats) >= 0.75 * len(words):
                runs = (list(run) for _, run in groupby(count < 2 for count in repeats))
                keep_mask = [
                    is_unique and len(run) >= ngram_size
                    for run in runs
                    for is_unique in run
                ]
            block_texts.append(" ".join(compress(words, keep_mask)))
        yield "\n\n".join(filter(None, block_texts))


@pytest.mark.parametrize("shard_bytes", [4 << 20, 2000])
def test_boilerplate_removal_matches_reference(spark, shard_bytes):
    rng = random.Random(0)

    def generate_words(max_words):
        return [f"w{rng.randrange(30)}" for _ in range(rng.randint(1, max_words))]

    def generate_host_pages(size):
        fixed = generate_words(9)
        rotating = [generate_words(12) for _ in range(4)]
        notice = generate_words(8)
        layout = [
            (0.9, lambda: ("a", fixed)),
            (
                1.0,
                lambda: (
                    "b",
                    generate_words(20)
                    + notice * (rng.random() < 0.9)
                    + generate_words(2),
                ),
            ),
            (
                0.8,
                lambda: (
                    "c",
                    rng.choice(rotating) + generate_words(6) * (rng.random() < 0.2),
                ),
            ),
            (0.3, lambda: ("d", rotating[0])),
        ]
        pages = [
            [make_block() for prob, make_block in layout if rng.random() < prob]
            for _ in range(size)
        ]
        return pages + [
            page + [("b", generate_words(3))] * rng.randrange(2) for page in pages[:3]
        ]

    hosts = [generate_host_pages(size) for size in (1, 2, 4, 6, 9, 15, 25, 40)]
    pages = [
        (
            f"host{host_id}",
            "".join(f'<p class="{slot}">{" ".join(words)}' for slot, words in page),
        )
        for host_id, host_pages in enumerate(hosts)
        for page in host_pages
    ]
    expected = [
        text for host_pages in hosts for text in without_template(host_pages, 4)
    ]
    assert (
        collect_extracted_texts(spark, pages, repeat_tokens=4, shard_bytes=shard_bytes)
        == expected
    )


@pytest.mark.usefixtures("small_batches")
def test_preserves_all_rows_including_nulls_and_duplicates(spark):
    long_text = generate_sentence(1, 50_000)
    rows = [
        (None, None, None),
        (1, "", ""),
        (2, "no url", "<p>😀"),
        (3, "http://a/", f"<p>{long_text}"),
    ]
    rows += [(4, "http://b/", "<p>twice")] * 2 + [(5, "http://empty/", " ")]
    pages_df = with_clashing_columns(
        create_df(spark, rows, PAGE_SCHEMA), "host", "text", "blocks", "shard"
    )
    result_df = extract_main_text(pages_df, shard_bytes=1000)
    assert values(result_df, "page_id", "url", "text", "n_chars") == [
        (None, None, "", 0),
        (1, "", "", 0),
        (2, "no url", "😀", 1),
        (3, "http://a/", long_text, len(long_text)),
        *[(4, "http://b/", "twice", 5)] * 2,
        (5, "http://empty/", "", 0),
    ]
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_page_texts_job_extracts_sample_articles_exactly(spark, data_dir):
    def extract_article_text(page):
        parts = re.split(
            "</?p>|</?h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        return "\n\n".join(filter(None, texts))

    corpus_dir = str(data_dir / "sf0.1")
    pages = collect_by_key(read_table(spark, corpus_dir, "pages"), "page_id", "html")
    expected = {page_id: extract_article_text(page) for page_id, page in pages.items()}
    assert collect_by_key(page_texts(spark, corpus_dir), "page_id", "text") == expected
