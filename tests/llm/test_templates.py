import html
import json
import re

import pytest

from tests.llm.corpus import PAGE_SCHEMA, prose, read_sample_rows, table
from tests.support.comparing import assert_same_rows
from yieldgap.llm import queries
from yieldgap.llm.markup import Token
from yieldgap.llm.page_slots import PageLayout, Template
from yieldgap.llm.templates import infer_templates, extract_main_text


def unmarked_page(n, paragraphs):
    """Build a synthetic page with no semantic tags or class names that identify the article."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f'<div class="a"><a href="/">Home</a> <a href="/{n}">{prose(n, 2)}</a></div>'
        f'<div class="b">{prose(0, 300)}</div>'
        f'<div class="c item-{n}"><h1>Story {n}</h1>{body}<p>Liked this? Tell a friend.</p></div>'
        f'<div class="d"><p>{prose(-n, 12)}</p></div>'
    )


# Synthetic layouts and their expected article blocks. Capital letters are placeholders for page-specific text.
LAYOUTS = {
    "tagged": (
        '<article class="post tag-cookies"><h2>{T}</h2><p>{A}</p></article>',
        "{T}|{A}",
    ),
    "price": (
        '<div><h1>{T}</h1><p>At <span class="share-price">{N}</span> {A}</p></div>',
        "{T}|At {N} {A}",
    ),
    "sections": (
        '<article><h1>{T}</h1><section id="related-work"><p>{A}</p></section><h2 id="social-security">{N}</h2><p>{B}',
        "{T}|{A}|{N}|{B}",
    ),
    "recipe": (
        "<div><h1>{T}</h1><p>{A}</p><h2>Ingredients</h2><p>{B}</p><h2>More</h2></div>",
        "{T}|{A}|Ingredients|{B}",
    ),
    "linked": (
        "<article><h1>{T}</h1><p>{A}</p><ul><li>{B}<li><a href=x>{N}</a></ul></article>",
        "{T}|{A}|{B}|{N}",
    ),
    "notice": (
        f"<div><h1>{{T}}</h1><p>{prose(0, 200)}</p><p>{{A}}</p></div>",
        "{T}|{A}",
    ),
    "flat": (
        '<div class="story"><h1>{T}</h1><p>{A}</p></div><div class="comments"><p>{C}</p><p>{C}</div>',
        "{T}|{A}",
    ),
    "nested": (
        '<div class="story"><h1>{T}</h1><p>{A}</p><p>{B}</p><div class="comments">'
        '<div class="comment"><p>{N}</p><p>{C}</p></div><div class="comment"><p>{N}</p><p>{C}</p></div></div></div>',
        "{T}|{A}|{B}",
    ),
    "split": (
        '<div class="masthead"><h1>The Site</h1><p>News for all.</p></div>'
        '<div class="head"><h1>{T}</h1><p class="lead">{A}</p></div><div class="body"><p>{C}</p><p>{B}</p></div>',
        "{T}|{A}|{C}|{B}",
    ),
    "table": (
        '<table><tr><td class="sidebar"><p>{B}</p><td class="text"><h2>{T}</h2><p>{A}</p></table>',
        "{T}|{A}",
    ),
}
PAGE_TEMPLATE = '<div class="menu"><a href=/>Home</a> <a href=x>{N}</a></div>%s</article><div class="footer">All ours.</div>'


def alone(source):
    return Template([]).main_text(PageLayout(source.encode()))


def test_query_extracts_article_blocks(spark, sample_dir):
    expected = []
    for page_id, url, source in read_sample_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        text_nodes = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(node).split()) for node in text_nodes if node.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.html_extraction(spark, sample_dir), expected)


def test_boilerplate_removal_requires_template_without_semantic_markup(spark):
    articles = {n: [prose(100 + n, 40), prose(200 + n, 40)] for n in range(1, 12)} | {
        12: ["Short."],
        13: [],
    }
    for n in range(1, 7):
        articles[n].append("A line that many stories happen to share.")
    rows = [
        (n, f"https://News.example.org/{n}", unmarked_page(n, article))
        for n, article in articles.items()
    ]
    result_df = extract_main_text(table(spark, PAGE_SCHEMA, rows)).select(
        "page_id", "text"
    )
    assert_same_rows(
        result_df,
        [(n, "\n".join([f"Story {n}", *article])) for n, article in articles.items()],
    )
    assert alone(rows[0][2]).endswith("Tell a friend.")


@pytest.mark.parametrize("scrambled", [False, True])
def test_extracts_each_layout_regardless_of_class_and_id_names(spark, scrambled):
    rows, expected = [], []
    for host, (layout, blocks) in LAYOUTS.items():
        source = re.sub(
            r'(?<==")[^"]*',
            lambda match: match[0][:: -1 if scrambled else 1],
            PAGE_TEMPLATE % layout,
        )
        for n in range(1, 13):
            texts = dict(
                T=f"Story {n}",
                N=f"Name {n}",
                A=prose(n, 15),
                B=prose(20 + n, 25),
                C=prose(40 + n, 150),
            )
            rows.append(
                (len(rows), f"https://{host}.example/{n}", source.format(**texts))
            )
            expected.append((rows[-1][1], blocks.format(**texts).replace("|", "\n")))
    assert_same_rows(
        extract_main_text(table(spark, PAGE_SCHEMA, rows)).select("url", "text"),
        expected,
    )


def test_container_ties_are_broken_by_document_order():
    assert (
        alone(
            "<div><div class=a>First.</div></div><div><div class=b>Other.</div></div>"
        )
        == "First."
    )


def test_tokens_with_equal_occurrence_vectors_form_one_equivalence_class(spark):
    def build_page(n):
        items = f"<li><p>Item</p>{n}</li>" * (n + 1)
        return (
            f"<div><h2>Price</h2><ul>{items}</ul>{'<pre>x</pre>' * (n % 3 == 0)}</div>"
        )

    (row,) = infer_templates(
        table(
            spark,
            PAGE_SCHEMA,
            [(n, "http://shop.example/", build_page(n)) for n in range(6)],
        )
    ).collect()
    assert (row.host, sorted(map(len, json.loads(row.template)))) == (
        "shop.example",
        [2, 5, 7],
    )


@pytest.mark.parametrize(
    "roles, valid",
    [("axyxybc", "axyxybc"), ("axbyc", "abc"), ("acbxy", "xy"), ("abcx", "abc")],
)
def test_equivalence_classes_must_be_ordered_and_nested(roles, valid):
    template = Template(
        [[{"role": role, "prose": 0} for role in tokens] for tokens in ("abc", "xy")]
    )
    tokens = [Token(role, None) for role in roles]
    assert (
        "".join(
            token.role for token in tokens if token in template.fixed_tokens(tokens)
        )
        == valid
    )


@pytest.mark.parametrize(
    "source, text",
    [
        (
            "plain &amp; simple\n\t&#x1F600; 1 < 2 &lt;p&gt;",
            "plain & simple 😀 1 < 2 <p>",
        ),
        (
            "<P title='a>b'>Un<B>closed<p>one<br>two<!-- <p>no --><script>x='</p>'</script>",
            "Unclosed\none\ntwo",
        ),
        ("<nav>Menu</nav><article></article><footer>A long footer</footer>", ""),
        (
            "<article><p>A<span class=ad>B<span>C</span></span>.<form>Name</form><article>Reply</article>",
            "A.",
        ),
        (
            "<article><p>See <a href=x>this</a></p><div id=readerComments>Long comment</div><p hidden>x",
            "See this",
        ),
        (
            "<div class=with-sidebar><h1>T</h1><div><ul><li>One<li>Two</ul></div><aside>x</aside>",
            "T\nOne\nTwo",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1>By me</header><svg a=b /><p>Text",
            "T\nText",
        ),
        ("<div>" * 20_000 + "deep" + "</p>" * 20_000 + "<a href='", "deep"),
    ],
    ids=range(8),
)
def test_extracts_main_text_without_template(source, text):
    assert alone(source) == text


def test_handles_edge_cases_and_host_with_only_duplicate_pages(spark):
    duplicate_html = f"<nav>Menu</nav><article><p>{prose(1, 30)}</p></article>"
    long_text = prose(2, 100_000)
    rows = [(1, "http://copies.example/", duplicate_html)] * 6
    rows += [(None, None, long_text), (2, "::", None), (3, "http://a.example", "")]
    texts = [prose(1, 30)] * 6 + [long_text, "", ""]
    expected = [(*row[:2], text) for row, text in zip(rows, texts)]
    assert_same_rows(extract_main_text(table(spark, PAGE_SCHEMA, rows)), expected)
    assert extract_main_text(table(spark, PAGE_SCHEMA, [])).collect() == []
