"""Tests for main text extraction on synthetic pages with various layouts."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm.extraction import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_token_weights,
)
from fitloom.llm.queries import page_texts
from tests.llm.support import generate_text, table
from tests.support import assert_rows_equal, load_arrow_table

PAGES_SCHEMA = "page_id long, url string, html string"

LAYOUTS = {
    "semantic": "<header><h1>{site}</h1><nav>{menu}</nav></header><div role=dialog>{notice}</div>"
    "<main><article><header><h1>{title}</h1><p>{site}</p></header>{first}<aside>{advert}</aside>"
    "{rest}<footer>{menu}</footer></article><section id=comments>{comments}</section></main>"
    "<aside><article>{advert}</article></aside><footer>{notice}</footer>",
    "named": "<div class='page has-sidebar'><div id=siteHeader>{site}{menu}</div><div class=post>"
    "<h1>{title}</h1>{first}<div class='ad-slot'>{advert}</div>{rest}</div><div class=sidebar>"
    "<p>{advert}</div><div class=comment-list>{comments}</div><form>{notice}</form></div>",
    "nameless": "<div class=x1>{site}{menu}</div><div class=x2><h1>{title}</h1><div class=x3>"
    "{first}{rest}</div></div><div class=x4>{menu}</div><div>{comments}</div><div>{notice}</div>",
    "table": "<table><tr><td colspan=3>{site}<tr><td>{menu}<td><h1>{title}</h1>{first}{rest}"
    "<td>{advert}<tr><td>{notice}</table>",
    "flat": "<div>{menu}</div><h1>{title}</h1>{first}{rest}{menu}<hr><div>{notice}</div>",
    "sections": "<form><div>{menu}</div><div><h1>{title}</h1><section>{first}</section>"
    "<section>{rest}</section></div><div>{notice}</div></form>",
    "mixed wrapper": "{menu}<div class=content-sidebar-wrap><div class=entry><h1>{title}</h1>"
    "{first}{rest}</div><div class=sidebar>{advert}</div></div><div id=comments>{comments}</div>",
    "unlike parts": "<nav>{menu}</nav><main><h1>{title}</h1><div class=lead>{first}</div>"
    "<div class=more><div>{rest}</div></div><div>{comments}</div></main><div>{notice}</div>",
    "named site title": "<div id=header><h1>{site}</h1>{menu}</div><div id=content><h2>{title}</h2>"
    "<div class=text>{first}{rest}</div></div><div id=comments>{comments}</div>",
    "linked site title": "<div><h1><a href=/>{site}</a></h1>{menu}</div><div><h2>{title}</h2>"
    "{first}{rest}</div><div>{comments}</div><div>{notice}</div>",
    "announced thread": "{menu}<div><h1>{title}</h1><div>{first}{rest}</div></div>"
    "<div><h3>90 comments</h3>" + "<p>{advert}" * 90 + "</div>",
    "thread within": "<nav>{menu}</nav><article><h1>{title}</h1>{first}{rest}<section>"
    "<h2>Comments (9)</h2>{comments}</section></article><footer>{notice}</footer>",
    "entry": "<div class=post><div class=entry-header><h1>{title}</h1></div><div class=entry-body>"
    "{first}{rest}</div><div class=entry-footer>{menu}</div></div><div>{comments}</div>",
}

BLOCKS = (
    "<p>{}</p>",
    "<blockquote><p>{}</p></blockquote>",
    "<h2>{}</h2><p>{}</p>",
    "<ul><li>{}</li><li>{}<li>{}</ul>",
    "<table><tr><th>{}</th><th>{}</th></tr><tr><td>{}</td><td>{}</td></tr></table>",
)

SECTIONS = {
    "element": "<section><h{rank}>{title}<a class=headerlink href='#x'>¶</a></h{rank}>{body}"
    "</section>",
    "class": "<div class=section><h{rank} id=side-effects><a href='#x'>{title}</a></h{rank}>{body}"
    "</div>",
    "numbered class": "<div class=sect{rank}><div><div><h{rank}>{title}</h{rank}></div></div>"
    "<div class=inner>{body}</div></div>",
}


def generate_section(
    template: str, rng: random.Random, level: int = 1
) -> tuple[str, str]:
    """Return the HTML and text of a documentation section with code blocks and subsections."""
    title = generate_text(rng.random(), rng.randint(1, 5))
    blocks = []
    for _ in range(rng.randint(1, 4)):
        text = generate_text(rng.random(), rng.randint(15, 60))
        code = generate_text(rng.random(), 6)
        code_block = f"<div class=highlight><div><pre>{code}</pre></div></div>"
        blocks.append((f"<p>{text}</p>{code_block}", f"{text} {code}"))
    if level < 4:
        blocks += [
            generate_section(template, rng, level + 1) for _ in range(rng.randint(0, 4))
        ]
    bodies, texts = zip(*blocks)
    return template.format(rank=level, title=title, body="".join(bodies)), " ".join(
        [title, *texts]
    )


def generate_page(layout: str, seed: int, n_other_blocks: int = 0) -> tuple[str, str]:
    """Return a page's HTML and main text: paragraphs, then ``n_other_blocks`` short ``BLOCKS``."""
    rng = random.Random(seed)

    def random_text(min_words: int, max_words: int) -> str:
        return generate_text(rng.random(), rng.randint(min_words, max_words))

    title = random_text(3, 8)
    paragraphs = [
        (random_text(1, 3), random_text(15, 50), random_text(1, 3))
        for _ in range(rng.randint(3, 8))
    ]
    blocks = [
        f"<p><a href='/x'>{a}</a>\n {b} &amp; <em>{c}</em>.</p>"
        for a, b, c in paragraphs
    ]
    texts = [title, *(f"{a} {b} & {c}." for a, b, c in paragraphs)]
    for block in rng.choices(BLOCKS, k=n_other_blocks):
        fillers = [random_text(1, 5) for _ in range(block.count("{}"))]
        blocks.append(block.format(*fillers))
        texts += fillers
    body = layout.format(
        site=random_text(1, 3),
        menu="<ul>"
        + "".join(f"<li><a href=/{n}/>{random_text(1, 3)}</a>" for n in range(6))
        + "</ul>",
        title=title,
        first="".join(blocks[:2]),
        rest="".join(blocks[2:]),
        advert=random_text(5, 20),
        notice=random_text(5, 20),
        comments="".join(
            f"<div><b>{random_text(1, 2)}</b><p>{random_text(5, 50)}</p></div>"
            for _ in range(9)
        ),
    )
    head = f"<!DOCTYPE html><head><title>{title}</title><script>let a = '<p>no</p>'</script></head>"
    return f"{head}<body>{body}", " ".join(texts)


@settings(deadline=None)
@given(st.lists(st.integers(-4, 4), max_size=14))
def test_max_subarray_matches_brute_force(scores):
    spans = [slice(a, b) for b in range(len(scores) + 1) for a in range(b, -1, -1)]
    assert find_max_subarray(scores) == max(spans, key=lambda span: sum(scores[span]))


@pytest.fixture(scope="module")
def learned(spark):
    rows = [(n, None, generate_page(LAYOUTS["semantic"], -n)[0]) for n in range(1, 200)]
    return fit_token_weights(
        table(spark, [*rows, (None, None, None), (0, "", "<p>bare")], PAGES_SCHEMA)
    )


def test_weights_are_positive_for_words_and_negative_for_tags(learned):
    assert len(learned.tallies) > 20
    for (is_tag, *_), weight in learned.by_kind.items():
        assert weight < 0 if is_tag else weight > 0


@pytest.mark.parametrize("n_other_blocks", [0, 3])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_held_out_pages_and_unseen_layouts(
    learned, layout, n_other_blocks
):
    pages = [generate_page(LAYOUTS[layout], n, n_other_blocks) for n in range(100)]
    assert sum(learned.main_text(page) == text for page, text in pages) >= 97


@pytest.mark.parametrize("style", SECTIONS)
def test_extracts_all_nested_sections(learned, style):
    for seed in range(40):
        section, text = generate_section(SECTIONS[style], random.Random(seed))
        layout = f"<div>{{menu}}</div><div>{section}</div><div>{{comments}}</div><p>{{notice}}"
        assert learned.main_text(generate_page(layout, seed)[0]) == text


@pytest.mark.parametrize(
    "layout",
    [
        "<section><h1>{title}</h1>{first}{rest}<div>{comments}</div></section><div>{notice}</div>",
        "<section><h1><a href=/>{site}</a></h1>{menu}<div><h1>{title}</h1>{first}{rest}</div>"
        "<div>{notice}</div></section>",
        "<body class=section-news><h2>{site}</h2>{menu}<div><h1>{title}</h1>{first}{rest}</div>"
        "<div>{notice}</div>",
        "<div><h1>{title}</h1>{first}{rest}<section><h2><a href=/next>{site}</a></h2><p>{advert}"
        "</section></div>",
    ],
    ids=["thread", "page wrapper", "page class", "teaser"],
)
def test_excludes_boilerplate_inside_sections(learned, layout):
    for page, text in (generate_page(layout, n) for n in range(40)):
        assert learned.main_text(page) == text


def test_includes_wrapped_code_blocks_and_tables(learned):
    first = generate_text("first", 30)
    last = generate_text("last", 30)
    wrapped = "<div><pre>x = 1</pre></div><div><table><tr><td>a<tr><td>b</table></div>"
    page = f"<div><h1>Title</h1><p>{first}</p>{wrapped}<p>{last}</p>{wrapped}</div>"
    assert learned.main_text(page) == f"Title {first} x = 1 a b {last} x = 1 a b"


def test_keeps_divs_and_code_comments_inside_main_element(learned):
    text, code = (
        generate_text("text", 30),
        "<button>Copy</button>x <span class=hljs-comment># one</span>",
    )
    page = f"<main><h1>Title</h1><p>{text}<pre>{code}</pre><div>A box</div></main><div>Bye</div>"
    assert learned.main_text(page) == f"Title {text} x # one A box"


def test_prefers_short_text_with_headline_over_longer_unmarked_comment(learned):
    text = generate_text("text", 20)
    comment = generate_text("comment", 50)
    page = f"<div><h1>News</h1><div><p>{text}</div></div><div><div><p>{comment}</div></div>"
    assert learned.main_text(page) == f"News {text}"


@pytest.mark.parametrize(
    "part, kept",
    [
        ("<div><h2>Related posts:</h2><p>Other</div>", ""),
        ("<div class=post-comments><p>Other</div>", ""),
        ("<div><h2>Comments on Kant</h2><p>More</div>", " Comments on Kant More"),
        ("<h2>Comments</h2><p>More", " Comments More"),
        ("<div><p>Comments<p>More</div>", " Comments More"),
    ],
)
def test_boilerplate_heading_requires_full_match_at_container_start(part, kept):
    assert (
        TokenWeights().main_text(f"<article><h1>One</h1><p>Two{part}")
        == f"One Two{kept}"
    )


def test_fitting_on_labelled_pages_learns_layout_where_prior_fails(spark):
    layout = (
        "{menu}<h1>{title}</h1><div class=a>{first}</div>"
        + "<div>" * 9
        + "{rest}{menu}"
    )
    pages = [generate_page(layout, n) for n in range(200)]
    fitted = fit_token_weights(
        table(spark, pages[:100], "html string, main_text string")
    )
    n_correct_prior, n_correct_fitted = (
        sum(weights.main_text(page) == text for page, text in pages[100:])
        for weights in (TokenWeights(), fitted)
    )
    assert n_correct_prior < 20 and n_correct_fitted == 100


def test_training_sample_is_bounded_and_deduplicated(spark):
    rows = [(f"<article>{n}</article>",) for n in [*range(1_000), *[0] * 500]]
    for limit, min_count, max_count in ((5_000, 1_000, 1_000), (150, 60, 150)):
        weights = fit_token_weights(
            table(spark, rows, "html string"), sample_pages=limit
        )
        assert (
            min_count
            <= weights.tallies[False, "article", "container", "short"][1]
            <= max_count
        )


def test_extracts_edge_case_pages(spark, learned):
    long_text = generate_text("long", 300_000)
    cases = [
        (None, ""),
        ("", ""),
        (" <br> <!-- <p>gone</p>", ""),
        ("<header><h1>Site</h1></header><nav>Home</nav><footer>Bye</footer>", ""),
        ("no  markup,\n 1 < 2", "no markup, 1 < 2"),
        ("<P TITLE='a>b'>un<B>broken</B><br>next</P><p>block", "unbroken next block"),
        (
            "<p>&lt;p&gt; &amp;amp; &eacute;&#x1F600;&nbsp;&#65; &am",
            "<p> &amp; é😀 A &am",
        ),
        (f"<p>&#{'9' * 5_000}; &#{'0' * 5_000}66; &#xD800;", "� B �"),
        (
            "<p>seen <span hidden>not</span><i style='display: none'>not</i>too",
            "seen too",
        ),
        (
            "<nav>never closed<article><h1>One</h1><p>Two</article>Three<a href='",
            "One Two",
        ),
        (
            f"<article><h1>Brief</h1></article><div class=comments>{long_text}</div>",
            "Brief",
        ),
        ("<article>Post<article>Reply</article></article>", "Post"),
        ("<div class=a>first tie</div><div class=b>other tie</div>", "first tie"),
        (
            f"<nav>Home</nav><article><p>{long_text.replace(' ', '<p>', 50_000)}</article>",
            long_text,
        ),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000, "deep"),
    ]
    rows = [(n, f"url {n}", *case) for n, case in enumerate(cases)]
    rows += [rows[4], (None, None, "<p>x", "x")]
    pages = table(spark, [row[:3] for row in rows], PAGES_SCHEMA)
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in rows]
    for weights in (learned, TokenWeights()):
        assert_rows_equal(extract_main_text(pages, weights), expected)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*"<>/='\"&#;! -ap", "article", "td", "h1", "script", "nav"])
    )
)
def test_malformed_markup_yields_whitespace_normalized_text(fragments):
    text = TokenWeights().main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_empty_input(spark):
    empty_df = table(spark, [], PAGES_SCHEMA)
    assert extract_main_text(empty_df, fit_token_weights(empty_df)).collect() == []


def test_page_texts_extracts_all_articles_without_shuffle(spark, medium_dir, plan_of):
    expected = []
    for page in load_arrow_table(medium_dir, "pages").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    actual = page_texts(spark, medium_dir)
    assert_rows_equal(actual, expected)
    assert "Exchange" not in plan_of(actual)
