"""Test text block parsing and article extraction on synthetic pages with layouts unseen in training."""

import pytest

from creditloom.llm.html_blocks import FEATURES, extract_text_blocks
from creditloom.llm.html_examples import generate_example_pages
from creditloom.llm.html_extraction import extract_main_text, train_block_classifier
from creditloom.sources.tables import TableValidationError
from tests.helpers import create_df, get_physical_plan, rows
from tests.llm.corpora import generate_text

FIRST = generate_text(1, 70)
SECOND = generate_text(2, 45)
OTHER = generate_text(3, 25)
BODY = f"<h1>A title</h1><p>{FIRST}<p>Yes.<p>{SECOND}</p>"
MENU = "<ul><li><a href=/a>Home</a><li><a href=/b>All the news</a></ul>"
LAYOUTS = [
    f"<header><h1>Site</h1>{OTHER}</header><nav>{MENU}</nav><main><article>{BODY}<footer>Tags</footer></article>"
    f"<section id=comments><article>{OTHER * 9}</article></section></main><aside>{OTHER}</aside><footer>{OTHER}",
    f'<div class="cookie-bar">{OTHER}</div><div id="mainContent">{BODY}<div class="ad slot">{OTHER}</div>{MENU}</div>'
    f'<div class="sideBar"><p>{OTHER}</div><form><label>Mail</label><textarea><p>{OTHER}</textarea></form>',
    f"<div>{MENU}</div><div>{OTHER}</div><div>{BODY}</div><div><div><a href=u>Kim</a><p>Well said.</div></div>",
    f"<table><tr><td>{MENU}<td>{BODY}<td>Buy now<tr><td>All rights reserved</table>",
    f'<form><div class="with-sidebar">{MENU}<div class=post>{BODY}<p hidden>{OTHER}</p></div><p>Imprint</div></form>',
    f"<article><header><h1>A title</h1></header><div class=content><p>{FIRST}</div><div>Yes.<br>{SECOND}</div>",
    f"<div id=content><div class=x1>{BODY}</div><div class=x2><h3>2 replies</h3><div><b>Kim</b><p>{OTHER}</div></div>",
    f"{MENU}<div><h1>A title</h1><div>{FIRST}</div><div>Yes.</div><div>{SECOND}</div></div><div>{OTHER}</div>",
    f"{MENU}<h1>A title</h1><div>{FIRST}<br><br>Yes.<br><br>{SECOND}</div><div class=sitefooter>{OTHER * 9}</div>",
    f'<article class="post tag-social"><h1><a href=/>A title</a></h1><p>{FIRST}<table><td>Yes.</table><p>{SECOND}'
    f"<p>See <a href=/>the other story on this subject</a></article><div id=comments>{OTHER * 9}</div>",
    f"{MENU}<div>{OTHER * 4}</div><article>{BODY}</article><h2>Replies</h2><p>{OTHER * 5}<p>{OTHER * 5}",
    f"<p>Our little site{MENU}<p>Log in to read on{MENU}{BODY}{MENU}<p>Imprint<p>All rights reserved",
]


@pytest.fixture(scope="module")
def classifier(spark):
    return train_block_classifier(generate_example_pages(spark))


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<P>un<B>ten</B>able\n &amp;&nbsp;&#x41;&lt;p&gt;<br>next<DIV>more",
            ["untenable & A<p> next", "more"],
        ),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>x -->a<svg/>b<?pi?>',
            ["ab"],
        ),
        (
            "<p title='a > b' lang=it's>1 < 2</div></p><p>cut <a href=\"x",
            ["1 < 2", "cut"],
        ),
        ("a<!-- open <p>b", ["a"]),
        ("&#" + "9" * 5000 + ";&#00000000065;", ["�A"]),
        (
            "<div>" * 50_000
            + "deep"
            + "</span>" * 50_000
            + "<" * 50_000
            + "a '" * 50_000,
            ["deep" + "<" * 49_999],
        ),
    ],
    ids=["references", "invisible", "broken", "open comment", "huge reference", "deep"],
)
def test_markup_is_flattened(html, texts):
    assert [block.text for block in extract_text_blocks(html)] == texts


def test_block_features_include_adjacent_blocks():
    middle_block = extract_text_blocks(
        "<p><a href=/>a b</a><p>c d e <a href=/>f</a><p><a name=g>g</a>"
    )[1]
    assert middle_block.features[:6] == (4, 0.25, 2, 1, 1, 0) and len(
        middle_block.features
    ) == len(FEATURES)


@pytest.mark.parametrize("layout", range(len(LAYOUTS)))
def test_extracts_article_from_unseen_layouts(classifier, layout):
    assert classifier.main_text(LAYOUTS[layout]) == f"A title {FIRST} Yes. {SECOND}"


def test_classifier_is_accurate_on_held_out_blocks(spark, classifier):
    pages = generate_example_pages(spark, 700).collect()[400:]
    is_correct = [
        classifier.is_main(block.features) == (block.text in page.main_blocks)
        for page in pages
        for block in extract_text_blocks(page.html)
    ]
    assert sum(is_correct) / len(is_correct) > 0.97


def test_training_labels_determine_extracted_blocks(spark):
    html = "<p><a href=/>link</a><p>after a link<p>after some text"
    labelled_df = create_df(
        spark,
        "html string, main_blocks array<string>",
        [(html, ["after a link"])] * 20 + [(None, None)],
    )
    assert (
        train_block_classifier(labelled_df).main_text(html.replace("after", "behind"))
        == "behind a link"
    )
    with pytest.raises(TableValidationError):
        train_block_classifier(labelled_df.limit(0))


def test_edge_case_pages_are_fully_extracted_without_shuffle(spark, classifier):
    long_html = f"<article>{f'<p>{FIRST}' * 5000}<p>End."
    data = [
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU}</nav>"),
        (4, long_html),
        (None, "plain text"),
        (None, "plain text"),
    ]
    pages_df = create_df(spark, "page_id long, html string", data).selectExpr(
        "*", "7 AS text", "7 AS features"
    )
    extracted_df = extract_main_text(pages_df, classifier)
    expected = [(None, "plain text")] * 2 + [
        (1, ""),
        (2, ""),
        (3, ""),
        (4, f"{FIRST} " * 5000 + "End."),
    ]
    assert rows(
        extracted_df, "page_id", "text"
    ) == expected and "Exchange" not in get_physical_plan(extracted_df)
    assert rows(extract_main_text(pages_df.limit(0), classifier)) == []
