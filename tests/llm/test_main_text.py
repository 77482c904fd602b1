import pytest

from gridlens.llm.main_text import extract_main_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style></head><body>
<header class="top"><h1>The Site</h1></header><div id="mainMenu"><a href="/a">Home</a> <a href="/b">News</a></div>
<div class="cookie-notice"><p>We use cookies, as everyone does, to remember you.</p></div>
<div class="page"><div class="story"><h2>Title &eacute;</h2>
<p>First paragraph,   with commas, and
 enough words to look like running text.<p>Second <a href="x">link</a> &amp; more<br>text, unclosed <b>bold
<ul><li>one<li>two</ul><blockquote>A quotation, said &lt;someone&gt;.</blockquote></div>
<div class="promo-box">Buy now</div><div class="comments"><p>Great article, thanks, really, a lot, to all of you!</p></div></div>
<aside><p>Read this too, and that, and more.</p></aside><form><p>Your name, please, and more</p><input></form>
<footer>&copy; The Site</footer><script>if (a < b) document.write("<p>no</p>")</script></body></html>"""


def test_only_the_article_is_kept():
    assert main_text(PAGE).split("\n\n") == [
        "Title é", "First paragraph, with commas, and enough words to look like running text.",
        "Second link & more text, unclosed bold", "one", "two", "A quotation, said <someone>."]


@pytest.mark.parametrize(("source", "text"), [
    (None, ""), ("", ""), ("plain text", "plain text"), ("<p>", ""), ("<div>a<br>b</div>", "a b"), ("<!-- open", ""),
    ("<script>open", ""), ("a < b & c", "a < b & c"), ("<nav><a href=x>only a menu</a></nav>", ""),
    ('<p>one <span class="share">Tweet</span>two', "one two"),
    ("<article><h1>Short</h1><p>That it.</article>", "Short\n\nThat it."), ("<div>" * 20_000 + "deep", "deep"),
    ("<p>" + "long, " * 50_000, ("long, " * 50_000).strip())])
def test_odd_pages(source, text):
    assert main_text(source) == text


@pytest.mark.parametrize("page", [
    '<div class="layout with-sidebar"><article>{}</article><div class="sidebar"><p>Read more, and more.</p></div></div>',
    '<div id="search-page"><div>{}</div><div class="share">Tell your friends</div></div>',
    '<div class="post comments-open"><article>{}</article><ol class="comments"><li><article class="comment">{}</article></ol></div>'])
def test_marked_wrapper_of_the_article_is_kept(page):
    text = "A sentence, with a comma, that is long enough to look like an article's paragraph."
    assert main_text(page.format(f"<p>{text}" * 4, f"<p>No, {text}" * 40)) == "\n\n".join([text] * 4)


TEXT = "A sentence, with a comma, that is long enough to look like an article's paragraph."


@pytest.mark.parametrize(("page", "part"), [
    ('<article>{0}<pre><code>x = 1 <span class="token comment"># why, though</span></code></pre>{0}</article>', "x = 1 # why, though"),
    ('<div>{0}<pre><span class="comment"># why</span> x</pre>{0}</div>', "# why x"),
    ('<article>{0}<h2 id="related-work">Related work</h2>{0}</article>', "Related work"),
    ('<div>{0}<h3 id="Social_structure">Social structure</h3>{0}</div>', "Social structure"),
    ('<article>{0}<section id="search-algorithms"><p>Short, too.</p></section>{0}</article>', "Short, too."),
    ('<div>{0}<section id="search-algorithms"><p>Short, too.</p></section>{0}</div>', "Short, too."),
    ('<form action="/"><div class="menu"><a href="/">Home</a></div><article>{0}<p>End.</p>{0}</article><input></form>', "End."),
    ('<article>{0}<p>Here <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds.</p>{0}</article>', "Here x=2 holds.")])
def test_names_and_wrappers_of_article_text_are_harmless(page, part):
    paragraphs = f"<p>{TEXT}</p>" * 4
    assert main_text(page.format(paragraphs)).split("\n\n") == [TEXT] * 4 + [part] + [TEXT] * 4


def test_boxes_inside_the_article_still_go():
    boxes = '<div class="newsletter"><p>Sign up, please.</p></div><form><p>Your name</p></form><div id="share"><a href="/">Tweet</a></div>'
    assert main_text(f"<article>{f'<p>{TEXT}</p>' * 3}{boxes}<div id=comments>{f'<p>{TEXT}</p>' * 30}</div></article>").split("\n\n") == [TEXT] * 3


@pytest.mark.parametrize("page", ["<article>{}{}</article>", "<body>{}{}</body>", "<div><div>{}</div><div>{}</div></div>"])
def test_sections_in_wrappers_of_their_own_are_all_kept(page):
    text = "A sentence, with a comma, that is long enough to look like an article's paragraph."
    section = f"<div><section>{f'<p>{text}</p>' * 3}</section></div>"
    assert main_text(page.format(section, section)) == "\n\n".join([text] * 6)


def test_every_row_is_returned(spark):
    rows = [(1, "u", "<p>a</p>", 3), (1, "u", "<p>a</p>", 3), (None, None, None, 4)]
    out = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int"))
    assert sorted(map(tuple, out.collect()), key=str) == [(1, "u", "a", 1), (1, "u", "a", 1), (None, None, "", 0)]
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
