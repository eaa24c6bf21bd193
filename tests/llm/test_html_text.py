import html
import re
import time

from sentrylake.llm import html_text, queries
from tests.conftest import sf_dir

PROSE = "A long sentence about weather, rivers and towns that goes on for quite a while, as articles do."


def test_article_is_kept_and_surroundings_are_dropped():
    page = f"""<html><head><title>No</title><style>p{{}}</style><script>var a="</p>";</script></head><body>
    <header>Site name</header><nav><ul><li><a href=/>Home</a><li><a>News</a></ul></nav><!-- no -->
    <div class="ad">Buy &amp; save</div><div id="cookie-notice">We use cookies and tell you at great length.</div>
    <main><h1>Title &amp; more</h1><p>{PROSE}<br>Next&nbsp;  line <b>bo</b>ld.<p>Short.<ul><li>One<li>Two</ul>
    <div class="comments"><p>{PROSE}</p></div><form><label>Mail</label></form></main>
    <aside>{PROSE}</aside><footer>&copy; us</footer></body></html>"""
    assert html_text.main_text(page).split("\n\n") == [
        "Title & more", PROSE, "Next line bold.", "Short.", "One", "Two"]


def test_ratio_selects_content_without_structure():
    links = "".join(f"<div><a href=/{i}>Link {i}</a></div>" for i in range(12))
    page = f"<body>{links}<h2>Title</h2>{f'<div>{PROSE}</div>' * 5}{links}</body>"
    assert html_text.main_text(page) == "\n\n".join(["Title"] + [PROSE] * 5)


def test_short_blocks_of_an_article_stay():
    menu = f"<ul>{''.join(f'<li><a href=/{i}>Link {i}</a>' for i in range(30))}</ul>"
    items = "".join(f"<li>Item {i}" for i in range(12))
    talk = "".join(f"<p>{x}</p>" for x in ("Yes.", "No?", "Yes!") * 4)
    see = "<p><a href=/a>See also this</a></p>" * 6
    blocks = [f"<p>{PROSE}</p>", f"<ul>{items}</ul>", f"<p>{PROSE}</p>", talk, f"<p>{PROSE}</p>", see, f"<p>{PROSE}</p>", talk]
    wanted = ([PROSE, *(f"Item {i}" for i in range(12)), PROSE] + ["Yes.", "No?", "Yes!"] * 4 + [PROSE]
              + ["See also this"] * 6 + [PROSE] + ["Yes.", "No?", "Yes!"] * 4)
    for start in (f"<nav>{menu}</nav>", menu, "<div>" * 30):
        assert html_text.main_text(f"{start}<div>{''.join(blocks)}</div>{menu}").split("\n\n") == wanted
    parts = "".join(f"<section>{x}</section>" for x in blocks[:5])
    assert html_text.main_text(f"{menu}<div>{parts}</div>{menu}").split("\n\n") == wanted[:wanted.index("See also this")]
    assert html_text.main_text(f"<nav>{menu}</nav><p>{PROSE}<p>{PROSE * 3}<p>{PROSE}").startswith(f"{PROSE}\n\n")


def test_names_do_not_hide_the_article():
    article = f"<h1>Title</h1><p>{PROSE}</p><p>{PROSE}</p>"
    wanted = "\n\n".join(["Title", PROSE, PROSE])
    side = "<div class=sidebar><p>Other news</div>"
    for page in (f"<div class='right-sidebar'><article>{article}</article>{side}</div>",
                 f"<div id=page class=has-sidebar>{article}{side}</div>",
                 f"<form id=page><div class=share-page><main>{article}</main></div>{side}</form>",
                 f"<main><div class=has-header><article>{article}</article></div></main>",
                 "".join(f"<div class='x-widget'>{x}</div>" for x in article.replace("><", ">\n<").split("\n")) + side):
        assert html_text.main_text(f"<body>{page}</body>") == wanted
    assert html_text.main_text(f"<div class=ad>{PROSE}</div><article><h1>Short</h1><p>News.</article>") == "Short\n\nNews."
    comments = f"<div id=comments><div class=comment><article><p>{PROSE}</article></div></div>"
    assert html_text.main_text(f"<div class=post>{article}</div>{comments}") == wanted
    cards = f"<div class=related>{f'<article><p>{PROSE}</article>' * 2}</div>"
    assert html_text.main_text(f"<article>{article * 3}</article>{cards}") == "\n\n".join([wanted] * 3)


def test_doubtful_names_are_judged_by_their_links():
    kept = ["entry-header", "share-price", "social-history", "related-work", "login-howto", "cookies-recipe", "lunch-menu"]
    links = "<a href=/x>Follow us here</a> "
    dropped = ["ad-slot", "article-ad", "post-comments", "reader_comments", "newsletter-form", "site-header", "share-buttons",
               "cookie-notice", "comments-area", "sponsored-post", "share", "notice"]
    blocks = [f"<p>{PROSE}</p>"] + [f"<div class='{name}'><p>Text of {name}.</p></div>" for name in kept]
    blocks += [f"<div class='{name}'><p>{PROSE} {name}</p></div>" for name in dropped]
    blocks += [f"<div class='{name}'>{links * 3}</div>" for name in kept] + [f"<p>{PROSE}</p>"]
    for page in (f"<article><div class=entry-header><h1>The Title</h1></div>{''.join(blocks)}</article>",
                 f"<main><h1>The Title</h1>{''.join(blocks)}</main><div class=share-price>{links}</div>"):
        assert html_text.main_text(page).split("\n\n") == ["The Title", PROSE, *(f"Text of {name}." for name in kept), PROSE]


def test_time_grows_in_proportion_to_unclosed_tags():
    def seconds(n):
        start = time.process_time()
        text = html_text.main_text("<article>" + "<span>" * n + "<ul><li>x" * n + "</b>" * n + "</article>")
        assert text.count("x") == n
        return time.process_time() - start

    seconds(1000)
    small, large = min(seconds(4000) for _ in range(3)), min(seconds(16_000) for _ in range(3))
    assert large < 8 * small  # 16 times for quadratic work


def test_omitted_end_tags():
    for start in ("<html><head><title>No</title><meta charset=utf-8><body>", "<head><title>No</title>"):
        assert html_text.main_text(f"{start}<main><p>{PROSE}<p>{PROSE}") == f"{PROSE}\n\n{PROSE}"
    assert html_text.main_text("<head><title>No</title>Plain text") == "Plain text"
    assert html_text.main_text(f"<article><p class=ad>Buy<p>{PROSE}<ul><li class=ad>Buy<li>One</ul><table><tr><td class=ad>"
                               "Buy<td>Two<tr><td>Three</table><dl><dt class=ad>Buy<dd>Four</dl></article>"
                               ).split("\n\n") == [PROSE, "One", "Two", "Three", "Four"]


def test_odd_pages():
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p></p><![bad ]>") == ""
    assert html_text.main_text("plain text") == "plain text"
    assert html_text.main_text("<article>" + "<div>" * 3000 + "deep" + "</div>" * 3000) == "deep"


def test_every_page_gives_its_article(spark):
    pages = {r.page_id: r.html for r in spark.read.parquet(sf_dir("sf0.01") + "/pages.parquet").collect()}
    rows = queries.page_text(spark, sf_dir("sf0.01")).collect()
    assert len(rows) == len(pages)
    for r in rows:
        article = re.search(r"<article>(.*)</article>", pages[r.page_id] or "", re.S)
        blocks = re.split(r"</?(?:h1|p|br)>", article[1]) if article else []
        texts = [" ".join(html.unescape(re.sub(r"<[^>]*>", "", b)).split()) for b in blocks]
        assert r.text == "\n\n".join(t for t in texts if t)
        assert r.n_chars == len(r.text)
