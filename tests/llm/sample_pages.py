"""Hand-written synthetic pages and their expected main text, in layouts not used for training."""

TITLE = "How rivers shape valleys"
FIRST_PARAGRAPH = (
    "Water carries sand downhill, and over many years the sand wears the rock away."
)
SECOND_PARAGRAPH = "Where the slope eases, the river drops its load and begins to wander across the plain."
COMMENT_TEXT = (
    "I grew up beside such a river and watched it move its bed twice in thirty years. "
    * 3
)
ARTICLE_HTML = (
    f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>Yes.</p>"
)
ARTICLE_TEXT = f"{TITLE} {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} Yes."
LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "News", "About")
)
MENU_HTML = f"<ul>{LINKS_HTML}</ul>"
COMMENT_HTML = (
    f'<div class="comment"><span class="author">Kim</span><p>{COMMENT_TEXT}</p></div>'
)

PAGES = {
    "semantic": (
        f"<!DOCTYPE html><html><head><title>{TITLE}</title><style>p{{margin:0}}</style>"
        f'<script>var t="</p><p>no";</script></head><body><header><h1>The Daily Stream</h1>'
        f"<nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article></main>"
        f"<aside><h3>About us</h3><p>{COMMENT_TEXT}</p></aside><footer><p>{COMMENT_TEXT}</p></footer>",
        ARTICLE_TEXT,
    ),
    "named_divs": (
        f'<div id="cookie-banner"><p>We use cookies to improve this site.</p></div>'
        f'<div id="top-menu">{MENU_HTML}</div><div class="page has-sidebar"><div class="post-body">'
        f'{ARTICLE_HTML}</div><div class="sidebar"><p>{COMMENT_TEXT}</p></div></div>'
        f'<div id="comments">{COMMENT_HTML * 4}</div><div class="siteFooter">{COMMENT_TEXT}</div>',
        ARTICLE_TEXT,
    ),
    "unnamed_divs": (
        f'<div class="x1">{MENU_HTML}</div><div class="x2"><div class="x3">{ARTICLE_HTML}</div>'
        f'<div class="x4"><h3>More</h3>{MENU_HTML}</div></div><div class="x5">&copy; 2024 Stream</div>',
        ARTICLE_TEXT,
    ),
    "table_layout": (
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td colspan=2>Copyright 1999 Stream</table>",
        ARTICLE_TEXT,
    ),
    "clutter_inside_the_article": (
        f'<article><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><div class="ad">{COMMENT_TEXT}</div><p>{SECOND_PARAGRAPH}</p>'
        f'<aside>{COMMENT_TEXT}</aside><p>Yes.</p><div class="share">{MENU_HTML}</div>'
        f"<form><label>Your address</label><input name=a><button>Send</button></form>"
        f'<section class="comments"><h2>Comments</h2>{COMMENT_HTML * 2}</section></article>',
        ARTICLE_TEXT,
    ),
    "comments_as_articles": (
        f'<main><article>{ARTICLE_HTML}</article><section id="comments">'
        f"{f'<article><header>Kim</header><p>{COMMENT_TEXT}</p></article>' * 5}</section></main>",
        ARTICLE_TEXT,
    ),
    "roles": (
        f'<div role="banner">The Daily Stream</div><div role="navigation">{MENU_HTML}</div>'
        f'<div role="main">{ARTICLE_HTML}</div><div role="complementary"><p>{COMMENT_TEXT}</p></div>'
        f'<div role="contentinfo">{COMMENT_TEXT}</div>',
        ARTICLE_TEXT,
    ),
    "notices": (
        f'<div class="notice">{COMMENT_TEXT}</div><p class="cookie">{COMMENT_TEXT}</p><main>{ARTICLE_HTML}</main>'
        f'<div class="comments"><p>{COMMENT_TEXT}</p><p>{COMMENT_TEXT}</p></div>',
        ARTICLE_TEXT,
    ),
    "rich_content": (
        f"<nav>{MENU_HTML}</nav><article><header><h1>{TITLE}</h1></header><p>{FIRST_PARAGRAPH}</p><h2>Steps</h2>"
        "<ul><li>Erode<li>Carry<li>Drop</ul><blockquote><p>All things flow.</p></blockquote>"
        "<table><tr><th>River<th>km<tr><td>Elbe<td>1094</table><pre>a  =\n 1</pre>"
        f'<p>See <a href="/d">the delta</a>, <span class="hl">un</span><b>usual</b>ly wide.</p>'
        "</article><footer>Imprint</footer>",
        f"{TITLE} {FIRST_PARAGRAPH} Steps Erode Carry Drop All things flow. River km Elbe 1094 a = 1 "
        "See the delta, unusually wide.",
    ),
    "article_about_cookies": (
        f"<nav>{MENU_HTML}</nav><article><h1>Cookies</h1><p>{FIRST_PARAGRAPH}</p>"
        "<p>We use cookies in this recipe; share them.</p></article>",
        f"Cookies {FIRST_PARAGRAPH} We use cookies in this recipe; share them.",
    ),
    "tiny_article": (
        f'<nav>{MENU_HTML}</nav><div class="ad">{COMMENT_TEXT}</div><article><h1>Oh.</h1><p><b>Oh.<br>'
        f"</article><footer>{COMMENT_TEXT}</footer>",
        "Oh. Oh.",
    ),
    "references_and_hidden_text": (
        f'<article><h1 title="a > b">{TITLE}</h1><!-- <p>no</p> --><p hidden>no</p><p>{FIRST_PARAGRAPH}'
        '<p>1 &lt; 2 &amp;amp; 3 < 4,&nbsp;caf&eacute;\t&#x1F30A;<span style="display: none">no'
        "</span><svg><title>no</title><text>no</text></svg><br>end</article>",
        f"{TITLE} {FIRST_PARAGRAPH} 1 < 2 &amp; 3 < 4, café 🌊 end",
    ),
    "no_frame": (ARTICLE_HTML, ARTICLE_TEXT),
    "one_paragraph": (f"<p>{FIRST_PARAGRAPH}</p>", FIRST_PARAGRAPH),
    "plain_text": (
        f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
        f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
    ),
    "no_article": (
        f'<nav>{MENU_HTML}</nav><div class="ad">{FIRST_PARAGRAPH}</div><footer>{SECOND_PARAGRAPH}</footer>',
        "",
    ),
    "very_long_article": (
        f"<nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}{f'<p>{FIRST_PARAGRAPH}<p>No.' * 3000}</article>",
        ARTICLE_TEXT + f" {FIRST_PARAGRAPH} No." * 3000,
    ),
    "very_many_comments": (
        f'<article>{ARTICLE_HTML}</article><div id="comments">{COMMENT_HTML * 800}</div>',
        ARTICLE_TEXT,
    ),
}
