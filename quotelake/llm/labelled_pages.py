"""Labelled training pages for main-text extraction, composed from made-up parts.

``data-content`` marks what is main text (1) and what isn't (0); it holds for everything inside an
element up to the next mark. Kinds of article frames meet kinds of other parts, before, inside and after the
article.
"""

_TEXT = "<p>A paragraph tells the story in full sentences, one after another.</p><p>It ends.</p>"
_MENU = '<ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul>'

#: Opening and closing tags around an article.
_FRAMES = (
    ('<article data-content="1">', "</article>"),
    ('<main data-content="1">', "</main>"),
    ('<main><article class="post" data-content="1">', "</article></main>"),
    ('<div class="content" id="content" data-content="1">', "</div>"),
    ('<div role="main" class="main" data-content="1">', "</div>"),
    ('<div class="article body text" data-content="1">', "</div>"),
    ('<div class="entry story" data-content="1">', "</div>"),
)
#: Parts of an article besides its paragraphs.
_INNER = (
    "<h1>Title</h1>", "<header><h1>Title</h1><p>By someone</p></header>", "<section><h2>Part</h2><p>More.</p></section>",
    "<ul><li>One</li><li>Two</li></ul>", "<blockquote><p>Said.</p></blockquote>", "<table><tr><td>1</td></tr></table>",
)
#: Tag and attributes of the parts that are no main text.
_OTHERS = (
    "nav", 'div class="menu"', 'div class="navbar navigation"', 'div role="navigation"', 'div class="breadcrumbs"',
    "aside", 'div class="sidebar"', 'div id="sidebar" role="complementary"', 'div class="widget"', 'div class="related"',
    "footer", 'div class="footer"', 'div id="footer" role="contentinfo"', 'div class="copyright"',
    'div class="ad"', 'div class="ads"', 'div class="advert"', 'div class="advertisement"', 'div class="banner"',
    'div class="promo sponsored"', 'div class="cookie"', 'div class="notice"', 'div class="alert" role="alert"',
    'div class="popup modal" role="dialog"', 'div class="consent"', "form", 'div class="newsletter subscribe signup"',
    'div class="search"', 'div class="login"', 'div class="comments"', 'section id="comments"', 'div class="comment"',
    'ol class="commentlist"', 'div class="replies responses"', 'div class="share social"', "dialog",
)
#: Parts that only count as no main text outside an article.
_OUTSIDE = ("header", 'header class="header"', 'div class="header"', 'div id="header" role="banner"', 'div class="masthead"')


def _part(kind: str, inside: str) -> str:
    return f'<{kind} data-content="0">{inside}</{kind.split()[0]}>'


def labelled_pages() -> list[str]:
    """The training pages."""
    pages, insides = [], (_TEXT, _MENU, "Some words.")
    for i in range(2 * len(_OTHERS)):
        start, end = _FRAMES[i % len(_FRAMES)]
        # steps without a common divisor with the number of parts let every part come to every place
        parts = [_part(_OTHERS[i * step % len(_OTHERS)], insides[(i + step) % 3]) for step in (1, 5, 7, 11)]
        inner = _INNER[i % len(_INNER)] if i % 2 else ""
        top = _part(_OUTSIDE[i % len(_OUTSIDE)], insides[i // 2 % 3]) if i % 3 else ""
        replies = _part(_OTHERS[29 + i % 5], "<article><p>A reader's view.</p></article>" * 2) if i % 4 == 0 else ""
        within = "".join(parts[2:][: i % 3])
        pages.append(f"<body>{top}{parts[0]}{start}{inner}{_TEXT}{within}{_TEXT}{end}{replies}{parts[1]}</body>")
    return pages
