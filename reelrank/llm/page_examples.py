"""Labelled web pages for training the extractor, made up for this purpose.

`data-main` marks a part as main text (1) or not (0); it holds for everything inside up to
the next mark. The words don't matter, only how much text there is and where it stands.
"""

from __future__ import annotations

from itertools import product

_LONG = ("Words of an even sentence follow each other here, and the paragraph goes on for a while, as people do "
         "when they have something to tell. ") * 2
_SHORT = "A few words only."

#: Wrappers of the main text.
_MAIN = (
    "<article data-main=1>{}</article>",
    "<main><article data-main=1>{}</article></main>",
    "<div id='content'><div class='post entry-content' data-main=1>{}</div></div>",
    "<main data-main=1>{}</main>",
    "<main data-main=1><section>{}</section></main>",
    "<div class='article-body story' data-main=1>{}</div>",
    "<div class='content' data-main=1>{}</div>",
    "<div class='main-content' data-main=1>{}</div>",
    "<div class='wrapper'><div class='container'><div data-main=1>{}</div></div></div>",
)
_LINKS = "<ul>" + "<li><a href='x'>Word</a></li>" * 5 + "</ul>"
#: What the main text consists of.
_TEXT = (
    f"<h1>{_SHORT}</h1><p>{_LONG}</p><p>{_LONG}</p><p>{_SHORT}</p>",
    f"<h1>{_SHORT}</h1><p>{_LONG}</p><h2>{_SHORT}</h2><ul><li>{_SHORT}</li><li>{_SHORT}</li></ul><p>{_LONG}</p>",
    f"<p>{_SHORT}</p><blockquote><p>{_LONG}</p></blockquote><p>See <a href='x'>{_SHORT}</a> {_LONG}</p><pre>{_SHORT}</pre>",
    f"<h1>{_SHORT}</h1>{_LONG}<br>{_LONG}<table><tr><td>{_SHORT}</td><td>7</td></tr></table><figure><figcaption>{_SHORT}</figcaption></figure>",
    f"<h1>{_SHORT}</h1><p>{_SHORT}</p><p>No.</p><p>{_LONG}</p><p>A</p><p>Word.</p>",
    "<h1>Word</h1><p>Words.</p><p>No</p>",
    f"<h1>Word</h1><p>{_LONG}</p>",
    f"<h1>Word</h1><p>{_LONG}</p><p>{_LONG}</p>",
    f"<h1>{_SHORT}</h1><p>{_LONG}</p><p><a href='x'>{_SHORT}</a></p><p>{_LONG}</p>",
    f"<p>{_LONG}</p>{_LINKS}<p>{_LONG}</p>",
    f"<h1>{_SHORT}</h1><p>{_LONG}</p><table>" + f"<tr><td><a href='x'>{_SHORT}</a></td><td>7</td></tr>" * 3 + f"</table><p>{_LONG}</p>",
    f"<h1>Word</h1><p>{_LONG}</p>" + "<p>Words.</p>" * 12,
)
#: What stands before and after the main text, and inside it now and then.
_AROUND = (
    f"<nav>{_LINKS}</nav>", f"<header><div class='logo'>Name</div><p>{_SHORT}</p>{_LINKS}</header>",
    *[f"<{tag}><{h}>Word</{h}><p>{_SHORT}</p>{_LINKS}</{tag}>" for tag in ("header", "footer", "aside", "nav") for h in ("h1", "h2", "h4")],
    *[f"<div class='{name}'><h2>Word</h2><p>{_LONG}</p></div>" for name in ("ad", "related", "sidebar", "newsletter", "site-header", "footer")],
    f"<footer>Words <p>{_LONG}</p>{_LINKS}</footer>", f"<aside><h3>Word</h3><p>{_LONG}</p>{_LINKS}</aside>",
    *[f"<div class='{name}'>{text}</div>" for name, text in product(
        ("ad", "ads advert", "advertisement", "banner promo", "sponsored sponsor", "cookie notice", "consent gdpr privacy",
         "alert message", "newsletter subscribe signup", "share social", "related recommended", "sidebar widget", "menu navbar",
         "breadcrumb breadcrumbs", "pagination pager", "copyright legal", "popup modal overlay", "byline tags meta", "paywall login",
         "header masthead topbar", "footer bottom"),
        (_LONG, f"<p>{_SHORT}</p>", f"<p>{_LONG}</p><p>{_SHORT}</p>"))],
    *[f"<{tag} class='{name}'><h3>Comments</h3><div class='comment'><p>{_LONG}</p></div><div class='comment reply'><p>{_SHORT}</p>"
      f"<p>{_LONG}</p></div></{tag}>" for tag, name in (("section", "comments"), ("div", "comment-list responses"), ("div", "disqus discussion"))],
    f"<ol class='comments commentlist'><li><p>{_LONG}</p></li><li><p>{_LONG}</p></li></ol>",
    f"<form><label>Word</label><p>{_LONG}</p><button>Word</button></form>", f"<div role='navigation'>{_LINKS}</div>",
    f"<div role='banner'>{_SHORT}</div>", f"<div role='complementary'><p>{_LONG}</p></div>", f"<dialog><p>{_LONG}</p></dialog>",
)


def labelled_pages() -> list[str]:
    """Every wrapper with every kind of text, each among other surroundings."""
    pages, around = [], [x.replace(">", " data-main=0>", 1) for x in _AROUND]
    for i, (main, text) in enumerate(product(_MAIN, _TEXT * 3)):
        before, inside, after = (around[(i * step + shift) % len(around)] for step, shift in ((5, 0), (3, 7), (7, 3)))
        pages.append(f"<html><body>{before}{main.format(text + (inside if i % 2 else ''))}{after}</body></html>")
    for i, text in enumerate(_TEXT * 2):  # pages without any wrapper
        bare = text.replace("><", "> <").replace("<h1>", "<h1 data-main=1>").replace("<p>", "<p data-main=1>").replace("<ul>", "<ul data-main=1>")
        pages.append(f"<html><body>{around[i * 5 % len(around)]}{bare}{around[i * 7 % len(around)]}</body></html>")
    return pages
