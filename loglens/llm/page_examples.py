"""Made-up web pages with labels, from which the content model of pages is learned.

data-content="yes" marks the main text and data-content="no" what doesn't belong to it. The pages take
turns in the names that sites commonly give to their parts.
"""

from __future__ import annotations

LONG = "This made-up paragraph stands for any longer piece of running text, of the kind that people write and read."

#: Parts that aren't main text: element, names in use for it, and what it holds.
OTHER_PARTS = [
    ("header", "header masthead site top", "<h1>Site</h1><p>Slogan</p><ul><li><a>One</a></li></ul>"),
    ("nav", "nav menu navbar navigation breadcrumb breadcrumbs", "<ul><li><a>One</a></li><li><a>Two</a></li></ul>"),
    ("div", "nav menu navbar navigation toolbar pagination", "<ul><li><a>One</a></li><li><a>Two</a></li></ul>"),
    ("div", "ad ads advert advertisement sponsored sponsor promo banner adsense", f"<p>{LONG}</p>"),
    ("div", "ad ads advert advertisement sponsored sponsor promo banner adsense", "Buy now"),
    ("div", "cookie consent notice gdpr popup modal alert cookies overlay", f"<p>{LONG}</p><button>Accept</button>"),
    ("aside", "sidebar side widget related aside", f"<h3>More</h3><p>{LONG}</p><ul><li><a>One</a></li></ul>"),
    ("div", "sidebar side widget related recommended share social newsletter subscribe", f"<h3>More</h3><p>{LONG}</p>"),
    ("form", "search login signup form contact", "<p>Name</p><label>Name</label><select><option>One</option></select><button>Go</button>"),
    ("form", "", "<p>Go</p><input>"),
    ("section", "comments discussion replies responses disqus", f"<h2>Said</h2><div class='comment'><p>{LONG}</p><p>Yes</p></div>"),
    ("div", "comments comment discussion replies reply", f"<p>{LONG}</p><p>{LONG}</p><div><b>Me</b><p>Yes</p></div>"),
    ("footer", "footer bottom copyright legal", "<p>Imprint</p><small>Rights</small><ul><li><a>One</a></li></ul>"),
    ("div", "footer bottom copyright legal imprint", "<p>Imprint</p><a>One</a>"),
]

#: Elements and names that hold main text.
MAIN_PARTS = [("article", ""), ("main", ""), ("article", "post"), ("div", "content"), ("div", "article"), ("div", "entry"), ("section", "story"), ("div", "main"), ("div", "text"), ("div", "body"), ("div", ""), ("div", "col"), ("div", "row")]

_BLOCKS = [
    f"<h1>Title</h1><p>{LONG}</p><p><b>{LONG}</b><br><a>link</a> <em>more</em> <i>and</i> <strong>more</strong></p>",
    f"<h2>Part</h2><p>Short.</p><ul><li>{LONG}</li><li>point</li></ul><blockquote><p>{LONG}</p></blockquote><div><p>Short.</p></div>",
    "<h3>Part</h3><table><tr><th>head</th><td>cell</td></tr></table><figure><figcaption>caption</figcaption></figure>",
    f"<section><h2>Part</h2><p>{LONG}</p><ol><li>point</li></ol><pre><code>code</code></pre></section><p>Short.</p><span>more</span>",
]


def _part(visit: int) -> str:
    """The parts take turns, and in each turn their names do."""
    tag, names, inside = OTHER_PARTS[visit % len(OTHER_PARTS)]
    names = names.split() if tag in ("div", "section") else ["", *names.split()]
    return f'<{tag} class="{names[visit // len(OTHER_PARTS) % len(names)]}" data-content="no">{inside}</{tag}>'


def labelled_pages(count: int = 130) -> list[str]:
    """Pages with other parts before, after and inside of the main text, which may be one short line."""
    pages = []
    for page in range(count):
        parts = [_part(page * 5 + i) for i in range(5)]
        tag, name = MAIN_PARTS[page % len(MAIN_PARTS)]
        own = ("<p>Short.</p>", _BLOCKS[page % 4], f"<div><div><div><div>{_BLOCKS[page % 4]}</div></div></div></div>")[page % 3]
        if page % 7 == 5:  # an element without a name, and nothing around it
            pages.append(f'{parts[0]}<div data-content="yes">{own}</div>{parts[1]}')
            continue
        if page % 7 in (3, 6):  # no element of its own: the text stands beside the other parts
            pages.append(f'<body data-content="yes">{parts[0]}{own}{parts[1]}{own}{parts[2]}</body>')
            continue
        body = f'{parts[0]}<{tag} class="{name}" data-content="yes">{own}{parts[1]}{parts[2]}</{tag}>{parts[3]}{parts[4]}'
        pages.append(body if page % 4 == 0 else f"<html><body><div class='page'>{body}</div></body></html>")
    return pages + ["Not found", "<title>Moved</title>Moved"] * (count // 20)  # pages without any text of their own
