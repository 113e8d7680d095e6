"""Made-up web pages with known main text, on which the page classifier is trained.

A page is assembled from the parts that sites commonly have.  Elements that
hold main text carry the attribute ``data-main``, which the classifier never
sees as a feature.
"""

from __future__ import annotations

import random

# Names that sites give to the parts around and inside an article.
NAMES = {
    "header": "header top masthead site-header branding",
    "menu": "nav menu navigation navbar breadcrumbs site-nav",
    "notice": "cookie notice alert banner consent message popup",
    "advert": "ad ads advert advertisement sponsor sponsored promo",
    "sidebar": "sidebar related widget recommended side",
    "share": "share social tools tags byline-tools",
    "comments": "comments comment-list discussion replies responses disqus",
    "form": "subscribe newsletter signup login search",
    "footer": "footer bottom copyright site-footer legal",
    "article": "content post article entry story main text post-body article-body",
}
TAGS = {"header": ["header", "div"], "menu": ["nav", "div", "ul"], "sidebar": ["aside", "div"], "comments": ["section", "div", "ol"], "footer": ["footer", "div"]}


def _words(rng: random.Random, low: int, high: int) -> str:
    count = min(high, low + int(rng.expovariate(3 / (high - low + 1))))
    words = ["".join(rng.choices("aeiourstnlhdcm", k=rng.randint(1, 9))) + "," * (rng.random() < 0.08) for _ in range(count)]
    return " ".join(words).capitalize() + rng.choice([".", ".", ".", "", "!"])


def _links(rng: random.Random, count: int, item: str = "li") -> str:
    return "".join(f'<{item}><a href="/{i}">{_words(rng, 1, 4)}</a></{item}>' for i in range(count))


def _part(rng: random.Random, kind: str) -> str:
    """One part of the page that is not main text."""
    tag = rng.choice(TAGS.get(kind, ["div"]))
    named = rng.random() < (0.5 if tag != "div" else 1)
    attribute = f' {rng.choice(["class", "id"])}="{rng.choice(NAMES[kind].split())}"' if named else ""
    sentence = f"<p>{_words(rng, 3, 60)}</p>" if rng.random() < 0.5 else _words(rng, 2, 40)
    inner = {
        "menu": _links(rng, rng.randint(2, 9)),
        "header": f"<a href='/'>{_words(rng, 1, 4)}</a>" * (rng.random() < 0.6) + rng.choice(["", f"<h1>{_words(rng, 1, 6)}</h1>", f"<h2>{_words(rng, 1, 6)}</h2>", f"<p>{_words(rng, 2, 12)}</p>"]),
        "sidebar": f"<h3>{_words(rng, 1, 4)}</h3>" + rng.choice([f"<ul>{_links(rng, 5)}</ul>", sentence]),
        "share": _links(rng, 3, "span"),
        "comments": "".join(f'<div class="{rng.choice(["comment", "reply", "item"])}"><b>{_words(rng, 1, 2)}</b><p>{_words(rng, 2, 90)}</p></div>' for _ in range(rng.randint(1, 6))),
        "footer": f"&copy; {_words(rng, 1, 5)} {sentence if rng.random() < 0.4 else ''}{_links(rng, rng.randint(0, 4), 'span')}",
    }.get(kind, sentence)
    return f"<{tag}{attribute}>{inner}</{tag}>"


def made_up_page(seed: int) -> str:
    """A page whose layout, names and texts follow from ``seed``."""
    rng, forms = random.Random(seed), random.Random(f"forms {seed}")
    main = lambda tag, text: f"<{tag} data-main>{text}</{tag}>"
    blocks = [main("p", _words(rng, 1, rng.choice([8, 60, 300]))) for _ in range(rng.choice([1, 2, 4, 8, 15]))]
    for _ in range(rng.randint(0, 3)):
        extra = rng.choice([main("h2", _words(rng, 1, 8)), "<ul>" + "".join(main("li", _words(rng, 1, 20)) for _ in range(4)) + "</ul>",
                            f"<blockquote>{main('p', _words(rng, 3, 50))}</blockquote>", main("div", _words(rng, 3, 80)),
                            _part(rng, "advert"), _part(rng, "share"), _part(rng, "notice"), _part(rng, "sidebar")])
        blocks.insert(rng.randint(0, len(blocks)), extra)
    if forms.random() < 0.1:
        blocks.insert(forms.randint(0, len(blocks)), f"<form>{_words(forms, 1, 30)}</form>")
    title = main("h1", _words(rng, 1, 14)) if rng.random() < 0.9 else ""
    comments = _part(rng, "comments") if rng.random() < 0.4 else ""
    inside = rng.random() < 0.5
    tag = rng.choice(["article", "article", "main", "div", "section", ""])
    if tag and rng.random() < 0.2:
        title = f"<header>{title}</header>"
    body = title + "".join(blocks) + comments * inside
    if tag:
        named = f' {rng.choice(["class", "id"])}="{rng.choice(NAMES["article"].split())}"' if rng.random() < (0.8 if tag == "div" else 0.3) else ""
        body = f"<{tag}{named}>{body}</{tag}>"
    above = [_part(rng, k) for k in ("header", "header", "menu", "notice", "advert", "form") if rng.random() < 0.5]
    below = [_part(rng, k) for k in ("sidebar", "advert", "share", "menu", "notice") if rng.random() < 0.3]
    page = "".join(above) + body + comments * (not inside) + "".join(below) + (_part(rng, "footer") if rng.random() < 0.8 else "")
    if forms.random() < 0.1:  # some site frameworks put the whole body in one form
        page = f'<form method="post" id="{forms.choice(["form1", "aspnetForm", "main"])}">{page}</form>'
    return f"<html><body>{f'<div>{page}</div>' if rng.random() < 0.3 else page}</body></html>"
