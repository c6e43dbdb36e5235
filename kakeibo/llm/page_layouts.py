"""Made-up page layouts with labelled blocks, from which the block labeller learns."""

from __future__ import annotations

import random

#: Containers of the article itself, from the outside in; ``tag.class-words``.
ARTICLE = """article
article
article
main article
main
div.content
div.main-content article
div.post
div.post-content
div.entry-content
div.article-body
section.story
article div.text
div.page main div.body
td.content
div.story
div.article
section""".split("\n")

#: What an article is made of.
ARTICLE_PARTS = "h1 h2 h3 p p p p p p ul.li ol.li blockquote pre div table.td figure.figcaption".split()

#: Containers of everything else, with words that are typical there.
OTHER = {
    "nav ul li": "home about contact products news login search next",
    "nav": "home start menu sitemap",
    "header": "home site logo search welcome",
    "header div.logo": "site name",
    "div.header": "site search welcome",
    "div.menu ul li": "home products services shop",
    "div.breadcrumbs": "home category archive",
    "footer": "copyright rights reserved privacy terms imprint",
    "footer p": "copyright rights reserved privacy",
    "div.footer": "copyright contact terms",
    "aside": "related popular latest more",
    "aside p": "related popular posts tags",
    "aside ul li": "archive category tag",
    "div.sidebar": "recent archive tags follow",
    "div.sidebar ul li": "recent archive tags",
    "div.widget": "subscribe follow popular",
    "div.ad": "offer sale now buy free",
    "div.ads p": "offer sale now buy",
    "div.advert": "sponsored advertisement deal",
    "div.sponsored": "sponsored partner offer",
    "div.banner": "sale save today",
    "div.promo": "discount deal join",
    "div.notice": "notice browser update please",
    "div.cookie-notice": "cookies accept settings privacy consent",
    "div.cookie-banner p": "cookies accept policy consent",
    "div.consent": "cookies agree partners",
    "div.popup": "newsletter sign close",
    "div.newsletter": "subscribe email newsletter weekly",
    "form": "name email message submit password",
    "form label": "name email search",
    "form p": "required fields send",
    "div.comments": "comments reply posted thanks",
    "div.comments div.comment p": "reply said thanks agree great",
    "section.comments p": "reply said thanks agree",
    "ol.comment-list li": "reply ago said",
    "div.comment": "reply ago said",
    "div.share": "share tweet email print",
    "div.social ul li": "share follow like",
    "div.related": "related more read also",
    "div.related-posts ul li": "related more read also",
    "div.pagination": "next previous page",
    "div.toolbar": "print font size",
    "button": "close accept open",
}

#: Those that also turn up inside an article.
WITHIN = [x for x in OTHER if x.startswith(("aside", "div.ad", "div.sp", "div.pr", "div.new", "div.sh", "div.so", "div.re", "div.no", "div.co", "form", "nav", "footer", "header", "section.c"))]


def _block(draw: random.Random, path: list[str], words: str, about: list[str], linked: float) -> tuple:
    own = [draw.choice(words.split()) if draw.random() < 0.4 else draw.choice(about) for _ in range(draw.choice((1, 2, 4, 8, 15, 40)))]
    return path, " ".join(own), linked


def drawn_page(draw: random.Random) -> tuple[list[tuple], list[int]]:
    """One page as blocks (path, text, share of link text) and their labels, 1 for the article."""
    letters = draw.choice(("etaoinshr", "enisratdhu", "eaosrnidl", "eastirnulo"))
    about = ["".join(draw.choices(letters, k=draw.randint(1, 10))) for _ in range(80)]
    shell = draw.choice((["html", "body"], ["html", "body"], ["html", "body", "div"], ["html", "body", "div.wrapper"]))
    blocks, labels = [], []

    def other(outer: list[str], names: list[str]) -> None:
        name = draw.choice(names)
        linked = draw.choice((0.0, 1.0)) if "li" in name or "nav" in name else draw.choice((0.0, 0.0, 0.5))
        for _ in range(draw.randint(1, 6 if "li" in name or "comment" in name else 2)):
            blocks.append(_block(draw, outer + name.split(), OTHER[name], about, linked))
            labels.append(0)

    for _ in range(draw.randint(0, 4)):
        other(shell, list(OTHER))
    if draw.random() < 0.97:
        home = shell + draw.choice(ARTICLE).split()
        if draw.random() < 0.25:  # many pages name their container in their own way, or have none
            home = shell + draw.choice(([], ["div"], ["div", "div"], ["div." + "".join(draw.choices("abcdefghilmnoprstuvw", k=draw.randint(2, 8)))]))
        for i in range(draw.choice((1, 2, 3, 5, 9, 16, 40))):
            part = "h1" if i == 0 and draw.random() < 0.7 else draw.choice(ARTICLE_PARTS)
            blocks.append(_block(draw, home + part.split("."), " ".join(about), about, draw.choice((0.0, 0.0, 0.1, 0.6))))
            labels.append(1)
            if draw.random() < 0.12:
                other(home, WITHIN)
    for _ in range(draw.randint(0, 5)):
        other(shell, list(OTHER))
    return blocks, labels
