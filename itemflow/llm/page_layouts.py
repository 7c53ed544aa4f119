"""Labelled web pages for fitting the text extractor, composed by chance from common layouts.

The words are made up. Elements that hold the article's own text carry the
attribute ``data-main``, which the extractor reads as the label and nowhere else.
"""

from __future__ import annotations

import random

_CONTENT = ["article", "main", "section", 'div class="content"', 'div id="content"', 'div class="post-body"', 'div class="entry-content"',
            'div class="article-text"', 'div id="main"', 'div class="story"', "div", "td"]
_MENU = ["nav", 'nav class="menu"', 'div class="nav"', 'div id="menu"', 'ul class="navigation"', 'div class="breadcrumbs"', 'div role="navigation"', "div"]
_NOTICE = ['div class="ad"', 'div class="ads banner"', 'div class="advert"', 'div class="sponsored"', 'div id="cookie-notice"', 'div class="notice"',
           'div class="promo"', 'div class="share social"', 'aside class="ad"', 'div class="popup newsletter"']
_SIDE = ["aside", 'div class="sidebar"', 'div id="sidebar"', 'div class="related"', 'div class="widget"', 'section class="recommended"']
_TOP = ["header", 'div class="header"', 'div id="top"', 'header class="site-header"']
_BOTTOM = ["footer", 'div class="footer"', 'div id="footer"', 'footer class="site-footer"', 'div class="copyright"']
_REPLIES = ['section class="comments"', 'div id="comments"', 'div class="comment-list"', 'div id="disqus_thread"', 'ol class="comments replies"']


class _Composer:
    def __init__(self, seed: int):
        r = self.r = random.Random(seed)
        self.known = ["".join(r.choices("aeiounrstlmdkgbp", k=r.randint(1, 9))) + r.choices(["", ",", "."], [12, 1, 1])[0] for _ in range(5000)]

    def words(self, least: int, most: int) -> str:
        return " ".join(self.r.choices(self.known, k=self.r.randint(least, most))).capitalize() + self.r.choice([".", ".", ""])

    def element(self, opening: str, inner: str, main: bool = False) -> str:
        return f"<{opening}{' data-main' if main else ''}>{inner}</{opening.split()[0]}>"

    def links(self) -> str:
        many = [f'<a href="/{i}">{self.words(1, 3)}</a>' for i in range(self.r.randint(2, 9))]
        return self.r.choice([" | ".join(many), "<ul>" + "".join(f"<li>{a}</li>" for a in many) + "</ul>", "".join(f"<p>{a}</p>" for a in many)])

    def aside(self) -> str:
        """Something that is not the article: a menu, notice, side box or form."""
        r = self.r
        kind = r.randrange(5)
        if kind == 0:
            return self.element(r.choice(_MENU), self.links())
        if kind == 1:
            return self.element(r.choice(_NOTICE), r.choice([self.words(2, 30), f"<p>{self.words(2, 30)}</p>", self.links()]))
        if kind == 2:
            return self.element(r.choice(_SIDE), f"<h3>{self.words(1, 4)}</h3>" + r.choice([self.links(), f"<p>{self.words(5, 40)}</p>"]))
        if kind == 3:
            return self.element("form", f"<label>{self.words(1, 4)}</label><input name=q><p>{self.words(2, 15)}</p>")
        return self.element(r.choice(_TOP), self.words(1, 12) + r.choice(["", self.links()]))

    def article(self) -> str:
        r = self.r
        plain = r.choice(["p", "p", "p", "p", "div"])
        out = [self.element(r.choice(["h1", "h2"]), self.words(2, 14), True)] if r.random() < 0.8 else []
        for _ in range(r.choice([1, 2, 4, 8, 15])):
            kind = r.random()
            if kind < 0.8:
                text = self.words(1, r.choice([4, 40, 150]))
                if r.random() < 0.2:
                    text += f' <a href="/x">{self.words(1, 4)}</a> {self.words(1, 9)}'
                out.append(self.element(plain, text, True))
            elif kind < 0.85:
                out.append(self.element(r.choice(["h2", "h3"]), self.words(1, 6), True))
            elif kind < 0.9:
                out.append("<ul>" + "".join(self.element("li", self.words(2, 20), True) for _ in range(r.randint(1, 5))) + "</ul>")
            elif kind < 0.93:
                out.append(self.element("blockquote", self.words(5, 50), True))
            elif kind < 0.95:
                out.append("<table><tr>" + "".join(self.element("td", self.words(1, 4), True) for _ in range(4)) + "</tr></table>")
            else:
                out.append(self.aside())
        return "".join(out)

    def page(self) -> str:
        r = self.r
        around = lambda most: "".join(self.aside() for _ in range(r.randint(0, most)))
        body = self.element(r.choice(_CONTENT), self.article())
        if r.random() < 0.3:
            replies = "".join(f"<{t}>{self.words(3, 60)}</{t}>" for t in r.choices(["p", "div", "li"], k=r.randint(1, 6)))
            comments = self.element(r.choice(_REPLIES), f"<h3>{self.words(1, 3)}</h3>{replies}")
            body = body[: body.rindex("</")] + comments + body[body.rindex("</") :] if r.random() < 0.3 else body + comments
        middle = around(3) + body + around(2)
        if r.random() < 0.4:
            middle = self.element(r.choice(["div", 'div class="wrapper"', 'div id="page"', 'div class="container"', "main"]), middle)
        end = self.element(r.choice(_BOTTOM), "&copy; " + self.words(1, 20) + r.choice(["", self.links()])) if r.random() < 0.9 else ""
        return f"<html><body>{middle}{end}</body></html>"


def training_pages(n: int, seed: int = 1) -> list[str]:
    composer = _Composer(seed)
    return [composer.page() for _ in range(n)]
