"""Generate labelled synthetic pages to train the extractor on layouts missing from a crawl.

The text is random. Each section is marked up with a semantic tag, a semantic class name, or neither.
"""

from __future__ import annotations

from collections.abc import Iterator
from random import Random

_NOTICES = (
    "We use cookies.",
    "© All rights reserved.",
    "Advertisement",
    "Subscribe",
    "Privacy",
)


def generate_synthetic_pages(
    num_pages: int, seed: int = 0
) -> Iterator[tuple[str, list[str]]]:
    """Yield ``(html, main_blocks)`` for ``num_pages`` pages. Deterministic for a given ``seed``."""
    rng = Random(seed)
    for _ in range(num_pages):
        generator = _LayoutGenerator(rng)
        yield generator.page(), generator.main_blocks


class _LayoutGenerator:
    def __init__(self, rng: Random) -> None:
        self.main_blocks: list[str] = []
        self._random = rng
        self._clutter = rng.choice((0.05, 0.5, 0.6, 0.7))
        self._styles = rng.choice(
            (["tag"], ["class"], ["bare"], ["tag", "class", "bare"])
        )

    def page(self) -> str:
        if self._chance(0.05):
            return "<body>" * self._chance(0.8) + self._main("p", self._words(1, 12))
        top = self._some(self._header, self._menu, self._notice, self._advert)
        title_outside = self._chance(0.3)
        column = self._title() if title_outside else ""
        count = (
            self._random.randint(2, 3)
            if self._styles == ["tag"] and self._chance(0.2)
            else 1
        )
        for _ in range(count):
            column += self._article(
                titled=count == 1 and not title_outside and self._chance(0.8)
            )
        column += self._some(self._links, self._comments, self._form)
        if title_outside or self._chance(0.4):
            column = self._box("main", "content", self._some(self._menu) + column)
        middle = self._random.sample([column, self._some(self._sidebar)], 2)
        bottom = self._some(self._advert, self._footer, self._notice)
        body = top + "".join(middle) + bottom
        if self._chance(0.1):
            body = f"<table><tr><td>{top}<tr><td>{'<td>'.join(middle)}<tr><td>{bottom}</table>"
        return f"<html><body>{f'<div>{body}</div>' if self._chance(0.4) else body}</body></html>"

    def _title(self) -> str:
        return self._main("h1", self._words(2, 9))

    def _article(self, titled: bool) -> str:
        style = self._random.choice(self._styles)
        paragraph_tag = self._random.choice(("p", "p", "p", "div"))
        title, parts = self._title() if titled else "", []
        for _ in range(self._random.choice((1, 1, 2, 3, 5, 8, 12))):
            parts.append(self._main(paragraph_tag, self._prose()))
            if self._chance(0.3):
                parts.append(self._structure())
            if style == "tag" and self._chance(0.1):
                parts.append(self._sources())
            if style != "bare" and self._chance(0.15):
                build = self._random.choice(
                    (self._advert, self._links, self._form, self._comments)
                )
                parts.append(build(style))
        body = f"<div>{''.join(parts)}</div>" if self._chance(0.25) else "".join(parts)
        if style == "bare" and self._chance(0.3):
            return title + body
        if style == "tag" and title and self._chance(0.2):
            body += f"<section><article><p>{self._prose()}</p></article></section>"
        return self._box("article", "post", title + body, style)

    def _structure(self) -> str:
        """Generate structured article content, such as a heading, list, table or blockquote."""
        *wrapper_tags, tag = self._random.choice(
            "h2,h3,pre,blockquote,blockquote p,section p,div p,ul li,ol li,dl dd,table tr td,"
            "table tbody tr th,figure figcaption".split(",")
        ).split()
        count = self._random.randint(1, 4) if wrapper_tags else 1
        html = "".join(self._main(tag, self._words(1, 12)) for _ in range(count))
        for wrapper_tag in reversed(wrapper_tags):
            html = f"<{wrapper_tag}>{html}</{wrapper_tag}>"
        return html

    def _sources(self) -> str:
        titles = [self._words(1, 5) for _ in range(self._random.randint(1, 4))]
        return (
            f"<ul>{''.join('<li>' + self._main('a', title) for title in titles)}</ul>"
        )

    def _main(self, tag: str, text: str) -> str:
        self.main_blocks.append(text)
        first, space, rest = text.partition(" ")
        return f"<{tag}>{f'<a>{first}</a>{space}{rest}' if self._chance(0.2) else text}</{tag}>"

    def _header(self) -> str:
        site_name = self._words(1, 3)
        tagline = self._words(2, 8)
        logo = self._random.choice(
            ("<a>{}</a>", "<a>{}</a>", "<h1>{}</h1>", "<h1><a>{}</a></h1>")
        )
        return self._box(
            "header", "masthead", f"{logo.format(site_name)}<p>{tagline}</p>"
        )

    def _menu(self) -> str:
        return self._box("nav", "menu", self._link_list(2))

    def _links(self, style: str | None = None) -> str:
        heading = f"<h3>{self._words(1, 3)}</h3>"
        return self._box("aside", "related", heading + self._link_list(9), style)

    def _sidebar(self) -> str:
        return self._box(
            "aside", "sidebar", f"<p>{self._words(3, 25)}.</p>{self._link_list(5)}"
        )

    def _advert(self, style: str | None = None) -> str:
        text = self._words(3, 20)
        return self._box(
            "aside", "ad", self._random.choice((f"{text}.", f"<a>{text}</a>")), style
        )

    def _notice(self) -> str:
        phrase = self._random.choice(_NOTICES)
        return self._box("dialog", "notice", f"{phrase} {self._words(1, 20)}.")

    def _form(self, style: str | None = None) -> str:
        fields = (
            f"<p>{self._words(2, 12)}</p><input><button>{self._words(1, 2)}</button>"
        )
        return self._box("form", "signup", fields, style)

    def _comments(self, style: str | None = None) -> str:
        tag = self._random.choice(("div", "div", "li", "article"))
        author = self._random.choice(("<div><a>{}</a></div>", "<b>{}</b>", ""))
        replies = "".join(
            f"<{tag}>{author.format(self._words(1, 2))}<p>{self._words(3, 30)}.</p></{tag}>"
            for _ in range(self._random.randint(1 + (tag == "article"), 3))
        )
        return self._box(
            "aside", "comments", f"<h2>{self._words(1, 2)}</h2>{replies}", style
        )

    def _footer(self) -> str:
        legal = (
            "<p>" * self._chance(0.5)
            + f"{self._random.choice(_NOTICES)} {self._words(1, 15)} "
        )
        return self._box(
            "footer", "footer", legal + self._some(lambda: self._link_list(2))
        )

    def _link_list(self, max_words: int) -> str:
        links = [
            f"<a>{self._words(1, max_words)}</a>"
            for _ in range(self._random.randint(2, 5))
        ]
        list_items = "".join(f"<li>{link}</li>" for link in links)
        return f"<ul>{list_items}</ul>" if self._chance(0.7) else " | ".join(links)

    def _box(
        self, tag: str, class_name: str, html: str, style: str | None = None
    ) -> str:
        style = style or self._random.choice(self._styles)
        if style == "tag":
            return f"<{tag}>{html}</{tag}>"
        return f'<div class="{class_name if style == "class" else "box"}">{html}</div>'

    def _some(self, *builders) -> str:
        return "".join(build() for build in builders if self._chance(self._clutter))

    def _prose(self) -> str:
        return self._words(
            1, self._random.choice((4, 25, 50, 70))
        ) + "." * self._chance(0.9)

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._random.randint(min_words, max_words)
        return " ".join(self._random.randbytes(3).hex() for _ in range(count))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
