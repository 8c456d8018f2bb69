"""Weakly labelled and synthetic training data for the block labeller.

Labels are derived from semantic markup where a page has it, so no manual annotation is needed. Page
text is also reused in synthetic layouts, with and without semantic tags and class names, so that
the network also learns to identify articles from text length, links and neighbouring nodes.
"""

from random import Random

from reelrank.llm.kernels.markup import (
    FEATURE_BITS,
    BLOCK_TAGS,
    BOILERPLATE_MASK,
    BOILERPLATE_KEYWORDS,
    CONTENT_KEYWORDS,
    HEADINGS,
    TextNode,
    extract_text_nodes,
)

LabelledPage = list[tuple[TextNode, bool]]

_HEADING_MASK = sum(FEATURE_BITS[tag] for tag in HEADINGS)
_BODY_TAGS = [
    *["p"] * 14,
    *"div,h2,h3,ul li,ol li,blockquote p,pre,table tr td".split(","),
]
_INLINE_TAGS = ["a", "a", "b", "em", "i", "code", "span", "strong"]
_LINE_TAGS = [
    "",
    "",
    "p",
    "p",
    "span",
    "h1",
    "h2",
    "h3",
    "ul li",
    "small",
    "label",
    "b",
]

# Temporarily marks the text of content nodes during page generation.
_CONTENT_MARKER = "\x01"


def labels_from_markup(leaves: list[TextNode]) -> LabelledPage | None:
    """Label non-boilerplate nodes in the article as content, falling back to the main element.

    A headline in the article's own header counts as content. Returns None if neither an article
    nor a main element with content is found.
    """
    for landmark in (
        FEATURE_BITS["article"],
        FEATURE_BITS["@article"],
        FEATURE_BITS["@main"],
    ):
        labels = [
            bool(node.path & landmark) and not _is_boilerplate(node.path)
            for node in leaves
        ]
        if any(labels):
            return list(zip(leaves, labels))
    return None


def _is_boilerplate(path: int) -> bool:
    is_headline = path & _HEADING_MASK and path & FEATURE_BITS["@article"]
    return bool(
        path & BOILERPLATE_MASK & ~(FEATURE_BITS["@header"] if is_headline else 0)
    )


def _wrap_in_tags(tags: str, html: str) -> str:
    for tag in reversed(tags.split()):
        html = f"<{tag}>{html}</{tag}>"
    return html


class SyntheticPageGenerator(Random):
    """Generates labelled pages with random layouts from a list of words."""

    def __init__(self, seed: int, words: list[str]):
        super().__init__(seed)
        self.words = [word for word in words if word.isalnum()] or ["text"]

    def page(self) -> LabelledPage:
        has_article_markup = self.random() < 0.6
        markup_prob = self.choice([0, 0.5, 1, 1])

        def make_boilerplate(max_blocks: int) -> str:
            # If the article has semantic markup, even unmarked prose outside it is boilerplate.
            markup_flags = [
                self.random() < markup_prob for _ in range(self.randint(0, max_blocks))
            ]
            return "".join(
                self._clutter(has_markup, has_markup or has_article_markup)
                for has_markup in markup_flags
            )

        article = self._box(
            "article" if has_article_markup else None, self._article(has_article_markup)
        )
        main_column = article + make_boilerplate(2)
        if self.random() < 0.6:
            main_column = self._box(
                "main" if self.random() < markup_prob else None, main_column
            )
        body = make_boilerplate(3) + main_column + make_boilerplate(3)
        body = self._box(None, body) if self.random() < 0.3 else body
        return [
            (
                node._replace(text=node.text.replace(_CONTENT_MARKER, "")),
                _CONTENT_MARKER in node.text,
            )
            for node in extract_text_nodes(
                _wrap_in_tags(self.choice(["html body", "html body", ""]), body)
            )
        ]

    def _box(self, role: str | None, html: str) -> str:
        """Wrap ``html`` in a container whose tag or attributes indicate ``role``, if given."""
        if role == "hidden":
            return f"<div hidden>{html}</div>"
        keywords = (BOILERPLATE_KEYWORDS | CONTENT_KEYWORDS).get(role, "").split()
        keyword = self.choice([keywords[0], self.choice(keywords)]) if keywords else ""
        if keyword in BLOCK_TAGS:
            return _wrap_in_tags(keyword, html)
        if not keyword and self.random() < 0.1:
            return _wrap_in_tags("table tr td", html)
        tag = self.choice(["div", "div", "section"])
        noise = "".join(self.choices("qxzjv", k=3))
        return f'<{tag} class="{keyword} {self.choice([noise, ""])}">{html}</{tag}>'

    def _text(self, min_words: int, max_words: int) -> str:
        start = self.randrange(len(self.words))
        n_words = self.randint(min_words, max_words)
        return " ".join(
            self.words[(start + i) % len(self.words)] for i in range(n_words)
        )

    def _article(self, named: bool) -> str:
        tags = self.choice([_BODY_TAGS] * 7 + [["div"]])
        body = ""
        for _ in range(self.choice([0, 1, 1] * named + [2, 3, 5, 8, 12, 30])):
            body += _wrap_in_tags(self.choice(tags), self._paragraph())
            if self.random() < 0.1:
                body += self._clutter(named=True, may_be_prose=True)
            elif self.random() < 0.06:
                keyword = self.choice(list(BOILERPLATE_KEYWORDS.values())).split()[-1]
                attribute = "hidden" if self.random() < 0.25 else f"class={keyword}"
                body += f"<p {attribute}>{self._text(2, 60)}</p>"
        if self.random() < 0.2:
            body = self._box(self.choice(["main", None]), body)
        headline = _wrap_in_tags(
            self.choice(["h1", "h1", "h2"]), _CONTENT_MARKER + self._text(1, 14)
        )
        if named and self.random() < 0.3:
            headline = self._box(
                "header", headline + _wrap_in_tags("p", self._text(1, 8))
            )
        return body if body and self.random() < 0.15 else headline + body

    def _paragraph(self) -> str:
        html = _CONTENT_MARKER + self._text(1, 1 + int(self.lognormvariate(4, 0.8)))
        while self.random() < 0.25:
            html += _wrap_in_tags(
                self.choice(_INLINE_TAGS), _CONTENT_MARKER + self._text(1, 5)
            )
            html += _CONTENT_MARKER + self._text(1, 30)
        return html

    def _clutter(self, named: bool, may_be_prose: bool) -> str:
        builders = [
            self._links,
            self._links,
            self._line,
            self._line,
            self._notice,
            self._entries,
        ]
        html = self.choice(builders + [self._prose] * may_be_prose)()
        if named and self.random() < 0.15:
            html = self._box(self.choice(list(CONTENT_KEYWORDS)), html)
        return self._box(
            self.choice([*BOILERPLATE_KEYWORDS, "hidden"]) if named else None, html
        )

    def _links(self) -> str:
        links = [
            _wrap_in_tags("a", self._text(1, 5)) for _ in range(self.randint(2, 8))
        ]
        list_html = _wrap_in_tags(
            "ul", "".join(_wrap_in_tags("li", link) for link in links)
        )
        title = self.choice(["", "", _wrap_in_tags("h3", self._text(1, 3))])
        return title + self.choice(
            [list_html, list_html, " ".join(links), " | ".join(links)]
        )

    def _line(self) -> str:
        return _wrap_in_tags(self.choice(_LINE_TAGS), self._text(1, 14))

    def _notice(self) -> str:
        action = _wrap_in_tags(self.choice(["a", "button"]), self._text(1, 3))
        return _wrap_in_tags(self.choice(["", "p"]), self._text(5, 30)) + self.choice(
            [action, ""]
        )

    def _entries(self) -> str:
        """Generate comments or teasers: short text blocks with an optional name or link."""
        header_tags = self.choice(["b", "span", "a", "h4", "h3 a", ""])
        body_tags = self.choice(["p", "p", ""])
        entries = (
            (_wrap_in_tags(header_tags, self._text(1, 4)) if header_tags else "")
            + _wrap_in_tags(body_tags, self._text(3, 45))
            for _ in range(self.randint(1, 6))
        )
        title = self.choice(
            ["", _wrap_in_tags(self.choice(["h2", "h3"]), self._text(1, 3))]
        )
        return title + "".join(self._box(None, entry) for entry in entries)

    def _prose(self) -> str:
        return "".join(
            _wrap_in_tags("p", self._text(10, 90)) for _ in range(self.randint(1, 3))
        )
