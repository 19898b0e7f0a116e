"""Generate synthetic training data for the default model: common page layouts filled with random words.

The model uses only structural features, so synthetic pages can replace hand-labelled ones. Layouts range from
semantic HTML through named ``div`` elements to markup with no hints. As on real pages, some names are misleading:
articles have category classes, and sections and headings have topic ids.
"""

from collections.abc import Callable, Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gatetally.llm.main_text.dom import HINT_WORDS, LAYOUT_WORDS, QUALIFIERS
from gatetally.shipping import ship_package

_SEMANTIC_TAGS = {
    "content": "article",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
}
_PERIPHERAL_ROLES = [role for role in HINT_WORDS if role != "content"]


def generate_example_layouts(
    spark: SparkSession, num_pages: int, first_seed: int = 0
) -> DataFrame:
    """Generate ``num_pages`` rows of ``(html, main_text)`` from consecutive seeds starting at ``first_seed``."""
    ship_package(spark)

    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [_LayoutGenerator(seed).page() for seed in batch["id"].to_pylist()]
            )

    return spark.range(first_seed, first_seed + num_pages).mapInArrow(
        generate_pages, "html string, main_text string"
    )


class _LayoutGenerator:
    def __init__(self, seed: int) -> None:
        self._random = Random(seed)
        self._semantic, self._named = self._random.choice(
            [(1, 0), (1, 1), (0.6, 0.6), (0, 1), (0, 0.8), (0, 0)]
        )
        self._longest_paragraph = self._random.choice([4, 25, 80, 80, 250, 1500])
        self._main_blocks: list[str] = []

    def page(self) -> dict[str, str]:
        body = self._article() if self._chance(0.08) else self._framed_article()
        return {
            "html": _render_tag("body", body),
            "main_text": "\n\n".join(self._main_blocks),
        }

    def _framed_article(self) -> str:
        centre = self._some(0.15, self._menu, self._advert, self._notice) + self._some(
            0.95, self._article
        )
        centre += self._some(
            0.25, self._advert, self._sidebar, self._comments, self._form
        )
        if self._chance(0.5):
            centre = (
                _render_tag("main", centre)
                if self._chance(self._semantic)
                else self._box("content", centre, "div")
            )
        columns = [
            self._some(0.2, self._sidebar, self._menu),
            centre,
            self._some(0.3, self._sidebar, self._advert),
        ]
        if not self._semantic and self._chance(0.2):
            middle = _render_tag(
                "table",
                _render_tag(
                    "tr", "".join(_render_tag("td", column) for column in columns)
                ),
            )
        else:
            middle = self._nested("".join(columns))
        top = self._some(0.7, self._header, self._menu) + self._some(
            0.3, self._notice, self._advert
        )
        bottom = self._some(0.15, self._advert, self._form) + self._some(
            0.9, self._footer
        )
        body = self._nested(top + middle + bottom + self._some(0.15, self._notice))
        if self._main_blocks and self._chance(0.1):
            body = (
                _render_tag("form", body + "<input>")
                if self._chance(0.4)
                else _render_tag("div", body, "page with-sidebar")
            )
        return body

    def _article(self) -> str:
        if self._chance(0.08):
            return self._contained(
                self._main(self._random.choice(["p", "span"]), self._longest_paragraph)
                + "<hr>"
            )
        header = self._some(
            0.85, lambda: self._main(self._random.choice(["h1", "h1", "h1", "h2"]), 14)
        )
        if header and self._chance(0.25):
            header = self._box(
                "header", header + self._some(0.4, lambda: self._main("p", 8))
            )
        build_section = self._boxed_section if self._chance(0.35) else self._section
        sections = "".join(
            build_section() for _ in range(self._random.choice([1, 1, 1, 2, 4]))
        )
        body = self._box("content", sections, "div") if self._chance(0.3) else sections
        if self._semantic and self._chance(0.12):
            return _render_tag(
                "article",
                header
                + body
                + self._main("p", self._longest_paragraph)
                + self._replies(),
            )
        return self._contained(
            header + body + self._inserts(0.12, self._footer, self._comments)
        )

    def _contained(self, article: str) -> str:
        if self._named and self._chance(0.2):
            classes = self._several(
                3, lambda: f" {self._random.choice(QUALIFIERS)}-{self._hint()}"
            )
            return _render_tag(
                "article" if self._chance(self._semantic) else "div",
                article,
                f"post{classes}",
            )
        return self._box("content", article) if self._chance(0.85) else f"<hr>{article}"

    def _boxed_section(self) -> str:
        intro = self._some(0.3, self._section)
        inner_html = self._some(0.8, lambda: self._main("h2", 5)) + self._section()
        return intro + _render_tag(
            "section" if self._semantic else "div",
            inner_html,
            anchor=self._topic(0.6 * self._semantic),
        )

    def _section(self) -> str:
        paragraph_tag = self._random.choice(["p"] * 8 + ["div"])
        builder_weights = {
            lambda: self._main(paragraph_tag, self._longest_paragraph): 24,
            lambda: self._main(self._random.choice(["h2", "h3"]), 8): 2,
            lambda: self._main(self._random.choice(["blockquote", "pre", "span"]), 40)
            + "<hr>": 2,
            lambda: _render_tag("blockquote", self._main("p", 40)): 1,
            lambda: _render_tag("figure", "<img>" + self._main("figcaption", 12)): 1,
            lambda: _render_tag(
                "ul", self._several(6, lambda: self._main("li", 15))
            ): 2,
            lambda: _render_tag(
                "table",
                self._several(
                    4,
                    lambda: _render_tag(
                        "tr", self._main("td", 4) + self._main("td", 4)
                    ),
                ),
            ): 1,
        }
        builders = self._random.choices(
            list(builder_weights), list(builder_weights.values()), k=self._up_to(24)
        )
        boilerplate_builders = (
            self._advert,
            self._sidebar,
            self._notice,
            self._form,
            self._menu,
        )
        return "".join(
            builder() + self._inserts(0.02, *boilerplate_builders)
            for builder in builders
        )

    def _main(self, tag: str, max_words: int) -> str:
        words = self._words(max_words).split()
        self._main_blocks.append(" ".join(words))
        if self._chance(0.2):
            index = self._random.randrange(len(words))
            words[index : index + 3] = [
                _render_tag("a", " ".join(words[index : index + 3]))
            ]
        if self._chance(0.03):
            index = self._random.randrange(len(words))
            role = self._random.choice(_PERIPHERAL_ROLES)
            if role == "advert":
                words.insert(
                    index + self._chance(0.5), self._inline(role, self._words(8))
                )
            else:
                words[index] = _render_tag(
                    self._random.choice(["a", "span"]), words[index], self._hint(role)
                )
        return _render_tag(
            tag,
            " ".join(words),
            anchor=self._topic(0.3 if tag.startswith("h") else 0.02 * (tag == "p")),
        )

    def _inserts(self, probability: float, *builders: Callable[[], str]) -> str:
        """Generate in-article boilerplate, which can be identified only by its markup."""
        original_named, self._named = self._named, None
        boilerplate = self._some(probability, *builders)
        self._named = original_named
        return boilerplate

    def _menu(self) -> str:
        return self._box("menu", self._links(2))

    def _header(self) -> str:
        site_name = self._link(3) if self._chance(0.5) else self._words(4)
        title = _render_tag(self._random.choice(["div", "h1", "h2", "span"]), site_name)
        return self._box(
            "header",
            title + self._some(0.4, lambda: self._line(12), self._menu, self._form),
        )

    def _footer(self) -> str:
        return self._box(
            "footer",
            self._some(0.4, lambda: self._links(2))
            + self._several(2, lambda: self._line(40)),
        )

    def _sidebar(self) -> str:
        def build_teaser() -> str:
            return self._box(
                "content", _render_tag("h3", self._link(8)) + self._line(30)
            )

        builders = [
            lambda: self._links(8),
            lambda: self._several(4, build_teaser),
            lambda: self._line(90),
        ]
        heading = self._some(0.6, lambda: _render_tag("h3", self._words(3)))
        return self._box(
            "sidebar",
            heading + self._several(3, lambda: self._random.choice(builders)()),
        )

    def _notice(self) -> str:
        if self._chance(0.2):
            return self._inline("notice", self._line(30)) + "<hr>"
        return self._box(
            "notice",
            self._line(50)
            + self._some(0.5, lambda: self._link(2), lambda: "<button></button>"),
        )

    def _advert(self) -> str:
        if self._chance(0.25):
            return self._inline("advert", self._line(20)) + "<hr>"
        return self._box(
            "advert", self._link(12) if self._chance(0.3) else self._line(50)
        )

    def _form(self) -> str:
        fields = self._several(
            3, lambda: self._nested(_render_tag("label", self._words(4)) + "<input>")
        )
        return _render_tag("form", self._some(0.5, lambda: self._line(25)) + fields)

    def _comments(self) -> str:
        def build_comment() -> str:
            author = self._some(
                0.7, lambda: _render_tag("div", f"{self._link(2)} {self._words(3)}")
            )
            text = self._several(2, lambda: self._line(150))
            text = self._box("content", text) if self._chance(0.3) else text
            return (
                self._box("comments", author + text)
                if self._chance(0.6)
                else _render_tag("div", author + text)
            )

        return self._box(
            "comments",
            self._some(0.6, lambda: _render_tag("h3", self._words(2)))
            + self._several(8, build_comment),
        )

    def _replies(self) -> str:
        """Generate comments that can be identified only as ``article`` elements nested in the main article."""

        def build_reply() -> str:
            author = self._some(
                0.5,
                lambda: _render_tag(
                    self._random.choice(["footer", "h4", "p"]), self._words(3)
                ),
            )
            return _render_tag(
                "article", author + self._several(2, lambda: self._line(150))
            )

        replies = self._several(8, build_reply)
        return (
            _render_tag("section", _render_tag("h2", self._words(2)) + replies)
            if self._chance(0.5)
            else replies
        )

    def _inline(self, role: str, inner_html: str) -> str:
        if self._chance(0.3):
            return _render_tag(
                f"{self._hint(role)}-{self._random.choice(LAYOUT_WORDS)}", inner_html
            )
        return _render_tag(
            self._random.choice(["a", "ins", "span"]), inner_html, self._hint(role)
        )

    def _hint(self, role: str | None = None) -> str:
        return self._random.choice(
            HINT_WORDS[role or self._random.choice(_PERIPHERAL_ROLES)].split()
        )

    def _topic(self, probability: float) -> str:
        """With the given probability, return a topic id containing a misleading hint word; otherwise an empty string."""
        return (
            self._random.choice(["{}", "{}-other", "other-{}"]).format(self._hint())
            if self._chance(probability)
            else ""
        )

    def _box(self, role: str, inner_html: str, tag: str | None = None) -> str:
        """Render a container for ``role`` in this page's markup style. If ``_named`` is None, always include a hint."""
        if not tag and role in _SEMANTIC_TAGS and self._chance(self._semantic):
            tag = _SEMANTIC_TAGS[role]
            is_named = self._chance(self._named or 0)
        else:
            tag = "div"
            is_named = self._named is None or self._chance(
                max(self._named, self._semantic)
            )
        hint = self._hint(role) if is_named else ""
        if role != "content" and self._named and self._chance(0.15):
            return _render_tag(tag, self._nested(inner_html), anchor=hint)
        return _render_tag(tag, self._nested(inner_html), hint)

    def _nested(self, inner_html: str) -> str:
        return (
            self._nested(_render_tag("div", inner_html))
            if self._chance(0.25)
            else inner_html
        )

    def _links(self, max_words: int) -> str:
        if self._chance(0.3):
            return _render_tag(
                "div",
                " | ".join(self._link(max_words) for _ in range(1 + self._up_to(7))),
            )
        return _render_tag(
            "ul", self._several(10, lambda: _render_tag("li", self._link(max_words)))
        )

    def _link(self, max_words: int) -> str:
        return _render_tag("a", self._words(max_words))

    def _line(self, max_words: int) -> str:
        return _render_tag(self._random.choice(["p", "span"]), self._words(max_words))

    def _words(self, max_words: int) -> str:
        return " ".join(
            f"{self._random.getrandbits(24):x}" for _ in range(self._up_to(max_words))
        )

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self._chance(probability))

    def _several(self, max_count: int, builder: Callable[[], str]) -> str:
        return "".join(builder() for _ in range(self._up_to(max_count)))

    def _up_to(self, max_value: int) -> int:
        """Return a random integer from 1 to ``max_value``, skewed towards small values."""
        return int((max_value + 1) ** self._random.random() ** 0.7)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability


def _render_tag(tag: str, inner_html: str, classes: str = "", anchor: str = "") -> str:
    attributes = "".join(
        f' {key}="{value}"'
        for key, value in (("class", classes), ("id", anchor))
        if value
    )
    return f"<{tag}{attributes}>{inner_html}</{tag}>"
