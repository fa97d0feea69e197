"""Generate training data for main-content extraction without manual labeling.

Pages with exactly one article element are labeled from their markup. To generalize to other pages,
the model also trains on synthetic pages: random layouts of each sampled page's blocks, in which every
block's label is known. The features depend only on text length, so each block is filled with a
repeated character that encodes its label.
"""

from random import Random

import numpy as np

from stockwright.llm.dom import (
    ATTRIBUTE_TOKENS,
    BOILERPLATE_MASK,
    NODE_FLAGS,
    DomForest,
)
from stockwright.llm.dom_features import BOILERPLATE, CONTENT, WRAPPER, NodeArrays

_MAIN, _OTHER = "m", "o"


def _render_element(tag: str, inner_html: str, attributes: str = "") -> str:
    return f"<{tag} {attributes}>{inner_html}</{tag}>"


class SyntheticLayout:
    """Random HTML page generator that samples block lengths from ``lengths``."""

    def __init__(self, lengths: list[int], seed: int):
        self.random = Random(seed)
        self.lengths = lengths or [80]

    def _some(self, render, min_count: int, max_count: int) -> str:
        return "".join(
            render() for _ in range(self.random.randint(min_count, max_count))
        )

    def _class(self, token_group: str) -> str:
        return f"class={self.random.choice(ATTRIBUTE_TOKENS[token_group].split())}"

    def _phrase(self, fill_char: str) -> str:
        return fill_char * self.random.randint(1, 60)

    def _prose(self, fill_char: str) -> str:
        text = fill_char * self.random.choice(self.lengths)
        link = _render_element("a", self._phrase(fill_char))
        return self.random.choices(
            [text, text + link, self._phrase(fill_char), link], [12, 4, 3, 1]
        )[0]

    def _block(self, fill_char: str) -> str:
        def render_items(tag: str) -> str:
            return self._some(
                lambda: _render_element(tag, self._prose(fill_char)), 1, 4
            )

        renderers = [
            lambda: _render_element("p", self._prose(fill_char)),
            lambda: _render_element("h2", self._phrase(fill_char)),
            lambda: _render_element("ul", render_items("li")),
            lambda: _render_element(
                "table",
                self._some(lambda: _render_element("tr", render_items("td")), 1, 2),
            ),
            lambda: _render_element(
                self.random.choice(["blockquote", "section", "div"]), render_items("p")
            ),
            lambda: _render_element(
                "div", render_items("p"), self._class("content_token")
            ),
            lambda: _render_element("div", self._prose(fill_char)),
            lambda: self._prose(fill_char) + "<br>",
        ]
        return self.random.choices(renderers, [12, 2, 1, 1, 2, 1, 1, 1])[0]()

    def _plain_furniture(self) -> str:
        link = _render_element("a", _OTHER * self.random.randint(3, 25))
        menus = [
            _render_element(
                "ul", _render_element("li", link) * self.random.randint(2, 8)
            ),
            f"{link} | " * 4,
        ]
        return self.random.choice(
            [*menus, self._phrase(_OTHER), _render_element("p", self._phrase(_OTHER))]
        )

    def _rich_furniture(self) -> str:
        def render_post() -> str:
            attributes = self.random.choice(
                ["", self._class("furniture_token"), self._class("content_token")]
            )
            blocks = self._some(lambda: self._block(_OTHER), 1, 3)
            return _render_element(
                self.random.choice(["div", "div", "article"]), blocks, attributes
            )

        renderers = [
            self._plain_furniture,
            lambda: self._some(lambda: self._block(_OTHER), 1, 5),
            lambda: self._some(render_post, 1, 4),
            lambda: _render_element("h1", self._phrase(_OTHER))
            + self._plain_furniture(),
        ]
        return self.random.choices(renderers, [6, 2, 2, 1])[0]()

    def _marked_furniture(self) -> str:
        if self.random.random() < 0.45:
            return _render_element(
                self.random.choice(["nav", "aside", "footer", "form"]),
                self._rich_furniture(),
            )
        attribute_options = [
            self._class("furniture_token"),
            f"id=post {self._class('furniture_token')}",
            "hidden",
        ]
        attributes = self.random.choices(attribute_options, [8, 2, 1])[0]
        tags = ["div", "article", "ul", "p", "span", "button"]
        tag = self.random.choices(tags, [12, 1, 1, 2, 1, 1])[0]
        if tag in ("div", "ul"):
            return _render_element(tag, self._rich_furniture(), attributes)
        inner_html = self._block(_OTHER) if tag == "article" else self._prose(_OTHER)
        return _render_element(tag, inner_html, attributes * (tag != "button"))

    def _beside(self, unmarked_renderers: list) -> str:
        """Render boilerplate next to the article; ``unmarked_renderers`` produce blocks with no markup hints."""

        def render_sibling() -> str:
            if unmarked_renderers and self.random.random() < 0.45:
                return _render_element("div", self.random.choice(unmarked_renderers)())
            return self._marked_furniture()

        return self._some(render_sibling, 0, 2)

    def page(self) -> str:
        layout_type = self.random.choices(
            ["article", "main", "named", "plain", "bare"], [6, 2, 4, 4, 2]
        )[0]
        blocks = [
            self._block(_MAIN)
            for _ in range(self.random.choice([1, 1, 2, 3, 5, 8, 12]))
        ]
        if layout_type == "plain":
            blocks += [
                _render_element("p", _MAIN * self.random.randint(70, 400))
                for _ in range(2)
            ]
        blocks += [
            self._marked_furniture() for _ in range(self.random.choice([0, 0, 1, 2]))
        ]
        self.random.shuffle(blocks)
        has_title = self.random.random() < 0.7
        html = _render_element("h1", self._phrase(_MAIN)) * has_title + "".join(blocks)

        unmarked_renderers = [self._plain_furniture] * (layout_type != "bare")
        if layout_type in ("article", "main"):
            attribute_options = [
                "",
                self._class("content_token"),
                self._class("furniture_token") * has_title,
            ]
            html = _render_element(
                layout_type, html, self.random.choices(attribute_options, [6, 3, 1])[0]
            )
            unmarked_renderers.append(
                lambda: self._some(
                    lambda: _render_element("p", self._prose(_OTHER)), 1, 4
                )
            )
        elif layout_type != "bare":
            attrs = self._class("content_token") * (layout_type == "named")
            html = _render_element(
                self.random.choice(["div", "div", "section", "td"]), html, attrs
            )
        wrappers = [("div", "")] * 4
        if layout_type == "article":
            wrappers += [("main", ""), ("div", self._class("content_token"))]
        if has_title and layout_type in ("article", "main", "named"):
            wrappers += [
                self.random.choice(
                    [("form", ""), ("div", self._class("furniture_token"))]
                )
            ]
        for tag, attrs in self.random.sample(
            wrappers, self.random.choice([0, 0, 1, 1, 2, 3])
        ):
            html = _render_element(
                tag,
                self._beside(unmarked_renderers)
                + html
                + self._beside(unmarked_renderers),
                attrs,
            )
        html = (
            self._beside(unmarked_renderers) + html + self._beside(unmarked_renderers)
        )
        if self.random.random() < 0.03:
            html = self._some(self._marked_furniture, 1, 4)
        return (
            html
            if self.random.random() < 0.15
            else _render_element("html", _render_element("body", html))
        )


def label_synthetic_nodes(forest: DomForest, nodes: NodeArrays) -> np.ndarray:
    """Label the nodes of pages generated by :class:`SyntheticLayout`.

    A node is a wrapper if its descendants contain all the main text and it contains none directly.
    """
    has_direct_main_text = np.zeros(len(nodes.end), bool)
    has_direct_main_text[
        [node for runs in forest.runs for node, text in runs if _MAIN in text]
    ] = True
    main_counts = nodes.below(has_direct_main_text)
    has_all_main_text = (main_counts == main_counts[nodes.root]) & (main_counts > 0)
    is_wrapper = (
        has_all_main_text & (nodes.below(has_all_main_text) > 1) & ~has_direct_main_text
    )
    return np.select([main_counts == 0, is_wrapper], [BOILERPLATE, WRAPPER], CONTENT)


def label_nodes_by_landmark(nodes: NodeArrays) -> np.ndarray | None:
    """Label the nodes of a real page based on its article element.

    Return None unless the page has exactly one article element outside boilerplate.
    """
    outside_boilerplate = nodes.above(nodes.has(BOILERPLATE_MASK)) == 0
    is_article = nodes.has(NODE_FLAGS["article_tag"]) & outside_boilerplate
    if np.count_nonzero(is_article) != 1:
        return None
    conditions = [
        (nodes.above(is_article) > 0) & outside_boilerplate,
        nodes.below(is_article) > 0,
    ]
    return np.select(conditions, [CONTENT, WRAPPER], BOILERPLATE)
