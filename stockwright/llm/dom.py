"""A lenient, single-pass HTML parser that builds the DOM nodes used for content extraction.

Block elements become nodes. An inline element becomes a node only if its tag or attributes suggest
boilerplate; otherwise its text belongs to the enclosing node.
"""

import re
from collections import defaultdict
from html import unescape

# Node categories derived from tags and attributes; each is one bit in the node's flags.
TAG_GROUPS = {
    "article_tag": "article",
    "main_tag": "main",
    "title_tag": "h1",
    "heading_tag": "h2 h3 h4 h5 h6 hgroup",
    "prose_tag": "p pre blockquote figure figcaption details summary address",
    "list_tag": "ul ol li dl dt dd",
    "table_tag": "table caption thead tbody tfoot tr td th",
    "box_tag": "div section center fieldset legend",
    "page_tag": "html body",
    "furniture_tag": "nav menu header footer aside dialog search button label",
    "form_tag": "form",
}
ATTRIBUTE_TOKENS = {
    "content_token": "article articlebody body content entry main post prose story text",
    "furniture_token": """ad ads adsbygoogle advert advertisement advertising adverts alert banner
        breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
        copyright dialog disclaimer discussion disqus foot footer gdpr head header legal login masthead
        menu modal nav navbar navigation newsletter notice notification pager pagination paywall popup
        promo promotion rail recommended related replies reply respond responses search share sharing
        side sidebar signup skip social sponsor sponsored subscribe tags teaser toolbar topbar trending
        widget widgets""",
}
NODE_FLAGS = {
    name: 1 << bit
    for bit, name in enumerate([*TAG_GROUPS, *ATTRIBUTE_TOKENS, "hidden", "inline"])
}
BOILERPLATE_MASK = (
    NODE_FLAGS["furniture_tag"]
    | NODE_FLAGS["form_tag"]
    | NODE_FLAGS["furniture_token"]
    | NODE_FLAGS["hidden"]
)

_TAG_FLAGS = {
    tag: NODE_FLAGS[group] for group, tags in TAG_GROUPS.items() for tag in tags.split()
}
_TOKEN_FLAGS = {
    token: NODE_FLAGS[group]
    for group, tokens in ATTRIBUTE_TOKENS.items()
    for token in tokens.split()
}
_BLOCK_TAGS = _TAG_FLAGS.keys() - {"button", "label"}
_VOID_TAGS = set(
    "area base br col embed head hr img input link meta param source track wbr".split()
)
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noscript script select style svg template textarea title".split()
}
# Start tag -> (open elements it implicitly closes, containers that limit the scope of that rule).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
}
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (/?) ([a-zA-Z][^\s/>]*) ((?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )*) >?  # a tag
      | !--.*?(?:-->|\Z)                                                          # a comment
      | [!?/][^>]*>?                                                              # a declaration
    )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def _parse_attribute_flags(attributes: str) -> int:
    flags = 0
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            for token in _TOKEN_PATTERN.findall(value):
                flags |= _TOKEN_FLAGS.get(token.lower(), 0)
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "").lower()
        ):
            flags |= NODE_FLAGS["hidden"]
    return flags


class DomForest:
    """DOM nodes of multiple pages, stored in document order so each subtree is a contiguous range."""

    def __init__(self, pages: list[str | None]):
        self.roots = []
        self.parent = []
        self.end = []
        self.traits = []
        self.own_chars, self.link_chars = [], []
        self.runs = (
            []
        )  # Per-page (node, text) pairs in reading order; node -1 marks a block boundary
        for html in pages:
            self._read(html or "")

    def _read(self, html: str) -> None:
        self._open, self._depths = [], defaultdict(lambda: [0])
        self.roots.append(len(self.parent))
        self.runs.append([])
        self._push("", NODE_FLAGS["page_tag"])
        pos = 0
        while match := _MARKUP_PATTERN.search(html, pos):
            if match.start() > pos:
                self._text(html[pos : match.start()])
            pos = match.end()
            is_end_tag, tag, attributes = match.groups("")
            tag = tag.lower()
            if tag in _BLOCK_TAGS or tag in ("br", "hr"):
                self.runs[-1].append((-1, " "))
            if is_end_tag:
                self._end_tag(tag)
            elif tag in _SKIPPED_TAG_END_PATTERNS:
                pos = (
                    pos
                    if attributes.endswith("/")
                    else _SKIPPED_TAG_END_PATTERNS[tag].search(html, pos).end()
                )
            elif tag and tag not in _VOID_TAGS:
                self._start_tag(tag, attributes)
        self._text(html[pos:])
        self._close_from(0)

    def _text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERSIZED_CHAR_REF_PATTERN.sub(r"&#\1", text))
        node = self._open[-1][1]
        n_chars = len(text.strip())
        self.runs[-1].append((node, text))
        self.own_chars[node] += n_chars
        if self._depths["a"][-1]:
            self.link_chars[node] += n_chars

    def _start_tag(self, tag: str, attributes: str) -> None:
        flags = _TAG_FLAGS.get(tag, 0)
        if attributes and flags != NODE_FLAGS["page_tag"]:
            flags |= _parse_attribute_flags(attributes)
        if tag not in _BLOCK_TAGS:
            self._push(tag, flags | NODE_FLAGS["inline"])
            return
        if depth := self._depths["p"][-1]:
            self._close_from(depth)
        if tag in _IMPLIED_END_TAGS:
            depth, scope_depth = (
                max(self._depths[t][-1] for t in tags)
                for tags in _IMPLIED_END_TAGS[tag]
            )
            if depth > scope_depth:
                self._close_from(depth)
        self._push(tag, flags)

    def _end_tag(self, tag: str) -> None:
        """Close the matching open element, if any. An inline end tag never closes a block."""
        depth = self._depths[tag][-1]
        if depth and (tag in _BLOCK_TAGS or depth > self._open[-1][2]):
            self._close_from(depth)

    def _push(self, tag: str, flags: int) -> None:
        """Push (tag, node that owns its text, nearest block depth) onto the open-element stack."""
        _, node, block_depth = self._open[-1] if self._open else ("", -1, 0)
        is_inline = flags & NODE_FLAGS["inline"]
        if not is_inline or flags & BOILERPLATE_MASK:
            self.parent.append(node)
            node = len(self.end)
            self.traits.append(flags)
            for column in (self.end, self.own_chars, self.link_chars):
                column.append(0)
        self._depths[tag].append(len(self._open))
        self._open.append((tag, node, block_depth if is_inline else len(self._open)))

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, node, _ = self._open.pop()
            self._depths[tag].pop()
            self.end[node] = len(self.end)
