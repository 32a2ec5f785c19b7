"""Word and tag features of an HTML page, used as inputs to the content extraction model."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

from actigrid.llm.html_blocks import Element, parse_blocks

_HEADING_RANKS = {f"h{rank}": min(rank, 2) for rank in range(1, 7)}
_NO_HEADING_RANK = 3
_TABLE_TAGS = frozenset("table thead tbody tfoot tr th".split())
# Minimum word count for an element with a heading to be more than just a title and a byline.
_MIN_ARTICLE_WORDS = 40


@dataclass(slots=True)
class _ElementFeatures:
    """An element's content statistics, its own features and those inherited from its ancestors.

    An element containing a heading and enough plain text has ``shape`` "h1" or "h2". ``is_core``
    is true if none of its descendants has the same shape.
    """

    words: int = 0
    direct_words: int = 0
    heading: int = _NO_HEADING_RANK
    inner_heading: int = _NO_HEADING_RANK
    shape: str = "part"
    is_core: bool = False
    cores: frozenset[str] = frozenset()
    below_core: int = 9
    n_articles: int = 0
    own: tuple[str, ...] = ()
    handed_down: frozenset[str] = frozenset()


class Page:
    """A page parsed into ``blocks``. Inherited features are filtered by ``is_known`` to cap size."""

    def __init__(self, html: str, is_known: Callable[[str], bool] = bool):
        elements, self.blocks = parse_blocks(html)
        self._boxes = {element: _ElementFeatures() for element in elements}
        self._whole = self._boxes[elements[0]]
        self._has_article = any(element.name == "article" for element in elements)
        self._measure(elements)
        for element in elements:
            self._describe(element, is_known)

    def word_traits(self) -> Iterator[list[str]]:
        """Yield the word features of each block."""
        for block in self.blocks:
            container = block.holder
            node = self._boxes[container]
            parent = self._around(container)
            kind = "heading" if container.name in _HEADING_RANKS else "text"
            link_density = f"{3 * block.n_linked // block.n_words} thirds linked"
            size_bucket = min(block.n_words.bit_length(), 7)
            yield [
                *node.handed_down,
                *self._setting(node),
                f"<{container.name}> {link_density}",
                f"{link_density} {min(node.below_core, 4)} below a core",
                f"{kind} of size {size_bucket}",
                f"{kind} under {' '.join(parent.own[:1])}",
                f"{kind} among {6 * parent.direct_words // (self._whole.words + 1)} sixths",
            ]

    def tag_traits(self) -> Iterator[list[str]]:
        """Yield the features of the tags between each pair of adjacent blocks."""
        for before, after in pairwise(block.holder for block in self.blocks):
            closed, opened = [], []
            same_markup = (before.name, before.marks) == (after.name, after.marks)
            while before is not after:
                if before.depth >= after.depth:
                    closed.append(self._boxes[before])
                    before = before.parent.holder
                else:
                    opened.append(self._boxes[after])
                    after = after.parent.holder
            yield [
                *self._boxes[before].handed_down,
                *self._setting(self._boxes[before]),
                *{f"closes {feature}" for node in closed for feature in node.own},
                *{f"opens {feature}" for node in opened for feature in node.own},
                f"closes {min(len(closed), 4)}, opens {min(len(opened), 4)}, alike {same_markup}",
            ]

    def _around(self, element: Element) -> _ElementFeatures:
        return (
            self._boxes[element.parent.holder] if element.parent else _ElementFeatures()
        )

    def _measure(self, elements: list[Element]) -> None:
        for block in self.blocks:
            node, n_unlinked = self._boxes[block.holder], block.n_words - block.n_linked
            node.heading = _HEADING_RANKS.get(block.holder.name, _NO_HEADING_RANK)
            if node.heading == _NO_HEADING_RANK:
                node.words += n_unlinked
                self._around(block.holder).direct_words += n_unlinked
        total_words = sum(node.words for node in self._boxes.values())
        for element in reversed(elements):
            node, parent = self._boxes[element], self._around(element)
            parent.words += node.words
            parent.heading = min(parent.heading, node.heading)
            if node.heading != _NO_HEADING_RANK and node.words >= max(
                min(_MIN_ARTICLE_WORDS, total_words / 3), 1
            ):
                node.shape, node.is_core = (
                    f"h{node.heading}",
                    node.heading < node.inner_heading,
                )
                parent.inner_heading = min(parent.inner_heading, node.heading)
            elif 2 * node.words > total_words:
                node.shape = "bulk"

    def _describe(self, element: Element, is_known: Callable[[str], bool]) -> None:
        """Compute an element's own and inherited features.

        Containers of the page's top heading get separate name features, as they may be wrappers.
        """
        node = self._boxes[element]
        parent = self._around(element)
        tag = element.name
        node.cores = parent.cores | {node.shape} if node.is_core else parent.cores
        node.below_core = 0 if node.is_core else parent.below_core + 1
        node.n_articles = parent.n_articles + (tag == "article")
        has_top_heading = node.shape != "part" and node.heading == self._whole.heading
        role = (
            f"leading {node.shape}"
            if has_top_heading
            else "tabular" if tag in _TABLE_TAGS else "minor"
        )
        node.own = (
            f"{role} <{tag}>",
            f"{node.shape} <{tag}> with h{node.heading}",
            f"{node.shape} core" if node.is_core else node.shape,
            *(f"{role} {marker}" for marker in element.marks),
        )
        new_features = [
            feature
            for feature in node.own
            if feature not in parent.handed_down and is_known(feature)
        ]
        node.handed_down = (
            parent.handed_down.union(new_features)
            if new_features
            else parent.handed_down
        )

    def _setting(self, node: _ElementFeatures) -> list[str]:
        cores = f"in cores {sorted(node.cores)} of a {self._whole.shape} page"
        articles = (
            f"in {min(node.n_articles, 2)} articles"
            if self._has_article
            else "no articles"
        )
        return [
            "any",
            cores,
            articles,
            f"{cores} {articles}",
            f"{min(node.below_core, 5)} below",
        ]
