"""Match a page against its host's template and select the slots that contain the article."""

from collections import Counter, defaultdict
from itertools import filterfalse

from yieldgap.llm.markup import (
    BOILERPLATE_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    ParsedPage,
    Token,
)

# Fixed text in these tags labels the slots that follow, and is included in the article when they are.
CAPTION_TAGS = HEADING_TAGS | {"th", "dt", "caption"}
# A block counts as running text, rather than a byline or label, if it ends like a sentence or reaches this length.
SENTENCE_ENDS = tuple('.!?…。"”')
SENTENCE_LENGTH = 60


class PageLayout:
    """A page's text ``blocks``, excluding boilerplate identified by markup, and each container's ``prose`` score."""

    def __init__(self, source: bytes):
        self.page = ParsedPage(source.decode(errors="replace"))
        self.container: dict[Element, Element] = {}
        for element in self.page.elements:
            self.container[element] = (
                element
                if element.tag in CONTAINER_TAGS
                else self.container[element.parent]
            )
        blocks = [token for token in self.page.tokens if token.text]
        boilerplate = self._clutter(blocks)
        self.blocks = [block for block in blocks if block.element not in boilerplate]
        self.candidates = [
            el
            for el in self.page.elements
            if el.tag in CONTAINER_TAGS and el not in boilerplate
        ]
        self.prose = self.weigh(self.blocks)

    def weigh(self, blocks: list[Token]) -> dict[Element, float]:
        """Score containers by their non-link text, adding half of each block's score to the parent container."""
        scores = defaultdict(float)
        for block in filterfalse(_is_link_list, blocks):
            container = self.container[block.element]
            scores[container] += block.prose
            if container.parent:
                scores[self.container[container.parent]] += block.prose / 2
        return scores

    def openers(self, blocks: list[Token]) -> set[Element]:
        """Return the containers where an article could start: those with their own heading and body paragraphs."""
        with_heading = {
            self.container[block.element]
            for block in blocks
            if block.element.tag in HEADING_TAGS
        }
        return with_heading & {
            self.container[block.element] for block in blocks if _is_body_text(block)
        }

    def inside(self, roots: set[Element]) -> set[Element]:
        """Return ``roots`` and all their descendants."""
        subtree = set(roots)
        subtree.update(
            element for element in self.page.elements if element.parent in subtree
        )
        return subtree

    def _clutter(self, blocks: list[Token]) -> set[Element]:
        """Find boilerplate. Suspect names are ignored on headings and on wrappers of the headline and most prose.

        Only the headline is kept from an article's own header.
        """
        subtree_prose, wrappers = Counter(), set()
        for block in blocks:
            subtree_prose[block.element] += block.prose
        for element in reversed(self.page.elements):
            subtree_prose[element.parent] += subtree_prose[element]
            if element.tag in ("h1", "main") or element in wrappers:
                wrappers.add(element.parent)
        in_article = self.inside(
            {element for element in self.page.elements if element.tag == "article"}
        )

        def is_boilerplate(element: Element) -> bool:
            is_comment = element.tag == "article" and element.parent in in_article
            is_wrapper = element.tag == "body" or (
                element in wrappers and 2 * subtree_prose[element] > subtree_prose[None]
            )
            has_boilerplate_name = (
                element.suspect and not is_wrapper and element.tag not in HEADING_TAGS
            )
            return (
                element.tag in BOILERPLATE_TAGS
                or is_comment
                or element.hidden
                or has_boilerplate_name
            )

        boilerplate = self.inside(set(filter(is_boilerplate, self.page.elements)))
        headlines = (
            el
            for el in boilerplate
            if el.tag == "h1" and el.parent.tag == "header" and not el.hidden
        )
        return boilerplate - {
            el
            for el in headlines
            if el in in_article and el.parent.parent not in boilerplate
        }


class Template:
    """A host's equivalence classes, each an ordered list of tokens.

    A start-tag token records its element's mean prose score, the fraction of pages on which an article could start
    in that element, and whether the element repeats within a page.
    """

    def __init__(self, classes: list[list[dict]]):
        self.sizes = [len(tokens) for tokens in classes]
        self.places = {
            token["role"]: (i, pos)
            for i, tokens in enumerate(classes)
            for pos, token in enumerate(tokens)
        }
        self.prose = {
            token["role"]: token["prose"] for tokens in classes for token in tokens
        }
        self.openers = {
            token["role"]
            for tokens in classes
            for token in tokens
            if token.get("opens", 0) >= 0.5
        }
        self.repeating = {
            token["role"]
            for tokens in classes
            for token in tokens
            if token.get("repeats")
        }

    def fixed_tokens(self, tokens: list[Token]) -> set[Token]:
        """Return the tokens of the classes that are valid on a page. All other text is in the slots between them.

        A class is valid if every occurrence contains all its tokens in order and is nested between two consecutive
        tokens of the enclosing class.
        """
        matches = [
            (token, *self.places[token.role])
            for token in tokens
            if token.role in self.places
        ]
        open_classes, invalid = {}, set()
        for _, class_id, position in matches:
            if class_id in invalid or open_classes.get(class_id, 0) != position:
                invalid.add(class_id)
                open_classes.pop(class_id, None)
                continue
            open_classes[class_id] = position + 1
            while next(reversed(open_classes)) != class_id:
                invalid.add(open_classes.popitem()[0])
            if position + 1 == self.sizes[class_id]:
                del open_classes[class_id]
        return {
            token
            for token, class_id, _ in matches
            if class_id not in invalid and class_id not in open_classes
        }

    def main_text(self, layout: PageLayout) -> str:
        """Extract the text in the article's slots, including the fixed captions between them."""
        fixed = self.fixed_tokens(layout.page.tokens)
        slots = [block for block in layout.blocks if block not in fixed]
        headlines = (
            block
            for tag in ("h1", "h2")
            for block in slots
            if block.element.tag == tag and block.prose
        )
        headline_container = next(
            (layout.container[block.element] for block in headlines), None
        )
        comments = layout.inside(self._comments(layout, slots, headline_container))
        article = (
            layout.inside(
                _find_article_elements(
                    self._container(layout, fixed, headline_container, comments), layout
                )
            )
            - comments
        )
        if _is_repeated_article(
            [block for block in layout.blocks if block.element in article], fixed
        ):
            fixed, slots = set(), layout.blocks
        blocks = _with_headline(layout.blocks, slots, article)
        prose_indices = [
            i
            for i, block in enumerate(blocks)
            if block not in fixed and not _is_link_list(block)
        ]
        excludes_root = layout.page.elements[0] not in article

        def should_include(index: int, block: Token) -> bool:
            is_between = prose_indices[0] <= index <= prose_indices[-1]
            if block in fixed:
                return is_between and block.element.tag in CAPTION_TAGS
            return is_between or (
                excludes_root
                and index > prose_indices[-1]
                and block.element.tag not in CONTAINER_TAGS
            )

        return "\n".join(
            block.text
            for i, block in enumerate(blocks)
            if prose_indices and should_include(i, block)
        )

    def _container(
        self,
        layout: PageLayout,
        fixed: set[Token],
        headline_container: Element | None,
        comments: set[Element],
    ) -> Element:
        """Return the container whose slots have the most prose across the host, breaking ties by document order.

        If the host's articles start directly below the headline, only ``headline_container``'s subtree is considered.
        """
        template_elements = {token.element for token in fixed if not token.text}
        fixed_prose = layout.weigh([block for block in layout.blocks if block in fixed])

        def score_container(element: Element) -> tuple[float, float]:
            expected_prose = (
                self.prose[element.path]
                if element in template_elements
                else layout.prose[element]
            )
            return expected_prose - fixed_prose[element], layout.prose[element]

        wrappers = {layout.container[el.parent] for el in comments} - {
            headline_container,
            layout.page.elements[0],
        }
        candidates = [
            element
            for element in layout.candidates
            if element not in comments and element not in wrappers
        ]
        starts_article = headline_container in layout.openers(
            [block for block in layout.blocks if block not in fixed]
        )
        if headline_container in template_elements:
            # Prefer the host-level pattern, unless it is caused by a fixed paragraph below the headline.
            starts_article = headline_container.path in self.openers and (
                starts_article
                or headline_container not in layout.openers(layout.blocks)
            )
        if starts_article or (
            headline_container and headline_container.tag == "article"
        ):
            subtree = layout.inside({headline_container})
            candidates = [
                element for element in candidates if element in subtree
            ] or candidates
        return max(candidates, key=score_container)

    def _comments(
        self,
        layout: PageLayout,
        blocks: list[Token],
        headline_container: Element | None,
    ) -> set[Element]:
        """Find comments: repeating template records after the article body that have both a label and running text."""
        body_indices = [
            i
            for i, block in enumerate(blocks)
            if _is_body_text(block)
            and layout.container[block.element] is headline_container
        ]
        records = {None: None}
        for element in layout.page.elements:
            is_repeating = element.tag == "div" and element.path in self.repeating
            records[element] = records[element.parent] or (
                element if is_repeating else None
            )
        after_body = blocks[body_indices[-1] + 1 :] if body_indices else []
        text_records = {
            records[block.element] for block in after_body if _is_running_text(block)
        }
        labels = (
            block
            for block in filterfalse(_is_running_text, after_body)
            if block.element.tag in ("div", "p")
        )
        return text_records & {records[block.element] for block in labels} - {
            None,
            records[headline_container],
        }


def _is_link_list(block: Token) -> bool:
    return (
        3 * block.prose < len(block.text)
        and block.element.tag != "p"
        and block.element.tag not in HEADING_TAGS
    )


def _is_running_text(block: Token) -> bool:
    return block.prose >= SENTENCE_LENGTH or (
        block.prose > 0 and block.text.endswith(SENTENCE_ENDS)
    )


def _is_body_text(block: Token) -> bool:
    """Check for running text in an unlabelled paragraph. Templates label leads and bylines, but not body paragraphs."""
    return (
        block.element.tag == "p" and not block.element.label and _is_running_text(block)
    )


def _is_repeated_article(article: list[Token], fixed: set[Token]) -> bool:
    """Check whether the article and its headline are in the template because the host repeats them on every page."""
    slots = [block for block in article if block not in fixed and block.prose]
    if not slots:
        return any(map(_is_running_text, article))
    has_headline = any(block.element.tag == "h1" for block in article)
    is_mostly_fixed = 2 * sum(block.prose for block in slots) < sum(
        block.prose for block in article
    )
    return (
        has_headline
        and is_mostly_fixed
        and not any(block.element.tag in HEADING_TAGS for block in slots)
    )


def _find_article_elements(container: Element, layout: PageLayout) -> set[Element]:
    """Return the enclosing element marked as an article, or else the container and its continuation sections."""
    ancestor = container
    while (
        ancestor and ancestor.tag != "article" and "article body" not in ancestor.label
    ):
        ancestor = ancestor.parent
    if ancestor:
        return {ancestor}
    may_continue = container.label or container.tag == "section"
    return {
        el
        for el in layout.candidates
        if el is container or (may_continue and el.path == container.path)
    }


def _with_headline(
    blocks: list[Token], slots: list[Token], article: set[Element]
) -> list[Token]:
    """Return the article's blocks. If they lack a headline, prepend the nearest earlier headline slot and its leads."""
    body = [block for block in blocks if block.element in article]
    if not body or any(block.element.tag == "h1" for block in body):
        return body
    preceding_blocks = set(blocks[: blocks.index(body[0])])
    preceding_slots = [block for block in slots if block in preceding_blocks]
    headline_indices = [
        i
        for i, block in enumerate(preceding_slots)
        if block.element.tag == "h1" and block.prose
    ]
    lead = preceding_slots[headline_indices[-1] :] if headline_indices else []
    return [
        block
        for block in lead
        if block.element.tag == "p" or block.element.tag in HEADING_TAGS
    ] + body
