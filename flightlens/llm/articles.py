"""Select the slots of a site's wrapper that contain the article, using text statistics from all its pages."""

from typing import NamedTuple

from flightlens.llm.markup import ARTICLE, FURNITURE, HEADER, HEADING_TAGS, MAIN
from flightlens.llm.wrappers import TEXT_NODE, Term

# Text content elements. Any other element may be a layout container.
_PROSE_TAGS = HEADING_TAGS | {
    TEXT_NODE.tag,
    "p",
    "pre",
    "blockquote",
    "ul",
    "ol",
    "dl",
    "figure",
}

_MIN_TEMPLATE_PAGES = 3
_LINK_DENSITY_THRESHOLD = 0.7
# When scoring containers, boost those with the headline and penalise repeated records such as comments.
_HEADLINE_BONUS, _RECORD_DISCOUNT = 3.0, 0.25
_DOMINANCE_RATIO = 1.5


class SlotStats(NamedTuple):
    """Statistics for a term across all `pages` of one shape. The remaining fields are set only for text slots."""

    shape: int
    pages: int
    slot: int = -1
    characters: int = 0
    linked: int = 0
    least_digest: int = 0
    greatest_digest: int = 0


def _count_characters(term: Term) -> int:
    return sum(stats.characters for slot in term.slots() for stats in slot.matches)


class Region:
    """A wrapper term with its boilerplate removed.

    `weight` is its average character count per page, excluding link text and constant text.
    """

    def __init__(
        self, term: Term, parent: "Region | None" = None, repeated: bool = False
    ):
        self.term, self.repeated = term, repeated
        self.tag, self.name, self.role = term.label
        self.fillings = {stats.shape: stats for stats in term.matches}
        self.pages = sum(stats.pages for stats in term.matches)
        self.page_characters = (
            parent.page_characters if parent else _count_characters(term) / self.pages
        )
        self.context = (parent.context if parent else frozenset()) | {
            self.tag,
            self.role,
        }

        repeated_indices = {
            index for first, last in term.repeats for index in range(first, last + 1)
        }
        content_children = (
            (index, child)
            for index, child in enumerate(term.children)
            if self._admits(child)
        )
        self.parts = [
            Region(child, self, index in repeated_indices)
            for index, child in content_children
        ]

        digests = {
            digest
            for stats in term.matches
            for digest in (stats.least_digest, stats.greatest_digest)
        }
        self.constant = self.pages >= _MIN_TEMPLATE_PAGES and len(digests) == 1
        self.characters = sum(stats.characters for stats in term.matches) / self.pages
        self.linked = sum(stats.linked for stats in term.matches) / self.pages
        own_weight = 0 if self.constant else self.characters - self.linked
        self.weight = (
            own_weight
            + sum(child.counted_weight() * child.pages for child in self.parts)
            / self.pages
        )
        self.has_headline = self.weight > 0 and (
            self.tag == "h1" or any(child.has_headline for child in self.parts)
        )

    def _admits(self, child: Term) -> bool:
        """Return whether to keep `child`.

        Boilerplate is dropped unless it contains the article. Only headings are kept from an article's own header.
        """
        tag, _, role = child.label
        if child.label == TEXT_NODE:
            return not {ARTICLE, HEADER} <= self.context or bool(
                self.context & HEADING_TAGS
            )
        if (
            role not in (FURNITURE, HEADER)
            or role == HEADER
            and (ARTICLE in self.context or tag in HEADING_TAGS)
        ):
            return True
        subtree_labels = {term.label for term in child.walk()}
        has_most_text = 2 * _count_characters(child) > self.page_characters * sum(
            stats.pages for stats in child.matches
        )
        return (
            any(label.role == MAIN for label in subtree_labels)
            or has_most_text
            and {"h1", "p"} <= {label.tag for label in subtree_labels}
        )

    def counted_weight(self) -> float:
        """Return this region's contribution to its parent's weight."""
        is_record = (
            self.repeated and self.tag not in _PROSE_TAGS and len(self.parts) > 1
        )
        return self.weight * (_RECORD_DISCOUNT if is_record else 1)

    def _appeal(self) -> float:
        return self.counted_weight() * (_HEADLINE_BONUS if self.has_headline else 1)

    def _parts_of(self, shape: int) -> list["Region"]:
        return [child for child in self.parts if shape in child.fillings]

    def _outermost(self, shape: int, role_or_tag: str) -> list["Region"]:
        """Return the outermost regions of a shape with the given role or tag."""
        if role_or_tag in (self.role, self.tag):
            return [self]
        return [
            region
            for child in self._parts_of(shape)
            for region in child._outermost(shape, role_or_tag)
        ]

    def _narrowed(self, shape: int) -> list["Region"]:
        """Descend to the dominant text container and return it with any siblings of the same class."""
        children = self._parts_of(shape)
        containers = [child for child in children if child.tag not in _PROSE_TAGS]
        best = max(containers, key=Region._appeal, default=None)
        if (
            not best
            or sum(
                child.weight for child in children if child.tag in _PROSE_TAGS - {"h1"}
            )
            > best.weight / 10
        ):
            return [self]
        selected = [
            region
            for region in containers
            if region is best or best.name and region.term.label == best.term.label
        ]
        runner_up_score = max(
            (region._appeal() for region in containers if region not in selected),
            default=0,
        )
        if (
            sum(region._appeal() for region in selected)
            <= _DOMINANCE_RATIO * runner_up_score
        ):
            return [self]
        return selected if len(selected) > 1 or best.repeated else best._narrowed(shape)

    def _article(self, shape: int) -> list["Region"]:
        """Return the element marked up as the article, or the main container if it is missing or only a teaser."""
        article = max(self._outermost(shape, ARTICLE), key=Region._appeal, default=None)
        if article and (article.has_headline or 4 * article.weight >= self.weight):
            return [article]
        main = max(self._outermost(shape, MAIN), key=Region._appeal, default=self)
        return [
            *main._narrowed(shape),
            *(
                heading
                for heading in main._outermost(shape, "h1")
                if heading.has_headline
            ),
        ]

    def article_slots(self, shape: int) -> list[int]:
        """Return a shape's article slots, excluding link lists and site-wide boilerplate."""
        regions = self._article(shape)
        slots = {
            slot
            for region in regions
            for slot in region._outermost(shape, TEXT_NODE.tag)
        }
        body = {slot for slot in slots if not slot.context & HEADING_TAGS}
        links = {
            slot
            for slot in body
            if slot.linked > _LINK_DENSITY_THRESHOLD * slot.characters
        }
        boilerplate = {
            slot for slot in body if slot.constant and slot.pages >= regions[0].pages
        }
        # If most of the text is constant, the pages are duplicates of one article, so keep that text.
        if sum(slot.characters for slot in boilerplate) >= sum(
            slot.characters for slot in body - boilerplate
        ):
            boilerplate = set()
        return sorted(slot.fillings[shape].slot for slot in slots - links - boilerplate)
