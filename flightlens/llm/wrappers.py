"""Wrapper induction: infer union-free regular expressions over page tokens by alignment (Crescenzi et al., 2001).

A wrapper is a sequence of terms, each a text slot or an element containing another sequence. A term can be optional
and a range of terms can repeat; there is no alternation. Collapsing a page's consecutive repeats gives its *shape*.
Aligning shapes incrementally gives the site's wrapper: terms on only one side become optional, and repeats from
either side are preserved. Slots whose text varies are data; the remaining slots are the template.
"""

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import takewhile

from flightlens.llm.markup import TextBlock, StartTag

TEXT_NODE = StartTag("#text")
PAGE_NODE = StartTag("#page")

_MAX_REPEAT_LENGTH = 4
# Longer sibling sequences are recursively split in half, which keeps alignment time linear in their length.
_TERMS_PER_BATCH = 100


@dataclass(eq=False)
class Term:
    """A wrapper tree node. `repeats` holds inclusive ranges of `children`; `matches` records what the term matched."""

    label: StartTag
    children: list["Term"] = field(default_factory=list)
    repeats: set[tuple[int, int]] = field(default_factory=set)
    matches: list = field(default_factory=list)
    optional: bool = False

    def walk(self) -> Iterator["Term"]:
        """Yield this term and its descendants in document order."""
        stack = [self]
        while stack:
            term = stack.pop()
            yield term
            stack += reversed(term.children)

    def slots(self) -> list["Term"]:
        """Return the text slots within this term in document order."""
        return [term for term in self.walk() if term.label == TEXT_NODE]

    def expression(self) -> str:
        """Render the term as a regular expression, such as `<ul>(<li>#text</li>)+</ul>`."""
        opening, closing = (
            Counter(span[endpoint] for span in self.repeats) for endpoint in (0, 1)
        )
        inner = ""
        for index, child in enumerate(self.children):
            child_expr = (
                f"({child.expression()})?" if child.optional else child.expression()
            )
            inner += "(" * opening[index] + child_expr + ")+" * closing[index]
        tag, name, _ = self.label
        if self.label in (TEXT_NODE, PAGE_NODE):
            return inner if self.label == PAGE_NODE else tag
        return f"<{tag} {name}>{inner}</{tag}>" if name else f"<{tag}>{inner}</{tag}>"


def _merge_repetition(target: Term, repetition: Term) -> None:
    for term, duplicate in zip(target.walk(), repetition.walk()):
        term.matches += duplicate.matches
        term.repeats |= duplicate.repeats


class _OpenElement:
    """An element being parsed. Terms with equal outlines have the same labels and nesting."""

    def __init__(self, label: StartTag):
        self.label = label
        self.children = []
        self.outlines = []
        # Sorted by end index, so `_fold` only needs to check the last few.
        self.repeats: list[tuple[int, int]] = []

    def append(self, child: Term, outline: tuple) -> None:
        """Append a child, then collapse trailing children while they repeat the preceding ones."""
        self.children.append(child)
        self.outlines.append(outline)
        size = 1
        while size <= min(_MAX_REPEAT_LENGTH, len(self.outlines) // 2):
            is_repeat = self.outlines[-size:] == self.outlines[-2 * size : -size]
            size = 1 if is_repeat and self._fold(size) else size + 1

    def close(self) -> tuple[Term, tuple]:
        """Return the completed element and its outline."""
        return Term(self.label, self.children, set(self.repeats)), (
            self.label,
            *self.outlines,
        )

    def _fold(self, size: int) -> bool:
        """Merge the last `size` children into the preceding ones, unless that would split a repeated range."""
        split = len(self.children) - size
        recent = list(
            takewhile(lambda span: span[1] >= split - size, reversed(self.repeats))
        )
        if any(
            first < boundary <= last
            for first, last in recent
            for boundary in (split - size, split)
        ):
            return False
        for target, repetition in zip(
            self.children[split - size : split], self.children[split:]
        ):
            _merge_repetition(target, repetition)
        merged = {
            (first - size, last - size) if first >= split else (first, last)
            for first, last in recent
        }
        del (
            self.children[split:],
            self.outlines[split:],
            self.repeats[len(self.repeats) - len(recent) :],
        )
        self.repeats += sorted(
            merged | {(split - size, split - 1)}, key=lambda span: span[1]
        )
        return True


def infer_page_shape(
    stream: Iterable[StartTag | TextBlock | None],
) -> tuple[Term, list[TextBlock]]:
    """Return a page's shape and text blocks. Each slot's `matches` holds the indices of the blocks it matched."""
    elements, blocks = [_OpenElement(PAGE_NODE)], []
    for token in stream:
        if isinstance(token, StartTag):
            elements.append(_OpenElement(token))
        elif isinstance(token, TextBlock):
            elements[-1].append(Term(TEXT_NODE, matches=[len(blocks)]), (TEXT_NODE,))
            blocks.append(token)
        else:
            closed = elements.pop()
            elements[-1].append(*closed.close())
    return elements[0].close()[0], blocks


def dump_shape(shape: Term) -> str:
    """Serialise a shape to JSON, omitting its matches."""
    return json.dumps(
        shape,
        default=lambda term: [term.label, sorted(term.repeats), term.children],
        separators=",:",
    )


def load_shape(shape_json: str) -> Term:
    """Deserialise a shape produced by `dump_shape`."""

    def build_term(label: list, repeats: list, children: list) -> Term:
        return Term(
            StartTag(*label),
            [build_term(*child) for child in children],
            set(map(tuple, repeats)),
        )

    return build_term(*json.loads(shape_json))


def _align_sequences(
    left: list[Term], right: list[Term]
) -> list[tuple[Term | None, Term | None]]:
    """Align two sequences, pairing terms with equal labels to maximise subtree similarity."""
    if max(len(left), len(right)) > _TERMS_PER_BATCH:
        i, j = len(left) // 2, len(right) // 2
        return _align_sequences(left[:i], right[:j]) + _align_sequences(
            left[i:], right[j:]
        )
    subtree_labels = {
        term: {node.label for node in term.walk()} for term in left + right
    }
    scores = [[0.0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, left_term in reversed(list(enumerate(left))):
        for j, right_term in reversed(list(enumerate(right))):
            scores[i][j] = max(scores[i + 1][j], scores[i][j + 1])
            if left_term.label == right_term.label:
                overlap = len(subtree_labels[left_term] & subtree_labels[right_term])
                scores[i][j] = max(
                    scores[i][j],
                    scores[i + 1][j + 1]
                    + overlap**2
                    / len(subtree_labels[left_term] | subtree_labels[right_term]),
                )

    pairs, i, j = [], 0, 0
    while i < len(left) or j < len(right):
        only_left = i < len(left) and scores[i][j] == scores[i + 1][j]
        only_right = (
            not only_left and j < len(right) and scores[i][j] == scores[i][j + 1]
        )
        pairs.append((None if only_right else left[i], None if only_left else right[j]))
        i, j = i + (not only_right), j + (not only_left)
    return pairs


def _merge_overlapping_repeats(
    repeats: set[tuple[int, int]], children: list[Term]
) -> set[tuple[int, int]]:
    """Merge partially overlapping ranges, which an expression cannot represent, into one repeat of optional terms."""
    enclosing: list[tuple[int, int]] = []
    completed = set()
    for first, last in sorted(repeats, key=lambda span: (span[0], -span[1])):
        while enclosing and enclosing[-1][1] < last:
            previous = enclosing.pop()
            if previous[1] < first:
                completed.add(previous)
                continue
            first = previous[0]
            for child in children[first : last + 1]:
                child.optional = True
        enclosing.append((first, last))
    return completed.union(enclosing)


def generalise_wrapper(wrapper: Term, shape: Term) -> None:
    """Generalise `wrapper` in place to also accept what `shape` accepts. Takes ownership of the terms in `shape`."""
    pairs = _align_sequences(wrapper.children, shape.children)
    aligned_indices = {term: index for index, pair in enumerate(pairs) for term in pair}
    repeats = {
        (aligned_indices[side.children[first]], aligned_indices[side.children[last]])
        for side in (wrapper, shape)
        for first, last in side.repeats
    }
    for wrapper_term, shape_term in pairs:
        if wrapper_term and shape_term:
            generalise_wrapper(wrapper_term, shape_term)
        else:
            (wrapper_term or shape_term).optional = True
    wrapper.matches += shape.matches
    wrapper.children = [
        wrapper_term or shape_term for wrapper_term, shape_term in pairs
    ]
    wrapper.repeats = _merge_overlapping_repeats(repeats, wrapper.children)
