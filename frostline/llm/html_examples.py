"""Generate training examples for the block labeller from unlabelled pages.

Weak labels come from the semantic markup that identifies a page's main content. To cover layouts missing from the
sample, the data is augmented: sampled texts are rearranged into synthetic pages with generated boilerplate, and some
pages have their semantic markup stripped after labelling.
"""

from __future__ import annotations

from collections.abc import Sequence
from random import Random

from frostline.llm.html_blocks import MARKUP_FLAGS, Block, markup_mask

Example = tuple[Sequence[Block], Sequence[bool]]

BOILERPLATE = "nav menu header footer aside form dialog button .menu .header .footer .sidebar .notice .advert .comments .hidden"
# Tags and hints that identify the main content container, strongest signal first.
CONTAINERS = "article main .content"

_FURNITURE = markup_mask(BOILERPLATE)
_HEADERS = markup_mask("header .header")
_PROSE_MASK = markup_mask("p h1 h2 h3 h4 h5 h6 pre blockquote")

# Tag paths from a container to a leaf block, weighted roughly by their frequency in real pages.
_LEAVES = ["p"] * 8 + [
    "h2",
    "h3",
    "h4",
    "div",
    "div p",
    "section p",
    "ul li",
    "ol li",
    "blockquote",
    "blockquote p",
]
_LEAVES += [
    "pre",
    "table tr td",
    "table tr th",
    "figure figcaption",
    "dl dt",
    "dl dd",
    "label",
]
_WRAPPERS = [
    "",
    "",
    "",
    "div",
    "div",
    "div .content",
    "main",
    "div main",
    "section",
    "table tr td",
]


def weak_labels(blocks: Sequence[Block]) -> list[bool]:
    """Label blocks in the page's highest-priority container as main content, excluding boilerplate and link lists."""

    def is_content(block: Block) -> bool:
        is_title = (
            block.tag == MARKUP_FLAGS["h1"] and block.path & MARKUP_FLAGS["article"]
        )
        boilerplate_flags = block.path & _FURNITURE & ~(_HEADERS if is_title else 0)
        return not boilerplate_flags and (
            block.link_share < 0.5 or bool(block.tag & _PROSE_MASK)
        )

    candidate_mask = list(map(is_content, blocks))
    for container in CONTAINERS.split():
        if any(
            labels := [
                is_candidate and bool(block.path & MARKUP_FLAGS[container])
                for block, is_candidate in zip(blocks, candidate_mask)
            ]
        ):
            return labels
    return [
        is_candidate and bool(block.tag & _PROSE_MASK or len(block.text) >= 80)
        for block, is_candidate in zip(blocks, candidate_mask)
    ]


def _generate_blocks(
    rng: Random,
    texts: Sequence[str],
    parent_path: str,
    leaves: Sequence[str],
    linked: bool = False,
) -> list[Block]:
    blocks = []
    for leaf in leaves:
        names, text = f"{parent_path} {leaf}".split(), rng.choice(texts)
        if linked or leaf.startswith("h") or rng.random() < 0.2:
            text = " ".join(text.split()[: rng.randint(1, 4 if linked else 12)])
        tag = next(
            (name for name in reversed(names) if not name.startswith(".")), "body"
        )
        link_density = (
            1.0
            if linked
            else rng.choice([0.0, 0.0, 0.0, rng.random() * (1 if tag == "p" else 0.3)])
        )
        blocks.append(
            Block(
                text,
                sum({MARKUP_FLAGS[name] for name in names}),
                MARKUP_FLAGS[tag],
                link_density,
            )
        )
    return blocks


def _generate_boilerplate(
    rng: Random, texts: Sequence[str], parent_path: str, may_be_unmarked: bool
) -> list[Block]:
    kind = rng.choice(BOILERPLATE.split() + ["div"] * 3 * may_be_unmarked)
    parent_path = f"{parent_path} {rng.choice(['div', 'div', 'section', 'p']) if kind.startswith('.') else ''} {kind}"
    if kind in ("aside", ".sidebar", ".comments") and rng.random() < 0.3:
        parent_path += " article"
    if kind in ("nav", "menu", ".menu") or rng.random() < 0.2:
        return _generate_blocks(
            rng,
            texts,
            parent_path,
            [rng.choice(["ul li", "div", ""])] * rng.randint(1, 7),
            linked=True,
        )
    return _generate_blocks(
        rng,
        texts,
        parent_path,
        rng.choices([*_LEAVES, "h1", *[""] * 12], k=rng.randint(1, 3)),
    )


def generate_synthetic_page(rng: Random, texts: Sequence[str]) -> Example:
    """Generate a weakly labelled page with a random layout and content sampled from ``texts``."""
    page_path = f"{rng.choice(['html body'] * 5 + [''])} {rng.choice(_WRAPPERS)}"
    container = rng.choice(
        [
            "article",
            "article",
            "article",
            "main article",
            "main",
            "div .content",
            "div",
            "",
        ]
    )
    is_only_container = markup_mask(container) & markup_mask(
        CONTAINERS
    ) and not markup_mask(page_path) & markup_mask(CONTAINERS)
    content_path = f"{page_path} {container}"
    is_marked = "article" in container or bool(is_only_container)
    title = "header h1" if "article" in container and rng.random() < 0.2 else "h1"
    leaves = rng.choices(
        rng.choice([_LEAVES, _LEAVES, ["p"], ["p", "div", ""]]), k=rng.randint(1, 12)
    )
    leaves = leaves[: rng.choice([1, 3, 12, 12])]
    blocks = _generate_blocks(
        rng, texts, content_path, [title] * (rng.random() < 0.8) + leaves
    )
    for _ in range(rng.choice([0, 0, 1, 2])):
        position = rng.randint(0, len(blocks))
        blocks[position:position] = _generate_boilerplate(
            rng, texts, content_path, may_be_unmarked=False
        )
    for _ in range(max(0, rng.randint(-1, 6))):
        position = rng.choice([0, len(blocks)])
        blocks[position:position] = _generate_boilerplate(
            rng, texts, page_path, may_be_unmarked=is_marked
        )
    return blocks, weak_labels(blocks)


def without_telling_marks(example: Example) -> Example:
    """Replace the page's semantic markup with plain ``div`` elements, keeping the labels.

    Boilerplate in prose tags stays flagged, because it would otherwise be indistinguishable from the main content.
    """
    semantic_mask = _FURNITURE | markup_mask(CONTAINERS)
    div_flag = MARKUP_FLAGS["div"]

    def strip_markup(block: Block, is_main: bool) -> Block:
        if block.tag & _PROSE_MASK and not is_main:
            return block._replace(
                path=block.path & ~markup_mask(CONTAINERS) | MARKUP_FLAGS["aside"]
            )
        return block._replace(
            path=block.path & ~semantic_mask | div_flag,
            tag=div_flag if block.tag & semantic_mask else block.tag,
        )

    return list(map(strip_markup, *example)), example[1]
