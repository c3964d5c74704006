"""Block features for the extraction model, based on ancestors, text and position on the page."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, compress, pairwise

from landfall.llm.html_blocks import BLOCK_TAGS, REGION_KEYWORDS, Block, Element

# Inclusive upper bin edges for a block's word count and link density.
WORD_BINS = (1, 3, 8, 20, 50)
LINK_BINS = (0.0, 0.3, 0.8)
SENTENCE_ENDS = tuple('.!?…。"”')
# Tags treated as part of their parent's text flow rather than as separate containers.
FLOW_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
FLOW_DEPTH = 4
CONTENT = frozenset({"content"})
CONTENT_HEADER = CONTENT | {"header"}

FLAGS = (
    "always",
    "first",
    "last",
    "alone",
    "ends_a_sentence",
    "has_copyright_sign",
    "in_side_region",
    "in_marked_content",
    "in_marked_article",
    "outside_marked_article",
    "outside_marked_content",
    "title_in_header_of_content",
    "in_core",
    "beside_core",
    "before_title",
    "title_before_core",
)
FEATURES = (
    *FLAGS,
    *(
        f"{relation}:{tag}"
        for relation in ("tag", "within")
        for tag in ("", *sorted(BLOCK_TAGS))
    ),
    *(f"region:{name}" for name in REGION_KEYWORDS),
    *(f"words:{index}" for index in range(len(WORD_BINS) + 1)),
    *(f"links:{index}" for index in range(len(LINK_BINS) + 1)),
)
FEATURE_BYTES = -(-len(FEATURES) // 8)
FEATURE_BITMASKS = {name: 1 << index for index, name in enumerate(FEATURES)}


def find_marked_article_blocks(blocks: list[Block]) -> list[Block]:
    """Return the blocks inside an ``article``, excluding boilerplate such as menus and adverts."""
    return list(
        compress(blocks, map(_in_marked_article, blocks, _get_block_regions(blocks)))
    )


def packed_features(blocks: list[Block]) -> bytes:
    """Encode each block's features as a little-endian bitmask of ``FEATURE_BYTES`` bytes."""
    return b"".join(
        sum(map(FEATURE_BITMASKS.get, names)).to_bytes(FEATURE_BYTES, "little")
        for names in _feature_names(blocks)
    )


def _feature_names(blocks: list[Block]) -> Iterator[list[str]]:
    if not blocks:
        return
    block_regions = _get_block_regions(blocks)
    main_container = _find_main_container(blocks, block_regions)
    outer_container = main_container.parent or main_container
    in_article = list(map(_in_marked_article, blocks, block_regions))
    has_article = any(in_article)
    has_content = CONTENT in block_regions
    title_indices = [i for i, block in enumerate(blocks) if _is_title(block)]
    title_index = min(
        title_indices, key=lambda i: abs(i - main_container.first_block), default=-1
    )

    for i, (block, regions) in enumerate(zip(blocks, block_regions)):
        flags = {
            "always": True,
            "first": i == 0,
            "last": i == len(blocks) - 1,
            "alone": len(blocks) == 1,
            "ends_a_sentence": block.text.endswith(SENTENCE_ENDS),
            "has_copyright_sign": "©" in block.text,
            "in_side_region": regions - CONTENT,
            "in_marked_content": regions == CONTENT,
            "in_marked_article": in_article[i],
            "outside_marked_article": has_article and not in_article[i],
            "outside_marked_content": has_content and not regions & CONTENT,
            "title_in_header_of_content": _is_title(block)
            and regions == CONTENT_HEADER,
            "in_core": main_container.first_block <= i < main_container.end_block,
            "beside_core": outer_container.first_block <= i < outer_container.end_block,
            "before_title": i < title_index,
            "title_before_core": i == title_index and i <= main_container.first_block,
        }
        yield [
            *(name for name, is_set in flags.items() if is_set),
            f"tag:{block.element.block.tag}",
            *(f"within:{tag}" for tag in block.element.tags),
            *(f"region:{name}" for name in regions),
            f"words:{bisect_left(WORD_BINS, block.text.count(' ') + 1)}",
            f"links:{bisect_left(LINK_BINS, block.link_share)}",
        ]


def _is_title(block: Block) -> bool:
    return block.element.block.tag == "h1"


def _non_link_text_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _in_marked_article(block: Block, regions: frozenset[str]) -> bool:
    allowed_regions = CONTENT_HEADER if _is_title(block) else CONTENT
    return "article" in block.element.tags and regions <= allowed_regions


def _get_block_regions(blocks: list[Block]) -> list[frozenset[str]]:
    """Return the regions that each block inherits from its ancestors.

    An element containing the title and most of the text is treated as a page wrapper, so its
    boilerplate regions are ignored even if it is a form or has a class like ``with-sidebar``.
    """
    text_offsets = [0, *accumulate(map(_non_link_text_length, blocks))]
    cumulative_titles = [0, *accumulate(map(_is_title, blocks))]

    def get_element_regions(element: Element) -> frozenset[str]:
        start = element.first_block
        end = element.end_block
        has_main_text = (
            element.tag in ("article", "main")
            or 2 * (text_offsets[end] - text_offsets[start]) > text_offsets[-1]
        )
        is_wrapper = (
            has_main_text
            and cumulative_titles[end] > cumulative_titles[start]
            and element.regions != {"header"}
        )
        return element.regions & CONTENT if is_wrapper else element.regions

    region_cache = {None: frozenset()}
    for block in blocks:
        ancestors = [block.element.named]
        while ancestors[-1] not in region_cache:
            ancestors.append(ancestors[-1].parent.named)
        for ancestor, element in pairwise(reversed(ancestors)):
            region_cache[element] = region_cache[ancestor] | get_element_regions(
                element
            )
    return [region_cache[block.element.named] for block in blocks]


def _find_main_container(
    blocks: list[Block], block_regions: list[frozenset[str]]
) -> Element:
    """Return the container with the most non-link text, downweighting boilerplate regions."""
    scores = Counter()
    for block, regions in zip(blocks, block_regions):
        container = block.element.block
        for _ in range(FLOW_DEPTH):
            container = (
                container.parent.block if container.tag in FLOW_TAGS else container
            )
        scores[container] += _non_link_text_length(block) * (
            0.01 if regions - CONTENT else 1
        )
    return max(scores, key=scores.get)
