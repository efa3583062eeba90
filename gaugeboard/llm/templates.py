"""Extract the main text of web pages by inferring each host's template.

Implements Arasu and Garcia-Molina, "Extracting structured data from web pages" (SIGMOD 2003).

1. A token is a start tag, end tag or text block, identified by its path. Its occurrence vector holds its count on
   each page of the host. Vectors are reduced to hashes, so a large host is aggregated like any other key.
2. Tokens with equal vectors form an equivalence class. Frequent classes with multiple tokens are candidates.
3. A class is valid if its tokens have a consistent order and nest within the other classes. Valid classes make up
   the template.
4. Text in the template is boilerplate. All other text is assigned to the slot of the nearest template container.
   The slot with the most prose, across the host and on the page, is selected as the article.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    bit_xor,
    coalesce,
    col,
    collect_list,
    dense_rank,
    inline,
    lit,
    lower,
    map_from_entries,
    regexp_extract,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from gaugeboard.llm.batches import apply_text_udf, slice_batches, sanitize_text
from gaugeboard.llm.markup import TextBlock, Element, Page
from gaugeboard.operators.joins import LookupTable
from gaugeboard.workspace import materialize_and_release

# A class is valid if at least this fraction of the pages containing it agree on its order and nesting.
MIN_VALID_FRACTION = 0.9

# Weight multiplier for slots inside <article> or <main>, and a smoothing prior added to each slot's character count.
_DECLARED_WEIGHT = 4
_PRIOR_CHARS = 20
# A slot with at most this fraction of its sibling group's weight is treated as one part of a multi-part article.
_EVEN_SHARE = 0.55

_OUTLINE_TYPE = pa.struct(
    {"tokens": pa.list_(pa.int64()), "prose": pa.list_(pa.int32())}
)
_SHAPES_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "class_id": pa.int32(),
        "shape": pa.int64(),
        "pages": pa.int64(),
    }
)


class TemplateToken(NamedTuple):
    """A template token's equivalence class, page count, and mean length of the prose it directly contains."""

    class_id: int
    pages: int
    prose: int


Template = dict[int, TemplateToken]


def extract_main_text(
    pages_df: DataFrame, min_pages: int = 3, min_page_fraction: float = 0.25
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each input row of ``page_id``, ``url`` and ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by a blank line.
    Hidden elements and those marked as menus, ads, comments and similar are always excluded. If a host has no
    template, or a URL has no host, the page's own containers are used as slots.

    Null HTML and pages without an article produce empty text. Null ids and duplicate rows pass through, and other
    columns are ignored. Ties between slots are broken by document order.
    """
    host_pages_df = _with_host(pages_df)
    joined_df = _build_template_lookup(
        infer_templates(pages_df, min_pages, min_page_fraction)
    ).attach(host_pages_df, "left")

    def extract_batch(htmls: pa.Array, templates: pa.Array) -> pa.Array:
        return pa.array(
            map(main_text, map(Page, htmls.to_pylist()), _decode_templates(templates)),
            pa.string(),
        )

    text_col = apply_text_udf(
        extract_batch, "STRING", col("html"), coalesce("template", lit("{}"))
    )
    return joined_df.select("page_id", "url", text_col.alias("text"))


def infer_templates(
    pages_df: DataFrame, min_pages: int = 3, min_page_fraction: float = 0.25
) -> DataFrame:
    """Return the ``host``, ``token`` and ``TemplateToken`` fields of every token in a valid class.

    A class must appear on at least ``min_pages`` distinct pages and ``min_page_fraction`` of its host's pages. This
    bounds a template to the size of ``1 / min_page_fraction`` average pages, regardless of the host's page count.
    """
    host_pages_df = _with_host(pages_df).filter(col("host") != "")
    outline_col = apply_text_udf(
        _extract_outlines, "tokens ARRAY<LONG>, prose ARRAY<INT>", col("html")
    )
    outlines_df = host_pages_df.select(
        "host", xxhash64("html").alias("page"), outline_col.alias("outline")
    )
    outlines_df = materialize_and_release(
        outlines_df.dropDuplicates(["host", "page"]).select("host", "page", "outline.*")
    )
    candidates_df = materialize_and_release(
        _find_frequent_classes(outlines_df, min_pages, min_page_fraction)
    )

    def count_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "template"):
            page_shapes = map(
                class_shapes,
                batch["tokens"].to_pylist(),
                _decode_templates(batch["template"]),
            )
            hosts = batch["host"].to_pylist()
            shape_counts = Counter(
                (host, *item)
                for host, shapes in zip(hosts, page_shapes)
                for item in shapes.items()
            )
            rows = [
                dict(zip(_SHAPES_SCHEMA.names, (*key, count)))
                for key, count in shape_counts.items()
            ]
            yield pa.RecordBatch.from_pylist(rows, _SHAPES_SCHEMA)

    shapes_df = _build_template_lookup(candidates_df).attach(
        outlines_df.select("host", "tokens")
    )
    shapes_df = shapes_df.mapInArrow(
        count_shapes, "host STRING, class_id INT, shape LONG, pages LONG"
    )
    support_df = shapes_df.groupBy("host", "class_id", "shape").agg(
        F.sum("pages").alias("agreeing")
    )
    valid_df = candidates_df.join(support_df, ["host", "class_id"]).filter(
        col("agreeing") >= MIN_VALID_FRACTION * col("pages")
    )
    return valid_df.select("host", "token", *TemplateToken._fields)


def class_shapes(tokens: list[int], template: Template) -> dict[int, int]:
    """Return a hash of the token order for each class that is well formed on a page.

    A well-formed class always repeats its tokens in the same order. If occurrences of two classes overlap and neither
    is nested between two adjacent tokens of the other, the less frequent class is dropped.
    """
    tokens = [token for token in tokens if token in template]
    sequences = defaultdict(list)
    for token in tokens:
        sequences[template[token].class_id].append(token)
    orders = {
        class_id: list(dict.fromkeys(sequence))
        for class_id, sequence in sequences.items()
    }
    orders = {
        key: order
        for key, order in orders.items()
        if sequences[key] == order * (len(sequences[key]) // len(order))
    }

    stack: list[TemplateToken] = []
    for token in tokens:
        token_info = template[token]
        if token_info.class_id in orders and token == orders[token_info.class_id][0]:
            stack.append(token_info)
        while (
            token_info.class_id in orders and stack[-1].class_id != token_info.class_id
        ):
            less_frequent = min(stack[-1], token_info, key=lambda entry: entry.pages)
            stack = [
                entry for entry in stack if entry.class_id != less_frequent.class_id
            ]
            del orders[less_frequent.class_id]
        if token_info.class_id in orders and token == orders[token_info.class_id][-1]:
            stack.pop()
    return {class_id: hash(tuple(order)) for class_id, order in orders.items()}


def main_text(page: Page, template: Template) -> str:
    """Return the text of the page's main slot, preceded by its title."""

    def is_boilerplate(block: TextBlock) -> bool:
        text = template.get(block.role)
        tag = template.get(block.element.role)
        return text is not None and (
            block.element is page.root
            or tag is not None
            and tag.class_id == text.class_id
        )

    slots = _assign_slots(page, template)
    blocks = [block for block in page.blocks if not block.element.is_furniture]
    main_region = _find_main_region(
        page, slots, _compute_slot_weights(slots, blocks, template, is_boilerplate)
    )

    content = [
        block
        for block in blocks
        if block.element in main_region and not _is_menu_entry(block)
    ]
    # If the slot contains only boilerplate, all of the host's pages carry the same article, so keep it.
    selected = {
        block
        for block in content
        if block.element.tag == "h1" or not is_boilerplate(block)
    }
    if all(map(is_boilerplate, content)):
        selected.update(content)
    if content and not any(block.element.tag == "h1" for block in content):
        selected.update(
            _find_title_and_lead(
                [
                    block
                    for block in blocks[: blocks.index(content[0])]
                    if not is_boilerplate(block)
                ]
            )
        )
    return "\n\n".join(block.text for block in blocks if block in selected)


def _with_host(pages_df: DataFrame) -> DataFrame:
    host_col = lower(
        regexp_extract(sanitize_text("url"), r"^[^/?#]*//(?:[^/?#@]*@)?([^/?#:]*)", 1)
    )
    return pages_df.select(
        "page_id", "url", sanitize_text("html").alias("html"), host_col.alias("host")
    )


def _extract_outlines(htmls: pa.Array) -> pa.Array:
    """Return each page's tokens and the length of the prose directly in each (null after its first occurrence)."""
    outlines = []
    for page in map(Page, htmls.to_pylist()):
        slots, prose_chars = _assign_slots(page, {}), dict.fromkeys(
            [page.root.role, *page.tokens], 0
        )
        for block in page.blocks:
            prose_chars[slots[block.element].role] += (
                0 if block.element.is_furniture else block.prose_chars
            )
        outlines.append(
            (page.tokens, [prose_chars.pop(token, None) for token in page.tokens])
        )
    return pa.array(outlines, _OUTLINE_TYPE)


def _find_frequent_classes(
    outlines_df: DataFrame, min_pages: int, min_page_fraction: float
) -> DataFrame:
    tokens_df = outlines_df.select(
        "host", "page", inline(arrays_zip("tokens", "prose")).alias("token", "prose")
    )
    # The first hash identifies the set of pages containing the token; the second captures its count per page.
    vectors_df = tokens_df.groupBy("host", "token").agg(
        bit_xor(when(col("prose").isNotNull(), col("page"))).alias("which"),
        F.sum(shiftright("page", 40)).alias("how_often"),
        F.count("prose").alias("pages"),
        avg("prose").cast("long").alias("prose"),
    )
    page_count_lookup = LookupTable(
        outlines_df.groupBy("host").agg(F.count("*").alias("host_pages")), ["host"]
    )
    frequent_df = page_count_lookup.attach(
        materialize_and_release(vectors_df.filter(col("pages") >= min_pages))
    )
    frequent_df = frequent_df.filter(
        col("pages") >= min_page_fraction * col("host_pages")
    )
    vector_window = Window.partitionBy("host").orderBy("which", "how_often")
    class_size_col = F.count("*").over(
        vector_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    classes_df = frequent_df.withColumns(
        {"class_id": dense_rank().over(vector_window), "size": class_size_col}
    )
    return classes_df.filter(col("size") > 1).select(
        "host", "token", *TemplateToken._fields
    )


def _build_template_lookup(tokens_df: DataFrame) -> LookupTable:
    entries = collect_list(struct("token", array(*TemplateToken._fields)))
    return LookupTable(
        tokens_df.groupBy("host").agg(
            to_json(map_from_entries(entries)).alias("template")
        ),
        ["host"],
    )


def _decode_templates(templates: pa.Array) -> list[Template]:
    encoded = templates.dictionary_encode()
    parsed = map(json.loads, encoded.dictionary.to_pylist())
    distinct = [
        {int(token): TemplateToken(*fields) for token, fields in template.items()}
        for template in parsed
    ]
    return [distinct[index] for index in encoded.indices.to_pylist()]


def _assign_slots(page: Page, template: Template) -> dict[Element, Element]:
    """Map each element to its nearest enclosing template container, falling back to the nearest container."""
    slots = {page.root: page.root}
    for element in page.elements:
        parent_slot = slots[element.parent]
        is_slot = element.is_container and (
            element.role in template or parent_slot.role not in template
        )
        slots[element] = element if is_slot else parent_slot
    return slots


def _compute_slot_weights(
    slots: dict[Element, Element],
    blocks: list[TextBlock],
    template: Template,
    is_boilerplate: Callable[[TextBlock], bool],
) -> dict[Element, float]:
    """Weight slots by the geometric mean of page and host prose length. Boilerplate counts once across all pages."""
    prose_chars = Counter()
    duplicate_chars = Counter()
    for block in blocks:
        prose_chars[slots[block.element]] += block.prose_chars
        if is_boilerplate(block):
            duplicate_chars[slots[block.element]] += block.prose_chars * (
                1 - 1 / template[block.role].pages
            )

    def compute_weight(slot: Element) -> float:
        host_mean = (
            template[slot.role].prose if slot.role in template else prose_chars[slot]
        )
        page_chars, host_chars = (
            max(n - duplicate_chars[slot], 0) + _PRIOR_CHARS
            for n in (prose_chars[slot], host_mean)
        )
        return math.sqrt(page_chars * host_chars) * (
            _DECLARED_WEIGHT if slot.article else 1
        )

    return {
        slot: compute_weight(slot)
        for slot in dict.fromkeys(slots.values())
        if not slot.is_furniture
    }


def _find_main_region(
    page: Page, slots: dict[Element, Element], weights: dict[Element, float]
) -> set[Element]:
    """Return the elements of the highest-weighted slot, its enclosing article, and any siblings that continue it.

    Siblings with matching names are included. Unnamed siblings may be layout containers, so they are included only
    if none of them dominates by weight.
    """
    main = max(weights, key=weights.get)
    if main is page.root:
        return {element for element, slot in slots.items() if slot is main}
    sibling_key = (main.parent, main.tag, main.names)
    siblings = [
        element
        for element in page.elements
        if (element.parent, element.tag, element.names) == sibling_key
    ]
    region = {main.article if main.article and main.article.tag == "article" else main}
    is_multipart = main.parent.tag and weights[main] <= _EVEN_SHARE * sum(
        weights.get(slot, 0) for slot in siblings
    )
    if main.names or main.tag == "section" or is_multipart:
        region.update(siblings)
    for element in page.elements:
        if element.parent in region:
            region.add(element)
    return region


def _find_title_and_lead(preceding_blocks: list[TextBlock]) -> list[TextBlock]:
    """Return the last ``h1`` block before the main slot and the sibling paragraphs that follow it."""
    title_indices = [
        index
        for index, block in enumerate(preceding_blocks)
        if block.element.tag == "h1"
    ]
    if not title_indices:
        return []
    title, *following_blocks = preceding_blocks[title_indices[-1] :]
    siblings = (
        block
        for block in following_blocks
        if block.element.parent is title.element.parent
    )
    return [title, *(block for block in siblings if block.element.tag == "p")]


def _is_menu_entry(block: TextBlock) -> bool:
    is_body_text = block.element.article or block.element.tag in (
        "p",
        "h1",
        "h2",
        "h3",
        "h4",
        "h5",
        "h6",
    )
    return not is_body_text and 3 * block.prose_chars < len(block.text)
