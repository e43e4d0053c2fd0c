"""Extract the main text of web pages by wrapper induction over all pages of each host.

1. Parse each page once into text blocks and a *shape*: its token sequence with repetitions collapsed.
2. Aggregate slot statistics by host and shape, reducing a host's millions of pages to a few rows.
3. Align each host's shapes into a wrapper and select the slots that contain the article.
4. Filter each page's blocks to those slots.
"""

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    ceil,
    collect_list,
    count,
    lower,
    pmod,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from flightlens.llm.articles import SlotStats, Region
from flightlens.llm.batches import decoded, map_texts
from flightlens.llm.markup import tokens
from flightlens.llm.tables import null_to_empty
from flightlens.llm.wrappers import (
    Term,
    generalise_wrapper,
    dump_shape,
    infer_page_shape,
    load_shape,
)
from flightlens.operators.combining import lookup_join
from flightlens.workspace import as_table

SHAPES_PER_WRAPPER = 200

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?/*(?:[^/?#@]*@)?([^/?#:]*)"
_PARSED_PAGE_SCHEMA = (
    "struct<shape: string, blocks: array<struct<slot: int, text: string>>, "
    "fillings: array<struct<characters: bigint, linked: bigint, digest: bigint>>>"
)
_WRAPPERS_SCHEMA = (
    "host string, shape_id bigint, wrapper string, article_slots array<int>"
)


def _parse_page(html: str) -> tuple:
    shape, blocks = infer_page_shape(tokens(html))
    slot_by_block, slot_stats = {}, []
    for slot, term in enumerate(shape.slots()):
        slot_by_block |= dict.fromkeys(term.matches, slot)
        slot_blocks = [blocks[index] for index in term.matches]
        text = "".join(block.text for block in slot_blocks)
        slot_stats.append(
            (
                len(text),
                sum(block.linked for block in slot_blocks),
                xxhash.xxh32_intdigest(text.encode()),
            )
        )
    return (
        dump_shape(shape),
        [(slot_by_block[index], block.text) for index, block in enumerate(blocks)],
        slot_stats,
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into `host`, `shape`, `shape_id`, `blocks` with their slots, and slot statistics (`fillings`)."""
    arrow_type = to_arrow_type(DataType.fromDDL(_PARSED_PAGE_SCHEMA))
    parsed_col = map_texts(
        "html",
        lambda batch: pa.array(map(_parse_page, decoded(batch)), arrow_type),
        _PARSED_PAGE_SCHEMA,
    )
    host = lower(regexp_extract(null_to_empty("url"), _HOST_PATTERN, 1))
    parsed_pages = pages.select(
        "page_id", "url", host.alias("host"), parsed_col.alias("reading")
    )
    return parsed_pages.select(
        "page_id",
        "url",
        "host",
        "reading.*",
        xxhash64("reading.shape").alias("shape_id"),
    )


def _load_shapes_with_stats(shapes: pa.Table) -> Iterator[Term]:
    for shape_index, row in enumerate(shapes.to_pylist()):
        shape = load_shape(row["shape"])
        for term in shape.walk():
            term.matches = [SlotStats(shape_index, row["pages"])]
        for term, stats in zip(shape.slots(), row["fillings"]):
            term.matches = [SlotStats(shape_index, row["pages"], **stats)]
        yield shape


def _infer_wrapper(shapes: pa.Table) -> pa.Table:
    shapes = shapes.sort_by([("pages", "descending"), ("shape_id", "ascending")])
    wrapper, *other_shapes = _load_shapes_with_stats(shapes)
    for shape in other_shapes:
        generalise_wrapper(wrapper, shape)
    root_region = Region(wrapper)
    slots = pa.array(
        map(root_region.article_slots, range(len(shapes))), pa.list_(pa.int32())
    )
    expressions = pa.array([wrapper.expression(), *[None] * len(other_shapes)])
    keys = {name: shapes[name] for name in ("host", "shape_id")}
    return pa.table(keys | {"wrapper": expressions, "article_slots": slots})


def infer_wrappers(
    parsed_pages: DataFrame, shapes_per_wrapper: int = SHAPES_PER_WRAPPER
) -> DataFrame:
    """Infer `article_slots` for each `host` and `shape_id` that has text in the output of `parse_pages`.

    The row for a wrapper's most frequent shape also holds its expression, in `wrapper`. A host with more than
    `shapes_per_wrapper` shapes is split across several wrappers, so every page is used and no task has to align
    an entire large site.
    """
    agg_exprs = [
        F.sum("characters").alias("characters"),
        F.sum("linked").alias("linked"),
        F.min("digest").alias("least_digest"),
        F.max("digest").alias("greatest_digest"),
    ]
    slots = parsed_pages.select(
        "host", "shape_id", posexplode("fillings").alias("slot", "filling")
    )
    slot_stats = (
        slots.select("host", "shape_id", "slot", "filling.*")
        .groupBy("host", "shape_id", "slot")
        .agg(*agg_exprs)
    )
    sorted_stats = sort_array(collect_list(struct(*slot_stats.columns[2:])))
    shape_stats = slot_stats.groupBy("host", "shape_id").agg(
        sorted_stats.alias("fillings")
    )

    shapes = parsed_pages.groupBy("host", "shape_id", "shape").agg(
        count("*").alias("pages")
    )
    bucket_counts = shape_stats.groupBy("host").agg(
        ceil(count("*") / shapes_per_wrapper).alias("parts")
    )
    return (
        lookup_join(
            shapes.join(shape_stats, ["host", "shape_id"]), bucket_counts, ["host"]
        )
        .withColumn("part", pmod("shape_id", "parts"))
        .groupBy("host", "part")
        .applyInArrow(_infer_wrapper, _WRAPPERS_SCHEMA)
    )


def extract_main_text(
    pages: DataFrame, shapes_per_wrapper: int = SHAPES_PER_WRAPPER
) -> DataFrame:
    """Return `page_id`, `url` and `text`: the article and headline from each page's full `html`, without boilerplate.

    HTML entities are decoded, whitespace is collapsed, and blocks are joined with a space in document order.
    Each input row produces one output row regardless of its id, and other columns are ignored. A page that is null,
    empty or has no article produces an empty string. Pages without a usable URL are treated as one host, and a
    host with a single page uses that page as its wrapper.
    """
    parsed_pages = as_table(parse_pages(pages))
    article_slots = as_table(
        infer_wrappers(parsed_pages, shapes_per_wrapper).drop("wrapper")
    )
    article_blocks = F.filter(
        "blocks", lambda block: array_contains("article_slots", block["slot"])
    )
    text = array_join(article_blocks["text"], " ").alias("text")
    return parsed_pages.join(article_slots, ["host", "shape_id"], "left").select(
        "page_id", "url", text
    )
