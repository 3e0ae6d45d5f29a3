"""Extract the main text of web pages by inferring a template for each host (Arasu and Garcia-Molina, 2003).

Tokens that a template emits together occur equally often on every page, so they share an occurrence vector. Each
host's tokens are grouped into equivalence classes by that vector. Vectors are aggregated into a hash signature rather
than materialized, so a host can have any number of pages. Each page is then matched against the classes to extract
the content of its slots.
"""

import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    bool_and,
    col,
    collect_list,
    count,
    length,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from yieldgap.llm import urls
from yieldgap.llm.arrays import rebatch_by_size
from yieldgap.llm.frames import broadcast_if_small, utf8_bytes
from yieldgap.llm.page_slots import PageLayout, Template
from yieldgap.operators.skew import skew_aware_join
from yieldgap.parallel import expand_rows
from yieldgap.sources.scratch import materialize

CHUNK_BYTES = 4 << 20
OCCURRENCES_SCHEMA = "host string, page long, role long, is_text boolean, times int, first int, prose double, opens int"


def infer_templates(
    pages: DataFrame, min_support: float = 0.1, min_text_pages: int = 4
) -> DataFrame:
    """Return each ``host`` and its ``template``, a JSON array of equivalence classes with their tokens in page order.

    A class must contain markup and occur on at least two pages and a ``min_support`` fraction of the host's pages.
    This bounds template size by the average page size divided by ``min_support``. Text tokens must occur on at least
    ``min_text_pages`` pages, since fewer pages may share a line by chance. Hosts with no class and pages with no host
    get no template.
    """
    host_pages = pages.select(
        urls.host(col("url")).alias("host"),
        xxhash64("page_id", "html"),
        utf8_bytes("html"),
    )
    host_pages = host_pages.filter(col("host") != "")
    occurrences = expand_rows(
        host_pages, _iter_token_occurrences, StructType.fromDDL(OCCURRENCES_SCHEMA)
    )
    token_stats = occurrences.groupBy("host", "role", "is_text").agg(
        count("*").alias("support"),
        xxhash64(F.sum("times"), bit_xor(xxhash64("page", "times"))).alias("signature"),
        F.sum("first").alias("order"),
        avg("prose").alias("prose"),
        avg("opens").alias("opens"),
        (F.max("times") > 1).alias("repeats"),
    )
    candidates = token_stats.filter(
        col("support") >= when(col("is_text"), min_text_pages).otherwise(2)
    )
    page_counts = host_pages.groupBy("host").agg(count("*").alias("n_pages"))
    frequent = skew_aware_join(candidates, page_counts, ["host"], "inner").filter(
        col("support") >= min_support * col("n_pages")
    )
    sorted_tokens = sort_array(
        collect_list(struct("order", "role", "prose", "opens", "repeats"))
    )
    classes = frequent.groupBy("host", "support", "signature").agg(
        transform(sorted_tokens, lambda token: token.dropFields("order")).alias(
            "tokens"
        ),
        bool_and("is_text").alias("only_text"),
    )
    template = to_json(sort_array(collect_list("tokens"))).alias("template")
    return classes.filter(~col("only_text")).groupBy("host").agg(template)


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and article ``text`` for each row, inferring ``templates`` from the pages if omitted.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines. Null pages and pages with no article return an empty string. Pages with no template fall back to their
    own markup. Pages are never truncated, and duplicate rows are preserved.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parse_template = lru_cache(maxsize=1024)(
            lambda template_json: Template(json.loads(template_json or "[]"))
        )
        for chunk in rebatch_by_size(batches, "html", CHUNK_BYTES):
            rows = zip(chunk["template"].to_pylist(), chunk["html"].to_pylist())
            texts = pa.array(
                [
                    parse_template(template).main_text(PageLayout(html))
                    for template, html in rows
                ],
                pa.string(),
            )
            yield chunk.select(["page_id", "url"]).append_column("text", texts)

    templates = (
        materialize(infer_templates(pages))
        if templates is None
        else templates.select("host", "template")
    )
    host_pages = pages.select(
        "page_id", "url", urls.host(col("url")).alias("host"), utf8_bytes("html")
    )
    joined = host_pages.join(
        broadcast_if_small(templates, length("host") + length("template")),
        "host",
        "left",
    )
    return joined.mapInArrow(
        extract, host_pages.select("page_id", "url").schema.add("text", "string")
    )


def _iter_token_occurrences(host: str, page: int, html: bytes) -> Iterator[tuple]:
    """Yield one row per distinct token role, holding this page's entry in the role's occurrence vector."""
    layout = PageLayout(html)
    role_counts = Counter(token.role for token in layout.page.tokens)
    prose_weights = {
        element.path: weight
        for element, weight in sorted(layout.prose.items(), key=lambda pair: pair[1])
    }
    opener_paths = {element.path for element in layout.openers(layout.blocks)}
    for position, (role, text) in enumerate(
        (token.role, token.text) for token in layout.page.tokens
    ):
        if role in role_counts:
            yield host, page, role, bool(text), role_counts.pop(
                role
            ), position, prose_weights.get(role, 0.0), int(role in opener_paths)
