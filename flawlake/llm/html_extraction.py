"""Extract layout-preserving plain text from HTML. Pages are processed independently, so no shuffle is needed."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flawlake.llm.documents import column_ddl, slice_batch, text_or_empty
from flawlake.llm.html_layout import visible_text
from flawlake.llm.html_styles import apply_styles
from flawlake.llm.html_tree import build_tree

_SLICE_BYTES = 8 * 1024 * 1024


def extract_text(pages: DataFrame) -> DataFrame:
    """Return each row's ``page_id`` and all visible ``text`` extracted from its ``html``.

    Paragraphs, headings and tables are separated by a blank line, and other blocks start a new line.
    List items are prefixed with a dash or number and indented by level; table cells are aligned in columns.
    Content that is unconditionally hidden by attributes, inline styles or embedded style sheets is omitted.
    Malformed markup is parsed as browsers parse it. Null, empty or invisible pages produce an empty string.
    Pages of any length or nesting depth are processed in full, and null or duplicate ids are passed through.
    """
    encoded_pages = pages.select(
        "page_id", text_or_empty("html").cast("binary").alias("html")
    )
    return encoded_pages.mapInArrow(
        _extract_text_batches, f"{column_ddl(pages, 'page_id')}, text string"
    )


def page_text(page: str) -> str:
    """Extract the visible text from a single HTML page."""
    root = build_tree(page)
    apply_styles(root)
    return visible_text(root)


def _extract_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in slice_batch(
            batch, pc.binary_length(batch["html"]), _SLICE_BYTES
        ):
            texts = [
                page_text(page.as_py().decode(errors="replace"))
                for page in batch_slice["html"]
            ]
            yield pa.record_batch({"page_id": batch_slice["page_id"], "text": texts})
