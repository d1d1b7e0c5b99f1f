"""Render reports as A4 PDF files."""

import textwrap

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Page geometry and font sizes, in points.
PAGE_WIDTH, PAGE_HEIGHT, MARGIN = 595, 842, 40
TITLE_SIZE, TEXT_SIZE, LINE_SPACING = 14, 10, 1.5

# A Korean font that PDF viewers provide, so it does not need to be embedded.
# Its Latin glyphs (1 to 95) are half-width.
_FONT = (
    "<</Type/Font/Subtype/Type0/BaseFont/HYGoThic-Medium/Encoding/UniKS-UTF16-H"
    "/DescendantFonts[4 0 R]>>",
    "<</Type/Font/Subtype/CIDFontType0/BaseFont/HYGoThic-Medium/FontDescriptor 5 0 R"
    "/CIDSystemInfo<</Registry(Adobe)/Ordering(Korea1)/Supplement 2>>/DW 1000/W[1 95 500]>>",
    "<</Type/FontDescriptor/FontName/HYGoThic-Medium/Flags 6/FontBBox[0 -150 1000 880]"
    "/ItalicAngle 0/Ascent 880/Descent -120/CapHeight 720/StemV 60>>",
)


def to_pdf(document: Column) -> Column:
    """Render a Markdown report column as PDF bytes. Long lines are wrapped, never truncated."""
    return F.pandas_udf(_render_batch, "binary")(document)


def _render_batch(documents: pd.Series) -> pd.Series:
    return documents.map(render_pdf)


def render_pdf(document: str) -> bytes:
    """Render a report's title line and body as a paginated PDF."""
    objects = ["<</Type/Catalog/Pages 2 0 R>>", "", *_FONT]
    page_refs = []
    for content in _page_contents(document):
        objects.append(f"<</Length {len(content)}>>\nstream\n{content}\nendstream")
        objects.append(f"<</Type/Page/Parent 2 0 R/Contents {len(objects)} 0 R>>")
        page_refs.append(f"{len(objects)} 0 R")
    objects[1] = (
        f"<</Type/Pages/Count {len(page_refs)}/Kids[{' '.join(page_refs)}]"
        f"/MediaBox[0 0 {PAGE_WIDTH} {PAGE_HEIGHT}]/Resources<</Font<</F1 3 0 R>>>>>>"
    )

    body = "%PDF-1.5\n"
    xref_entries = "0000000000 65535 f \n"
    for object_number, content in enumerate(objects, start=1):
        xref_entries += f"{len(body):010d} 00000 n \n"
        body += f"{object_number} 0 obj\n{content}\nendobj\n"
    xref_size = len(objects) + 1
    trailer = (
        f"trailer\n<</Size {xref_size}/Root 1 0 R>>\nstartxref\n{len(body)}\n%%EOF\n"
    )
    return f"{body}xref\n0 {xref_size}\n{xref_entries}{trailer}".encode("ascii")


def _page_contents(document: str) -> list[str]:
    title, *lines = document.removeprefix("# ").removesuffix("\n").split("\n")
    pages, baseline = [""], PAGE_HEIGHT - MARGIN
    for font_size, line in [
        (TITLE_SIZE, title),
        *((TEXT_SIZE, line) for line in lines),
    ]:
        glyph_width = font_size / 2 if line.isascii() else font_size
        for segment in textwrap.wrap(
            line, int((PAGE_WIDTH - 2 * MARGIN) / glyph_width)
        ) or [""]:
            if baseline < MARGIN:
                pages.append("")
                baseline = PAGE_HEIGHT - MARGIN
            hex_text = segment.encode("utf-16-be").hex()
            pages[
                -1
            ] += f"BT /F1 {font_size} Tf {MARGIN} {baseline:g} Td <{hex_text}> Tj ET\n"
            baseline -= font_size * LINE_SPACING
    return pages
