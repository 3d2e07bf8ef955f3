"""Ranking tables from fetched web pages.

Pages are parsed where they sit, inside Arrow-batched ``mapInPandas`` tasks, with
the standard library's HTML parser; only the long-form cells leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import ship_package

CELL_SCHEMA = "page_id long, row_no int, header string, cell string"

# Headers of the infrastructure ranking table, as published on the ranking pages.
RANKING_HEADERS = [
    "Rank", "Country", "Overall Infrastructure Score", "Basic Infrastructure Score",
    "Technological Infrastructure Score", "Scientific Infrastructure Score",
    "Health and Environment Score", "Education Score",
]
SCORE_HEADERS = RANKING_HEADERS[2:]


class _FirstTable(HTMLParser):
    """Collects thead headers and tbody rows of the first table with a CSS class token."""

    def __init__(self, css_class: str):
        super().__init__(convert_charrefs=True)
        self.css_class = css_class
        self.depth = 0            # nesting depth of tables inside the target (1 = target itself)
        self.done = False
        self.section = None       # "thead" / "tbody"
        self.headers: list[str] = []
        self.rows: list[list[str]] = []
        self.cell: list[str] | None = None
        self.cell_tag = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            if self.depth:
                self.depth += 1
            else:
                classes = (dict(attrs).get("class") or "").split()
                if self.css_class in classes:
                    self.depth = 1
            return
        if self.depth != 1:
            return
        if tag in ("thead", "tbody"):
            self.section = tag
        elif tag == "tr" and self.section == "tbody":
            self.rows.append([])
        elif tag in ("td", "th"):
            self._close_cell()
            if (self.section == "thead" and tag == "th") or (self.section == "tbody" and self.rows):
                self.cell, self.cell_tag = [], tag

    def handle_endtag(self, tag):
        if self.done or not self.depth:
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self._close_cell()
                self.done = True
            return
        if self.depth != 1:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag in ("thead", "tbody"):
            self._close_cell()
            self.section = None
        elif tag == "tr":
            self._close_cell()

    def handle_data(self, data):
        if self.cell is not None and self.depth >= 1:
            self.cell.append(data)

    def _close_cell(self):
        if self.cell is None:
            return
        text = "".join(self.cell).strip()
        if self.section == "thead":
            self.headers.append(text)
        elif self.section == "tbody" and self.rows:
            self.rows[-1].append(text)
        self.cell, self.cell_tag = None, None


def parse_first_table(html: str, css_class: str) -> tuple[list[str], list[list[str]]]:
    """Headers and body rows of the first table whose class list holds ``css_class``."""
    parser = _FirstTable(css_class)
    parser.feed(html or "")
    parser.close()
    parser._close_cell()
    if not parser.depth and not parser.done:
        return [], []
    return parser.headers, parser.rows


def _cells(css_class: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = {"page_id": [], "row_no": [], "header": [], "cell": []}
            for page_id, html in zip(batch["page_id"], batch["html"]):
                headers, rows = parse_first_table(html, css_class)
                for row_no, cells in enumerate(rows, start=1):
                    for header, cell in zip(headers, cells):
                        out["page_id"].append(page_id)
                        out["row_no"].append(row_no)
                        out["header"].append(header)
                        out["cell"].append(cell)
            if out["page_id"]:
                yield pd.DataFrame({
                    "page_id": pd.Series(out["page_id"], dtype="int64"),
                    "row_no": pd.Series(out["row_no"], dtype="int32"),
                    "header": pd.Series(out["header"], dtype="object"),
                    "cell": pd.Series(out["cell"], dtype="object"),
                })
    return run


def html_table(pages: DataFrame, css_class: str = "wpr-table", id_col: str = "page_id",
               html_col: str = "html") -> DataFrame:
    """(page_id, row_no, header, cell) for the first matching table of every page."""
    ship_package(pages.sparkSession)
    src = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(html_col).alias("html"))
    return src.mapInPandas(_cells(css_class), CELL_SCHEMA)


def extract_infrastructure(pages: DataFrame, css_class: str = "wpr-table") -> DataFrame:
    """One row per ranked country: Rank, Country and the six scores as doubles.

    A url fetched more than once counts once, from its latest fetch (then the larger
    page_id). Scores that are empty or not numbers become NULL.
    """
    latest = pages.groupBy("url").agg(
        F.max(F.struct("fetched_at", "page_id")).getField("page_id").alias("page_id"))
    cells = html_table(pages.join(latest, "page_id", "left_semi"), css_class)
    picked = cells.groupBy("page_id", "row_no").agg(
        *[F.max(F.when(F.col("header") == h, F.col("cell"))).alias(h) for h in RANKING_HEADERS])
    return picked.select(
        F.expr("try_cast(Rank as int)").alias("Rank"),
        F.col("Country"),
        *[F.expr(f"try_cast(`{h}` as double)").alias(h) for h in SCORE_HEADERS],
    )
