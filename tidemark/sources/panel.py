"""Staged wide CSV panels, stored one text line per row.

A file's first line is the header: ``Date`` and, per ticker T, the columns
``Open_T, High_T, Low_T, Close_T, Adj_Close_T, Volume_T``. Lines split on
commas with no quoting. The header of each file is parsed once into an array
and the ticker column positions are resolved there; every data line then
joins its file's header and picks its cells by position, so a file is never
gathered in one task and no cell-level join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import blank_to_null, parse_number, parse_whole_number

FIELDS = ["Open", "High", "Low", "Close", "Adj_Close", "Volume"]

# Field prefixes of a header name; Adj_Close is tried before Close.
_FIELD_NAME = r"^(Open|High|Low|Adj_Close|Close|Volume)_(.+)$"

PANEL_BAR_COLUMNS = ["file_id", "symbol", "bar_date", "open", "high", "low", "close",
                     "adj_close", "volume"]


def headers(lines: DataFrame) -> DataFrame:
    """One row per file with its header names as an array."""
    return lines.filter(F.col("line_no") == 1).select(
        "file_id", F.split(F.col("line"), ",", -1).alias("names"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their cells and the date parsed from the first cell."""
    cells = F.split(F.col("line"), ",", -1)
    return lines.filter(F.col("line_no") > 1).select(
        "file_id", "line_no", cells.alias("cells"),
        F.try_to_date(cells[0], "yyyy-MM-dd").alias("bar_date"))


def wide_csv_scan(lines: DataFrame) -> DataFrame:
    """One typed cell per data line and header column other than ``Date``."""
    joined = data_lines(lines).join(headers(lines), "file_id")
    cells = F.transform(
        F.slice(F.col("names"), 2, F.greatest(F.size("names") - 1, F.lit(0))),
        lambda name, i: F.struct(name.alias("column_name"),
                                 F.get(F.col("cells"), i + 1).alias("cell")))
    out = joined.select("file_id", "line_no", "bar_date", F.inline(cells))
    return out.withColumn("cell", blank_to_null("cell"))


def _position(names: Column, name: Column) -> Column:
    return F.array_position(names, name).cast("int")


def ticker_columns(lines: DataFrame) -> DataFrame:
    """Per file, each ticker that has a ``Close_T`` column with its field positions (0 = absent)."""
    h = headers(lines)
    tickers = F.transform(
        F.filter(F.col("names"), lambda n: n.startswith("Close_")),
        lambda n: F.struct(
            F.substring(n, 7, 1 << 30).alias("symbol"),
            *[_position(F.col("names"), F.concat(F.lit(f"{f}_"), F.substring(n, 7, 1 << 30)))
              .alias(f.lower()) for f in FIELDS]))
    return h.select("file_id", tickers.alias("tickers"))


def _cell_at(pos: str) -> Column:
    return blank_to_null(F.get(F.col("cells"), F.col(f"t.{pos}") - 1))


def _ticker_rows(lines: DataFrame) -> DataFrame:
    joined = data_lines(lines).join(ticker_columns(lines), "file_id")
    return joined.select("file_id", "line_no", "bar_date", "cells",
                         F.explode("tickers").alias("t"))


def wide_to_long(lines: DataFrame) -> DataFrame:
    """One close text and volume per file, data line and ticker."""
    rows = _ticker_rows(lines)
    return rows.select(
        "file_id", "bar_date", F.col("t.symbol").alias("symbol"),
        _cell_at("close").alias("close_text"),
        parse_whole_number(_cell_at("volume")).alias("volume"))


def _panel_cells(lines: DataFrame) -> DataFrame:
    rows = _ticker_rows(lines)
    return rows.select(
        "file_id", F.col("t.symbol").alias("symbol"), "bar_date",
        _cell_at("close").alias("close_text"),
        *[parse_number(_cell_at(f)).alias(f) for f in ("open", "high", "low")],
        parse_number(_cell_at("close")).alias("close"),
        parse_number(_cell_at("adj_close")).alias("adj_close"),
        parse_whole_number(_cell_at("volume")).alias("volume"))


def panel_ingest(lines: DataFrame) -> DataFrame:
    """Clean long bars from the wide files: rows whose close cell is a valid number."""
    return _panel_cells(lines).filter(F.col("close").isNotNull()).select(*PANEL_BAR_COLUMNS)


def panel_rejects(lines: DataFrame) -> DataFrame:
    """Rows whose close cell is present but not a valid number."""
    return _panel_cells(lines).filter(
        F.col("close").isNull() & F.col("close_text").isNotNull()
    ).select("file_id", "symbol", "bar_date", "close_text")


def panel_skipped_columns(lines: DataFrame) -> DataFrame:
    """Tickers that have some field columns but lack Close or Volume."""
    h = headers(lines)
    names = h.select("file_id", F.explode(F.slice("names", 2, 1 << 30)).alias("name"))
    parsed = names.select(
        "file_id", F.regexp_extract("name", _FIELD_NAME, 1).alias("field"),
        F.regexp_extract("name", _FIELD_NAME, 2).alias("symbol"),
    ).filter(F.col("field") != "")
    per = parsed.groupBy("file_id", "symbol").agg(F.collect_set("field").alias("fields"))
    wanted = F.array(*[F.lit(f) for f in FIELDS])
    missing = F.filter(wanted, lambda f: ~F.array_contains(F.col("fields"), f))
    return per.filter(
        ~F.array_contains("fields", "Close") | ~F.array_contains("fields", "Volume")
    ).select("file_id", "symbol", F.array_join(missing, ",").alias("missing"))


def panel_download_reconcile(panel_bars: DataFrame, bars: DataFrame,
                             rel_tol: float = 1e-9) -> DataFrame:
    """File closes that are missing from the clean downloads or differ from them."""
    dl = bars.select("symbol", "bar_date", F.col("close").alias("download_close"))
    joined = panel_bars.select("file_id", "symbol", "bar_date",
                               F.col("close").alias("file_close")).join(
        dl, ["symbol", "bar_date"], "left")
    diff = F.abs(F.col("file_close") - F.col("download_close"))
    scale = F.greatest(F.abs("file_close"), F.abs("download_close"))
    issue = (F.when(F.col("download_close").isNull(), F.lit("missing_in_download"))
             .when(diff > F.lit(rel_tol) * scale, F.lit("close_differs")))
    return joined.select("file_id", "symbol", "bar_date", issue.alias("issue"),
                         "file_close", "download_close").filter(F.col("issue").isNotNull())


def union_results(download_bars: DataFrame, panel_bars: DataFrame) -> DataFrame:
    """Stack downloaded and file bars by column name, keeping every row."""
    a = download_bars.withColumn("source", F.lit("download"))
    b = panel_bars.withColumn("source", F.lit("file"))
    cols = ["source", "symbol", "bar_date", "open", "high", "low", "close", "adj_close",
            "volume", "fetch_id", "fetched_at", "file_id"]
    return a.unionByName(b, allowMissingColumns=True).select(*cols)


SYMBOLS_PER_FILE = 100


def wide_lines(bars: DataFrame, symbols_per_file: int = SYMBOLS_PER_FILE) -> DataFrame:
    """All bars as wide CSV files, one row per text line: ``file_id``, ``line_no``, ``line``.

    Each file aligns the bars of up to ``symbols_per_file`` symbols on their dates, so its
    width is bounded however many symbols there are. Its header is ``Date`` and six fields
    per symbol; a symbol without a bar on a date leaves its cells empty.
    """
    nth = F.row_number().over(Window.orderBy("symbol")) - 1
    places = bars.select("symbol").distinct().select(
        "symbol", F.floor(nth / symbols_per_file).alias("file_id"), (nth % symbols_per_file).alias("nth"))
    members = places.groupBy("file_id").agg(
        F.array_sort(F.collect_list(F.struct("nth", "symbol")))["symbol"].alias("symbols"))
    cells = F.array_join(F.array(*[F.col(f.lower()).cast("string") for f in FIELDS]), ",", "")
    rows = (bars.join(places, "symbol").groupBy("file_id", "bar_date")
            .agg(F.map_from_entries(F.collect_list(F.struct("nth", cells))).alias("cells"))
            .join(members, "file_id")
            .select("file_id", "bar_date", F.concat_ws(
                ",", F.date_format("bar_date", "yyyy-MM-dd"),
                F.transform("symbols", lambda s, i: F.coalesce(
                    F.try_element_at("cells", i), F.lit("," * (len(FIELDS) - 1))))).alias("line")))
    header = members.select("file_id", F.lit(None).cast("date").alias("bar_date"), F.concat_ws(
        ",", F.lit("Date"), F.flatten(F.transform("symbols", lambda s: F.array(
            *[F.concat(F.lit(f"{f}_"), s) for f in FIELDS])))).alias("line"))
    order = Window.partitionBy("file_id").orderBy(F.asc_nulls_first("bar_date"))
    return header.unionByName(rows).select("file_id", F.row_number().over(order).alias("line_no"), "line")


# Reference SQL for the cell scan, over a view named panel_lines.
WIDE_CSV_SCAN_SQL = """
WITH h AS (SELECT file_id, string_split(line, ',') AS names FROM panel_lines WHERE line_no = 1),
d AS (SELECT file_id, line_no, string_split(line, ',') AS cells FROM panel_lines WHERE line_no > 1),
x AS (
  SELECT d.file_id, d.line_no, try_strptime(d.cells[1], '%Y-%m-%d')::DATE AS bar_date,
         h.names, d.cells, unnest(generate_series(2, len(h.names))) AS i
  FROM d JOIN h USING (file_id)
)
SELECT file_id, line_no, bar_date, names[i] AS column_name, nullif(cells[i], '') AS cell FROM x
"""
