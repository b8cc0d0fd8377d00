"""Raw CSV feed lines: classify, validate and type them.

Each delivered CSV file arrives as rows of ``(file_name, line_no,
received_at, line)``.  A line is a header, a blank line, a data row or a
malformed line.  Splitting, trimming, unquoting and validation are all
built-in string expressions, so parsing is one pass inside whole-stage code
generation.  A file listed twice yields each ``(file_name, line_no)`` twice
with identical content.  Lines are filtered before such copies are removed,
so only the rows and columns that a job returns are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricescope.functions import day_of_text


@dataclass(frozen=True)
class FeedLayout:
    """Column names of one feed, in file order, and which are numeric."""

    name: str
    columns: tuple[str, ...]
    date_column: str
    decimal_columns: tuple[str, ...]
    integer_columns: tuple[str, ...] = ()

    @property
    def header(self) -> str:
        return ",".join(self.columns)


ORDER_FEED = FeedLayout("orders", ("prod_id", "date_order_str", "qty_order", "revenue"),
                        "date_order_str", ("qty_order", "revenue"))
QUOTE_FEED = FeedLayout("quotes",
                        ("prod_id", "date_extraction_str", "competitor", "competitor_price", "pay_type"),
                        "date_extraction_str", ("competitor_price",), ("pay_type",))

DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
"""Optional sign, digits, optional fraction, optional exponent with digits."""
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def clean_field(raw: Column) -> Column:
    """Trims spaces and tabs (and a trailing CR), then removes one pair of
    surrounding double quotes."""
    trimmed = F.ltrim(F.rtrim(raw, F.lit(" \t\r")), F.lit(" \t"))
    quoted = (F.length(trimmed) >= 2) & trimmed.startswith('"') & trimmed.endswith('"')
    return F.when(quoted, F.substring(trimmed, F.lit(2), F.length(trimmed) - 2)).otherwise(trimmed)


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)``; copies of a file listed twice
    are identical, so any one of them is kept."""
    return lines.dropDuplicates(["file_name", "line_no"])


def classify_lines(lines: DataFrame, layout: FeedLayout) -> DataFrame:
    """Adds ``kind`` ('header', 'blank', 'data' or 'malformed'), ``reason``
    (first failed rule of a malformed line) and the typed columns.

    Rules, in order: a header equals the header text ignoring case once a
    leading byte-order mark and a trailing CR are removed; a blank line is
    empty after trimming; otherwise the line splits on every comma into
    exactly the layout's field count ('field_count'), has a non-empty
    product ('prod_id'), a date field naming a day ('date'), and numbers
    that are empty or decimal, integers empty or integral ('number').
    """
    headers = [mark + layout.header.lower() + end for mark in ("", "\ufeff") for end in ("", "\r")]
    n_fields = len(layout.columns)
    field = {c: f"_f{i}" for i, c in enumerate(layout.columns)}
    staged = lines.withColumns({
        "_header": F.lower("line").isin(headers),
        "_blank": F.btrim("line", F.lit(" \t\r\n")) == "",
        "_parts": F.split(F.col("line"), ",", -1),
    })
    staged = staged.withColumns({
        "_n": F.size("_parts"),
        **{field[c]: clean_field(F.get(F.col("_parts"), i)) for i, c in enumerate(layout.columns)},
    })
    number_ok = F.lit(True)
    for c in layout.decimal_columns:
        number_ok = number_ok & ((F.col(field[c]) == "") | F.col(field[c]).rlike(DECIMAL_PATTERN))
    for c in layout.integer_columns:
        number_ok = number_ok & ((F.col(field[c]) == "") | F.col(field[c]).rlike(INTEGER_PATTERN))
    staged = staged.withColumns({"_day": day_of_text(F.col(field[layout.date_column])),
                                 "_numbers_ok": number_ok})
    reason = (F.when(F.col("_n") != n_fields, F.lit("field_count"))
              .when(F.col(field["prod_id"]) == "", F.lit("prod_id"))
              .when(F.col("_day").isNull(), F.lit("date"))
              .when(~F.col("_numbers_ok"), F.lit("number")))
    staged = staged.withColumn("_reason", reason)
    kind = (F.when(F.col("_header"), F.lit("header")).when(F.col("_blank"), F.lit("blank"))
            .when(F.col("_reason").isNull(), F.lit("data")).otherwise(F.lit("malformed")))
    typed = {c: F.when(F.col(field[c]) != "", F.col(field[c])).try_cast("double")
             for c in layout.decimal_columns}
    typed.update({c: F.when(F.col(field[c]) != "", F.col(field[c])).try_cast("int")
                  for c in layout.integer_columns})
    text = {c: F.col(field[c]) for c in layout.columns if c not in typed}
    out = staged.withColumn("kind", kind).withColumns({
        "reason": F.when(F.col("kind") == "malformed", F.col("_reason")),
        "date_order": F.col("_day"),
        **text,
        **typed,
    })
    return out.drop("_header", "_blank", "_parts", "_n", "_day", "_numbers_ok", "_reason",
                    *field.values())


def order_rows(classified: DataFrame) -> DataFrame:
    """Typed order rows with file and line provenance, from classified lines of the order feed (one row per line)."""
    return classified.where(F.col("kind") == "data").select(
        "file_name", "line_no", "received_at", "prod_id", "date_order", "qty_order", "revenue")


def quote_rows(classified: DataFrame) -> DataFrame:
    """Typed competitor quotes with file and line provenance, from classified lines of the quote feed (one row per line)."""
    return classified.where(F.col("kind") == "data").select(
        "file_name", "line_no", "received_at", "prod_id", F.col("date_order").alias("date_extraction"), "date_order",
        "competitor", "competitor_price", "pay_type")


def quarantine_rows(classified: DataFrame, layout: FeedLayout) -> DataFrame:
    """The malformed lines, with the first broken rule, from classified lines (one row per line)."""
    return classified.where(F.col("kind") == "malformed").select(
        F.lit(layout.name).alias("feed"), "file_name", "line_no", "received_at", "line", "reason")


def parse_orders(lines: DataFrame) -> DataFrame:
    """Typed order rows with file and line provenance (data lines only), each line once."""
    return order_rows(classify_lines(lines, ORDER_FEED)).distinct()


def parse_quotes(lines: DataFrame) -> DataFrame:
    """Typed competitor quotes with file and line provenance (data lines only), each line once."""
    return quote_rows(classify_lines(lines, QUOTE_FEED)).distinct()


def malformed_lines(lines: DataFrame, layout: FeedLayout) -> DataFrame:
    """Quarantine rows: every malformed line once, with the first broken rule."""
    return quarantine_rows(classify_lines(lines, layout), layout).distinct()


def write_classified(lines: DataFrame, layout: FeedLayout, folder: str) -> DataFrame:
    """Classifies feed lines once, into files partitioned by kind, and returns them.

    Headers and blank lines are left out, as is the text of data lines."""
    kept = classify_lines(lines, layout).where(F.col("kind").isin("data", "malformed"))
    (kept.withColumn("line", F.when(F.col("kind") == "malformed", F.col("line")))
     .write.partitionBy("kind").parquet(folder))
    return lines.sparkSession.read.schema(kept.schema).parquet(folder)


def validation_report(order_lines: DataFrame, quote_lines: DataFrame) -> DataFrame:
    """Malformed lines of both feeds with the first rule each breaks."""
    return malformed_lines(order_lines, ORDER_FEED).unionByName(malformed_lines(quote_lines, QUOTE_FEED))


def read_feed_files(spark, path: str) -> DataFrame:
    """Delivered CSV files under ``path`` as feed lines: one row per physical
    line with its file, 1-based line number and the file's arrival time (its
    modification time).  Columns of partitioned folders come along.

    Only a line feed ends a line; all else stays in the text.  Large files are
    read in parts.  Each part's lines are counted first, and a line's number is
    its place in its part plus the lines of the parts before.  The reader drops
    a byte-order mark at the start of a file; it is put back where a file is
    longer than its lines."""
    files = spark.read.option("lineSep", "\n").text(path)
    lines = files.select("*", F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_start"),
                         F.col("_metadata.file_size").alias("_size"), F.col("_metadata.file_modification_time").alias("received_at"),
                         F.monotonically_increasing_id().alias("_row"))
    parts = lines.groupBy("file_name", "_start", "_size").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"), F.sum(F.octet_length("value") + 1).alias("_bytes"))
    of_file = Window.partitionBy("file_name")
    before = F.sum("_lines").over(of_file.orderBy("_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_lines")
    marked = F.col("_size") - F.sum("_bytes").over(of_file) > 1  # the last line may lack its line feed
    parts = parts.select("file_name", "_start", (before + 1 - F.col("_first")).alias("_shift"), marked.alias("_marked"))
    number = F.col("_row") + F.col("_shift")
    text = F.when(F.col("_marked") & (number == 1), F.concat(F.lit("\ufeff"), "value")).otherwise(F.col("value"))
    return lines.join(parts, ["file_name", "_start"]).select(
        "file_name", number.alias("line_no"), "received_at", text.alias("line"), *[c for c in files.columns if c != "value"])


def data_rows_as_text(lines: DataFrame, layout: FeedLayout) -> DataFrame:
    """Data lines with their fields trimmed and unquoted, the date kept as
    the text of the file and numbers typed (empty fields null); one row per
    ``(file_name, line_no)``.  The form a database loader inserts."""
    rows = classify_lines(dedupe_lines(lines), layout).where(F.col("kind") == "data")
    parts = F.split(F.col("line"), ",", -1)
    date_index = layout.columns.index(layout.date_column)
    return rows.select(*[clean_field(F.get(parts, date_index)).alias(c) if c == layout.date_column else F.col(c)
                         for c in layout.columns])
