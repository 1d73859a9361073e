"""Export one Excel workbook (.xlsx) per statement.

Worksheet XML is built with Spark expressions. Python tasks only zip it with the static workbook
parts and write the file.
"""

import io
import sys
import zipfile
from collections.abc import Iterator
from functools import partial
from string import ascii_uppercase
from uuid import uuid4

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.filesystem import resolve_executor_filesystem, qualify_path

# Worksheet column headers, left to right.
COLUMN_HEADERS = {
    "month": "Month",
    "debit_amount": "Debit Amount",
    "credit_amount": "Credit Amount",
    "closing_balance": "Closing Balance",
}

# Static parts of a single-sheet Office Open XML workbook.
_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_SHEET_PART = "xl/worksheets/sheet1.xml"
_RELATIONSHIP_TEMPLATE = (
    f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships"><Relationship Id="rId1" '
    f'Type="{_SCHEMA_BASE_URL}/officeDocument/2006/relationships/{{}}" Target="{{}}"/></Relationships>'
)
_STATIC_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">'
        f'<Default Extension="rels" ContentType="{_MEDIA_TYPE_PREFIX}-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        '<Override PartName="/xl/workbook.xml" '
        f'ContentType="{_MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.sheet.main+xml"/>'
        f'<Override PartName="/{_SHEET_PART}" '
        f'ContentType="{_MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": _RELATIONSHIP_TEMPLATE.format("officeDocument", "xl/workbook.xml"),
    "xl/_rels/workbook.xml.rels": _RELATIONSHIP_TEMPLATE.format(
        "worksheet", "worksheets/sheet1.xml"
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_SCHEMA_BASE_URL}/spreadsheetml/2006/main" '
        f'xmlns:r="{_SCHEMA_BASE_URL}/officeDocument/2006/relationships">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
}
_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}


def export_workbooks(df: DataFrame) -> DataFrame:
    """Render one workbook per statement as ``statement_id``, ``sheet_rows`` and ``content``.

    Each sheet has a header row followed by the statement's rows ordered by ``period_pos``. The
    rows collected for a sheet come from a single document, so the document bounds their size.
    """
    label_col, *amount_cols = COLUMN_HEADERS
    header = _render_row(
        F.lit(1),
        [_render_text_cell(F.lit(heading)) for heading in COLUMN_HEADERS.values()],
    )
    cells = [
        _render_text_cell(F.col(label_col)),
        *(_render_number_cell(F.col(name)) for name in amount_cols),
    ]
    row_xml = _render_row(F.col("period_pos") + 1, cells)
    sheets = df.groupBy("statement_id").agg(
        F.sort_array(
            F.collect_list(F.struct("period_pos", row_xml.alias("markup")))
        ).alias("rows")
    )
    sheet_xml = F.concat(
        F.lit(
            f'<worksheet xmlns="{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"><sheetData>'
        ),
        header,
        F.array_join("rows.markup", ""),
        F.lit("</sheetData></worksheet>"),
    )
    return sheets.select(
        "statement_id",
        F.size("rows").alias("sheet_rows"),
        F.arrow_udf(_zip_batch, "binary")(sheet_xml).alias("content"),
    )


def save_workbooks(workbooks: DataFrame, output_dir: str) -> DataFrame:
    """Return an index of workbook files. Executors write the files when it is evaluated.

    File names are derived from ``source_file`` if that column exists. Otherwise statement 1234
    is written to ``34/1234.xlsx``, sharded to keep directory listings small. Each file is written
    to a temporary path and renamed when complete, so task failures and retries are safe.
    """
    if "source_file" in workbooks.columns:
        stem = F.regexp_replace("source_file", r"\.xml$", "")
    else:
        shard = F.substring(F.format_string("%02d", "statement_id"), -2, 2)
        stem = F.concat_ws("/", shard, "statement_id")
    output_df = workbooks.withColumn("file", F.concat(stem, F.lit(".xlsx")))
    save_batches = partial(
        _save_batches, qualify_path(workbooks.sparkSession, output_dir)
    )
    return output_df.mapInArrow(save_batches, output_df.drop("content").schema)


def _render_row(row_number: Column, cells: list[Column]) -> Column:
    """Build row XML from the fragment after each cell reference; null renders an empty cell."""
    row_ref = row_number.cast("string")
    cell_elements = [
        F.concat(
            F.lit(f'<c r="{letter}'), row_ref, F.lit('"'), F.coalesce(cell, F.lit("/>"))
        )
        for letter, cell in zip(ascii_uppercase, cells)
    ]
    return F.concat(
        F.lit('<row r="'), row_ref, F.lit('">'), *cell_elements, F.lit("</row>")
    )


def _render_text_cell(text: Column) -> Column:
    for character, escape in _XML_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return F.concat(F.lit(' t="inlineStr"><is><t>'), text, F.lit("</t></is></c>"))


def _render_number_cell(number: Column) -> Column:
    return F.concat(F.lit("><v>"), number.cast("string"), F.lit("</v></c>"))


def _zip_batch(sheets: pa.Array) -> pa.Array:
    return pa.array([_zip_workbook(sheet.as_py()) for sheet in sheets], pa.binary())


def _zip_workbook(sheet_xml: str) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        # ZipInfo defaults to a fixed timestamp, which keeps the output deterministic.
        for name, part_xml in _STATIC_PARTS.items():
            archive.writestr(zipfile.ZipInfo(name), _XML_DECLARATION + part_xml)
        archive.writestr(
            zipfile.ZipInfo(_SHEET_PART),
            _XML_DECLARATION + sheet_xml,
            zipfile.ZIP_DEFLATED,
        )
    return buffer.getvalue()


def _save_batches(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, output_dir = resolve_executor_filesystem(location)
    for batch in batches:
        paths = [f"{output_dir}/{file}" for file in batch["file"].to_pylist()]
        for parent_dir in {path.rpartition("/")[0] for path in paths}:
            fs.create_dir(parent_dir)
        for path, content in zip(paths, batch["content"]):
            temp_path = f"{path}.{uuid4().hex}.part"
            with fs.open_output_stream(temp_path) as stream:
                stream.write(content.as_buffer())
            fs.move(temp_path, path)
        yield batch.drop_columns("content")


# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
