"""Extract raw text values from XML statements.

The root element can have any name. Its children alternate between period labels and amount blocks::

    <DSPPERIOD>April</DSPPERIOD>
    <DSPACCINFO> ... <DSPCRAMTA>1200.00</DSPCRAMTA> ... </DSPACCINFO>

Amounts can be nested at any depth in a block, which ``from_xml``'s fixed schema cannot express,
and ``xpath`` fails the job on the first malformed file, so this step uses a Python Arrow UDF.
`ledgerloom.operators.statements` pairs labels with blocks, cleans the values and assigns dates.
"""

import sys
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# XML tag names used by the export format.
LABEL_TAG = "DSPPERIOD"
BLOCK_TAG = "DSPACCINFO"
AMOUNT_TAGS = {
    "debit_amount": "DSPDRAMTA",
    "credit_amount": "DSPCRAMTA",
    "closing_balance": "DSPCLAMTA",
}

_BLOCK_TYPE = pa.struct([(name, pa.string()) for name in AMOUNT_TAGS])
_CONTENT_TYPE = pa.struct(
    [("labels", pa.list_(pa.string())), ("blocks", pa.list_(_BLOCK_TYPE))]
)


def parse_statement_xml(document: Column) -> Column:
    """Parse a document into a struct of ``labels`` and ``blocks``, or null for malformed XML.

    The column can contain strings, or raw file bytes in the encoding the file declares.
    """
    return F.arrow_udf(_parse_batch, from_arrow_type(_CONTENT_TYPE))(document)


def _parse_batch(documents: pa.Array) -> pa.Array:
    return pa.array(
        [_parse_document(document.as_py()) for document in documents], _CONTENT_TYPE
    )


def _parse_document(document: str | bytes | None) -> tuple[list, list] | None:
    try:
        root = ElementTree.fromstring(document or "")
    except (ElementTree.ParseError, LookupError, ValueError):
        # LookupError and ValueError are raised for unknown or unsupported encodings.
        return None
    labels = [label.text for label in root.findall(LABEL_TAG)]
    blocks = [
        tuple(_find_first_text(block, tag) for tag in AMOUNT_TAGS.values())
        for block in root.findall(BLOCK_TAG)
    ]
    return labels, blocks


def _find_first_text(block: ElementTree.Element, tag: str) -> str | None:
    for element in block.iter(tag):
        return element.text
    return None


# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
