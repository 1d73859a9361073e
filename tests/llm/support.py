"""Small test corpora and helpers. All text, names and addresses are synthetic."""

import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from ledgerloom.llm.tokenizing import tokenizer_path

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ta ti tu ma mi mu na ra".split(),
    "sz": "sz cz rz wy dz prz by ść ją ło ek".split(),
    "öl": "öl ül ge be ung sch ver en ch eit ö".split(),
}

# Edge cases for text splitting, lowercasing and counting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "a",
    "It's   they'll 'tis o'clock''s  \n\n  end ",
    "x<|endoftext|>y  <|endoftext|> <|ENDOFTEXT|>\n<|startoftext|>.",
    "no\xa0break \xa0 wide\u3000 \u2003em   \x85 \x1c z",
    "Cafe\u0301 \u0301e ΟΔΟΣ İstanbul ẞ ǅ",
    "中文没有空格。 日本語, 한국어 😀 😀!",
    "1,024.50 3rd 2²; ... ?! -- \x00 nul",
    "w" * 5000,
]


def generate_text(seed, n_words, language="ka"):
    """Generate text in a synthetic language; different seeds share almost no word n-grams."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def create_df(spark, schema, rows):
    schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_documents_df(spark, rows):
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return create_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with operators' output and intermediate columns."""
    defaults = (
        "count",
        "length",
        "score",
        "start",
        "group",
        "words",
        "_salt",
        "_word",
        "_range",
    )
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in dict.fromkeys(defaults + names))
    )


def collect_multiset(df, *columns):
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def max_partition_size(df):
    return max(collect_multiset(df.select(F.spark_partition_id())).values())


@cache
def library_tokenizer(name):
    return Tokenizer.from_file(tokenizer_path(name))


def library_ids(name, text):
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node_name in plan for node_name in ("EvalPython", "InPandas", "InArrow"))
