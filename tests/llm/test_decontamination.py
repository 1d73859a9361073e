"""Tests for benchmark contamination detection. All questions and names are fictional."""

from unittest.mock import patch

import pytest

from ledgerloom.llm import decontamination
from ledgerloom.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    with_template,
)
from tests.llm.support import (
    LARGE_DATA_CONF,
    EDGE_CASE_TEXTS,
    collect_multiset,
    create_documents_df,
    create_df,
    max_partition_size,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import settings

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{0} walks {3} {5} to the market and meets {1} there. Then {2} walks {4} {5} back along the "
    "river. How far is the whole trip?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Orla", "Benet", "Orla", 3, 4, "miles")
PASSAGE = generate_text(77, 40)
NUMERIC_TEXT = " ".join(map(str, range(20)))
SHOPPING_TEMPLATE = (
    "{0} buys {2} kg for ${3} and {1} buys {4} kg for ${5}. How much do they pay?"
)
DRIVING_TEMPLATE = "Tom drives {0} miles in 2 hours. What is the average speed?"
LUNCH_TEMPLATE = "{0} gives {1} ${2} for lunch. How much money is left?"
MEDIAN_TEMPLATE = "Work out the median of {0} and round it down to {1}"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, PASSAGE),
    (3, PASSAGE),
    (4, "which river feeds the salt lake"),
    (5, "far too short"),
    (6, NUMERIC_TEXT),
    (7, None),
    (8, SHOPPING_TEMPLATE.format("Tom", "Ann", 3, 5, 2, 4)),
    (9, DRIVING_TEMPLATE.format(120)),
    (10, MEDIAN_TEMPLATE.format(list(range(100, 120)), list(range(200, 210)))),
    (11, "Tom owes Ann $5 plus 3%"),
    (12, LUNCH_TEMPLATE.format("Tom", "Ann", 5)),
    (13, "name the river that feeds the salt lake"),
    (14, "Tom lends Ann $5"),
    (None, ""),
    (1, ORIGINAL_QUESTION),
]

# Case name -> (text, expected (contaminated, item_id, matched_words, reparameterised)).
CASES = {
    "word for word": (ORIGINAL_QUESTION, (True, 1, 26, False)),
    "in lower case": (ORIGINAL_QUESTION.lower(), (True, 1, 26, False)),
    "in upper case, respaced": (
        ORIGINAL_QUESTION.upper().replace(" ", " ,\n"),
        (True, 1, 26, False),
    ),
    "with other values": (
        QUESTION_TEMPLATE.format("Zoë", "Imre", "Zoë", "1,250.5", "twelve", "km"),
        (True, 1, 26, True),
    ),
    "with slots that do not correspond": (
        QUESTION_TEMPLATE.format("Zoë", "Imre", "Imre", 9, 9, "km"),
        (False, 1, 10, False),
    ),
    "thirteen words": (" ".join(PASSAGE.split()[5:18]), (True, 2, 13, False)),
    "twelve words": (" ".join(PASSAGE.split()[5:17]), (False, 2, 12, False)),
    "twelve words many times": (
        " ; then ".join([" ".join(PASSAGE.split()[:12])] * 500),
        (False, 2, 12, False),
    ),
    "with a word put in": (
        " ".join([*PASSAGE.split()[:9], "indeed", *PASSAGE.split()[9:18]]),
        (True, 2, 18, False),
    ),
    "a short item": ("Which river feeds the salt lake?", (True, 4, 6, False)),
    "a common phrase": ("far too short", (False, None, 0, False)),
    "the same figures": (NUMERIC_TEXT, (True, 6, 20, False)),
    "other figures": (" ".join(map(str, range(50, 90))), (False, None, 0, False)),
    "rich in slots": (
        SHOPPING_TEMPLATE.format("Imre", "Zoë", 7, 9, 6, 8),
        (True, 8, 20, True),
    ),
    "rich in slots that do not correspond": (
        SHOPPING_TEMPLATE.format("Imre", "Imre", 7, 7, 7, 7),
        (False, None, 0, False),
    ),
    "short, with one other number": (DRIVING_TEMPLATE.format(150), (True, 9, 12, True)),
    "with long runs of other figures": (
        MEDIAN_TEMPLATE.format(list(range(300, 320)), list(range(400, 410))),
        (True, 10, 40, True),
    ),
    "other figures after one shared word": (
        f"a table of {list(range(300, 320))}",
        (False, None, 0, False),
    ),
    "mostly slots throughout": ("Tom owes Ann $5 plus 4%", (True, 11, 8, True)),
    "opening with slots": (
        LUNCH_TEMPLATE.format("Imre", "Zoë", 9),
        (True, 12, 12, True),
    ),
    "one window, opening with slots": ("Imre owes Zoë €9 plus 4%", (True, 11, 8, True)),
    "less than a window, opening with slots": (
        "Imre lends Zoë €9 for now",
        (True, 14, 5, True),
    ),
    "with a capital that the item lacks": (
        "Name the river that feeds the salt lake.",
        (True, 13, 8, False),
    ),
    "in title case": (PASSAGE.title(), (True, 2, 40, False)),
    "at the end of a long text": (
        f"{generate_text(5, 200_000)} {PASSAGE}",
        (True, 2, 40, False),
    ),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    return with_conflicting_columns(
        create_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS), "doc_id"
    )


@pytest.fixture(scope="module", params=[1000, 0], ids=["broadcast", "shuffled"])
def verdicts(request, spark, benchmark):
    rows = [
        (n, f"{generate_text(n, 30)}\n{text}")
        for n, (text, _) in enumerate(CASES.values())
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows), "item_id")
    with patch.object(decontamination, "_MAX_BROADCAST_WINDOWS", request.param):
        result = find_contamination(docs, benchmark)
    assert not uses_python_udf(result)
    return dict(zip(CASES, sorted(result.collect()), strict=True))


@pytest.mark.parametrize("case", CASES)
def test_contamination_result_matches_expected(verdicts, case):
    row = verdicts[case]
    assert (
        row.contaminated,
        row.item_id,
        row.matched_words,
        row.reparameterised,
    ) == CASES[case][1]


def test_placeholders_are_typed(spark):
    docs = create_documents_df(
        spark, [(1, "The bill for Élodie is $1,200.50, or two kg of DNA.")]
    )
    assert " ".join(with_template(docs).first().template) == (
        "the bill for <name> is <unit> <number> or <number> <unit> of dna"
    )


def test_keeps_edge_case_rows_when_benchmark_is_too_large_to_broadcast(
    spark, benchmark, monkeypatch
):
    monkeypatch.setattr(decontamination, "_MAX_BROADCAST_WINDOWS", 0)
    expected_rows = [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, ORIGINAL_QUESTION)]
    docs = create_documents_df(
        spark, [*expected_rows, *[(50, f"{ORIGINAL_QUESTION} {PASSAGE}")] * 2]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        actual = collect_multiset(
            find_contamination(docs, benchmark), "contaminated", "n_items", "item_id"
        )
        assert actual == {(False, 0, None): len(EDGE_CASE_TEXTS), (True, 2, 2): 1}
        assert collect_multiset(drop_contaminated(docs, benchmark)) == collect_multiset(
            create_documents_df(spark, expected_rows)
        )


def test_frequently_matched_item_does_not_skew_join(spark, benchmark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_BROADCAST_WINDOWS", 0)
    docs = create_documents_df(
        spark, [(n, "Which river feeds the salt lake?") for n in range(3000)]
    )
    with settings(spark, LARGE_DATA_CONF):
        matches = decontamination._find_matching_windows(
            docs, benchmark, window_words=8
        )
        assert max_partition_size(matches) < 1000
        assert collect_multiset(matches, "doc_id", "item_id") == {
            (n, 4): 1 for n in range(3000)
        }


def test_handles_empty_tables(spark, benchmark):
    assert find_contamination(create_documents_df(spark, []), benchmark).collect() == []
    result = find_contamination(
        create_documents_df(spark, [(1, ORIGINAL_QUESTION)]),
        create_df(spark, BENCHMARK_SCHEMA, []),
    )
    assert collect_multiset(result) == {(1, False, 0, None, 0, False): 1}
