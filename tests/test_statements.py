"""Test statement parsing and flattening using synthetic documents, many intentionally malformed."""

import pytest

from ledgerloom.operators import statements
from ledgerloom.sources.statement_files import read_statements
from tests.support import collect_rows, make_statement_xml, table, collect_values

PERIOD_COLUMNS = ("month", *statements.AMOUNTS)
SORT_COLUMNS = ("statement_id", "period_pos")
ACCOUNT_INFO_XML = "<DSPACCINFO><DSPDRAMTA>5</DSPDRAMTA></DSPACCINFO>"
PERIOD_XML = "<DSPPERIOD>May</DSPPERIOD>"


def parse_xml_documents(spark, *documents):
    exports_df = table(
        spark, "statement_exports", [dict(xml_text=xml) for xml in documents]
    )
    return statements.parse_statements(exports_df)


def get_flattened_rows(spark, xml):
    return collect_rows(
        statements.flatten_statements(parse_xml_documents(spark, xml)),
        *PERIOD_COLUMNS,
        order=SORT_COLUMNS,
    )


def test_audit_reports_parse_status_for_every_document(spark):
    valid_xml = make_statement_xml(("May", 1, 2, 3))
    cases = {
        None: ("missing", None, None, None),
        "\ufeff" + valid_xml.replace("\n", "\r\n"): ("ok", 1, 1, 1),
        f'<?xml version="1.0" encoding="UTF-16"?><x>{PERIOD_XML}<DSPACCINFO/></x>': (
            "ok",
            1,
            1,
            1,
        ),
        f"<x><!-- {PERIOD_XML} --><y>{PERIOD_XML}</y>{PERIOD_XML}{ACCOUNT_INFO_XML}</x>": (
            "ok",
            1,
            1,
            1,
        ),
        "<x/>": ("empty", 0, 0, 0),
        f"<x>{PERIOD_XML.lower()}{ACCOUNT_INFO_XML}</x>": ("empty", 0, 1, 0),
        f"<x>{PERIOD_XML * 3}{ACCOUNT_INFO_XML * 2}</x>": ("uneven", 3, 2, 2),
        f"<x>{PERIOD_XML}{ACCOUNT_INFO_XML * 2}</x>": ("uneven", 1, 2, 1),
    }
    malformed = [
        "",
        " ",
        valid_xml[:-2],
        valid_xml + "<x/>",
        valid_xml.replace("May", "A & B"),
        "<a><b></a></b>",
    ]
    cases |= dict.fromkeys(malformed, ("malformed", None, None, None))
    audit_df = statements.audit_statements(parse_xml_documents(spark, *cases))
    assert [row[2:] for row in collect_rows(audit_df, order=["statement_id"])] == list(
        cases.values()
    )


def test_rejects_xxe_and_entity_expansion_attacks(spark, tmp_path):
    (tmp_path / "private.txt").write_text("May")
    xxe_dtd = f'<!DOCTYPE x [<!ENTITY e SYSTEM "file://{tmp_path}/private.txt">]>'
    nested_entities = "".join(
        f'<!ENTITY e{n + 1} "{f"&e{n};" * 10}">' for n in range(9)
    )
    billion_laughs_dtd = (
        f'<!DOCTYPE x [<!ENTITY e0 "May">{nested_entities}<!ENTITY e "&e9;">]>'
    )
    body = make_statement_xml(("&e;", 1, 2, 3))
    parsed_df = parse_xml_documents(spark, xxe_dtd + body, billion_laughs_dtd + body)
    assert collect_rows(parsed_df, "status") == [("malformed",)] * 2


def test_labels_are_trimmed_and_only_empty_labels_get_placeholders(spark):
    labels = ["\n May\xa0", "", "  ", "MAY", "R&amp;D", "<![CDATA[<June>]]>"]
    rows = get_flattened_rows(
        spark, make_statement_xml(*[(label, 0, 0, 0) for label in labels])
    )
    assert [row[0] for row in rows] == ["May", "Month_2", "", "MAY", "R&D", "<June>"]


def test_uses_first_amount_at_any_depth_and_stays_aligned_when_amounts_are_missing(
    spark,
):
    blocks = [
        "",
        "<DSPDRAMTA>1</DSPDRAMTA><DSPDRAMT><DSPDRAMTA>2</DSPDRAMTA></DSPDRAMT>",
        "<a><b><c><DSPCRAMTA unit='x'>3</DSPCRAMTA></c></b></a><DSPCRAMTA>4</DSPCRAMTA>",
        "<DSPCLAMTA/><DSPCLAMTA>5</DSPCLAMTA><DSPDRAMTA>1,000</DSPDRAMTA>",
    ]
    body = "".join(f"{PERIOD_XML}<DSPACCINFO>{block}</DSPACCINFO>" for block in blocks)
    assert get_flattened_rows(spark, f"<x>{body}{PERIOD_XML}</x>") == [
        ("May", 0, 0, 0),
        ("May", 1, 0, 0),
        ("May", 0, 3, 0),
        ("May", 0, 0, 0),
    ]


def test_totals_row_uses_last_balance_not_max(spark):
    xml = make_statement_xml(
        ("April", 1, 11, 10), ("May", "", 20, 30), ("June", "10.005", "", 20)
    )
    result_df = statements.with_statement_totals(
        statements.flatten_statements(parse_xml_documents(spark, xml))
    )
    assert collect_rows(result_df, order=SORT_COLUMNS)[2:] == [
        (1, 3, "June", 10.01, 0, 20),
        (1, 4, "Total", 11.01, 31, 20),
    ]


def test_total_is_null_on_decimal_overflow(spark):
    xml = make_statement_xml(*[("May", "9e15", 1, 0)] * 12)
    periods_df = statements.flatten_statements(parse_xml_documents(spark, xml))
    assert collect_rows(statements.statement_totals(periods_df)) == [
        (1, 12, None, 12, 0)
    ]
    assert (1, 13, "Total", None, 12, 0) in collect_rows(
        statements.with_statement_totals(periods_df)
    )


def test_year_increments_when_month_number_decreases(spark):
    labels = [
        "?",
        "November",
        "November",
        "JANUARY",
        " February ",
        "",
        "January",
        "March",
    ]
    xml = make_statement_xml(*[(label, 0, 0, 0) for label in labels])
    summary_df = statements.statement_to_summary(parse_xml_documents(spark, xml))
    assert collect_rows(summary_df, "month_no", "year", order=SORT_COLUMNS) == [
        *[(None, 2023), (11, 2023), (11, 2023), (None, 2023)],
        *[(2, 2024), (None, 2024), (1, 2025), (3, 2025)],
    ]


def test_restatements_skip_invalid_and_unchanged_versions(spark):
    original = make_statement_xml(("April", 1, 2, 3), ("May", 4, 5, 6))
    revised = make_statement_xml(("April", 1, "2.5", 3))
    restatements_df = statements.statement_restatements(
        parse_xml_documents(spark, original, original, "", revised, original)
    )
    assert collect_rows(restatements_df, order=SORT_COLUMNS) == [
        (4, 1, 2, "changed", "April", 0, 0.5, 0),
        (4, 2, 2, "removed", "May", -4, -5, -6),
        (5, 1, 4, "changed", "April", 0, -0.5, 0),
        (5, 2, 4, "added", "May", 4, 5, 6),
    ]


def test_detects_file_encoding_and_extracts_metadata_from_path(spark, tmp_path):
    xml = make_statement_xml(("März", 1, 2, 3))
    partition_dir = tmp_path / "entity_id=7" / "account_code=4001" / "start_year=2021"
    partition_dir.mkdir(parents=True)
    (partition_dir / "1.xml").write_text(xml, encoding="utf-16")
    (tmp_path / "2.XML").write_text(
        f'<?xml version="1.0" encoding="latin1"?>{xml}', "latin1"
    )
    (tmp_path / "3.xml").write_bytes(b"")
    (tmp_path / "4.xml").write_text(f'<?xml version="1.0" encoding="nonsense"?>{xml}')
    (tmp_path / "Books 100% + Café.xml").write_text(xml, encoding="utf-8-sig")
    (tmp_path / "notes.txt").write_text("not a statement")
    parsed_df = statements.parse_statements(
        read_statements(spark, str(tmp_path), start_year=2020)
    )
    assert collect_rows(
        parsed_df, *statements.VERSION_KEY, "status", "labels", order=["statement_id"]
    ) == [
        (7, "4001", 2021, "ok", ["März"]),
        (1, "ALL", 2020, "ok", ["März"]),
        (1, "ALL", 2020, "malformed", None),
        (1, "ALL", 2020, "malformed", None),
        (1, "ALL", 2020, "ok", ["März"]),
    ]
    source_files = collect_values(parsed_df, "source_file", order=["statement_id"])
    assert source_files[0] == str((partition_dir / "1.xml").relative_to(tmp_path))
    assert source_files[1:] == ["2.XML", "3.xml", "4.xml", "Books 100% + Café.xml"]
    assert collect_values(
        read_statements(spark, str(tmp_path / "2.XML")), "source_file"
    ) == ["2.XML"]


def test_rejects_files_with_duplicate_statement_ids(spark, tmp_path):
    for name in ("a", "b"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "1.xml").write_text("<x/>")
    with pytest.raises(ValueError, match="numbered 1"):
        read_statements(spark, str(tmp_path))
