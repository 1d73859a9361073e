"""Small synthetic ledger tables that cover many edge cases.

Values are sampled from short lists, so ties, zeros, nulls, duplicates and reversals are common.
The data is skewed, with about half of each table on one key. Some text is deliberately malformed.
"""

import random
from datetime import date, datetime, timedelta

from ledgerloom.functions.periods import MONTHS
from ledgerloom.sources.schemas import MEASURES
from tests.support import CHART, RULES, make_statement_xml

_ENTITY_IDS = [1] * 8 + [2, 3, 4, 5, 6, 7, 20, 99]
_MONTHS = [*MONTHS, "MAY", "Jan", "Month_2", ""]
_AMOUNTS = [
    None,
    None,
    0,
    0,
    0,
    "0.05",
    1,
    1,
    "2.50",
    5,
    5,
    40,
    "333.33",
    -5,
    9000,
    260000,
]
_AMOUNT_TEXTS = [
    "",
    " ",
    "0",
    "5",
    "5",
    "12.345",
    "-0.005",
    "1e3",
    "\xa07.10\t",
    "1,000",
    "NaN",
]
_FEED_AMOUNTS = [
    *_AMOUNT_TEXTS,
    None,
    "$1,234.50",
    "(1,234.50)",
    "-$ 3",
    "5",
    "5",
    "(-1)",
    "1e30",
]
_FEED_DATES = ["2025-03-07", "07/03/2025", "7-MAR-2025", " 20250307"] * 3 + [
    "2025-02-30",
    "",
    None,
]
_VALID_ACCOUNTS = [(row["account_code"], row["account_name"]) for row in CHART]
_INVALID_ACCOUNTS = [
    ("9999", "Freight"),
    ("4001 ", "Sales Revenue"),
    ("", ""),
    ("ALL", "sales revenue"),
]


def generate_edge_case_tables(seed=7):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    lines = [_random_journal_line(rng, 3 * i) for i in range(1, 901)]
    feed = [_random_feed_row(rng, i) for i in range(1, 301)]
    measures = [_random_submission(rng, i) for i in range(1, 201)]
    return {
        "accounts": CHART,
        "posting_rules": [*RULES, dict(measure_name="headcount", day_offset=0)],
        "entities": _random_entities(rng),
        "journal_lines": rng.sample(lines, len(lines)),
        "journal_feed": feed + rng.sample(feed, 40) + feed[:1] * 100,
        "monthly_summary": [_random_summary_row(rng) for _ in range(300)],
        "monthly_measures": measures + rng.sample(measures, 20),
        "statement_exports": [_random_export(rng, i) for i in range(150)],
        "audit_reviews": [
            _random_review(rng, i, rng.choice(lines[:60])) for i in range(200)
        ],
    }


def _random_timestamp(rng):
    return datetime(2024, 7, 1) + timedelta(
        days=rng.choice([-900, -200, -1, 0, 0, 0, 69, 190])
    )


def _random_journal_line(rng, txn_id):
    code, name = rng.choice(
        _VALID_ACCOUNTS + _INVALID_ACCOUNTS + [("5001", "Cost of Goods Sold")] * 12
    )
    age_days = rng.choice([-1, 0, 30, 31, 60, 61, 90, 91, 114, 300, 300, 300, 700])
    return dict(
        txn_id=txn_id,
        entity_id=rng.choice(_ENTITY_IDS),
        txn_date=date(2024, 12, 31) - timedelta(days=age_days),
        month=rng.choice(_MONTHS),
        year=rng.choice([2021, 2023, 2024, 2024]),
        account_code=code,
        account_name=name,
        txn_type=rng.choice(["Debit", "Debit", "Debit", "Credit", "DR"]),
        debit=rng.choice(_AMOUNTS),
        credit=rng.choice(_AMOUNTS + [None, 0] * 5),
        description=rng.choice([None, "", " Rent ", "rent", "rent\xa0", "Åland 商会"]),
        voucher_type=rng.choice(["Payment", "Payment", "Payment", "Journal", "Contra"]),
        posted_at=_random_timestamp(rng),
    )


def _random_feed_row(rng, feed_id):
    return _random_journal_line(
        rng, rng.choice([None, 3, 3, 3, 5000, *rng.sample(range(90), 9)])
    ) | dict(
        feed_id=feed_id,
        sent_at=_random_timestamp(rng),
        txn_date=rng.choice(_FEED_DATES),
        year=rng.choice(["2025", " 2024"] * 8 + ["FY25", "\u2003"]),
        debit=rng.choice(_FEED_AMOUNTS),
        credit=rng.choice(_FEED_AMOUNTS),
    )


def _random_summary_row(rng):
    amount_cols = ["total_debit", "total_credit", "closing_balance", "net_profit_loss"]
    return dict(
        entity_id=rng.choice(_ENTITY_IDS + [8]),
        month=rng.choice(_MONTHS),
        year=rng.choice([2022, 2023, 2024]),
        **{name: rng.choice(_AMOUNTS) or 0 for name in amount_cols},
    )


def _random_submission(rng, submission_id):
    return dict(
        submission_id=submission_id,
        entity_id=rng.choice(_ENTITY_IDS),
        base_date=date(
            rng.choice([2022, 2023, 2024]), rng.randint(1, 12), rng.choice([1, 17])
        ),
        **{name: rng.choice(_AMOUNTS) for name in MEASURES},
    )


def _random_export(rng, statement_id):
    periods = [
        (rng.choice([*_MONTHS, " May\t", "  "]), *rng.choices(_AMOUNT_TEXTS, k=3))
        for _ in range(rng.randint(0, 6))
    ]
    xml = make_statement_xml(*periods)
    extra_label_xml = xml.replace(
        "</ENVELOPE>", "<DSPPERIOD>June</DSPPERIOD></ENVELOPE>"
    )
    duplicate_xml = make_statement_xml(("April", 1, 3, 2), ("May", 2, 2, "2.01"))
    edge_cases = [
        "\ufeff" + xml,
        extra_label_xml,
        duplicate_xml,
        duplicate_xml,
        xml[:-3],
        "",
        None,
    ]
    return dict(
        statement_id=statement_id,
        entity_id=rng.choice(_ENTITY_IDS),
        account_code=rng.choice(["ALL", "ALL", "ALL", "5001", "5001", "9999"]),
        start_year=rng.choice([2023, 2023, 2024]),
        xml_text=rng.choice([xml] * 5 + edge_cases),
    )


def _random_entities(rng):
    parents = {1: 2, 2: 3, 3: 1, 4: 3, 5: 5, 6: 404, 7: None, 8: 4}
    parents |= {entity_id: entity_id - 1 for entity_id in range(11, 21)} | {10: 7}
    parents |= {entity_id: 6 for entity_id in range(30, 50)}
    industries = [None, "Unknown", "Retail", "retail"]
    return [
        dict(
            entity_id=entity_id,
            parent_entity_id=parent_id,
            industry=rng.choice(industries),
        )
        for entity_id, parent_id in parents.items()
    ]


def _random_review(rng, review_id, line):
    lag = timedelta(hours=rng.choice([0, 1, 720]), microseconds=rng.choice([-1, 0, 1]))
    return dict(
        review_id=review_id,
        txn_id=line["txn_id"] + rng.choice([0, 0, 0, 1]),
        reviewed_at=line["posted_at"] + lag,
        is_error=rng.choice([True, False, False, None]),
    )
