"""The dashboard cube on hand-worked sales, and where its rows are shuffled."""

from builders import day, holiday, sale, write_extracts
from shelfwise.operators.consolidation import holiday_per_date
from shelfwise.plans import cube, jobs


def extracts(spark, scratch):
    return write_extracts(
        spark,
        scratch,
        # Line 2 was sent twice; stores 1 and 2 lie in one state, store 3 is not listed.
        sales=[
            sale(1, day(1), 1, "A", 1.0), sale(2, day(1), 1, "B", 2.0), sale(2, day(1), 1, "B", 2.0),
            sale(3, day(31), 1, "A", 4.0), sale(4, day(1), 2, "a ", 8.0), sale(5, day(1), 3, "A", 16.0), sale(6, day(2), 2, "A", None),
        ],
        stores=[(1, "X", "S", "A", 1), (2, "Y", "S", "A", 1), (2, "Y", "S", "A", 1)],
        # The first store-day comes twice; nothing usable was sold on the last one.
        transactions=[(day(1), 1, 10), (day(1), 1, 10), (day(31), 1, 100), (day(1), 3, 1000), (day(2), 2, 7)],
        holidays=[holiday(day(31))],
    )


def test_receipts_count_once_for_each_store_day(spark, scratch):
    found = jobs.dashboard_cube(spark, extracts(spark, scratch)).collect()
    rows = {tuple(r)[:5]: tuple(r)[5:] for r in found}
    assert len(rows) == len(found)
    assert rows["", None, None, None, None] == (5, 31.0, 3, 1110, 31.0 / 1110)
    assert rows["state", None, "S", None, None] == (4, 15.0, 2, 110, 15.0 / 110)
    assert rows["state", None, None, None, None] == (1, 16.0, 1, 1000, 0.016)
    assert rows["family", None, None, "A", None] == (4, 29.0, 3, 1110, 29.0 / 1110)
    assert rows["family", None, None, "B", None] == (1, 2.0, 1, 10, 0.2)
    assert rows["national", None, None, None, True] == (1, 4.0, 1, 100, 0.04)
    assert rows["year_month,family", "2015-03", None, "A", None] == (3, 25.0, 3, 1010, 25.0 / 1010)
    assert {key[3] for key in rows if key[0] == "family"} == {"A", "B"}
