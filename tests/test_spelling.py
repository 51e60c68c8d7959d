"""One spelling for each item, and suspect quantities, on small uploads made up for the test."""

import datetime as dt

from bakeline.plans import spelling, suspects
from bakeline.sources import fact_table

from .uploads import at, upload

DAY = dt.date(2025, 1, 1)
TABLE = "sale_day_manual date, item_name string, variation_id string, quantity int, category_name string"


def test_each_item_takes_its_most_frequent_spelling(spark, workdir):
    path = f"{workdir}/table"
    rows = [(DAY, "Rye  Loaf", "NA", 1, "a"), (DAY, "rye loaf", "NA", 2, "b"), (DAY, "Rye Loaf", "x", 3, "c"), (DAY, "Bun", "NA", 4, None),
            (dt.date(2024, 3, 1), "rye loaf", "NA", 5, None), (dt.date(2024, 5, 1), "Bun", "NA", 6, None), (DAY, "CAFÉ", "NA", 7, None),
            (dt.date(2024, 5, 1), "Café", "NA", 8, None)]
    fact_table.create_sales_table(spark, path)
    fact_table.write_sales_table(spark.createDataFrame(rows, TABLE), path)
    files, lines = upload(spark, [
        (1, "a.csv", at(2), "date,item,qty\n2/1/2025,Rye Loaf,10\n2/1/2025,RYE LOAF,11\n3/1/2025,Rye Loaf,12\n4/1/2025,Rye Loaf,12"),
        (2, "b.txt", at(3), "date,item,qty\n" + "2/1/2025,rye loaf,1\n" * 9)])
    displaced = []

    def run():
        displaced.append([])
        spelling.unify_item_names(spark, path, files, lines, lambda found: displaced[-1].extend(found.collect()))
        return sorted((r.sale_day_manual, r.item_name, r.variation_id, r.quantity) for r in fact_table.read_sales_table(spark, path).collect())

    expected = sorted([
        (DAY, "Rye Loaf", "NA", 1), (DAY, "Rye Loaf", "x", 3), (DAY, "Bun", "NA", 4), (dt.date(2024, 3, 1), "Rye Loaf", "NA", 5),
        (dt.date(2024, 5, 1), "Bun", "NA", 6), (DAY, "CAFÉ", "NA", 7), (dt.date(2024, 5, 1), "CAFÉ", "NA", 8),
        *((dt.date(2025, 1, d), "Rye Loaf", "NA", q) for d, q in ((2, 11), (3, 12), (4, 12)))])
    assert run() == expected
    assert [(r.item_name, r.old_name, r.quantity, r.category_name) for r in displaced[0]] == [("Rye Loaf", "rye loaf", 2, "b")]
    assert run() == expected and displaced[1] == []


def test_unreadable_and_unusual_quantities_are_listed(spark):
    table = spark.createDataFrame(
        [(DAY - dt.timedelta(days=i), "Scone", "NA", 10 + i % 4, None) for i in range(40)] + [(DAY, "New", "NA", 1, None)], TABLE)
    files, lines = upload(spark, [
        (1, "a.csv", at(2), "date,item,qty\n1/1/2025,Scone,17\n2/1/2025,Scone,18\n3/1/2025,Scone,5.9\n4/1/2025,Scone,12kg\n"
                            "5/1/2025,New,900\n6/1/2025,New,N/A\n7/1/2025,scone,500\n8/1/2025,Scone,6.2")])
    got = {r.line_no: (r.raw, r.quantity, r.reason, r.low, r.high) for r in suspects.suspect_quantities(files, lines, table).collect()}
    low, high = 10.75 - 3 * 1.5, 12.25 + 3 * 1.5
    assert got == {1: ("17", 17, "unusual", low, high), 2: ("18", 18, "unusual", low, high), 3: ("5.9", 5, "unusual", low, high),
                   4: ("12kg", 0, "no_number", low, high), 6: (None, 0, "no_number", None, None), 8: ("6.2", 6, "unusual", low, high)}
