"""Upload conforming on small hand-made files."""

import datetime as dt

from pyspark.sql import functions as F

from bakeline.functions.text import clean_header, split_fields
from bakeline.operators import conform
from bakeline.sources.uploads import data_lines

from .uploads import at, upload

D = dt.date

# Made-up upload written with a byte-order mark, odd spacing, an extra column, a blank
# id, an NA token, junk and negative quantities and a row without an item name.
MESSY = ("\ufeffOrder  Date;Item;Variation;Category;SKU;Qty;Price\n"
         "25/12/2024; Scone ;Plain;Cakes;s1;3;4.50\n"
         "25/12/2024;Scone;Fruit;Cakes;s1;5;4.50\n"
         "26/12/2024;Loaf;;Breads;;2.9;7.00\n"
         "27/12/2024;Loaf;Rye;Breads;N/A;abc;7.00\n"
         "27/12/2024;Bun;Plain;Breads; b1;-2;2.00\n"
         "27/12/2024;;Plain;Breads;b2;1;2.00")

CANONICAL = ("sale_day_manual,item_name,item_variation_name,category_name,variation_id,quantity\n"
             "2024-02-29,Rye Loaf,Sliced,Bread,r-7,3\n"
             "2024-02-29,Lemon Tart,Small,Sweets,t-2,11")


def _sales(spark, files):
    f, l = upload(spark, files)
    _, validation, sales = conform.conform_uploads(f, l)
    return validation, sales


def test_canonical_file(spark):
    _, sales = _sales(spark, [(1, "sales.csv", at(1), CANONICAL)])
    got = sorted((r.sale_day_manual, r.item_name, r.quantity) for r in sales.collect())
    assert got == [(D(2024, 2, 29), "Lemon Tart", 11), (D(2024, 2, 29), "Rye Loaf", 3)]


def test_messy_file(spark):
    validation, sales = _sales(spark, [(2, "export.CSV", at(1), MESSY)])
    assert validation.collect()[0].accepted
    got = sorted((r.sale_day_manual, r.item_name, r.item_variation_name, r.category_name,
                  r.variation_id, r.quantity) for r in sales.collect())
    assert got == [
        (D(2024, 12, 25), "Scone", "Fruit", "Cakes", "s1", 5),
        (D(2024, 12, 26), "Loaf", None, "Breads", "NA", 2),
        (D(2024, 12, 27), "Bun", "Plain", "Breads", " b1", -2),
        (D(2024, 12, 27), "Loaf", "Rye", "Breads", "NA", 0),
    ]


def test_header_rules(spark):
    files = [
        (10, "a.csv", at(1), "date,name,item,qty\n1/2/2025,x,y,3"),
        (11, "b.csv", at(1), "date,item,qty\n1/2/2025,y,3"),
        (12, "c.csv", at(1), "date,item\n1/2/2025,y"),
        (13, "d.xlsx", at(1), "date,item,qty\n1/2/2025,y,3"),
        (14, "e.csv", at(1), "date,item,qty\n1/2/2025,y,3,9"),
        (15, "f.csv", at(1), "date,item,qty"),
        (16, "g.csv", at(1), "item,item,qty,date\nfirst,second,1,2/2/2025"),
    ]
    validation, sales = _sales(spark, files)
    v = {r.file_id: (r.accepted, r.reason, r.missing) for r in validation.collect()}
    assert v[10] == (True, None, [])
    assert v[12] == (False, "missing_columns", ["quantity"])
    assert v[13] == (False, "bad_name", [])
    assert v[14] == (False, "surplus_field", [])
    assert v[15] == (True, None, [])
    rows = {r.file_id: r for r in sales.collect()}
    assert rows[10].item_name == "y"          # right-most alias wins
    assert rows[11].item_variation_name is None and rows[11].variation_id == "NA"
    assert rows[16].item_name == "first"      # a repeated raw header is ignored
    assert 15 not in rows


def test_bad_days_reject_whole_file(spark):
    text = "date,item,qty\n" + "\n".join(
        f"{d},x{i},1" for i, d in enumerate(
            ["31/02/2025", "", "soon", "1/1/2025", "13/13/2025", "x", "y", "z"]))
    validation, sales = _sales(spark, [(20, "bad.csv", at(1), text)])
    r = validation.collect()[0]
    assert (r.accepted, r.reason) == (False, "bad_day")
    assert r.bad_days == ["31/02/2025", None, "soon", "13/13/2025", "x"]
    assert sales.count() == 0


def test_day_formats(spark):
    days = ["2025-09-10", "2025/9/10", "20250910", "10/09/2025", "10-9-2025", "10.09.2025",
            "10/09/25", "10 Sep 2025", "10 september 2025", "10/09/2025 13:45",
            "2025-09-10T08:00:00", "10/09/98"]
    text = "date,item,qty\n" + "\n".join(f"{d},i{k},1" for k, d in enumerate(days))
    _, sales = _sales(spark, [(30, "d.csv", at(1), text)])
    got = {r.item_name: r.sale_day_manual for r in sales.collect()}
    assert got[f"i{len(days) - 1}"] == D(1998, 9, 10)
    assert {got[f"i{k}"] for k in range(len(days) - 1)} == {D(2025, 9, 10)}


def test_created_at_days(spark):
    text = ("created_at,item,qty\n2025-09-10T13:59:59Z,a,1\n2025-09-10T14:00:00Z,b,1\n"
            "2025-01-10 13:00:00,c,1\n2025-09-10T23:30:00+10:00,d,1")
    _, sales = _sales(spark, [(40, "c.csv", at(1), text)])
    got = {r.item_name: r.sale_day_manual for r in sales.collect()}
    assert got == {"a": D(2025, 9, 10), "b": D(2025, 9, 11), "c": D(2025, 1, 11),
                   "d": D(2025, 9, 10)}


def test_quantities(spark):
    raw = ["3", " 4 ", "2.9", "-2.9", "1e2", "inf", "NaN", "2,5", "12kg", "abc", "", ".5"]
    text = "date,item,qty\n" + "\n".join(f'1/1/2025,i{k},"{q}"' for k, q in enumerate(raw))
    _, sales = _sales(spark, [(50, "q.csv", at(1), text)])
    got = {r.item_name: r.quantity for r in sales.collect()}
    assert [got[f"i{k}"] for k in range(len(raw))] == [3, 4, 2, -2, 100, 0, 0, 0, 0, 0, 0, 0]


def test_quoted_fields_and_delimiters(spark):
    files = [
        (60, "p.csv", at(1), 'date|item|qty\n1/1/2025|"a|b ""c"""|2'),
        (61, "t.csv", at(1), 'date\titem\tqty\r\n1/1/2025\t"x, y"\t3\r\n\r\n'),
    ]
    _, sales = _sales(spark, files)
    got = {r.file_id: (r.item_name, r.quantity) for r in sales.collect()}
    assert got == {60: ('a|b "c"', 2), 61: ("x, y", 3)}


def test_year_first_days_with_short_parts(spark):
    text = "date,item,qty\n2025-9-5,Bun,1\n2025/9/5,Roll,2\n2025-09-5,Pie,3\n2025/9/05,Tart,4"
    validation, sales = _sales(spark, [(1, "short.csv", at(1), text)])
    assert validation.collect()[0].accepted
    assert {r.sale_day_manual for r in sales.collect()} == {D(2025, 9, 5)}


# Raw header names and what they are read as: full-width letters, byte-order marks, ligatures,
# white space of all kinds.
HEADER_NAMES = {
    "Item Name": "item_name", "  QTY ": "qty", "\ufeffDate": "date", "Item\t Variation  ID": "item_variation_id",
    "\uff29\uff54\uff45\uff4d": "item", "Cat\u00a0Name": "cat_name", "\u3000SKU\u3000": "sku", "o\ufb03ce": "office",
    "Gross-Sales": "gross-sales", "created_at": "created_at", "": "", "Caf\u0065\u0301": "caf\u00e9", "a\ufeffb": "ab",
}


def test_header_names_are_cleaned(spark):
    names = spark.createDataFrame([(n,) for n in HEADER_NAMES], "name string")
    got = {r.name: r.header for r in names.select("name", clean_header(names.name).alias("header")).collect()}
    assert got == HEADER_NAMES


def test_lines_with_and_without_quotes_split_alike(spark):
    # Made-up lines: empty fields at both ends, and carriage returns within and after the text.
    lines = [("a,b,,", ","), (",", ","), ("a|b|", "|"), ("\tb", "\t"), ('"a;b";c;', ";"), ('a"b;c', ";")]
    rows = spark.createDataFrame(lines, "line string, delimiter string").select(split_fields(F.col("line"), F.col("delimiter")).alias("f")).collect()
    assert [r.f for r in rows] == [["a", "b", "", ""], ["", ""], ["a", "b", ""], ["", "b"], ['"a;b"', "c", ""], ['a"b', "c"]]
    ends = spark.createDataFrame([(1, 1, "a\r"), (1, 2, "a\rb\r"), (1, 3, "\r"), (1, 4, "a")], "file_id long, line_no long, line string")
    assert {r.line_no: r.line for r in data_lines(ends).collect()} == {1: "a", 2: "a\rb", 4: "a"}
