"""A small hand-built sales set covering the edge cases of the reports.

The rows are made up for the tests: leap day, weekend days, the same second
twice, zero, negative and NULL quantities, a NULL price, an unknown pizza, a
NULL name and a line just outside the test period.
"""

import datetime

from crustline.tables import SALES_SCHEMA

RECEIVED = datetime.datetime(2020, 3, 5, 1, 0, 0)

SALES_ROWS = [
    (1, "2020-02-29", "12:00:00", "a", 2, 10.00, "f1.csv", RECEIVED),
    (2, "2020-03-01", "12:00:00", "a", 3, 10.00, "f1.csv", RECEIVED),
    (3, "2020-03-01", "12:00:00", "b", 1, 4.50, "f1.csv", RECEIVED),
    (4, "2020-03-01", "13:00:00", "a", 0, 10.00, "f1.csv", RECEIVED),
    (5, "2020-03-02", "09:00:00", "b", -1, 4.50, "f1.csv", RECEIVED),
    (6, "2020-03-02", "10:00:00", "b", None, 4.50, "f1.csv", RECEIVED),
    (7, "2020-03-02", "11:00:00", "c", 4, None, "f1.csv", RECEIVED),
    (8, "2020-03-03", "11:00:00", "z", 1, 7.25, "f1.csv", RECEIVED),
    (9, "2020-03-03", "12:00:00", None, 2, 1.00, "f1.csv", RECEIVED),
    (10, "2020-03-04", "08:00:00", "b", 2, 4.50, "f1.csv", RECEIVED),
]

CATEGORY_ROWS = [("a", "x"), ("b", "y"), ("c", "w"), ("d", "x")]
INGREDIENT_ROWS = [("a", ["p", "q"]), ("b", [])]


def sales(spark, rows=None):
    return spark.createDataFrame(rows or SALES_ROWS, SALES_SCHEMA)


def categories(spark, rows=None):
    return spark.createDataFrame(rows or CATEGORY_ROWS, "pizza_name string, category string")


def ingredients(spark, rows=None):
    return spark.createDataFrame(rows or INGREDIENT_ROWS, "pizza_name string, ingredients array<string>")
