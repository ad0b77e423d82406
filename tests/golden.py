"""A small hand-made school whose expected results are worked out by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from kitchen_ledger.schema import SCHEMAS

RENTED, FREE = "Арендована", "Свободна"
THEORY = "Теория"
T0 = dt.datetime(2022, 3, 1, 10, 0)
DAY = dt.date(2022, 12, 31)


def golden_rows() -> dict[str, list[tuple]]:
    return {
        "course_types": [
            (1, "Baking", "bread", "4 weeks"),
            (2, "Sushi", "rice", "4 weeks"),
            (3, "Vegan", "greens", "4 weeks"),
        ],
        "studios": [
            (1, 0.0, 0.0, 3, D("100.00"), DAY, RENTED),
            (2, 0.0, 0.0, 10, D("10.00"), DAY, FREE),
            (3, 0.0, 0.0, 10, D("25.00"), dt.date(2022, 1, 31), RENTED),
            (4, 0.0, 0.0, 10, D("1.00"), DAY, FREE),
            (5, 0.0, 0.0, 10, D("1.00"), DAY, None),
        ],
        "courses": [
            (1, 1, 1, dt.date(2022, 3, 1), 0, D("1000.00"), 2),
            (2, 2, 1, dt.date(2022, 4, 1), 0, D("500.00"), 1),
            (3, 2, None, dt.date(2022, 6, 1), 0, D("300.00"), 4),
        ],
        "instructors": [
            (1, "1", "1", "Иванова", "Анна", "Петровна", THEORY, [1], [1]),
            (2, "1", "2", "Орлов", "Олег", "Ильич", THEORY, [1, 2], [2]),
            (3, "1", "3", "Ким", "Яна", "Львовна", THEORY, [1, 2, 3], []),
        ],
        "lessons": [
            (1, 1, 1, THEORY, "90 minutes", T0, 1, D("60.00")),
            (2, 1, 2, THEORY, "30 minutes", T0, 1, D("60.00")),
            (3, 3, 1, THEORY, "1 hours", T0, 1, D("60.00")),
        ],
        "learners": [
            (1, "Иванова", "Анна", "Петровна", "+70000000001", "a@x.ru", 1),
            (2, "Иванова", "Анна", "Петровна", "+70000000002", "b@x.ru", 2),
            (3, "Белов", "Иван", "Юрьевич", "+70000000003", "c@x.ru", 3),
            (4, "Ежова", "Вера", "Ильинична", "+70000000004", "d@x.ru", 4),
        ],
        "enrolments": [(1, 1, 1), (2, 1, 2), (3, 1, 3), (4, 1, 4), (5, 3, 1)],
        "payment_log": [
            (1, "INSERT", 1, 1, T0),
            (2, "INSERT", 2, 2, T0 + dt.timedelta(minutes=1)),
        ],
        "certificates": [
            (1, 1, 1, DAY),
            (2, 1, 2, DAY),
            (3, 3, 1, DAY),
            (4, 3, 1, DAY),
            (5, 4, 1, DAY),
        ],
        "ingredient_orders": [
            (1, "мука", 2, D("5.00"), "1 days", T0, D("1.00"), 1),
            (2, "соль", 1, D("4.00"), "1 days", T0, D("0.00"), 1),
        ],
        "equipment_needs": [
            (1, 1, "форма", 10, 1, D("20.00"), D("2.00"), "1 days"),
            (2, 2, "нож", 3, 1, D("30.00"), D("3.00"), "1 days"),
            (3, 3, "доска", 7, 2, D("5.00"), D("0.00"), "1 days"),
        ],
        "equipment_moves": [
            (1, "stock", 1, 1, None, 4, None, None),
            (2, "stock", 2, 1, None, 5, None, None),
            (3, "stock", 2, 2, None, 1, None, None),
            (4, "stock", 2, 3, None, 1, None, None),
            (5, "stock", 1, 5, None, 1, None, None),
            (6, "stock", 4, 1, None, 2, None, None),
            (101, "order", 1, 1, 1, 8, "1 days", T0),
            (102, "order", 2, 1, 1, 1, "1 days", T0),
            (103, "order", 4, 1, 1, 1, "1 days", T0),
        ],
    }


def dataset(spark, rows: dict[str, list[tuple]] | None = None):
    rows = rows or golden_rows()
    return {name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()}


def order(move_id, kind, type_, place, cls, amount):
    return (move_id, kind, type_, place, cls, amount, "1 days" if kind == "order" else None,
            T0 if kind != "stock" else None)
