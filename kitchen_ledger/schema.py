"""Declared types, keys and value sets of the school's tables.

Every table is read with the schema below, never inferred.  The first column
of each table is its primary key.  Enumerated text is Russian, as the school
stores it.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Skill levels of instructors and lessons: theory, practice.
SKILL_VALUES = ("Теория", "Практика")
# Studio lease states: rented, free.  A null status is allowed.
RENTED = "Арендована"
FREE = "Свободна"
RENT_VALUES = (RENTED, FREE)
# Operations of the payment change log.
PAYMENT_OPS = ("INSERT", "DELETE")
# Kinds of rows in the equipment ledger.
MOVE_KINDS = ("stock", "receipt", "order")

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DoubleType()
_DATE = T.DateType()
_TS = T.TimestampNTZType()


def _dec(p: int) -> T.DecimalType:
    return T.DecimalType(p, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "course_types": _struct(
        ("type_id", _L),
        ("course_name", _S),
        ("course_definition", _S),
        ("total_course_duration", _S),
    ),
    "studios": _struct(
        ("place_id", _L),
        ("latitude", _D),
        ("longitude", _D),
        ("capacity", _I),
        ("rent_price", _dec(12)),
        ("rental_end_date", _DATE),
        ("status", _S),
    ),
    "instructors": _struct(
        ("personnel_id", _L),
        ("passport_series", _S),
        ("passport_id", _S),
        ("surname", _S),
        ("name", _S),
        ("middle_name", _S),
        ("specialist_type", _S),
        ("skill_type_ids", T.ArrayType(_L, True)),
        ("assigned_type_ids", T.ArrayType(_L, True)),
    ),
    "courses": _struct(
        ("course_id", _L),
        ("type_id", _L),
        ("place_id", _L),
        ("course_start_date", _DATE),
        ("number_of_classes_held", _I),
        ("course_cost", _dec(12)),
        ("number_of_members", _I),
    ),
    "lessons": _struct(
        ("class_id", _L),
        ("course_id", _L),
        ("personnel_id", _L),
        ("class_type", _S),
        ("class_duration", _S),
        ("start_date_time", _TS),
        ("transaction_id", _L),
        ("salary_rate", _dec(8)),
    ),
    "learners": _struct(
        ("client_id", _L),
        ("surname", _S),
        ("name", _S),
        ("middle_name", _S),
        ("phone_number", _S),
        ("email", _S),
        ("account_number", _I),
    ),
    "enrolments": _struct(
        ("registration_id", _L),
        ("course_id", _L),
        ("client_id", _L),
    ),
    "payment_log": _struct(
        ("seq", _L),
        ("op", _S),
        ("payment_document_id", _L),
        ("registration_id", _L),
        ("logged_at", _TS),
    ),
    "certificates": _struct(
        ("certificate_id", _L),
        ("client_id", _L),
        ("course_id", _L),
        ("course_end_date", _DATE),
    ),
    "ingredient_orders": _struct(
        ("product_id", _L),
        ("product_name", _S),
        ("product_quantity", _I),
        ("average_purchase_price", _dec(9)),
        ("delivery_time", _S),
        ("order_time", _TS),
        ("cost_of_delivery", _dec(8)),
        ("class_id", _L),
    ),
    "equipment_needs": _struct(
        ("equipment_id", _L),
        ("equipment_type", _L),
        ("equipment_name", _S),
        ("amount_of_equipment", _I),
        ("class_id", _L),
        ("average_rent_cost", _dec(10)),
        ("delivery_cost", _dec(8)),
        ("delivery_time", _S),
    ),
    "equipment_moves": _struct(
        ("move_id", _L),
        ("move_kind", _S),
        ("equipment_type", _L),
        ("place_id", _L),
        ("class_id", _L),
        ("amount_of_equipment", _I),
        ("lead_time", _S),
        ("recorded_at", _TS),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)


# Medicines, first-aid kits and what people can't tolerate.  A school may have these
# tables or not; jobs that follow references take them into account where they are given.
MEDICINE_SCHEMAS: dict[str, T.StructType] = {
    "medicines": _struct(("medicine_id", _L), ("medicine_name", _S)),
    "medicine_kits": _struct(("course_id", _L)),
    "kit_items": _struct(("course_id", _L), ("medicine_id", _L)),
    "learner_intolerances": _struct(("client_id", _L), ("medicine_id", _L)),
    "instructor_intolerances": _struct(("personnel_id", _L), ("medicine_id", _L)),
}
ALL_SCHEMAS = SCHEMAS | MEDICINE_SCHEMAS


def primary_key(table: str) -> str:
    """The first declared column, which is the primary key or its first part."""
    return ALL_SCHEMAS[table].fieldNames()[0]


def key_columns(table: str) -> list[str]:
    """All columns of the primary key; tables of pairs are keyed on both columns."""
    pairs = ("kit_items", "learner_intolerances", "instructor_intolerances")
    return ALL_SCHEMAS[table].fieldNames()[: 2 if table in pairs else 1]


# Columns that may be null; every other column must hold a value.
OPTIONAL: frozenset[tuple[str, str]] = frozenset({
    ("studios", "status"),
    ("courses", "place_id"),
    ("instructors", "skill_type_ids"),
    ("instructors", "assigned_type_ids"),
    ("equipment_moves", "recorded_at"),
})

# Columns of equipment_moves that only order rows must fill.
ORDER_COLUMNS: tuple[str, ...] = ("class_id", "lead_time")

# Lower bounds of numeric columns: (table, column, bound).
RANGE_RULES: tuple[tuple[str, str, int], ...] = (
    ("studios", "capacity", 3),
    ("studios", "rent_price", 1),
    ("courses", "course_cost", 1),
    ("courses", "number_of_classes_held", 0),
    ("courses", "number_of_members", 0),
    ("lessons", "salary_rate", 1),
    ("ingredient_orders", "product_quantity", 0),
    ("ingredient_orders", "average_purchase_price", 0),
    ("ingredient_orders", "cost_of_delivery", 0),
    ("equipment_needs", "amount_of_equipment", 0),
    ("equipment_needs", "average_rent_cost", 1),
    ("equipment_needs", "delivery_cost", 0),
    ("equipment_moves", "amount_of_equipment", 0),
)

# Duration columns and their least allowed length in seconds (30 minutes or 0).
DURATION_RULES: tuple[tuple[str, str, int], ...] = (
    ("course_types", "total_course_duration", 1800),
    ("lessons", "class_duration", 1800),
    ("ingredient_orders", "delivery_time", 0),
    ("equipment_needs", "delivery_time", 0),
    ("equipment_moves", "lead_time", 0),
)

# Longest allowed text, in characters.
LENGTH_RULES: tuple[tuple[str, str, int], ...] = (
    ("course_types", "course_name", 50),
    ("course_types", "course_definition", 625),
    ("instructors", "passport_series", 15),
    ("instructors", "passport_id", 15),
    ("instructors", "surname", 30),
    ("instructors", "name", 30),
    ("instructors", "middle_name", 30),
    ("learners", "surname", 50),
    ("learners", "name", 50),
    ("learners", "middle_name", 50),
    ("learners", "phone_number", 20),
    ("learners", "email", 50),
    ("ingredient_orders", "product_name", 50),
    ("equipment_needs", "equipment_name", 50),
)

# Enumerated columns and their value sets; nulls are judged elsewhere.
ENUM_RULES: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("instructors", "specialist_type", SKILL_VALUES),
    ("lessons", "class_type", SKILL_VALUES),
    ("studios", "status", RENT_VALUES),
    ("payment_log", "op", PAYMENT_OPS),
    ("equipment_moves", "move_kind", MOVE_KINDS),
)

# Foreign keys: (child table, child column, parent table, parent column).
# Array columns reference the parent element by element.
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("courses", "type_id", "course_types", "type_id"),
    ("instructors", "skill_type_ids", "course_types", "type_id"),
    ("instructors", "assigned_type_ids", "course_types", "type_id"),
    ("courses", "place_id", "studios", "place_id"),
    ("equipment_moves", "place_id", "studios", "place_id"),
    ("lessons", "course_id", "courses", "course_id"),
    ("enrolments", "course_id", "courses", "course_id"),
    ("certificates", "course_id", "courses", "course_id"),
    ("lessons", "personnel_id", "instructors", "personnel_id"),
    ("enrolments", "client_id", "learners", "client_id"),
    ("certificates", "client_id", "learners", "client_id"),
    ("ingredient_orders", "class_id", "lessons", "class_id"),
    ("equipment_needs", "class_id", "lessons", "class_id"),
    ("equipment_moves", "class_id", "lessons", "class_id"),
    ("payment_log", "registration_id", "enrolments", "registration_id"),
)

# The same for the medicine tables.  Items belong to a kit, and the kit to a course.
MEDICINE_FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("medicine_kits", "course_id", "courses", "course_id"),
    ("kit_items", "course_id", "medicine_kits", "course_id"),
    ("kit_items", "medicine_id", "medicines", "medicine_id"),
    ("learner_intolerances", "client_id", "learners", "client_id"),
    ("learner_intolerances", "medicine_id", "medicines", "medicine_id"),
    ("instructor_intolerances", "personnel_id", "instructors", "personnel_id"),
    ("instructor_intolerances", "medicine_id", "medicines", "medicine_id"),
)

# Unique keys besides the primary keys: (table, rule name, columns).
UNIQUE_KEYS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("course_types", "unique:course_name", ("course_name",)),
    ("instructors", "unique:passport", ("passport_series", "passport_id")),
    ("equipment_needs", "unique:equipment_type", ("equipment_type",)),
    ("equipment_needs", "unique:equipment_name", ("equipment_name",)),
)
