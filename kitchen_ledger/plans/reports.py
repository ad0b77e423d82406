"""The school's five standing reports.

They keep the join shapes the school has always used, including fan-outs
that overstate some figures; each docstring says where.  Aggregates are
taken before joins (per lesson, then per course), so no join multiplies
large tables, and every join is an equi-join that Catalyst may broadcast
when statistics show one side is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchen_ledger.functions.durations import epoch_seconds, with_duration
from kitchen_ledger.session import written

Dataset = dict[str, DataFrame]

_SCALE = 3600  # pay is rate x seconds / 3600; sums are kept in 1/3600 units


def stock_rows(moves: DataFrame) -> DataFrame:
    return moves.where(F.col("move_kind") == "stock")


def order_rows(moves: DataFrame) -> DataFrame:
    return moves.where(F.col("move_kind") == "order")


def equipment_shortfall(ds: Dataset) -> DataFrame:
    """Units of each required equipment type still to buy.

    Need is the requirement amount of the type; stock is summed over every
    studio's opening stock.  Pending orders play no part.  A required type
    with no stock row at all is left out rather than reported as missing,
    because the report joins need and stock with an inner join.
    """
    need = ds["equipment_needs"].groupBy("equipment_type").agg(
        F.sum("amount_of_equipment").alias("need")
    )
    stock = stock_rows(ds["equipment_moves"]).groupBy("equipment_type").agg(
        F.sum("amount_of_equipment").alias("stock")
    )
    return need.join(stock, "equipment_type").select(
        "equipment_type",
        F.greatest(F.col("need") - F.col("stock"), F.lit(0)).cast("bigint").alias(
            "purchased_equipment"
        ),
    )


def lesson_costs(ds: Dataset) -> DataFrame:
    """One row per lesson: ``course_id`` and its cost in 1/3600 units.

    ``cost = max(k, 1) * (pay + equip) + products`` where ``k`` is the
    lesson's ingredient order rows; pay and equipment are counted once per
    product row, as the school's report does.  Equipment cost multiplies the
    sums of requirements and orders met on the lesson alone:
    ``e * p * A * R + p * D``.
    """
    products = ds["ingredient_orders"].groupBy("class_id").agg(
        F.count(F.lit(1)).alias("k"),
        F.sum(
            F.col("product_quantity") * F.col("average_purchase_price") + F.col("cost_of_delivery")
        ).alias("products"),
    )
    needs = ds["equipment_needs"].groupBy("class_id").agg(
        F.count(F.lit(1)).alias("e"),
        F.sum("average_rent_cost").alias("rent_sum"),
        F.sum("delivery_cost").alias("delivery_sum"),
    )
    orders = order_rows(ds["equipment_moves"]).groupBy("class_id").agg(
        F.count(F.lit(1)).alias("p"),
        F.sum("amount_of_equipment").alias("amount_sum"),
    )
    big = "decimal(38,0)"
    equip = F.when(
        F.col("e").isNotNull() & F.col("p").isNotNull(),
        F.col("e").cast(big) * F.col("p").cast(big) * F.col("amount_sum").cast(big)
        * F.col("rent_sum")
        + F.col("p").cast(big) * F.col("delivery_sum"),
    ).otherwise(F.lit(0).cast("decimal(38,2)"))
    secs = epoch_seconds(F.col("dur"))
    pay_scaled = F.coalesce(F.col("salary_rate") * secs.cast("decimal(20,0)"), F.lit(0))
    k = F.greatest(F.coalesce(F.col("k"), F.lit(0)), F.lit(1)).cast(big)
    cost_scaled = k * (pay_scaled + equip * _SCALE) + F.coalesce(
        F.col("products"), F.lit(0)
    ) * _SCALE
    return (
        with_duration(
            ds["lessons"].select("class_id", "course_id", "salary_rate", "class_duration"),
            "class_duration",
            "dur",
        )
        .join(products, "class_id", "left")
        .join(needs, "class_id", "left")
        .join(orders, "class_id", "left")
        .select("class_id", "course_id", cost_scaled.cast("decimal(38,2)").alias("cost_scaled"))
    )


def course_profit_from_costs(ds: Dataset, course_costs: DataFrame) -> DataFrame:
    """Profit of each placed course, given per-course summed lesson costs.

    ``course_costs`` has ``course_id, lessons, cost_scaled`` (1/3600 units).
    """
    courses = ds["courses"].select(
        "course_id", "place_id", "course_cost", "number_of_members"
    )
    studios = ds["studios"].select("place_id", "rent_price")
    placed = courses.join(studios, "place_id")
    revenue_scaled = (
        F.col("course_cost") * F.col("number_of_members").cast("decimal(10,0)")
        - F.col("rent_price")
    ) * _SCALE
    profit = F.when(
        F.col("lessons").isNotNull(),
        ((revenue_scaled - F.col("cost_scaled")) / F.lit(_SCALE).cast("decimal(4,0)")),
    ).otherwise(F.lit(0))
    per_course = placed.join(course_costs, "course_id", "left").select(
        "course_id", profit.cast("decimal(38,6)").alias("profit")
    )
    unplaced_taught = (
        courses.join(studios, "place_id", "left_anti")
        .join(course_costs.select("course_id"), "course_id", "left_semi")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 0)
        .select(
            F.lit(None).cast("bigint").alias("course_id"),
            F.lit(0).cast("decimal(38,6)").alias("profit"),
        )
    )
    return per_course.unionByName(unplaced_taught)


def course_costs_of(lessons_cost: DataFrame) -> DataFrame:
    return lessons_cost.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("lessons"), F.sum("cost_scaled").alias("cost_scaled")
    )


def course_profit(ds: Dataset) -> DataFrame:
    """Revenue less rent, pay, ingredients and equipment, per placed course.

    Revenue is ``course_cost * number_of_members`` (the stored count).  Each
    course pays its studio's full rent.  Lesson costs follow
    :func:`lesson_costs`, so this figure overstates costs wherever a lesson
    has several ingredient orders and should not be read as accounting
    profit.  A placed course with no lessons shows 0.  Courses without an
    existing studio are left out, except that one ``(null, 0)`` row appears
    when any of them has a lesson.  Exact decimals, rounded once to six
    places.
    """
    return course_profit_from_costs(ds, course_costs_of(lesson_costs(ds)))


def instructor_schedule(ds: Dataset, collation: str | None = None) -> DataFrame:
    """Instructors' lessons under each of their timetabled course types.

    Lessons meet the timetable on the instructor alone, so each lesson is
    listed under every type the instructor is timetabled for, whichever
    course it belongs to.  Only instructors with a learner of exactly the
    same full name appear, once per such namesake.  Duplicate rows stay.
    Sorted by course name in binary order, or in that of ``collation``, such as
    ``ru`` for Russian names.  The other columns break ties
    so the range-partitioned sort can split one busy course name over
    several tasks.
    """
    names = ["surname", "name", "middle_name"]
    namesakes = ds["learners"].groupBy(*names).agg(F.count(F.lit(1)).alias("namesakes"))
    instructors = ds["instructors"].join(namesakes, names)
    pairs = (
        instructors.select(
            "personnel_id", *names, "namesakes", F.explode("assigned_type_ids").alias("type_id")
        )
        .join(ds["course_types"].select("type_id", "course_name"), "type_id")
    )
    lessons = ds["lessons"].select("personnel_id", "class_type", "start_date_time")
    name = F.collate("course_name", collation) if collation else F.col("course_name")
    return (
        pairs.join(lessons, "personnel_id")
        .withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("namesakes").cast("int"))))
        .select(*names, "course_name", "class_type", "start_date_time")
        .orderBy(name, "start_date_time", *names, "class_type")
    )


def class_order_summary(ds: Dataset) -> DataFrame:
    """Per lesson with requirements: ordered types and the order cost.

    Orders meet requirements on the lesson alone, so
    ``total_cost = A * R`` with ``A`` the summed order amounts and ``R`` the
    summed rent cost of the lesson's requirements.  A lesson with
    requirements and no orders gives ``(0, 0)``.
    """
    needs = ds["equipment_needs"].groupBy("class_id").agg(F.sum("average_rent_cost").alias("r"))
    orders = order_rows(ds["equipment_moves"]).groupBy("class_id").agg(
        F.count_distinct("equipment_type").alias("types"),
        F.sum("amount_of_equipment").alias("a"),
    )
    return needs.join(orders, "class_id", "left").select(
        "class_id",
        F.coalesce(F.col("types"), F.lit(0)).cast("bigint").alias("number_of_different_types"),
        (F.coalesce(F.col("a"), F.lit(0)).cast("decimal(38,0)") * F.col("r"))
        .cast("decimal(38,2)")
        .alias("total_cost"),
    )


def top_certified_learners(ds: Dataset) -> DataFrame:
    """Learners tied for the most certificates.

    Certificates are counted per learner, repeats of a course included;
    namesakes stay separate.  No certificates gives no rows.
    """
    learners = ds["learners"]
    counts = (
        ds["certificates"]
        .join(learners.select("client_id"), "client_id", "left_semi")
        .groupBy("client_id")
        .agg(F.count(F.lit(1)).alias("finished_course_amount"))
    )
    top = counts.select(F.max("finished_course_amount")).scalar()
    return (
        counts.where(F.col("finished_course_amount") == top)
        .join(learners.select("client_id", "surname", "name", "middle_name"), "client_id")
        .select("client_id", "surname", "name", "middle_name", "finished_course_amount")
    )


def incremental_course_profit(ds: Dataset, stored: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Bring a stored course-profit table up to date after new orders.

    ``ds`` holds the tables as they are now, new orders included;
    ``new_orders`` are the ingredient orders that arrived since ``stored``
    was computed.  Only the courses of their lessons are recomputed (from
    those courses' lessons alone) and upserted; every other stored row is
    kept as it is, including the ``(null, 0)`` row.
    """
    touched = (
        new_orders.select("class_id")
        .distinct()
        .join(ds["lessons"].select("class_id", "course_id"), "class_id")
        .select("course_id")
        .distinct()
    )
    lessons = written(ds["lessons"].join(touched, "course_id", "left_semi"), "touched-lessons")
    narrowed = dict(ds, lessons=lessons)
    for name in ("ingredient_orders", "equipment_needs", "equipment_moves"):
        narrowed[name] = ds[name].join(lessons, "class_id", "left_semi")
    courses = ds["courses"].join(touched, "course_id", "left_semi")
    narrowed["courses"] = courses
    fresh = course_profit_from_costs(narrowed, course_costs_of(lesson_costs(narrowed))).where(
        F.col("course_id").isNotNull()
    )
    kept = stored.join(touched, "course_id", "left_anti")
    return kept.unionByName(fresh)
