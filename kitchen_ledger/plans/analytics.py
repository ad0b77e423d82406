"""Operational analytics over the school's tables.

All of these are single-pass aggregations or key joins.  Where a window is
needed over a key that may be hot (lessons of one course, orders of one
lesson), it is either limited per group before the shuffle (Spark's
window group limit for top-k) or split into buckets of its ordering
(:mod:`kitchen_ledger.operators.scan`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitchen_ledger.functions.durations import (
    compare_seconds,
    epoch_seconds,
    with_duration,
)
from kitchen_ledger.functions.text import email_key, name_key, phone_key, strip_outer_space
from kitchen_ledger.operators.components import min_label_components
from kitchen_ledger.operators.intervals import overlapping_pairs
from kitchen_ledger.operators.scan import previous_row
from kitchen_ledger.plans.allocation import skill_pairs
from kitchen_ledger.plans.payments import fee_flows

Dataset = dict[str, DataFrame]

def _micros(ts) -> F.Column:
    """Microseconds since 1970-01-01 of a timestamp without time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts)


def line_cost(orders: DataFrame) -> F.Column:
    return F.col("product_quantity") * F.col("average_purchase_price") + F.col("cost_of_delivery")


# Durations and pay -----------------------------------------------------------

DURATION_SOURCES = (
    ("course_types", "total_course_duration"),
    ("lessons", "class_duration"),
    ("ingredient_orders", "delivery_time"),
    ("equipment_needs", "delivery_time"),
    ("equipment_moves", "lead_time"),
)


def duration_values(ds: Dataset) -> DataFrame:
    """Every distinct raw duration text with its parsed parts and seconds."""
    texts = reduce(
        lambda a, b: a.unionByName(b),
        [ds[t].select(F.col(c).alias("duration_text")) for t, c in DURATION_SOURCES],
    )
    d = F.col("d")
    distinct = texts.where(F.col("duration_text").isNotNull()).distinct()
    return (
        with_duration(distinct, "duration_text", "d")
        .select(
            "duration_text",
            d["parsed"].alias("parsed"),
            d["months"].alias("months"),
            d["days"].alias("days"),
            d["seconds"].alias("seconds"),
            epoch_seconds(d).alias("epoch_seconds"),
            compare_seconds(d).alias("compare_seconds"),
        )
    )


def salary_rates(ds: Dataset) -> DataFrame:
    """The pay-rate table derived from lessons; conflicting rates give null."""
    return ds["lessons"].groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("lessons"),
        F.count_distinct("salary_rate").alias("n_rates"),
        F.min("salary_rate").alias("rate"),
    ).select(
        "transaction_id",
        F.when(F.col("n_rates") == 1, F.col("rate")).cast("decimal(8,2)").alias("salary_rate"),
        "n_rates",
        "lessons",
    )


def instructor_payroll_monthly(ds: Dataset) -> DataFrame:
    """Hours and pay per instructor and calendar month; exact decimals.

    Lessons whose duration does not parse are counted apart and add
    nothing to hours or pay.
    """
    secs = epoch_seconds(F.col("dur"))
    scale = F.lit(3600).cast("decimal(4,0)")
    return (
        with_duration(ds["lessons"], "class_duration", "dur")
        .select(
            "personnel_id",
            F.trunc(F.to_date("start_date_time"), "month").alias("month"),
            secs.alias("secs"),
            (F.col("salary_rate") * secs.cast("decimal(20,0)")).alias("pay_scaled"),
        )
        .groupBy("personnel_id", "month")
        .agg(
            F.count(F.lit(1)).alias("lessons"),
            F.count(F.when(F.col("secs").isNull(), 1)).alias("unparsed_lessons"),
            F.coalesce(F.sum("secs"), F.lit(0)).alias("secs"),
            F.coalesce(F.sum("pay_scaled"), F.lit(0)).alias("pay_scaled"),
        )
        .select(
            "personnel_id",
            "month",
            "lessons",
            "unparsed_lessons",
            (F.col("secs").cast("decimal(38,0)") / scale).cast("decimal(38,6)").alias("hours"),
            (F.col("pay_scaled").cast("decimal(38,2)") / scale).cast("decimal(38,6)").alias("pay"),
        )
    )


def monthly_cash_flow(ds: Dataset) -> DataFrame:
    """Fees and refunds against pay and ingredient spend per calendar month.

    Lessons whose duration does not parse bring no pay.  Ingredient orders
    without an order time form a row of their own with a null month.
    """
    def month(time: str):
        return F.trunc(F.to_date(time), "month").alias("month")

    secs = epoch_seconds(F.col("dur")).cast("decimal(20,0)")
    flows = [
        fee_flows(ds).select(month("logged_at"), "fees", "refunds"),
        with_duration(ds["lessons"], "class_duration", "dur").select(
            month("start_date_time"), (F.col("salary_rate") * secs).alias("pay_scaled")
        ),
        ds["ingredient_orders"].select(month("order_time"), line_cost(ds["ingredient_orders"]).alias("ingredients")),
    ]
    sums = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), flows).groupBy("month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)").alias(c) for c in ("fees", "refunds", "pay_scaled", "ingredients")]
    )
    pay = (F.col("pay_scaled") / F.lit(3600).cast("decimal(4,0)")).cast("decimal(38,2)")
    return sums.withColumn("pay", pay).select(
        "month", "fees", "refunds", "pay", "ingredients",
        (F.col("fees") - F.col("refunds") - F.col("pay") - F.col("ingredients")).cast("decimal(38,2)").alias("net"),
    )


# Skills, studios, stock --------------------------------------------------------


def skill_coverage_gaps(ds: Dataset) -> DataFrame:
    """Course types with courses but no instructor who can teach them."""
    taught = skill_pairs(ds["instructors"]).select("type_id").distinct()
    return (
        ds["courses"]
        .groupBy("type_id")
        .agg(F.count(F.lit(1)).alias("courses"))
        .join(taught, "type_id", "left_anti")
    )


def lessons_outside_skills(ds: Dataset) -> DataFrame:
    """Lessons whose instructor lacks the course type among their skills."""
    lessons = ds["lessons"].select("class_id", "course_id", "personnel_id")
    courses = ds["courses"].select("course_id", "type_id")
    inst = ds["instructors"].select("personnel_id", "skill_type_ids")
    return (
        lessons.join(courses, "course_id")
        .join(inst, "personnel_id")
        .where(
            ~F.coalesce(F.array_contains(F.col("skill_type_ids"), F.col("type_id")), F.lit(False))
        )
        .select("class_id", "personnel_id", "type_id")
    )


def studio_lease_expiry(ds: Dataset) -> DataFrame:
    """Placed courses that start after their studio's lease has ended."""
    studios = ds["studios"].select("place_id", "rental_end_date")
    return (
        ds["courses"]
        .select("course_id", "place_id", "course_start_date")
        .join(studios, "place_id")
        .where(F.col("rental_end_date") < F.col("course_start_date"))
        .select(
            "course_id",
            "place_id",
            "rental_end_date",
            "course_start_date",
            F.datediff("course_start_date", "rental_end_date").alias("days_late"),
        )
    )


def _type_price(needs: DataFrame) -> DataFrame:
    return needs.groupBy("equipment_type").agg(
        F.min_by("average_rent_cost", "equipment_id").alias("price")
    )


def stock_value_by_studio(ds: Dataset) -> DataFrame:
    """Units and rental value of opening stock per studio."""
    stock = ds["equipment_moves"].where(F.col("move_kind") == "stock")
    return (
        stock.join(_type_price(ds["equipment_needs"]), "equipment_type", "left")
        .groupBy("place_id")
        .agg(
            F.sum("amount_of_equipment").cast("bigint").alias("units"),
            F.coalesce(
                F.sum(F.col("amount_of_equipment").cast("decimal(10,0)") * F.col("price")),
                F.lit(0),
            )
            .cast("decimal(38,2)")
            .alias("value"),
            F.coalesce(
                F.sum(F.when(F.col("price").isNull(), F.col("amount_of_equipment"))), F.lit(0)
            )
            .cast("bigint")
            .alias("unpriced_units"),
        )
    )


def equipment_order_backlog(ds: Dataset) -> DataFrame:
    """Pending orders per (type, studio) with opening stock and the need."""
    moves = ds["equipment_moves"]
    key = ["equipment_type", "place_id"]
    orders = moves.where(F.col("move_kind") == "order").groupBy(*key).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount_of_equipment").cast("bigint").alias("ordered"),
    )
    stock = moves.where(F.col("move_kind") == "stock").groupBy(*key).agg(
        F.sum("amount_of_equipment").alias("stock")
    )
    need = ds["equipment_needs"].groupBy("equipment_type").agg(
        F.min_by("amount_of_equipment", "equipment_id").cast("bigint").alias("need")
    )
    return (
        orders.join(stock, key, "left")
        .join(need, "equipment_type", "left")
        .select(
            *key,
            "orders",
            "ordered",
            F.coalesce(F.col("stock"), F.lit(0)).cast("bigint").alias("stock"),
            "need",
        )
    )


def studio_utilisation(ds: Dataset) -> DataFrame:
    """Per studio: placed courses, stored members, courses over capacity."""
    studios = ds["studios"].select("place_id", "capacity")
    per = (
        ds["courses"]
        .select("place_id", "number_of_members")
        .join(studios, "place_id")
        .groupBy("place_id")
        .agg(
            F.count(F.lit(1)).alias("placed_courses"),
            F.sum("number_of_members").alias("members"),
            F.count(F.when(F.col("number_of_members") > F.col("capacity"), 1)).alias("over"),
        )
    )
    return studios.join(per, "place_id", "left").select(
        "place_id",
        "capacity",
        F.coalesce(F.col("placed_courses"), F.lit(0)).cast("bigint").alias("placed_courses"),
        F.coalesce(F.col("members"), F.lit(0)).cast("bigint").alias("members"),
        F.coalesce(F.col("over"), F.lit(0)).cast("bigint").alias("over_capacity_courses"),
    )


# Enrolments and learners -----------------------------------------------------


def course_type_popularity(ds: Dataset) -> DataFrame:
    """Course types ranked by enrolments, with runs and distinct learners.

    The rank is a dense rank over the course-type table, which stays small.
    """
    types = ds["course_types"].select("type_id", "course_name")
    courses = ds["courses"].select("course_id", "type_id")
    runs = courses.groupBy("type_id").agg(F.count(F.lit(1)).alias("courses"))
    enrol = (
        ds["enrolments"]
        .select("course_id", "client_id")
        .join(courses, "course_id")
        .groupBy("type_id")
        .agg(
            F.count(F.lit(1)).alias("enrolments"),
            F.count_distinct("client_id").alias("learners"),
        )
    )
    table = (
        types.join(runs, "type_id")
        .join(enrol, "type_id", "left")
        .select(
            "type_id",
            "course_name",
            "courses",
            F.coalesce(F.col("enrolments"), F.lit(0)).cast("bigint").alias("enrolments"),
            F.coalesce(F.col("learners"), F.lit(0)).cast("bigint").alias("learners"),
        )
    )
    return table.withColumn(
        "popularity_rank", F.dense_rank().over(Window.orderBy(F.col("enrolments").desc()))
    )


def monthly_enrolment_rollup(ds: Dataset) -> DataFrame:
    """Enrolments by course start month and type, with month, year and grand totals."""
    rows = (
        ds["enrolments"]
        .select("course_id")
        .join(ds["courses"].select("course_id", "type_id", "course_start_date"), "course_id")
        .select(
            F.year("course_start_date").alias("year"),
            F.month("course_start_date").alias("month"),
            "type_id",
        )
    )
    levels = F.array(F.lit("type"), F.lit("month"), F.lit("year"), F.lit("all"))
    gid = F.grouping_id("year", "month", "type_id")
    level = (
        F.when(gid == 0, levels[0])
        .when(gid == 1, levels[1])
        .when(gid == 3, levels[2])
        .otherwise(levels[3])
    )
    return rows.rollup("year", "month", "type_id").agg(
        level.alias("level"), F.count(F.lit(1)).alias("enrolments")
    ).select("level", "year", "month", "type_id", "enrolments")


def namesake_learners(ds: Dataset) -> DataFrame:
    """Full names held by several learners, with how many instructors share them."""
    names = ["surname", "name", "middle_name"]
    trimmed = [strip_outer_space(F.col(c)).alias(c) for c in names]
    learners = ds["learners"].select(*trimmed).groupBy(*names).agg(
        F.count(F.lit(1)).alias("learners")
    )
    inst = ds["instructors"].select(*trimmed).groupBy(*names).agg(
        F.count(F.lit(1)).alias("instructors")
    )
    return (
        learners.where(F.col("learners") >= 2)
        .join(inst, names, "left")
        .select(*names, "learners", F.coalesce(F.col("instructors"), F.lit(0)).alias("instructors"))
    )


def certificates_without_enrolment(ds: Dataset) -> DataFrame:
    """Certificates for a course the learner never registered on."""
    enrol = ds["enrolments"].select("client_id", "course_id")
    return ds["certificates"].join(enrol, ["client_id", "course_id"], "left_anti").select(
        "certificate_id", "client_id", "course_id", "course_end_date"
    )


def course_type_affinity(ds: Dataset, top: int = 5) -> DataFrame:
    """For each course type, the types its learners most often also take.

    Learners with the same set of types are counted together first, so each
    distinct type set is expanded into its type pairs once, weighted by the
    number of its learners.  A set holds at most all course types, a table
    that stays small, which bounds the pairs of any one set.
    """
    taken = (
        ds["enrolments"]
        .select("client_id", "course_id")
        .join(ds["courses"].select("course_id", "type_id"), "course_id")
        .select("client_id", "type_id")
        .distinct()
    )
    sets = (
        taken.groupBy("client_id")
        .agg(F.array_sort(F.collect_list("type_id")).alias("types"))
        .where(F.size("types") >= 2)
        .groupBy("types")
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    pairs = (
        sets.select("types", "weight", F.explode("types").alias("type_id"))
        .select("type_id", "weight", F.explode("types").alias("other_type_id"))
        .where(F.col("type_id") != F.col("other_type_id"))
        .groupBy("type_id", "other_type_id")
        .agg(F.sum("weight").alias("learners"))
    )
    w = Window.partitionBy("type_id").orderBy(F.col("learners").desc(), F.col("other_type_id"))
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("type_id", "rank", "other_type_id", "learners")
    )


def learner_identity_clusters(ds: Dataset) -> DataFrame:
    """Learners linked, transitively, by a shared phone or e-mail key.

    Returns learners in groups of two or more with the group's smallest
    ``client_id`` and its size.
    """
    learners = ds["learners"]
    links = learners.select(
        F.col("client_id").alias("record"),
        F.concat(F.lit("p:"), phone_key(F.col("phone_number"))).alias("key"),
    ).unionByName(
        learners.select(
            F.col("client_id").alias("record"),
            F.concat(F.lit("e:"), email_key(F.col("email"))).alias("key"),
        )
    ).where(F.col("key").isNotNull())
    shared = links.groupBy("key").agg(F.count_distinct("record").alias("n")).where(F.col("n") >= 2)
    linked = links.join(shared.select("key").hint("merge"), "key", "left_semi")
    labels = min_label_components(linked)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (
        labels.join(sizes.hint("merge"), "label")
        .where(F.col("size") >= 2)
        .select(
            F.col("record").alias("client_id"),
            F.col("label").alias("cluster_id"),
            F.col("size").cast("bigint").alias("size"),
        )
    )


# Orders and lessons ------------------------------------------------------------


def ingredient_spend_by_product(ds: Dataset) -> DataFrame:
    """Quantity and spend per product name, ignoring case and spacing."""
    orders = ds["ingredient_orders"]
    return (
        orders.select(
            name_key(F.col("product_name")).alias("product_key"),
            "product_quantity",
            line_cost(orders).alias("cost"),
        )
        .groupBy("product_key")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("product_quantity").cast("bigint").alias("quantity"),
            F.sum("cost").cast("decimal(38,2)").alias("spend"),
        )
    )


def top_products_per_class(ds: Dataset, top: int = 3) -> DataFrame:
    """The costliest ingredient order lines of each lesson.

    A ranked window limited to ``top`` rows per lesson: Spark keeps only
    that many rows per lesson in each task before the shuffle, so a lesson
    with very many orders moves no more rows than any other.
    """
    orders = ds["ingredient_orders"]
    w = Window.partitionBy("class_id").orderBy(F.col("line_cost").desc(), F.col("product_id"))
    return (
        orders.select(
            "class_id",
            "product_id",
            "product_name",
            line_cost(orders).cast("decimal(38,2)").alias("line_cost"),
        )
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("class_id", "rank", "product_id", "product_name", "line_cost")
    )


def course_lesson_gaps(ds: Dataset) -> DataFrame:
    """Each lesson with the previous lesson of its course and the time since.

    Lessons are ordered by (start, class_id) within a course; the previous
    lesson is found per calendar day of the start and carried across days,
    so a course with very many lessons is spread over many tasks.
    """
    lessons = ds["lessons"].select("class_id", "course_id", "start_date_time")
    day = F.unix_date(F.to_date("start_date_time")).cast("bigint")
    prev = previous_row(
        lessons,
        ["course_id"],
        ["start_date_time", "class_id"],
        day,
        ["class_id", "start_date_time"],
    )
    return prev.select(
        "class_id",
        "course_id",
        F.col("prev_class_id"),
        F.timestamp_diff("SECOND", F.col("prev_start_date_time"), F.col("start_date_time")).alias(
            "gap_seconds"
        ),
    )


def instructor_double_booking(ds: Dataset) -> DataFrame:
    """Pairs of one instructor's lessons whose times overlap.

    A lesson spans ``[start, start + epoch_seconds(duration))``; lessons
    whose duration does not parse are left out and touching ends do not
    overlap.
    """
    return _overlaps(ds["lessons"], "personnel_id")


#: No lesson starts this many seconds (139,000 years) after another, so a longer one
#: ends there when overlaps are looked up.
_LONGEST_SEARCHED = 1 << 42


def _overlaps(lessons: DataFrame, key: str) -> DataFrame:
    """Overlapping lessons of one ``key`` with the length of their intersection."""
    secs = epoch_seconds(F.col("dur"))
    spans = (
        with_duration(lessons, "class_duration", "dur")
        .select(key, F.struct("class_id", secs.alias("secs")).alias("lesson"), _micros(F.col("start_date_time")).alias("s"))
        .where(F.col("lesson.secs").isNotNull() & F.col("s").isNotNull())
        .withColumn("e", F.col("s") + F.least("lesson.secs", F.lit(_LONGEST_SEARCHED)) * 1_000_000)
    )
    pairs = overlapping_pairs(spans, key, "lesson", "s", "e", base=3_600_000_000)
    # whole seconds from the later start to either end
    earlier_by = F.col("a_start") - F.col("b_start")
    first_end = F.floor(earlier_by / 1_000_000).cast("bigint") + F.col("a_lesson.secs")
    return pairs.select(
        key,
        F.least("a_lesson.class_id", "b_lesson.class_id").alias("class_id_a"),
        F.greatest("a_lesson.class_id", "b_lesson.class_id").alias("class_id_b"),
        F.least(first_end, "b_lesson.secs").alias("overlap_seconds"),
    )


def studio_lesson_clashes(ds: Dataset) -> DataFrame:
    """Pairs of lessons held in the same studio at overlapping times.

    A lesson takes place in the studio of its course; lessons of courses
    without an existing studio, or with an unparseable duration, are left
    out.  Intervals are as in :func:`instructor_double_booking`.
    """
    placed = (
        ds["lessons"]
        .join(ds["courses"].select("course_id", "place_id"), "course_id")
        .join(ds["studios"].select("place_id"), "place_id")
    )
    return _overlaps(placed, "place_id")


# Estimates ---------------------------------------------------------------------


def approx_distinct_learners_by_type(ds: Dataset, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct learners per course type."""
    return (
        ds["enrolments"]
        .select("course_id", "client_id")
        .join(ds["courses"].select("course_id", "type_id"), "course_id")
        .groupBy("type_id")
        .agg(F.approx_count_distinct("client_id", rsd).cast("double").alias("learners_estimate"))
    )


def approx_lesson_duration_quantiles(ds: Dataset, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile lesson length per type.

    ``percentile_approx`` keeps a mergeable quantile summary per group, with
    rank error about ``1 / accuracy`` of the group size.
    """
    secs = epoch_seconds(F.col("dur"))
    q = F.percentile_approx("secs", [0.5, 0.9, 0.99], accuracy)
    return (
        with_duration(ds["lessons"], "class_duration", "dur")
        .select("class_type", secs.alias("secs"))
        .where(F.col("secs").isNotNull())
        .groupBy("class_type")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "class_type",
            "n",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
        )
    )


def heavy_hitter_products(ds: Dataset, share: float = 0.01) -> DataFrame:
    """Product keys holding at least ``share`` of all ingredient order rows.

    Counts are exact: a grouped count combines in each task before the
    shuffle, so the hottest product moves one row per task.
    """
    orders = ds["ingredient_orders"]
    counts = orders.groupBy(name_key(F.col("product_name")).alias("product_key")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    total = orders.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("rows") >= F.lit(share) * total).select(
        "product_key",
        F.col("rows").cast("double").alias("estimated_rows"),
        (F.col("rows") / total).cast("double").alias("share"),
    )
