"""First-aid kits against what the people of a course can't tolerate.

Medicines are held as bits, 64 to a number: a kit or a person is one row per group of 64
medicines.  A person meets the kits of their courses by one AND, and only
bits that are set in both are ever taken apart into rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Dataset = dict[str, DataFrame]

_BITS = 64


def medicine_bits(pairs: DataFrame, owner: str) -> DataFrame:
    """``pairs(<owner>, medicine_id)`` as ``(<owner>, part, bits)``."""
    bit = F.pmod("medicine_id", F.lit(_BITS)).cast("int")
    return (
        pairs.where(F.col("medicine_id").isNotNull())
        .groupBy(owner, F.floor(F.col("medicine_id") / _BITS).alias("part"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    )


def _clashes(kits: DataFrame, people: DataFrame, intolerances: DataFrame, key: str, count: str) -> DataFrame:
    """``(course_id, medicine_id, <count>)`` for ``people(course_id, <key>)``."""
    affected = people.join(medicine_bits(intolerances, key).withColumnRenamed("bits", "refused"), key)
    both = F.col("bits").bitwiseAND(F.col("refused"))
    return (
        # a person who is on a course twice counts once
        affected.distinct().join(kits, ["course_id", "part"])
        .groupBy("course_id", "part", both.alias("both")).agg(F.count(F.lit(1)).alias(count))
        .where("both != 0")
        .select("course_id", "part", count, "both", F.explode(F.sequence(F.lit(0), F.lit(_BITS - 1))).alias("bit"))
        .where(F.getbit("both", "bit") == 1)
        .groupBy("course_id", (F.col("part") * _BITS + F.col("bit")).alias("medicine_id"))
        .agg(F.sum(count).alias(count))
    )


def course_medicine_conflicts(
    ds: Dataset, kits: DataFrame, learner_intolerances: DataFrame, instructor_intolerances: DataFrame
) -> DataFrame:
    """Medicines in a course's kit that some of its people can't tolerate.

    ``kits(course_id, medicine_id)`` lists what each course's kit holds, the others
    ``(client_id, medicine_id)`` and ``(personnel_id, medicine_id)``.  A course's people are its
    enrolled learners and the instructors of its lessons.  Courses and people that are missing
    from their tables are left out.  ``learners`` and ``instructors`` count
    the people of each kind who can't tolerate the medicine.
    """
    held = medicine_bits(kits.join(ds["courses"].select("course_id"), "course_id", "left_semi"), "course_id")
    known_learners = learner_intolerances.join(ds["learners"].select("client_id"), "client_id", "left_semi")
    known_instructors = instructor_intolerances.join(ds["instructors"].select("personnel_id"), "personnel_id", "left_semi")
    learners = _clashes(held, ds["enrolments"].select("course_id", "client_id"), known_learners, "client_id", "learners")
    instructors = _clashes(held, ds["lessons"].select("course_id", "personnel_id"), known_instructors, "personnel_id", "instructors")
    return learners.join(instructors, ["course_id", "medicine_id"], "full").select(
        "course_id", "medicine_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("learners", "instructors")]
    )
