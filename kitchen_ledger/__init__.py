"""Spark jobs for the data of a cooking school that runs in-person courses.

The school keeps twelve tables (syllabi, studios, instructors, course runs,
lessons, learners, enrolments, a payment change log, certificates,
ingredient orders, equipment requirements and an equipment ledger).  This
package loads and validates them, reports on them, keeps derived values
current from change feeds and allocates studios and instructors, all as
DataFrame plans that Catalyst optimises and that scale with the data.
"""

from kitchen_ledger.sources.tables import TABLES, load_dataset, read_table

__all__ = ["TABLES", "load_dataset", "read_table"]
