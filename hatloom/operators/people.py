"""Employees and departments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def employee_departments(employees: DataFrame) -> DataFrame:
    """One row per user: the lowest-named employee with that user id and its
    department, designation, parent department and company.
    Columns: ``user_id, employee, department, designation, parent_department, company``.
    """
    first = employees.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min(F.struct("name", "department", "designation", "parent_department", "company")).alias("_e")
    )
    return first.select(
        "user_id", F.col("_e.name").alias("employee"), F.col("_e.department").alias("department"),
        F.col("_e.designation").alias("designation"), F.col("_e.parent_department").alias("parent_department"),
        F.col("_e.company").alias("company"),
    )
