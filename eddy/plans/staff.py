"""Staff and department jobs: union, grouped sums, joins, filters and routing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.joins import exclude_values
from eddy.session import fresh_dir
from eddy.sources.files import write_routed
from eddy.sources.tables import read_table


def staff(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staff")


def departments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "departments")


def dept_salary_totals(spark: SparkSession, root: str) -> DataFrame:
    """Salary totals per department over all staff files together, with the department name."""
    totals = staff(spark, root).groupBy("dept_id").agg(
        F.sum(F.col("salary").cast("long")).alias("total_salary"))
    return totals.join(departments(spark, root), "dept_id", "inner").select(
        "dept_id", "dept_name", "total_salary")


DEPT_SALARY_TOTALS_SQL = """
SELECT s.dept_id, d.dept_name, sum(s.salary)::BIGINT AS total_salary
FROM staff s JOIN departments d ON s.dept_id = d.dept_id
GROUP BY s.dept_id, d.dept_name
"""


def staff_department_join(spark: SparkSession, root: str) -> DataFrame:
    """Each employee with the name of their department (exact dept_id match)."""
    return staff(spark, root).join(departments(spark, root), "dept_id", "inner").select(
        "staff_id", "dept_id", "dept_name", "name")


STAFF_DEPARTMENT_JOIN_SQL = """
SELECT s.staff_id, s.dept_id, d.dept_name, s.name
FROM staff s JOIN departments d ON s.dept_id = d.dept_id
"""


def staff_salary_above_limit(spark: SparkSession, root: str, limit: int = 10000) -> DataFrame:
    """Staff whose salary is strictly above ``limit``; the limit is a job parameter."""
    return staff(spark, root).where(F.col("salary") > F.lit(int(limit))).select(
        "staff_id", "name", "salary")


STAFF_SALARY_ABOVE_LIMIT_SQL = """
SELECT staff_id, name, salary FROM staff WHERE salary > 10000
"""


DEFAULT_EXCLUDED = ("lin arvo", "mei kova")


def staff_name_exclusion(spark: SparkSession, root: str,
                         excluded: Sequence[str] = DEFAULT_EXCLUDED) -> DataFrame:
    """Staff whose name is not in the exclusion set (exact comparison)."""
    return exclude_values(staff(spark, root), "name", list(excluded)).select(
        "staff_id", "name", "salary")


STAFF_NAME_EXCLUSION_SQL = """
SELECT staff_id, name, salary FROM staff WHERE name NOT IN ('lin arvo', 'mei kova')
"""


def salary_routes(spark: SparkSession, root: str, limit: int = 10000) -> DataFrame:
    route = F.when(F.col("salary") > F.lit(limit), F.lit("side")).otherwise(F.lit("main"))
    return staff(spark, root).withColumn("route", route)


def staff_salary_outputs(spark: SparkSession, root: str, limit: int = 10000):
    """The main output (salary up to ``limit`` or null) and the side output."""
    routed = salary_routes(spark, root, limit)
    return (routed.where(F.col("route") == "main").drop("route"),
            routed.where(F.col("route") == "side").drop("route"))


def staff_high_salary_split(spark: SparkSession, root: str, limit: int = 10000,
                            target: str | None = None) -> DataFrame:
    """Write staff to the outputs ``route=main`` and ``route=side`` in ``target``; return both."""
    routed = salary_routes(spark, root, limit).select("staff_id", "name", "salary", "route")
    return write_routed(routed, "route", target or fresh_dir(spark, "staff_high_salary_split"))


STAFF_HIGH_SALARY_SPLIT_SQL = """
SELECT staff_id, name, salary, CASE WHEN salary > 10000 THEN 'side' ELSE 'main' END AS route
FROM staff
"""
