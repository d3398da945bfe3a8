"""Relationships between employee keys: reporting hierarchy and entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, regexp_replace, replace

from keyfold.functions.text import (
    name_variants,
    tokenize_name,
    normalize_text,
    typo_variants,
)
from keyfold.operators.clusters import cluster_by_tokens
from keyfold.operators.hierarchy import resolve_chain_ends, subtree_totals
from keyfold.operators.matching import MatchField, match_rows
from keyfold.operators.snapshot import get_current_values, live_rows
from keyfold.workforce import sql
from keyfold.workforce.tables import (
    PLACEHOLDER_EMAIL,
    SALARY_TOTAL_TYPE,
    normalized_email,
    read,
    read_stored_table,
)

# Field agreement probabilities for two records of the same person.
# Hire dates, postcodes and names can change when people are rehired, move or marry.
PERSON_FIELDS = [
    MatchField("name", same=0.8, similar=0.18, variants=name_variants),
    MatchField(
        "mailbox", same=0.5, similar=0.1, variants=typo_variants, coincidence=1e-6
    ),
    MatchField("postcode", same=0.6),
    MatchField("hire_date", same=0.5),
]


def reporting_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each current employee's reporting chain to its root, flagging cycles and chains broken by deletes."""
    employees = get_current_values(
        *read_stored_table(spark, data_dir, "employee"), ["manager_id"]
    )
    return resolve_chain_ends(employees.toDF("node", "parent")).select(
        col("node").alias("emp_id"),
        "chain_end",
        col("last").alias("top_id"),
        col("depth").cast("int"),
    )


REPORTING_CHAIN_SQL = f"""
WITH RECURSIVE staff AS {sql.CURRENT_EMPLOYEES},
reached AS (
    SELECT emp_id, CASE WHEN manager_id IS NULL THEN 'top' ELSE 'broken' END AS chain_end, emp_id AS top_id, 0 AS depth
    FROM staff WHERE manager_id IS NULL OR manager_id NOT IN (SELECT emp_id FROM staff)
    UNION ALL
    SELECT s.emp_id, r.chain_end, r.top_id, r.depth + 1 FROM reached r JOIN staff s ON s.manager_id = r.emp_id)
SELECT emp_id, coalesce(chain_end, 'loop') AS chain_end, top_id, depth FROM staff LEFT JOIN reached USING (emp_id)"""


def org_subtree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current headcount and salary under each employee at any depth, the scope of a cascading delete."""
    employees = get_current_values(
        *read_stored_table(spark, data_dir, "employee"), ["manager_id", "salary"]
    )
    return subtree_totals(employees.toDF("node", "parent", "weight")).select(
        col("node").alias("emp_id"),
        col("children").alias("direct_reports"),
        col("descendants").alias("all_reports"),
        col("descendant_weight").cast(SALARY_TOTAL_TYPE).alias("reports_salary"),
    )


ORG_SUBTREE_TOTALS_SQL = f"""
WITH RECURSIVE staff AS {sql.CURRENT_EMPLOYEES},
above AS (
    SELECT emp_id, manager_id AS boss_id FROM staff
    UNION SELECT a.emp_id, s.manager_id FROM above a JOIN staff s ON s.emp_id = a.boss_id)
SELECT boss.emp_id, count(*) FILTER (s.manager_id = boss.emp_id) AS direct_reports, count(s.emp_id) AS all_reports,
    coalesce(sum(s.salary), 0)::{SALARY_TOTAL_TYPE} AS reports_salary
FROM staff boss LEFT JOIN above a ON a.boss_id = boss.emp_id AND a.emp_id <> boss.emp_id
LEFT JOIN staff s ON s.emp_id = a.emp_id GROUP BY boss.emp_id"""


def rehire_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employee keys that belong to the same person, linked by shared emails anywhere in the history."""
    history = read(spark, data_dir, "employee_history")
    emails = history.select(
        col("emp_id").alias("node"), normalized_email().alias("token")
    )
    return cluster_by_tokens(emails).withColumnRenamed("node", "emp_id")


REHIRE_CLUSTERS_SQL = f"""
WITH RECURSIVE addresses AS (
    SELECT DISTINCT emp_id, nullif(nullif(lower(trim(email, ' ')), ''), '{PLACEHOLDER_EMAIL}') AS address
    FROM employee_history WHERE emp_id IS NOT NULL),
reached AS (
    SELECT DISTINCT emp_id, emp_id AS other_id FROM addresses
    UNION
    SELECT r.emp_id, b.emp_id
    FROM reached r JOIN addresses a ON a.emp_id = r.other_id JOIN addresses b ON b.address = a.address)
SELECT emp_id, min(other_id) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY emp_id"""


def fuzzy_duplicate_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current employees with a likely duplicate under another key, with their cluster and match evidence."""
    return match_people(live_rows(*read_stored_table(spark, data_dir, "employee")))


def match_people(employees: DataFrame) -> DataFrame:
    """Fuzzy-match employees on ``PERSON_FIELDS``, ignoring case, accents, word order, nicknames and email plus tags."""
    normalized = employees.select(
        "emp_id",
        array_join(tokenize_name(col("full_name")), " ").alias("name"),
        regexp_replace(normalized_email(), r"\+[^@]*@", "@").alias("mailbox"),
        normalize_text(replace("address.postcode", lit(" "))).alias("postcode"),
        col("hire_date").cast("string"),
    )
    return match_rows(normalized, "emp_id", PERSON_FIELDS)
