"""Which customer ids belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.operators.components import connected_components


def resolve_customer_identities(customers: DataFrame) -> DataFrame:
    """Per distinct customer id the person it belongs to: (customer_id, person_id, person_ids).

    Rows with one id, or with one email apart from case and white space at its ends, are one person, however long the
    chain between them. ``person_id`` is the person's smallest id and ``person_ids`` the number of its ids. Empty emails
    link nothing. Each email links its ids to the smallest of them, found by partial aggregation, so an email that a
    third of all rows share adds one link per id.
    """
    email = F.lower(F.regexp_replace("email", r"(?U)^\s+|\s+$", ""))
    rows = customers.filter("customer_id is not null").select("customer_id", email.alias("email"))
    shared = rows.filter("email != ''").distinct()
    first = shared.groupBy("email").agg(F.min("customer_id").alias("first"))
    links = shared.join(first, "email").filter("customer_id != first").select("customer_id", "first")
    people = rows.select("customer_id").distinct().join(
        connected_components(links).withColumnRenamed("node", "customer_id"), "customer_id", "left") \
        .select("customer_id", F.coalesce("component", "customer_id").alias("person_id"))
    return people.join(people.groupBy("person_id").agg(F.count(F.lit(1)).alias("person_ids")), "person_id") \
        .select("customer_id", "person_id", "person_ids")


# Reference SQL (DuckDB).
CUSTOMER_IDENTITIES_SQL = r"""
WITH RECURSIVE rows AS (
  SELECT DISTINCT customer_id, nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS email
  FROM customers WHERE customer_id IS NOT NULL
), links AS (
  SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM rows a JOIN rows b ON a.email = b.email
), reached AS (
  SELECT customer_id AS a, customer_id AS b FROM rows
  UNION SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b
)
SELECT a AS customer_id, min(b) AS person_id, count(DISTINCT b) AS person_ids FROM reached GROUP BY a
"""
