"""Controls over the finished marts: keys between facts and dimensions, and the two marts against each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import month_number
from ledgerloom.plans.staging import Staging

# (fact, key column, dimension, whether each member of the dimension must have a fact, whether the key must be set)
FINANCE_EDGES = [
    ("fact_project_financial_snapshot", "month_key", "fin_dim_date", False, True),
    ("fact_project_financial_snapshot", "project_key", "fin_dim_project", True, True),
    ("fact_project_financial_snapshot", "client_key", "fin_dim_client", True, True),
    ("fact_project_financial_snapshot", "business_unit_key", "fin_dim_businessunit", True, True),
    ("fact_labor_cost", "month_key", "fin_dim_date", False, True),
    ("fact_labor_cost", "consultant_key", "fin_dim_consultant", False, True),
    ("fact_labor_cost", "deliverable_key", "fin_dim_deliverable", False, True),
    ("fact_labor_cost", "project_key", "fin_dim_project", True, True),
    ("fact_labor_cost", "title_key", "dim_consultant_title", True, True),
    ("fact_project_expense", "date_key", "fin_dim_date", False, True),
    ("fact_project_expense", "project_key", "fin_dim_project", True, True),
    ("fact_project_expense", "deliverable_key", "fin_dim_deliverable", False, False),
    ("fact_project_expense", "category_key", "dim_expense_category", True, True),
]


def finance_star_cardinality(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per key of a finance fact: fact rows without, with an unknown or with an ambiguous key, and dimension members without facts.

    Each fact is scanned once. Keys are counted before they meet their dimension's, so a frequent key costs a row for each task.
    """
    counts = []
    for fact in dict.fromkeys(edge[0] for edge in FINANCE_EDGES):
        keys = [F.struct(F.lit(i).alias("edge"), F.col(edge[1]).cast("string").alias("key")) for i, edge in enumerate(FINANCE_EDGES) if edge[0] == fact]
        own = tables[fact].select(F.explode(F.array(*keys)).alias("k")).groupBy("k.edge", "k.key").agg(F.count(F.lit(1)).alias("facts"))
        counts.append(own.withColumn("members", F.lit(0).cast("long")))
    for i, (_, column, dimension, _, _) in enumerate(FINANCE_EDGES):
        key = "date_key" if dimension == "fin_dim_date" else column
        members = tables[dimension].where(F.col(key).isNotNull()).groupBy(F.col(key).cast("string").alias("key")).agg(F.count(F.lit(1)).alias("members"))
        counts.append(members.select(F.lit(i).alias("edge"), "key", F.lit(0).cast("long").alias("facts"), "members"))
    keys = reduce(DataFrame.unionByName, counts).groupBy("edge", "key").agg(F.sum("facts").alias("facts"), F.sum("members").alias("members"))

    edge = F.col("edge")
    found = {
        "null_keys": F.when(F.col("key").isNull(), F.col("facts")),
        "unknown_keys": F.when(F.col("key").isNotNull() & (F.col("members") == 0), F.col("facts")),
        "ambiguous_keys": F.when(F.col("members") > 1, F.col("facts")),
        "unused_members": F.when(F.col("facts") == 0, 1),
    }
    # One row, so that edges without any keys are reported too.
    sums = keys.agg(*[F.coalesce(F.sum(F.when(edge == i, value)), F.lit(0)).cast("long").alias(f"{name}{i}") for i in range(len(FINANCE_EDGES)) for name, value in found.items()])
    rows = F.array(*[
        F.struct(F.lit(fact).alias("fact_table"), F.lit(column).alias("key_column"), F.lit(dimension).alias("dimension_table"),
                 *[F.col(f"{name}{i}").alias(name) for name in found],
                 ((F.col(f"unknown_keys{i}") + F.col(f"ambiguous_keys{i}") == 0) & (F.lit(not filled) | (F.col(f"null_keys{i}") == 0))
                  & (F.lit(not used) | (F.col(f"unused_members{i}") == 0))).alias("passed"))
        for i, (fact, column, dimension, used, filled) in enumerate(FINANCE_EDGES)])
    return sums.select(F.inline(rows))


def reconcile_finance_delivery(st: Staging, finance: dict[str, DataFrame], labor: DataFrame, expense: DataFrame, delivery_fact: DataFrame) -> DataFrame:
    """Hours and expenses of each project and month as the source, the finance mart and the delivery mart have them.

    ``finance`` has the project dimension and the labor and expense facts; ``labor`` and
    ``expense`` are the monthly sums of the source. Unknown projects count together, as NULL.
    """
    ids = finance["fin_dim_project"].select("project_key", "project_id")
    known = st.project.select("project_id", F.lit(True).alias("known"))

    def part(rows: DataFrame, measure: str, value: str) -> DataFrame:
        return rows.groupBy("project_id", "year_month_int").agg(F.sum(value).alias(measure))

    def of_fact(name: str, date: str, measure: str, value: str) -> DataFrame:
        summed = finance[name].groupBy("project_key", (F.col(date) / 100).cast("int").alias("year_month_int")).agg(F.sum(value).alias("v"))
        return part(summed.join(ids, "project_key", "left"), measure, "v")

    delivered = delivery_fact.withColumn("year_month_int", month_number("month_start_date"))
    parts = [
        part(labor, "source_hours", "total_hours"), of_fact("fact_labor_cost", "month_key", "finance_hours", "hours_worked"),
        part(delivered, "delivery_hours", "actual_hours"),
        part(expense, "source_expenses", "expense_cost"), of_fact("fact_project_expense", "date_key", "finance_expenses", "expense_amount"),
        part(delivered, "delivery_expenses", "actual_expenses"),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).join(known, "project_id", "left")
    hours, expenses = ([f"{side}_{what}" for side in ("source", "finance", "delivery")] for what in ("hours", "expenses"))
    rows = stacked.groupBy(F.when(F.col("known"), F.col("project_id")).alias("project_id"), "year_month_int").agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast("decimal(28,2)").alias(m) for m in hours], *[F.coalesce(F.sum(m), F.lit(0)).cast("decimal(35,2)").alias(m) for m in expenses])
    agree = {f"{what}_agree": (F.col(f"source_{what}") == F.col(f"finance_{what}")) & (F.col(f"source_{what}") == F.col(f"delivery_{what}")) for what in ("hours", "expenses")}
    return rows.withColumns(agree)
