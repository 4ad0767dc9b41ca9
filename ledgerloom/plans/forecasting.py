"""Forward-looking jobs: late-delivery risk, cost at completion, progress-based revenue.

The two models are ``pyspark.ml`` pipelines: features are built with
DataFrame expressions, training is distributed (tree aggregation over the
partitions) and scoring is a plain ``transform``. Nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import month_number
from ledgerloom.plans import finance as fin
from ledgerloom.plans.performance import monthly_amounts, monthly_progress
from ledgerloom.plans.staging import Staging
from ledgerloom.session import checkpointed


def _num(c: Column) -> Column:
    return F.coalesce(c.cast("double"), F.lit(0.0))


def _missing(c: Column) -> Column:
    return c.isNull().cast("double")


def _log1p(c: Column) -> Column:
    return F.log1p(F.greatest(_num(c), F.lit(0.0)))


# ------------------------------------------------------- late delivery risk


def deliverable_features(st: Staging) -> DataFrame:
    """Per deliverable: the late label (where known) and features known before submission.

    Features use only planning columns of the deliverable and its project:
    planned hours and their density over the planned window, price, the
    project's type, budget, planned hours and planned duration. Status,
    progress, submission and invoice dates are not used.
    """
    d = st.deliverable
    p = st.project.select(
        "project_id", "project_type", "estimated_budget",
        F.col("planned_hours").alias("p_planned_hours"),
        F.datediff("planned_end_date", "planned_start_date").alias("p_planned_days"),
        F.col("contract_value").alias("p_contract"),
    )
    window_days = F.datediff("due_date", F.coalesce("planned_start_date", "actual_start_date"))
    rows = d.join(p, "project_id", "left").select(
        "deliverable_id", "due_date", "submission_date",
        F.when(F.col("due_date").isNotNull() & F.col("submission_date").isNotNull(),
               (F.col("submission_date") > F.col("due_date")).cast("double")).alias("label"),
        _log1p(F.col("planned_hours")).alias("f_hours"),
        _missing(F.col("planned_hours")).alias("f_hours_missing"),
        (_num(F.col("planned_hours")) / F.greatest(_num(window_days), F.lit(1.0))).alias("f_hours_per_day"),
        _log1p(window_days).alias("f_window"),
        _log1p(F.col("price")).alias("f_price"),
        _num(F.col("project_type") == fin.TIME_AND_MATERIAL).alias("f_tm"),
        _num(F.col("project_type") == fin.FIXED).alias("f_fixed"),
        _log1p(F.col("estimated_budget")).alias("f_budget"),
        _missing(F.col("estimated_budget")).alias("f_budget_missing"),
        _log1p(F.col("p_planned_hours")).alias("f_p_hours"),
        _log1p(F.col("p_planned_days")).alias("f_p_days"),
    )
    return rows.fillna(0.0, subset=[c for c in rows.columns if c.startswith("f_")])


def is_holdout(deliverable_id: Column) -> Column:
    """Labeled deliverables whose id ends in the digit 0 are held out from training."""
    return deliverable_id.endswith("0")


def late_deliverable_risk(st: Staging, max_iter: int = 100, reg: float = 0.01) -> DataFrame:
    """Late-submission probability for open deliverables and for the holdout.

    Trains a standardized logistic regression on submitted deliverables
    outside the holdout; scores deliverables with a valid due date and no
    valid submission, plus every holdout deliverable.
    """
    feats = deliverable_features(st)
    cols = [c for c in feats.columns if c.startswith("f_")]
    labeled = feats.filter(F.col("label").isNotNull())
    train = labeled.filter(~is_holdout(F.col("deliverable_id")))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg),
    ])
    model = pipeline.fit(train)
    holdout = labeled.filter(is_holdout(F.col("deliverable_id")))
    open_ = feats.filter(F.col("due_date").isNotNull() & F.col("submission_date").isNull())
    scored = model.transform(holdout.unionByName(open_))
    return scored.select(
        "deliverable_id",
        vector_to_array("probability")[1].alias("late_probability"),
        (F.col("label").isNotNull() & is_holdout(F.col("deliverable_id"))).alias("in_holdout"),
    )


# ------------------------------------------------------ cost at completion


#: How far completed projects had come, as shares of their duration, when the model looks at them.
VIEWS = (0.25, 0.5, 0.75)
_LATEST = 999912


def project_cost_views(st: Staging, completed: str = "Completed") -> DataFrame:
    """Projects as they stood at some time: cost and share of planned work done so far, and the cost in the end.

    Completed projects are seen at each of ``VIEWS``, others as they are now (1.0). So
    the features of a completed project don't contain its answer. Those without dates
    are seen at their end only.
    """
    start, end = F.coalesce("actual_start_date", "planned_start_date"), F.coalesce("actual_end_date", "planned_end_date")
    dated = F.coalesce((F.col("project_status") == completed) & (end >= start), F.lit(False))
    seen = st.project.select("project_id", "project_status", "estimated_budget", start.alias("start"), F.datediff(end, start).alias("days"),
                             F.explode(F.when(dated, F.array(*map(F.lit, VIEWS))).otherwise(F.array(F.lit(1.0)))).alias("view"))
    day = F.date_add("start", F.floor(F.col("view") * F.col("days")).cast("int"))
    seen = seen.withColumn("until", F.when(F.col("view") < 1, month_number(day)).otherwise(F.lit(_LATEST)))
    cost = monthly_amounts(st).select("project_id", "year_month_int", (_num(F.col("labor_cost")) + _num(F.col("expense_cost"))).alias("cost"))
    work = monthly_progress(st).select("project_id", "year_month_int", _num(F.col("done")).alias("done"))
    months = cost.unionByName(work, allowMissingColumns=True)
    so_far = F.col("year_month_int") <= F.col("until")
    sums = seen.join(months, "project_id", "left").groupBy("project_id", "project_status", "estimated_budget", "view").agg(
        _num(F.sum("cost")).alias("final_cost"), _num(F.sum(F.when(so_far, F.col("cost")))).alias("cost"), _num(F.sum(F.when(so_far, F.col("done")))).alias("done"))
    planned = st.deliverable.where("planned_hours > 0").groupBy("project_id").agg(F.sum("planned_hours").cast("double").alias("planned"))
    return sums.join(planned, "project_id", "left").select(
        "project_id", "project_status", "estimated_budget", "view", "final_cost",
        _log1p(F.col("cost")).alias("f_cost"), (F.col("cost") <= 0).cast("double").alias("f_no_cost"),
        _log1p(F.col("planned")).alias("f_planned"), _num(F.col("done") / F.col("planned") / 100).alias("f_done"), F.col("view").alias("f_view"))


def project_cost_at_completion_model(st: Staging, completed: str = "Completed", in_progress: str = "In Progress",
                                    exclude_from_training: Column | None = None) -> DataFrame:
    """Predicted final cost of projects, learned from how completed ones went on from a quarter, half and three quarters of their time.

    Projects in progress are predicted from what is known now, and never below the cost
    already incurred. Completed ones are predicted from their half-way point alone, so
    that predictions can be held against ``cost_to_date``. ``exclude_from_training`` (a
    condition on the project) keeps some of them out of the fit.
    """
    views = checkpointed(project_cost_views(st, completed))
    done = F.col("project_status") == completed
    learned = done & (F.col("view") < 1) & (F.lit(True) if exclude_from_training is None else ~exclude_from_training)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[c for c in views.columns if c.startswith("f_")], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.001, elasticNetParam=0.0),
    ])
    model = pipeline.fit(views.where(learned).withColumn("label", _log1p(F.col("final_cost"))))
    # Status is exact text; other spellings are neither trained on nor scored.
    scored = model.transform(views.where((done & F.col("view").isin(0.5, 1.0)) | (F.col("project_status") == in_progress)))
    raw = F.expm1("prediction")
    predicted = F.when(done, raw).otherwise(F.greatest(raw, F.col("final_cost")))
    return scored.select(
        "project_id", "project_status", "estimated_budget", F.col("final_cost").alias("cost_to_date"), predicted.alias("predicted_cost_at_completion"),
        (predicted - _num(F.col("estimated_budget"))).alias("predicted_overrun"), learned.alias("in_training"))


# --------------------------------------------- progress-based fixed revenue


def fixed_price_revenue_by_progress(st: Staging, as_of: dt.date = fin.DEFAULT_AS_OF) -> DataFrame:
    """Fixed-price revenue recognized month by month as deliverable progress grows.

    A month recognizes ``price x (progress at its last report - progress before) / 100``,
    which is negative where progress falls back. The progress recorded with the
    deliverable counts as its last report, on the submission date (else ``as_of``),
    so the months of a deliverable add up to ``price x progress / 100``. Only
    deliverables without reports have their progress spread evenly over time.
    """
    fixed = st.project.filter(F.col("project_type") == fin.FIXED).select("project_id")
    reports = st.progress_reports.filter(F.col("report_date") <= F.lit(as_of))
    last = reports.groupBy("deliverable_id").agg(F.max("report_date").alias("last_report"))
    d = st.deliverable.join(fixed, "project_id").filter(F.col("price").isNotNull()).join(last, "deliverable_id", "left").select(
        "project_id", "deliverable_id", "price", "progress_pct", "last_report",
        F.coalesce("actual_start_date", "planned_start_date").alias("start"),
        F.least(F.coalesce("submission_date", F.lit(as_of)), F.lit(as_of)).alias("end"),
    )
    reported = _revenue_of_reports(d.filter(F.col("last_report").isNotNull()), reports)
    return reported.unionByName(_revenue_spread_evenly(d.filter(F.col("last_report").isNull() & F.col("progress_pct").isNotNull())))


def _revenue_of_reports(d: DataFrame, reports: DataFrame) -> DataFrame:
    """Revenue by the increase between the last reports of a deliverable's months."""
    recorded = d.filter(F.col("progress_pct").isNotNull()).select(
        "deliverable_id", F.greatest("end", "last_report").alias("day"), F.lit(True).alias("recorded"),
        F.lit(None).cast("string").alias("record_id"), "progress_pct")
    known = reports.select("deliverable_id", F.col("report_date").alias("day"), F.lit(False).alias("recorded"), "record_id", "progress_pct")
    monthly = known.unionByName(recorded).groupBy("deliverable_id", month_number("day").alias("year_month_int")).agg(
        F.max(F.struct("day", "recorded", "record_id", "progress_pct"))["progress_pct"].cast("double").alias("progress_to_date_pct"))
    before = F.lag("progress_to_date_pct", 1, 0.0).over(Window.partitionBy("deliverable_id").orderBy("year_month_int"))
    increases = monthly.withColumn("increase", F.col("progress_to_date_pct") - before)
    return increases.join(d.select("project_id", "deliverable_id", "price"), "deliverable_id").select(
        "project_id", "deliverable_id", "year_month_int", "progress_to_date_pct",
        (F.col("increase") * F.col("price").cast("double") / 100.0).alias("revenue_recognized"))


def _revenue_spread_evenly(d: DataFrame) -> DataFrame:
    """Revenue as if progress had grown evenly from start to end; without a start by then, all of it falls on the end."""
    d = d.withColumn("start", F.least("start", "end"))
    months = F.sequence(F.trunc("start", "MM"), F.trunc("end", "MM"), F.expr("INTERVAL 1 MONTH"))
    span = F.greatest(F.datediff("end", "start"), F.lit(1)).cast("double")

    def progress_at(day: Column) -> Column:
        share = F.least(F.greatest(F.datediff(day, "start").cast("double") / span, F.lit(0.0)), F.lit(1.0))
        # A window of one day completes on its last day.
        share = F.when(F.datediff("end", "start") == 0, F.when(day >= F.col("end"), 1.0).otherwise(0.0)).otherwise(share)
        return F.col("progress_pct").cast("double") * share

    rows = d.withColumn("m", F.explode(months)).withColumn("month_end", F.least(F.last_day("m"), F.col("end")))
    prev_end = F.date_sub("m", 1)
    rows = rows.select(
        "project_id", "deliverable_id",
        month_number("m").alias("year_month_int"),
        progress_at(F.col("month_end")).alias("progress_to_date_pct"),
        ((progress_at(F.col("month_end")) - progress_at(prev_end)) * F.col("price").cast("double") / 100.0)
        .alias("revenue_recognized"),
    )
    return rows
