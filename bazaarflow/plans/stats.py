"""Observational experiments between buyer states, and repeat-purchase regression.

Experiment statistics are single global aggregates (conditional counts,
means and sample variances, reduced map-side), with tail probabilities
evaluated inside the plan.  The regression is fitted by MLlib's
``GeneralizedLinearRegression``, which runs iteratively reweighted least
squares as distributed passes over the rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarflow.functions import days_between
from bazaarflow.functions.stats import chi2_upper_tail, normal_two_sided_p, student_t_two_sided_p
from bazaarflow.plans.model import Staged
from bazaarflow.plans.revenue import is_delivered_status
from bazaarflow.sources.warehouse import materialize

# Two-sided 95% quantile of the standard normal distribution, as used for
# regression intervals.
NORMAL_95 = 1.959964

METRICS = ("delivery_days", "review_score")


# Matched state pairs ------------------------------------------------------------


def matched_state_pairs(v3: DataFrame, min_orders: int = 200, k: int = 10) -> DataFrame:
    """The ``k`` unordered pairs of eligible states closest in delivered-order
    volume, ties broken by the closest freight ratio, then by the names.

    ``state_a`` has more orders (equal orders: the smaller name).  Instead of
    pairing every state with every other, states are ranked by orders and
    each is paired only with the next ``k`` states in that ranking, plus the
    states whose order count equals that of its ``k``-th successor.  With
    ``x_a >= x_b``, ``1 - x_b / x_a`` grows as ``b`` moves down the ranking, so
    a pair further apart is preceded by at least ``k`` pairs of the same
    state, and the candidates provably contain the ``k`` smallest volume
    differences together with every pair tied with the last of them.
    Both candidate sets are equi-joins on a rank or an order count.  The
    ranked states (one row per state) are materialized once, since the
    candidate joins read them four times.
    """
    eligible = v3.filter(F.col("customer_state").isNotNull() & (F.col("orders") >= min_orders)).select(
        F.col("customer_state").alias("state"),
        F.col("orders").cast("long").alias("orders"),
        F.col("freight_ratio").alias("freight_ratio"),
    )
    ranked = materialize(
        eligible.withColumn(
            "_rank", F.row_number().over(Window.orderBy(F.col("orders").desc(), F.col("state").asc()))
        )
    )
    a = ranked.select(*[F.col(c).alias(f"a_{c}") for c in ranked.columns])
    b = ranked.select(*[F.col(c).alias(f"b_{c}") for c in ranked.columns])

    # The next k states in the ranking: an equi-join on the partner's rank.
    band = a.select(
        "*", F.explode(F.sequence(F.col("a__rank") + 1, F.col("a__rank") + k)).alias("_partner")
    ).join(b, F.col("_partner") == F.col("b__rank"))
    # The order count of each state's k-th successor, for ties beyond the band.
    boundary = band.filter(F.col("_partner") == F.col("a__rank") + k).select(
        "a_state", F.col("b_orders").alias("_boundary_orders")
    )
    ties = (
        a.join(boundary, "a_state")
        .join(b, (F.col("b_orders") == F.col("_boundary_orders")) & (F.col("b__rank") > F.col("a__rank") + k))
        .drop("_boundary_orders")
    )
    cols = [f"a_{c}" for c in ranked.columns] + [f"b_{c}" for c in ranked.columns]
    pairs = band.select(*cols).unionByName(ties.select(*cols))
    return (
        pairs.select(
            F.col("a_state").alias("state_a"),
            F.col("b_state").alias("state_b"),
            (F.abs(F.col("a_orders") - F.col("b_orders")) / F.greatest("a_orders", "b_orders"))
            .cast("double")
            .alias("vol_diff_pct"),
            F.abs(F.col("a_freight_ratio") - F.col("b_freight_ratio")).cast("double").alias("mix_diff"),
        )
        .orderBy(
            F.col("vol_diff_pct").asc(),
            F.col("mix_diff").asc_nulls_last(),
            F.col("state_a").asc(),
            F.col("state_b").asc(),
        )
        .limit(k)
    )


# Experiment sample and tests ----------------------------------------------------


def pair_frame(spark: SparkSession, control: str, treatment: str) -> DataFrame:
    """A one-row (control, treatment) frame for explicitly chosen states."""
    return spark.createDataFrame([(control, treatment)], "control string, treatment string")


def best_pair(v3: DataFrame, min_orders: int = 200, k: int = 10) -> DataFrame:
    """The best-matched pair as (control = state_a, treatment = state_b); empty without a pair."""
    return matched_state_pairs(v3, min_orders, k).limit(1).select(
        F.col("state_a").alias("control"), F.col("state_b").alias("treatment")
    )


def _as_pair(t: Staged | DataFrame, pair: DataFrame | tuple[str, str]) -> DataFrame:
    if isinstance(pair, DataFrame):
        return pair
    spark = (t.orders if isinstance(t, Staged) else t).sparkSession
    return pair_frame(spark, *pair)


def tagged_sample(t: Staged, pair: DataFrame) -> DataFrame:
    """Delivered orders of the pair's two states.

    The pair is one row, so the two-state lookup is a broadcast of fixed
    size; only orders of those states reach the join with reviews.
    """
    states = pair.select(F.explode(F.array("control", "treatment")).alias("customer_state"))
    orders = t.known_orders.filter(is_delivered_status()).select(
        "order_id",
        "customer_state",
        days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"),
    )
    return (
        orders.join(F.broadcast(states), "customer_state", "left_semi")
        .join(t.order_reviews.select("order_id", "review_score"), "order_id", "left")
        .select("order_id", "customer_state", "delivery_days", "review_score")
    )


def experiment_sample(t: Staged, pair: DataFrame | tuple[str, str]) -> DataFrame:
    """Delivered orders of the control and treatment states, one row per order,
    with delivery days (NULL without both times) and review score (NULL without review)."""
    return tagged_sample(t, _as_pair(t, pair))


def _moments(sample: DataFrame, pair: DataFrame, metric: str) -> DataFrame:
    """Per pair: count, mean and sample variance of the non-NULL metric in each group.

    One grouped aggregate with partial aggregation; a pair without rows
    still gives a row with zero counts.
    """
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}")
    m = F.col(metric).cast("double")
    is_c = F.col("customer_state") == F.col("control")
    is_t = F.col("customer_state") == F.col("treatment")
    agg = (
        sample.filter(F.col(metric).isNotNull())
        .crossJoin(F.broadcast(pair))
        .groupBy("control", "treatment")
        .agg(
            F.count(F.when(is_c, m)).alias("n_control"),
            F.count(F.when(is_t, m)).alias("n_treatment"),
            F.avg(F.when(is_c, m)).alias("control_mean"),
            F.avg(F.when(is_t, m)).alias("treatment_mean"),
            F.var_samp(F.when(is_c, m)).alias("_s2_c"),
            F.var_samp(F.when(is_t, m)).alias("_s2_t"),
        )
    )
    return pair.join(agg, ["control", "treatment"], "left").select(
        "control",
        "treatment",
        F.coalesce("n_control", F.lit(0)).cast("long").alias("n_control"),
        F.coalesce("n_treatment", F.lit(0)).cast("long").alias("n_treatment"),
        "control_mean",
        "treatment_mean",
        "_s2_c",
        "_s2_t",
    )


def _test_columns(z: float) -> list[Column]:
    enough = (F.col("n_control") >= 2) & (F.col("n_treatment") >= 2)
    v_c = F.col("_s2_c") / F.col("n_control")
    v_t = F.col("_s2_t") / F.col("n_treatment")
    se = F.when(enough, F.sqrt(v_c + v_t))
    tested = enough & (se > 0)
    effect = F.col("treatment_mean") - F.col("control_mean")
    t_stat = F.when(tested, effect / se)
    dof = F.when(
        tested,
        (v_t + v_c) * (v_t + v_c)
        / (v_t * v_t / (F.col("n_treatment") - 1) + v_c * v_c / (F.col("n_control") - 1)),
    )
    return [
        effect.alias("effect_size"),
        se.alias("se"),
        (effect - F.lit(z) * se).alias("ci_low"),
        (effect + F.lit(z) * se).alias("ci_high"),
        t_stat.alias("t_stat"),
        dof.alias("df"),
        student_t_two_sided_p(t_stat, dof).alias("p_value"),
    ]


def experiment_stats(
    t: Staged, pair: DataFrame | tuple[str, str], metric: str = "delivery_days", z: float = 1.96
) -> DataFrame:
    """Per pair: sizes, means, effect, standard error, interval, t, df and p of ``metric``."""
    pair = _as_pair(t, pair)
    return sample_stats(tagged_sample(t, pair), pair, metric, z)


def sample_stats(sample: DataFrame, pair: DataFrame, metric: str = "delivery_days", z: float = 1.96) -> DataFrame:
    """Test statistics of ``metric`` between the pair's states over any sample
    with columns customer_state and ``metric``."""
    moments = _moments(sample, pair, metric)
    return moments.select(
        F.lit(metric).alias("metric"),
        "control",
        "treatment",
        "n_control",
        "n_treatment",
        "control_mean",
        "treatment_mean",
        *_test_columns(z),
    )


def welch_t_test(t: Staged, pair: DataFrame | tuple[str, str], metric: str = "delivery_days") -> DataFrame:
    """Two-sided unequal-variance t-test of treatment minus control.

    NULL metrics are dropped; t, df and p are NULL when a group has fewer
    than two rows or the standard error is zero.
    """
    return experiment_stats(t, pair, metric).select(
        "metric", "control", "treatment", "n_control", "n_treatment", "t_stat", "df", "p_value"
    )


def mean_difference_ci(
    t: Staged, pair: DataFrame | tuple[str, str], metric: str = "delivery_days", z: float = 1.96
) -> DataFrame:
    """Group means, effect (treatment minus control) and the normal-approximation interval."""
    return experiment_stats(t, pair, metric, z).select(
        "metric",
        "control",
        "treatment",
        "control_mean",
        "treatment_mean",
        "effect_size",
        "se",
        "ci_low",
        "ci_high",
    )


def decision_columns(min_effect: float, alpha: float = 0.05, lower_is_better: bool = True) -> list[Column]:
    """Significance flags and the ship decision over columns p_value, effect_size, ci_low, ci_high."""
    if min_effect < 0:
        raise ValueError("min_effect must be >= 0")
    effect = F.col("effect_size")
    improvement = -effect if lower_is_better else effect
    reaches = (
        F.col("ci_low") <= F.lit(-min_effect) if lower_is_better else F.col("ci_high") >= F.lit(min_effect)
    )
    known = F.col("p_value").isNotNull() & F.col("ci_low").isNotNull() & F.col("ci_high").isNotNull()
    stat_sig = F.when(known, F.col("p_value") < F.lit(alpha))
    prac_sig = F.when(known, improvement >= F.lit(min_effect))
    decision = (
        F.when(~known, F.lit("needs_more_data"))
        .when(stat_sig & prac_sig, F.lit("ship"))
        .when(reaches, F.lit("needs_more_data"))
        .otherwise(F.lit("no_ship"))
    )
    return [
        stat_sig.alias("statistically_significant"),
        prac_sig.alias("practically_significant"),
        decision.alias("decision"),
    ]


def experiment_decision(
    result: DataFrame, min_effect: float, alpha: float = 0.05, lower_is_better: bool = True
) -> DataFrame:
    """Statistical and practical significance reported separately, with a decision.

    ``result`` holds p_value, effect_size, ci_low and ci_high (the joined
    t-test and interval).  'ship' needs both kinds of significance; otherwise
    'needs_more_data' while the interval still reaches an improvement of
    ``min_effect``; otherwise 'no_ship'.
    """
    return result.select(
        "p_value", "effect_size", "ci_low", "ci_high", *decision_columns(min_effect, alpha, lower_is_better)
    )


def state_delivery_experiment(
    t: Staged,
    v3: DataFrame,
    min_effect: float,
    min_orders: int = 200,
    k: int = 10,
    alpha: float = 0.05,
    z: float = 1.96,
) -> DataFrame:
    """The full experiment on the best-matched pair (control = state_a, treatment = state_b).

    Choosing the pair, sampling, testing and deciding form one plan; the pair
    never leaves the cluster.  No eligible pair gives no row.
    """
    stats = experiment_stats(t, best_pair(v3, min_orders, k), "delivery_days", z)
    return stats.select(
        "control",
        "treatment",
        "n_control",
        "n_treatment",
        "control_mean",
        "treatment_mean",
        "effect_size",
        "se",
        "ci_low",
        "ci_high",
        "t_stat",
        "p_value",
        decision_columns(min_effect, alpha, True)[2],
    )


# Repeat-purchase regression -------------------------------------------------------

TERM_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("coefficient", T.DoubleType()),
        T.StructField("std_error", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("ci_low", T.DoubleType()),
        T.StructField("ci_high", T.DoubleType()),
    ]
)

FIT_SCHEMA = T.StructType(
    [
        T.StructField("n_obs", T.LongType()),
        T.StructField("df_model", T.IntegerType()),
        T.StructField("df_resid", T.LongType()),
        T.StructField("log_likelihood", T.DoubleType()),
        T.StructField("null_log_likelihood", T.DoubleType()),
        T.StructField("pseudo_r2", T.DoubleType()),
        T.StructField("llr_p_value", T.DoubleType()),
        T.StructField("converged", T.BooleanType()),
    ]
)


class LogitFit:
    """A fitted (or separated) repeat-purchase logistic regression.

    ``terms`` lists term names in output order; the estimate lists are
    aligned with it and are empty when no finite maximum exists.
    """

    def __init__(self, n_obs: int, terms: list[str], converged: bool):
        self.n_obs = n_obs
        self.terms = terms
        self.converged = converged
        self.coefficients: list[float] = []
        self.std_errors: list[float] = []
        self.deviance: float | None = None
        self.null_deviance: float | None = None


#: Log-odds that no estimate with a finite maximum reaches.
LARGEST_LOG_ODDS = 30.0


def has_finite_maximum(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether the logistic likelihood of outcomes ``y`` given rows ``x`` has exactly one maximum.

    It has none if some combination of predictors separates the outcomes, and
    many if one predictor is a combination of others.  Newton steps shrink
    towards a maximum; without one the log-odds grow by about one per step
    for ever.
    """
    if not len(x) or np.linalg.matrix_rank(x) < x.shape[1]:
        return False
    beta = np.zeros(x.shape[1])
    while True:
        odds = x @ beta
        if np.abs(odds).max() > LARGEST_LOG_ODDS:
            return False
        p, q = 1 / (1 + np.exp(-odds)), 1 / (1 + np.exp(odds))
        weight = np.sqrt(p * q)
        step = np.linalg.lstsq(x * weight[:, None], np.where(y > 0, q, -p) / weight, rcond=None)[0]
        change = np.abs(x @ step).max()
        if change < 1e-6:
            return True
        beta += step / max(1.0, change)


def _outermost_rows(
    rows: DataFrame, label: str, numeric: Sequence[str], levels: Mapping[str, Sequence[str]]
) -> tuple[np.ndarray, np.ndarray]:
    """Predictors and outcomes of the rows that decide whether the likelihood has a finite maximum.

    Those are, per combination of levels and outcome, the rows with the
    smallest and the largest number: whatever separates these separates all
    between them.  So their count follows the levels, not the rows.
    """
    ends = [f(c) for c in numeric for f in (F.min, F.max)]
    found = rows.groupBy(label, *levels).agg(F.count(F.lit(1)), *ends).collect()
    spread = max((abs(v) for r in found for v in r[len(levels) + 2 :]), default=0) or 1.0
    x, y = [], []
    for r in found:
        indicators = [float(r[c] == level) for c in levels for level in levels[c][1:]]
        for value in set(r[len(levels) + 2 :]) if numeric else [None]:
            x.append([1.0, *([value / spread] if numeric else []), *indicators])
            y.append(r[label])
    return np.array(x), np.array(y)


def fit_repeat_logit(
    v10: DataFrame,
    numeric: Sequence[str] = ("first_order_value",),
    categorical: Sequence[str] = ("first_order_state",),
    label: str = "is_repeat_purchaser",
    max_iter: int = 100,
) -> LogitFit:
    """Fit the unpenalised logistic regression of ``label`` on the predictors.

    Rows with a NULL in any used column are left out.  At most one predictor
    may be ``numeric``.  Each categorical predictor gets one indicator per
    level other than its smallest, which is the baseline; one with a single
    level has none.  The input is persisted for the iterative fit.
    """
    from pyspark.ml.feature import RFormula
    from pyspark.ml.regression import GeneralizedLinearRegression

    if len(numeric) > 1:
        raise ValueError("at most one numeric predictor")
    used = [*numeric, *categorical]
    rows = v10.select(
        F.col(label).cast("double").alias(label),
        *[F.col(c).cast("double").alias(c) for c in numeric],
        *categorical,
    ).dropna(how="any", subset=[label, *used])
    rows = rows.persist()
    try:
        n_obs = rows.count()
        levels: dict[str, list[str]] = {}
        for c in categorical:
            levels[c] = [r[0] for r in rows.select(c).distinct().orderBy(c).collect()]
        terms = ["intercept", *numeric]
        for c in categorical:
            terms += [f"{c}[T.{v}]" for v in levels[c][1:]]
        if not has_finite_maximum(*_outermost_rows(rows, label, numeric, levels)):
            return LogitFit(n_obs, terms, False)
        varying = [*numeric, *(c for c in categorical if len(levels[c]) > 1)]
        if not varying:
            return _intercept_only(rows, label, n_obs, terms)
        formula = RFormula(
            formula=f"{label} ~ " + " + ".join(varying),
            featuresCol="_features",
            labelCol="_label",
            stringIndexerOrderType="alphabetDesc",
        )
        prepared = formula.fit(rows).transform(rows)
        glr = GeneralizedLinearRegression(
            family="binomial",
            link="logit",
            featuresCol="_features",
            labelCol="_label",
            regParam=0.0,
            maxIter=max_iter,
            fitIntercept=True,
        )
        model = glr.fit(prepared)
        summary = model.summary
        names = _feature_names(prepared, "_features")
        coefs = list(model.coefficients.toArray())
        errors = list(summary.coefficientStandardErrors)
        by_name = dict(zip(names, zip(coefs, errors[: len(coefs)])))
        fit = LogitFit(n_obs, terms, summary.numIterations < max_iter)
        fit.coefficients = [model.intercept] + [by_name[_feature_key(t, numeric)][0] for t in terms[1:]]
        fit.std_errors = [errors[-1]] + [by_name[_feature_key(t, numeric)][1] for t in terms[1:]]
        fit.deviance = summary.deviance
        fit.null_deviance = summary.nullDeviance
        return fit
    finally:
        rows.unpersist()


def _intercept_only(rows: DataFrame, label: str, n_obs: int, terms: list[str]) -> LogitFit:
    """The fit of a model without predictors, which has a closed form."""
    share = rows.agg(F.avg(label)).first()[0]
    fit = LogitFit(n_obs, terms, True)
    fit.coefficients = [math.log(share / (1 - share))]
    fit.std_errors = [1 / math.sqrt(n_obs * share * (1 - share))]
    fit.deviance = fit.null_deviance = -2 * n_obs * (share * math.log(share) + (1 - share) * math.log(1 - share))
    return fit


def _feature_key(term: str, numeric: Sequence[str]) -> str:
    if term in numeric:
        return term
    col, level = term.split("[T.", 1)
    return f"{col}_{level[:-1]}"


def _feature_names(df: DataFrame, col: str) -> list[str]:
    attrs = df.schema[col].metadata["ml_attr"]["attrs"]
    flat = [a for group in attrs.values() for a in group]
    return [a["name"] for a in sorted(flat, key=lambda a: a["idx"])]


def logit_terms(spark: SparkSession, fit: LogitFit) -> DataFrame:
    """One row per term: coefficient, standard error, z, two-sided p and 95% interval."""
    if fit.converged:
        rows = [(t, float(c), float(s)) for t, c, s in zip(fit.terms, fit.coefficients, fit.std_errors)]
    else:
        rows = [(t, None, None) for t in fit.terms]
    base = spark.createDataFrame(
        rows,
        T.StructType(
            [
                T.StructField("term", T.StringType()),
                T.StructField("coefficient", T.DoubleType()),
                T.StructField("std_error", T.DoubleType()),
            ]
        ),
    )
    z = F.col("coefficient") / F.col("std_error")
    return base.select(
        "term",
        "coefficient",
        "std_error",
        z.alias("z"),
        normal_two_sided_p(z).alias("p_value"),
        (F.col("coefficient") - F.lit(NORMAL_95) * F.col("std_error")).alias("ci_low"),
        (F.col("coefficient") + F.lit(NORMAL_95) * F.col("std_error")).alias("ci_high"),
    )


def logit_fit_stats(spark: SparkSession, fit: LogitFit) -> DataFrame:
    """One row of fit statistics: sizes, likelihoods, McFadden pseudo R-squared and the LR test.

    For a 0/1 outcome the saturated likelihood is 1, so a log-likelihood is
    minus half the deviance.
    """
    df_model = len(fit.terms) - 1
    ll = -fit.deviance / 2 if fit.converged else None
    ll0 = -fit.null_deviance / 2 if fit.converged else None
    base = spark.createDataFrame(
        [(fit.n_obs, df_model, fit.n_obs - df_model - 1, ll, ll0, fit.converged)],
        T.StructType(
            [
                T.StructField("n_obs", T.LongType()),
                T.StructField("df_model", T.IntegerType()),
                T.StructField("df_resid", T.LongType()),
                T.StructField("log_likelihood", T.DoubleType()),
                T.StructField("null_log_likelihood", T.DoubleType()),
                T.StructField("converged", T.BooleanType()),
            ]
        ),
    )
    lr = F.lit(2.0) * (F.col("log_likelihood") - F.col("null_log_likelihood"))
    return base.select(
        "n_obs",
        "df_model",
        "df_resid",
        "log_likelihood",
        "null_log_likelihood",
        (F.lit(1.0) - F.col("log_likelihood") / F.col("null_log_likelihood")).alias("pseudo_r2"),
        chi2_upper_tail(lr, F.col("df_model").cast("double")).alias("llr_p_value"),
        "converged",
    )


# Reference SQL (DuckDB) over the raw exports ----------------------------------


def _pairs_sql() -> str:
    """Every unordered pair of eligible states, ranked by brute force."""
    from bazaarflow.plans.revenue import with_revenue_sql

    return with_revenue_sql(
        """,
eligible AS (SELECT customer_state AS state, orders, freight_ratio FROM v_regional_analysis
  WHERE customer_state IS NOT NULL AND orders >= 200),
all_pairs AS (
  SELECT a.state AS state_a, b.state AS state_b,
    CAST(abs(a.orders - b.orders) AS DOUBLE) / greatest(a.orders, b.orders) AS vol_diff_pct,
    abs(a.freight_ratio - b.freight_ratio) AS mix_diff
  FROM eligible a JOIN eligible b ON a.orders > b.orders OR (a.orders = b.orders AND a.state < b.state)
),
ranked_pairs AS (
  SELECT * FROM all_pairs ORDER BY vol_diff_pct ASC, mix_diff ASC NULLS LAST, state_a ASC, state_b ASC LIMIT 10
),
best AS (SELECT state_a AS control, state_b AS treatment FROM ranked_pairs
  ORDER BY vol_diff_pct ASC, mix_diff ASC NULLS LAST, state_a ASC, state_b ASC LIMIT 1),
sample AS (
  SELECT o.order_id, c.customer_state,
    date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400000000.0
      AS delivery_days,
    r.review_score
  FROM stg_orders o JOIN stg_customers c ON c.customer_id = o.customer_id
  LEFT JOIN stg_order_reviews r ON r.order_id = o.order_id
  WHERE o.order_status = 'delivered' AND c.customer_state IN (SELECT control FROM best UNION ALL SELECT treatment FROM best)
)
"""
    )


PAIRS_SQL = _pairs_sql()

MATCHED_STATE_PAIRS_SQL = PAIRS_SQL + "SELECT * FROM ranked_pairs"
EXPERIMENT_SAMPLE_SQL = PAIRS_SQL + "SELECT * FROM sample"
MEAN_DIFFERENCE_CI_SQL = PAIRS_SQL + """SELECT 'delivery_days' AS metric, control, treatment,
  control_mean, treatment_mean, treatment_mean - control_mean AS effect_size, se,
  treatment_mean - control_mean - 1.96 * se AS ci_low, treatment_mean - control_mean + 1.96 * se AS ci_high
FROM (SELECT b.control, b.treatment,
    avg(CASE WHEN s.customer_state = b.control THEN s.delivery_days END) AS control_mean,
    avg(CASE WHEN s.customer_state = b.treatment THEN s.delivery_days END) AS treatment_mean,
    CASE WHEN count(CASE WHEN s.customer_state = b.control THEN s.delivery_days END) >= 2
      AND count(CASE WHEN s.customer_state = b.treatment THEN s.delivery_days END) >= 2
    THEN sqrt(var_samp(CASE WHEN s.customer_state = b.control THEN s.delivery_days END)
        / count(CASE WHEN s.customer_state = b.control THEN s.delivery_days END)
      + var_samp(CASE WHEN s.customer_state = b.treatment THEN s.delivery_days END)
        / count(CASE WHEN s.customer_state = b.treatment THEN s.delivery_days END)) END AS se
  FROM best b LEFT JOIN sample s ON s.delivery_days IS NOT NULL
  GROUP BY b.control, b.treatment)"""
