"""Estimate relative price levels of stores with different assortments.

The model is ``log_price = article + store + noise`` with a ridge penalty on the store effects.
The optimal article effect is the mean residual after subtracting store effects, so article effects
can be eliminated, leaving one linear equation per store::

    (articles + penalty) * level - sum over its articles of (mean level of the article's sellers)
        = sum over its articles of (log_price - mean log_price of the article)

The conjugate gradient solver runs on DataFrames and sends only two scalars per iteration to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from shelfwatch.operators.relational import join_summary
from shelfwatch.sinks.folders import materialize

RIDGE_PENALTY = 5.0
TOLERANCE = 1e-10
MAX_ITERATIONS = 1000
SALES_PER_TASK = 1_000_000
# Articles with more sellers than this are treated as skewed and aggregated across tasks. Results are unaffected.
MAX_SELLERS_PER_TASK = 10_000


def estimate_price_levels(
    log_prices: DataFrame,
    work: str,
    penalty: float = RIDGE_PENALTY,
    sellers_in_a_task: int = MAX_SELLERS_PER_TASK,
) -> DataFrame:
    """Estimate each store's ``price_level`` (above 1 is expensive) and count its ``articles`` also sold elsewhere."""
    prices = materialize(log_prices, work)
    article_stats = prices.groupBy("article").agg(
        F.count("*").alias("sellers"), F.avg("log_price").alias("mean")
    )
    shared = materialize(
        join_summary(
            prices, article_stats.filter("sellers >= 2"), ["article"], "inner"
        ),
        work,
    )
    stores = shared.groupBy("store").agg(
        F.count("*").alias("articles"),
        (F.count("*") + penalty).alias("weight"),
        F.expr("sum(log_price - mean) AS residual"),
    )
    is_skewed = F.col("sellers") > sellers_in_a_task
    regular, skewed = (
        shared.filter(condition).select("article", "store")
        for condition in (~is_skewed, is_skewed)
    )
    # Partition once for all iterations. If an executor is lost, its partitions are rebuilt from the materialized table.
    regular = (
        regular.repartition(1 + shared.count() // SALES_PER_TASK, "article")
        .sortWithinPartitions("article")
        .persist()
    )
    try:
        solution = _solve_conjugate_gradient(
            regular, None if skewed.isEmpty() else skewed, stores, work
        )
        return solution.select("store", "articles", F.exp("level").alias("price_level"))
    finally:
        regular.unpersist()


def _solve_conjugate_gradient(
    regular: DataFrame, skewed: DataFrame | None, stores: DataFrame, work: str
) -> DataFrame:
    """Run the single-reduction preconditioned conjugate gradient method of Chronopoulos and Gear (1989)."""
    state = stores.selectExpr("*", "0D AS level", "0D AS direction", "0D AS effect")
    initial_norm = prev_norm = alpha = None
    for _ in range(MAX_ITERATIONS):
        state = _with_matvec_product(
            regular, skewed, state.withColumn("guess", F.expr("residual / weight"))
        )
        metrics = Observation()
        dot_products = F.expr("sum(guess * residual) AS norm"), F.expr(
            "sum(guess * image) AS curvature"
        )
        state = materialize(state.observe(metrics, *dot_products), work)
        norm = metrics.get["norm"] or 0.0
        curvature = metrics.get["curvature"]
        initial_norm = norm if initial_norm is None else initial_norm
        if norm <= initial_norm * TOLERANCE**2:
            return state
        beta = norm / prev_norm if prev_norm else 0.0
        alpha = norm / (curvature - (beta * norm / alpha if beta else 0.0))
        direction = F.col("guess") + beta * F.col("direction")
        matvec = F.col("image") + beta * F.col("effect")
        updates = {
            "level": F.col("level") + alpha * direction,
            "residual": F.col("residual") - alpha * matvec,
        }
        state = state.withColumns(
            {"direction": direction, "effect": matvec, **updates}
        ).drop("image")
        prev_norm = norm
    raise ArithmeticError(f"store levels did not converge in {MAX_ITERATIONS} steps")


def _with_matvec_product(
    regular: DataFrame, skewed: DataFrame | None, state: DataFrame
) -> DataFrame:
    """Add ``image``, the left-hand side of each store's equation with ``guess`` substituted for the levels.

    Articles in ``regular`` have few enough sellers for a window function. Means for articles in ``skewed``
    are aggregated across tasks and joined back, which scales to any number of sellers.
    """
    vector = state.select("store", "guess")
    mean_expr = F.avg("guess")
    terms = regular.join(vector, "store").select(
        "store", mean_expr.over(Window.partitionBy("article")).alias("pull")
    )
    if skewed is not None:
        article_means = (
            skewed.join(vector, "store").groupBy("article").agg(mean_expr.alias("pull"))
        )
        terms = terms.union(
            join_summary(skewed, article_means, ["article"], "inner").select(
                "store", "pull"
            )
        )
    state_aggs = (F.max(name).alias(name) for name in state.drop("store").columns)
    combined = terms.unionByName(state, allowMissingColumns=True)
    return combined.groupBy("store").agg(
        *state_aggs, F.expr("max(weight * guess) - sum(pull) AS image")
    )
