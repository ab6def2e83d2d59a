"""Product and store effects from a two-way ridge regression of log demand.

Given the store effects, each product's effect has a closed form. Substituting it leaves one
linear equation per store, and that system is solved by preconditioned conjugate gradients.
Alternating least squares would be simpler, but converges slowly when one pair dominates both its
product and its store. Vectors stay in DataFrames: the solver collects only scalars to the driver.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfcast.functions.formulas import derive, all_not_null, aliased_exprs
from shelfcast.operators.skew import HotKeys
from shelfcast.schemas import PAIR_KEY
from shelfcast.session import run_concurrently
from shelfcast.sources.scratch import materialize


@dataclass(frozen=True)
class _PairStats:
    """Row count (``n``) and summed mean-centred log demand (``excess``) per product-store pair."""

    rows: DataFrame
    hot_products: HotKeys
    hot_stores: HotKeys
    penalty: float

    def with_stores(self, stores_df: DataFrame, column: str) -> DataFrame:
        """Join ``column`` from ``stores_df`` onto the pairs by ``store_id``."""
        return self.hot_stores.join(
            self.rows, stores_df.select("store_id", column), "inner"
        )

    def fit_products(self, pairs_df: DataFrame, target: str) -> DataFrame:
        """Fit a regularized ``effect`` per product to the per-pair sums in ``target``."""
        aggs = aliased_exprs(
            row_count="sum(n)", effect=f"sum({target}) / (sum(n) + {self.penalty}d)"
        )
        return pairs_df.groupBy("product_id").agg(*aggs)

    def left_to_stores(self, pairs_df: DataFrame, target: str) -> DataFrame:
        """Fit product effects to ``target`` and sum the residuals per store as ``unexplained``."""
        products_df = self.fit_products(pairs_df, target).select("product_id", "effect")
        aggs = aliased_exprs(
            row_count="sum(n)", unexplained=f"sum({target} - n * effect)"
        )
        return (
            self.hot_products.join(pairs_df, products_df, "inner")
            .groupBy("store_id")
            .agg(*aggs)
        )


def _solve_store_effects(
    stats: _PairStats, tolerance: float, max_iter: int
) -> DataFrame:
    """Return each store's ``row_count`` and effect (``solution``), converged to ``tolerance``."""
    precond_residual = f"residual / (row_count + {stats.penalty}d)"
    initial_df = stats.left_to_stores(stats.rows, "excess").select(
        "store_id",
        "row_count",
        *aliased_exprs(solution="0d", residual="unexplained", direction="0d"),
    )
    stores_df = materialize(initial_df, "store-effects")
    prev_rho = float("inf")
    for _ in range(max_iter):
        norms_df = stores_df.selectExpr(
            f"sum(residual * {precond_residual})", f"max(abs({precond_residual}))"
        )
        rho, max_residual = norms_df.first()
        if max_residual is None or max_residual <= tolerance:
            return stores_df
        stores_df = derive(
            stores_df, direction=f"{precond_residual} + {rho / prev_rho!r}d * direction"
        )
        matvec_df = stats.left_to_stores(
            stats.with_stores(stores_df, "direction"), "n * direction"
        )
        response_df = derive(
            stores_df.join(matvec_df.drop("row_count"), "store_id"),
            response=f"unexplained + {stats.penalty}d * direction",
        )
        response_df = materialize(response_df.drop("unexplained"), "store-effects")
        step_size = rho / response_df.selectExpr("sum(direction * response)").first()[0]
        stores_df = derive(
            response_df,
            solution=f"solution + {step_size!r}d * direction",
            residual=f"residual - {step_size!r}d * response",
        )
        prev_rho = rho
    raise RuntimeError(
        f"store effects did not settle to {tolerance} in {max_iter} steps"
    )


def fit_product_store_effects(
    demand_df: DataFrame,
    penalty: float = 10,
    tolerance: float = 5e-4,
    max_iter: int = 200,
) -> DataFrame:
    """Model ``ln(1 + quantity)`` as an overall mean plus a product effect and a store effect.

    ``penalty`` shrinks the effects of products and stores with few rows towards 0, so their sum
    is a usable estimate even for a pair without history. Negative quantities (returns) are excluded.
    """
    totals_df = materialize(
        demand_df.filter(all_not_null(*PAIR_KEY))
        .filter("sales_quantity >= 0")
        .groupBy(*PAIR_KEY)
        .agg(*aliased_exprs(n="count(*)", total="sum(log1p(sales_quantity))")),
        "pair-totals",
    )
    mean, hot_products, hot_stores = run_concurrently(
        demand_df.sparkSession,
        lambda: totals_df.selectExpr("coalesce(sum(total) / sum(n), 0d)").first()[0],
        lambda: HotKeys.find(totals_df, ["product_id"]),
        lambda: HotKeys.find(totals_df, ["store_id"]),
    )
    centred_df = derive(totals_df, excess=f"total - n * {mean!r}d")
    stats = _PairStats(centred_df, hot_products, hot_stores, penalty)
    stores_df = _solve_store_effects(stats, tolerance, max_iter)
    products_df = stats.fit_products(
        stats.with_stores(stores_df, "solution"), "excess - n * solution"
    )

    def format_effects(effects_df: DataFrame, kind: str, effect_col: str) -> DataFrame:
        return effects_df.select(
            *aliased_exprs(
                kind=f"'{kind}'", entity_id=f"{kind}_id", row_count="row_count"
            ),
            *aliased_exprs(overall_mean=f"{mean!r}d", effect=effect_col),
        )

    return format_effects(products_df, "product", "effect").union(
        format_effects(stores_df, "store", "solution")
    )
