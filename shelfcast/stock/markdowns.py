"""Markdown pricing to clear stock before it expires."""

from pyspark.sql import DataFrame

from shelfcast.functions.formulas import derive, aliased_exprs
from shelfcast.functions.periods import HistoryRange
from shelfcast.schemas import PAIR_KEY
from shelfcast.stock.risk import find_surplus_stock


def plan_markdowns(
    demand: DataFrame,
    inventory: DataFrame,
    pricing: DataFrame,
    history: HistoryRange,
    max_discount: float = 0.5,
) -> DataFrame:
    """Compute the revenue-maximizing discount for each pair with stock that would expire unsold.

    Assumes constant price elasticity, given by the pair's ``elasticity_index``. When elasticity
    exceeds 1, revenue increases with the discount until the stock clears, so the optimum is the
    clearing discount, capped at ``max_discount``. Other pairs gain nothing from a markdown and are
    excluded, as are pairs with no sales or already expired stock.
    """
    surplus = derive(
        find_surplus_stock(demand, inventory, pricing, history),
        units_at_list="days_left * rate_units / rate_days",
    )
    elastic_pairs = surplus.filter(
        "elasticity_index > 1 AND price_opt > 0 AND units_at_list > 0 AND units_at_list < stock"
    )
    clearing_ratio_expr = "pow(units_at_list / stock, 1 / elasticity_index)"
    priced = derive(
        elastic_pairs, share=f"greatest({clearing_ratio_expr}, 1 - {max_discount}d)"
    )
    markdown_units_expr = "least(units_at_list * pow(share, -elasticity_index), stock)"
    return priced.select(
        *PAIR_KEY,
        "stock",
        "days_left",
        "units_at_list",
        *aliased_exprs(
            discount="1 - share",
            markdown_price="share * price_opt",
            units_at_markdown=markdown_units_expr,
            extra_revenue=f"(share * {markdown_units_expr} - units_at_list) * price_opt",
        ),
    )
