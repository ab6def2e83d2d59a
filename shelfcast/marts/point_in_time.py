"""Point-in-time pricing for each sale, to avoid leaking future data into features."""

from pyspark.sql import DataFrame

from shelfcast.functions import periods
from shelfcast.functions.formulas import aliased_exprs
from shelfcast.operators.as_of import as_of_join
from shelfcast.operators.ranking import latest_per_key
from shelfcast.schemas import PAIR_KEY


def demand_pricing_as_of(demand: DataFrame, pricing_feed: DataFrame) -> DataFrame:
    """Join each demand row to the pricing message in effect at 00:00 UTC on its sales date.

    Ties on ``effective_at`` are broken by the highest ``message_id``. Only the latest message as
    of each midnight can match, so the feed is first deduplicated to one message per pair and day.
    """
    messages = pricing_feed.select(
        *PAIR_KEY,
        "effective_at",
        "message_id",
        *aliased_exprs(
            sales_date=periods.first_full_utc_date("effective_at"), list_price="price"
        ),
        "competitor_prices",
        "elasticity_index",
    )
    daily_pricing = latest_per_key(
        messages, [*PAIR_KEY, "sales_date"], ["effective_at", "message_id"]
    )
    sales = demand.select(*PAIR_KEY, "sales_date", "sales_quantity", "price")
    return as_of_join(sales, daily_pricing.drop("effective_at"), PAIR_KEY, "sales_date")
