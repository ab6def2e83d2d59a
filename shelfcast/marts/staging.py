"""The staging layer: fixed column lists that isolate the marts from upstream schema changes."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from shelfcast.marts.cleaning import CLEAN_DEMAND, fill_unknown_factors
from shelfcast.schemas import INVENTORY, PRICING


class Staging(NamedTuple):
    """The three staging tables that the marts are built from."""

    demand: DataFrame
    inventory: DataFrame
    pricing: DataFrame

    @classmethod
    def over(
        cls, clean_demand: DataFrame, inventory: DataFrame, pricing: DataFrame
    ) -> "Staging":
        """Select each table's declared columns in schema order."""
        return cls(
            fill_unknown_factors(clean_demand.select(*CLEAN_DEMAND.names)),
            inventory.select(*INVENTORY.names),
            pricing.select(*PRICING.names),
        )

    def publish(self) -> None:
        """Register the temp views ``stg_demand``, ``stg_inventory`` and ``stg_pricing``."""
        for name, df in self._asdict().items():
            df.createOrReplaceTempView(f"stg_{name}")
