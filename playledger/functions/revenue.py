"""Business rules for revenue. Transaction types are case-sensitive, so ``Refund`` is not a reversal."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playledger.functions.columns import ColumnOrName, column
from playledger.settings import Settings
from playledger.vocabulary import CATALOG_TYPES, LIVE_SERVICE_TYPES, REVERSAL_TYPES


def is_transaction_type(*types: str) -> Column:
    return F.expr(f"transaction_type in ({', '.join(map(repr, types))})")


def is_reversal() -> Column:
    return is_transaction_type(*REVERSAL_TYPES)


def is_payment() -> Column:
    """Check whether a transaction qualifies the player as a paying player, regardless of later refunds."""
    return F.col("net_amount_usd") > 0


def paying_players() -> Column:
    """Count the distinct players with a payment in a group of transactions."""
    return F.count_distinct(F.when(is_payment(), F.col("player_id")))


def signed_amount(amount: ColumnOrName) -> Column:
    """Negate reversal amounts, which storefronts report as positive."""
    amount = column(amount)
    return F.when(is_reversal(), -amount).otherwise(amount)


def revenue_stream() -> Column:
    """Map the transaction type to its revenue stream, or null for an unknown type."""
    return (
        F.when(is_transaction_type(*LIVE_SERVICE_TYPES), "live_service")
        .when(is_transaction_type(*CATALOG_TYPES), "catalog")
        .when(is_reversal(), "reversal")
    )


def purchase_category() -> Column:
    """Return ``premium_base`` for base game purchases, otherwise ``sku_category``, defaulting to ``other``."""
    return F.when(is_transaction_type("premium_purchase"), "premium_base").otherwise(
        F.coalesce("sku_category", F.lit("other"))
    )


def payer_segment(live_service_net: ColumnOrName, settings: Settings) -> Column:
    """Assign a payer segment based on lifetime live-service spend."""
    spend = column(live_service_net)
    return (
        F.when(spend >= settings.whale_floor_usd, "whale")
        .when(spend >= settings.dolphin_floor_usd, "dolphin")
        .when(spend >= settings.minnow_floor_usd, "minnow")
        .otherwise("non_payer")
    )
