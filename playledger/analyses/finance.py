"""Revenue analyses: monthly close, revenue concentration and list pricing."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.numbers import zero_if_null, safe_divide, total, sum_where
from playledger.functions.revenue import (
    is_payment,
    is_reversal,
    is_transaction_type,
    purchase_category,
)
from playledger.functions.text import legacy_sku_id
from playledger.operators.joins import join_lookup, union_all
from playledger.operators.subtotals import with_subtotals
from playledger.operators.windows import first_per_key

# List currency and exchange rate (units per USD) by country. All other countries default to USD.
LIST_CURRENCIES = {
    "BR": ("BRL", Decimal("5.10")),
    "DE": ("EUR", Decimal("0.92")),
    "GB": ("GBP", Decimal("0.79")),
    "JP": ("JPY", Decimal("150")),
    "KR": ("KRW", Decimal("1330")),
}


def monthly_revenue_rollup(transactions: DataFrame) -> DataFrame:
    """Roll up monthly revenue by title, storefront and revenue stream, with subtotals down to ``depth`` 0.

    Amounts are additive across rollup levels; paying players is a distinct count computed for each row.
    """
    rollup_cols = [
        "transaction_month",
        "title_id",
        "platform_id",
        "revenue_stream_group",
    ]
    revenue_measures = {
        "gross_sales_usd": sum_where("gross_amount_usd", ~is_reversal()),
        "refund_usd": sum_where("gross_amount_usd", is_transaction_type("refund")),
        "chargeback_usd": sum_where(
            "gross_amount_usd", is_transaction_type("chargeback")
        ),
        "net_revenue_usd": total("net_amount_usd"),
        "studio_net_revenue_usd": total("studio_net_revenue_usd"),
    }
    base_totals = transactions.groupBy(*rollup_cols).agg(
        *(amount.alias(name) for name, amount in revenue_measures.items()),
        F.count_if(F.col("platform_fee_usd").isNull()).alias("rows_without_fee"),
    )
    payers = transactions.filter(is_payment()).select(*rollup_cols, "player_id")
    return with_subtotals(
        union_all([base_totals, payers]),
        rollup_cols,
        *(zero_if_null(total(name)).alias(name) for name in revenue_measures),
        zero_if_null(F.sum("rows_without_fee")).alias("rows_without_fee"),
        F.count_distinct("player_id").alias("paying_players"),
    )


def top_spenders(players: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the ``top_n`` accounts by live-service spend, breaking ties by smallest player id."""
    sort_keys = [F.desc("live_service_net_usd"), "player_id"]
    return (
        players.select(
            "player_id",
            "payer_segment",
            "live_service_net_usd",
            "lifetime_net_revenue_usd",
        )
        .orderBy(*sort_keys)
        .limit(top_n)
        .select(
            F.row_number()
            .over(Window.orderBy(*sort_keys))
            .cast("bigint")
            .alias("spender_rank"),
            "*",
        )
    )


def revenue_concentration(transactions: DataFrame, players: DataFrame) -> DataFrame:
    """Break down net revenue by transaction type, and live-service revenue by payer segment and top player.

    The type breakdown covers all transactions; segments and the top player cover known accounts only.
    """
    by_type = transactions.groupBy(
        F.lit("type").alias("section"), F.col("transaction_type").alias("label")
    ).agg(
        F.count_distinct("player_id").alias("players"),
        total("net_amount_usd").alias("net_usd"),
    )
    by_segment = players.groupBy(F.lit("segment"), "payer_segment").agg(
        F.count("*"), total("live_service_net_usd")
    )
    top_player = top_spenders(players, 1).select(
        F.lit("top_player"), "player_id", F.lit(1), "live_service_net_usd"
    )
    section = F.col("section")
    total_net = F.sum(F.when(section != "top_player", F.col("net_usd"))).over(
        Window.partitionBy(section == "type")
    )
    return (
        by_type.union(by_segment)
        .union(top_player)
        .withColumn("net_share", safe_divide("net_usd", total_net))
    )


def price_transactions(
    transactions: DataFrame,
    platforms: DataFrame,
    players: DataFrame,
    currencies: dict[str, tuple[str, Decimal]] = LIST_CURRENCIES,
) -> DataFrame:
    """Compute each transaction's fee and local amount at list rates, and the gap between billed and list fees."""
    non_usd_players = players.select("player_id", "country_code").filter(
        F.col("country_code").isin(*currencies)
    )
    currency_code = F.lit("USD")
    fx_rate = F.lit(Decimal(1))
    for country, (currency, units_per_usd) in currencies.items():
        in_country = F.col("country_code") == country
        currency_code = F.when(in_country, currency).otherwise(currency_code)
        fx_rate = F.when(in_country, units_per_usd).otherwise(fx_rate)
    gross = F.col("gross_amount_usd")
    list_fee = (gross * F.col("storefront_fee_rate")).cast("decimal(14,2)")
    return (
        join_lookup(
            transactions,
            non_usd_players,
            "player_id",
            "left",
            spread_by="transaction_id",
        )
        .join(platforms, "platform_id", "left")
        .select(
            "transaction_id",
            list_fee.alias("list_fee_usd"),
            (F.col("platform_fee_usd") - list_fee)
            .cast("decimal(14,2)")
            .alias("fee_gap_usd"),
            currency_code.alias("list_currency_code"),
            (gross * fx_rate).cast("decimal(18,2)").alias("list_local_amount"),
        )
    )


def resolve_legacy_skus(transactions: DataFrame, skus: DataFrame) -> DataFrame:
    """Resolve pre-migration SKU ids and aggregate revenue by title, category and match type."""
    sku_aliases = skus.select(
        F.col("sku_id").alias("item"),
        "sku_category",
        F.explode(
            F.create_map(
                F.lit("current"), "sku_id", F.lit("legacy"), legacy_sku_id("sku_id")
            )
        ).alias("matched_as", "sku_id"),
    )
    sku_lookup = first_per_key(
        sku_aliases, ["sku_id"], [F.col("matched_as") == "legacy", "item"]
    )
    match_kind = F.when(F.col("sku_id").isNull(), "none").otherwise(
        F.coalesce("matched_as", F.lit("unknown"))
    )
    return (
        transactions.join(sku_lookup, "sku_id", "left")
        .groupBy(
            "title_id",
            purchase_category().alias("purchase_category"),
            match_kind.alias("match_kind"),
        )
        .agg(
            F.count("*").alias("transactions"),
            total("net_amount_usd").alias("net_revenue_usd"),
        )
    )


def sku_performance(transactions: DataFrame, skus: DataFrame) -> DataFrame:
    """Compute lifetime units, buyers, repeat buyers and reversals per SKU, including unsold SKUs."""
    sku_sales = (
        transactions.groupBy("sku_id", "player_id")
        .agg(
            F.count_if(~is_reversal()).alias("units"),
            F.count_if(is_reversal()).alias("reversals"),
            total("net_amount_usd").alias("net"),
        )
        .groupBy("sku_id")
        .agg(
            F.sum("units").alias("units_sold"),
            F.count_if(F.col("units") > 0).alias("buyers"),
            F.count_if(F.col("units") > 1).alias("repeat_buyers"),
            F.sum("reversals").alias("reversals"),
            total("net").alias("net_revenue_usd"),
        )
    )
    rank_window = Window.partitionBy("title_id").orderBy(F.desc("net_revenue_usd"))
    return (
        skus.select("sku_id", "title_id", "sku_name", "sku_category")
        .join(sku_sales, "sku_id", "left")
        .withColumns({name: zero_if_null(name) for name in sku_sales.columns[1:]})
        .withColumn("reversal_rate", safe_divide("reversals", "units_sold"))
        .withColumn("rank_in_title", F.rank().over(rank_window).cast("bigint"))
    )


def revenue_by_status_at_purchase(
    transactions: DataFrame, status_history: DataFrame
) -> DataFrame:
    """Aggregate monthly revenue and chargebacks by account status at transaction time.

    An account has at most one version per extract, so the point-in-time join checks only a few per transaction.
    """
    versions = status_history.select(
        "player_id", "valid_from", "valid_to", "account_status"
    )
    as_of_condition = F.expr(
        "valid_from <= transaction_at and (valid_to is null or transaction_at < valid_to)"
    )
    return (
        join_lookup(
            transactions,
            versions,
            "player_id",
            "left",
            spread_by="transaction_id",
            condition=as_of_condition,
        )
        .groupBy(
            "transaction_month",
            F.col("valid_from").isNotNull().alias("has_history"),
            "account_status",
        )
        .agg(
            F.count("*").alias("transactions"),
            F.count_distinct("player_id").alias("players"),
            F.count_if(is_transaction_type("chargeback")).alias("chargebacks"),
            total("net_amount_usd").alias("net_revenue_usd"),
        )
    )
