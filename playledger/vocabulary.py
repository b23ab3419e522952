"""Accepted values for the categorical columns in feeds and tables."""

# Values provided by the source systems.
PLATFORM_FAMILIES = ("pc", "console", "mobile")
MONETIZATION_MODELS = ("premium", "f2p", "premium_plus_dlc")
SKU_CATEGORIES = ("cosmetic", "currency_pack", "expansion", "battle_pass")
PAID_CHANNELS = ("paid_social", "influencer", "store_featured", "cross_promo")
CHANNELS = ("organic", *PAID_CHANNELS)
ACCOUNT_STATUSES = ("active", "dormant", "churned", "banned")
RELEASE_TYPES = ("major", "minor", "hotfix", "content_drop", "event")
NETWORK_TYPES = ("wifi", "cellular", "ethernet")
PAYMENT_METHODS = ("card", "paypal", "apple_pay", "google_play", "platform_wallet")
RATINGS = (1, 2, 3, 4, 5)

# Transaction types and the groupings used by the revenue rules.
SALE_TYPES = ("premium_purchase", "iap", "season_pass", "dlc")
REVERSAL_TYPES = ("refund", "chargeback")
TRANSACTION_TYPES = (*SALE_TYPES, *REVERSAL_TYPES)
LIVE_SERVICE_TYPES = ("iap", "season_pass")
CATALOG_TYPES = ("premium_purchase", "dlc")
IN_GAME_TYPES = ("iap", "season_pass", "dlc")

# Values derived by this library.
REVENUE_STREAMS = ("live_service", "catalog", "reversal")
PAYER_SEGMENTS = ("whale", "dolphin", "minnow", "non_payer")
LIFECYCLE_STAGES = (
    "launch_window",
    "growth",
    "mature",
    "declining",
    "sunset_candidate",
)
PURCHASE_CATEGORIES = ("premium_base", *SKU_CATEGORIES, "other")
