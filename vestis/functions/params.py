"""Default business parameters.

Every operator takes these as keyword arguments; the values here are the
defaults a run uses when the caller passes nothing.
"""

from __future__ import annotations

# Guest checkouts are booked on this account, which is no customer to be written to.
HOUSE_ACCOUNT = "CU-000000000"

# --- RFM -------------------------------------------------------------------
RECENCY_WINDOW_DAYS = 90
OUTLET_DISCOUNT_THRESHOLD = 0.40
# Season names and their calendar months; when months overlap the last
# listed season wins.
SEASONS = (("SS", (2, 3, 4, 5, 6, 7)), ("AW", (8, 9, 10, 11, 12, 1)))
N_BUCKETS = 5
RFM_WEIGHTS = {"recency": 0.35, "frequency": 0.35, "monetary": 0.30}
OUTLET_ONLY_RATIO = 0.80
# Segment rules, tested in order after outlet_only; each gives inclusive
# (low, high) score ranges for R, F and M.
SEGMENT_RULES = (
    ("champions", {"R": (4, 5), "F": (4, 5), "M": (4, 5)}),
    ("loyal", {"R": (3, 5), "F": (3, 5), "M": (3, 5)}),
    ("at_risk", {"R": (1, 2), "F": (3, 5), "M": (3, 5)}),
    ("lost", {"R": (1, 2), "F": (1, 2), "M": (1, 2)}),
)
OTHER_SEGMENT = "other"
OUTLET_ONLY_SEGMENT = "outlet_only"

# --- Cost to serve (EUR) ---------------------------------------------------
FULFILMENT_PER_LINE = 8.50
OUTLET_FULFILMENT_SAVING = 0.30
RETURN_COST_PER_ITEM = 12.00
# Reverse-logistics cost multiplier by category; any other category is 1.0.
CATEGORY_RETURN_MULTIPLIERS = {
    "dresses": 1.20, "outerwear": 1.15, "footwear": 1.10,
    "tops": 1.00, "bottoms": 1.00, "accessories": 0.70,
}
DEFAULT_RETURN_MULTIPLIER = 1.0
# Expected share of items returned by category; any other category is 0.25.
CATEGORY_RETURN_RATES = {
    "dresses": 0.38, "footwear": 0.32, "tops": 0.28,
    "bottoms": 0.25, "outerwear": 0.22, "accessories": 0.10,
}
DEFAULT_RETURN_RATE = 0.25
SERVICE_COST_PER_CONTACT = 6.50
EXPECTED_CONTACTS_PER_LINE = 0.3
DROP_CONTACT_FACTOR = 2.5
# Acquisition cost by marketing channel; any other channel costs the default.
CAC_BY_CHANNEL = {
    "paid_social": 45.0, "paid_search": 38.0, "email": 12.0,
    "organic": 8.0, "referral": 20.0, "store": 25.0,
}
DEFAULT_CAC = 35.0
CAC_AMORTISATION_MONTHS = 12
DAYS_PER_MONTH = 30.44

# --- Lifetime value ----------------------------------------------------------
LTV_OUTLET_THRESHOLD = 0.40
LTV_FIRST_SEASON_MONTHS = (2, 7)
# Tier cut points: value <= p40 bronze, <= p70 silver, <= p90 gold, else platinum.
LTV_TIER_CUTS = (("bronze", 0.40), ("silver", 0.70), ("gold", 0.90))
LTV_TOP_TIER = "platinum"
GBT_PARAMS = {
    "n_trees": 400, "learning_rate": 0.05, "max_depth": 4,
    "min_rows_per_leaf": 10, "row_sample": 0.8, "feature_sample": 0.8, "seed": 42,
}
CV_FOLDS = 5

# --- Profit map --------------------------------------------------------------
BAND_CUTS = (0.30, 0.70)
PROFIT_SCORE_WEIGHTS = {"ltv": 0.4, "margin": 0.4, "rfm": 0.2}
QUADRANTS = ("PROTECT", "INVEST", "HARVEST", "REDUCE")
HIGH_VALUE_TIERS = ("platinum", "gold")
LOW_VALUE_TIERS = ("silver", "bronze")
STRONG_BANDS = ("high", "medium")
WEAK_BANDS = ("low", "negative")
# Standing advice per quadrant.
QUADRANT_ACTIONS = {
    "PROTECT": "retain",
    "INVEST": "move to full price",
    "HARVEST": "keep margin cheaply",
    "REDUCE": "clearance only",
}
# Campaign brief texts per quadrant: objective, tactics, KPIs.
CAMPAIGN_TEXTS = {
    "PROTECT": (
        "Keep our most valuable, profitable customers buying at full price",
        ["early access to new collections", "personal styling", "loyalty rewards"],
        ["retention rate", "full-price share", "purchase frequency"],
    ),
    "INVEST": (
        "Move valuable customers from markdown to full-price buying",
        ["new-season previews", "full-price bundles", "limit outlet exposure"],
        ["full-price share", "average discount", "gross margin per customer"],
    ),
    "HARVEST": (
        "Keep the margin of profitable lower-value customers at low cost",
        ["automated email journeys", "replenishment reminders", "light-touch offers"],
        ["margin per customer", "cost to serve", "repeat purchase rate"],
    ),
    "REDUCE": (
        "Serve low-value, low-margin customers through clearance only",
        ["outlet and clearance mailings", "no paid retargeting", "self-service support"],
        ["cost to serve", "clearance sell-through", "return rate"],
    ),
}
BRIEF_SIZE = 500
TOP_TARGETS = 100

# --- Recommendations ---------------------------------------------------------
INTERACTION_OUTLET_WEIGHT = 0.3
CONTENT_FULL_PRICE_BELOW = 0.15
# Price tiers: lower bound inclusive, upper bound exclusive.
PRICE_TIERS = (("budget", 0.0, 30.0), ("mid", 30.0, 80.0),
               ("premium", 80.0, 200.0), ("luxury", 200.0, None))
NO_PRICE_TIER = "nan"
COLLABORATIVE_MIN_PRODUCTS = 3
CANDIDATE_OVERFETCH = 3
HYBRID_OVERFETCH = 2
N_RECOMMENDATIONS = 10
HIGH_MARGIN_PCT = 45.0
RERANK_SCORE_WEIGHT = 0.7
RERANK_BOOST_WEIGHT = 0.3
# Re-rank boosts per quadrant: (full price, outlet, drop, high margin).
QUADRANT_BOOSTS = {
    "PROTECT": (1.0, 1.0, 1.1, 1.0),
    "INVEST": (1.5, 0.4, 1.3, 1.2),
    "HARVEST": (1.1, 0.8, 1.0, 1.4),
    "REDUCE": (0.7, 1.5, 0.8, 0.9),
}
DEFAULT_QUADRANT = "PROTECT"
ALS_PARAMS = {"rank": 50, "max_iter": 30, "reg_param": 0.01, "alpha": 1.0, "seed": 42}
SVD_FACTORS = 50
