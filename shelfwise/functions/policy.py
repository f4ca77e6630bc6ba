"""Default business policy: scenario factors, service factors, exit routes,
space strategies and the fixed texts attached to decisions.

These are parameters of the rules, not data; every operator that uses one
takes an override argument.
"""

from __future__ import annotations

# Demand scenarios: (name, demand factor, extra forecast error, extra bias).
SCENARIOS = [
    ("base", 1.0, 0.0, 0.0),
    ("promotion", 1.18, 0.025, -1.2),
    ("slowdown", 0.88, 0.015, 1.1),
]
SCENARIO_FACTOR = {name: f for name, f, _, _ in SCENARIOS}
SCENARIO_ERROR_ADD = {name: e for name, _, e, _ in SCENARIOS}
SCENARIO_BIAS_ADD = {name: b for name, _, _, b in SCENARIOS}

# Service level (percent) to safety factor z; fixed values, not exact normal quantiles.
SERVICE_Z = {90: 1.28, 95: 1.65, 98: 2.05}

HORIZONS = [30, 60, 90]
LEAD_TIMES = [3, 7, 14, 21]

# Legacy horizon multipliers: horizon -> (weeks shown, demand factor, mape add, risk mult, order mult).
LEGACY_HORIZON = {
    30: (4, 1.0, 0.0, 1.0, 1.0),
    60: (8, 1.92, 0.8, 1.19, 1.82),
    90: (12, 2.78, 1.5, 1.38, 2.55),
}

RISKS = ["High", "Excess", "Controlled"]
ACTIONS = ["Reorder", "Reduce future purchases", "Review forecast", "Monitor", "Hold"]

# Stock reconciliation.
STATUSES = ["Sellable", "Blocked", "In transit"]
PRIORITIES = ["High", "Medium", "Low"]
# Exception types in display order with their default root cause and action.
EXCEPTION_TYPES = [
    ("Delayed movement", "Transfer receipt not posted", "Complete pending movement"),
    ("Status mismatch", "WMS status not synchronised", "Correct inventory status"),
    ("Allocation pending", "Order cancellation not released", "Release stale allocation"),
    ("Count variance", "Count tolerance difference", "Investigate physical count"),
    ("Integration defect", "Repeated interface rejection", "Escalate integration defect"),
]
AUTO_RESOLVABLE = ["Delayed movement", "Allocation pending"]
AGE_BANDS = [("0-2", None, 2), ("3-7", 3, 7), ("8+", 8, None)]
VALIDATION_STEP = "Confirm cut-off, event and count evidence"
TRAIL_TITLES = ["Detected issue", "Evidence", "Likely cause", "Validation", "Resolution"]

# Clearance exit routes: (ord, route, discount add, clearance add, fees, complexity, writes off).
ROUTES = [
    (0, "Internal", 0.0, -0.12, "platform", 1, False),
    (1, "Markdown", 0.08, 0.12, "platform", 2, False),
    (2, "Hybrid", 0.03, 0.20, "both", 4, False),
    (3, "Bulk", 0.18, 0.27, "none", 2, False),
    (4, "Write-off", 0.06, -0.04, "platform", 1, True),
]
OBJECTIVES = ["profit", "cash", "speed", "complexity", "balanced"]
# Balanced score weights: profit, cash, recovery percent, units out, complexity.
BALANCED_WEIGHTS = (0.35, 0.25, 120.0, 4.0, 300.0)
CLEARANCE_INPUTS = ["stock", "unit_cost", "price", "discount_pct", "clearance_pct",
                    "platform_pct", "partner_pct", "write_off_pct", "fulfilment_cost",
                    "holding_cost", "period_months"]
ROUTE_METRICS = ["cash", "profit", "cleared", "recovery_pct", "residual", "margin_pct"]

# Space and range.
PRODUCT_GROUPS = ["Premium", "Core", "Value", "Family packs", "Travel sizes"]
# Strategy: (name, sales mult, gp mult, cover mult, review add, slow-stock mult, space shift).
STRATEGIES = [
    ("balanced", 1.0, 1.0, 1.0, 0, 1.0, 0),
    ("growth", 1.026, 1.018, 1.045, -1, 1.025, 3),
    ("margin", 0.998, 1.032, 0.985, 2, 0.965, 2),
    ("recovery", 0.991, 1.008, 0.905, 4, 0.875, -1),
]
RANGE_ACTION_ORDER = ["Expand", "Review", "Reduce", "Retain"]
# Action -> (reason, implementation risk).
RANGE_RATIONALE = {
    "Expand": ("Contribution and productivity indicate under-allocation.",
               "Availability and replenishment capacity"),
    "Retain": ("Balanced contribution and an important category role.",
               "Monitor substitution and service level"),
    "Reduce": ("Space exceeds demand or profit productivity.",
               "Customer choice and supplier commitments"),
    "Review": ("Slow movement, duplication or weak cluster relevance.",
               "Delist cost and customer substitution"),
}
# Baseline divisors for the impact view: sales, gp, slow stock.
BASELINE_DIVISORS = {"sales": 1.056, "gp": 1.097, "slow": 0.743}
# Store format -> store mission.
MISSION_RULES = {
    "city centre": "urban",
    "travel hub": "urban",
    "suburban": "family",
    "retail park": "family",
    "outlet": "value",
}
# Space reallocation response: measure -> {strategy: (a, b, c)}, change = a + moved*b + cut*c,
# then a one-sided bound (upper bound when "max", lower when "min").
REALLOCATION_RESPONSE = {
    "sales": {"balanced": (0.5, 0.18, 0.05), "growth": (1.2, 0.25, 0.05),
              "margin": (0.2, 0.12, 0.03), "recovery": (-0.4, 0.08, 0.02)},
    "gp": {"balanced": (0.8, 0.20, 0.07), "growth": (1.0, 0.20, 0.05),
           "margin": (1.8, 0.28, 0.07), "recovery": (0.5, 0.12, 0.04)},
    "slow": {"balanced": (-4.0, -0.45, -0.75), "growth": (-1.5, -0.25, -0.45),
             "margin": (-3.0, -0.30, -0.65), "recovery": (-8.0, -0.35, -1.0)},
    "sales_per_metre": {"balanced": (0.6, 0.20, 0.06), "growth": (1.1, 0.24, 0.05),
                        "margin": (0.4, 0.16, 0.04), "recovery": (0.1, 0.12, 0.03)},
    "gp_per_metre": {"balanced": (0.8, 0.22, 0.07), "growth": (1.0, 0.20, 0.05),
                     "margin": (1.7, 0.27, 0.07), "recovery": (0.5, 0.14, 0.04)},
    "cover": {"balanced": (-0.05, -0.012, -0.025), "growth": (0.12, 0.008, -0.015),
              "margin": (-0.08, -0.008, -0.022), "recovery": (-0.3, -0.012, -0.04)},
}
REALLOCATION_BOUNDS = {
    "sales": ("max", 7.5), "gp": ("max", 9.5), "slow": ("min", -32.0),
    "sales_per_metre": ("max", 10.0), "gp_per_metre": ("max", 12.0), "cover": ("min", -1.8),
}
REALLOCATION_MEASURES = ["sales", "gp", "slow", "sales_per_metre", "gp_per_metre", "cover"]
# Why the replenishment plan proposes each action.
ACTION_REASONS = {
    "Reorder": "Stock on hand has fallen under the reorder point.",
    "Reduce future purchases": "Stock will last well beyond the planning horizon.",
    "Review forecast": "The forecast error is too large to plan on.",
    "Monitor": "Stock is sufficient but lasts less than twice the lead time.",
    "Hold": "Stock on hand meets the demand expected.",
}

# Headline measures of the reallocation impact view, in display order.
IMPACT_MEASURES = ["sales", "gp", "sales_per_metre", "slow"]
# One sentence per strategy for the reallocation impact view: its main gain and what that costs.
REALLOCATION_NOTES = {
    "balanced": "Every measure gains a little, but none as much as under a strategy that favours it.",
    "growth": "Sales rise most, but cover rises too and fast sellers need prompt reorders.",
    "margin": "Gross profit rises most, but shoppers lose low-profit SKUs to choose from.",
    "recovery": "Clears most slow stock, but sales hardly gain while its space is cleared.",
}

# Display severity per domain: (column, {value: label}, label for any other value).
SEVERITY_RULES = {
    "replenishment": ("action", {"Reorder": "bad", "Hold": "good"}, "warn"),
    "priority": ("priority", {"High": "bad", "Medium": "warn"}, "good"),
    "range": ("action", {"Expand": "good", "Retain": "neutral", "Reduce": "warn"}, "bad"),
}

# Business calendar of the feeds.
BUSINESS_START = "2024-01-01"
BUSINESS_END = "2026-01-01"
