"""The two-tier commission plan: line-level commissions, threshold crossings, payouts and what-if analyses."""
