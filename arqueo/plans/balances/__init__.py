"""Balances derived from movements and stored operations, and the audits based on them."""
