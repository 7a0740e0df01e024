"""Decoding, notifications and delivery audits for the transaction event and security alert topics."""
