"""Serving views for the web, mobile and ATM channels, computed in batch for all accounts.

``enquiries`` provides the same views for a single account or page.
"""
