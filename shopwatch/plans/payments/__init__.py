"""Reconciliation of payments against payment provider receipts."""
