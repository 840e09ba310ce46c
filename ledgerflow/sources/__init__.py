"""Readers and writers for the ledger, profiles, market data and uploads."""
