"""DataFrame operators over the typed ledger, profiles and market data."""
