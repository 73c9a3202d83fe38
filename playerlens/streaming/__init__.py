"""Metrics maintained continuously from session and wallet-event feeds."""
