"""Exports of joined users and orders, keyed and formatted for a wide-column store."""
