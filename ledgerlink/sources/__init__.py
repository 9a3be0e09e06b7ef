"""Readers and writers: raw exports, saved ledger responses and update documents."""
