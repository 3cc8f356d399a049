"""Readers and writers: tables, roster CSV, ledger versions and exports, pages."""
