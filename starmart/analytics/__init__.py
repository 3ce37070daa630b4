"""Analyses of customers, accounts, branches, products, loans and fraud."""
