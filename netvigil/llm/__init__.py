"""Preparing text corpora for model training: filtering, scanning, de-duplication,
decontamination, page extraction, token budgets and web archives."""
