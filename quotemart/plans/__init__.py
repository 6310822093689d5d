"""Warehouse batch jobs: loads, star schema builds, maintenance, audits and reports."""
