"""Readers and writers for landed archives, quote files, the warehouse and relational databases."""
