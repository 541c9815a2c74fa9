"""Integrity audits for large file archives, built on Spark.

A *bag* is a directory that stores its payload in a ``data/`` subdirectory; a *run* is one audit of one bag.
Each run writes a checksum manifest and appends one record per file to a history table, from which the library
derives the archive's current contents and each file's change history.
"""
