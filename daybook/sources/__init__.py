"""Inputs of the archiver: message tables, broker topics, catalogs, commits, positions."""
