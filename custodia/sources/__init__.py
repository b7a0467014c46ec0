"""Readers: tables, JSON feeds, JDBC, zone listings and file profiles."""
