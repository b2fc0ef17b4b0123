"""Reusable DataFrame operators: lookup joins, version handling, hierarchy walks
and sampling."""
