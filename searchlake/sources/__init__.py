"""Readers and flatteners: control tables, rosters, landed vendor responses and the fetch fan-out."""
