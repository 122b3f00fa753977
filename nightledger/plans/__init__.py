"""Queries of the warehouse: each takes a session and the folder of landed feeds."""
