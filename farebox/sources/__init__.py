"""Landed tables, landed feed pages and the live paged HTTP source."""
