"""Stored tables: namespaces, keyed writes, the stored aggregate and JDBC export."""
