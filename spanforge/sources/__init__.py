"""Typed readers, table writers and generators."""
