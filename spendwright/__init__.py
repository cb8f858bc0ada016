"""Supplier concentration and procurement risk analytics on Apache Spark."""
