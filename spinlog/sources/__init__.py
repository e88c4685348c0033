"""Inputs and outputs: landed responses, the table store, exports, JDBC."""
