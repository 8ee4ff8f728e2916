"""stockflow: inventory, access, catalog and audit analytics as Spark DataFrame jobs.

The package turns a multi-warehouse stock ledger into balances, refuses overdrafts,
applies warehouse transfers, raises low-stock alerts, checks declared table rules
and reports on permissions, categories and audit history. Every operator is a
function from DataFrames to DataFrames; jobs in ``stockflow.plans`` read tables,
run operators and write their results.
"""

__version__ = "0.1.0"
