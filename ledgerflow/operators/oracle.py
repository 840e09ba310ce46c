"""Shared pieces of the DuckDB reference SQL used to test the operators.

Each operator module keeps, next to its code, a DuckDB query stating what the operator
returns; the queries read the raw tables under their own names.  ``VALID_LEDGER`` is the
common prefix that applies the valid-date rule.
"""

VALID_LEDGER = """
WITH valid AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(report_date, '[0-9]{8}')
             THEN try_strptime(report_date, '%Y%m%d')::DATE END AS report_date)
    FROM user_balance
    WHERE regexp_full_match(report_date, '[0-9]{8}')
      AND try_strptime(report_date, '%Y%m%d') IS NOT NULL
)
"""
