"""Reference DuckDB SQL for the invoice aggregation jobs, written as simply as possible."""

from tallyhouse.plans.shared_sql import (
    HEADERS,
    ITEMS,
    LINES,
    answers_sql,
    format_brl,
    label,
    ratio,
    total,
)

_TOTALS = f"{total('line_amount')} AS total, count(*) AS n_lines"
_IN_MARCH = "issue_date BETWEEN '2025-03-01' AND '2025-03-31'"
_IN_APRIL = "issue_date BETWEEN '2025-04-01' AND '2025-04-30'"
_IS_SALE = "cfop IN ('5102', '5105')"
_SALES = f"""
sales AS (FROM lines WHERE {_IS_SALE} AND issuer_tax_id NOT NULL AND issue_date NOT NULL)"""

INVOICE_LINES = f"""WITH {LINES}
SELECT item_seq, access_key, header_seq, issue_date, issuer_name, issuer_tax_id, recipient_tax_id,
       description, quantity, line_amount, cfop, ncm, category, icms, ipi, pis, cofins
FROM lines"""

INVOICE_LINE_SEARCH = f"""WITH {LINES}
SELECT item_seq, access_key, issue_date, issuer_tax_id, cfop, ncm, description, quantity,
       line_amount
FROM lines
WHERE issue_date BETWEEN '2025-01-01' AND '2025-04-30'
  AND cfop IN ('5102', '5105', '6906') AND ncm = '49019900'"""

TOTAL_BY_CFOP = f"WITH {ITEMS} SELECT cfop, {_TOTALS} FROM items GROUP BY cfop"

TOTAL_BY_NCM = f"WITH {ITEMS} SELECT ncm, {_TOTALS} FROM items GROUP BY ncm"

TOTAL_BY_CATEGORY = (
    f"WITH {ITEMS} SELECT category, {_TOTALS} FROM items GROUP BY category"
)

TOTAL_BY_COMPANY = f"""WITH {LINES}
SELECT issuer_tax_id,
       first(issuer_name ORDER BY header_seq DESC)
           FILTER (issuer_name NOT NULL AND issuer_tax_id NOT NULL) AS issuer_name,
       {_TOTALS}
FROM lines GROUP BY issuer_tax_id"""

SALES_TOTAL = f"""WITH {LINES}
SELECT *, {format_brl("total")} AS total_text
FROM (SELECT {_TOTALS} FROM lines WHERE {_IS_SALE} AND {_IN_APRIL})"""

EXPLAIN_TOTAL = f"""WITH {LINES}
SELECT 0 AS step, 'all lines' AS predicate, count(*) AS n_lines, {total("line_amount")} AS total
FROM lines
UNION ALL BY NAME
SELECT 1 AS step, 'the line has a header with a readable issue date' AS predicate, {_TOTALS}
FROM lines WHERE issue_date NOT NULL
UNION ALL BY NAME
SELECT 2 AS step, 'issued from 2025-04-01 to 2025-04-30' AS predicate, {_TOTALS}
FROM lines WHERE {_IN_APRIL}
UNION ALL BY NAME
SELECT 3 AS step, 'CFOP is 5102 or 5105' AS predicate, {_TOTALS}
FROM lines WHERE {_IN_APRIL} AND {_IS_SALE}
UNION ALL BY NAME
SELECT 4 AS step, 'the line amount is a number' AS predicate, {_TOTALS}
FROM lines WHERE {_IN_APRIL} AND {_IS_SALE} AND line_amount NOT NULL"""

COMPARE_PERIODS = f"""WITH {LINES}
SELECT recipient_tax_id, category, {total("line_amount", _IN_MARCH)} AS total_a,
       {total("line_amount", _IN_APRIL)} AS total_b, (total_b - total_a)::DECIMAL(28,2) AS delta,
       {ratio("100 * delta", "total_a")} AS pct
FROM lines WHERE {_IN_MARCH} OR {_IN_APRIL} GROUP BY recipient_tax_id, category"""

TAX_TOTALS = f"""WITH {LINES}
SELECT issuer_tax_id, issue_month, upper(kind) AS tax, count(*) AS n_lines,
       {total("line_amount")} AS base, {total("charged")} AS amount,
       {ratio("amount", "base")} AS effective_rate
FROM lines UNPIVOT (charged FOR kind IN (icms, ipi, pis, cofins))
GROUP BY issuer_tax_id, issue_month, kind"""

FISCAL_SUMMARY_CUBE = f"""WITH {LINES}
SELECT grouping(issue_month, cfop, category)::INT AS level, issue_month, cfop, category,
       {_TOTALS}, count(DISTINCT access_key) AS n_invoices
FROM lines GROUP BY CUBE (issue_month, cfop, category) HAVING count(*) > 0"""

INVOICE_QUESTION_ANSWERS = f"""WITH {LINES}, answers AS ({answers_sql("lines")})
SELECT question_id, if(n_lines > 0, 'answered', 'no_data') AS status, n_lines, total,
       {format_brl("total")} AS total_text
FROM answers"""

ISSUER_MONTHLY_TREND = f"""WITH {LINES}, {_SALES},
months AS (
    SELECT issuer_tax_id, issue_month, date_trunc('month', issue_date) AS first_day,
           {total("line_amount")} AS total
    FROM sales GROUP BY ALL
)
SELECT m.issuer_tax_id, m.issue_month, m.total,
       {total("o.total", "o.first_day = m.first_day - INTERVAL 1 MONTH")} AS previous_total,
       {total("o.total", "o.first_day = m.first_day - INTERVAL 1 YEAR")} AS year_ago_total,
       {ratio("100 * (m.total - previous_total)", "previous_total")} AS pct,
       {total("o.total", "year(o.first_day) = year(m.first_day)")} AS year_to_date
FROM months m JOIN months o ON o.issuer_tax_id = m.issuer_tax_id AND o.first_day <= m.first_day
GROUP BY m.issuer_tax_id, m.issue_month, m.total"""

ISSUER_ROLLING_SALES = f"""WITH {LINES}, {_SALES},
days AS (SELECT issuer_tax_id, issue_date, {_TOTALS} FROM sales GROUP BY ALL)
SELECT d.issuer_tax_id, d.issue_date, d.total AS day_total, {total("o.total")} AS total_30d,
       sum(o.n_lines)::BIGINT AS n_lines_30d
FROM days d JOIN days o
  ON o.issuer_tax_id = d.issuer_tax_id AND o.issue_date BETWEEN d.issue_date - 29 AND d.issue_date
GROUP BY d.issuer_tax_id, d.issue_date, d.total"""

LATE_INVOICE_RESTATEMENT = f"""WITH {HEADERS},
files AS (
    SELECT file_month, lead(file_month) OVER (ORDER BY file_month) AS next_file
    FROM (SELECT DISTINCT file_month FROM header_records)
),
standing AS (
    SELECT f.*, h.issue_month, h.invoice_amount
    FROM files f JOIN header_records h ON h.file_month <= f.file_month AND h.access_key NOT NULL
    QUALIFY row_number() OVER (PARTITION BY f.file_month, access_key ORDER BY header_seq DESC) = 1
)
SELECT file_month, issue_month, count(*) FILTER (sign > 0) AS n_invoices,
       {total("invoice_amount", "sign > 0")} AS invoice_total, sum(sign)::BIGINT AS n_change,
       {total("sign * invoice_amount")} AS total_change
FROM (
    SELECT file_month, issue_month, invoice_amount, 1 AS sign FROM standing
    UNION ALL
    SELECT next_file, issue_month, invoice_amount, -1 FROM standing WHERE next_file NOT NULL
) GROUP BY file_month, issue_month HAVING n_change <> 0 OR total_change <> 0"""

TOP_ISSUERS_PER_NCM = f"""WITH {LINES}
SELECT ncm, row_number() OVER (PARTITION BY ncm ORDER BY total DESC, issuer_tax_id)::INT AS place,
       issuer_tax_id, total, n_lines,
       {ratio("total", "sum(total) OVER (PARTITION BY ncm)")} AS share
FROM (
    SELECT ncm, issuer_tax_id, {_TOTALS}
    FROM lines WHERE ncm NOT NULL AND issuer_tax_id NOT NULL GROUP BY ALL
) QUALIFY place <= 5"""

RECIPIENT_SUPPLIER_CONCENTRATION = f"""WITH {HEADERS},
suppliers AS (
    SELECT recipient_tax_id, issuer_tax_id, sum(invoice_amount) AS amount,
           {ratio("amount", "sum(amount) OVER (PARTITION BY recipient_tax_id)")} AS share
    FROM invoices WHERE issuer_tax_id NOT NULL AND recipient_tax_id NOT NULL AND invoice_amount > 0
    GROUP BY recipient_tax_id, issuer_tax_id
)
SELECT recipient_tax_id, {total("amount")} AS spend, count(*) AS n_suppliers,
       first(issuer_tax_id ORDER BY amount DESC, issuer_tax_id) AS top_supplier,
       max(share) AS top_share, sum(share * share) AS concentration
FROM suppliers GROUP BY recipient_tax_id"""

ISSUER_ABC_CLASSES = f"""WITH {HEADERS},
ranked AS (
    SELECT *, row_number() OVER by_value AS place, sum(total) OVER by_value AS running,
           sum(total) OVER () AS overall
    FROM (
        SELECT issuer_tax_id, {total("invoice_amount")} AS total
        FROM invoices WHERE issuer_tax_id NOT NULL AND invoice_amount > 0 GROUP BY ALL
    ) WINDOW by_value AS (ORDER BY total DESC, issuer_tax_id)
)
SELECT issuer_tax_id, total, place, {ratio("running", "overall")} AS cumulative_share,
       CASE WHEN (running - total) * 100 < overall * 80 THEN 'A'
            WHEN (running - total) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""

ICMS_BALANCE = f"""WITH RECURSIVE {LINES},
sides AS (
    SELECT issuer_tax_id AS tax_id, issue_month, icms, cfop SIMILAR TO '[567].*' AS is_debit,
           cfop SIMILAR TO '[123].*' AS is_credit
    FROM lines
    UNION ALL
    SELECT recipient_tax_id, issue_month, icms, false, cfop SIMILAR TO '[567].*' FROM lines
),
months AS (
    SELECT tax_id, issue_month, {total("icms", "is_debit")} AS debit,
           {total("icms", "is_credit")} AS credit,
           row_number() OVER (PARTITION BY tax_id ORDER BY issue_month) AS n
    FROM sides WHERE tax_id NOT NULL AND issue_month NOT NULL GROUP BY tax_id, issue_month
),
ledger AS (
    SELECT *, (debit - credit)::DECIMAL(28,2) AS due FROM months WHERE n = 1
    UNION ALL
    SELECT m.*, m.debit - m.credit + least(l.due, 0)
    FROM ledger l JOIN months m ON m.tax_id = l.tax_id AND m.n = l.n + 1
)
SELECT tax_id, issue_month, debit, credit, greatest(due, 0) AS payable,
       greatest(-due, 0) AS carried_credit
FROM ledger"""

PRICE_VOLUME_BRIDGE = f"""WITH {LINES},
products AS (
    SELECT category, {label("description")} AS product, issue_month, sum(line_amount) AS value,
           sum(quantity) AS units
    FROM lines WHERE quantity > 0 AND line_amount NOT NULL GROUP BY ALL
),
compared AS (
    SELECT coalesce(a.category, b.category) AS category, a.value AS before, b.value AS after,
           round_even((100 * a.value)::DOUBLE * ({ratio("b.units - a.units", "a.units")}), 0)
               ::DECIMAL(28,0) * 0.01 AS volume
    FROM (FROM products WHERE issue_month = '2025-03') a
    FULL JOIN (FROM products WHERE issue_month = '2025-04') b
      ON a.category IS NOT DISTINCT FROM b.category AND a.product IS NOT DISTINCT FROM b.product
)
SELECT category, {total("before")} AS total_a, {total("volume")} AS volume_effect,
       {total("after - before - volume")} AS price_effect,
       {total("after", "before IS NULL")} AS new_products,
       {total("-before", "after IS NULL")} AS dropped_products, {total("after")} AS total_b
FROM compared GROUP BY category"""
