"""DuckDB reference queries for the audit jobs, using plain windows, self-joins and recursive CTEs."""

from tallyhouse.plans.shared_sql import HEADERS, ITEMS, LINES, REQUESTS, month, total
from tallyhouse.schemas import TAXES

INVOICE_RECONCILIATION = f"""WITH {HEADERS}, {ITEMS}
SELECT access_key, invoice_amount, count(item_seq) AS n_lines, {total("line_amount")} AS line_total,
       (invoice_amount - line_total)::DECIMAL(28,2) AS difference,
       CASE WHEN header_seq IS NULL THEN 'no_header' WHEN n_lines = 0 THEN 'no_items'
            WHEN invoice_amount IS NULL OR count(line_amount) < n_lines THEN 'incomplete'
            WHEN difference = 0 THEN 'matched' ELSE 'differs' END AS status
FROM invoices FULL JOIN items USING (access_key)
WHERE access_key NOT NULL GROUP BY access_key, header_seq, invoice_amount"""

_COMPARED_COLUMNS = (
    "issue_date",
    "issuer_name",
    "issuer_tax_id",
    "recipient_tax_id",
    "invoice_amount",
)
_DIFFERING_COLUMNS_SQL = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in _COMPARED_COLUMNS
)

INVOICE_HEADER_CONFLICTS = f"""WITH {HEADERS}
SELECT access_key, count(*) AS n_rows, count(DISTINCT row({", ".join(_COMPARED_COLUMNS)})) AS n_versions,
       max(header_seq) AS current_seq, concat_ws(',', {_DIFFERING_COLUMNS_SQL}) AS differing_fields
FROM header_records WHERE access_key NOT NULL GROUP BY access_key HAVING count(*) > 1"""

ACCESS_KEY_AUDIT = f"""WITH {HEADERS}, {REQUESTS},
sides AS (
    SELECT access_key, 'stored' AS origin, issuer_tax_id, issue_month FROM invoices
    UNION ALL SELECT access_key, 'posted', issuer_tax_id, {month("issue_date")} FROM latest
),
weighed AS (
    SELECT *, if(regexp_full_match(access_key, '[0-9]{{44}}'), access_key, NULL) AS digits,
           list_sum([digits[44 - n]::INT * (2 + (n - 1) % 8) FOR n IN range(1, 44)]) % 11 AS rest
    FROM sides
)
SELECT access_key, origin, issuer_tax_id, issue_month, digits NOT NULL AS well_formed,
       '20' || digits[3:4] || '-' || digits[5:6] AS key_month, digits[7:20] AS key_issuer,
       key_month = issue_month AS month_matches,
       key_issuer = repeat('0', 14 - length(issuer_tax_id)) || issuer_tax_id AS issuer_matches,
       digits[44]::INT = if(rest < 2, 0, 11 - rest) AS check_digit_ok
FROM weighed"""

INVOICE_DUPLICATE_SUSPECTS = f"""WITH {HEADERS}
SELECT access_key, lag(access_key) OVER bills AS previous_key, issuer_tax_id, recipient_tax_id,
       invoice_amount, issue_date, (issue_date - lag(issue_date) OVER bills)::INT AS gap_days
FROM invoices
WHERE issuer_tax_id NOT NULL AND recipient_tax_id NOT NULL AND issue_date NOT NULL
  AND invoice_amount > 0
WINDOW bills AS (
    PARTITION BY issuer_tax_id, recipient_tax_id, invoice_amount ORDER BY issue_date, access_key)
QUALIFY gap_days <= 3"""

_RAW_AND_PARSED_COLUMNS = {
    "issued_at": ("l.issued_at", "l.issue_date"),
    **{
        name: (f"l.{name}", f"l.{name}")
        for name in ("issuer_tax_id", "recipient_tax_id")
    },
    **{
        name: (f"r.{name}", f"l.{name}")
        for name in ("quantity", "line_amount", "cfop", "ncm", "category", *TAXES)
    },
}

INVOICE_MISSING_INFORMATION = f"WITH {LINES}" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS field_name, count({parsed_col}) AS n_usable,
           count(*) - count({raw_col}) AS n_missing, count({raw_col}) - count({parsed_col}) AS n_unreadable,
           {total("l.line_amount", f"{parsed_col} IS NULL")} AS affected_total
    FROM lines l JOIN invoice_items r USING (item_seq)"""
    for name, (raw_col, parsed_col) in _RAW_AND_PARSED_COLUMNS.items()
)

UNIT_PRICE_OUTLIERS = f"""WITH {ITEMS}
SELECT item_seq, access_key, ncm, line_amount::DOUBLE / quantity::DOUBLE AS unit_price,
       median(unit_price) OVER (PARTITION BY ncm) AS median_price,
       CASE WHEN unit_price > median_price * 10 THEN 'high'
            WHEN unit_price < median_price / 10 THEN 'low' END AS direction
FROM items WHERE ncm NOT NULL AND quantity > 0 AND line_amount > 0
QUALIFY count(*) OVER (PARTITION BY ncm) >= 5 AND direction NOT NULL"""

ICMS_RATE_DEVIATIONS = f"""WITH {ITEMS},
rated AS (
    SELECT item_seq, ncm, cfop, line_amount, icms,
           (((icms::DECIMAL(28,2) * 100000)::HUGEINT
             // (line_amount::DECIMAL(28,2) * 100)::HUGEINT + 5) // 10)::BIGINT AS rate_pct,
           count(*) OVER (PARTITION BY ncm, cfop, rate_pct) AS n_alike
    FROM items WHERE ncm NOT NULL AND cfop NOT NULL AND icms >= 0 AND line_amount >= 10
)
SELECT * EXCLUDE (n_alike),
       first(rate_pct) OVER (PARTITION BY ncm, cfop ORDER BY n_alike DESC, rate_pct) AS usual_pct,
       count(*) OVER (PARTITION BY ncm, cfop) AS n_peers
FROM rated QUALIFY n_peers >= 5 AND rate_pct <> usual_pct"""

INVOICE_AUDIT_SAMPLE = f"""WITH {HEADERS}
SELECT access_key, issue_month,
       row_number() OVER (stratum ORDER BY sha256(access_key))::INT AS draw_no,
       issuer_tax_id, invoice_amount,
       count(*) OVER stratum / least(count(*) OVER stratum, 50) AS weight
FROM invoices WINDOW stratum AS (PARTITION BY issue_month) QUALIFY draw_no <= 50"""

TRADE_GROUPS = f"""WITH RECURSIVE {HEADERS},
links AS (
    SELECT issuer_tax_id AS a, recipient_tax_id AS b FROM invoices
    UNION SELECT recipient_tax_id, issuer_tax_id FROM invoices
),
reached(tax_id, origin) AS (
    SELECT a, a FROM links WHERE a NOT NULL GROUP BY a HAVING coalesce(a <= min(b), true)
    UNION SELECT b, origin FROM reached JOIN links ON a = tax_id WHERE b > origin
)
SELECT tax_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY tax_id"""

SUPPLY_CHAIN_TIERS = f"""WITH RECURSIVE {HEADERS},
supplies AS (FROM invoices WHERE issuer_tax_id <> recipient_tax_id),
tiers(tax_id, tier, supplies_to) USING KEY (tax_id) AS (
    (SELECT recipient_tax_id, 0, NULL::VARCHAR FROM supplies
     GROUP BY recipient_tax_id ORDER BY count(*) DESC, recipient_tax_id LIMIT 1)
    UNION ALL
    SELECT issuer_tax_id, min(tier) + 1, min(tax_id)
    FROM tiers JOIN supplies ON recipient_tax_id = tax_id
    WHERE issuer_tax_id NOT IN (SELECT tax_id FROM recurring.tiers) GROUP BY issuer_tax_id
)
SELECT * FROM tiers"""

CIRCULAR_INVOICING = f"""WITH {HEADERS},
flows AS (
    SELECT issuer_tax_id AS biller, recipient_tax_id AS billed, {total("invoice_amount")} AS amount
    FROM invoices WHERE issuer_tax_id <> recipient_tax_id AND invoice_amount > 0 GROUP BY ALL
)
SELECT a.biller AS firm_a, b.biller AS firm_b, NULL::VARCHAR AS firm_c, 2 AS n_firms,
       least(a.amount, b.amount) AS circulating_amount
FROM flows a JOIN flows b ON b.biller = a.billed AND b.billed = a.biller AND a.biller < b.biller
UNION ALL
SELECT a.biller, b.biller, c.biller, 3, least(a.amount, b.amount, c.amount)
FROM flows a
JOIN flows b ON b.biller = a.billed AND a.biller < b.biller
JOIN flows c ON c.biller = b.billed AND c.billed = a.biller AND a.biller < c.biller"""
