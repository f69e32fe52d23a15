"""Reference DuckDB SQL for the voucher jobs, using plain joins and calendar weekday counts."""

from tallyhouse.plans.shared_sql import day, employee_id, number, total

_WHITESPACE_CHARS = r"\s\x0b\x85\pZ"
_UNION_KEY = f"""nullif(array_to_string(
    regexp_extract_all(upper(union_name), '[^{_WHITESPACE_CHARS}]+')[1:2], ' '), '')"""
_STATE = f"""coalesce(
    CASE [word FOR word IN regexp_extract_all(upper(union_name), '[^{_WHITESPACE_CHARS}.-]+')
          IF word IN ('SP', 'RJ', 'RS', 'PR')][-1]
        WHEN 'SP' THEN 'São Paulo' WHEN 'RJ' THEN 'Rio de Janeiro'
        WHEN 'RS' THEN 'Rio Grande do Sul' WHEN 'PR' THEN 'Paraná' END,
    [name FOR name IN ['São Paulo', 'Rio de Janeiro', 'Rio Grande do Sul', 'Paraná']
     IF contains(upper(union_name), upper(name))][1])"""

_SHEET_CTES = f"""
staff AS (
    SELECT {employee_id()} AS employee_id, company, job_title, union_name,
           {_UNION_KEY} AS union_key, {_STATE} AS state,
           coalesce(contains(upper(job_title), 'DIRETOR'), false) AS excluded_title
    FROM employees
),
hires AS (
    SELECT {employee_id()} AS employee_id, {day("admission_date")} AS admission_date, received_at
    FROM admissions
),
days_off AS (
    SELECT {employee_id()} AS employee_id, {number("vacation_days", "DOUBLE")} AS off, received_at
    FROM vacations
),
leavers AS (
    SELECT {employee_id()} AS employee_id, termination_date AS raw_date,
           {day("termination_date")} AS termination_date, termination_notice, received_at
    FROM terminations
),
listed AS (SELECT {employee_id()} AS employee_id, list_name, received_at FROM exclusion_lists),
calendar AS (
    SELECT {_UNION_KEY} AS union_key, {number("working_days", "DOUBLE")} AS working_days
    FROM union_calendar WHERE row_no >= 2
),
rates AS (
    SELECT state, {number("daily_rate", "DECIMAL(18,4)")} AS rate
    FROM state_rates WHERE row_no BETWEEN 1 AND 4
)"""


def _round_half_even(expr: str, scale: int = 2) -> str:
    scaled = f"(({expr})::DECIMAL(30,8) * {10**scale})"
    rounded = f"if(abs({scaled}) % 2 = 0.5, trunc({scaled}), round({scaled}))"
    return f"({rounded} * {10**-scale:.{scale}f})::DECIMAL(18,{scale})"


def _voucher_amount_sql(days_expr: str, rate_expr: str = "daily_rate") -> str:
    return _round_half_even(f"trunc({days_expr})::BIGINT * {rate_expr}")


def _report_ctes(
    name: str = "report",
    start: str = "2025-04-15",
    end: str = "2025-05-15",
    known: str = "true",
    vacations: str = "true",
) -> str:
    """Build the report CTE ``name``, plus ``name_rows``, which keeps excluded and withheld rows."""
    weekdays = f"""[d::DATE FOR d IN range(DATE '{start}', DATE '{end}', INTERVAL 1 DAY)
                    IF isodow(d) <= 5]"""
    return f"""
{name}_days AS (
    SELECT staff.*, working_days, admission_date, termination_date, termination_notice, rate,
           coalesce(lists, []) AS on_lists, coalesce(off, 0) AS vacation_days,
           raw_date IS NOT NULL AND termination_date IS NULL AS withheld,
           coalesce(upper(termination_notice) = 'OK' AND termination_date <= '{end}', false)
               AS with_notice,
           greatest(coalesce(working_days, 0) - vacation_days, 0) AS initial_days,
           if(admission_date IS NULL, NULL,
              len([w FOR w IN {weekdays} IF w >= admission_date]))::INT AS hire_weekdays,
           if(termination_date IS NULL, NULL,
              len([w FOR w IN {weekdays} IF w < termination_date]))::INT AS termination_weekdays,
           len({weekdays}) AS divisor
    FROM staff
    LEFT JOIN calendar USING (union_key)
    LEFT JOIN rates USING (state)
    LEFT JOIN (SELECT employee_id, list(list_name) AS lists FROM listed WHERE {known} GROUP BY 1)
        USING (employee_id)
    LEFT JOIN (SELECT employee_id, sum(off) AS off FROM days_off
               WHERE {known} AND {vacations} GROUP BY 1) USING (employee_id)
    LEFT JOIN (FROM hires WHERE {known} AND admission_date BETWEEN '{start}' AND '{end}')
        USING (employee_id)
    LEFT JOIN (FROM leavers WHERE {known}) USING (employee_id)
),
{name}_rows AS (
    SELECT *, coalesce(rate, 0)::DECIMAL(18,4) AS daily_rate,
           on_lists = [] AND NOT excluded_title AND NOT withheld AS payable,
           if(admission_date IS NULL, initial_days,
              round_even(initial_days * (hire_weekdays / divisor), 0)) AS admitted_days,
           trunc(CASE WHEN termination_date IS NULL THEN admitted_days WHEN with_notice THEN 0
                 ELSE least(admitted_days,
                            round_even(admitted_days * (termination_weekdays / divisor), 0))
                 END)::BIGINT AS final_days
    FROM {name}_days
),
{name} AS (
    SELECT *, {_round_half_even("total_amount * 0.8")} AS employer_amount,
           {_round_half_even("total_amount * 0.2")} AS employee_amount
    FROM (SELECT *, {_voucher_amount_sql("final_days")} AS total_amount FROM {name}_rows WHERE payable)
)"""


WITH_REPORT = f"WITH {_SHEET_CTES}, {_report_ctes()}"

REPORT_SUMS = f"""sum(final_days)::BIGINT AS final_days, {total("total_amount")} AS total_amount,
    {total("employer_amount")} AS employer_amount, {total("employee_amount")} AS employee_amount"""

VOUCHER_MONTHLY_REPORT = f"""{WITH_REPORT}
SELECT employee_id, company, job_title, union_name, state, working_days, vacation_days,
       admission_date, termination_date, termination_notice, final_days, daily_rate,
       total_amount, employer_amount, employee_amount
FROM report"""

VOUCHER_COMPANY_EXPORT = f"""{WITH_REPORT}
SELECT company, ceil(count(*) / 1048575)::INT AS n_workbooks, count(*) AS n_rows, {REPORT_SUMS}
FROM report GROUP BY company"""

VOUCHER_CSV_EXPORT = f"""{WITH_REPORT}
SELECT company, count(*) AS n_rows, {REPORT_SUMS} FROM report GROUP BY company"""

VOUCHER_ELIGIBILITY = f"""WITH {_SHEET_CTES}
SELECT employee_id, company, job_title, coalesce(found, '') AS lists, excluded_title,
       found IS NULL AND NOT excluded_title AS eligible
FROM staff LEFT JOIN (
    SELECT employee_id, string_agg(DISTINCT list_name, ',' ORDER BY list_name) AS found
    FROM listed GROUP BY employee_id
) USING (employee_id)"""

VOUCHER_DAY_STEPS = f"""{WITH_REPORT}
SELECT employee_id, company, working_days, vacation_days, initial_days, hire_weekdays,
       admitted_days, termination_weekdays, final_days
FROM report"""

VOUCHER_REASONS = f"""{WITH_REPORT}
SELECT employee_id, company, if(payable, final_days, NULL) AS final_days, concat_ws(',',
    if('apprentice' IN on_lists, 'apprentice', NULL),
    if('intern' IN on_lists, 'intern', NULL),
    if('on_leave' IN on_lists, 'on_leave', NULL),
    if('abroad' IN on_lists, 'abroad', NULL),
    if(excluded_title, 'excluded_title', NULL),
    if(working_days IS NULL, 'unknown_union', NULL),
    if(vacation_days > 0, 'vacation', NULL),
    if(admission_date IS NOT NULL, 'hire_prorated', NULL),
    if(with_notice, 'termination_notice', NULL),
    if(termination_date < '2025-05-15' AND NOT with_notice, 'termination_prorated', NULL),
    if(rate IS NULL, 'unknown_rate', NULL),
    if(count(employee_id) OVER (PARTITION BY employee_id) > 1, 'repeated_id', NULL),
    if(withheld, 'bad_termination_date', NULL)) AS reasons
FROM report_rows"""

VOUCHER_DOUBLE_PAYMENTS = f"""{WITH_REPORT}
SELECT employee_id, count(*) AS n_payments, count(DISTINCT company) AS n_companies,
       {total("total_amount")} AS paid_amount, max(total_amount) AS largest_amount,
       (paid_amount - largest_amount)::DECIMAL(28,2) AS excess_amount
FROM report WHERE employee_id IS NOT NULL AND total_amount > 0
GROUP BY employee_id HAVING count(*) > 1"""

VOUCHER_COST_ROLLUP = f"""{WITH_REPORT}
SELECT ['company_state', 'company', 'state', 'all'][grouping(company, state) + 1] AS level,
       company, state, count(*) AS n_rows, count(*) FILTER (total_amount > 0) AS n_paid,
       count(DISTINCT employee_id) AS n_employees, {REPORT_SUMS}
FROM report GROUP BY CUBE (company, state) HAVING count(*) > 0"""

VOUCHER_COST_BRIDGE = f"""{WITH_REPORT}
SELECT company, {total("a")} AS full_amount, {total("a - b")} AS vacation_cut,
       {total("b - c")} AS hire_cut, {total("c - d")} AS termination_cut,
       {total("d")} AS total_amount
FROM (
    SELECT company, {_voucher_amount_sql("greatest(working_days, 0)")} AS a, {_voucher_amount_sql("initial_days")} AS b,
           {_voucher_amount_sql("admitted_days")} AS c, total_amount AS d
    FROM report
) GROUP BY company"""

VOUCHER_LATE_ADJUSTMENTS = f"""{WITH_REPORT},
{_report_ctes("closing", known="received_at < '2025-05-16'")}
SELECT company, employee_id, {total("total_amount", "sign < 0")} AS closing_amount,
       {total("total_amount", "sign > 0")} AS current_amount,
       {total("sign * total_amount")} AS adjustment,
       {total("sign * employee_amount")} AS employee_adjustment
FROM (SELECT *, 1 AS sign FROM report UNION ALL SELECT *, -1 FROM closing)
GROUP BY company, employee_id HAVING adjustment <> 0"""

VOUCHER_BUDGET_PERIODS = f"""WITH {_SHEET_CTES},
{_report_ctes("may", "2025-05-15", "2025-06-15", vacations="false")},
{_report_ctes("june", "2025-06-15", "2025-07-15", vacations="false")},
{_report_ctes("july", "2025-07-15", "2025-08-15", vacations="false")}
SELECT period_start, company, count(*) AS n_rows, count(*) FILTER (total_amount > 0) AS n_paid,
       sum(final_days)::BIGINT AS final_days, {total("total_amount")} AS total_amount,
       {total("employer_amount")} AS employer_amount
FROM (
    SELECT *, DATE '2025-05-15' AS period_start FROM may
    UNION ALL SELECT *, DATE '2025-06-15' FROM june
    UNION ALL SELECT *, DATE '2025-07-15' FROM july
) GROUP BY period_start, company"""

VOUCHER_POLICY_COMPARISON = f"""{WITH_REPORT},
raised AS (SELECT *, {_round_half_even("daily_rate * 1.05", 4)} AS new_rate FROM report),
proposed AS (SELECT *, {_voucher_amount_sql("final_days", "new_rate")} AS new_total FROM raised)
SELECT company, state, {total("total_amount")} AS current_total,
       {total("new_total")} AS proposed_total, {total("employer_amount")} AS current_employer,
       {total(_round_half_even("new_total * 0.85"))} AS proposed_employer,
       (proposed_employer - current_employer)::DECIMAL(28,2) AS employer_change
FROM proposed GROUP BY company, state"""

_CHECKED_CELLS = [
    *[
        (table, "employee_id", employee_id(), "true")
        for table in (
            "employees",
            "admissions",
            "vacations",
            "terminations",
            "exclusion_lists",
        )
    ],
    ("admissions", "admission_date", day("admission_date"), "true"),
    ("vacations", "vacation_days", number("vacation_days", "DOUBLE"), "true"),
    ("terminations", "termination_date", day("termination_date"), "true"),
    ("union_calendar", "working_days", number("working_days", "DOUBLE"), "row_no >= 2"),
    (
        "state_rates",
        "daily_rate",
        number("daily_rate", "DECIMAL(18,4)"),
        "row_no BETWEEN 1 AND 4",
    ),
]

HR_CELL_REJECTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS raw_value,
           if({column} IS NULL, 'missing', 'unreadable') AS problem, count(*) AS n_rows
    FROM {table} WHERE {parse_expr} IS NULL AND {row_filter} GROUP BY {column}"""
    for table, column, parse_expr, row_filter in _CHECKED_CELLS
)

HR_UNMATCHED_RECORDS = f"""WITH {_SHEET_CTES}
SELECT table_name, employee_id, count(*) AS n_rows, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM (
    SELECT 'admissions' AS table_name, employee_id, received_at FROM hires
    UNION ALL SELECT 'vacations', employee_id, received_at FROM days_off
    UNION ALL SELECT 'terminations', employee_id, received_at FROM leavers
    UNION ALL SELECT 'exclusion_lists', employee_id, received_at FROM listed
) ANTI JOIN staff USING (employee_id)
GROUP BY table_name, employee_id"""

HR_CONFLICTING_RECORDS = f"""WITH {_SHEET_CTES}
SELECT employee_id, string_agg(code, ',' ORDER BY place) AS conflicts
FROM (
    SELECT employee_id, 1 AS place, 'several_companies' AS code
    FROM staff GROUP BY 1 HAVING count(DISTINCT company) > 1
    UNION SELECT employee_id, 2, 'several_hire_dates'
    FROM hires GROUP BY 1 HAVING count(DISTINCT admission_date) > 1
    UNION SELECT employee_id, 3, 'several_termination_dates'
    FROM leavers GROUP BY 1 HAVING count(DISTINCT termination_date) > 1
    UNION SELECT employee_id, 4, 'left_before_hired'
    FROM leavers JOIN hires USING (employee_id)
    GROUP BY employee_id, termination_date HAVING bool_and(termination_date < admission_date)
    UNION SELECT employee_id, 5, 'impossible_vacation'
    FROM days_off GROUP BY 1 HAVING bool_or(off < 0) OR sum(off) > 30
) WHERE employee_id NOT NULL GROUP BY employee_id"""

UNION_RESOLUTION = f"""WITH {_SHEET_CTES},
named AS (SELECT union_name, count(*) AS n_employees, union_key, state FROM staff GROUP BY ALL)
SELECT * FROM named,
    (SELECT count(*) AS n_calendar_rows, if(count(*) = 1, min(working_days), NULL) AS working_days
     FROM calendar WHERE calendar.union_key = named.union_key),
    (SELECT count(*) AS n_rate_rows, if(count(*) = 1, min(rate), NULL) AS daily_rate
     FROM rates WHERE rates.state = named.state)"""
