"""Expected results of several queries, stated as SQL (DuckDB dialect).

Each constant reads the landed tables under their own names; the tests run
it with DuckDB and compare its rows with the Spark query's.
"""

# Validity of every transaction line and the typed fields, as the staging checks define them.
CHECKED_LINES = r"""
checked AS (
  SELECT *,
    CASE WHEN tid IS NULL THEN 'trans_id'
         WHEN length(rtrim(tid)) > 50 THEN 'trans_id'
         WHEN tdate IS NOT NULL AND ts IS NULL THEN 'trans_date'
         WHEN tamt IS NOT NULL AND money IS NULL THEN 'amt'
         WHEN length(rtrim(card_num)) > 20 THEN 'card_num'
         WHEN length(rtrim(oper_type)) > 25 THEN 'oper_type'
         WHEN length(rtrim(oper_result)) > 50 THEN 'oper_result'
         WHEN length(rtrim(terminal)) > 25 THEN 'terminal'
    END AS failed_column
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(tdate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
           THEN try_strptime(tdate, '%Y-%m-%d %H:%M:%S') END AS ts,
      CASE WHEN regexp_full_match(replace(tamt, ',', '.'), '-?[0-9]+(\.[0-9]+)?')
           THEN try_cast(replace(tamt, ',', '.') AS DECIMAL(8,3)) END AS money
    FROM (
      SELECT *,
        CAST(try_strptime(regexp_extract(file_name, '^transactions_([0-9]{8})\.txt$', 1), '%d%m%Y') AS DATE) AS file_dt,
        CASE WHEN rtrim(trans_id) = '' THEN NULL ELSE trans_id END AS tid,
        CASE WHEN rtrim(trans_date) = '' THEN NULL ELSE trans_date END AS tdate,
        CASE WHEN rtrim(amt) = '' THEN NULL ELSE amt END AS tamt
      FROM card_transactions) b) p
),
valid AS (
  SELECT tid AS trans_id, ts AS trans_date, money AS amt,
         rtrim(CASE WHEN rtrim(card_num) = '' THEN NULL ELSE card_num END) AS card_num,
         CASE WHEN rtrim(oper_type) = '' THEN NULL ELSE oper_type END AS oper_type,
         CASE WHEN rtrim(oper_result) = '' THEN NULL ELSE oper_result END AS oper_result,
         CASE WHEN rtrim(terminal) = '' THEN NULL ELSE terminal END AS terminal,
         file_name, file_dt
  FROM checked WHERE failed_column IS NULL
),
fact AS (
  SELECT trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal, file_dt AS load_dt
  FROM (SELECT *, min(file_dt) OVER (PARTITION BY trans_id) AS first_dt FROM valid WHERE file_dt IS NOT NULL) x
  WHERE file_dt = first_dt
)
"""

LOAD_FACT_TRANSACTIONS_SQL = "WITH " + CHECKED_LINES + "SELECT * FROM fact WHERE load_dt <= DATE '2025-05-30'"

QUARANTINE_TRANSACTION_LINES_SQL = "WITH " + CHECKED_LINES + """
SELECT file_name, trans_id, failed_column,
       CASE failed_column WHEN 'trans_id' THEN trans_id WHEN 'trans_date' THEN trans_date WHEN 'amt' THEN amt
            WHEN 'card_num' THEN card_num WHEN 'oper_type' THEN oper_type WHEN 'oper_result' THEN oper_result
            ELSE terminal END AS raw_value
FROM checked WHERE failed_column IS NOT NULL"""

FILE_QUALITY_SCORECARD_SQL = "WITH " + CHECKED_LINES + """,
firsts AS (SELECT trans_id, min(file_dt) AS first_dt FROM valid GROUP BY trans_id)
SELECT c.file_name, count(*) AS n_lines,
       count(*) FILTER (WHERE failed_column IS NULL) AS n_valid,
       count(*) FILTER (WHERE failed_column = 'trans_id') AS bad_id,
       count(*) FILTER (WHERE failed_column = 'trans_date') AS bad_date,
       count(*) FILTER (WHERE failed_column = 'amt') AS bad_amount,
       count(*) FILTER (WHERE failed_column IN ('card_num', 'oper_type', 'oper_result', 'terminal')) AS bad_width,
       count(*) FILTER (WHERE failed_column IS NULL AND CAST(c.ts AS DATE) < c.file_dt) AS n_late,
       count(*) FILTER (WHERE failed_column IS NULL AND c.file_dt > f.first_dt) AS n_resent
FROM checked c LEFT JOIN firsts f ON f.trans_id = c.tid
GROUP BY c.file_name"""

CARD_DAILY_ACTIVITY_SQL = "WITH " + CHECKED_LINES + """
SELECT card_num, CAST(trans_date AS DATE) AS op_date, count(*) AS n_tx,
       count(*) FILTER (WHERE upper(trim(oper_result)) = 'REJECT') AS n_reject,
       sum(amt) AS amt_total, max(amt) AS amt_max
FROM fact GROUP BY ALL"""

TERMINAL_DAILY_ACTIVITY_SQL = "WITH " + CHECKED_LINES + """
SELECT terminal, CAST(trans_date AS DATE) AS op_date, count(*) AS n_tx, count(DISTINCT card_num) AS n_cards,
       count(*) FILTER (WHERE upper(trim(oper_result)) = 'REJECT') AS n_reject, sum(amt) AS amt_total
FROM fact GROUP BY ALL"""

DAILY_VOLUME_BY_OPER_TYPE_SQL = "WITH " + CHECKED_LINES + """
SELECT CAST(trans_date AS DATE) AS op_date, oper_type, oper_result, count(*) AS n_tx, sum(amt) AS amt_total
FROM fact GROUP BY ALL"""

LATE_TRANSACTION_PROFILE_SQL = "WITH " + CHECKED_LINES + """
SELECT file_dt, CAST(file_dt - CAST(trans_date AS DATE) AS INTEGER) AS lag_days, count(*) AS n_lines,
       sum(amt) AS amt_total
FROM valid GROUP BY ALL"""

RESENT_ID_CONFLICTS_SQL = "WITH " + CHECKED_LINES + """
SELECT trans_id, min(file_dt) AS first_file_dt, count(DISTINCT file_name) AS n_files, count(*) AS n_lines,
       count(DISTINCT row(trans_date, amt, card_num, oper_type, oper_result, terminal)) AS n_versions
FROM valid GROUP BY trans_id HAVING count(DISTINCT file_name) >= 2"""

DUPLICATE_LINES_PER_FILE_SQL = """
WITH lines AS (SELECT file_name, count(*) AS n_lines, count(DISTINCT row(trans_id, trans_date, amt, card_num,
                      oper_type, oper_result, terminal)) AS n_distinct
               FROM card_transactions GROUP BY file_name),
     ids AS (SELECT file_name, count(*) FILTER (WHERE n >= 2) AS n_ids_repeated
             FROM (SELECT file_name, trans_id, count(*) AS n FROM card_transactions
                   WHERE trans_id IS NOT NULL GROUP BY ALL) GROUP BY file_name)
SELECT l.file_name, n_lines, n_distinct, n_lines - n_distinct AS n_repeated, coalesce(n_ids_repeated, 0) AS n_ids_repeated
FROM lines l LEFT JOIN ids USING (file_name)"""

TOP_CARDS_BY_AMOUNT_SQL = "WITH " + CHECKED_LINES + """,
totals AS (SELECT CAST(trans_date AS DATE) AS op_date, card_num, sum(amt) AS amt_total, count(*) AS n_tx
           FROM fact WHERE trans_date IS NOT NULL AND card_num IS NOT NULL GROUP BY ALL HAVING sum(amt) IS NOT NULL)
SELECT op_date, CAST(rank AS INTEGER) AS rank, card_num, amt_total, n_tx FROM (
  SELECT *, row_number() OVER (PARTITION BY op_date ORDER BY amt_total DESC, card_num) AS rank FROM totals)
WHERE rank <= 10"""

CARD_CONCENTRATION_SQL = "WITH " + CHECKED_LINES + """,
per_card AS (SELECT file_dt, card_num, count(*) AS n FROM valid GROUP BY ALL),
per_file AS (SELECT file_dt, sum(n) AS n_lines FROM per_card GROUP BY file_dt),
top AS (SELECT file_dt, card_num AS top_card, n AS top_lines FROM (
          SELECT *, row_number() OVER (PARTITION BY file_dt ORDER BY n DESC, card_num) AS r
          FROM per_card WHERE card_num IS NOT NULL) WHERE r = 1)
SELECT f.file_dt, n_lines, top_card, top_lines, top_lines / n_lines AS top_share
FROM per_file f LEFT JOIN top USING (file_dt)"""

DISCOVER_DAILY_BATCHES_SQL = r"""
WITH names AS (SELECT DISTINCT regexp_extract(path, '([^/]*)$', 1) AS name FROM file_arrivals),
feeds AS (
  SELECT CAST(try_strptime(regexp_extract(name, '^transactions_([0-9]{8})\.txt$', 1), '%d%m%Y') AS DATE) AS d,
         'transactions' AS feed FROM names
  UNION ALL
  SELECT CAST(try_strptime(regexp_extract(name, '^terminals_([0-9]{8})\.xlsx$', 1), '%d%m%Y') AS DATE), 'terminals'
  FROM names
  UNION ALL
  SELECT CAST(try_strptime(regexp_extract(name, '^passport_blacklist_([0-9]{8})\.xlsx$', 1), '%d%m%Y') AS DATE),
         'blacklist' FROM names)
SELECT d AS report_dt, bool_or(feed = 'transactions') AS has_transactions, bool_or(feed = 'terminals') AS has_terminals,
       bool_or(feed = 'blacklist') AS has_blacklist,
       bool_or(feed = 'transactions') AND bool_or(feed = 'terminals') AND bool_or(feed = 'blacklist') AS complete
FROM feeds WHERE d IS NOT NULL GROUP BY d"""

# Staged blacklist workbook rows: passports fitted to 11 characters, over-long ones left out.
STAGED_BLACKLIST = r"""
staged_bl AS (
  SELECT CAST(strptime(regexp_extract(file_name, '([0-9]{8})', 1), '%d%m%Y') AS DATE) AS sheet_dt, entry_dt,
         CASE WHEN length(p) <= 11 THEN p ELSE substr(p, 1, 11) END AS passport_num
  FROM (SELECT *, CASE WHEN rtrim(passport_num) = '' THEN NULL ELSE passport_num END AS p FROM blacklist_sheets)
  WHERE p IS NULL OR length(p) <= 11 OR rtrim(substr(p, 12)) = ''
)
"""

LOAD_FACT_BLACKLIST_SQL = "WITH " + STAGED_BLACKLIST + """
SELECT passport_num, entry_dt, sheet_dt AS load_dt FROM staged_bl
WHERE entry_dt = sheet_dt AND sheet_dt <= DATE '2025-05-29'"""

BLACKLIST_AS_OF_SQL = "WITH " + STAGED_BLACKLIST + """
SELECT passport_num, min(entry_dt) AS first_entry_dt, count(*) AS n_entries FROM staged_bl
WHERE entry_dt = sheet_dt AND sheet_dt <= DATE '2025-05-29' AND passport_num IS NOT NULL GROUP BY passport_num"""

BACKDATED_BLACKLIST_ENTRIES_SQL = "WITH " + STAGED_BLACKLIST + """
SELECT passport_num, entry_dt, min(sheet_dt) AS first_seen,
       CASE WHEN entry_dt IS NULL THEN 'no_date' WHEN entry_dt < DATE '2025-05-01' THEN 'before_first_workbook'
            ELSE 'listed_late' END AS reason
FROM staged_bl GROUP BY passport_num, entry_dt
HAVING NOT coalesce(bool_or(sheet_dt = entry_dt), false)"""


def _width_audit_sql() -> str:
    from nightledger.schemas import RAW_WIDTHS
    parts = []
    for table, limits in RAW_WIDTHS.items():
        for column, limit in limits.items():
            parts.append(f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {limit} AS max_width,
       count(*) FILTER (WHERE length(rtrim({column})) > {limit}) AS n_values,
       max(length(rtrim({column}))) FILTER (WHERE length(rtrim({column})) > {limit}) AS longest
FROM {table}""")
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) WHERE n_values > 0"


CHECK_COLUMN_WIDTHS_SQL = _width_audit_sql()

CHECK_EXTRACT_KEYS_SQL = """
WITH clients AS (
  SELECT extract_dt, client_id AS k,
         row(client_id, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone,
             create_dt, update_dt) AS r FROM client_extracts),
accounts AS (
  SELECT extract_dt, account AS k,
         row(account, valid_to, client, create_dt, update_dt) AS r FROM account_extracts),
cards AS (
  SELECT extract_dt, rtrim(card_num) AS k,
         row(rtrim(card_num), account, create_dt, update_dt) AS r FROM card_extracts)
SELECT 'clients' AS "table", extract_dt, k AS key_value, CASE WHEN k IS NULL THEN 'null' ELSE 'conflict' END AS problem,
       count(*) AS n_rows FROM clients GROUP BY extract_dt, k HAVING k IS NULL OR count(DISTINCT r) > 1
UNION ALL
SELECT 'accounts', extract_dt, k, CASE WHEN k IS NULL THEN 'null' ELSE 'conflict' END, count(*)
FROM accounts GROUP BY extract_dt, k HAVING k IS NULL OR count(DISTINCT r) > 1
UNION ALL
SELECT 'cards', extract_dt, k, CASE WHEN k IS NULL THEN 'null' ELSE 'conflict' END, count(*)
FROM cards GROUP BY extract_dt, k HAVING k IS NULL OR count(DISTINCT r) > 1"""

STAGE_TRANSACTION_FILE_SQL = "WITH " + CHECKED_LINES + """
SELECT trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal FROM valid
WHERE file_name = 'transactions_15052025.txt'"""

UNSEEN_TRANSACTION_IDS_SQL = "WITH " + CHECKED_LINES + """
SELECT trans_id, trans_date, card_num, amt FROM valid
WHERE file_name = 'transactions_15052025.txt'
  AND trans_id NOT IN (SELECT trans_id FROM fact WHERE load_dt < DATE '2025-05-15')"""

STAGE_BLACKLIST_SHEET_SQL = "WITH " + STAGED_BLACKLIST + """
SELECT entry_dt, passport_num FROM staged_bl WHERE sheet_dt = DATE '2025-05-15'"""

PENDING_DAILY_BATCHES_SQL = """
WITH batches AS (""" + DISCOVER_DAILY_BATCHES_SQL + """),
walked AS (SELECT report_dt, complete,
                  sum(CASE WHEN complete THEN 0 ELSE 1 END) OVER (ORDER BY report_dt) AS gaps FROM batches)
SELECT report_dt, CAST(row_number() OVER (ORDER BY report_dt) AS INTEGER) AS seq
FROM (SELECT * FROM walked WHERE gaps = 0)"""

STAGE_TERMINAL_SHEET_SQL = """
WITH cut AS (
  SELECT CASE WHEN length(rtrim(terminal_id)) <= 25 THEN substr(terminal_id, 1, 25) ELSE terminal_id END AS terminal_id,
         CASE WHEN length(rtrim(terminal_type)) <= 15 THEN substr(terminal_type, 1, 15) ELSE terminal_type END AS terminal_type,
         CASE WHEN length(rtrim(terminal_city)) <= 25 THEN substr(terminal_city, 1, 25) ELSE terminal_city END AS terminal_city,
         CASE WHEN length(rtrim(terminal_address)) <= 50 THEN substr(terminal_address, 1, 50) ELSE terminal_address END AS terminal_address
  FROM terminal_sheets WHERE file_name = 'terminals_15052025.xlsx'),
rows AS (
  SELECT DISTINCT CASE WHEN rtrim(terminal_id) = '' THEN NULL ELSE terminal_id END AS terminal_id,
         CASE WHEN rtrim(terminal_type) = '' THEN NULL ELSE terminal_type END AS terminal_type,
         CASE WHEN rtrim(terminal_city) = '' THEN NULL ELSE terminal_city END AS terminal_city,
         CASE WHEN rtrim(terminal_address) = '' THEN NULL ELSE terminal_address END AS terminal_address FROM cut)
SELECT * FROM rows
WHERE terminal_id IS NOT NULL
  AND terminal_id IN (SELECT terminal_id FROM rows GROUP BY terminal_id HAVING count(*) = 1)
  AND coalesce(length(terminal_id) <= 25, true) AND coalesce(length(terminal_type) <= 15, true)
  AND coalesce(length(terminal_city) <= 25, true) AND coalesce(length(terminal_address) <= 50, true)"""
