SELECT 'limit_extract' AS table_name, 'txn_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "txn_date" IS NULL) AS missing, count(*) FILTER (WHERE "txn_date" = '') AS blank, count(*) FILTER (WHERE "txn_date" = 'null') AS null_text, count(DISTINCT "txn_date") AS distinct_values FROM limit_extract
UNION ALL
SELECT 'limit_extract' AS table_name, 'limit_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "limit_id" IS NULL) AS missing, count(*) FILTER (WHERE "limit_id" = '') AS blank, count(*) FILTER (WHERE "limit_id" = 'null') AS null_text, count(DISTINCT "limit_id") AS distinct_values FROM limit_extract
UNION ALL
SELECT 'limit_extract' AS table_name, 'liability_number' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "liability_number" IS NULL) AS missing, count(*) FILTER (WHERE "liability_number" = '') AS blank, count(*) FILTER (WHERE "liability_number" = 'null') AS null_text, count(DISTINCT "liability_number") AS distinct_values FROM limit_extract
UNION ALL
SELECT 'limit_extract' AS table_name, 'internal_amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "internal_amount" IS NULL) AS missing, count(*) FILTER (WHERE "internal_amount" = '') AS blank, count(*) FILTER (WHERE "internal_amount" = 'null') AS null_text, count(DISTINCT "internal_amount") AS distinct_values FROM limit_extract
UNION ALL
SELECT 'limit_extract' AS table_name, 'avail_amt' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "avail_amt" IS NULL) AS missing, count(*) FILTER (WHERE "avail_amt" = '') AS blank, count(*) FILTER (WHERE "avail_amt" = 'null') AS null_text, count(DISTINCT "avail_amt") AS distinct_values FROM limit_extract
UNION ALL
SELECT 'limit_extract' AS table_name, 'expiry_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "expiry_date" IS NULL) AS missing, count(*) FILTER (WHERE "expiry_date" = '') AS blank, count(*) FILTER (WHERE "expiry_date" = 'null') AS null_text, count(DISTINCT "expiry_date") AS distinct_values FROM limit_extract
UNION ALL
SELECT 'limit_extract' AS table_name, 'reducing_limit' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "reducing_limit" IS NULL) AS missing, count(*) FILTER (WHERE "reducing_limit" = '') AS blank, count(*) FILTER (WHERE "reducing_limit" = 'null') AS null_text, count(DISTINCT "reducing_limit") AS distinct_values FROM limit_extract
UNION ALL
SELECT 'limit_extract' AS table_name, 'date_time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "date_time" IS NULL) AS missing, count(*) FILTER (WHERE "date_time" = '') AS blank, count(*) FILTER (WHERE "date_time" = 'null') AS null_text, count(DISTINCT "date_time") AS distinct_values FROM limit_extract
UNION ALL
SELECT 'limit_extract' AS table_name, 'currency' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "currency" IS NULL) AS missing, count(*) FILTER (WHERE "currency" = '') AS blank, count(*) FILTER (WHERE "currency" = 'null') AS null_text, count(DISTINCT "currency") AS distinct_values FROM limit_extract
UNION ALL
SELECT 'limit_extract' AS table_name, 'approval_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "approval_date" IS NULL) AS missing, count(*) FILTER (WHERE "approval_date" = '') AS blank, count(*) FILTER (WHERE "approval_date" = 'null') AS null_text, count(DISTINCT "approval_date") AS distinct_values FROM limit_extract
UNION ALL
SELECT 'limit_extract' AS table_name, 'note' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "note" IS NULL) AS missing, count(*) FILTER (WHERE "note" = '') AS blank, count(*) FILTER (WHERE "note" = 'null') AS null_text, count(DISTINCT "note") AS distinct_values FROM limit_extract
UNION ALL
SELECT 'loan_extract' AS table_name, 'txn_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "txn_date" IS NULL) AS missing, count(*) FILTER (WHERE "txn_date" = '') AS blank, count(*) FILTER (WHERE "txn_date" = 'null') AS null_text, count(DISTINCT "txn_date") AS distinct_values FROM loan_extract
UNION ALL
SELECT 'loan_extract' AS table_name, 'customer' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "customer" IS NULL) AS missing, count(*) FILTER (WHERE "customer" = '') AS blank, count(*) FILTER (WHERE "customer" = 'null') AS null_text, count(DISTINCT "customer") AS distinct_values FROM loan_extract
UNION ALL
SELECT 'loan_extract' AS table_name, 'co_code' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "co_code" IS NULL) AS missing, count(*) FILTER (WHERE "co_code" = '') AS blank, count(*) FILTER (WHERE "co_code" = 'null') AS null_text, count(DISTINCT "co_code") AS distinct_values FROM loan_extract
UNION ALL
SELECT 'loan_extract' AS table_name, 'vn_full_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "vn_full_name" IS NULL) AS missing, count(*) FILTER (WHERE "vn_full_name" = '') AS blank, count(*) FILTER (WHERE "vn_full_name" = 'null') AS null_text, count(DISTINCT "vn_full_name") AS distinct_values FROM loan_extract
UNION ALL
SELECT 'loan_extract' AS table_name, 'limit_refference' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "limit_refference" IS NULL) AS missing, count(*) FILTER (WHERE "limit_refference" = '') AS blank, count(*) FILTER (WHERE "limit_refference" = 'null') AS null_text, count(DISTINCT "limit_refference") AS distinct_values FROM loan_extract
UNION ALL
SELECT 'loan_extract' AS table_name, 'ld_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "ld_id" IS NULL) AS missing, count(*) FILTER (WHERE "ld_id" = '') AS blank, count(*) FILTER (WHERE "ld_id" = 'null') AS null_text, count(DISTINCT "ld_id") AS distinct_values FROM loan_extract
UNION ALL
SELECT 'loan_extract' AS table_name, 'amount_lcy' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "amount_lcy" IS NULL) AS missing, count(*) FILTER (WHERE "amount_lcy" = '') AS blank, count(*) FILTER (WHERE "amount_lcy" = 'null') AS null_text, count(DISTINCT "amount_lcy") AS distinct_values FROM loan_extract
UNION ALL
SELECT 'loan_extract' AS table_name, 'value_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "value_date" IS NULL) AS missing, count(*) FILTER (WHERE "value_date" = '') AS blank, count(*) FILTER (WHERE "value_date" = 'null') AS null_text, count(DISTINCT "value_date") AS distinct_values FROM loan_extract
UNION ALL
SELECT 'loan_extract' AS table_name, 'maturity_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "maturity_date" IS NULL) AS missing, count(*) FILTER (WHERE "maturity_date" = '') AS blank, count(*) FILTER (WHERE "maturity_date" = 'null') AS null_text, count(DISTINCT "maturity_date") AS distinct_values FROM loan_extract
UNION ALL
SELECT 'overdraft_extract' AS table_name, 'mov_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "mov_date" IS NULL) AS missing, count(*) FILTER (WHERE "mov_date" = '') AS blank, count(*) FILTER (WHERE "mov_date" = 'null') AS null_text, count(DISTINCT "mov_date") AS distinct_values FROM overdraft_extract
UNION ALL
SELECT 'overdraft_extract' AS table_name, 'customer' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "customer" IS NULL) AS missing, count(*) FILTER (WHERE "customer" = '') AS blank, count(*) FILTER (WHERE "customer" = 'null') AS null_text, count(DISTINCT "customer") AS distinct_values FROM overdraft_extract
UNION ALL
SELECT 'overdraft_extract' AS table_name, 'co_code' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "co_code" IS NULL) AS missing, count(*) FILTER (WHERE "co_code" = '') AS blank, count(*) FILTER (WHERE "co_code" = 'null') AS null_text, count(DISTINCT "co_code") AS distinct_values FROM overdraft_extract
UNION ALL
SELECT 'overdraft_extract' AS table_name, 'account_title_1' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "account_title_1" IS NULL) AS missing, count(*) FILTER (WHERE "account_title_1" = '') AS blank, count(*) FILTER (WHERE "account_title_1" = 'null') AS null_text, count(DISTINCT "account_title_1") AS distinct_values FROM overdraft_extract
UNION ALL
SELECT 'overdraft_extract' AS table_name, 'so_taikhoan' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "so_taikhoan" IS NULL) AS missing, count(*) FILTER (WHERE "so_taikhoan" = '') AS blank, count(*) FILTER (WHERE "so_taikhoan" = 'null') AS null_text, count(DISTINCT "so_taikhoan") AS distinct_values FROM overdraft_extract
UNION ALL
SELECT 'overdraft_extract' AS table_name, 'working_balance' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "working_balance" IS NULL) AS missing, count(*) FILTER (WHERE "working_balance" = '') AS blank, count(*) FILTER (WHERE "working_balance" = 'null') AS null_text, count(DISTINCT "working_balance") AS distinct_values FROM overdraft_extract
UNION ALL
SELECT 'overdraft_extract' AS table_name, 'currency' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "currency" IS NULL) AS missing, count(*) FILTER (WHERE "currency" = '') AS blank, count(*) FILTER (WHERE "currency" = 'null') AS null_text, count(DISTINCT "currency") AS distinct_values FROM overdraft_extract
UNION ALL
SELECT 'overdue_extract' AS table_name, 'txn_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "txn_date" IS NULL) AS missing, count(*) FILTER (WHERE "txn_date" = '') AS blank, count(*) FILTER (WHERE "txn_date" = 'null') AS null_text, count(DISTINCT "txn_date") AS distinct_values FROM overdue_extract
UNION ALL
SELECT 'overdue_extract' AS table_name, 'customer' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "customer" IS NULL) AS missing, count(*) FILTER (WHERE "customer" = '') AS blank, count(*) FILTER (WHERE "customer" = 'null') AS null_text, count(DISTINCT "customer") AS distinct_values FROM overdue_extract
UNION ALL
SELECT 'overdue_extract' AS table_name, 'co_code' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "co_code" IS NULL) AS missing, count(*) FILTER (WHERE "co_code" = '') AS blank, count(*) FILTER (WHERE "co_code" = 'null') AS null_text, count(DISTINCT "co_code") AS distinct_values FROM overdue_extract
UNION ALL
SELECT 'overdue_extract' AS table_name, 'vn_full_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "vn_full_name" IS NULL) AS missing, count(*) FILTER (WHERE "vn_full_name" = '') AS blank, count(*) FILTER (WHERE "vn_full_name" = 'null') AS null_text, count(DISTINCT "vn_full_name") AS distinct_values FROM overdue_extract
UNION ALL
SELECT 'overdue_extract' AS table_name, 'limit_refference' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "limit_refference" IS NULL) AS missing, count(*) FILTER (WHERE "limit_refference" = '') AS blank, count(*) FILTER (WHERE "limit_refference" = 'null') AS null_text, count(DISTINCT "limit_refference") AS distinct_values FROM overdue_extract
UNION ALL
SELECT 'overdue_extract' AS table_name, 'ld_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "ld_id" IS NULL) AS missing, count(*) FILTER (WHERE "ld_id" = '') AS blank, count(*) FILTER (WHERE "ld_id" = 'null') AS null_text, count(DISTINCT "ld_id") AS distinct_values FROM overdue_extract
UNION ALL
SELECT 'overdue_extract' AS table_name, 'amount_lcy' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "amount_lcy" IS NULL) AS missing, count(*) FILTER (WHERE "amount_lcy" = '') AS blank, count(*) FILTER (WHERE "amount_lcy" = 'null') AS null_text, count(DISTINCT "amount_lcy") AS distinct_values FROM overdue_extract
UNION ALL
SELECT 'overdue_extract' AS table_name, 'overdue_days' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "overdue_days" IS NULL) AS missing, count(*) FILTER (WHERE "overdue_days" = '') AS blank, count(*) FILTER (WHERE "overdue_days" = 'null') AS null_text, count(DISTINCT "overdue_days") AS distinct_values FROM overdue_extract
UNION ALL
SELECT 'card_extract' AS table_name, 'txn_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "txn_date" IS NULL) AS missing, count(*) FILTER (WHERE "txn_date" = '') AS blank, count(*) FILTER (WHERE "txn_date" = 'null') AS null_text, count(DISTINCT "txn_date") AS distinct_values FROM card_extract
UNION ALL
SELECT 'card_extract' AS table_name, 'cif' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "cif" IS NULL) AS missing, count(*) FILTER (WHERE "cif" = '') AS blank, count(*) FILTER (WHERE "cif" = 'null') AS null_text, count(DISTINCT "cif") AS distinct_values FROM card_extract
UNION ALL
SELECT 'card_extract' AS table_name, 'branch_code_t24' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "branch_code_t24" IS NULL) AS missing, count(*) FILTER (WHERE "branch_code_t24" = '') AS blank, count(*) FILTER (WHERE "branch_code_t24" = 'null') AS null_text, count(DISTINCT "branch_code_t24") AS distinct_values FROM card_extract
UNION ALL
SELECT 'card_extract' AS table_name, 'contract_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "contract_name" IS NULL) AS missing, count(*) FILTER (WHERE "contract_name" = '') AS blank, count(*) FILTER (WHERE "contract_name" = 'null') AS null_text, count(DISTINCT "contract_name") AS distinct_values FROM card_extract
UNION ALL
SELECT 'card_extract' AS table_name, 'visa_contract' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "visa_contract" IS NULL) AS missing, count(*) FILTER (WHERE "visa_contract" = '') AS blank, count(*) FILTER (WHERE "visa_contract" = 'null') AS null_text, count(DISTINCT "visa_contract") AS distinct_values FROM card_extract
UNION ALL
SELECT 'card_extract' AS table_name, 'current_bal' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "current_bal" IS NULL) AS missing, count(*) FILTER (WHERE "current_bal" = '') AS blank, count(*) FILTER (WHERE "current_bal" = 'null') AS null_text, count(DISTINCT "current_bal") AS distinct_values FROM card_extract
UNION ALL
SELECT 'card_extract' AS table_name, 'card_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "card_type" IS NULL) AS missing, count(*) FILTER (WHERE "card_type" = '') AS blank, count(*) FILTER (WHERE "card_type" = 'null') AS null_text, count(DISTINCT "card_type") AS distinct_values FROM card_extract
UNION ALL
SELECT 'guarantee_extract' AS table_name, 'txn_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "txn_date" IS NULL) AS missing, count(*) FILTER (WHERE "txn_date" = '') AS blank, count(*) FILTER (WHERE "txn_date" = 'null') AS null_text, count(DISTINCT "txn_date") AS distinct_values FROM guarantee_extract
UNION ALL
SELECT 'guarantee_extract' AS table_name, 'customer' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "customer" IS NULL) AS missing, count(*) FILTER (WHERE "customer" = '') AS blank, count(*) FILTER (WHERE "customer" = 'null') AS null_text, count(DISTINCT "customer") AS distinct_values FROM guarantee_extract
UNION ALL
SELECT 'guarantee_extract' AS table_name, 'md_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "md_id" IS NULL) AS missing, count(*) FILTER (WHERE "md_id" = '') AS blank, count(*) FILTER (WHERE "md_id" = 'null') AS null_text, count(DISTINCT "md_id") AS distinct_values FROM guarantee_extract
UNION ALL
SELECT 'guarantee_extract' AS table_name, 'guarantee_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "guarantee_type" IS NULL) AS missing, count(*) FILTER (WHERE "guarantee_type" = '') AS blank, count(*) FILTER (WHERE "guarantee_type" = 'null') AS null_text, count(DISTINCT "guarantee_type") AS distinct_values FROM guarantee_extract
UNION ALL
SELECT 'guarantee_extract' AS table_name, 'currency' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "currency" IS NULL) AS missing, count(*) FILTER (WHERE "currency" = '') AS blank, count(*) FILTER (WHERE "currency" = 'null') AS null_text, count(DISTINCT "currency") AS distinct_values FROM guarantee_extract
UNION ALL
SELECT 'guarantee_extract' AS table_name, 'principal_amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "principal_amount" IS NULL) AS missing, count(*) FILTER (WHERE "principal_amount" = '') AS blank, count(*) FILTER (WHERE "principal_amount" = 'null') AS null_text, count(DISTINCT "principal_amount") AS distinct_values FROM guarantee_extract
UNION ALL
SELECT 'guarantee_extract' AS table_name, 'giatri_con_lai_quydoi' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "giatri_con_lai_quydoi" IS NULL) AS missing, count(*) FILTER (WHERE "giatri_con_lai_quydoi" = '') AS blank, count(*) FILTER (WHERE "giatri_con_lai_quydoi" = 'null') AS null_text, count(DISTINCT "giatri_con_lai_quydoi") AS distinct_values FROM guarantee_extract
UNION ALL
SELECT 'guarantee_extract' AS table_name, 'limit_reference' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "limit_reference" IS NULL) AS missing, count(*) FILTER (WHERE "limit_reference" = '') AS blank, count(*) FILTER (WHERE "limit_reference" = 'null') AS null_text, count(DISTINCT "limit_reference") AS distinct_values FROM guarantee_extract
UNION ALL
SELECT 'guarantee_extract' AS table_name, 'expiry_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "expiry_date" IS NULL) AS missing, count(*) FILTER (WHERE "expiry_date" = '') AS blank, count(*) FILTER (WHERE "expiry_date" = 'null') AS null_text, count(DISTINCT "expiry_date") AS distinct_values FROM guarantee_extract
UNION ALL
SELECT 'lc_extract' AS table_name, 'cif_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "cif_id" IS NULL) AS missing, count(*) FILTER (WHERE "cif_id" = '') AS blank, count(*) FILTER (WHERE "cif_id" = 'null') AS null_text, count(DISTINCT "cif_id") AS distinct_values FROM lc_extract
UNION ALL
SELECT 'lc_extract' AS table_name, 'os_lc_amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "os_lc_amount" IS NULL) AS missing, count(*) FILTER (WHERE "os_lc_amount" = '') AS blank, count(*) FILTER (WHERE "os_lc_amount" = 'null') AS null_text, count(DISTINCT "os_lc_amount") AS distinct_values FROM lc_extract
UNION ALL
SELECT 'lc_extract' AS table_name, 'contract_ccy' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "contract_ccy" IS NULL) AS missing, count(*) FILTER (WHERE "contract_ccy" = '') AS blank, count(*) FILTER (WHERE "contract_ccy" = 'null') AS null_text, count(DISTINCT "contract_ccy") AS distinct_values FROM lc_extract
UNION ALL
SELECT 'lc_extract' AS table_name, 'credit_line' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "credit_line" IS NULL) AS missing, count(*) FILTER (WHERE "credit_line" = '') AS blank, count(*) FILTER (WHERE "credit_line" = 'null') AS null_text, count(DISTINCT "credit_line") AS distinct_values FROM lc_extract
UNION ALL
SELECT 'lc_extract' AS table_name, 'lc_number' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "lc_number" IS NULL) AS missing, count(*) FILTER (WHERE "lc_number" = '') AS blank, count(*) FILTER (WHERE "lc_number" = 'null') AS null_text, count(DISTINCT "lc_number") AS distinct_values FROM lc_extract
UNION ALL
SELECT 'lc_extract' AS table_name, 'lc_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "lc_type" IS NULL) AS missing, count(*) FILTER (WHERE "lc_type" = '') AS blank, count(*) FILTER (WHERE "lc_type" = 'null') AS null_text, count(DISTINCT "lc_type") AS distinct_values FROM lc_extract
UNION ALL
SELECT 'lc_extract' AS table_name, 'issue_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "issue_date" IS NULL) AS missing, count(*) FILTER (WHERE "issue_date" = '') AS blank, count(*) FILTER (WHERE "issue_date" = 'null') AS null_text, count(DISTINCT "issue_date") AS distinct_values FROM lc_extract
