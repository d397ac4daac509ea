SELECT 'bank_customer' AS table_name, 'customer_type' AS column_name, CAST(customer_type AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows FROM bank_customer WHERE customer_type IS NOT NULL AND customer_type NOT IN ('INDIVIDUAL', 'BUSINESS') GROUP BY customer_type
UNION ALL
SELECT 'bank_customer' AS table_name, 'customer_status' AS column_name, CAST(customer_status AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows FROM bank_customer WHERE customer_status IS NOT NULL AND customer_status NOT IN ('ACTIVE', 'INACTIVE', 'DECEASED') GROUP BY customer_status
UNION ALL
SELECT 'bank_customer' AS table_name, 'risk_rating' AS column_name, CAST(risk_rating AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows FROM bank_customer WHERE risk_rating IS NOT NULL AND risk_rating NOT IN ('LOW', 'MEDIUM', 'HIGH') GROUP BY risk_rating
UNION ALL
SELECT 'account' AS table_name, 'account_status' AS column_name, CAST(account_status AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows FROM account WHERE account_status IS NOT NULL AND account_status NOT IN ('ACTIVE', 'CLOSED', 'DORMANT', 'FROZEN', 'CHARGED_OFF') GROUP BY account_status
UNION ALL
SELECT 'customer_account_relationship' AS table_name, 'relationship_type' AS column_name, CAST(relationship_type AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows FROM customer_account_relationship WHERE relationship_type IS NOT NULL AND relationship_type NOT IN ('PRIMARY_OWNER', 'JOINT_OWNER', 'AUTHORIZED_SIGNER', 'TRUSTEE', 'BENEFICIARY') GROUP BY relationship_type
UNION ALL
SELECT 'account_transaction' AS table_name, 'transaction_status' AS column_name, CAST(transaction_status AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows FROM account_transaction WHERE transaction_status IS NOT NULL AND transaction_status NOT IN ('POSTED', 'PENDING', 'REVERSED', 'REJECTED') GROUP BY transaction_status
UNION ALL
SELECT 'account_transaction' AS table_name, 'debit_credit_indicator' AS column_name, CAST(debit_credit_indicator AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows FROM account_transaction WHERE debit_credit_indicator IS NOT NULL AND debit_credit_indicator NOT IN ('DEBIT', 'CREDIT') GROUP BY debit_credit_indicator
UNION ALL
SELECT 'loan_payment' AS table_name, 'payment_status' AS column_name, CAST(payment_status AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows FROM loan_payment WHERE payment_status IS NOT NULL AND payment_status NOT IN ('SCHEDULED', 'PAID', 'PARTIAL', 'LATE', 'MISSED', 'REVERSED') GROUP BY payment_status
UNION ALL
SELECT 'product' AS table_name, 'product_category' AS column_name, CAST(product_category AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows FROM product WHERE product_category IS NOT NULL AND product_category NOT IN ('DEPOSIT', 'LOAN') GROUP BY product_category
